"""Toxicity scores from bags of subwords.

Every word is the mean of the embeddings of its character n-grams, so an
unseen misspelling shares most of its vector with the word it hides. Words
are averaged over passages of ``passage_words`` words (one by default), a
linear softmax turns each passage into the odds of being toxic, and a text's
odds are the mean over its passages. Odds grow exponentially with a passage's
score, so a few toxic words among hundreds are enough, while more words of the
usual kind leave the mean where it is. Only the first use of a word
counts, so repetition alone adds no odds. Embeddings and softmax are
trained together in numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpanel.llm.subwords import subword_buckets

WORDS = re.compile(r"[^\W_]+")


def _bag(text: str | None) -> list[str]:
    """The distinct words of a text in lower case, in the order they first appear."""
    return list(dict.fromkeys(WORDS.findall((text or "").lower())))


# Texts scored at a time: the subwords of all their words are in memory together.
SCORED_TEXTS = 500

# Largest number of texts in the training sample.
SAMPLE_TEXTS = 8_000


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of all subword buckets under the trained softmax, and its bias.

    Scoring needs only the projection of each embedding on the difference of
    the two classes' weights, so that is all that travels to the tasks.
    """

    bucket_scores: np.ndarray
    bias: float
    passage_words: int

    @property
    def bits(self) -> int:
        return len(self.bucket_scores).bit_length() - 1


def _passages(n_words: int, size: int) -> np.ndarray:
    """Start of each passage; the last one also takes the remainder."""
    return np.arange(max(1, n_words // size)) * size


def train(
    texts: list[str | None],
    labels: list[int],
    bits: int = 17,
    dimensions: int = 8,
    passage_words: int = 1,
    epochs: int = 6,
    batch_texts: int = 32,
    learning_rate: float = 0.3,
    seed: int = 7,
) -> ToxicityModel:
    """Fit embeddings and softmax to texts labelled 0 or 1.

    Texts without a word are skipped. Without any usable text the model calls
    nothing toxic.
    """
    vocabulary: dict[str, int] = {}
    coded, targets = [], []
    for text, label in zip(texts, labels, strict=True):
        words = _bag(text)
        if words:
            coded.append(np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words]))
            targets.append(label)
    if not coded:
        return ToxicityModel(np.zeros(1 << bits, np.float32), -30.0, passage_words)

    owner, buckets = subword_buckets(list(vocabulary), bits)
    buckets = buckets[np.argsort(owner, kind="stable")]
    counts = np.bincount(owner, minlength=len(vocabulary))
    first = np.cumsum(counts) - counts
    target = np.array(targets, np.float64)

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << bits, dimensions))
    weights = rng.normal(0, 1, dimensions)  # of class 1 minus those of class 0
    bias = -3.0
    squares, weight_squares, bias_square = np.full(1 << bits, 1e-8), np.full(dimensions, 1e-8), 1e-8
    for _ in range(epochs):
        order = rng.permutation(len(coded))
        for at in range(0, len(order), batch_texts):
            batch = order[at : at + batch_texts]
            used, words = np.unique(np.concatenate([coded[i] for i in batch]), return_inverse=True)
            sizes = np.array([len(coded[i]) for i in batch])
            own = [_passages(size, passage_words) for size in sizes]
            text_of = np.repeat(np.arange(len(batch)), [len(x) for x in own])
            starts = np.concatenate(own) + (np.cumsum(sizes) - sizes)[text_of]
            lengths = np.diff(np.append(starts, len(words)))

            # The subwords of the words in this batch, word by word.
            n = counts[used]
            at_word = np.cumsum(n) - n
            subwords = buckets[np.arange(n.sum()) + np.repeat(first[used] - at_word, n)]
            touched, subwords = np.unique(subwords, return_inverse=True)

            vectors = embeddings[touched]
            word_scores = np.add.reduceat((vectors @ weights)[subwords], at_word) / n
            passage = np.add.reduceat(word_scores[words], starts) / lengths + bias
            odds = np.exp(np.clip(passage, -30, 30))
            total = np.bincount(text_of, odds, len(batch))
            error = total / (np.bincount(text_of) + total) - target[batch]
            by_passage = error[text_of] * odds / total[text_of]

            by_word = np.bincount(words, np.repeat(by_passage / lengths, lengths), len(used))
            by_bucket = np.bincount(subwords, np.repeat(by_word / n, n), len(touched))
            by_weight = by_bucket @ vectors
            squares[touched] += by_bucket**2
            weight_squares += by_weight**2
            bias_square += by_passage.sum() ** 2
            step = learning_rate * by_bucket / np.sqrt(squares[touched])
            embeddings[touched] -= step[:, None] * weights
            weights -= learning_rate * by_weight / np.sqrt(weight_squares)
            bias -= learning_rate * by_passage.sum() / np.sqrt(bias_square)
    return ToxicityModel((embeddings @ weights).astype(np.float32), float(bias), passage_words)


def score_texts(model: ToxicityModel, texts: pd.Series) -> np.ndarray:
    """Probability of toxicity for each text; a text without words has one empty passage."""
    parts = [_score_together(model, texts[at : at + SCORED_TEXTS]) for at in range(0, len(texts), SCORED_TEXTS)]
    return np.concatenate([np.zeros(0), *parts])


def _score_together(model: ToxicityModel, texts: pd.Series) -> np.ndarray:
    vocabulary: dict[str, int] = {}
    coded = [
        np.array([vocabulary.setdefault(w, len(vocabulary)) for w in _bag(text)], np.int64)
        for text in texts
    ]
    owner, buckets = subword_buckets(list(vocabulary), model.bits)
    word_scores = np.bincount(owner, model.bucket_scores[buckets], len(vocabulary))
    word_scores = word_scores / np.bincount(owner, minlength=len(vocabulary))
    out = np.empty(len(coded))
    for i, words in enumerate(coded):
        passage = np.zeros(1)
        if len(words):
            starts = _passages(len(words), model.passage_words)
            passage = np.add.reduceat(word_scores[words], starts)
            passage /= np.diff(np.append(starts, len(words)))
        odds = np.exp(np.clip(passage + model.bias, -30, 30)).mean()
        out[i] = odds / (1 + odds)
    return out


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability (0 to 1) that a text is toxic; never null.

    Null and empty texts are scored as a text without words.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(model, texts))

    return score(text)


def fit(
    texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    sample_texts: int = SAMPLE_TEXTS,
) -> ToxicityModel:
    """Train on the texts of at most ``sample_texts`` labelled rows.

    The sample takes labels in the order of a hash of their key, which is
    random with respect to the texts and the same in every run. Only these
    few labels are sent to the texts, so the texts are read but not shuffled.
    Of each text only the distinct words are collected, which are few even in
    very long texts. Rows that repeat a key teach one text, the first in order.
    Null labels and texts are left out.
    """

    @F.pandas_udf("string")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: " ".join(_bag(text)))

    sample = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .where("key is not null and label is not null")
        .orderBy(F.xxhash64("key"), "key")
        .limit(sample_texts)
    )
    rows = (
        texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .where("text is not null")
        .join(F.broadcast(sample), "key")
        .groupBy("key", "label")
        .agg(F.min("text").alias("text"))
        .select("key", distinct_words("text").alias("words"), "label")
        .orderBy("key", "words")
        .select("words", "label")
        .toPandas()
    )
    return train(rows["words"].tolist(), rows["label"].tolist())
