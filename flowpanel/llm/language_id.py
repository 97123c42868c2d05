"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter n-gram is bound from
its letters' vectors, each rotated by its place in the n-gram, by
multiplication; a text is the bundle (sum) of its n-grams. The profile of a
language bundles the unit vectors of its texts, and a text gets the language
whose profile has the largest cosine with it. Nothing is stored per n-gram, so
a profile has the same small size whatever was learned.

The largest cosine can still be small, and it grows with a text's length in
any language. The mean weight of a text's n-grams in the profile does not:
it is the cosine times the length of the n-gram frequencies' vector. A text is
accepted as being in its language if that mean is at least ``LEAST_FIT`` of
what is usual for the texts the language was learned from. Few n-grams say
little about their mean, so short texts need less.

Letters are all Unicode letters in lower case; everything between two words
counts as one blank, which has a vector of its own.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"

DIMENSIONS = 1024
NGRAM = 3

# Bounds of the training sample: texts, and characters of one text.
SAMPLE_TEXTS = 4_000
SAMPLE_TEXT_CHARS = 20_000

# Share of the usual fit that a long text needs, and the number of n-grams at
# which a text needs half of it. On labelled documents, texts of eight words and
# more reach 0.42; sentences in related languages stay below 0.27.
LEAST_FIT = 0.4
FEW_NGRAMS = 20

# Texts whose n-gram counts are multiplied with n-gram vectors at once.
_CHUNK = 256
# N-grams whose vectors are in memory at once.
_NGRAM_CHUNK = 1 << 14
_CODE_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Names of the learned languages, their unit vectors, one row each, and their texts' usual fit."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    fits: np.ndarray


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A fixed random vector of signs for each character code."""
    return np.stack([
        np.random.default_rng(int(code)).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1 for code in codes
    ])


def _letters_in(ngrams: np.ndarray) -> list[np.ndarray]:
    """Character codes of packed n-grams, one array per place."""
    return [(ngrams >> (_CODE_BITS * k)) & ((1 << _CODE_BITS) - 1) for k in range(NGRAM)]


def _ngram_vectors(ngrams: np.ndarray, letters: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Bound vectors of packed n-grams, one row each, from the vectors of the sorted ``letters``."""
    bound = np.ones((len(ngrams), DIMENSIONS), np.int8)
    for k, codes in enumerate(_letters_in(ngrams)):
        bound *= np.roll(vectors, k, axis=1)[np.searchsorted(letters, codes)]
    return bound


def _ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, packed into integers, and their counts."""
    letters = " ".join(WORDS.findall((text or "").lower()))
    if not any(map(str.isalpha, letters)):  # raised digits and fractions are no letters
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    packed = codes[: len(codes) - NGRAM + 1].copy()
    for k in range(1, NGRAM):
        packed |= codes[k : len(codes) - NGRAM + 1 + k] << (_CODE_BITS * k)
    return np.unique(packed, return_counts=True)


def text_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vector of each text, and the length of its n-gram frequencies' vector.

    A text without a letter gets zeros.
    """
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    spreads = np.zeros(len(texts))
    for at in range(0, len(texts), _CHUNK):
        counted = [_ngram_counts(t) for t in texts[at : at + _CHUNK]]
        spreads[at : at + _CHUNK] = [np.linalg.norm(c) / max(1, c.sum()) for _, c in counted]
        ngrams, place = np.unique(np.concatenate([n for n, _ in counted]), return_inverse=True)
        owner = np.repeat(np.arange(len(counted)), [len(n) for n, _ in counted])
        number = np.concatenate([c for _, c in counted])
        letters = np.unique(np.concatenate(_letters_in(ngrams)))
        vectors = _letter_vectors(letters) if len(letters) else None
        for first in range(0, len(ngrams), _NGRAM_CHUNK):
            own = ngrams[first : first + _NGRAM_CHUNK]
            rows = np.flatnonzero((place >= first) & (place < first + len(own)))
            counts = np.zeros((len(counted), len(own)), np.float32)
            counts[owner[rows], place[rows] - first] = number[rows]
            out[at : at + _CHUNK] += counts @ _ngram_vectors(own, letters, vectors).astype(np.float32)
    lengths = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(lengths == 0, 1, lengths), spreads


def _usual_fit(vectors: np.ndarray, spreads: np.ndarray) -> float:
    """Median fit of a language's texts, each to the profile of the others; 0 for a single text."""
    others = vectors.sum(axis=0) - vectors
    lengths = np.linalg.norm(others, axis=1)
    cosines = (others * vectors).sum(axis=1) / np.where(lengths < 1e-3, np.inf, lengths)
    return float(np.median(cosines * spreads))


def learn_profiles(texts: list[str | None], languages: list[str]) -> LanguageProfiles:
    """One profile per language; texts without a letter teach nothing."""
    vectors, spreads = text_vectors(texts)
    names = sorted(set(languages))
    if not names:
        return LanguageProfiles((), np.zeros((0, DIMENSIONS), np.float32), np.zeros(0))
    own = pd.Categorical(languages, categories=names).codes
    sums = np.zeros((len(names), DIMENSIONS), np.float32)
    np.add.at(sums, own, vectors)
    lengths = np.linalg.norm(sums, axis=1)
    learned = lengths > 0
    lettered = vectors.any(axis=1)
    fits = [_usual_fit(vectors[rows], spreads[rows]) for k in np.flatnonzero(learned) for rows in [lettered & (own == k)]]
    return LanguageProfiles(
        tuple(n for n, ok in zip(names, learned, strict=True) if ok),
        sums[learned] / lengths[learned, None],
        np.array(fits),
    )


def identify(profiles: LanguageProfiles, texts: list[str | None]) -> pd.DataFrame:
    """Language and cosine (0 to 1) of each text, and whether it is accepted as being in that language.

    Null texts and texts without a letter get ``und`` and 0, and so does every
    text if no language was learned. Equal cosines go to the first language in
    alphabetical order. Texts without a letter are not accepted; if no
    language was learned, none can be ruled out and all others are.
    """
    vectors, spreads = text_vectors(texts)
    out = pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": np.zeros(len(texts)), "accepted": False})
    known = np.flatnonzero(vectors.any(axis=1))
    out.loc[known, "accepted"] = True
    if len(known) and profiles.languages:
        cosines = vectors[known] @ profiles.vectors.T
        best = cosines.argmax(axis=1)
        out.loc[known, "language"] = np.array(profiles.languages, object)[best]
        out.loc[known, "score"] = np.clip(cosines.max(axis=1), 0, 1).astype(float)
        least = LEAST_FIT * profiles.fits[best] / (1 + FEW_NGRAMS * spreads[known] ** 2)
        out.loc[known, "accepted"] = cosines.max(axis=1) * spreads[known] >= least
    return out


def predicted_language(profiles: LanguageProfiles, text: Column) -> Column:
    """Struct of ``language``, ``score`` and ``accepted`` for a text column; never null."""

    def predict(texts: pd.Series) -> pd.DataFrame:
        return identify(profiles, texts.tolist())

    return F.pandas_udf(predict, "language string, score double, accepted boolean")(text)


def fit(
    labelled: DataFrame, text: str = "text", language: str = "lang", id_column: str = "doc_id",
    sample_texts: int = SAMPLE_TEXTS, sample_text_chars: int = SAMPLE_TEXT_CHARS,
) -> LanguageProfiles:
    """Learn profiles from at most ``sample_texts`` rows.

    The sample takes rows in the order of a hash of their id, which is random
    with respect to the texts and the same in every run. The hash up to which
    rows belong to it is found from the ids alone, so no other text leaves its
    task. Rows with a null text or language, and texts over
    ``sample_text_chars``, are left out.
    """
    rows = labelled.select(
        F.xxhash64(id_column).alias("place"), F.col(text).alias("text"), F.col(language).alias("language")
    ).where(F.col("language").isNotNull())
    last = rows.select("place").orderBy("place").limit(sample_texts).agg(F.max("place")).first()[0]
    sample = (
        rows.where((F.col("place") <= last) & (F.length("text") <= sample_text_chars))
        .limit(sample_texts)
        .select("text", "language")
        .toPandas()
    )
    return learn_profiles(sample["text"].tolist(), sample["language"].tolist())
