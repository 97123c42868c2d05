"""Repetition measures against a plain count over tuples of words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowpanel.llm.quality_rules import MAX_NGRAM_COVERAGE, measure, repetition_measures


def covered_chars(words, n):
    seen, inside = set(), set()
    for i in range(len(words) - n + 1):
        gram = tuple(words[i : i + n])
        if gram in seen:
            inside.update(range(i, i + n))
        seen.add(gram)
    return sum(len(words[i]) for i in inside) / sum(map(len, words))


@pytest.mark.parametrize("seed", range(5))
def test_matches_a_plain_count(seed):
    rng = random.Random(seed)
    words = [rng.choice(["a", "bb", "ccc", "dddd"]) for _ in range(120)] + [str(i) for i in range(60)]
    n_words, word_chars, _, _, n_repeat, _, coverage, _, _ = measure(" ".join(words))
    grams = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, g in enumerate(zip(words, words[1:], words[2:])) if grams[g] > 1 for k in range(3)}
    assert (n_words, word_chars, n_repeat) == (180, sum(map(len, words)), len(repeated))
    assert coverage == pytest.approx([covered_chars(words, n) for n in MAX_NGRAM_COVERAGE])


def test_verdicts(spark, texts):
    prose = " ".join(f"word{i}" for i in range(200))
    rows = [
        (1, prose),
        (2, f"{prose}\n{prose}"),
        (3, "too short"),
        (4, None),
        (5, ""),
        (6, " ".join(f"w{i}" for i in range(200_000))),
        (7, prose + "\n" + "the same line again and again\n" * 40),
    ]
    found = {
        r.doc_id: r.m
        for r in texts(rows).select("doc_id", repetition_measures(F.col("text")).alias("m")).collect()
    }
    assert {i for i, m in found.items() if m.kept} == {1, 6}
    assert {i for i, m in found.items() if m.base_failed} == {2, 3, 4, 5, 7}
    assert (found[2].n_dup_lines, found[7].n_dup_lines, found[4].n_words) == (1, 39, 0)


def test_empty_table(texts):
    assert texts([]).select(repetition_measures(F.col("text"))).count() == 0
