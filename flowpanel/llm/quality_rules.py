"""Quality rules on repetition: how much of a text lies in repeated passages.

The words of a text are hashed to 64 bits, and hashes of longer and longer
word n-grams roll forward from them, all in numpy. A word counts as covered
for a length n if it lies in an n-gram that occurred earlier in the same
text; coverage is measured in characters, so long words weigh more. Lines
are measured the same way. Texts of normal prose stay far below the limits,
texts padded by repetition far above.

A text is judged by itself, so the work needs no shuffle and memory for one
Arrow batch and one text at a time.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

# Largest share of a text's word characters inside repeated n-grams, by n-gram
# length, and inside repeated lines (the limits published for the MassiveText corpus).
MAX_NGRAM_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_COVERAGE = 0.20

MIN_WORDS = 50
BASE_WINDOW = 3

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "line_coverage double, ngram_coverage array<double>, base_failed boolean, kept boolean"
)

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _rolled(word_hashes: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all n-grams from those of all (n-1)-grams."""
    return hashes[: len(word_hashes) - n + 1] * _MULTIPLIER + word_hashes[n - 1 :]


def _has_repeats(hashes: np.ndarray) -> bool:
    ordered = np.sort(hashes)
    return bool((ordered[1:] == ordered[:-1]).any())


def _covered(starts: np.ndarray, n: int, n_words: int) -> np.ndarray:
    """Which words lie in the n-grams that begin where ``starts`` is true."""
    edges = np.zeros(n_words + 1, np.int64)
    edges[: len(starts)] += starts
    edges[n : n + len(starts)] -= starts
    return np.cumsum(edges[:-1]) > 0


def _repeat_starts(hashes: np.ndarray, with_first: bool) -> np.ndarray:
    """Which n-grams occur more than once, or only those that repeat an earlier one."""
    _, first, inverse, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    starts = counts[inverse] > 1
    if not with_first:
        starts[first] = False
    return starts


def measure(text: str | None) -> tuple:
    """All measures of one text, in the order of ``MEASURES``.

    None counts as the empty text: no words, nothing repeated, too short.
    """
    text = text or ""
    words = WORDS.findall(text)
    n_words = len(words)
    lengths = np.fromiter(map(len, words), np.int64, n_words)
    word_chars = int(lengths.sum())

    seen: set[str] = set()
    n_dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += sum(map(len, WORDS.findall(line)))
        elif WORDS.search(line):
            seen.add(line)

    coverage = dict.fromkeys(MAX_NGRAM_COVERAGE, 0.0)
    n_repeat_words = 0
    word_hashes = np.fromiter(map(hash, words), np.int64, n_words).view(np.uint64)
    hashes = word_hashes
    for n in range(2, min(max(MAX_NGRAM_COVERAGE), n_words) + 1):
        hashes = _rolled(word_hashes, hashes, n)
        if n < BASE_WINDOW:
            continue
        if not _has_repeats(hashes):
            break  # a longer n-gram repeats only if its parts do
        if n == BASE_WINDOW:
            n_repeat_words = int(_covered(_repeat_starts(hashes, True), n, n_words).sum())
        if n in coverage:
            inside = _covered(_repeat_starts(hashes, False), n, n_words)
            coverage[n] = float(lengths[inside].sum() / word_chars)

    line_coverage = dup_line_chars / word_chars if word_chars else 0.0
    base_failed = n_words < MIN_WORDS or 100 * n_repeat_words > 50 * n_words
    repetitive = line_coverage > MAX_LINE_COVERAGE or any(
        coverage[n] > limit for n, limit in MAX_NGRAM_COVERAGE.items()
    )
    return (
        n_words, word_chars, sum(map(text.count, SYMBOLS)), n_dup_lines, n_repeat_words,
        line_coverage, list(coverage.values()), base_failed, not (base_failed or repetitive),
    )


def _measure_all(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return pd.DataFrame([measure(t) for t in texts], columns=names)


def repetition_measures(text: Column) -> Column:
    """Struct of ``MEASURES`` for a text column; never null.

    ``ngram_coverage`` follows the lengths of ``MAX_NGRAM_COVERAGE``.
    ``base_failed`` marks texts under 50 words or with over half their words
    in three-word windows found twice; ``kept`` also needs every coverage
    within its limit. Null and empty texts have zero measures and fail.
    """
    return F.pandas_udf(_measure_all, MEASURES)(text)
