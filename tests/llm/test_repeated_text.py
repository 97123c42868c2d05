"""Repeated passages against a count of all strings, and the merge against a plain sort."""

import collections

import numpy as np
import pytest

from flowpanel.llm import queries, repeated_text
from flowpanel.llm.repeated_text import fragments, remove_repeated_text
from flowpanel.llm.string_sort import front_coded, merge_runs, sorted_order


def _expected(texts, length):
    """Removed spans of every text, from counts of all its strings."""
    starts = collections.Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        covered = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - length + 1):
            if starts[t[i : i + length]] > 1:
                covered[i + 1 : i + 1 + length] = True
        out.append(np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2).tolist())
    return out


def _check(spark, texts, length):
    """Compares all results with the expected spans; texts are given as strings or None."""
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    data = [(t or "").encode() for t in texts]
    found = remove_repeated_text(table, length=length).orderBy("id").collect()
    assert [bytes(r.data) for r in found] == data
    for r, text, spans in zip(found, data, _expected(data, length), strict=True):
        assert [list(s) for s in r.removed] == spans, r.id
        keep = np.ones(len(text), bool)
        for i, j in spans:
            keep[i:j] = False
        assert bytes(r.kept) == np.frombuffer(text, np.uint8)[keep].tobytes()


def _letters(rng, n):
    return "".join(rng.choice(list("abcdefgh é"), n))


@pytest.mark.parametrize("range_strings", [250_000, 40])
def test_equals_a_count_of_all_strings(spark, monkeypatch, range_strings):
    monkeypatch.setattr(repeated_text, "RANGE_STRINGS", range_strings)
    rng = np.random.default_rng(range_strings)
    passage = _letters(rng, 700)
    texts = [None, "", "short", "a" * 400, "a" * 99, "ab" * 300, _letters(rng, 900), passage, passage]
    for _ in range(40):  # excerpts of all lengths, some changed in one place
        i, n = rng.integers(0, 600), rng.integers(60, 400)
        part = passage[i : i + n]
        if rng.random() < 0.5:
            k = rng.integers(0, len(part))
            part = part[:k] + "#" + part[k + 1 :]
        texts.append(_letters(rng, rng.integers(0, 90)) + part + _letters(rng, rng.integers(0, 90)))
    texts.append(" ".join([texts[20], "between", texts[20]]))
    _check(spark, texts, 100)


def test_repeats_across_the_blocks_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "_BLOCK", 1 << 10)
    repeated_text._powers.cache_clear()
    rng = np.random.default_rng(2)
    passage = _letters(rng, 400)
    texts = [_letters(rng, 5000) + passage + _letters(rng, 3000) + passage, _letters(rng, 813) + passage[50:]]
    number, start, count = fragments([t.encode() for t in texts], 120)[:3]
    repeated_text._powers.cache_clear()
    for t, text in enumerate(texts):  # every string lies in exactly one fragment
        own = number == t
        strings = np.concatenate([np.arange(s, s + c) for s, c in zip(start[own], count[own], strict=True)])
        assert sorted(strings) == list(range(len(text.encode()) - 119))
    monkeypatch.undo()
    _check(spark, texts, 120)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert remove_repeated_text(spark.createDataFrame([], schema)).count() == 0
    text = "".join(chr(97 + i * i % 23) for i in range(300)) * 2
    found = remove_repeated_text(spark.createDataFrame([(None, text), (None, text), (3, "é" * 99)], schema)).collect()
    assert sorted((r.id or 0, len(r.kept)) for r in found) == [(0, 0), (0, 0), (3, 198)]


def test_merge_equals_a_plain_sort():
    rng = np.random.default_rng(0)
    for runs in (1, 2, 3, 7, 32):
        for most in (0, 1, 400):
            parts = [rng.integers(0, 3, (rng.integers(0, most + 1), 9)).astype(np.uint8) for _ in range(runs)]
            parts = [p[sorted_order(p)] for p in parts]
            order, prefixes = merge_runs([front_coded(p) for p in parts], 9)
            merged = np.concatenate(parts)[order]
            assert sorted(order) == list(range(len(merged)))
            rows = [r.tobytes() for r in merged]
            assert rows == sorted(rows)
            for i in range(1, len(rows)):
                differs = np.flatnonzero(merged[i] != merged[i - 1])
                assert prefixes[i] == (differs[0] if len(differs) else 9)


def test_query_on_odd_documents(spark, data_root):
    folder = f"{data_root}/odd"
    texts = [(r.text or "").encode() for r in queries.read_table(spark, folder, "documents").orderBy("doc_id").collect()]
    found = queries.documents_without_repeats(spark, folder).orderBy("doc_id").collect()
    expected = _expected(texts, 200)
    assert [r.n_bytes for r in found] == [len(t) for t in texts]
    assert [r.n_removed for r in found] == [sum(j - i for i, j in spans) for spans in expected]
    assert [r.n_spans for r in found] == [len(spans) for spans in expected]
