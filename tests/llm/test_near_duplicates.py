"""Groups and sketches against brute force over plain sets."""

import random

import numpy as np
import pytest

from flowpanel.llm.components import connected_components
from flowpanel.llm.near_duplicates import near_duplicate_groups, shingle_set
from flowpanel.llm.set_sketch import SetSketcher, may_reach, merged


def brute_force(rows, words, percent):
    sets = {i: set(shingle_set(t, words).tolist()) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def edited(words, n, rng):
    words = list(words)
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_brute_force(texts, words, percent):
    rng = random.Random(1)
    base = [[f"w{rng.randrange(5000)}" for _ in range(150)] for _ in range(6)]
    rows = [(i, edited(base[0], rng.randrange(12), rng)) for i in range(300)]  # one family of many edits
    rows += [(1000 + i, edited(base[i % 5 + 1], rng.randrange(5), rng)) for i in range(40)]
    rows += [(2000 + i, " ".join(base[1])) for i in range(30)]
    rows += [(3000, None), (3001, ""), (3002, " \n"), (3003, "two Words"), (3004, "TWO words"), (3005, "Éa b"),
             (3006, "éa b"), (3007, " ".join(base[2]) * 200)]
    found = near_duplicate_groups(texts(rows), shingle_words=words, percent=percent).collect()
    assert {r.id: r.component_id for r in found} == brute_force(rows, words, percent)
    assert {r.id: r.n_shingles for r in found} == {i: len(shingle_set(t, words)) for i, t in rows}


def test_missing_and_repeated_ids(texts):
    found = near_duplicate_groups(texts([(None, "a b c"), (2, "a b c"), (2, "d e f"), (3, "d e f")])).collect()
    assert sorted((r.id or 0, r.component_id) for r in found if r.id) == [(2, 2), (2, 2), (3, 2)]
    assert [r.component_id for r in found if r.id is None] == [None]


def test_empty_table(texts):
    assert near_duplicate_groups(texts([])).count() == 0


def test_components(spark, scratch):
    chain = [(i, i + 1) for i in range(40)] + [(50, 60), (60, 50), (70, 70), (None, 3), (60, 61)]
    edges = spark.createDataFrame(chain, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, scratch).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 50: 50, 60: 50, 61: 50}


def test_sketches_merge_and_estimate():
    sketcher, rng = SetSketcher(252), np.random.default_rng(0)
    pool = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    a, b, c = pool[:1000], pool[50:1050], pool[600:1600]
    ra, rb, rc = map(sketcher.registers, (a, b, c))
    assert (merged(ra, rb) == sketcher.registers(pool[:1050])).all()
    sizes = np.array([1000, 1000])
    assert may_reach(np.stack([ra, ra]), np.stack([rb, rc]), sizes, sizes, 0.85).tolist() == [True, False]
    assert not may_reach(ra[None], ra[None], np.array([1000]), np.array([100]), 0.85)[0]
