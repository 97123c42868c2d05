"""Exact sizes, whole results and uniform places."""

import numpy as np
import pytest

from flowpanel.llm import sharding
from flowpanel.llm.sharding import cell_sizes, communication_matrix, shuffle_into_shards


def test_matrix_keeps_both_margins(monkeypatch):
    blocks, cells = np.array([500, 0, 700, 1300, 41]), cell_sizes(2541, 6, 4)
    for rows in (900_000_000, 600):
        monkeypatch.setattr(sharding, "_DRAW_ROWS", rows)
        matrix = communication_matrix(blocks, cells, seed=1)
        assert (matrix >= 0).all()
        assert matrix.sum(axis=1).tolist() == blocks.tolist()
        assert matrix.sum(axis=0).tolist() == cells.tolist()


@pytest.mark.parametrize("n", [0, 5, 1000])
def test_every_slot_is_filled_once(spark, n):
    rows = spark.range(n).selectExpr("id", "'x' as shard")
    placed = shuffle_into_shards(rows, "id", 7).collect()
    assert sorted(r.id for r in placed) == list(range(n))
    slots = {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(s, [])) for s in range(7)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), (3, 3), (3, 3), (3, 4)], "id long, v int")
    placed = shuffle_into_shards(rows, "id", 2).collect()
    assert sorted(r.v for r in placed) == [1, 2, 3, 3, 4]
    assert len({(r.shard, r.slot) for r in placed}) == 5


def test_places_do_not_follow_the_input(spark):
    placed = shuffle_into_shards(spark.range(20_000), "id", 4).toPandas()
    assert abs(placed["id"].corr(placed["slot"])) < 0.03
    assert placed.groupby("shard")["id"].mean().between(9_500, 10_500).all()
