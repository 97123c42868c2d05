"""Exact quantiles by a distributed rank against NumPy's linear quantiles."""

import math

import numpy as np
import pytest

from flowpanel.operators.quantiles import group_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 1.0]


def _columns(rng):
    hot = np.concatenate([np.full(1500, 7.0), rng.normal(size=3000)])
    return {
        "normal": rng.normal(size=4001),
        "ties": rng.integers(0, 40, size=2500).astype(float),
        "hot": rng.permutation(hot),
        "skewed": rng.lognormal(mean=3.0, sigma=2.5, size=3000),
        "one": np.array([4.5]),
        "two": np.array([-1.0, 3.0]),
    }


def _long(spark, columns):
    rows = [(name, float(v)) for name, vs in columns.items() for v in vs]
    return spark.createDataFrame(rows, "column_name string, value double")


@pytest.mark.parametrize("partitions", [1, 8, 40])
def test_column_quantiles_match_numpy(spark, partitions):
    columns = _columns(np.random.default_rng(11))
    got = group_quantiles(_long(spark, columns), ["column_name"], "value", PROBS, partitions)
    result = {(r["column_name"], r["probability"]): r["quantile"] for r in got.collect()}
    assert len(result) == len(columns) * len(PROBS)
    for name, vs in columns.items():
        for p in PROBS:
            expected = float(np.quantile(vs, p))
            assert math.isclose(result[(name, p)], expected, rel_tol=1e-12, abs_tol=1e-12), (name, p)


def test_quantiles_skip_keys_without_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "column_name string, value double")
    got = group_quantiles(df.where("value > 5"), ["column_name"], "value", [0.5]).collect()
    assert got == []


def test_group_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {
        ("hot", 1): rng.normal(size=20000),
        ("ties", 1): rng.integers(0, 5, size=300).astype(float),
        ("one", 2): np.array([3.5]),
        (None, 2): rng.lognormal(size=50),
    }
    rows = [(a, b, float(v)) for (a, b), vs in groups.items() for v in vs]
    rows += [("one", 2, None), ("one", 2, float("nan")), ("empty", 3, None)]
    df = spark.createDataFrame(rows, "name string, part int, value double")
    got = group_quantiles(df, ["name", "part"], "value", PROBS, partitions=8).collect()
    result = {(r["name"], r["part"], r["probability"]): r["quantile"] for r in got}
    assert len(result) == len(groups) * len(PROBS)
    for (a, b), vs in groups.items():
        for p in PROBS:
            expected = float(np.quantile(vs, p))
            assert math.isclose(result[(a, b, p)], expected, rel_tol=1e-12, abs_tol=1e-12), (a, b, p)


def test_group_quantiles_one_group_holding_every_row(spark):
    # Every row in one group: the range partitioning splits it into chunks,
    # and the chunk offsets must still give exact ranks.
    rng = np.random.default_rng(9)
    vs = np.concatenate([rng.normal(size=6000), np.full(3000, 0.5)])
    df = spark.createDataFrame([("all", float(v)) for v in vs], "name string, value double")
    got = group_quantiles(df, ["name"], "value", PROBS, partitions=8)
    result = {r["probability"]: r["quantile"] for r in got.collect()}
    for p in PROBS:
        assert math.isclose(result[p], float(np.quantile(vs, p)), rel_tol=1e-12, abs_tol=1e-12), p
