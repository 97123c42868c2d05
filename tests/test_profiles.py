"""Missing-value profiles, descriptive statistics and panel statistics."""

import math

import numpy as np
import pytest

from flowpanel.operators.panel_stats import panel_dimensions, panel_index_audit
from flowpanel.operators.profiling import describe_numeric, describe_numeric_by, missing_profile


def test_missing_profile_rounding_nan_and_order(spark):
    rows = [(float(i), None if i == 0 else "a", None) for i in range(16)]
    rows[3] = (float("nan"), "a", None)
    df = spark.createDataFrame(rows, "x double, s string, empty int")
    prof = {r["column_name"]: r for r in missing_profile(df).collect()}
    assert prof["x"]["missing"] == 1 and prof["x"]["pct_missing"] == 6.2
    assert prof["s"]["missing"] == 1 and prof["s"]["data_type"] == "string"
    assert prof["empty"]["pct_missing"] == 100.0 and prof["empty"]["data_type"] == "int"
    assert [prof[c]["position"] for c in ("empty", "x", "s")] == [1, 2, 3]
    assert all(r["total"] == 16 for r in prof.values())


def test_missing_profile_of_empty_table(spark):
    df = spark.createDataFrame([], "x double, s string")
    prof = missing_profile(df).collect()
    assert [r["total"] for r in prof] == [0, 0]
    assert all(r["pct_missing"] is None for r in prof)


def test_describe_numeric_matches_numpy(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(size=101)
    rows = [(float(v), int(i), "t") for i, v in enumerate(xs)] + [(None, None, "t"), (float("nan"), 5, "t")]
    df = spark.createDataFrame(rows, "x double, k int, s string")
    stats = {r["column_name"]: r for r in describe_numeric(df).collect()}
    assert list(stats) == ["x", "k"]
    x = stats["x"]
    assert x["n"] == 101
    assert math.isclose(x["mean"], xs.mean(), rel_tol=1e-12)
    assert math.isclose(x["sd"], xs.std(ddof=1), rel_tol=1e-12)
    assert math.isclose(x["p25"], np.percentile(xs, 25), rel_tol=1e-12)
    assert math.isclose(x["p75"], np.percentile(xs, 75), rel_tol=1e-12)
    assert stats["k"]["n"] == 102


def test_describe_numeric_all_null_column(spark):
    df = spark.createDataFrame([(None, 1.0)], "x double, y double")
    stats = {r["column_name"]: r for r in describe_numeric(df).collect()}
    assert stats["x"]["n"] == 0 and stats["x"]["mean"] is None
    assert stats["y"]["n"] == 1 and stats["y"]["sd"] is None


def test_describe_numeric_approx_rank_error(spark):
    rng = np.random.default_rng(5)
    xs = rng.normal(size=5000)
    df = spark.createDataFrame([(float(v),) for v in xs], "x double")
    row = describe_numeric(df, approx=True).collect()[0]
    ordered = np.sort(xs)
    for q, v in ((0.25, row["p25"]), (0.75, row["p75"])):
        rank = int(np.searchsorted(ordered, v)) + 1
        assert abs(rank - q * len(xs)) <= 0.01 * len(xs)


def test_panel_index_audit_and_dimensions(spark):
    rows = [("AB", 2014), ("AB", 2017), ("AC", 2014), ("AC", 2014), (None, 2017), ("AD", None)]
    df = spark.createDataFrame(rows, "id string, year int")
    audit = sorted((r["id"] or "", r["year"] or 0, r["rows"]) for r in panel_index_audit(df, "id", "year").collect())
    assert audit == [("", 2017, 1), ("AC", 2014, 2), ("AD", 0, 1)]
    dims = panel_dimensions(df, "id", "year").collect()[0]
    assert (dims["n_entities"], dims["min_periods"], dims["max_periods"]) == (3, 1, 2)
    assert (dims["n_rows"], dims["n_years"], dims["balanced"]) == (6, 2, False)
    balanced = spark.createDataFrame([("A", 1), ("A", 2), ("B", 1), ("B", 2)], "id string, year int")
    assert panel_dimensions(balanced, "id", "year").collect()[0]["balanced"] is True


def test_describe_numeric_by_matches_pandas(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(400):
        year = [2014, 2015, 2016, None][i % 4]
        x = float(rng.normal()) if i % 7 else None
        y = float("nan") if i % 11 == 0 else float(rng.integers(0, 5))
        z = None if year == 2015 else float(rng.lognormal())
        rows.append((year, x, y, z, "label"))
    df = spark.createDataFrame(rows, "year int, x double, y double, z double, s string")
    got = describe_numeric_by(df, "year").collect()
    assert [(r["year"], r["column_name"]) for r in got] == [
        (y, c) for y in (2014, 2015, 2016, None) for c in ("x", "y", "z")
    ]
    pdf = df.toPandas()
    for r in got:
        part = pdf[pdf["year"].isna()] if r["year"] is None else pdf[pdf["year"] == r["year"]]
        vs = part[r["column_name"]].astype(float).dropna().to_numpy()
        assert r["n"] == len(vs)
        if len(vs) == 0:
            assert r["mean"] is None and r["p25"] is None and r["sd"] is None
            continue
        assert math.isclose(r["mean"], vs.mean(), rel_tol=1e-12)
        assert math.isclose(r["sd"], vs.std(ddof=1), rel_tol=1e-9)
        assert math.isclose(r["p25"], np.quantile(vs, 0.25), rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(r["p75"], np.quantile(vs, 0.75), rel_tol=1e-12, abs_tol=1e-12)
        assert (r["min"], r["max"]) == (vs.min(), vs.max())
    approx = describe_numeric_by(df, "year", approx=True).collect()
    assert [(r["year"], r["column_name"], r["n"]) for r in approx] == [
        (r["year"], r["column_name"], r["n"]) for r in got
    ]
