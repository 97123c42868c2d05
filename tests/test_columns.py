"""Column functions: parsing, flags, ratios and rounding."""

import math

import pytest
from pyspark.sql import functions as F

from flowpanel.functions import columns as C


def values(spark, data, schema, expr):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_parse_decimal_tokens_and_junk(spark):
    texts = ["12", " 3.5 ", "-4e2", "+7", "-", " ", "", "NULL", "1,234", "..", "n/a", "0x1A", "1f", None, "5.", ".5"]
    got = values(spark, [(t,) for t in texts], "t string", C.parse_decimal("t"))
    assert got == [12.0, 3.5, -400.0, 7.0, None, None, None, None, None, None, None, None, None, None, None, None]


def test_missing_token_matches_after_trim(spark):
    texts = ["-", " ", "", "NULL", " - ", "x", None]
    got = values(spark, [(t,) for t in texts], "t string", C.is_missing_token("t", ("-", "", "NULL")))
    assert got == [True, True, True, True, True, False, None]


def test_year_after_prefix(spark):
    names = ["bilateralremittancematrix2015Oct2016.xlsx", "bilateralremittancematrix20x5.xlsx", "other2015.xlsx"]
    got = values(spark, [(n,) for n in names], "n string", C.year_after_prefix("n", "bilateralremittancematrix"))
    assert got == [2015, None, None]


def test_year_of_period(spark):
    periods = ["2017_3Q", "2017Q3", "abc_1Q", "2016_", None]
    got = values(spark, [(p,) for p in periods], "p string", C.year_of_period("p"))
    assert got == [2017, None, None, 2016, None]


def test_membership_flag_null_is_zero(spark):
    got = values(spark, [("Mobile phone",), ("Agent",), (None,)], "a string", C.membership_flag("a", ["Mobile phone"]))
    assert got == [1, 0, 0]


def test_nan_to_null(spark):
    got = values(spark, [(1.0,), (float("nan"),), (None,)], "x double", C.nan_to_null("x"))
    assert got == [1.0, None, None]


def test_safe_divide_and_logs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (None, 1.0), (-1.0, 1.0)], "a double, b double")
    rows = df.select(
        C.safe_divide("a", "b").alias("q"),
        C.safe_log(C.safe_divide("a", "b")).alias("l"),
        C.log_one_plus("a").alias("p"),
    ).collect()
    assert rows[0]["q"] == 0.5 and math.isclose(rows[0]["l"], math.log(0.5))
    assert rows[1]["q"] is None and rows[1]["l"] is None
    assert rows[2]["q"] is None and rows[2]["p"] is None
    assert rows[3]["l"] is None and rows[3]["p"] is None
    assert math.isclose(rows[0]["p"], math.log(2.0))


def test_round_half_even(spark):
    got = values(spark, [(6.25,), (6.35,), (0.05,)], "x double", C.round_half_even("x", 1))
    assert got[0] == 6.2


def test_corridor_id_null_when_code_missing(spark):
    got = values(spark, [("KEN", "UGA"), (None, "UGA")], "a string, b string", C.corridor_id("a", "b"))
    assert got == ["KENUGA", None]
