"""Indicator reshaping and matrix edges on hand-built rows."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowpanel.plans import indicators as ind
from flowpanel.plans import matrices as mat
from flowpanel.plans.study import Study
from flowpanel.sources import tables

YEARS = [f"yr_{y}" for y in range(1999, 2020)]
SCHEMA = "country_name string, country_code string, indicator_name string, indicator_code string, " + ", ".join(
    f"{c} double" for c in YEARS
) + ", trailing_blank string"


def indicator_row(code, name, values):
    return ("Land", code, name, "X.1", *[values.get(int(c[3:])) for c in YEARS], None)


def test_country_indicators_every_year_and_copies(spark):
    rows = [
        indicator_row("AAA", "GDP (current US$)", {1999: 5.0, 2017: 10.0}),
        indicator_row("AAA", "GDP (current US$)", {1999: 5.0, 2017: 10.0}),
        indicator_row("AAA", "Urban population (% of total)", {2017: 1.0}),
        indicator_row("BBB", "Population, total", {}),
    ]
    out = ind.country_indicators(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 40
    by = {(r["country_code"], r["year"]): r for r in out}
    assert by[("AAA", 2017)]["gdp"] == 10.0 and by[("AAA", 2016)]["gdp"] is None
    assert by[("BBB", 2005)]["population"] is None
    longer = ind.indicator_rows_long(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(longer) == 3 * 20


def test_country_indicators_conflict_raises(spark):
    rows = [
        indicator_row("AAA", "GDP (current US$)", {2017: 10.0}),
        indicator_row("AAA", "GDP (current US$)", {2017: 11.0}),
    ]
    with pytest.raises(PySparkException):
        ind.country_indicators(spark.createDataFrame(rows, SCHEMA)).collect()


def test_indicator_key_audit(spark):
    rows = [
        indicator_row("AAA", "GDP (current US$)", {2017: 10.0}),
        indicator_row("AAA", "GDP (current US$)", {2017: 10.0}),
        indicator_row("BBB", "GDP (current US$)", {2017: 1.0}),
        indicator_row("BBB", "GDP (current US$)", {2017: 2.0}),
        indicator_row("CCC", "GDP (current US$)", {}),
    ]
    out = {r["country_code"]: (r["rows"], r["distinct_rows"]) for r in
           ind.indicator_key_audit(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {"AAA": (2, 1), "BBB": (2, 2)}


CELLS = "file_name string, sheet_row bigint, sheet_col int, sender_name string, sender_code string, receiver_header string, cell_text string"


def test_edges_flows_and_lookup(spark):
    cells = spark.createDataFrame([
        ("bilateralremittancematrix2017Apr2018.xlsx", 3, 3, "Kenya", "KEN", "Uganda", "1,234"),
        ("bilateralremittancematrix2017Apr2018.xlsx", 4, 3, "Uganda", "UGA", "Congo, Dem. Rep.", " 12.5 "),
        ("bilateralremittancematrix2017Apr2018.xlsx", 5, 3, "Congo, Dem. Rep.", "COD", "Uganda", "NULL"),
        ("bilateralremittancematrix2017Apr2018.xlsx", 6, 3, "Total", None, "Uganda", "99"),
        ("bilateralremittancematrix2016_Nov2017.xlsx", 3, 4, "Kenya", "KEN", "Uganda ", "-"),
        ("bilateralmigrationmatrix20130.xlsx", 3, 3, "Kenya", "KEN", "Uganda", "500"),
    ], CELLS)
    edges = {(r["file_name"][:30], r["sheet_row"]): r for r in mat.matrix_edges(cells).collect()}
    assert len(edges) == 5
    assert edges[("bilateralmigrationmatrix20130.", 3)]["year"] == 2014
    assert edges[("bilateralremittancematrix2017A", 4)]["value"] == 12.5
    assert edges[("bilateralremittancematrix2017A", 3)]["value"] is None
    flows = mat.remittance_flows(mat.matrix_edges(cells), mat.receiver_lookup(cells)).collect()
    codes = {(r["sender_code"], r["receiver_name"]): r["receiver_code"] for r in flows}
    assert codes[("UGA", "Congo, Dem. Rep.")] == "COD"
    assert codes[("KEN", "Uganda ")] is None  # trailing space: no match
    unmatched = mat.unmatched_receivers(mat.remittance_flows(mat.matrix_edges(cells), mat.receiver_lookup(cells))).collect()
    assert [(r["receiver_name"], r["flow_rows"], r["amount_total"]) for r in unmatched] == [("Uganda ", 1, 0.0)]
    audit = {r["file_name"][:30]: r for r in mat.matrix_cell_audit(cells).collect()}
    a = audit["bilateralremittancematrix2017A"]
    assert (a["cells"], a["numeric_cells"], a["token_cells"], a["bad_cells"], a["rows_without_code"]) == (4, 2, 1, 1, 1)


def test_later_years_of_the_indicators_are_read(spark, data_root, scratch):
    rows = tables.indicator_rows(spark, f"{data_root}/sf0.001")
    rows.write.parquet(tables.table_path(scratch, "indicator_rows"))
    later = rows.withColumn("yr_2020", F.lit(7.5))
    later.write.mode("append").parquet(tables.table_path(scratch, "indicator_rows"))
    found = ind.indicator_rows_long(tables.indicator_rows(spark, scratch)).where("year = 2020 and value = 7.5")
    assert found.count() == ind.kept_indicator_rows(later).count()


def test_flows_are_not_shuffled_for_their_receiver_codes(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Far below the size of the matrix table.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        plan = Study(spark, data_dir).flows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan
