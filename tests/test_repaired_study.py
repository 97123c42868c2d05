"""The repaired study on raw tables made up for the test, with one fault of each kind."""

import pytest
from pyspark.sql import functions as F

from flowpanel import jobs
from flowpanel.plans.repaired_study import OriginalStudy, RepairedStudy, compare_panels, without_group_commas
from flowpanel.sources import tables
from tests_support import quote_rows

FLOWS, STOCK = "bilateralremittancematrix2017.xlsx", "bilateralmigrationmatrix20170.xlsx"


@pytest.fixture
def raw(spark, scratch, data_root):
    def save(name, df):
        df.write.parquet(tables.table_path(scratch, name))

    cells = [
        (FLOWS, 1, 2, "Kenya", "KEN", "Uganda", "1,234.5"), (FLOWS, 1, 3, "Kenya", "KEN", "kenya ", "10"),
        (FLOWS, 2, 2, "Uganda", "UGA", "Uganda", "7"), (FLOWS, 2, 3, "Uganda", "UGA", "kenya ", "1,2"),
        (STOCK, 2, 3, "Uganda", "UGA", "kenya ", "5,000"),
    ]
    save(tables.MATRIX_CELLS, spark.createDataFrame(cells, tables.SCHEMAS[tables.MATRIX_CELLS]))
    quotes = quote_rows(spark, [
        {"line_no": 1, "cost": 4.0}, {"line_no": 2, "cost": 4.0}, {"line_no": 3, "cost": 10.0, "period": "2017Q2"},
        {"line_no": 4, "cost": 16.0, "source_code": " ken"},
    ])
    save(tables.PRICE_QUOTES, quotes)
    save(tables.REGION_MEMBERS, spark.createDataFrame(
        [("KEN", "Region"), ("UGA", "Region")], tables.SCHEMAS[tables.REGION_MEMBERS]))
    save(tables.ACCESS_POINT_GROUPS, spark.createDataFrame(
        [("Agent", "Others")], tables.SCHEMAS[tables.ACCESS_POINT_GROUPS]))
    save(tables.INDICATOR_ROWS, tables.indicator_rows(spark, f"{data_root}/sf0.001"))
    return scratch


def test_every_fault_is_repaired(spark, raw):
    found = {(r.measure, r.year, r.origin): (r.original, r.repaired, r.change)
             for r in jobs.study_repaired(spark, raw).collect()}
    origin = next(o for _, _, o in found if o)
    assert found["rows", 2017, origin] == (2, 4, 2)
    assert found["received", 2017, origin] == (7, 1251.5, 1244.5)
    assert found["priced_rows", 2017, origin] == (1, 1, 0)
    assert found["mean_cost_pct", 2017, origin] == (4, 10, 6)
    estimates = {key: values for key, values in found.items() if "." in key[0]}
    assert len(estimates) == 11 and set(estimates.values()) == {(None, None, None)}
    assert len(found) == 15
    stock = RepairedStudy(spark, raw).stock.collect()
    assert [(r.receiver_name, r.migrant_stock) for r in stock] == [("Kenya", 5000)]


def test_what_no_repair_changes_is_computed_once(spark, raw):
    original = OriginalStudy(spark, raw)
    repaired = RepairedStudy(spark, raw, original)
    for name in ("lookup", "indicators"):
        files = getattr(repaired, name).inputFiles()
        assert files and files == getattr(original, name).inputFiles()
        assert not any(raw in file for file in files)


def test_only_whole_groups_lose_their_commas(spark):
    texts = [" 1,234 ", "-12,345,678.25", "1,23", "1234,567", "1,234,", "a,bcd", None]
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(without_group_commas(F.col("t")))
    assert [r[0] for r in read.collect()] == [" 1234 ", "-12345678.25", *texts[2:]]


def test_a_group_of_one_panel_only(spark):
    schema = "year int, origin string, amount double, total_cost_pct double"
    one = spark.createDataFrame([(None, "a", None, None)], schema)
    other = spark.createDataFrame([(2017, "a", 3.0, 2.0)], schema)
    found = {tuple(r) for r in compare_panels(one, other).collect()}
    assert found == {
        ("rows", None, "a", 1, 0), ("received", None, "a", 0, 0), ("priced_rows", None, "a", 0, 0),
        ("mean_cost_pct", None, "a", None, None), ("rows", 2017, "a", 0, 1), ("received", 2017, "a", 0, 3),
        ("priced_rows", 2017, "a", 0, 1), ("mean_cost_pct", 2017, "a", None, 2),
    }
