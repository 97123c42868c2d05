"""The regional panel and its cost coverage on hand-built tables; all values are made up."""

from flowpanel.plans import panel as pan
from flowpanel.plans import quotes as quo
from flowpanel.plans.indicators import INDICATOR_COLUMNS
from flowpanel.plans.study import Study
from tests_support import quote_rows

SSA, ROW = pan.REGION_ORIGIN, pan.REST_ORIGIN


def build(spark, **options):
    flows = spark.createDataFrame(
        [
            ("Kenya", "KEN", "Uganda", "UGA", 2017, 5.0),
            ("Kenya", "KEN", "Uganda", "UGA", 2017, None),  # a repeated key stays
            ("France", "FRA", "Uganda", "UGA", 2016, 9.0),  # nothing matches
            ("Elsewhere", None, "Uganda", "UGA", 2017, 1.0),  # a missing code matches a missing code
            ("Kenya", "KEN", "France", "FRA", 2017, 8.0),  # receivers outside the region go
            ("Kenya", "KEN", "Nowhere", None, 2017, 8.0),
        ],
        "sender_name string, sender_code string, receiver_name string, receiver_code string, year int, amount double",
    )
    stock = spark.createDataFrame(
        [
            ("Kenya", "KEN", "Uganda", 2017, 100.0),
            ("Kenya", "KEN", "Uganda", 2014, 50.0),
            ("Elsewhere", None, "Uganda", 2017, 3.0),
            ("Elsewhere", None, "Uganda", 2017, 4.0),  # two matches give two rows
        ],
        "sender_name string, sender_code string, receiver_name string, year int, migrant_stock double",
    )
    indicators = spark.createDataFrame(
        [
            (code, f"Land {code}", year, *[gdp if c == "gdp" else None for c in INDICATOR_COLUMNS])
            for code, year, gdp in (("KEN", 2017, 1.0), ("UGA", 2017, 2.0), ("FRA", 2017, 3.0))
        ],
        "country_code string, country_name string, year int, " + ", ".join(f"{c} double" for c in INDICATOR_COLUMNS),
    )
    groups = spark.createDataFrame([("Agent", "Others")], "access_point string, category string")
    quotes = quote_rows(spark, [
        {"line_no": 1, "cost": 6.0}, {"line_no": 2, "cost": 8.0},
        {"line_no": 3, "cost": 4.0, "source_code": None},
        {"line_no": 4, "cost": 9.0, "period": "2015_1Q", "source_code": "FRA"},
    ])
    region = spark.createDataFrame([("KEN",), ("UGA",)], "country_code string")
    costs = quo.annual_corridor_costs(quo.clean_quotes(quotes, groups))
    return pan.regional_panel(flows, stock, indicators, costs, region, **options)


def test_regional_panel_rows(spark):
    columns = (
        "sender_name", "year", "amount", "migrant_stock", "country_name_sender", "gdp_sender",
        "gdp_receiver", "total_cost_pct", "origin",
    )
    rows = [tuple(r) for r in build(spark).select(*columns).collect()]
    assert sorted(rows, key=str) == sorted([
        ("Kenya", 2017, 5.0, 100.0, "Land KEN", 1.0, 2.0, 7.0, SSA),
        ("Kenya", 2017, None, 100.0, "Land KEN", 1.0, 2.0, 7.0, SSA),
        ("France", 2016, 9.0, None, None, None, None, None, ROW),
        ("Elsewhere", 2017, 1.0, 3.0, None, None, 2.0, 4.0, ROW),
        ("Elsewhere", 2017, 1.0, 4.0, None, None, 2.0, 4.0, ROW),
    ], key=str)


def test_cost_coverage_counts(spark):
    rows = pan.cost_coverage(build(spark, keep_cost_marker=True)).collect()
    found = {(r["year"], r["origin"]): tuple(r)[2:] for r in rows}
    # rows, with costs, without costs, without an amount
    assert found == {(2017, SSA): (2, 2, 0, 1), (2017, ROW): (2, 2, 0, 0), (2016, ROW): (1, 0, 1, 0)}


def test_quotes_that_no_flow_can_meet_are_not_rolled_up(spark):
    study = Study(spark, "")
    study.cells = spark.createDataFrame(
        [(f"bilateral{kind}matrix{year}.xlsx", 2, 3, "Kenya", "KEN", "Uganda", "5")
         for kind, year in (("remittance", "2017"), ("remittance", "_draft"), ("migration", "2018"))],
        "file_name string, sheet_row long, sheet_col int, sender_name string, sender_code string, "
        "receiver_header string, cell_text string",
    )
    study.region = spark.createDataFrame([("KEN",), ("UGA",)], "country_code string")
    study.access_groups = spark.createDataFrame([("Agent", "Others")], "access_point string, category string")
    study.quotes = quote_rows(spark, [
        {"line_no": 1, "cost": 6.0, "period": "2017_1Q"},
        {"line_no": 2, "cost": 7.0, "period": "2018_1Q"},  # no flows in this year
        {"line_no": 3, "cost": 8.0, "period": "2017_1Q", "destination_code": "FRA"},  # outside the region
        {"line_no": 4, "cost": 9.0, "period": None},  # a missing year matches a missing year
    ])
    found = {(r.year, r.receiver_code, r.total_cost_pct) for r in study.panel_costs.collect()}
    assert found == {(2017, "UGA", 6.0), (None, "UGA", 9.0)}
    assert study.costs.count() == 4
