"""Study tables on small made-up inputs, with results worked out by hand."""

from flowpanel.plans import flow_costs, matrices, models, quarterly, reports
from flowpanel.plans import quotes as quo
from flowpanel.plans.cost_cube import cost_cube
from tests_support import quote_rows

NAN = float("nan")
FLOWS = "sender_name string, sender_code string, receiver_name string, receiver_code string, year int, amount double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def expected(*found):
    return sorted(found, key=str)


def cells(spark, *found):
    """Matrix cells given as file, sender name, sender code, receiver header and text."""
    return spark.createDataFrame(
        [(f, i, 2, *rest) for i, (f, *rest) in enumerate(found)],
        "file_name string, sheet_row bigint, sheet_col int, sender_name string, sender_code string, "
        "receiver_header string, cell_text string",
    )


def region(spark, *codes):
    return spark.createDataFrame([(c,) for c in codes], "country_code string")


def clean(spark, quotes):
    groups = spark.createDataFrame([("Agent", "Others")], "access_point string, category string")
    return quo.clean_quotes(quote_rows(spark, quotes), groups)


def test_migrant_stock_takes_both_matrices(spark):
    early, late = "bilateralmigrationmatrix20130.xlsx", "bilateralmigrationmatrix20170.xlsx"
    table = cells(
        spark, (early, "A", "AAA", "B", "12"), (late, "A", "AAA", "B", " 15.5 "), (late, "A", "AAA", "B", " 15.5 "),
        (late, "A", "AAA", "C", "-"), (late, "A", "AAA", "D", "1,234"), (late, "Notes", None, "B", "7"),
        ("bilateralremittancematrix2017.xlsx", "A", "AAA", "B", "99"),
    )
    stock = matrices.migrant_stock(matrices.matrix_edges(table))
    assert stock.columns == ["sender_name", "sender_code", "receiver_name", "year", "migrant_stock"]
    assert rows(stock) == expected(
        ("A", "AAA", "B", 2014, 12.0), ("A", "AAA", "B", 2017, 15.5), ("A", "AAA", "B", 2017, 15.5),
        ("A", "AAA", "C", 2017, None), ("A", "AAA", "D", 2017, None),
    )


def test_lookup_name_conflicts_lists_sorted_codes(spark):
    lookup = spark.createDataFrame(
        [("A", "Z1"), ("A", "B1"), ("A", "a1"), ("B", "B1"), ("C", "C1"), ("C", "C1")],
        "receiver_name string, receiver_code string",
    )
    assert rows(matrices.lookup_name_conflicts(lookup)) == [("A", ["B1", "Z1", "a1"])]


def test_cheapest_firms_count_each_firm_once(spark):
    def quote(firm, cost, **more):
        return {"line_no": 1, "firm": firm, "cost": cost, **more}

    offers = [quote("a", 9.0), quote("a", 4.0), quote("b", 4.0), quote("c", 6.0), quote("d", 10.0), quote("d", 12.0),
              quote("e", NAN), quote("f", 1.0, period="2017Q1"), quote("g", 1.0, period="2017_5Q")]
    table = quote_rows(spark, offers).toPandas()
    table["firm_name"] = [o["firm"] for o in offers]
    (row,) = quarterly.cheapest_firms(spark.createDataFrame(table, quote_rows(spark, offers).schema)).collect()
    assert tuple(row) == (2017, 1, "KEN", "UGA", 200.0, 4, "a", 4.0, 14 / 3, 6.0)


def test_matched_index_moves_with_services_priced_twice(spark):
    def quote(receiver, period, cost):
        return {"line_no": 1, "destination_code": receiver, "period": period, "cost": cost}

    table = quote_rows(spark, [
        quote("X", "2015_4Q", 5.0), quote("X", "2015_4Q", 7.0), quote("X", "2016_1Q", 9.0), quote("Y", "2016_1Q", 1.0),
        quote("X", "2016_3Q", 20.0), quote("Y", "2016_3Q", 2.0), quote("Y", "2016_4Q", 1.5),
    ])
    assert rows(quarterly.matched_cost_index(table)) == expected(
        (2015, 4, 1, 6.0, 0, None, 6.0), (2016, 1, 2, 5.0, 1, 3.0, 9.0),
        (2016, 3, 2, 11.0, 0, None, 9.0), (2016, 4, 1, 1.5, 1, -0.5, 8.5),
    )


def test_spells_end_with_a_change_or_a_gap(spark):
    def quote(receiver, period, cost):
        return {"line_no": 1, "destination_code": receiver, "period": period, "cost": cost}

    high = [quote("X", p, 9.0) for p in ("2015_3Q", "2015_4Q", "2016_1Q", "2016_3Q")]
    low = [quote("Y", p, 3.0) for p in ("2015_3Q", "2015_4Q", "2016_1Q")] + [quote("Y", "2016_3Q", 11.0)]
    assert rows(quarterly.corridor_cost_spells(quote_rows(spark, high + low))) == expected(
        ("KEN", "X", 2015, 3, 2016, 1, True, 3, 9.0), ("KEN", "X", 2016, 3, 2016, 3, False, 1, 9.0),
        ("KEN", "Y", 2015, 3, 2016, 1, False, 3, 3.0), ("KEN", "Y", 2016, 3, 2016, 3, True, 1, 11.0),
    )


def test_equal_costs_are_not_dear(spark):
    same = [{"line_no": i, "destination_code": f"R{i}", "cost": 7.1} for i in range(3)]
    assert [r.dear for r in quarterly.corridor_cost_spells(quote_rows(spark, same)).collect()] == [False] * 3


def _flows_and_costs(spark):
    flows = spark.createDataFrame([
        ("A", "AAA", "R", "RRR", 2016, 100.0), ("A", "AAA", "R", "RRR", 2016, 100.0), ("B", "BBB", "R", "RRR", 2016, 50.0),
        ("C", "CCC", "R", "RRR", 2016, None), ("D", "DDD", "R", "RRR", 2016, 10.0), ("A", "AAA", "S", "SSS", 2016, None),
        ("A", "AAA", "X", "XXX", 2016, 5.0),
    ], FLOWS)
    costs = spark.createDataFrame([
        (2016, "AAA", "RRR", 10.0), (2016, "BBB", "RRR", 4.0), (2016, "CCC", "RRR", 2.0), (2015, "DDD", "RRR", 1.0),
        (2014, "DDD", "RRR", 3.0), (2017, "DDD", "RRR", 8.0), (2016, "DDD", "RRR", None), (None, "DDD", "RRR", 9.0),
    ], "year int, sender_code string, receiver_code string, total_cost_pct double")
    return flows, costs, region(spark, "RRR", "SSS")


def test_cost_burden_weighs_costs_by_money(spark):
    burden = flow_costs.remittance_cost_burden(*_flows_and_costs(spark))
    # 100 * 10% twice and 50 * 4% were paid on 250 of 260.
    assert rows(burden) == expected(
        (2016, "RRR", 260.0, 250.0, 22.0, 8.8, 8.0, 2), (2016, "SSS", 0.0, 0.0, 0.0, None, None, 0)
    )


def test_latest_known_cost_is_never_a_later_one(spark):
    latest = flow_costs.latest_known_costs(*_flows_and_costs(spark))
    found = {(r.sender_code, r.receiver_code): tuple(r)[6:] for r in latest.collect()}
    assert latest.count() == 6
    assert found == {
        ("AAA", "RRR"): (10.0, 2016, 0), ("BBB", "RRR"): (4.0, 2016, 0), ("CCC", "RRR"): (2.0, 2016, 0),
        ("DDD", "RRR"): (1.0, 2015, 1), ("AAA", "SSS"): (None, None, None),
    }


def test_filled_years_lie_on_straight_lines(spark):
    flows = spark.createDataFrame([("A", "AAA", "R", "RRR", y, 1.0) for y in (2013, 2014, 2015, 2017, 2018)], FLOWS)
    stock = spark.createDataFrame(
        [("A", "AAA", "R", 2014, 10.0), ("A", "AAA", "R", 2014, 20.0), ("A", "AAA", "R", 2017, 30.0), ("A", "AAA", "R", 2018, NAN)],
        "sender_name string, sender_code string, receiver_name string, year int, migrant_stock double",
    )
    indicators = spark.createDataFrame(
        [("AAA", 2011, 40.0), ("AAA", 2015, 60.0), ("AAA", 2017, None)], "country_code string, year int, account_ownership double"
    )
    filled = flow_costs.panel_filled_years(flows, stock, indicators, region(spark, "RRR"))
    assert {r.year: tuple(r)[6:] for r in filled.collect()} == {
        2013: (None, False, 50.0, True), 2014: (15.0, False, 55.0, True), 2015: (20.0, True, 60.0, False),
        2017: (30.0, False, None, False), 2018: (None, False, None, False),
    }


def test_revisions_follow_the_files(spark):
    quotes = clean(spark, [
        {"line_no": 1, "file_name": "b.csv", "cost": 8.0}, {"line_no": 2, "file_name": "a.csv", "cost": 4.0},
        {"line_no": 3, "file_name": "a.csv", "cost": None}, {"line_no": 4, "file_name": "c.csv", "cost": None},
        {"line_no": 5, "file_name": "c.csv", "cost": 1.0, "period": "2012_1Q"},
    ])
    assert rows(quo.cost_revisions(quotes)) == expected(
        ("a.csv", 2017, "KEN", "UGA", 0, 2, None, 4.0, None), ("b.csv", 2017, "KEN", "UGA", 2, 3, 4.0, 6.0, 2.0),
        ("c.csv", 2017, "KEN", "UGA", 3, 4, 6.0, 6.0, 0.0), ("c.csv", 2012, "KEN", "UGA", 0, 1, None, 1.0, None),
    )


def test_cost_trends(spark):
    costs = spark.createDataFrame([
        (2014, "A", "R", 9.0), (2016, "A", "R", 5.0), (2017, "A", "R", 4.0), (2018, "A", "R", None), (None, "A", "R", 1.0),
        (2014, "B", "R", 9.0),
    ], "year int, sender_code string, receiver_code string, total_cost_pct double")
    (trend,) = quo.corridor_cost_trend(costs).collect()
    assert (trend.sender_code, trend.priced_years, trend.mean_total_cost_pct) == ("A", 3, 6.0)
    assert (trend.first_year, trend.last_year, trend.first_total_cost_pct, trend.last_total_cost_pct) == (2014, 2017, 9.0, 4.0)
    assert tuple(trend)[-1] == -5.0

    quotes = clean(spark, [
        {"line_no": 1, "firm_type": "Bank", "cost": 4.0, "margin": 1.0}, {"line_no": 2, "firm_type": "Bank", "cost": None},
        {"line_no": 3, "firm_type": None, "cost": 6.0, "margin": NAN},
    ])
    assert rows(quo.cost_by_firm_type_trend(quotes)) == expected((2017, "Bank", 2, 1, 4.0, 1.5), (2017, None, 1, 1, 6.0, None))

    panel = spark.createDataFrame(
        [("in", 2016, 4.0, 1.0), ("in", 2016, 6.0, None), ("in", 2016, None, 9.0), ("out", 2016, None, 1.0)],
        "origin string, year int, total_cost_pct double, fx_margin double",
    )
    assert rows(reports.cost_by_origin_trend(panel)) == [("in", 2016, 2, 5.0, 1.0)]


def test_model_samples_need_every_term(spark):
    names = [c for c in models.MODEL_INPUT_COLUMNS if c not in ("corridor_id", "year", "access_category")]

    def row(corridor, category="Others", **missing):
        return (corridor, 2017, category, *[missing.get(n, 1.0) for n in names])

    panel = spark.createDataFrame(
        [row("full"), row("full"), row("no premium", fx_premium=None), row("no growth", gdp_growth_sender=None),
         row("no category", category=None), row(None), row("no amount", amount=None), row("negative", amount=-1.0)],
        "corridor_id string, year int, access_category string, " + ", ".join(f"{n} double" for n in names),
    )
    found = {}
    for r in models.model_samples(panel).collect():
        assert r.year == 2017 and abs(r.y - 0.6931471805599453) < 1e-15
        found.setdefault(r.model, []).append(r.corridor_id)
    basic = ["full", "full", "no category", "no growth"]
    assert {m: sorted(c) for m, c in found.items()} == {
        "model_fee_margin": [*basic, "no premium"], "model_total_cost": [*basic, "no premium"], "model_fee_premium": basic,
        "model_fee_margin_controls": ["full", "full", "no premium"], "model_fee_premium_controls": ["full", "full"],
        "model_total_cost_controls": ["full", "full", "no premium"],
    }


def test_cost_cube_does_not_repeat_its_rows_for_every_grouping(spark):
    quotes = spark.createDataFrame(
        [(2017, "A", "B", "cash", "bank", 4.0), (2017, "A", "B", "cash", None, 6.0), (None, "C", "B", "cash", "bank", None)],
        "year int, sender_code string, receiver_code string, access_category string, firm_type string, total_cost_pct double",
    )
    found = cost_cube(quotes, region(spark, "A", "B"))
    totals = {(r.grouped_by, r.year): (r.quotes, r.priced_quotes, r.corridors, r.mean_cost_pct) for r in found.collect()
              if r.grouped_by in ("", "year")}
    assert totals == {("", None): (3, 2, 2, 5.0), ("year", 2017): (2, 2, 1, 5.0), ("year", None): (1, 0, 1, None)}
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert cost_cube(quotes, region(spark, "X")).count() == 0


def test_cost_index_does_not_repeat_its_rows_for_the_next_quarter(spark):
    table = quote_rows(spark, [{"line_no": i, "period": p, "cost": float(i)} for i, p in enumerate(["2016_4Q", "2017_1Q", "2017_3Q"])])
    found = quarterly.matched_cost_index(table)
    assert [(r.year, r.quarter, r.matched, r.matched_change) for r in found.orderBy("year", "quarter").collect()] == [
        (2016, 4, 0, None), (2017, 1, 1, 1.0), (2017, 3, 0, None),
    ]
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()
