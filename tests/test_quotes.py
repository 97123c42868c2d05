"""Typed quotes and the annual rollup: file order, NULLs and NaN."""

import math

import pytest

from flowpanel.plans import quotes as quo
from flowpanel.plans.panel import model_panel
from tests_support import quote_rows

GROUPS = [("Mobile phone", "Mobile Phone"), ("on mobile phone", "Mobile Phone"),
          ("Agent,Internet,Mobile phone", "Multiple access Point incl. mobile phone"),
          ("Agent", "Others"), ("Not available", "Others")]


@pytest.fixture
def groups(spark):
    return spark.createDataFrame(GROUPS, "access_point string, category string")


def test_rollup_follows_file_then_line_order(spark, groups):
    # One corridor in file order: the later file's quote for 2017 Q1 comes last.
    quotes = quote_rows(spark, [
        dict(line_no=10, file_name="survey_1.csv", period="2017_3Q", firm_type=None, access_point="Agent", amount=100.0, fee=10.0),
        dict(line_no=11, file_name="survey_1.csv", period="2017_4Q", firm_type="Bank", access_point=None, amount=200.0, fee=None),
        dict(line_no=1, file_name="survey_2.csv", period="2017_1Q", firm_type="Post", access_point="on mobile phone", amount=300.0, fee=20.0),
    ])
    costs = quo.annual_corridor_costs(quo.clean_quotes(quotes, groups)).collect()
    assert len(costs) == 1
    row = costs[0]
    assert row["firm_type"] is None
    assert row["access_point"] == "Agent"
    assert row["access_category"] == "Mobile Phone"
    assert row["send_amount"] == 200.0
    assert row["fee"] == 15.0
    assert math.isclose(row["mobile_share"], 1 / 3)
    assert row["multi_access_share"] == 0.0


def test_clean_quotes_types_flags_and_nan(spark, groups):
    quotes = quote_rows(spark, [
        dict(line_no=1, period="2017Q3", access_point="Kiosk", amount=0.0, fee=float("nan")),
        dict(line_no=2, period="2016_2Q", access_point="Agent,Internet,Mobile phone", amount=5.0, fee=1.0),
        dict(line_no=3, period="2016_2Q", access_point=None, amount=5.0, fee=1.0),
    ])
    rows = {r["line_no"]: r for r in quo.clean_quotes(quotes, groups).collect()}
    assert rows[1]["year"] is None and rows[1]["fee"] is None
    assert rows[1]["access_category"] == "Kiosk" and rows[1]["mobile_flag"] == 0
    assert rows[2]["year"] == 2016 and rows[2]["multi_access_flag"] == 1
    assert rows[2]["access_category"] == "Multiple access Point incl. mobile phone"
    assert rows[3]["access_category"] is None and rows[3]["mobile_flag"] == 0


def test_fee_ratio_from_rollup(spark, groups):
    quotes = quote_rows(spark, [
        dict(line_no=1, period="2017_1Q", amount=100.0, fee=10.0),
        dict(line_no=2, period="2017_2Q", amount=200.0, fee=None),
        dict(line_no=3, period="2017_3Q", amount=300.0, fee=20.0),
    ])
    costs = quo.annual_corridor_costs(quo.clean_quotes(quotes, groups))
    assert math.isclose(costs.collect()[0]["fee"] / costs.collect()[0]["send_amount"], 0.075)


def test_quote_validation_reasons(spark, groups):
    quotes = quote_rows(spark, [
        dict(line_no=1, period="2017Q3", source_code="kEN", access_point="Kiosk", amount=0.0, fee=float("nan")),
        dict(line_no=2, period="2017_1Q", source_code=None, destination_code=" UGA"),
        dict(line_no=3, period="2017_1Q", source_code="KEN0000001", destination_code="UGA", access_point="Agent"),
    ])
    got = sorted(tuple(r) for r in quo.quote_validation(quotes, groups).collect())
    assert got == [
        (1, "bad_period"), (1, "code_format"), (1, "nan_value"), (1, "unlisted_access"), (1, "zero_divisor"),
        (2, "code_format"), (2, "missing_code"),
    ]


def test_duplicate_quotes_with_nulls_and_nan(spark, scratch):
    base = dict(period="2017_1Q", firm_type=None, fee=float("nan"))
    quotes = quote_rows(spark, [
        dict(line_no=5, **base), dict(line_no=3, **base), dict(line_no=9, **base),
        dict(line_no=4, period="2017_2Q"),
    ])
    got = sorted(tuple(r) for r in quo.duplicate_quotes(quotes, scratch).collect())
    assert got == [(5, 3), (9, 3)]


def test_model_panel_guards_division_and_log(spark):
    from flowpanel.plans.panel import PANEL_COLUMNS
    from pyspark.sql import functions as F

    base = spark.createDataFrame([(1.0, 0.0, 2.0, 0.0), (1.0, 4.0, -1.0, 2.0), (2.0, 4.0, 2.0, 1.0)],
                                 "fee double, send_amount double, bank_fx_rate double, fx_rate double")
    cols = [F.col(c) if c in base.columns else F.lit(None).cast("string").alias(c) for c in PANEL_COLUMNS]
    rows = model_panel(base.select(*cols)).collect()
    assert rows[0]["fee_ratio"] is None and rows[0]["fx_premium"] is None
    assert rows[1]["fee_ratio"] == 0.25 and rows[1]["fx_premium"] is None
    assert math.isclose(rows[2]["fx_premium"], math.log(2.0))


def test_price_dispersion_single_zero_and_nan_costs(spark, groups):
    specs = [
        # Kenya -> Uganda 2017: three priced quotes and one NaN cost, which is missing.
        dict(line_no=1, cost=4.0), dict(line_no=2, cost=6.0), dict(line_no=3, cost=8.0),
        dict(line_no=4, cost=float("nan")),
        # Kenya -> Uganda 2018: one quote, so no standard deviation.
        dict(line_no=5, period="2018_1Q", cost=5.0),
        # Kenya -> Rwanda 2017: two free transfers, so no coefficient of variation.
        dict(line_no=6, destination_code="RWA", cost=0.0), dict(line_no=7, destination_code="RWA", cost=0.0),
    ]
    clean = quo.clean_quotes(quote_rows(spark, specs), groups)
    got = {(r["year"], r["receiver_code"]): r for r in quo.corridor_price_dispersion(clean).collect()}
    main = got[(2017, "UGA")]
    assert (main["priced_quotes"], main["min_total_cost_pct"], main["max_total_cost_pct"]) == (3, 4.0, 8.0)
    assert math.isclose(main["mean_total_cost_pct"], 6.0) and math.isclose(main["sd_total_cost_pct"], 2.0)
    assert math.isclose(main["cv_total_cost_pct"], 2.0 / 6.0)
    single = got[(2018, "UGA")]
    assert single["priced_quotes"] == 1 and single["sd_total_cost_pct"] is None
    free = got[(2017, "RWA")]
    assert free["sd_total_cost_pct"] == 0.0 and free["cv_total_cost_pct"] is None


def test_search_for_duplicates_moves_no_content(spark, scratch):
    quotes = quote_rows(spark, [dict(line_no=1), dict(line_no=2), dict(line_no=3, fee=0.0), dict(line_no=4, fee=-0.0)])
    assert sorted(tuple(r) for r in quo.duplicate_quotes(quotes, scratch).collect()) == [(2, 1), (4, 3)]
    assert set(spark.read.parquet(f"{scratch}/candidates").columns) == {"line_no", "digest"}


def test_unique_quotes_get_no_digest(spark, scratch, monkeypatch):
    plans = {}

    def write(df, path):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().optimizedPlan().toString()
        return write_table(df, path)

    write_table = quo.write_table
    monkeypatch.setattr(quo, "write_table", write)
    quo.duplicate_quotes(quote_rows(spark, [dict(line_no=1), dict(line_no=2)]), scratch)
    assert "sha2" not in plans["repeated"] and "sha2" in plans["candidates"]
