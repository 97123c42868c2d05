"""Reports on a hand-built 2017 panel with missing amounts and GDP."""

import pytest

from flowpanel.plans import reports as rep
from flowpanel.plans.panel import REGION_ORIGIN as SSA
from flowpanel.plans.panel import REST_ORIGIN as ROW

SCHEMA = "year int, receiver_name string, origin string, amount double, gdp_receiver double"
# Each amount is one corridor; GDP is the receiver's.
ROWS = [
    (2017, "Kenya", SSA, 10.0, 1e9), (2017, "Kenya", SSA, None, 1e9), (2017, "Kenya", ROW, 90.0, 1e9),
    (2017, "Ghana", SSA, 20.0, 5e8), (2017, "Ghana", ROW, 20.0, 5e8),
    (2017, "Togo", SSA, 8.0, 1e8), (2017, "Togo", ROW, 2.0, 1e8),
    (2017, "Somalia", SSA, None, None), (2017, "Somalia", ROW, 30.0, None),
    (2016, "Togo", SSA, 1.0, 1e8),
]


@pytest.fixture
def panel(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by_key(rows, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in rows}
    return {tuple(r[k] for k in keys): r for r in rows}


def test_received_by_origin_is_strict(panel):
    rows = by_key(rep.received_by_origin(panel).collect(), "receiver_name", "origin")
    assert rows[("Kenya", SSA)]["received"] is None
    assert rows[("Kenya", ROW)]["received"] == 90.0
    assert rows[("Ghana", SSA)]["received"] == 20.0
    assert rows[("Somalia", SSA)]["received"] is None
    # Mean of Togo 5, Ghana 20; Kenya and Somalia have a NULL and go last by name.
    ranks = {k[0]: r["receiver_rank"] for k, r in rows.items()}
    assert ranks == {"Togo": 1, "Ghana": 2, "Kenya": 3, "Somalia": 4}


def test_received_share_of_gdp_drops_missing_share(panel):
    rows = by_key(rep.received_share_of_gdp(panel).collect(), "receiver_name", "origin")
    assert pytest.approx(rows[("Kenya", SSA)]["share"]) == 0.01
    assert pytest.approx(rows[("Kenya", ROW)]["share"]) == 0.09
    assert pytest.approx(rows[("Ghana", SSA)]["share"]) == 0.04
    assert pytest.approx(rows[("Togo", SSA)]["share"]) == 0.08
    assert pytest.approx(rows[("Togo", ROW)]["share"]) == 0.02
    assert not any(k[0] == "Somalia" for k in rows)
    ranks = {k[0]: r["receiver_rank"] for k, r in rows.items()}
    assert ranks == {"Ghana": 1, "Kenya": 2, "Togo": 3}


def test_inflow_trend_sums_ignoring_nulls(panel):
    rows = by_key(rep.inflow_trend(panel).collect(), "origin", "year")
    assert rows[(SSA, 2017)]["received"] == 38.0
    assert rows[(ROW, 2017)]["received"] == 142.0
    assert rows[(SSA, 2016)]["received"] == 1.0


def test_inflow_trend_all_null_group_is_zero(spark):
    df = spark.createDataFrame([(2017, "X", SSA, None, None)], SCHEMA)
    assert rep.inflow_trend(df).collect()[0]["received"] == 0.0


def test_main_source(panel):
    rows = by_key(rep.main_source(panel).collect(), "receiver_name")
    assert (rows["Kenya"]["from_region"], rows["Kenya"]["from_rest"], rows["Kenya"]["total"]) == (10.0, 90.0, 100.0)
    assert rows["Kenya"]["main_source"] == "ROW"
    assert rows["Ghana"]["main_source"] == "ROW"  # a tie goes to the rest of the world
    assert rows["Togo"]["main_source"] == "SSA"
    assert rows["Somalia"]["from_region"] is None and rows["Somalia"]["total"] is None
    assert rows["Somalia"]["main_source"] is None
    positions = {k: r["position"] for k, r in rows.items()}
    assert positions == {"Kenya": 1, "Ghana": 2, "Togo": 3, "Somalia": 4}


def test_main_source_by_year_ranks_within_year(panel):
    rows = rep.main_source_by_year(panel).collect()
    y2016 = [r for r in rows if r["year"] == 2016]
    assert len(y2016) == 1 and y2016[0]["position"] == 1 and y2016[0]["from_rest"] is None


def test_mobile_share_and_cost_trends(spark):
    df = spark.createDataFrame(
        [(2017, SSA, 0.5, "Others", 5.0), (2017, SSA, None, None, 7.0), (2017, ROW, 1.0, None, None)],
        "year int, origin string, mobile_share double, access_category string, total_cost_pct double",
    )
    mobile = by_key(rep.mobile_share_trend(df).collect(), "year", "origin")
    assert mobile[(2017, SSA)]["mobile_share"] == 0.5 and mobile[(2017, ROW)]["mobile_share"] == 1.0
    costs = by_key(rep.cost_by_access_trend(df).collect(), "access_category", "year")
    assert costs[("Others", 2017)]["total_cost_pct"] == 5.0
    assert costs[(None, 2017)]["total_cost_pct"] == 7.0
