"""Expected flows and cost drivers against NumPy, on made-up tables."""

import numpy as np
import pytest

from flowpanel.plans import cost_drivers as drivers
from flowpanel.plans.expected_flows import expected_flows

STOCK = "sender_name string, sender_code string, receiver_name string, year int, migrant_stock double"
FLOWS = "sender_name string, sender_code string, receiver_name string, receiver_code string, year int, amount double"


def test_expected_flows_keep_the_totals_of_both_sides(spark):
    rng = np.random.default_rng(7)
    amount, stock = rng.random((2, 9, 5)) * 100
    amount[rng.random((9, 5)) < 0.3] = 0
    amount[8, 1:] = 0  # a sender with one receiver
    cells = [(s, r) for s in range(9) for r in range(5)]
    flows = [(f"s{s}", f"S{s}", f"r{r}", f"R{r}", 2014, float(amount[s, r])) for s, r in cells]
    flows += [("w", "WLD", "r1", "R1", 2014, 9.0), ("s1", "S1", "x", "XX", 2014, 9.0), ("s1", "S1", "r1", "R1", 2015, 9.0)]
    stocks = [(f"s{s}", f"S{s}", f"r{r}", 2014, float(stock[s, r]) / 2) for s, r in cells for _ in range(2)]
    stocks += [("s1", "S1", "r1", 2014, None), ("w", "WLD", "r1", 2014, 5.0)]
    region = spark.createDataFrame([(f"R{r}",) for r in range(5)], "country_code string")
    found = expected_flows(spark.createDataFrame(flows, FLOWS), spark.createDataFrame(stocks, STOCK), region).collect()

    expected = np.where(amount > 0, stock, 0.0)
    for _ in range(3000):
        expected *= amount.sum(axis=1, keepdims=True) / expected.sum(axis=1, keepdims=True)
        expected *= amount.sum(axis=0) / expected.sum(axis=0)
    assert len(found) == (amount > 0).sum()
    for row in found:
        s, r = int(row.sender_code[1]), int(row.receiver_code[1])
        assert row.expected_amount == pytest.approx(expected[s, r], rel=1e-7)
        assert row.migrant_stock == pytest.approx(stock[s, r])
        assert row.ratio == pytest.approx(row.amount / row.expected_amount)


def test_no_flows_no_expectations(spark):
    region = spark.createDataFrame([("R",)], "country_code string")
    assert expected_flows(spark.createDataFrame([], FLOWS), spark.createDataFrame([], STOCK), region).count() == 0


def test_cost_drivers_equal_a_fit_with_dummies(spark):
    rng = np.random.default_rng(3)
    n = 300
    market, firm, access = rng.integers(0, 20, n), rng.integers(0, 3, n), rng.integers(0, 3, n)
    cost = 5 + market + 2.0 * (firm == 1) - (access == 0) + rng.standard_normal(n)
    labels = ("Mobile Phone", "Others", "other")
    rows = [
        (2015, None if m == 3 else f"S{m}", "R", 200.0, float(c), f"f{f}", "cash", labels[a], "fast", f"same {f}", "x", "y")
        for m, f, a, c in zip(market, firm, access, cost)
    ]
    unused = [(2015, "S1", "R", 200.0, None, *rows[0][5:]), (2015, "S1", "R", 200.0, 3.0, None, *rows[0][6:])]
    columns = [*drivers.MARKET_KEYS, "total_cost_pct", *drivers.ATTRIBUTES]
    table = spark.createDataFrame(
        rows + unused, ", ".join(f"{c} {'int' if c == 'year' else 'double' if c in columns[3:5] else 'string'}" for c in columns)
    )
    found = {(r.attribute, r.value): r for r in drivers.cost_drivers(table).collect()}

    design = np.column_stack([firm == 1, firm == 2, access == 0, access == 2, market[:, None] == np.unique(market)]).astype(float)
    solution = np.linalg.lstsq(design, cost, rcond=None)[0]
    df = n - design.shape[1]
    variance = ((cost - design @ solution) ** 2).sum() / df
    errors = np.sqrt(variance * np.diag(np.linalg.inv(design.T @ design)))
    keys = [("firm_type", "f1"), ("firm_type", "f2"), ("access_category", "Mobile Phone"), ("access_category", "other")]
    for i, key in enumerate(keys):
        assert found[key].estimate == pytest.approx(solution[i], rel=1e-8)
        assert found[key].std_error == pytest.approx(errors[i], rel=1e-8)
    for baseline in (("firm_type", "f0"), ("access_category", "Others"), ("speed", "fast"), ("transparent", "same 0")):
        assert (found[baseline].estimate, found[baseline].std_error) == (0.0, None)
    assert found["transparent", "same 1"].estimate is None  # follows from the firm type
    assert found["firm_type", "f1"].quotes == (firm == 1).sum()
    assert {(r.n_obs, r.df_resid) for r in found.values()} == {(n, df)}
