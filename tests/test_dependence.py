"""Sender importance and firm name variants on made-up tables."""

import random

import numpy as np
import pytest

from flowpanel import jobs
from flowpanel.plans.dependence import sender_importance
from flowpanel.plans.firm_names import firm_name_variants

FLOWS = "year int, sender_code string, receiver_code string, amount double"


def _by_iteration(flows, codes):
    """Importance from repeated products with the full matrix of shares."""
    place = {c: i for i, c in enumerate(codes)}
    amounts = np.zeros((len(codes), len(codes)))
    for _, sender, receiver, amount in flows:
        amounts[place[receiver], place[sender]] += amount
    inflow = amounts.sum(axis=1)
    shares = amounts / np.where(inflow > 0, inflow, 1)[:, None]
    values = np.full(len(codes), 1 / len(codes))
    for _ in range(400):
        values = 0.15 / len(codes) + 0.85 * (shares.T @ values + values[inflow == 0].sum() / len(codes))
    return dict(zip(codes, values)), inflow


def test_importance_equals_repeated_products(spark):
    rng = random.Random(5)
    codes = [f"C{i:02}" for i in range(12)]
    flows = [(2014, rng.choice(codes), rng.choice(codes[:5]), rng.random() * 9) for _ in range(60)]
    flows = [f for f in flows if f[1] != f[2]]
    unused = [
        (2014, "C01", "C01", 5.0), (2014, "WLD", "C01", 5.0), (2014, "C01", "WLD", 5.0), (2014, "C09", "C02", 0.0),
        (2014, "ZZZ", None, 4.0), (2014, "ZZZ", "C01", None), (2014, "ZZZ", "C01", float("nan")), (2017, "A", "B", 2.0),
    ]
    found = sender_importance(spark.createDataFrame(flows + unused, FLOWS)).collect()
    expected, inflow = _by_iteration(flows, sorted({c for f in flows for c in f[1:3]}))
    own = {r.country_code: r for r in found if r.year == 2014}
    assert set(own) == set(expected)
    for code, value in expected.items():
        assert own[code].importance == pytest.approx(value, rel=1e-10)
        assert own[code].sent == pytest.approx(sum(f[3] for f in flows if f[1] == code))
        assert own[code].received == pytest.approx(sum(f[3] for f in flows if f[2] == code))
    other = {r.country_code: r.importance for r in found if r.year == 2017}
    assert other["A"] > other["B"] and sum(other.values()) == pytest.approx(1)


def test_importance_on_the_raw_tables(spark, data_root):
    found = jobs.sender_importance(spark, f"{data_root}/sf0.01").toPandas()
    assert found.groupby("year")["importance"].sum().tolist() == pytest.approx([1] * found["year"].nunique())
    silent = found[found["sent"] == 0]
    lowest = found.groupby("year")["importance"].min()
    assert silent["importance"].tolist() == pytest.approx([lowest[y] for y in silent["year"]])


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, above = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
    return row[-1]


def _misspelt(rng, name, edits):
    for _ in range(edits):
        i, kind = rng.randrange(len(name) + 1), rng.randrange(3)
        name = name[:i] + (rng.choice("xyzé ") if kind else "") + name[i + (kind != 1):]
    return name


def test_every_variant_is_found(spark):
    rng = random.Random(1)
    names = {"Bank", "bank ", "BANK", "Bonk", "", " ", "Zürich Geld", "Zurich Geld", "Zuerich Geld"}
    for length in (9, 10, 19, 20, 33, 64, 121):
        name = "".join(rng.choice("abcde ") for _ in range(length))
        names |= {name, name.upper(), name.replace(" ", " \t ")}
        names |= {_misspelt(rng, name, edits) for edits in range(1, length // 10 + 3) for _ in range(3)}
    rows = [(n,) for n in names] + [("Bank",), (None,)]
    found = {(r.name_a, r.name_b): r for r in firm_name_variants(spark.createDataFrame(rows, "firm_name string")).collect()}
    clean = {n: " ".join(n.lower().split()) for n in names}
    expected = {}
    for a in names:
        for b in names:
            if a < b and (edits := _edits(clean[a], clean[b])) <= max(len(clean[a]), len(clean[b])) // 10:
                expected[a, b] = edits
    assert {pair: r.edits for pair, r in found.items()} == expected
    assert len(expected) > 50
    assert found["Bank", "bank "].quotes_a == 2


def test_parts_of_long_names_are_not_copied_to_every_task(spark):
    rng = random.Random(2)
    # Made-up names; the first two differ by one character.
    names = ["".join(rng.choice("abcde ") for _ in range(200)).strip() for _ in range(4)]
    found = firm_name_variants(spark.createDataFrame([(n,) for n in [*names, names[0] + "x"]], "firm_name string"))
    assert [(r.name_a, r.name_b) for r in found.collect()] == [(names[0], names[0] + "x")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "piece" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
