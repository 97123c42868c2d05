"""Fits of stacked models against NumPy fits with dummy variables, on made-up panels."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowpanel.operators.grouped_fits import bootstrap_within, fit_crossed, fit_poisson
from flowpanel.plans import model_checks
from flowpanel.plans.models import ORIGINS, compare_models, fit_models


def _panel(rng, n=160, entities=30, counts=False):
    """Rows of two models: ``b`` has a term that repeats another and one constant within entities."""
    entity = rng.integers(0, entities, n)
    x = rng.standard_normal((n, 2)) + 0.1 * entity[:, None]
    level = 0.5 + 0.3 * x[:, 0] - 0.2 * x[:, 1] + 0.05 * entity
    y = rng.poisson(np.exp(level)).astype(float) if counts else level + rng.standard_normal(n)
    rows = []
    for i in range(n):
        e, value, (first, second) = f"e{entity[i]}", float(y[i]), x[i].tolist()
        rows.append(("a", e, value, first, second, 0.0))
        rows.append(("b", e, value, first, 2 * first, float(entity[i])))
    return rows, entity, x, y


SCHEMA = "model string, entity string, y double, x0 double, x1 double, x2 double"


def _dummies(*groups):
    return np.hstack([(g[:, None] == np.unique(g)[None]).astype(float) for g in groups])


def _poisson_by_dummies(y, x, entity):
    """Newton's method over terms and entity effects, with errors clustered by entity."""
    design = np.hstack([x, _dummies(entity)])
    beta = np.zeros(design.shape[1])
    beta[x.shape[1]:] = np.log(y.mean())
    for _ in range(60):
        mean = np.exp(design @ beta)
        beta += np.linalg.solve(design.T @ (design * mean[:, None]), design.T @ (y - mean))
    mean = np.exp(design @ beta)
    inverse = np.linalg.inv(design.T @ (design * mean[:, None]))
    scores = np.array([(design * (y - mean)[:, None])[entity == e].sum(axis=0) for e in np.unique(entity)])
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    return beta[: x.shape[1]], errors[: x.shape[1]]


def test_poisson_equals_a_fit_with_dummies(spark):
    rows, entity, x, y = _panel(np.random.default_rng(4), counts=True)
    unused = [("a", "single", 5.0, 1.0, 2.0, 0.0), ("a", "zero", 0.0, 1.0, 3.0, 0.0), ("a", "zero", 0.0, 2.0, 1.0, 0.0)]
    fits = fit_poisson(spark.createDataFrame(rows + unused, SCHEMA), "entity")
    used = np.array([(entity == e).sum() > 1 and y[entity == e].sum() > 0 for e in entity])
    for model, terms in (("a", x), ("b", x[:, :1])):
        estimates, errors = _poisson_by_dummies(y[used], terms[used], entity[used])
        k = terms.shape[1]
        np.testing.assert_allclose(fits[model].estimates[:k], estimates, rtol=1e-7)
        np.testing.assert_allclose(fits[model].errors[:k], errors, rtol=1e-6)
        assert fits[model].estimates[k:] == [None] * (3 - k)
        assert (fits[model].n_obs, fits[model].n_entities) == (used.sum(), len(np.unique(entity[used])))


def test_poisson_without_a_finite_maximum_fails(spark):
    # The response is positive only where the term is highest, so its coefficient grows for ever.
    rows = [("a", f"e{e}", float(t == 2), float(t)) for e in range(6) for t in range(3)]
    with pytest.raises(ValueError, match="no finite maximum"):
        fit_poisson(spark.createDataFrame(rows, "model string, entity string, y double, x0 double"), "entity")


def test_crossed_effects_equal_a_fit_with_dummies(spark):
    rng = np.random.default_rng(9)
    n = 220
    year, sender, receiver = rng.integers(0, 3, n), rng.integers(0, 14, n), rng.integers(0, 5, n)
    # One sender and one receiver only deal with each other, so one of their effects follows from the other.
    year[:3], sender[:3], receiver[:3] = 0, 20, 20
    x = rng.standard_normal((n, 2))
    of_sender = (sender * 10 + year).astype(float)
    y = x @ [1.5, -0.5] + of_sender + receiver * (year + 1) + rng.standard_normal(n)
    numbers = np.column_stack([y, x[:, 0], of_sender, x[:, 1]]).tolist()
    rows = [("a", int(year[i]), f"s{sender[i]}", f"r{receiver[i]}", *numbers[i]) for i in range(n)]
    table = spark.createDataFrame(
        rows, "model string, year int, sender string, receiver string, y double, x0 double, x1 double, x2 double"
    )
    fit = fit_crossed(table, "year", "sender", "receiver")["a"]
    design = np.hstack([x, _dummies(sender * 10 + year, receiver * 10 + year)])
    solution = np.linalg.lstsq(design, y, rcond=None)[0]
    df = n - np.linalg.matrix_rank(design)
    variance = ((y - design @ solution) ** 2).sum() / df
    errors = np.sqrt(variance * np.diag(np.linalg.pinv(design.T @ design))[:2])
    assert fit.df_resid == df and fit.estimates[1] is None
    np.testing.assert_allclose([fit.estimates[0], fit.estimates[2]], solution[:2], rtol=1e-8)
    np.testing.assert_allclose([fit.errors[0], fit.errors[2]], errors, rtol=1e-7)


def test_bootstrap_equals_refits_on_weighted_entities(spark):
    rows, entity, x, y = _panel(np.random.default_rng(6), n=90, entities=12)
    fit = bootstrap_within(spark.createDataFrame(rows, SCHEMA), "entity", 40)
    design = np.hstack([x, _dummies(entity)])

    def refit(weights):
        root = np.sqrt(weights)
        return np.linalg.lstsq(design * root[:, None], y * root, rcond=None)[0][:2]

    found = []
    for r in range(1, 41):
        first = {e: hashlib.md5(f"{r}:e{e}".encode()).digest()[0] for e in np.unique(entity)}
        draws = np.array([sum(first[e] >= limit for limit in (94, 188, 235, 251)) for e in entity])
        found.append(refit(draws.astype(float)))
    assert fit["a"].replicates == [40, 40, 0] and fit["b"].replicates == [40, 0, 0]
    np.testing.assert_allclose(fit["a"].estimates[:2], refit(np.ones(len(y))), rtol=1e-8)
    np.testing.assert_allclose(fit["a"].errors[:2], np.std(found, axis=0, ddof=1), rtol=1e-7)
    np.testing.assert_allclose(fit["a"].lower[:2], np.percentile(found, 2.5, axis=0), rtol=1e-7)
    np.testing.assert_allclose(fit["a"].upper[:2], np.percentile(found, 97.5, axis=0), rtol=1e-7)


COLUMNS = (
    "corridor_id string, year int, sender_code string, receiver_code string, amount double, migrant_stock double, "
    "fee_ratio double, fx_margin double, fx_premium double, total_cost_pct double, account_ownership_sender double"
)


def _corridors(spark, rows_each):
    rng = np.random.default_rng(2)
    rows = [
        (f"S{c}R{c % 3}", 2014 + t, f"S{c}", f"R{c % 3}", float(rng.integers(0, 50)), *map(float, rng.random(6) * 5))
        for c in range(8) for t in range(rows_each)
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_models_without_degrees_of_freedom_have_no_figures(spark):
    """With one row per corridor, no model has anything to estimate from."""
    panel = _corridors(spark, 1)
    for table in (
        model_checks.poisson_models(panel), model_checks.crossed_effect_models(panel),
        model_checks.bootstrap_models(panel, replicates=3),
    ):
        rows = table.collect()
        assert {r.model for r in rows} == {"model_fee_margin", "model_fee_premium", "model_total_cost"}
        assert all(r.estimate is None and r.std_error is None for r in rows)


def test_negative_and_missing_amounts_leave_the_poisson_sample(spark):
    panel = _corridors(spark, 4)
    odd = panel.limit(2).selectExpr(*[c for c in panel.columns if c != "amount"], "-1.0 as amount")
    odd = odd.unionByName(odd.withColumn("amount", odd["amount"] * None))
    expected = model_checks.poisson_models(panel).collect()
    assert model_checks.poisson_models(panel.unionByName(odd)).collect() == expected
    assert all(r.estimate is not None and r.n_obs <= 32 for r in expected)


def test_comparison_hides_estimates_without_degrees_of_freedom(spark):
    names = ["model_fee_margin", "model_fee_premium", "model_total_cost"]
    controls = ["access_category"] + [
        f"{c}_{side}" for c in ("gdp_growth", "inflation", "interest_rate") for side in ("sender", "receiver")
    ]
    # Every corridor has one row but for one with two: a single degree of freedom, used up by the first term.
    panel = _corridors(spark, 1).unionByName(_corridors(spark, 2).where("sender_code = 'S0' and year = 2015"))
    fits = fit_models(panel.selectExpr("*", *[f"cast(null as double) as {c}" for c in controls]), names, require_df=False)
    rows = compare_models(spark, [fits[n] for n in names]).collect()
    assert [r.term for r in rows][:2] == ["fee_ratio", "fx_margin"]
    assert all(v is None for r in rows for v in r[2:])


def _rss(y, design):
    """Squared residuals and degrees of freedom of a least squares fit."""
    fitted = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    return ((y - fitted) ** 2).sum(), len(y) - np.linalg.matrix_rank(design)


def test_specification_tests_equal_fits_with_dummies(spark):
    inside = F.when(F.col("sender_code") < "S4", ORIGINS[0]).otherwise(ORIGINS[1])
    panel = _corridors(spark, 5).withColumn("origin", inside)
    rows = panel.toPandas()
    found = {(r.model, r.test): r for r in model_checks.specification_tests(panel).collect()}
    y = np.log1p(rows["amount"].to_numpy())
    x = np.column_stack([
        rows["total_cost_pct"], rows["account_ownership_sender"], np.log1p(rows["migrant_stock"]),
    ])
    corridors, years = _dummies(rows["corridor_id"].to_numpy()), _dummies(rows["year"].to_numpy())
    own = (rows["origin"] == ORIGINS[0]).to_numpy()[:, None]
    model = _rss(y, np.hstack([x, corridors]))
    for test, full, restricted in (
        ("corridor_effects", model, _rss(y, np.hstack([x, np.ones((len(y), 1))]))),
        ("year_effects", _rss(y, np.hstack([x, corridors, years])), model),
        ("origin_slopes", _rss(y, np.hstack([x * own, x * ~own, corridors])), model),
    ):
        row = found["model_total_cost", test]
        assert (row.df_full, row.df_restricted) == (full[1], restricted[1])
        np.testing.assert_allclose([row.ssr_full, row.ssr_restricted], [full[0], restricted[0]], rtol=1e-9)
        f = (restricted[0] - full[0]) / (restricted[1] - full[1]) / (full[0] / full[1])
        np.testing.assert_allclose(row.f_stat, f, rtol=1e-8)
        assert 0 < row.p_value < 1
