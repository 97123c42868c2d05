"""Within (fixed-effects) least squares against known values and an
independent dummy-variable fit with NumPy."""

import math

import numpy as np
import pytest

from flowpanel.functions.tails import f_upper_p, student_t_two_sided_p
from flowpanel.operators.regression import (
    WithinSpec,
    fit_clustered,
    fit_leaving_out,
    fit_within,
    significance_stars,
    within_frame,
)

# Unbalanced panel: four entities, one or two periods.
SMALL = [("A", 2014, 1.0, 2.0), ("A", 2017, 3.0, 5.0), ("B", 2014, 2.0, 1.0), ("B", 2017, 6.0, 9.0),
         ("C", 2014, 5.0, 4.0), ("C", 2017, 7.0, 9.0), ("D", 2014, 4.0, 7.0)]


def test_small_panel_known_values(spark):
    df = spark.createDataFrame(SMALL, "e string, t int, x double, y double")
    fit = fit_within(df, "e", "y", ["x"])
    term = fit.terms[0]
    assert (fit.n_obs, fit.n_entities, fit.df_resid) == (7, 4, 2)
    assert math.isclose(term.estimate, 2.0, rel_tol=1e-12)
    assert math.isclose(term.std_error, 0.204124, rel_tol=1e-5)
    assert math.isclose(term.t_value, 9.797959, rel_tol=1e-6)
    assert math.isclose(term.p_value, 0.010257, rel_tol=1e-4)
    assert math.isclose(fit.r2, 0.979592, rel_tol=1e-6)
    assert math.isclose(fit.adj_r2, 0.938776, rel_tol=1e-6)
    assert math.isclose(fit.f_stat, 96.0, rel_tol=1e-9)
    assert term.stars == "**"


def dummy_variable_fit(entities, X, y):
    levels = sorted(set(entities))
    D = np.array([[1.0 if e == lv else 0.0 for lv in levels] for e in entities])
    Z = np.hstack([X, D])
    beta, *_ = np.linalg.lstsq(Z, y, rcond=None)
    resid = y - Z @ beta
    df = len(y) - Z.shape[1]
    sigma2 = resid @ resid / df
    cov = sigma2 * np.linalg.inv(Z.T @ Z)
    k = X.shape[1]
    return beta[:k], np.sqrt(np.diag(cov)[:k]), df


def test_matches_dummy_variable_fit_and_drops_bad_terms(spark):
    rng = np.random.default_rng(7)
    rows = []
    for e in range(30):
        level = rng.normal(0, 5)
        for t in range(rng.integers(1, 5)):
            x1, x2 = rng.normal(), rng.normal()
            y = 1.5 * x1 - 0.5 * x2 + level + rng.normal(0, 0.3)
            # x3 is constant within the entity; x4 repeats x1 scaled.
            rows.append((f"e{e}", t, x1, x2, float(e), 3.0 * x1, y))
    df = spark.createDataFrame(rows, "e string, t int, x1 double, x2 double, x3 double, x4 double, y double")
    fit = fit_within(df, "e", "y", ["x1", "x2", "x3", "x4"])
    assert fit.dropped_terms == ["x3", "x4"]
    assert fit.terms[2].estimate is None and fit.terms[3].estimate is None

    ents = [r[0] for r in rows]
    X = np.array([[r[2], r[3]] for r in rows])
    y = np.array([r[6] for r in rows])
    beta, se, df_np = dummy_variable_fit(ents, X, y)
    assert fit.df_resid == df_np
    for i in range(2):
        assert math.isclose(fit.terms[i].estimate, beta[i], rel_tol=1e-9)
        assert math.isclose(fit.terms[i].std_error, se[i], rel_tol=1e-9)


def test_slopes_ignore_entity_constants(spark):
    shifted = [(e, t, x, y + {"A": 100.0, "B": -3.0, "C": 0.5, "D": 7.0}[e]) for e, t, x, y in SMALL]
    a = fit_within(spark.createDataFrame(SMALL, "e string, t int, x double, y double"), "e", "y", ["x"])
    b = fit_within(spark.createDataFrame(shifted, "e string, t int, x double, y double"), "e", "y", ["x"])
    assert math.isclose(a.terms[0].estimate, b.terms[0].estimate, rel_tol=1e-12)


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(SMALL, "e string, t int, x double, y double")
    a = fit_within(df.repartition(1), "e", "y", ["x"])
    b = fit_within(df.repartition(5, "t"), "e", "y", ["x"])
    assert math.isclose(a.terms[0].estimate, b.terms[0].estimate, rel_tol=1e-12)


def test_no_residual_degrees_of_freedom_raises(spark):
    df = spark.createDataFrame([("A", 1, 1.0, 2.0), ("A", 2, 2.0, 3.5), ("B", 1, 0.0, 1.0)],
                               "e string, t int, x double, y double")
    with pytest.raises(ValueError):
        fit_within(df, "e", "y", ["x"])
    fit = fit_within(df, "e", "y", ["x"], require_df=False)
    assert fit.df_resid == 0 and fit.terms[0].std_error is None and fit.adj_r2 is None


def test_within_frame_single_row_entity_gives_zero(spark):
    df = spark.createDataFrame(SMALL, "e string, t int, x double, y double")
    rows = {(r["e"], r["t"]): r for r in within_frame(df, "e", ["x", "y"]).collect()}
    assert rows[("D", 2014)]["x_within"] == 0.0
    assert rows[("A", 2014)]["x_within"] == -1.0 and rows[("A", 2017)]["y_within"] == 1.5


def test_student_t_p_values():
    # t = 2.228 with 10 degrees of freedom is the two-sided 5% point.
    assert math.isclose(student_t_two_sided_p(2.228138851986, 10), 0.05, rel_tol=1e-6)
    assert math.isclose(student_t_two_sided_p(0.0, 5), 1.0)
    # With 1 and 2 degrees of freedom the probabilities have closed forms.
    assert math.isclose(student_t_two_sided_p(3.0, 1), 1 - 2 * math.atan(3.0) / math.pi, rel_tol=1e-9)
    assert math.isclose(student_t_two_sided_p(40.0, 2), 1 - 40 / math.sqrt(1602), rel_tol=1e-9)
    assert math.isclose(f_upper_p(1.0, 6, 4), 0.5248, rel_tol=1e-9)
    assert math.isclose(f_upper_p(3.0, 2, 10), (1 + 0.6) ** -5, rel_tol=1e-9)
    assert [significance_stars(p) for p in (0.001, 0.02, 0.07, 0.5, None)] == ["***", "**", "*", "", ""]


def test_models_fitted_together_equal_fits_one_by_one(spark, data_root):
    import os

    from flowpanel.plans import models as mod
    from flowpanel.plans.study import Study

    panel = Study(spark, os.path.join(data_root, "sf0.1")).model_panel.select(*mod.MODEL_INPUT_COLUMNS).cache()
    together = mod.fit_models(panel, list(mod.MODELS), require_df=False)
    for name in ("model_fee_margin", "model_total_cost_controls"):
        alone = mod.fit_model(panel, name, require_df=False)
        assert together[name].n_obs == alone.n_obs and together[name].df_resid == alone.df_resid
        for a, b in zip(together[name].terms, alone.terms):
            assert a.term == b.term
            assert (a.estimate is None) == (b.estimate is None)
            if a.estimate is not None:
                assert math.isclose(a.estimate, b.estimate, rel_tol=1e-9, abs_tol=1e-12)
    # The basic model equals a direct fit on its complete rows.
    rows = mod.complete_rows(panel, mod.MODELS["model_fee_margin"])
    terms = list(mod.MODELS["model_fee_margin"].numeric_terms)
    direct = fit_within(rows, "corridor_id", "y", terms)
    for a, b in zip(together["model_fee_margin"].terms, direct.terms):
        assert math.isclose(a.estimate, b.estimate, rel_tol=1e-9)
        assert math.isclose(a.std_error, b.std_error, rel_tol=1e-9)
    panel.unpersist()


def test_fit_by_origin_matches_dummy_fits(spark):
    from flowpanel.plans.models import ORIGINS, by_origin_table, fit_by_origin

    rng = np.random.default_rng(21)
    rows = []
    for c in range(30):
        origin = ORIGINS[c % 2]
        for year in range(2014, 2014 + 1 + c % 4):
            fee, margin = float(rng.uniform(0.01, 0.1)), float(rng.uniform(0.5, 5.0))
            account, stock = float(rng.uniform(10, 90)), float(rng.uniform(0, 5000))
            slope = 2.0 if origin == ORIGINS[0] else -1.0
            amount = math.expm1(3.0 + slope * fee * 10 + 0.1 * margin + 0.01 * account + rng.normal(0, 0.3))
            rows.append((f"C{c:02d}", origin, year, amount, stock, fee, margin, account))
    # A row with a missing term leaves the sample.
    rows.append(("C00", ORIGINS[0], 2020, 5.0, 1.0, None, 1.0, 1.0))
    df = spark.createDataFrame(
        rows,
        "corridor_id string, origin string, year int, amount double, migrant_stock double, "
        "fee_ratio double, fx_margin double, account_ownership_sender double",
    )
    fits = fit_by_origin(df)
    for origin in ORIGINS:
        part = [r for r in rows if r[1] == origin and r[5] is not None]
        X = np.array([[r[5], r[6], r[7], math.log1p(r[4])] for r in part])
        y = np.array([math.log1p(r[3]) for r in part])
        beta, se, _ = dummy_variable_fit([r[0] for r in part], X, y)
        fit = fits[origin]
        assert fit.n_obs == len(part)
        for term, b, e in zip(fit.terms, beta, se):
            assert math.isclose(term.estimate, b, rel_tol=1e-7, abs_tol=1e-9)
            assert math.isclose(term.std_error, e, rel_tol=1e-6)
    table = by_origin_table(spark, fits)
    assert table.count() == 8
    assert set(table.columns) >= {"origin", "term", "estimate", "std_error", "stars", "df_resid"}


def test_fits_without_one_part_match_fits_on_the_other_rows(spark):
    rng = np.random.default_rng(12)
    rows = []
    for e in range(24):
        level = rng.normal(0, 5)
        for _ in range(3):
            x1, x2 = rng.normal(), rng.normal()
            # x2 varies in part "c" only, so it is dropped where that part is left out.
            x2 = x2 if e % 3 == 2 else float(e)
            rows.append((f"e{e}", "abc"[e % 3], x1, x2, 2 * x1 - x2 + level + rng.normal()))
    df = spark.createDataFrame(rows, "e string, part string, x1 double, x2 double, y double")
    fits = fit_leaving_out(df, "e", [WithinSpec("m", None, "y", ["x1", "x2"], ["x1", "x2"])], "part")
    assert sorted(fits) == ["a", "b", "c"]
    for part, (fit,) in fits.items():
        alone = fit_within(df.where(df["part"] != part), "e", "y", ["x1", "x2"])
        assert (fit.n_obs, fit.n_entities, fit.df_resid) == (48, 16, alone.df_resid)
        assert fit.dropped_terms == alone.dropped_terms == (["x2"] if part == "c" else [])
        for a, b in zip(fit.terms, alone.terms, strict=True):
            assert (a.estimate is None) == (b.estimate is None)
            if a.estimate is not None:
                assert math.isclose(a.estimate, b.estimate, rel_tol=1e-9)
                assert math.isclose(a.std_error, b.std_error, rel_tol=1e-9)


def test_leaving_out_the_only_part_leaves_no_rows(spark):
    df = spark.createDataFrame([("a", "p", 1.0, 2.0), ("a", "p", 2.0, 3.0)], "e string, part string, x double, y double")
    (fit,) = fit_leaving_out(df, "e", [WithinSpec("m", None, "y", ["x"], ["x"])], "part")["p"]
    assert (fit.n_obs, fit.n_entities, fit.terms[0].estimate) == (0, 0, None)


def test_clustered_errors_match_numpy(spark):
    rng = np.random.default_rng(21)
    entities = np.repeat(np.arange(20), rng.integers(1, 6, 20))
    X = rng.normal(size=(len(entities), 2))
    y = X @ [1.0, -2.0] + entities + rng.normal(size=20)[entities] * X[:, 0]
    rows = [(int(e), float(a), float(b), 3.0, float(v)) for e, (a, b), v in zip(entities, X, y, strict=True)]
    df = spark.createDataFrame(rows, "e int, a double, b double, constant double, y double")
    terms = ["a", "constant", "b"]
    (fit,) = fit_clustered(df, "e", [WithinSpec("m", None, "y", terms, terms)])

    own = entities[:, None] == np.arange(20)
    centre = lambda v: v - (own @ (own.T @ v / own.sum(0).reshape(-1, *[1] * (v.ndim - 1))))
    Xw, yw = centre(X), centre(y)
    beta = np.linalg.solve(Xw.T @ Xw, Xw.T @ yw)
    scores = own.T @ (Xw * (yw - Xw @ beta)[:, None])
    inverse = np.linalg.inv(Xw.T @ Xw)
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    assert fit.terms[1].estimate is None and fit.terms[1].std_error is None
    for term, b, e in zip((fit.terms[0], fit.terms[2]), beta, errors, strict=True):
        assert math.isclose(term.estimate, b, rel_tol=1e-9)
        assert math.isclose(term.std_error, e, rel_tol=1e-9)
        assert math.isclose(term.t_value, b / e, rel_tol=1e-9)


def test_control_model_matches_dummy_variable_fit(spark):
    from flowpanel.plans import models as mod

    rng = np.random.default_rng(33)
    categories = ["Others", "Mobile Phone", "Agent"]
    rows, used = [], []
    for c in range(40):
        for year in range(2014, 2018):
            category = None if (c + year) % 13 == 0 else categories[int(rng.integers(3))]
            cost, account, stock, *macro = rng.uniform(1, 9, 9).tolist()
            effect = {"Mobile Phone": -1.0, "Agent": 0.5}.get(category, 0.0)
            y = 5 + c / 10 - 0.2 * cost + effect + 0.1 * macro[0] + float(rng.normal(0, 0.1))
            row = dict.fromkeys(mod.MODEL_INPUT_COLUMNS, 1.0) | dict(zip(mod.MACRO_TERMS, macro, strict=True))
            rows.append(row | {
                "corridor_id": f"C{c:02d}", "year": year, "amount": math.expm1(y), "migrant_stock": stock,
                "total_cost_pct": cost, "account_ownership_sender": account, "access_category": category,
            })
            if category is not None:  # rows without a category leave the sample
                dummies = [float(category == "Agent"), float(category == "Mobile Phone")]
                used.append((f"C{c:02d}", y, [cost, account, math.log1p(stock), *dummies, *macro]))
    kinds = {"corridor_id": "string", "access_category": "string", "year": "int"}
    schema = ", ".join(f"{c} {kinds.get(c, 'double')}" for c in mod.MODEL_INPUT_COLUMNS)
    df = spark.createDataFrame([tuple(r[c] for c in mod.MODEL_INPUT_COLUMNS) for r in rows], schema)
    fit = mod.fit_model(df, "model_total_cost_controls")
    assert [t.term for t in fit.terms] == [
        "total_cost_pct", "account_ownership_sender", "log1p_migrant_stock",
        "access_category=Agent", "access_category=Mobile Phone", *mod.MACRO_TERMS,
    ]
    entities, y, X = zip(*used, strict=True)
    beta, errors, df_resid = dummy_variable_fit(entities, np.array(X), np.array(y))
    assert (fit.n_obs, fit.df_resid) == (len(used), df_resid)
    for term, b, e in zip(fit.terms, beta, errors, strict=True):
        assert math.isclose(term.estimate, b, rel_tol=1e-7, abs_tol=1e-10)
        assert math.isclose(term.std_error, e, rel_tol=1e-6)
