"""Other ways to fit the basic models, to see whether their results hold."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpanel.functions.columns import log_one_plus
from flowpanel.functions.tails import f_upper_p
from flowpanel.operators.grouped_fits import bootstrap_within, fit_crossed, fit_poisson
from flowpanel.operators.regression import WithinSpec, fit_within_many
from flowpanel.plans.models import BASIC_MODELS, ENTITY, MODELS, ORIGIN, ORIGINS, RESPONSE, term_column

REPLICATES = 499

POISSON_SCHEMA = (
    "model string, term string, estimate double, std_error double, n_obs bigint, n_entities bigint"
)
CROSSED_SCHEMA = (
    "model string, term string, estimate double, std_error double, n_obs bigint, df_resid bigint"
)
BOOTSTRAP_SCHEMA = (
    "model string, term string, estimate double, std_error double, lower double, upper double, "
    "replicates bigint"
)
SPECIFICATION_SCHEMA = (
    "model string, test string, ssr_full double, ssr_restricted double, df_full bigint, "
    "df_restricted bigint, f_stat double, p_value double"
)


def _basic_terms(without: Sequence[str] = ()) -> dict[str, list[str]]:
    return {name: [t for t in MODELS[name].numeric_terms if t not in without] for name in BASIC_MODELS}


def _stacked(
    model_panel: DataFrame, response: Column, terms: Mapping[str, Sequence[str]], keys: Sequence[str]
) -> DataFrame:
    """One row per model and row of its sample: ``model``, the keys, the
    response ``y`` and the terms in order. Rows where any of them is NULL are
    not in the sample."""
    width = max(map(len, terms.values()))
    entries = []
    for model, names in terms.items():
        values = [term_column(t) for t in names]
        complete = reduce(lambda a, b: a & b, [v.isNotNull() for v in (response, *map(F.col, keys), *values)])
        padded = [*values, *[F.lit(0.0)] * (width - len(values))]
        entries.append(F.when(complete, F.struct(
            F.lit(model).alias("model"), response.alias("y"), *[v.alias(f"x{i}") for i, v in enumerate(padded)]
        )))
    return model_panel.select(*keys, F.inline(F.array_compact(F.array(*entries))))


def poisson_models(model_panel: DataFrame) -> DataFrame:
    """The basic models as Poisson regressions of unlogged amounts.

    One row per model and term, with errors that allow for correlation within
    a corridor. Rows with a negative amount are left out.
    """
    terms = _basic_terms()
    amount = F.when(F.col("amount") >= 0, F.col("amount"))
    fits = fit_poisson(_stacked(model_panel, amount, terms, [ENTITY]), ENTITY)
    table = []
    for model, names in terms.items():
        fit = fits.get(model)
        for i, term in enumerate(names):
            table.append(
                (model, term, fit.estimates[i], fit.errors[i], fit.n_obs, fit.n_entities) if fit
                else (model, term, None, None, 0, 0)
            )
    return model_panel.sparkSession.createDataFrame(table, POISSON_SCHEMA)


def crossed_effect_models(model_panel: DataFrame) -> DataFrame:
    """The basic models with sender-year and receiver-year effects instead of
    corridor effects. The sender's account ownership is one value per sender
    and year, so these effects absorb it and it is no term here."""
    terms = _basic_terms(without=["account_ownership_sender"])
    keys = ["year", "sender_code", "receiver_code"]
    fits = fit_crossed(_stacked(model_panel, log_one_plus("amount"), terms, keys), *keys)
    table = []
    for model, names in terms.items():
        fit = fits.get(model)
        for i, term in enumerate(names):
            table.append(
                (model, term, fit.estimates[i], fit.errors[i], fit.n_obs, fit.df_resid) if fit
                else (model, term, None, None, 0, 0)
            )
    return model_panel.sparkSession.createDataFrame(table, CROSSED_SCHEMA)


def bootstrap_models(model_panel: DataFrame, replicates: int = REPLICATES) -> DataFrame:
    """The basic models with intervals from redrawn corridors."""
    terms = _basic_terms()
    fits = bootstrap_within(_stacked(model_panel, log_one_plus("amount"), terms, [ENTITY]), ENTITY, replicates)
    table = []
    for model, names in terms.items():
        fit = fits.get(model)
        for i, term in enumerate(names):
            table.append(
                (model, term, fit.estimates[i], fit.errors[i], fit.lower[i], fit.upper[i], fit.replicates[i])
                if fit else (model, term, None, None, None, None, 0)
            )
    return model_panel.sparkSession.createDataFrame(table, BOOTSTRAP_SCHEMA)


def specification_tests(model_panel: DataFrame) -> DataFrame:
    """F tests of the basic models against fits with fewer or more effects.

    ``corridor_effects`` tests the model against one common intercept,
    ``year_effects`` adds an effect per sample year to it, and
    ``origin_slopes`` gives every term a coefficient of its own for senders
    inside and outside the region. One row per model and test. The statistic
    is NULL where a fit leaves no degrees of freedom, or where the two fits
    differ in none.
    """
    terms = _basic_terms()
    samples = {name: _complete(names) for name, names in terms.items()}
    columns = dict.fromkeys(t for names in terms.values() for t in names)
    rows = model_panel.select(
        ENTITY, "year", ORIGIN, log_one_plus("amount").alias(RESPONSE), *[term_column(t).alias(t) for t in columns]
    ).where(reduce(lambda a, b: a | b, samples.values()))
    years = rows.agg(*[
        F.array_sort(F.collect_set(F.when(mask, F.col("year")))).alias(name) for name, mask in samples.items()
    ]).first()
    effects = {year: f"__year_{year}" for name in terms for year in years[name]}
    rows = rows.select(
        "*", F.lit("all").alias("__all"), *[(F.col("year") == y).cast("double").alias(c) for y, c in effects.items()]
    )
    specs = []
    for name, names in terms.items():
        with_years = names + [effects[year] for year in years[name][1:]]
        specs.append(WithinSpec(name, samples[name], RESPONSE, names, names))
        specs.append(WithinSpec(name, samples[name], RESPONSE, with_years, with_years))
        specs += [WithinSpec(name, samples[name] & (F.col(ORIGIN) == o), RESPONSE, names, names) for o in ORIGINS]
    by_corridor = iter(fit_within_many(rows, ENTITY, specs, require_df=False))
    pooled_specs = [WithinSpec(name, samples[name], RESPONSE, names, names) for name, names in terms.items()]
    table = []
    for pooled in fit_within_many(rows, "__all", pooled_specs, require_df=False):
        model, with_years, *origins = (next(by_corridor) for _ in range(2 + len(ORIGINS)))
        # The origin follows from the corridor, so the fits by origin are one fit with separate slopes.
        by_origin = (sum(f.ssr for f in origins), sum(f.df_resid for f in origins))
        own = (model.ssr, model.df_resid)
        for test, full, restricted in (
            ("corridor_effects", own, (pooled.ssr, pooled.df_resid)),
            ("year_effects", (with_years.ssr, with_years.df_resid), own),
            ("origin_slopes", by_origin, own),
        ):
            table.append((model.model, test, full[0], restricted[0], full[1], restricted[1], *_f_test(full, restricted)))
    return model_panel.sparkSession.createDataFrame(table, SPECIFICATION_SCHEMA)


def _complete(terms: Sequence[str]) -> Column:
    """True on rows with a corridor, the response and all terms."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (ENTITY, RESPONSE, *terms)])


def _f_test(full: tuple[float, int], restricted: tuple[float, int]) -> tuple[float | None, float | None]:
    """F statistic and its probability for two fits, each given by squared residuals and degrees of freedom."""
    between = restricted[1] - full[1]
    if full[1] <= 0 or between <= 0 or full[0] <= 0:
        return None, None
    f = (restricted[0] - full[0]) / between / (full[0] / full[1])
    return f, f_upper_p(f, between, full[1])
