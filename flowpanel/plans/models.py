"""The six corridor fixed-effects models of remittances on transfer costs.

Every model has the response ln(1 + amount), one effect per corridor and
the two base regressors: the sender's account ownership and
ln(1 + migrant stock). The three cost specifications are the fee ratio
with the FX margin, the fee ratio with the FX premium, and the total cost.
The control versions add access-category dummies (baseline ``Others``) and
GDP growth, inflation and deposit rate of both countries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpanel.functions.columns import log_one_plus
from flowpanel.operators.regression import (
    FixedEffectsFit,
    WithinSpec,
    fit_clustered,
    fit_leaving_out,
    fit_within_many,
    within_frame,
)
from flowpanel.plans.panel import REGION_ORIGIN, REST_ORIGIN
from flowpanel.plans.quotes import BASELINE_CATEGORY

ENTITY = "corridor_id"
RESPONSE = "y"
LOG_STOCK = "log1p_migrant_stock"
CATEGORY = "access_category"
MACRO_TERMS = (
    "gdp_growth_sender", "gdp_growth_receiver", "inflation_receiver",
    "inflation_sender", "interest_rate_receiver", "interest_rate_sender",
)
BASE_TERMS = ("account_ownership_sender", LOG_STOCK)
# Model panel columns any model reads.
MODEL_INPUT_COLUMNS = (
    ENTITY, "year", "amount", "migrant_stock", "fee_ratio", "fx_margin", "fx_premium",
    "total_cost_pct", "account_ownership_sender", CATEGORY, *MACRO_TERMS,
)


@dataclass(frozen=True)
class ModelSpec:
    name: str
    cost_terms: tuple[str, ...]
    controls: bool

    @property
    def numeric_terms(self) -> tuple[str, ...]:
        """Numeric terms in order, each once (a repeated term counts once)."""
        terms = [*self.cost_terms, *BASE_TERMS]
        if self.controls:
            terms += list(MACRO_TERMS)
        return tuple(dict.fromkeys(terms))


MODELS = {
    spec.name: spec
    for spec in (
        ModelSpec("model_fee_margin", ("fee_ratio", "fx_margin"), False),
        ModelSpec("model_fee_premium", ("fee_ratio", "fx_premium"), False),
        ModelSpec("model_total_cost", ("total_cost_pct",), False),
        ModelSpec("model_fee_margin_controls", ("fee_ratio", "fx_margin"), True),
        ModelSpec("model_fee_premium_controls", ("fee_ratio", "fx_premium"), True),
        ModelSpec("model_total_cost_controls", ("total_cost_pct",), True),
    )
}
BASIC_MODELS = ("model_fee_margin", "model_fee_premium", "model_total_cost")
CONTROL_MODELS = (
    "model_fee_margin_controls", "model_fee_premium_controls", "model_total_cost_controls",
)


def term_column(name: str) -> Column:
    if name == LOG_STOCK:
        return log_one_plus("migrant_stock")
    return F.col(name)


def complete_rows(model_panel: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows with corridor, response and every term present, before dummies.

    Columns: corridor_id, year, y, the numeric terms and, for control
    models, access_category.
    """
    terms = spec.numeric_terms
    selected = model_panel.select(
        F.col(ENTITY),
        F.col("year"),
        log_one_plus("amount").alias(RESPONSE),
        *[term_column(t).alias(t) for t in terms],
        *([F.col(CATEGORY)] if spec.controls else []),
    )
    needed = [ENTITY, RESPONSE, *terms, *([CATEGORY] if spec.controls else [])]
    return selected.dropna(subset=needed)


def _model_columns(model_panel: DataFrame, *others: str) -> DataFrame:
    """Entity, year, response, every term any model uses and the ``others``."""
    terms = dict.fromkeys(t for spec in MODELS.values() for t in spec.numeric_terms)
    return model_panel.select(
        F.col(ENTITY),
        F.col("year"),
        log_one_plus("amount").alias(RESPONSE),
        *[term_column(t).alias(t) for t in terms],
        F.col(CATEGORY),
        *others,
    )


def _in_sample(spec: ModelSpec) -> Column:
    """The model's sample over ``_model_columns``."""
    needed = [ENTITY, RESPONSE, *spec.numeric_terms, *([CATEGORY] if spec.controls else [])]
    cond = F.col(needed[0]).isNotNull()
    for c in needed[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def fit_models(
    model_panel: DataFrame, names: Sequence[str], require_df: bool = True
) -> dict[str, FixedEffectsFit]:
    """Fit the named models together, reading the panel once.

    The access categories of each control model's sample are read first (a
    list bounded by the number of access labels: they decide the dummy
    regressors); then every model's entity means and cross-products come
    from one grouped aggregate, one join and one global aggregate.
    """
    specs = [MODELS[n] for n in names]
    rows = _model_columns(model_panel)
    controls = [s for s in specs if s.controls]
    categories: dict[str, list[str]] = {}
    if controls:
        found = rows.agg(*[
            F.array_sort(F.collect_set(F.when(_in_sample(s), F.col(CATEGORY)))).alias(s.name)
            for s in controls
        ]).first()
        categories = {s.name: list(found[s.name]) for s in controls}
    values = sorted({v for vs in categories.values() for v in vs if v != BASELINE_CATEGORY})
    dummies = {v: f"__d{i}" for i, v in enumerate(values)}
    rows = rows.select(
        "*", *[(F.col(CATEGORY) == F.lit(v)).cast("double").alias(c) for v, c in dummies.items()]
    )
    within = []
    for spec in specs:
        base = list(spec.numeric_terms[: len(spec.cost_terms) + len(BASE_TERMS)])
        terms, labels = list(base), list(base)
        if spec.controls:
            for v in categories[spec.name]:
                if v != BASELINE_CATEGORY:
                    terms.append(dummies[v])
                    labels.append(f"{CATEGORY}={v}")
            terms += list(MACRO_TERMS)
            labels += list(MACRO_TERMS)
        within.append(WithinSpec(spec.name, _in_sample(spec), RESPONSE, terms, labels))
    any_sample = reduce(lambda a, b: a | b, [w.mask for w in within])
    fits = fit_within_many(rows.where(any_sample), ENTITY, within, require_df=require_df)
    return {f.model: f for f in fits}


def fit_model(model_panel: DataFrame, name: str, require_df: bool = True) -> FixedEffectsFit:
    """Fit one of the six models on its complete rows.

    Raises ``ValueError`` when the sample leaves no residual degrees of
    freedom, unless ``require_df`` is False (see ``fit_within``).
    """
    return fit_models(model_panel, [name], require_df=require_df)[name]


def sample_condition(spec: ModelSpec) -> Column:
    """True on the rows a model keeps: corridor, response and every term
    present (and, with controls, an access category)."""
    needed = [F.col(ENTITY), log_one_plus("amount"), *[term_column(t) for t in spec.numeric_terms]]
    if spec.controls:
        needed.append(F.col(CATEGORY))
    cond = needed[0].isNotNull()
    for c in needed[1:]:
        cond = cond & c.isNotNull()
    return cond


def model_samples(model_panel: DataFrame) -> DataFrame:
    """The rows each model uses: model, corridor_id, year and y.

    One pass over the panel: each row carries the names of the models that
    keep it, and is repeated once per name.
    """
    names = F.array_compact(
        F.array(*[F.when(sample_condition(spec), F.lit(name)) for name, spec in MODELS.items()])
    )
    return model_panel.select(
        F.explode(names).alias("model"),
        F.col(ENTITY),
        F.col("year"),
        log_one_plus("amount").alias(RESPONSE),
    )


def model_within_frame(model_panel: DataFrame, name: str = "model_fee_margin") -> DataFrame:
    """Corridor-demeaned response and terms of a model without controls."""
    spec = MODELS[name]
    rows = complete_rows(model_panel, spec)
    columns = [RESPONSE, *spec.numeric_terms]
    frame = within_frame(rows, ENTITY, columns)
    return frame.select(ENTITY, "year", *[f"{c}_within" for c in columns])


ORIGIN = "origin"
ORIGINS = (REGION_ORIGIN, REST_ORIGIN)
BY_ORIGIN_SCHEMA = (
    "origin string, term string, estimate double, std_error double, t_value double, "
    "p_value double, stars string, n_obs bigint, n_entities bigint, df_resid bigint, "
    "r2 double, adj_r2 double, f_stat double"
)


def fit_by_origin(model_panel: DataFrame, name: str = "model_fee_margin") -> dict[str, FixedEffectsFit]:
    """Fit a model without controls separately on each origin's rows.

    The origin follows from the sender, so every corridor lies in one
    origin and the two fits are those of a model with all slopes
    interacted with the origin. Both come from one pass (one grouped mean,
    one join, one global aggregate). An origin whose sample leaves no
    residual degrees of freedom keeps its estimates, without tests.
    """
    spec = MODELS[name]
    if spec.controls:
        raise ValueError(f"{name}: fits by origin take a model without controls")
    terms = list(spec.numeric_terms)
    rows = model_panel.select(
        F.col(ENTITY),
        F.col(ORIGIN),
        log_one_plus("amount").alias(RESPONSE),
        *[term_column(t).alias(t) for t in terms],
    )
    specs = [
        WithinSpec(origin, _in_sample(spec) & (F.col(ORIGIN) == F.lit(origin)), RESPONSE, terms, terms)
        for origin in ORIGINS
    ]
    fits = fit_within_many(rows.where(_in_sample(spec)), ENTITY, specs, require_df=False)
    return {f.model: f for f in fits}


def by_origin_table(spark: SparkSession, fits: dict[str, FixedEffectsFit]) -> DataFrame:
    """One row per origin and term: estimate, test and the fit statistics."""
    rows = [(origin, *row) for origin, fit in fits.items() for row in fit.coefficient_rows()]
    return spark.createDataFrame(rows, BY_ORIGIN_SCHEMA)


LEAVE_OUT_SCHEMA = (
    "model string, receiver_code string, term string, estimate double, full_estimate double, "
    "n_obs bigint, n_entities bigint"
)


def leave_out_receivers(model_panel: DataFrame) -> DataFrame:
    """The basic models fitted without each receiving country in turn.

    One row per model, receiver in its sample and term: the estimate without
    that receiver beside the one on the whole sample. Either is NULL where
    its fit drops the term or has no residual degrees of freedom. A corridor
    has one receiver, so all fits come from one pass over the panel.
    """
    receiver = "receiver_code"
    rows = _model_columns(model_panel, receiver)
    specs = []
    for name in BASIC_MODELS:
        terms = list(MODELS[name].numeric_terms)
        specs.append(WithinSpec(name, _in_sample(MODELS[name]), RESPONSE, terms, terms))
    rows = rows.where(reduce(lambda a, b: a | b, [s.mask for s in specs]))
    whole = fit_within_many(rows, ENTITY, specs, require_df=False)
    table = []
    for code, fits in fit_leaving_out(rows, ENTITY, specs, receiver).items():
        for full, fit in zip(whole, fits, strict=True):
            if fit.n_obs == full.n_obs:  # the receiver is not in this model's sample
                continue
            for of_all, term in zip(full.terms, fit.terms, strict=True):
                table.append((
                    fit.model, code, term.term,
                    term.estimate if fit.df_resid > 0 else None,
                    of_all.estimate if full.df_resid > 0 else None,
                    fit.n_obs, fit.n_entities,
                ))
    return model_panel.sparkSession.createDataFrame(table, LEAVE_OUT_SCHEMA)


ROBUSTNESS_SCHEMA = (
    "model string, check string, term string, estimate double, std_error double, t_value double, "
    "n_obs bigint, n_entities bigint, df_resid bigint"
)


def robustness(model_panel: DataFrame) -> DataFrame:
    """The basic models with errors that may correlate within a corridor:
    as they are (``clustered``), and with an effect for every sample year
    but the first (``year_effects``).

    One row per model, check and term; the year effects have no rows of
    their own. Dropped terms, and models without residual degrees of
    freedom, have NULL figures.
    """
    rows = _model_columns(model_panel)
    samples = {name: _in_sample(MODELS[name]) for name in BASIC_MODELS}
    years = rows.agg(*[
        F.array_sort(F.collect_set(F.when(mask, F.col("year")))).alias(name) for name, mask in samples.items()
    ]).first()
    effects = {y: f"__year_{y}" for name in BASIC_MODELS for y in years[name]}
    rows = rows.select(
        "*", *[F.col("year").eqNullSafe(y).cast("double").alias(c) for y, c in effects.items()]
    )
    checks, specs = [], []
    for name, mask in samples.items():
        terms = list(MODELS[name].numeric_terms)
        with_years = terms + [effects[y] for y in years[name][1:]]
        for check, used in (("clustered", terms), ("year_effects", with_years)):
            checks.append((check, len(terms)))
            specs.append(WithinSpec(name, mask, RESPONSE, used, used))
    fits = fit_clustered(rows.where(reduce(lambda a, b: a | b, samples.values())), ENTITY, specs)
    table = [
        (f.model, check, t.term, t.estimate, t.std_error, t.t_value, f.n_obs, f.n_entities, f.df_resid)
        for (check, n_terms), f in zip(checks, fits, strict=True)
        for t in f.terms[:n_terms]
    ]
    return model_panel.sparkSession.createDataFrame(table, ROBUSTNESS_SCHEMA)


FIT_SUMMARY_SCHEMA = (
    "model string, n_obs bigint, n_entities bigint, n_terms int, df_resid bigint, "
    "r2 double, adj_r2 double, f_stat double, dropped_terms array<string>"
)


def fit_summary(spark: SparkSession, fits: list[FixedEffectsFit]) -> DataFrame:
    """One row of fit statistics per model, with the terms it dropped."""
    rows = [
        (f.model, f.n_obs, f.n_entities, f.n_terms, f.df_resid, f.r2, f.adj_r2, f.f_stat,
         list(f.dropped_terms))
        for f in fits
    ]
    return spark.createDataFrame(rows, FIT_SUMMARY_SCHEMA)


COMPARISON_SCHEMA = (
    "term string, term_order int, "
    "m1_estimate double, m1_std_error double, m1_stars string, "
    "m2_estimate double, m2_std_error double, m2_stars string, "
    "m3_estimate double, m3_std_error double, m3_stars string"
)


def compare_models(spark: SparkSession, fits: list[FixedEffectsFit]) -> DataFrame:
    """Line up three fits by term; blank where a model lacks the term.

    A model without residual degrees of freedom reports no estimates: its terms
    keep their places, and its columns are NULL.

    Terms are ordered by first appearance through the first model's terms,
    then the second's, then the third's. The fits are already small
    (one entry per term), so the table is assembled from them directly.
    """
    if len(fits) != 3:
        raise ValueError("compare_models lines up exactly three fits")
    order: list[str] = []
    for fit in fits:
        for t in fit.terms:
            if t.term not in order:
                order.append(t.term)
    by_model = [{t.term: t for t in fit.terms} if fit.df_resid > 0 else {} for fit in fits]
    rows = []
    for pos, term in enumerate(order, start=1):
        row: list = [term, pos]
        for terms in by_model:
            t = terms.get(term)
            row += [t.estimate, t.std_error, t.stars] if t is not None else [None, None, None]
        rows.append(tuple(row))
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)
