"""Fixed-effects (within) least squares on Spark.

The within estimator removes one effect per entity by subtracting each
entity's mean from the response and every regressor, then fits least
squares without an intercept. All work that grows with the rows runs on
Spark:

1. One grouped aggregate gives each entity's row count and means (partial
   aggregation first, so a hot entity is combined map-side).
2. The rows are joined back to their entity's means (an equi-join on the
   entity) and demeaned.
3. One global aggregate gives N, the K x K cross-product matrix, the
   cross-products with the response, the response's sum of squares and
   each regressor's raw sum of squares; counting the entity means gives n.

Only that aggregate row (O(K^2) numbers) reaches the driver, where the
K x K system is solved. Terms without within variation, or collinear with
earlier terms, are dropped in term order. Degrees of freedom are
N - n - K, counting the n absorbed entity effects.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpanel.functions.tails import student_t_two_sided_p

# A term whose within sum of squares is below this share of its raw sum of
# squares has no within variation.
WITHIN_VARIATION_TOL = 1e-10
# A term whose scaled residual variance, after projecting on the kept
# earlier terms, is below this is collinear with them.
COLLINEARITY_TOL = 1e-8

COEFFICIENT_SCHEMA = (
    "term string, estimate double, std_error double, t_value double, p_value double, "
    "stars string, n_obs bigint, n_entities bigint, df_resid bigint, r2 double, "
    "adj_r2 double, f_stat double"
)


def significance_stars(p: float | None) -> str:
    """'***' below 0.01, '**' below 0.05, '*' below 0.1, else ''."""
    if p is None or math.isnan(p):
        return ""
    if p < 0.01:
        return "***"
    if p < 0.05:
        return "**"
    if p < 0.1:
        return "*"
    return ""


@dataclass
class TermResult:
    term: str
    estimate: float | None = None
    std_error: float | None = None
    t_value: float | None = None
    p_value: float | None = None

    @property
    def stars(self) -> str:
        return significance_stars(self.p_value)


@dataclass
class FixedEffectsFit:
    """Result of a within fit: one entry per requested term, in term order,
    with ``None`` estimates for dropped terms, and the fit statistics."""

    model: str
    terms: list[TermResult]
    n_obs: int
    n_entities: int
    df_resid: int
    r2: float | None
    adj_r2: float | None
    f_stat: float | None
    dropped_terms: list[str] = field(default_factory=list)
    ssr: float = 0.0

    @property
    def n_terms(self) -> int:
        return len(self.terms) - len(self.dropped_terms)

    def coefficient_rows(self) -> list[tuple]:
        return [
            (
                t.term, t.estimate, t.std_error, t.t_value, t.p_value, t.stars,
                self.n_obs, self.n_entities, self.df_resid, self.r2, self.adj_r2, self.f_stat,
            )
            for t in self.terms
        ]

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per term with its estimate, test and the fit statistics."""
        return spark.createDataFrame(self.coefficient_rows(), COEFFICIENT_SCHEMA)


def within_frame(
    sample: DataFrame, entity: str, columns: Sequence[str], suffix: str = "_within"
) -> DataFrame:
    """Each column minus its entity's mean, keeping the entity and any other
    columns of ``sample``. An entity with one row gives zeros.

    The means come from a grouped aggregate joined back on the entity, so a
    large entity is combined map-side instead of being gathered by a window.
    """
    means = sample.groupBy(entity).agg(
        *[F.avg(F.col(c)).alias(f"__mean_{i}") for i, c in enumerate(columns)]
    )
    joined = sample.join(means, entity, "inner")
    demeaned = [
        (F.col(c) - F.col(f"__mean_{i}")).alias(f"{c}{suffix}") for i, c in enumerate(columns)
    ]
    others = [c for c in sample.columns if c not in columns]
    return joined.select(*others, *demeaned)


def _quoted(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _struct_of(fields: Sequence[tuple[str, str]]) -> Column:
    """One struct column of named SQL expressions."""
    body = ", ".join(f"'{name}', {sql}" for name, sql in fields)
    return F.expr(f"named_struct({body})")


@dataclass
class WithinSpec:
    """One model for ``fit_within_many``: its sample (a boolean column, or
    None for every row), response, term columns and term labels."""

    model: str
    mask: Column | None
    response: str
    terms: list[str]
    labels: list[str]


def fit_within(
    sample: DataFrame,
    entity: str,
    response: str,
    terms: Sequence[str],
    labels: Sequence[str] | None = None,
    model: str = "model",
    require_df: bool = True,
) -> FixedEffectsFit:
    """Fit ``response ~ terms`` with one fixed effect per ``entity``.

    ``sample`` must hold complete rows only (no NULL in the entity, the
    response or a term). ``labels`` name the terms in the result (default:
    the column names). Raises ``ValueError`` when no residual degrees of
    freedom are left, unless ``require_df`` is False: then the estimates
    are kept and every statistic that needs residual degrees of freedom
    (standard errors, tests, adjusted R^2, F) is None.
    """
    labels = list(labels) if labels is not None else list(terms)
    spec = WithinSpec(model, None, response, list(terms), labels)
    return fit_within_many(sample, entity, [spec], require_df=require_df)[0]


def fit_within_many(
    rows: DataFrame,
    entity: str,
    specs: Sequence[WithinSpec],
    require_df: bool = True,
) -> list[FixedEffectsFit]:
    """Fit several within models over one table in a single pass.

    Each model's sample is the rows where its mask is true; the caller makes
    sure the response and terms are not NULL there. Entity means of every
    model come from one grouped aggregate, the rows are joined back once,
    and one global aggregate gives every model's cross-products, so the
    table is read the same number of times for six models as for one.
    """
    stats = _cross_products(rows, entity, specs)[()]
    return [_solve(s, k, stats, require_df) for k, s in enumerate(specs)]


def fit_leaving_out(
    rows: DataFrame, entity: str, specs: Sequence[WithinSpec], part: str
) -> dict[object, list[FixedEffectsFit]]:
    """Fit every model once per value of ``part``, on the rows with another value.

    Every entity must lie in one part. Its cross-products then belong to that
    part too, and a fit without a part adds up those of all others, so the
    rows are read as often as for one fit. The parts should be few: each
    sends one row of sums to the driver. Fits without residual degrees of
    freedom keep their estimates, without tests.
    """
    stats = _cross_products(rows, entity, specs, [part])
    fits = {}
    for (left_out,) in stats:
        others: dict[str, float] = {}
        for (value,), sums in stats.items():
            if value != left_out:
                for name, total in sums.items():
                    others[name] = others.get(name, 0) + (total or 0)
        fits[left_out] = [_solve(s, k, others, require_df=False) for k, s in enumerate(specs)]
    return fits


def fit_clustered(rows: DataFrame, entity: str, specs: Sequence[WithinSpec]) -> list[FixedEffectsFit]:
    """``fit_within_many`` with standard errors that allow errors to correlate
    within an entity.

    The estimates' covariance is inv(A) B inv(A): A holds the within
    cross-products, B sums the outer products of every entity's score, which
    is the sum of its demeaned terms times the residual. A second pass over
    the rows, with the estimates known, gives the scores. There is no
    small-sample factor and no p-value. A fit without residual degrees of
    freedom has neither estimates nor errors.
    """
    stats = _cross_products(rows, entity, specs)[()]
    fits = [_solve(s, k, stats, require_df=False) for k, s in enumerate(specs)]
    kept = [[i for i, t in enumerate(f.terms) if t.estimate is not None and f.df_resid > 0] for f in fits]
    scores, products = [("none", "0")], [("none", "0")]
    for k, (s, fit) in enumerate(zip(specs, fits, strict=True)):
        fitted = [f"({fit.terms[i].estimate!r}D) * {_centred(s.terms[i], k)}" for i in kept[k]]
        residual = " - ".join([_centred(s.response, k), *fitted])
        for i in kept[k]:
            scores.append((f"{k}_{i}", _sum_in(f"{_centred(s.terms[i], k)} * ({residual})", k)))
            products += [(f"{k}_{i}_{j}", f"sum(`{k}_{i}` * `{k}_{j}`)") for j in kept[k]]
    joined, _ = _with_means(rows, entity, specs)
    by_entity = joined.groupBy(entity).agg(_struct_of(scores).alias("__scores")).select("__scores.*")
    outer = by_entity.agg(_struct_of(products).alias("__products")).first()["__products"]
    for k, fit in enumerate(fits):
        own = kept[k]
        errors = {}
        if own:
            inverse = np.linalg.inv([[stats[f"{k}_G_{min(i, j)}_{max(i, j)}"] for j in own] for i in own])
            middle = np.array([[outer[f"{k}_{i}_{j}"] for j in own] for i in own])
            errors = dict(zip(own, np.sqrt(np.diag(inverse @ middle @ inverse)).tolist(), strict=True))
        for i, term in enumerate(fit.terms):
            error = errors.get(i)
            estimate = term.estimate if i in errors else None
            fit.terms[i] = TermResult(term.term, estimate, error, estimate / error if error else None)
    return fits


def _centred(column: str, k: int) -> str:
    """SQL of a column minus its entity's mean in the sample of model ``k``."""
    return f"({_quoted(column)} - {_quoted(f'__m_{k}_{column}')})"


def _sum_in(sql: str, k: int) -> str:
    """SQL of a sum over the sample of model ``k``."""
    return f"sum(CASE WHEN __in_{k} THEN {sql} END)"


def _with_means(
    rows: DataFrame, entity: str, specs: Sequence[WithinSpec], parts: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """The rows with their entity's means in every model's sample, and the means alone."""
    masks = [F.lit(True) if s.mask is None else s.mask for s in specs]
    columns = sorted({c for s in specs for c in (s.response, *s.terms)})
    prepared = rows.select(
        entity, *parts, *columns, *[m.alias(f"__in_{k}") for k, m in enumerate(masks)]
    )
    # Hundreds of aggregates: each pass is written as SQL text inside one
    # named_struct, so the plan is built with a few calls into the JVM.
    fields = []
    for k, s in enumerate(specs):
        fields.append((f"__n_{k}", f"count_if(__in_{k})"))
        for c in (s.response, *s.terms):
            fields.append((f"__m_{k}_{c}", f"avg(CASE WHEN __in_{k} THEN {_quoted(c)} END)"))
    means = prepared.groupBy(entity, *parts).agg(_struct_of(fields).alias("__means")).select(
        entity, *parts, "__means.*"
    )
    return prepared.join(means, [entity, *parts], "inner"), means


def _cross_products(
    rows: DataFrame, entity: str, specs: Sequence[WithinSpec], parts: Sequence[str] = ()
) -> dict[tuple, dict]:
    """Row and entity counts and within cross-products of every model, for each
    combination of ``parts``; without parts, one entry for all rows."""
    joined, means = _with_means(rows, entity, specs, parts)
    fields = []
    for k, s in enumerate(specs):
        yw = _centred(s.response, k)
        fields += [(f"{k}_n_obs", f"count_if(__in_{k})"), (f"{k}_tss", _sum_in(f"{yw} * {yw}", k))]
        for i, t in enumerate(s.terms):
            fields.append((f"{k}_raw_{i}", _sum_in(f"{_quoted(t)} * {_quoted(t)}", k)))
            fields.append((f"{k}_g_{i}", _sum_in(f"{_centred(t, k)} * {yw}", k)))
            for j in range(i, len(s.terms)):
                fields.append((f"{k}_G_{i}_{j}", _sum_in(f"{_centred(t, k)} * {_centred(s.terms[j], k)}", k)))
    cross = joined.groupBy(*parts).agg(_struct_of(fields).alias("__stats"))
    # One row per entity: the entities of each sample come from the means.
    entities = means.groupBy(*parts).agg(
        _struct_of([(f"{k}_n_entities", f"count_if(__n_{k} > 0)") for k in range(len(specs))]).alias("__stats")
    )
    # The two aggregates do not depend on each other: run them as
    # concurrent jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        found = [pool.submit(table.collect) for table in (cross, entities)]
        sums: dict[tuple, dict] = {}
        for row in (row for rows in found for row in rows.result()):
            sums.setdefault(tuple(row[p] for p in parts), {}).update(row["__stats"].asDict())
    return sums


def independent_terms(products: np.ndarray, raw_squares: np.ndarray) -> list[int]:
    """Positions of the terms to keep, given the cross-products of the centred
    terms and each term's sum of squares before centring.

    A term without variation, or collinear with earlier ones, is left out.
    """
    kept: list[int] = []
    for j in range(len(products)):
        if products[j, j] <= WITHIN_VARIATION_TOL * max(raw_squares[j], 0.0) or products[j, j] <= 0.0:
            continue
        if kept:
            d = np.sqrt(np.diag(products)[kept + [j]])
            scaled = products[np.ix_(kept + [j], kept + [j])] / np.outer(d, d)
            with_kept = scaled[:-1, -1]
            if 1.0 - with_kept @ np.linalg.solve(scaled[:-1, :-1], with_kept) < COLLINEARITY_TOL:
                continue
        kept.append(j)
    return kept


def _solve(spec: WithinSpec, position: int, sums: dict, require_df: bool) -> FixedEffectsFit:
    """Least squares on the within cross-products (K x K) of the model at ``position``."""
    prefix = f"{position}_"
    stats = {name.removeprefix(prefix): v for name, v in sums.items() if name.startswith(prefix)}
    model, labels, k = spec.model, spec.labels, len(spec.terms)
    n_obs, n_entities = int(stats.get("n_obs", 0)), int(stats.get("n_entities", 0))
    tss = float(stats.get("tss") or 0.0)
    G = np.zeros((k, k))
    g = np.zeros(k)
    raw_ss = np.zeros(k)
    for i in range(k):
        g[i] = float(stats.get(f"g_{i}") or 0.0)
        raw_ss[i] = float(stats.get(f"raw_{i}") or 0.0)
        for j in range(i, k):
            G[i, j] = G[j, i] = float(stats.get(f"G_{i}_{j}") or 0.0)

    kept = independent_terms(G, raw_ss)
    dropped = [j for j in range(k) if j not in kept]

    K = len(kept)
    df_resid = n_obs - n_entities - K
    if df_resid <= 0 and require_df:
        raise ValueError(
            f"{model}: no residual degrees of freedom (N={n_obs}, n={n_entities}, K={K})"
        )
    results = [TermResult(labels[j]) for j in range(k)]
    ssr = tss
    if K:
        Gk = G[np.ix_(kept, kept)]
        gk = g[kept]
        d = np.sqrt(np.diag(Gk))
        scaled_inv = np.linalg.inv(Gk / np.outer(d, d))
        Gk_inv = scaled_inv / np.outer(d, d)
        beta = Gk_inv @ gk
        ssr = max(tss - float(beta @ gk), 0.0)
        sigma2 = ssr / df_resid if df_resid > 0 else float("nan")
        se = np.sqrt(np.maximum(np.diag(Gk_inv) * sigma2, 0.0))
        for pos, j in enumerate(kept):
            est, err = float(beta[pos]), float(se[pos])
            if math.isnan(err):
                results[j] = TermResult(labels[j], est)
                continue
            tval = est / err if err > 0 else float("nan")
            pval = student_t_two_sided_p(tval, df_resid) if err > 0 else float("nan")
            results[j] = TermResult(
                labels[j], est, err,
                None if math.isnan(tval) else tval,
                None if math.isnan(pval) else pval,
            )
    r2 = 1.0 - ssr / tss if tss > 0 else None
    has_df = df_resid > 0
    adj_r2 = 1.0 - (1.0 - r2) * (n_obs - 1) / df_resid if r2 is not None and has_df else None
    f_stat = None
    if r2 is not None and K > 0 and r2 < 1.0 and has_df:
        f_stat = (r2 / K) / ((1.0 - r2) / df_resid)
    return FixedEffectsFit(
        model=model,
        terms=results,
        n_obs=n_obs,
        n_entities=n_entities,
        df_resid=df_resid,
        r2=r2,
        adj_r2=adj_r2,
        f_stat=f_stat,
        dropped_terms=[labels[j] for j in dropped],
        ssr=ssr if has_df else 0.0,
    )
