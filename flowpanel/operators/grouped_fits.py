"""Fits of several models over one stacked table.

``rows`` holds one row per model and sample row: ``model``, the response ``y``
and the terms ``x0``, ``x1`` and so on, without NULLs; a model with fewer terms
than others has 0 in the rest. What reaches the driver is a few sums per model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpanel.operators.joins import left_join_null_safe
from flowpanel.operators.regression import independent_terms
from flowpanel.session import new_run_folder
from flowpanel.sources.sinks import write_table

NEWTON_STEPS = 100
# Largest last step, in standard deviations of the term.
STEP_TOL = 1e-10
# Share of a squared effect below which an overlap of groups counts as rounding.
RANK_TOL = 1e-9


def term_columns(rows: DataFrame) -> list[str]:
    return [f"x{i}" for i in range(sum(c.startswith("x") and c[1:].isdigit() for c in rows.columns))]


def centred(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``rows`` with every column minus its mean over the rows of equal keys, as ``c_<column>``."""
    means = rows.groupBy(*keys).agg(*[F.avg(c).alias(f"m_{c}") for c in columns])
    joined = left_join_null_safe(rows, means, [(k, k) for k in keys])
    return joined.select(*rows.columns, *[(F.col(c) - F.col(f"m_{c}")).alias(f"c_{c}") for c in columns])


def _products(columns: Sequence[str], weight: Column | None = None) -> list[Column]:
    """Sums of the products of every two columns, named by their places."""
    factor = F.lit(1.0) if weight is None else weight
    return [
        F.sum(factor * F.col(a) * F.col(b)).alias(f"p_{i}_{j}")
        for i, a in enumerate(columns) for j, b in enumerate(columns) if i <= j
    ]


def _matrix(row: dict, name: str, n: int) -> np.ndarray:
    out = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            out[i, j] = out[j, i] = row[f"{name}_{i}_{j}"] or 0.0
    return out


@dataclass
class Estimates:
    """Estimate and standard error per term (None for dropped terms)."""

    estimates: list[float | None]
    errors: list[float | None]
    n_obs: int
    n_entities: int = 0
    df_resid: int = 0


def _placed(values: np.ndarray | Sequence[float], kept: Sequence[int], n: int) -> list[float | None]:
    out: list[float | None] = [None] * n
    for place, value in zip(kept, values, strict=True):
        out[place] = float(value)
    return out


def fit_poisson(rows: DataFrame, entity: str) -> dict[str, Estimates]:
    """Poisson regressions with one effect per entity.

    The expected response is exp(effect + terms). Entities with one row, or
    without a response above 0, say nothing about the terms and are left out.
    For given coefficients the best entity effects are known, so they are
    solved out, and each Newton step over the coefficients is one grouped
    aggregate per entity, summed up per model. A step that lowers the
    likelihood is halved. Standard errors allow for correlation within an
    entity. Raises ``ValueError`` if the likelihood has no finite maximum.
    Models without residual degrees of freedom have no estimates.
    """
    terms = term_columns(rows)
    k = len(terms)
    own = ["model", entity]
    useful = rows.groupBy(*own).agg(F.count("*").alias("n"), F.sum("y").alias("total")).where("n > 1 and total > 0")
    sample = centred(rows.join(useful.select(*own), own, "left_semi"), own, terms)
    sample = write_table(sample, new_run_folder(rows.sparkSession, "poisson-sample"))
    moving = [f"c_{t}" for t in terms]

    found: dict[str, Estimates] = {}
    kept, scale, beta, step = {}, {}, {}, {}
    counts = [F.count("*").alias("n_obs"), F.count_distinct(entity).alias("n_entities")]
    raw = [F.sum(F.col(t) * F.col(t)).alias(f"raw_{i}") for i, t in enumerate(terms)]
    for row in sample.groupBy("model").agg(*counts, *raw, *_products(moving)).collect():
        model, products = row["model"], _matrix(row.asDict(), "p", k)
        kept[model] = independent_terms(products, np.array([row[f"raw_{i}"] for i in range(k)]))
        df = row["n_obs"] - row["n_entities"] - len(kept[model])
        found[model] = Estimates([None] * k, [None] * k, row["n_obs"], row["n_entities"], df)
        if df > 0 and kept[model]:
            scale[model] = np.sqrt(np.diag(products)[kept[model]] / row["n_obs"])
            beta[model], step[model] = np.zeros(k), np.zeros(k)

    best: dict[str, float] = {}
    for _ in range(NEWTON_STEPS):
        if not beta:
            return found
        tried = {m: beta[m] + step[m] for m in beta}
        for row in _poisson_sums(sample, own, moving, tried).collect():
            model, sums = row["model"], row.asDict()
            likelihood = sums["likelihood"]
            least = best[model] - 1e-9 * abs(best[model]) if model in best else -np.inf
            if not (np.isfinite(likelihood) and likelihood >= least):
                step[model] = step[model] / 2
                continue
            places = np.ix_(kept[model], kept[model])
            size = np.outer(scale[model], scale[model])
            information = _matrix(sums, "h", k)[places] / size
            gradient = np.array([sums[f"g_{i}"] for i in kept[model]]) / scale[model]
            if np.linalg.matrix_rank(information, hermitian=True) < len(information):
                raise ValueError(f"{model}: the Poisson likelihood has no finite maximum")
            move = np.linalg.solve(information, gradient)
            beta[model], best[model] = tried[model], likelihood
            if np.abs(move).max() <= STEP_TOL:
                inverse = np.linalg.inv(information)
                middle = _matrix(sums, "b", k)[places] / size
                errors = np.sqrt(np.diag(inverse @ middle @ inverse)) / scale[model]
                found[model].estimates = _placed(beta[model][kept[model]], kept[model], k)
                found[model].errors = _placed(errors, kept[model], k)
                del beta[model]
                continue
            step[model] = np.zeros(k)
            step[model][kept[model]] = move / scale[model]
    raise ValueError(f"{', '.join(beta)}: the Poisson likelihood has no finite maximum")


def _poisson_sums(sample: DataFrame, own: list[str], moving: list[str], beta: dict[str, np.ndarray]) -> DataFrame:
    """Log likelihood, gradient, information and outer product of the entities' gradients, per model."""
    places = range(len(moving))
    pairs = [(i, j) for i in places for j in places if i <= j]
    linear = sum(_of_model(beta, i) * F.col(c) for i, c in enumerate(moving))
    rows = sample.where(F.col("model").isin(list(beta))).withColumn("eta", linear).withColumn("w", F.exp("eta"))
    by_entity = rows.groupBy(*own).agg(
        F.sum("y").alias("total"),
        F.sum("w").alias("w"),
        F.sum(F.col("y") * F.col("eta")).alias("fitted"),
        *[F.sum(F.col("y") * F.col(c)).alias(f"y_{i}") for i, c in enumerate(moving)],
        *[F.sum(F.col("w") * F.col(c)).alias(f"w_{i}") for i, c in enumerate(moving)],
        *[F.sum(F.col("w") * F.col(moving[i]) * F.col(moving[j])).alias(f"w_{i}_{j}") for i, j in pairs],
    )
    mean = [F.col(f"w_{i}") / F.col("w") for i in places]
    score = [F.col(f"y_{i}") - F.col("total") * mean[i] for i in places]
    return by_entity.groupBy("model").agg(
        F.sum(F.col("fitted") - F.col("total") * F.log("w")).alias("likelihood"),
        *[F.sum(score[i]).alias(f"g_{i}") for i in places],
        *[F.sum(F.col("total") * (F.col(f"w_{i}_{j}") / F.col("w") - mean[i] * mean[j])).alias(f"h_{i}_{j}")
          for i, j in pairs],
        *[F.sum(score[i] * score[j]).alias(f"b_{i}_{j}") for i, j in pairs],
    )


def _of_model(beta: dict[str, np.ndarray], i: int) -> Column:
    """The model's coefficient of the term at place ``i``."""
    value = F.lit(0.0)
    for model, values in beta.items():
        value = F.when(F.col("model") == model, F.lit(float(values[i]))).otherwise(value)
    return value


def fit_crossed(rows: DataFrame, group: str, first: str, second: str) -> dict[str, Estimates]:
    """Least squares with one effect per (``group``, ``first``) and one per
    (``group``, ``second``), such as sender-year and receiver-year effects.

    The effects of ``first`` are taken out by subtracting means. What then is
    left of the effects of ``second`` is solved exactly, one small system per
    model and group, so ``second`` must have few values (a fixed list of
    countries); ``first`` may have any number. An effect that follows from
    others costs no degree of freedom. Models without residual degrees of
    freedom have no estimates.
    """
    terms = term_columns(rows)
    k = len(terms)
    moving = ["c_y", *[f"c_{t}" for t in terms]]
    sample = centred(rows, ["model", group, first], ["y", *terms])
    totals = sample.groupBy("model").agg(
        F.count("*").alias("n_obs"),
        F.count_distinct(F.struct(group, first)).alias("firsts"),
        *[F.sum(F.col(t) * F.col(t)).alias(f"raw_{i}") for i, t in enumerate(terms)],
        *_products(moving),
    )
    of_second = sample.groupBy("model", group, second).agg(
        F.count("*").alias("n"), *[F.sum(c).alias(f"s_{i}") for i, c in enumerate(moving)]
    )
    # Two values of `second` depend on each other by the rows they share with values of `first`.
    cells = sample.groupBy("model", group, first, second).agg(F.count("*").alias("n"))
    shared = cells.groupBy("model", group, first).agg(
        F.sum("n").alias("total"), F.collect_list(F.struct(F.col(second).alias("key"), "n")).alias("cells")
    )
    overlap = (
        shared.select("model", group, "total", "cells", F.explode("cells").alias("a"))
        .select("model", group, "total", "a", F.explode("cells").alias("b"))
        .groupBy("model", group, F.col("a.key").alias("one"), F.col("b.key").alias("other"))
        .agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("total")).alias("n"))
    )

    places: dict[tuple, dict] = {}
    sums: dict[tuple, list] = {}
    for row in of_second.collect():
        block = (row["model"], row[group])
        places.setdefault(block, {})[row[second]] = len(places.get(block, {}))
        sums.setdefault(block, []).append((row["n"], [row[f"s_{i}"] for i in range(k + 1)]))
    systems = {block: np.diag([float(n) for n, _ in found]) for block, found in sums.items()}
    for row in overlap.collect():
        block = (row["model"], row[group])
        systems[block][places[block][row["one"]], places[block][row["other"]]] -= row["n"]

    fits = {}
    for row in totals.collect():
        model, products, effects = row["model"], _matrix(row.asDict(), "p", k + 1), row["firsts"]
        for block, system in systems.items():
            if block[0] == model:
                values, vectors = np.linalg.eigh(system)
                some = values > RANK_TOL * max(np.diag(system).max(), 1.0)
                explained = vectors[:, some].T @ np.array([s for _, s in sums[block]]) / np.sqrt(values[some])[:, None]
                products = products - explained.T @ explained
                effects += int(some.sum())
        kept = independent_terms(products[1:, 1:], np.array([row[f"raw_{i}"] for i in range(k)]))
        fit = fits[model] = Estimates([None] * k, [None] * k, row["n_obs"], df_resid=row["n_obs"] - effects - len(kept))
        if fit.df_resid > 0 and kept:
            estimates, inverse, ssr = _least_squares(products[1:, 1:], products[1:, 0], products[0, 0], kept)
            fit.estimates = _placed(estimates, kept, k)
            fit.errors = _placed(np.sqrt(np.diag(inverse) * ssr / fit.df_resid), kept, k)
    return fits


def _least_squares(
    products: np.ndarray, with_response: np.ndarray, response: float, kept: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Estimates of the kept terms, inverse of their cross-products and the squared residuals."""
    own = products[np.ix_(kept, kept)]
    size = np.sqrt(np.diag(own))
    inverse = np.linalg.inv(own / np.outer(size, size)) / np.outer(size, size)
    estimates = inverse @ with_response[kept]
    return estimates, inverse, max(response - float(estimates @ with_response[kept]), 0.0)


@dataclass
class Redrawn:
    """Estimate of every term with the spread of its estimates on redrawn entities."""

    estimates: list[float | None]
    errors: list[float | None]
    lower: list[float | None]
    upper: list[float | None]
    replicates: list[int]


def _redrawn_weight(replicate: str, entity: str) -> Column:
    """How often a replicate draws an entity: 0 to 4 times, close to Poisson(1).

    The number follows from a hash, so every run draws alike.
    """
    digest = F.md5(F.concat(F.col(replicate).cast("string"), F.lit(":"), F.col(entity)).cast("binary"))
    byte = F.conv(F.substring(digest, 1, 2), 16, 10).cast("int")
    return F.when(byte < 94, 0).when(byte < 188, 1).when(byte < 235, 2).when(byte < 251, 3).otherwise(4)


def bootstrap_within(rows: DataFrame, entity: str, replicates: int) -> dict[str, Redrawn]:
    """Within estimates with intervals from redrawn entities.

    A weight that is constant within an entity leaves its means alone, so every
    entity's cross-products are computed once, and a replicate only weighs and
    adds them. A replicate whose terms are collinear is left out. Terms that
    the model drops have no figures, and neither have models without residual
    degrees of freedom.
    """
    terms = term_columns(rows)
    k = len(terms)
    moving = ["c_y", *[f"c_{t}" for t in terms]]
    by_entity = centred(rows, ["model", entity], ["y", *terms]).groupBy("model", entity).agg(
        F.count("*").alias("n"),
        *[F.sum(F.col(t) * F.col(t)).alias(f"raw_{i}") for i, t in enumerate(terms)],
        *_products(moving),
    )
    by_entity = write_table(by_entity, new_run_folder(rows.sparkSession, "entity-products"))
    drawn = by_entity.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates))).alias("replicate"))
    weight = F.when(F.col("replicate") == 0, 1).otherwise(_redrawn_weight("replicate", entity))
    drawn = drawn.withColumn("weight", weight).where("weight > 0")
    numbers = [c for c in by_entity.columns if c.startswith(("raw_", "p_"))]
    sums = drawn.groupBy("model", "replicate").agg(
        F.sum("n").alias("n"), F.count("*").alias("entities"),
        *[F.sum(F.col("weight") * F.col(c)).alias(c) for c in numbers],
    )

    def solved(row: dict) -> tuple[list[int], np.ndarray]:
        products = _matrix(row, "p", k + 1)
        kept = independent_terms(products[1:, 1:], np.array([row[f"raw_{i}"] for i in range(k)]))
        estimates = _least_squares(products[1:, 1:], products[1:, 0], products[0, 0], kept)[0] if kept else np.zeros(0)
        return kept, estimates

    whole, others = {}, {}
    for row in sums.collect():  # one row per model and replicate
        if row["replicate"] == 0:
            whole[row["model"]] = (*solved(row.asDict()), row["n"] - row["entities"])
        else:
            others.setdefault(row["model"], []).append(row.asDict())
    out = {}
    for model, (kept, estimates, df) in whole.items():
        result = out[model] = Redrawn([None] * k, [None] * k, [None] * k, [None] * k, [0] * k)
        if df - len(kept) <= 0 or not kept:
            continue
        result.estimates = _placed(estimates, kept, k)
        found = [own for again, own in map(solved, others.get(model, [])) if [t for t in kept if t in again] == kept]
        for i in kept:
            result.replicates[i] = len(found)
        if found:
            found = np.array([f[: len(kept)] for f in found])
            result.lower, result.upper = (_placed(q, kept, k) for q in np.percentile(found, [2.5, 97.5], axis=0))
            if len(found) > 1:
                result.errors = _placed(found.std(axis=0, ddof=1), kept, k)
    return out
