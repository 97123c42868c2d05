"""Column profiles: missing values and descriptive statistics.

Each profile is one wide aggregate whose result row is turned into one row
per column, so every column is combined map-side in the same pass. Exact
quartiles come from ``operators.quantiles``, which never gathers a column in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpanel.functions.columns import round_half_even
from flowpanel.operators.aggregate import null_counts
from flowpanel.operators.joins import left_join_null_safe
from flowpanel.operators.quantiles import group_quantiles
from flowpanel.operators.ranking import position_by

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
# Relative rank error of approximate quartiles: accuracy 10,000 gives at most
# n / 10,000 ranks of error, well inside 1% of n.
APPROX_ACCURACY = 10_000


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column: type, missing count (NULL, and NaN in floating columns),
    total rows, percent missing to one decimal (ties to even) and position
    by percent missing descending, ties in column order."""
    counts = null_counts(df)
    structs = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.col(f"`{field.name}`").cast("long").alias("missing"),
            F.col("__rows").cast("long").alias("total"),
            F.lit(i).alias("column_order"),
        )
        for i, field in enumerate(df.schema.fields)
    ]
    rows = counts.select(F.inline(F.array(*structs)))
    rows = rows.withColumn(
        "pct_missing",
        F.when(
            F.col("total") > 0,
            round_half_even(F.lit(100.0) * F.col("missing") / F.col("total"), 1),
        ),
    )
    rows = position_by(rows, [F.col("pct_missing").desc_nulls_last(), F.col("column_order")])
    return rows.select("column_name", "data_type", "missing", "total", "pct_missing", "position")


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def describe_numeric(df: DataFrame, approx: bool = False, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per numeric column, over its non-NULL, non-NaN values: n, mean,
    sample standard deviation (NULL when n < 2), min, 25th and 75th
    percentile and max, in column order.

    Exact quartiles interpolate linearly between order statistics
    (position 1 + q * (n - 1)) and read ``df`` a second time, so pass a
    stored table. ``approx`` takes ``percentile_approx`` in the same single
    aggregate instead, whose memory is bounded by ``accuracy`` and whose rank
    error is at most n / ``accuracy``.
    """
    return _describe(df, [], approx, accuracy).orderBy("column_order").drop("column_order")


def describe_numeric_by(
    df: DataFrame, by: str, approx: bool = False, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """``describe_numeric`` per value of ``by`` (NULL is its own group), for
    every numeric column but ``by``, ordered by ``by`` then column order.

    Every group gets a row for every column, with n = 0 where the column has
    no value in that group.
    """
    stats = _describe(df, [by], approx, accuracy)
    return stats.orderBy(F.col(by).asc_nulls_last(), "column_order").drop("column_order")


def _describe(df: DataFrame, groups: list[str], approx: bool, accuracy: int) -> DataFrame:
    """The statistics of every group and numeric column, with the column's position."""
    names = [n for n in numeric_columns(df) if n not in groups]
    no_value = F.lit(None).cast("double")
    values = df.select(
        *groups, *[F.nanvl(F.col(f"`{n}`").cast("double"), no_value).alias(n) for n in names]
    )
    # Written as SQL text, so that the plan of many columns is built in one call.
    quartiles = ", 'quartiles', percentile_approx({0}, array(0.25, 0.75), {2})" if approx else ""
    statistics = (
        "named_struct('column_order', {1}, 'n', count({0}), 'mean', avg({0}), 'sd', stddev_samp({0}), "
        "'min', min({0}), 'max', max({0})" + quartiles + ")"
    )
    per_column = ", ".join(statistics.format(f"`{n}`", i, accuracy) for i, n in enumerate(names))
    stats = (
        values.groupBy(*groups)
        .agg(F.expr(f"array({per_column})").alias("__columns"))
        .select(*groups, F.inline("__columns"))
        .withColumn("column_name", F.lit(names)[F.col("column_order")])
    )
    if approx:
        stats = stats.withColumns({"p25": F.col("quartiles")[0], "p75": F.col("quartiles")[1]})
    else:
        keys = [*groups, "column_name"]
        found = group_quantiles(
            values.unpivot(groups, names, "column_name", "value"), keys, "value", [0.25, 0.75]
        )
        wide = found.groupBy(*keys).agg(*[
            F.max(F.when(F.col("probability") == p, F.col("quantile"))).alias(name)
            for p, name in ((0.25, "p25"), (0.75, "p75"))
        ])
        stats = left_join_null_safe(stats, wide, [(k, k) for k in keys])
    return stats.select(*groups, "column_name", "n", "mean", "sd", "min", "p25", "p75", "max", "column_order")
