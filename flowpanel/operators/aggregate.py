"""Aggregate expressions with explicit missing-value rules.

Spark's ``sum`` skips NULLs and is NULL when every input is NULL. The study
needs three different sums and order-aware first/last values; each is built
from partial-aggregatable functions, so a hot group is combined map-side
before the shuffle and no group is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowpanel.functions.columns import col_of


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL as soon as one input is NULL."""
    c = col_of(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def sum_or_zero(c: Column | str) -> Column:
    """Sum ignoring NULLs; 0 when every input is NULL."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0.0))


def complete_case_groups(
    df: DataFrame, keys: Sequence[str], measure: str, agg: str = "sum"
) -> DataFrame:
    """Drop rows with a NULL measure or key, then aggregate per group.

    Groups whose rows were all dropped do not appear.
    """
    fn = {"sum": F.sum, "mean": F.avg}[agg]
    return (
        df.dropna(subset=[measure, *keys])
        .groupBy(*keys)
        .agg(fn(measure).alias(measure))
    )


def first_values(columns: Sequence[str], order: Column) -> list[Column]:
    """Values on the group's first row by ``order``, NULLs kept.

    One ``min_by`` over a struct of all columns, so the group's first row is
    found once and every column comes from the same row.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in columns]), order)
    return [picked[c].alias(c) for c in columns]


def last_values(columns: Sequence[str], order: Column) -> list[Column]:
    """Values on the group's last row by ``order``, NULLs kept."""
    picked = F.max_by(F.struct(*[F.col(c) for c in columns]), order)
    return [picked[c].alias(c) for c in columns]


def null_counts(df: DataFrame, count_nan: bool = True) -> DataFrame:
    """One row: the NULL count of every column (NaN counted in floating
    columns when ``count_nan``) and the row count as ``__rows``."""
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    exprs = []
    for name in df.columns:
        c = F.col(f"`{name}`")
        missing = c.isNull()
        if count_nan and name in floating:
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(name))
    exprs.append(F.count(F.lit(1)).alias("__rows"))
    return df.agg(*exprs)
