"""Panel index checks and dimensions, for a table with an entity column and
a time column. Both are grouped aggregates; the panel is never sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def panel_index_audit(df: DataFrame, entity: str, time: str) -> DataFrame:
    """Index pairs that occur more than once, or have a NULL part (NULLs
    grouped together), with their row count. Empty for a clean index."""
    counts = df.groupBy(entity, time).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(
        (F.col("rows") > 1) | F.col(entity).isNull() | F.col(time).isNull()
    ).select(entity, time, "rows")


def panel_dimensions(df: DataFrame, entity: str, time: str) -> DataFrame:
    """One row: entities, fewest and most rows of one entity, rows, distinct
    periods and whether every entity has exactly one row in each period.

    Two aggregation levels: per entity (rows and distinct periods), then a
    global aggregate over entities. The global row and period counts are
    one small aggregate whose two numbers are read first. Entities with a
    NULL id are counted in rows only.
    """
    totals = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col(time)).alias("n_years"),
    ).first()
    n_rows, n_years = int(totals["n_rows"]), int(totals["n_years"])
    per_entity = (
        df.where(F.col(entity).isNotNull())
        .groupBy(entity)
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.count_distinct(F.col(time)).alias("__periods"),
            F.count(F.col(time)).alias("__timed"),
        )
    )
    entities = per_entity.agg(
        F.count(F.lit(1)).alias("n_entities"),
        F.min("__rows").alias("min_periods"),
        F.max("__rows").alias("max_periods"),
        F.min("__periods").alias("__min_distinct"),
        F.max("__rows").alias("__max_rows"),
        F.min("__rows").alias("__min_rows"),
        F.bool_and(F.col("__rows") == F.col("__timed")).alias("__all_timed"),
    )
    years = F.lit(n_years)
    balanced = (
        (F.col("__min_distinct") == years)
        & (F.col("__max_rows") == years)
        & (F.col("__min_rows") == years)
        & F.col("__all_timed")
    )
    return entities.select(
        F.col("n_entities").cast("long"),
        F.col("min_periods").cast("long"),
        F.col("max_periods").cast("long"),
        F.lit(n_rows).cast("long").alias("n_rows"),
        F.lit(n_years).cast("long").alias("n_years"),
        F.coalesce(balanced, F.lit(False)).alias("balanced"),
    )
