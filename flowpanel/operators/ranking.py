"""Ranking and ordered output.

Reports over the receiving countries of a region are small: at most one row
per receiver and origin per year, bounded by the region's size. Their
ranks use windows partitioned by the report's year, so each year's ranking
is one small task and years rank in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_items_by_mean(
    df: DataFrame,
    item: str,
    value: str,
    rank_col: str,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Rank items by the mean of their rows' ``value``, ascending.

    An item with any NULL value ranks after all others; ties break by item
    ascending. All rows of an item share its rank; 1 is first.
    """
    per_item = Window.partitionBy(*partition, item)
    rows = F.count(F.lit(1)).over(per_item)
    filled = F.count(F.col(value)).over(per_item)
    mean = F.when(rows == filled, F.avg(F.col(value)).over(per_item))
    keyed = df.withColumn("__mean", mean)
    order = Window.partitionBy(*partition).orderBy(F.col("__mean").asc_nulls_last(), F.col(item).asc_nulls_last())
    return keyed.withColumn(rank_col, F.dense_rank().over(order).cast("int")).drop("__mean")


def position_by(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    partition: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` (within ``partition``)."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(window).cast("int"))
