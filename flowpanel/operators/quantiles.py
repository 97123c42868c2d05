"""Exact quantiles of many groups, computed without gathering a group.

Spark's exact ``percentile`` keeps every distinct value of a group in the
task that finishes the group, so a group of billions of values would end in
one task. Here the values are ranked over range partitions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowpanel.session import storage_root


def group_quantiles(
    values: DataFrame,
    groups: Sequence[str],
    value: str,
    probabilities: Sequence[float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` for many groups (NULL keys form groups),
    with linear interpolation at position 1 + p * (n - 1); NULL and NaN
    values are left out and groups without a value give no row.

    A distributed rank: the (group, value) counts are range-partitioned on
    (group, value), so a group with many values spreads over several
    partitions, and each row keeps its partition id (checkpointed, so a
    retried task sees the same split). Per group, the row counts of the
    chunks in earlier partitions give each chunk's offset (a window over at
    most ``partitions`` rows per group); a running count inside each chunk
    then gives every value its exact rank range. No task holds more than
    one chunk and nothing passes through the driver.
    """
    spark = values.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*[F.col(g) for g in groups]).alias("__g")
    v = F.col(value).cast("double")
    counts = (
        values.where(v.isNotNull() & ~F.isnan(v))
        .groupBy(key, v.alias("__v"))
        .agg(F.count(F.lit(1)).alias("__count"))
    )
    storage_root(spark)
    ranged = (
        counts.repartitionByRange(parts, "__g", "__v")
        .withColumn("__part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    chunks = ranged.groupBy("__g", "__part").agg(F.sum("__count").alias("__chunk"))
    earlier = Window.partitionBy("__g").orderBy("__part")
    offsets = chunks.select(
        "__g", "__part", "__chunk",
        (F.sum("__chunk").over(earlier) - F.col("__chunk")).alias("__offset"),
    )
    within = Window.partitionBy("__g", "__part").orderBy("__v")
    ranked = ranged.join(offsets.drop("__chunk"), ["__g", "__part"]).select(
        "__g", "__part", "__v", "__count",
        (F.col("__offset") + F.sum("__count").over(within)).alias("__upto"),
    )
    # Per group and probability: the one or two ranks around the position
    # and their interpolation weights.
    sizes = chunks.groupBy("__g").agg(F.sum("__chunk").alias("__n"))
    pos = F.lit(1.0) + F.col("__p") * (F.col("__n") - 1)
    lo, hi = F.floor(pos), F.ceil(pos)
    frac = pos - lo
    targets = (
        sizes.select("__g", "__n", F.explode(F.array(*[F.lit(float(p)) for p in probabilities])).alias("__p"))
        .select(
            "__g", "__p",
            F.explode(F.array(
                F.struct(lo.cast("long").alias("__rank"), (F.lit(1.0) - frac).alias("__w")),
                F.struct(hi.cast("long").alias("__rank"), frac.alias("__w")),
            )).alias("__t"),
        )
        .select("__g", "__p", "__t.__rank", "__t.__w")
        .where(F.col("__w") > 0)
    )
    # Each target rank lies in one chunk; joining on (group, partition)
    # keeps a large group's rows spread over its chunks.
    located = targets.join(offsets, "__g").where(
        (F.col("__offset") < F.col("__rank")) & (F.col("__rank") <= F.col("__offset") + F.col("__chunk"))
    ).select("__g", "__part", "__p", "__rank", "__w")
    picked = located.join(ranked, ["__g", "__part"]).where(
        (F.col("__upto") - F.col("__count") < F.col("__rank")) & (F.col("__rank") <= F.col("__upto"))
    )
    result = picked.groupBy("__g", "__p").agg(F.sum(F.col("__v") * F.col("__w")).alias("quantile"))
    return result.select(
        *[F.col("__g")[g].alias(g) for g in groups],
        F.col("__p").alias("probability"),
        "quantile",
    )
