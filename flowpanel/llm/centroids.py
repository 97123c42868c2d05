"""K-means clusters of whole-number vectors, with exact distances.

Most centroids are ruled out without computing a distance. Every vector keeps
its distances to a few fixed pivots. For a pair of pivots p and q, Ptolemy's
inequality bounds the distance between a vector x and a centroid c from below:

    d(x, c) >= |d(x, p) * d(c, q) - d(x, q) * d(c, p)| / d(p, q)

Bounds are rounded down by more than the arithmetic can err, and a centroid
that may still be the nearest is compared exactly in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.llm.vectors import as_matrix, is_finite, summed, whole_numbers
from flowpanel.session import new_run_folder
from flowpanel.sources.sinks import write_table

PIVOT_PAIRS = 4

# Entries up to which squared distances of vectors of 64 entries fit a long.
LARGEST_ENTRY = 2**27

_SLACK = 16 * np.finfo(float).eps


def _squared(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    difference = x - c
    return (difference * difference).sum(axis=-1)


def _pivot_pairs(starts: np.ndarray) -> np.ndarray:
    """Pairs of distinct start vectors, as an array of pairs x 2 x entries."""
    distinct = np.unique(starts, axis=0)
    pairs = min(PIVOT_PAIRS, len(distinct) // 2)
    return distinct[: 2 * pairs].reshape(pairs, 2, starts.shape[1])


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of every vector to both pivots of every pair."""
    return np.sqrt(np.stack([_squared(x, p) for p in pivots.reshape(-1, x.shape[1])], axis=1))


def nearest(
    x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector and the squared distance to it.

    Of equally near centroids, the one with the smallest number is taken.
    ``to_pivots`` holds the vectors' distances to the pivots.
    """
    bounds = np.zeros((len(x), len(centroids)))
    if len(pivots):
        of_centroids = _distances(centroids, pivots)
        for k, (p, q) in enumerate(pivots):
            first = to_pivots[:, 2 * k, None] * of_centroids[None, :, 2 * k + 1]
            second = to_pivots[:, 2 * k + 1, None] * of_centroids[None, :, 2 * k]
            lower = (np.abs(first - second) - _SLACK * (first + second)) / np.sqrt(_squared(p, q))
            np.maximum(bounds, lower * (1 - _SLACK), out=bounds)
    cluster = bounds.argmin(axis=1)
    distance = _squared(x, centroids[cluster])
    squared_bounds = bounds * bounds * (1 - _SLACK)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((squared_bounds[:, c] <= distance) & (cluster != c))
        exact = _squared(x[rows], centroid)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (c < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = c, exact[better]
    return cluster, distance


def cluster_vectors(
    table: DataFrame, key: str = "vec_id", column: str = "embedding",
    clusters: int = 16, rounds: int = 3, dimensions: int = 64, seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster of every vector (``key``, ``cluster``, ``distance``) and the centroids.

    Entries are taken as floor(64 * entry). Vectors that are null, hold null or
    non-finite entries or have another length than ``dimensions`` are left
    out. The first centroids are the vectors whose keys have the smallest
    SHA-256 with the seed; with fewer vectors there are fewer clusters. Each
    round moves every centroid to the rounded-down mean of its vectors; one
    without vectors stays. ``distance`` is squared. Entries beyond
    ``LARGEST_ENTRY`` raise an error, since distances would overflow.
    """
    spark = table.sparkSession
    kept = table.where(is_finite(column) & (F.size(column) == dimensions)).select(
        key, whole_numbers(column).alias("x")
    )
    ticket = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    starts = kept.where(F.col(key).isNotNull()).orderBy(ticket, "x").limit(clusters).select("x").collect()
    centroids = np.array([row["x"] for row in starts], np.int64).reshape(len(starts), dimensions)
    pivots = _pivot_pairs(centroids)
    kind = table.schema[key].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch, "x")
            if x.size and np.abs(x).max() > LARGEST_ENTRY:
                raise ValueError(f"vector entries beyond {LARGEST_ENTRY} have no exact distance")
            to_pivots = _distances(x, pivots) if len(pivots) else np.zeros((len(x), 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("x"), pa.array(list(to_pivots), pa.list_(pa.float64()))],
                [key, "x", "to_pivots"],
            )

    measured = write_table(
        kept.mapInArrow(measure, f"`{key}` {kind}, x array<long>, to_pivots array<double>"),
        new_run_folder(spark, "pivot-distances"),
    )
    if not len(centroids):
        return measured.select(key, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids

    def assigned(batch: pa.RecordBatch, to: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return nearest(as_matrix(batch, "x"), as_matrix(batch, "to_pivots"), to, pivots)

    for _ in range(rounds):

        def totals(batch: pa.RecordBatch, to: np.ndarray = centroids) -> np.ndarray:
            """Number and sum of the vectors of every cluster."""
            cluster, x = assigned(batch, to)[0], as_matrix(batch, "x")
            out = np.zeros((len(to), dimensions + 1), np.int64)
            np.add.at(out, cluster, np.hstack([np.ones((len(x), 1), np.int64), x]))
            return out

        found = summed(measured, totals, (len(centroids), dimensions + 1), int)
        counts = found[:, :1]
        centroids = np.where(counts > 0, found[:, 1:] // np.maximum(counts, 1), centroids)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                [key, "cluster", "distance"],
            )

    return measured.mapInArrow(final, f"`{key}` {kind}, cluster int, distance long"), centroids
