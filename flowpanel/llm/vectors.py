"""Embedding vectors as whole numbers, and sums over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for a vector without null, NaN or infinite entries; false for a null vector."""
    infinity = F.lit(float("inf"))
    return F.coalesce(
        F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < infinity), F.lit(False))), F.lit(False)
    )


def whole_numbers(vector: str, scale: int = 64, shift: int = 0) -> Column:
    """Every entry ``c`` as the whole number floor(``scale`` * c) + ``shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))


def as_matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """One row per vector; all vectors of the batch have the same length."""
    vectors = batch.column(column)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(
    table: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int], dtype: type = float
) -> np.ndarray:
    """Sum of the matrices of ``shape`` that ``measure`` gives for the batches of a table.

    Each task adds up its own batches and Spark adds up the tasks, so the
    driver gets one matrix. With ``dtype=int``, the sums are exact.
    """
    names = [f"c{i}" for i in range(shape[1])]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                total += measure(batch)
        columns = [np.arange(shape[0]), *(np.ascontiguousarray(c) for c in total.T)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", *names])

    kind = "long" if dtype is int else "double"
    parts = table.mapInArrow(add, ", ".join(["row long", *[f"{c} {kind}" for c in names]]))
    out = np.zeros(shape, dtype)
    for row in parts.groupBy("row").agg(*[F.sum(c) for c in names]).collect():
        out[row[0]] = row[1:]
    return out
