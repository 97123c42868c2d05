"""Whitened principal components of embedding vectors.

The leading eigenvectors of the covariance come from subspace iteration with a
Chebyshev filter. A block of directions is multiplied by the covariance in
distributed passes, each of which centres the vectors and computes X'(XQ)
without ever forming the covariance. The polynomial recurrence over these
passes damps the part of the spectrum below the block. Then the block is made
orthonormal and rotated to its best eigenvector estimates (QR and
Rayleigh-Ritz). This goes on until the residuals of all wanted eigenvectors
certify them to double precision.

Vectors are whole numbers, so counts, sums and squared deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowpanel.llm.vectors import as_matrix, is_finite, summed, whole_numbers
from flowpanel.session import new_run_folder
from flowpanel.sources.sinks import write_table

SCALE, SHIFT = 64, 1_000_000

# Multiplications by the covariance between two rotations of the block.
DEGREE = 8
# Largest residual of an eigenvector, as a share of the largest eigenvalue.
RESIDUAL = 1e-13
# Rotations after which a block that is not certified gets more directions.
PATIENCE = 8

_LONG_MAX = 2**63 - 1


@dataclass
class Whitening:
    """Mean and leading components of ``n`` vectors: ``directions`` holds one
    unit eigenvector per column, ``eigenvalues`` their variances in falling order."""

    n: int
    sums: np.ndarray
    total_variance: float
    eigenvalues: np.ndarray
    directions: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; the whole-number part is subtracted exactly."""
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Components of unit variance, one row per vector."""
        return self.centred(x) @ self.directions / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - sum) squared per vector; null if no long holds it."""
        distance = self.n * x - self.sums
        if distance.size and int(np.abs(distance).max()) ** 2 * distance.shape[1] > _LONG_MAX:
            exact = [sum(d * d for d in row) for row in distance.tolist()]
            return [d if d <= _LONG_MAX else None for d in exact]
        return (distance * distance).sum(axis=1).tolist()


def whole_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """The table with ``x``: its vectors as whole numbers.

    Vectors that are null or hold null or non-finite entries are left out. So
    are those whose length differs from the most common one (the greater of
    two equally common), since no covariance exists between them.
    """
    kept = table.where(is_finite(column)).withColumn("x", whole_numbers(column, SCALE, SHIFT))
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    return kept.where(F.size("x") == (lengths["length"] if lengths else 0))


def _leading(
    multiply, dimensions: int, wanted: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Leading eigenvalues and eigenvectors of the symmetric matrix behind ``multiply``."""
    block = min(dimensions, 3 * wanted)
    basis = np.linalg.qr(rng.standard_normal((dimensions, block)))[0]
    rotations = 0
    while True:
        image = multiply(basis)
        values, rotation = np.linalg.eigh(basis.T @ image)
        values, rotation = values[::-1], rotation[:, ::-1]
        basis, image = basis @ rotation, image @ rotation
        residuals = np.linalg.norm(image - basis * values, axis=0)[:wanted]
        if basis.shape[1] == dimensions or residuals.max() <= RESIDUAL * values[0]:
            return values[:wanted], basis[:, :wanted]
        rotations += 1
        # The filter stays small between 0 and the block's least eigenvalue and grows above it.
        half = max(values[-1], 1e-12 * values[0]) / 2
        before, filtered = basis, image / half - basis
        for _ in range(DEGREE - 1):
            before, filtered = filtered, 2 * (multiply(filtered) / half - filtered) - before
        if rotations % PATIENCE == 0:
            extra = min(dimensions - filtered.shape[1], filtered.shape[1])
            filtered = np.hstack([filtered, rng.standard_normal((dimensions, extra))])
        basis = np.linalg.qr(filtered / np.linalg.norm(filtered, axis=0))[0]


def fit_whitening(vectors: DataFrame, components: int = 16, seed: int = 5) -> tuple[Whitening, DataFrame]:
    """Fit on every distinct vector ``x`` once; returns the model and the stored distinct vectors.

    Directions without variance are left out, so there may be fewer than
    ``components``, and none at all for fewer than two distinct vectors.
    """
    distinct = write_table(vectors.select("x").distinct(), new_run_folder(vectors.sparkSession, "distinct-vectors"))
    first = distinct.agg(F.count("*"), F.max(F.size("x"))).first()
    n, dimensions = first[0], first[1] or 0
    if not dimensions:
        return Whitening(n, np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, 0))), distinct
    sums = summed(distinct, lambda b: as_matrix(b, "x").sum(axis=0)[None, :], (1, dimensions), int)[0]
    model = Whitening(n, sums, 0.0, np.zeros(0), np.zeros((dimensions, 0)))
    squares = summed(distinct, lambda b: (model.centred(as_matrix(b, "x")) ** 2).sum(axis=0)[None, :], (1, dimensions))
    total = float(squares.sum()) / n
    if total == 0:
        return model, distinct

    def multiply(block: np.ndarray) -> np.ndarray:
        def product(batch: pa.RecordBatch) -> np.ndarray:
            x = model.centred(as_matrix(batch, "x"))
            return x.T @ (x @ block)

        return summed(distinct, product, block.shape) / n

    values, directions = _leading(multiply, dimensions, min(components, dimensions), np.random.default_rng(seed))
    some = values > 1e-12 * values[0]
    return Whitening(n, sums, total, values[some], directions[:, some]), distinct


def identity_error(model: Whitening, distinct: DataFrame) -> float:
    """Largest entry by which the whitened vectors' covariance differs from the identity."""
    k = len(model.eigenvalues)
    if not k:
        return 0.0
    mean = summed(distinct, lambda b: model.whitened(as_matrix(b, "x")).sum(axis=0)[None, :], (1, k)) / model.n

    def product(batch: pa.RecordBatch) -> np.ndarray:
        z = model.whitened(as_matrix(batch, "x")) - mean
        return z.T @ z

    return float(np.abs(summed(distinct, product, (k, k)) / model.n - np.eye(k)).max())


def whitened_components(vectors: DataFrame, model: Whitening, key: str) -> DataFrame:
    """One row per vector with ``key``, its exact ``deviation`` and its ``whitened`` components."""
    kind = vectors.schema[key].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch, "x")
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), pa.array(model.deviations(x), pa.int64()),
                 pa.array(list(model.whitened(x)), pa.list_(pa.float64()))],
                [key, "deviation", "whitened"],
            )

    return vectors.select(key, "x").mapInArrow(project, f"`{key}` {kind}, deviation long, whitened array<double>")
