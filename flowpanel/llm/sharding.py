"""Uniform shuffle of a table into shards of exact sizes.

Rows first fall into blocks by a hash. For every block, the number of rows it
sends to every cell (a slice of a shard) is drawn from the multivariate
hypergeometric distribution: the counts that a truly random permutation of
all rows would give, with every cell filled exactly. Each block is then
permuted locally and dealt out by these counts, rows travel to their cells,
and each cell is permuted again. Every slot of every shard is thus known
without sorting a whole shard anywhere, and no block or cell grows with one
hot key, because both are filled by hash and by count.

All randomness comes from hashes and a seeded generator, so a task that runs
again after a lost executor makes the same choices.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The communication matrix has BLOCKS rows and shards x cells columns: a few
# million small counts at most, whatever the size of the table.
BLOCKS = 1024
CELLS_PER_SHARD = 32

# Rows over which one hypergeometric draw stays exact in double precision.
_DRAW_ROWS = 900_000_000


def _even_split(total: int, parts: int) -> np.ndarray:
    """``total`` in whole parts that differ by at most one."""
    return np.diff(total * np.arange(parts + 1, dtype=object) // parts).astype(np.int64)


def cell_sizes(rows: int, shards: int, cells_per_shard: int = CELLS_PER_SHARD) -> np.ndarray:
    """Exact number of rows of every cell, shard by shard."""
    return np.concatenate([_even_split(int(n), cells_per_shard) for n in _even_split(rows, shards)])


def communication_matrix(block_rows: np.ndarray, cells: np.ndarray, seed: int) -> np.ndarray:
    """Rows that each block (row) sends to each cell (column).

    Row sums are the blocks' rows and column sums the cells' sizes. Tables
    too large for one exact draw are drawn in waves of blocks, each of which
    fills its share of every cell.
    """
    rng = np.random.default_rng(seed)
    done = np.cumsum(block_rows)
    total = int(done[-1]) if len(done) else 0
    wave = (done - block_rows) // _DRAW_ROWS
    filled_to = np.concatenate([[0], np.cumsum(cells)]).astype(object)
    out, before = np.zeros((len(block_rows), len(cells)), np.int64), np.zeros(len(cells), np.int64)
    for k in np.unique(wave):
        blocks = np.flatnonzero(wave == k)
        after = np.diff(int(done[blocks[-1]]) * filled_to // max(total, 1)).astype(np.int64)
        left, before = after - before, after
        for b in blocks:
            out[b] = rng.multivariate_hypergeometric(left, int(block_rows[b]), method="marginals")
            left -= out[b]
    return out


def shuffle_into_shards(
    df: DataFrame, key: str, shards: int, seed: int = 17,
    blocks: int = BLOCKS, cells_per_shard: int = CELLS_PER_SHARD,
) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0 and up, without a gap).

    Shard sizes differ by at most one row. ``key`` seeds the permutations: it
    should be nearly unique. Rows with equal or null keys are kept apart by
    their other columns, and fully equal rows are interchangeable. Only the
    columns of ``df`` travel, so select the narrow ones first and join texts
    later. Columns of ``df`` named ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    names = df.columns
    ties = [c for c in names if c != key]
    rows = df.select(
        F.struct(*names).alias("row"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(blocks)).cast("int").alias("block"),
        F.xxhash64(F.lit(seed + 1), F.col(key)).alias("first_order"),
        F.xxhash64(F.lit(seed + 2), F.col(key)).alias("second_order"),
    )
    sizes = np.zeros(blocks, np.int64)
    for block, n in rows.groupBy("block").count().collect():  # at most `blocks` rows
        sizes[block] = n
    cells = cell_sizes(int(sizes.sum()), shards, cells_per_shard)
    matrix = communication_matrix(sizes, cells, seed)
    dealt = df.sparkSession.createDataFrame(
        [(b, ends) for b, ends in enumerate(np.cumsum(matrix, axis=1).tolist()) if sizes[b]],
        "block int, ends array<bigint>",
    )
    starts = np.cumsum(cells) - cells
    within_shard = starts - np.repeat(starts[::cells_per_shard], cells_per_shard)

    tie_order = [F.col(f"row.`{c}`") for c in ties]
    in_block = Window.partitionBy("block").orderBy("first_order", *tie_order)
    in_cell = Window.partitionBy("cell").orderBy("second_order", *tie_order)
    return (
        rows.withColumn("place", F.row_number().over(in_block))
        .join(F.broadcast(dealt), "block")
        .withColumn("cell", F.expr("size(filter(ends, e -> e < place))"))
        .select("row", "second_order", "cell")
        .withColumn("place", F.row_number().over(in_cell))
        .select(
            "row.*",
            F.floor(F.col("cell") / cells_per_shard).cast("int").alias("shard"),
            (F.element_at(F.lit(within_shard.tolist()), F.col("cell") + 1) + F.col("place") - 1)
            .cast("long").alias("slot"),
        )
    )
