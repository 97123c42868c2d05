"""Join helpers: null-safe equi-joins and role suffixes.

Joins carry no broadcast hint by default. Spark broadcasts a side only when
its size is below ``spark.sql.autoBroadcastJoinThreshold``: statically from
the plan's size estimate (an upper bound for scans, filters and
aggregates), and again at run time under adaptive execution, from the
measured size of the side's shuffle output. A side above the threshold is
sort-merge joined, with adaptive skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(
    left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]
) -> Column:
    """AND of ``left[a] <=> right[b]`` over the key pairs.

    Null-safe equality still plans as a hash or sort-merge equi-join.
    """
    return reduce(
        lambda acc, c: acc & c,
        [left[a].eqNullSafe(right[b]) for a, b in pairs],
    )


def left_join_null_safe(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    how: str = "left",
) -> DataFrame:
    """Join on key pairs with NULL matching NULL, dropping the right keys.

    The right side's key columns are renamed first so names never clash.
    """
    keyed = [(a, f"__key_{b}") for a, b in pairs]
    renamed = right.withColumnsRenamed({b: f"__key_{b}" for _, b in pairs})
    cond = null_safe_condition(left, renamed, keyed)
    keep = [left[c] for c in left.columns] + [
        renamed[c] for c in renamed.columns if not c.startswith("__key_")
    ]
    return left.join(renamed, cond, how).select(*keep)


def suffix_columns(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Append ``suffix`` to every column name except those in ``keep``."""
    return df.withColumnsRenamed({c: f"{c}{suffix}" for c in df.columns if c not in keep})


def semi_join_values(df: DataFrame, column: str, members: DataFrame, member_col: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of the members' values."""
    small = members.select(F.col(member_col).alias("__member")).distinct()
    return df.join(small, df[column] == small["__member"], "left_semi")
