"""Reshaping from long to wide without silent aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_unique(
    df: DataFrame,
    ids: Sequence[str],
    name_col: str,
    value_col: str,
    names: Mapping[str, str],
    what: str = "value",
) -> DataFrame:
    """Spread ``value_col`` into one column per name, one row per ``ids``.

    ``names`` maps each value of ``name_col`` to its output column. Absent
    names give NULL. Repeated rows with the same value count once; two
    different values for one key and name raise an error. This is one
    aggregate of conditional min and max per name, so it plans a single
    shuffle with partial aggregation, and the check cannot be pruned away
    because it guards the output value itself.
    """
    def quoted(name: str) -> str:
        return "`" + name.replace("`", "``") + "`"

    def literal(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    n, v = quoted(name_col), quoted(value_col)
    where_key = ", ".join(f"CAST({quoted(k)} AS STRING)" for k in ids)
    exprs: list[Column] = []
    for source, target in names.items():
        hit = f"{n} = {literal(source)}"
        lo, hi = f"min(CASE WHEN {hit} THEN {v} END)", f"max(CASE WHEN {hit} THEN {v} END)"
        rows, filled = f"count(CASE WHEN {hit} THEN 1 END)", f"count(CASE WHEN {hit} THEN {v} END)"
        message = f"concat({literal(f'two different {what}s for {target} at ')}, concat_ws(', ', {where_key}))"
        # One SQL expression per output column keeps plan building cheap.
        exprs.append(F.expr(
            f"CASE WHEN coalesce({lo} <> {hi} OR ({filled} > 0 AND {filled} < {rows}), false) "
            f"THEN CAST(raise_error({message}) AS DOUBLE) ELSE {hi} END"
        ).alias(target))
    return df.groupBy(*ids).agg(*exprs)
