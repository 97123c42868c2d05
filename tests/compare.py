"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math

import duckdb

RAW_TABLES = ("matrix_cells", "indicator_rows", "price_quotes", "region_members", "access_point_groups")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", v)


def _key(row):
    return tuple(("0",) if v is None else ("1", _norm(v)) for v in row)


def close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel=1e-6) -> str | None:
    """None when both hold the same rows (any order), else a description."""
    if len(spark_rows) != len(sql_rows):
        return f"row counts differ: spark {len(spark_rows)}, sql {len(sql_rows)}"
    left = sorted((tuple(r) for r in spark_rows), key=_key)
    right = sorted((tuple(r) for r in sql_rows), key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(close(x, y, rel) for x, y in zip(a, b)):
            return f"row {i} differs:\n spark {a}\n sql   {b}"
    return None
