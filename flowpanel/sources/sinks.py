"""Table sinks.

Every stored table is written once into a folder that the current run chose
(see ``flowpanel.session.new_run_folder``) and then read back, so later steps
start from the stored files instead of recomputing the lineage, and a lost
executor only costs the tasks of the step that was running.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

# Independent tables written at the same time: enough to fill the slots a
# small table's stages leave idle, few enough not to crowd the scheduler.
PARALLEL_WRITES = 4


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    compression: str | None = None,
) -> DataFrame:
    """Write ``df`` to a new folder and return the stored table.

    The folder must not exist yet; nothing is overwritten. Partition columns
    keep their place in the returned table's column order.
    """
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)
    spark = df.sparkSession
    stored = spark.read.schema(df.schema).format(fmt).load(path)
    return stored.select(*df.columns)


def write_tables(
    tables: Mapping[str, tuple[DataFrame, str]], parallel: int = PARALLEL_WRITES
) -> dict[str, DataFrame]:
    """Write independent tables, each ``name -> (df, path)``, as concurrent
    Spark jobs; returns the stored tables by name.

    Each job is submitted from its own thread, so the scheduler runs the
    stages of a small table beside those of a large one instead of after
    them. The first failure is raised once every write has ended.
    """
    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=min(parallel, len(tables))) as pool:
        futures = {name: pool.submit(write_table, df, path) for name, (df, path) in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def write_report(df: DataFrame, path: str, fmt: str = "csv") -> DataFrame:
    """Save a small report table as CSV with a header (or another format)."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return df
