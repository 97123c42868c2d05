"""Incremental maintenance of stored tables.

Three stores, each owning one folder:

- ``AnnualCostStore``: price survey files arrive one at a time; each is
  merged into the stored annual corridor costs, recomputing only the
  corridor-years it touches.
- ``EdgeStore``: matrix workbooks arrive over time; each new workbook's
  edges are appended once.
- ``PanelStore``: the regional panel stored by year; years whose inputs
  changed are rebuilt and only they are replaced.

The stores never modify a written file. Every attempt writes
into a fresh folder, and a batch counts as applied only once a row naming
that folder is appended to the store's ledger. A stop in the middle of a
batch therefore leaves an unreferenced folder and no half-applied batch; a
rerun of an applied batch finds it in the ledger and does nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpanel.operators.joins import null_safe_condition
from flowpanel.plans import matrices as mat
from flowpanel.plans import quotes as quo
from flowpanel.session import join_path

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("batch", T.StringType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("years", T.ArrayType(T.IntegerType())),
    ]
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


class _Ledger:
    """Append-only record of applied batches, one small file per commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def rows(self) -> list:
        if not _exists(self.spark, self.path):
            return []
        return sorted(
            self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path).collect(),
            key=lambda r: r["seq"],
        )

    def applied(self) -> set[str]:
        return {r["batch"] for r in self.rows()}

    def append(self, entries: list[tuple[str, str, str | None, list[int | None] | None]]) -> None:
        start = len(self.rows())
        rows = [(start + i + 1, *entry) for i, entry in enumerate(entries)]
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path
        )


def batches_by_file(df: DataFrame) -> list[tuple[str, DataFrame]]:
    """The rows of each ``file_name``, in file name order.

    The file list is one name per arrived file, so it is read on the driver.
    """
    names = sorted(r[0] for r in df.select("file_name").distinct().collect())
    return [(name, df.where(F.col("file_name") == name)) for name in names]


def _keys_match(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    renamed = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys]).distinct()
    cond = null_safe_condition(left, renamed, [(k, f"__k_{k}") for k in keys])
    return left.join(renamed, cond, how)


def _in_years(years: Iterable[int | None]) -> Column:
    """Rows of one of the years; None stands for rows without a year."""
    years = set(years)
    known = F.col("year").isin(sorted(years - {None}))
    return F.coalesce(known, F.lit(False)) | F.col("year").isNull() if None in years else known


class _YearlyRows:
    """Rows stored as ``batch=<attempt>/year=<year>`` under one folder.

    Every attempt adds a batch folder. Readers name the attempts that count,
    and the years they want of each, so only those partitions are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def write(self, rows: DataFrame, attempt: str) -> None:
        folder = join_path(self.path, f"batch={attempt}")
        rows.write.mode("errorifexists").partitionBy("year").parquet(folder)

    def read(self, schema: T.StructType, wanted: Column) -> DataFrame:
        stored = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
        return self.spark.read.schema(stored).parquet(self.path).where(wanted).select(*schema.names)


def _latest(ledger_rows: list) -> Column:
    """The rows of each year's latest batch."""
    latest = {year: row["data_path"] for row in ledger_rows for year in row["years"]}
    wanted = [
        (F.col("batch") == attempt) & _in_years(y for y, a in latest.items() if a == attempt)
        for attempt in sorted(set(latest.values()))
    ]
    return reduce(or_, wanted, F.lit(False))


class AnnualCostStore:
    """Stored annual corridor costs, updated one survey file at a time.

    The store keeps the typed quotes of every applied file, since a touched
    group's means and its first and last quote need them all, and the costs
    by year. A file rewrites the costs of the years it touches and leaves
    other years as they are.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ledger = _Ledger(spark, join_path(path, "applied_files"))
        self.quotes = _YearlyRows(spark, join_path(path, "quotes"))
        self.costs = _YearlyRows(spark, join_path(path, "costs"))

    def current(self) -> DataFrame:
        """The stored annual costs (empty before the first batch)."""
        rows = self.ledger.rows()
        if not rows:
            return self.spark.createDataFrame([], self._cost_schema())
        return self.costs.read(self._cost_schema(), _latest(rows))

    def _cost_schema(self) -> T.StructType:
        fields = []
        strings = {"sender_code", "receiver_code", *quo.FIRST_COLUMNS, *quo.LAST_COLUMNS}
        for c in quo.COST_COLUMNS:
            kind = T.IntegerType() if c == "year" else T.StringType() if c in strings else T.DoubleType()
            fields.append(T.StructField(c, kind))
        return T.StructType(fields)

    def apply(self, batch: tuple[str, DataFrame], access_groups: DataFrame) -> bool:
        """Merge one file's quotes. Returns False when it was applied before."""
        name, raw = batch
        rows = self.ledger.rows()
        if name in {r["batch"] for r in rows}:
            return False
        attempt = f"file-{uuid.uuid4().hex}"
        clean = quo.clean_quotes(raw, access_groups)
        self.quotes.write(clean, attempt)
        new = self.quotes.read(clean.schema, F.col("batch") == attempt)
        years = [r[0] for r in new.select("year").distinct().collect()]  # one row per year

        keys = list(quo.COST_KEYS)
        touched = new.select(*keys)
        attempts = [attempt, *(r["data_path"] for r in rows)]
        everything = self.quotes.read(clean.schema, F.col("batch").isin(attempts) & _in_years(years))
        merged = quo.annual_corridor_costs(_keys_match(everything, touched, keys, "left_semi"))
        if rows:
            kept = _keys_match(self.current().where(_in_years(years)), touched, keys, "left_anti")
            merged = kept.unionByName(merged)
        self.costs.write(merged, attempt)
        self.ledger.append([(name, attempt, None, years)])
        return True


class EdgeStore:
    """Stored matrix edges, appended one workbook at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.ledger = _Ledger(spark, join_path(path, "loaded_files"))

    def loaded(self) -> set[str]:
        return self.ledger.applied()

    def load(self, cells: DataFrame) -> list[str]:
        """Convert and append every workbook not loaded yet; returns them.

        All new workbooks are converted in one job into a fresh folder
        partitioned by file, then recorded in the ledger; only recorded
        files are visible, so each file is loaded all or nothing.
        """
        done = self.loaded()
        pending = cells
        if done:
            names = self.spark.createDataFrame([(n,) for n in sorted(done)], "__done string")
            # One name per loaded workbook, all of which this list holds already.
            names = F.broadcast(names)
            pending = cells.join(names, cells["file_name"] == names["__done"], "left_anti")
        files = sorted(r[0] for r in pending.select("file_name").distinct().collect())
        if not files:
            return []
        folder = join_path(self.path, "edges", uuid.uuid4().hex)
        edges = mat.matrix_edges(pending)
        edges.write.mode("errorifexists").partitionBy("file_name").parquet(folder)
        self.ledger.append([(f, folder, None, None) for f in files])
        return files

    def current(self) -> DataFrame:
        """The stored edges of every recorded workbook."""
        rows = self.ledger.rows()
        schema = T.StructType(
            [
                T.StructField("sheet_row", T.LongType()),
                T.StructField("sheet_col", T.IntegerType()),
                T.StructField("kind", T.StringType()),
                T.StructField("year", T.IntegerType()),
                T.StructField("sender_name", T.StringType()),
                T.StructField("sender_code", T.StringType()),
                T.StructField("receiver_name", T.StringType()),
                T.StructField("value", T.DoubleType()),
                T.StructField("file_name", T.StringType()),
            ]
        )
        if not rows:
            return self.spark.createDataFrame([], schema).select(*mat.EDGE_COLUMNS)
        by_folder: dict[str, list[str]] = {}
        for r in rows:
            by_folder.setdefault(r["data_path"], []).append(r["batch"])
        parts = [
            self.spark.read.schema(schema).parquet(folder).where(F.col("file_name").isin(files))
            for folder, files in by_folder.items()
        ]
        return reduce(DataFrame.unionByName, parts).select(*mat.EDGE_COLUMNS)


class PanelStore:
    """The regional panel stored by year.

    ``refresh`` compares a fingerprint of every year's inputs with the one
    recorded when the year was stored, rebuilds the years that differ and
    leaves the files of other years alone. A year that has no rows any more
    is recorded as such, so its old rows are gone too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ledger = _Ledger(spark, join_path(path, "refreshed_years"))
        self.rows = _YearlyRows(spark, join_path(path, "panel"))

    def current(self, schema: T.StructType) -> DataFrame:
        """The stored panel, in the columns and types of ``schema``."""
        rows = self.ledger.rows()
        if not rows:
            return self.spark.createDataFrame([], schema)
        return self.rows.read(schema, _latest(rows))

    def refresh(self, study) -> list[int | None]:
        """Rebuild the years whose inputs changed since they were stored; returns them."""
        found = input_fingerprints(study)
        stored = {r["years"][0]: r["state"] for r in self.ledger.rows()}
        changed = [y for y in {**stored, **found} if stored.get(y) != found.get(y)]
        if changed:
            attempt = f"refresh-{uuid.uuid4().hex}"
            self.rows.write(study.panel().where(_in_years(changed)), attempt)
            self.ledger.append([(str(y), attempt, found.get(y), [y]) for y in changed])
        return changed


def input_fingerprints(study) -> dict[int | None, str]:
    """A digest of everything the panel of each year is built from.

    Covers the years that have flows. Row order does not matter; repeated
    rows do.
    """
    def digest(of: Column) -> Column:
        parts = F.count("*"), F.bit_xor(of), F.sum(F.pmod(of, F.lit(1 << 31)))
        return F.concat_ws(" ", *parts)

    region = study.region.agg(digest(F.xxhash64(*study.region.columns))).first()[0]
    inputs = {"flows": study.flows, "stock": study.stock, "indicators": study.indicators, "costs": study.costs}
    hashed = [
        df.select("year", F.lit(name).alias("input"), F.xxhash64(F.lit(name), *df.columns).alias("hash"))
        for name, df in inputs.items()
    ]
    by_year = reduce(DataFrame.unionAll, hashed).groupBy("year").agg(
        digest(F.col("hash")).alias("digest"), F.bool_or(F.col("input") == "flows").alias("has_flows")
    )
    return {r["year"]: f"{region} {r['digest']}" for r in by_year.where("has_flows").collect()}
