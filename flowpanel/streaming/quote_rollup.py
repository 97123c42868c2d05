"""Annual corridor costs maintained from a stream of price quotes.

The quotes are read with Structured Streaming, typed with a stream-static
join to the (small, broadcast) access label table, and rolled up by
corridor and year in a stateful streaming aggregation. The aggregate keeps,
per group, the partial buffers of the means and of the first and last quote
in file then line order, so a late quote for an earlier year simply updates
its group, in whichever micro-batch it arrives.

Each micro-batch emits the groups it changed (update mode). ``foreachBatch``
writes them into a fresh folder and then records the folder with its batch
id in a ledger. The stored table is, per group, the row of the latest
recorded batch. On restart, Spark replays from its checkpoint any batch
whose commit it did not log; a replayed batch produces the same rows, and
the reader takes one folder per batch id, so no quote counts twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowpanel.plans import quotes as quo
from flowpanel.session import join_path
from flowpanel.sources.tables import PRICE_QUOTES, table_path

BATCH_LEDGER_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("path", T.StringType())]
)

# Bytes of files in one micro-batch: its fixed costs are then small beside its work.
BATCH_BYTES = 1 << 30

# The groups' state lies on local disk, since there may be nearly as many groups as quotes.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def quote_stream(
    spark: SparkSession, schema: T.StructType, data_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """The price quote table of ``data_dir`` read as a file stream.

    The table is either one Parquet file or a folder of Parquet files; new
    files in the folder arrive as new micro-batches of about ``batch_bytes``,
    so their number follows the size of the table and not its number of files.
    """
    path = table_path(data_dir, PRICE_QUOTES)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if _is_file(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


class StreamRollup:
    """A table under ``folder`` with one row per value of ``keys``, maintained
    from a stream by the grouped aggregate ``rollup``."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], rollup: Callable[[DataFrame], DataFrame]
    ):
        self.spark = spark
        self.keys = list(keys)
        self.rollup = rollup
        self.checkpoint = join_path(folder, "checkpoint")
        self.changes = join_path(folder, "changes")
        self.ledger = join_path(folder, "committed_batches")

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        path = join_path(self.changes, f"batch-{batch_id}-{uuid.uuid4().hex}")
        batch.withColumn("__batch_id", F.lit(batch_id).cast("long")).write.mode(
            "errorifexists"
        ).parquet(path)
        self.spark.createDataFrame([(batch_id, path)], BATCH_LEDGER_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.ledger)

    def start(self, quotes: DataFrame, available_now: bool = True):
        """Start the streaming query; returns the ``StreamingQuery``."""
        writer = (
            self.rollup(quotes).writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._write_batch)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        # A query keeps the settings of its start, so the session gets its own back.
        conf = self.spark.conf
        before = {name: conf.get(name, None) for name in STATE_SETTINGS}
        for name, value in STATE_SETTINGS.items():
            conf.set(name, value)
        try:
            return writer.start()
        finally:
            for name, value in before.items():
                conf.unset(name) if value is None else conf.set(name, value)

    def run(self, quotes: DataFrame) -> None:
        """Process everything available, then stop."""
        query = self.start(quotes, available_now=True)
        query.awaitTermination()

    def current(self, together: Sequence[str] = ()) -> DataFrame:
        """The maintained table: per key, its latest batch's row.

        Rows that are equal in ``together``, which are some of the keys, lie in one
        partition, so that a later step on these keys needs no shuffle of its own.
        """
        ledger = self.spark.read.schema(BATCH_LEDGER_SCHEMA).parquet(self.ledger)
        # One folder per batch id: a replayed batch wrote the same rows again.
        chosen = ledger.groupBy("batch_id").agg(F.min("path").alias("path")).collect()
        paths = [r["path"] for r in chosen]
        changes = self.spark.read.parquet(*paths)
        if together:
            changes = changes.repartition(*together)
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("__batch_id"))
        latest = changes.withColumn("__place", F.row_number().over(newest_first)).where("__place = 1")
        return latest.drop("__place", "__batch_id")


class QuoteStreamRollup(StreamRollup):
    """Streaming rollup of quotes into annual corridor costs under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, access_groups: DataFrame):
        super().__init__(
            spark, folder, quo.COST_KEYS,
            lambda quotes: quo.annual_corridor_costs(quo.clean_quotes(quotes, access_groups)),
        )
