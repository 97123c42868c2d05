"""Session helpers: the shared storage folder and per-run output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder of its own; on a
    cluster a missing setting is an error, because a machine-local folder
    is not visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="flowpanel-store-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder path no earlier run has used, under the storage root."""
    return f"{storage_root(spark)}/flowpanel/{job}-{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path parts with '/', which works for local paths and URIs."""
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


# Bytes of input per scan task and per shuffle partition that an executor
# core processes comfortably without spilling.
PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths``, from file system metadata
    only (no file is opened)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(conf)
        if fs.exists(hadoop_path):
            total += fs.getContentSummary(hadoop_path).getLength()
    return total


def scale_settings(total_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session settings for inputs of ``total_bytes``.

    The shuffle starts with one partition per ``partition_bytes`` of input
    (the panel's joins carry at most a few times the input), and adaptive
    execution then merges small partitions and splits skewed ones, so one
    hot corridor or sender does not hold up a stage.
    """
    partitions = max(8, -(-total_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def apply_scale_settings(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Size the session for the inputs under ``paths``; returns what it set.

    Opt-in: call it once before running jobs over a large data folder.
    """
    settings = scale_settings(input_bytes(spark, paths))
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
