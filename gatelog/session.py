"""Session construction and shared scratch storage.

Jobs that cut lineage (iterative graph work, model fitting, streaming
checkpoints, staged writes) need a folder every executor can reach.  On a
cluster that folder is named by ``spark.checkpoint.dir``; this module reads it
from the session and only falls back to a private temporary folder when the
setting is absent (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # The only broadcasts are of reduced dimensions and per-partition boundary
    # tables; the planner and adaptive execution broadcast a side only when its
    # measured size is under this bound, and use a sort-merge join otherwise.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.ui.enabled": "false",
}

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, executors: int, cores_per_executor: int,
                 target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Settings sized for a cluster run over ``input_bytes`` of Parquet input.

    Shuffle partitions start at about one per ``target_partition_bytes`` of
    input (and at least three waves of tasks), so that each shuffle partition
    fits an executor core's memory share; adaptive execution then coalesces
    small ones and splits skewed ones around the same advisory size.  Scan
    splits use the same size.
    """
    cores = max(1, executors * cores_per_executor)
    partitions = max(3 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "gatelog", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the operators assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext).  Only when neither is set, as in local tests, a private
    temporary folder is created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="gatelog-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows, written as Parquet below the shared checkpoint root and read again, so that later steps share them."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def limit_python_batches(spark: SparkSession, size: int = 4 << 20) -> None:
    """Hand rows to Python workers in batches of at most ``size`` bytes, from now on in this session.

    The usual batches of 10,000 rows take hundreds of megabytes in each worker
    if the rows are long texts, and as much again on the way there.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count (the default parallelism when it is not a number)."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)
