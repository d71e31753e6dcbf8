"""Spark session settings and shared working folders.

The jobs are written for a large cluster: adaptive execution re-plans
shuffles at run time (partition coalescing and skew splitting), the state of
streaming aggregates lives in RocksDB so it can exceed executor memory, and
every timestamp is interpreted in UTC.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes.  Callers may override any of
# them through ``extra``.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Plan many shuffle partitions and let adaptive execution coalesce them
    # to ~128 MB each, and split skewed join partitions at run time.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state on local disk through RocksDB, checkpointed as
    # changelogs so a commit uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One memory limit for all state partitions of an executor, however many.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows of the state would look up each key again when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ordertally", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, replay folders and lineage-cutting tables are
    placed under it, so that they survive the loss of any executor. Where the
    setting is missing, the session's warehouse folder takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
