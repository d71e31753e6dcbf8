"""Parquet tables of the order domain, read by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("order_messages", "archive_lines", "item_catalogue", "served_totals", "served_changes",
          "partner_messages")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` (``<name>.parquet``) in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread_for_parsing(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Make sure row-by-row parsing can use every core.

    A file written as one large row group cannot be split, so its scan is a
    single task.  When the scan has fewer partitions than the cluster's
    default parallelism, rows are spread first - by hash of ``keys`` when
    given (so a later de-duplication on those keys needs no shuffle of its
    own), else round-robin.  On large inputs the scan already has enough
    splits and nothing is added to the plan.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan the scan as it is.
        return df
    if partitions >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


# Raw JSON text tables, where decoding each row dominates the cost, with the
# keys that identify a row (copies share them).
RAW_TEXT_TABLES = {
    "order_messages": ["topic", "partition", "offset"],
    "archive_lines": None,
    "partner_messages": ["offset"],
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in RAW_TEXT_TABLES:
        df = spread_for_parsing(df, RAW_TEXT_TABLES[name])
    return df
