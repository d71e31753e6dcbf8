"""Changelogs of totals and the snapshots they compact into.

A changelog row is the *full new total* of a group written by one
micro-batch.  The newest row per key wins: the highest ``batch_id``; if one
batch holds different rows for a key (a retried batch written twice with
different run times), more ``total_orders`` wins, then the later
``max_processing_time``, then more ``total_items_sold``.  The remaining
columns only make the choice deterministic.

Compaction is an aggregate (the largest row) rather than a window, so Spark
combines rows on the map side before the shuffle: a key rewritten by many
batches never travels whole to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHANGELOG_COLUMNS = [
    "batch_id", "rowkey", "region", "shopid", "itemid", "timestamp",
    "total_expenditure", "total_items_sold", "total_orders",
    "min_processing_time", "max_processing_time",
]

# Precedence of a changelog row for its key, most significant first.
NEWEST_FIRST = ["batch_id", "total_orders", "max_processing_time", "total_items_sold"]


def latest_per_key(changes: DataFrame, key: str = "rowkey",
                   precedence: list[str] | None = None) -> DataFrame:
    """Newest row per non-NULL ``key`` (all columns of the chosen row)."""
    precedence = precedence or NEWEST_FIRST
    cols = changes.columns
    # Compared column by column in this order; the row is shuffled once, not beside its rank.
    ranked = precedence + [c for c in cols if c not in precedence and c != key]
    keyed = changes.where(F.col(key).isNotNull())
    chosen = keyed.groupBy(key).agg(F.max(F.struct(*[F.col(c) for c in ranked])).alias("_row"))
    return chosen.select(*[F.col(key if c == key else f"_row.{c}").alias(c) for c in cols])


def snapshot_as_of(changes: DataFrame, batch_id: int) -> DataFrame:
    """The table as it stood after micro-batch ``batch_id``."""
    return latest_per_key(changes.where(F.col("batch_id") <= batch_id))


def batch_summary(changes: DataFrame) -> DataFrame:
    """Per batch: rows, distinct keys, rows repeated by retries, rows without key.

    Whole rows are grouped first (NULL equals NULL there), so repeats are
    counted without a join.
    """
    cols = changes.columns
    rows = changes.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (rows.groupBy("batch_id")
            .agg(F.sum("_n").alias("row_count"),
                 F.count_distinct("rowkey").alias("distinct_rowkeys"),
                 F.count(F.lit(1)).alias("_distinct_rows"),
                 F.coalesce(F.sum(F.when(F.col("rowkey").isNull(), F.col("_n"))), F.lit(0))
                 .alias("null_key_rows"))
            .select("batch_id", F.col("row_count").cast("bigint").alias("row_count"),
                    "distinct_rowkeys",
                    (F.col("row_count") - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
                    F.col("null_key_rows").cast("bigint").alias("null_key_rows")))


def shrinking_totals(changes: DataFrame) -> DataFrame:
    """Keys whose running totals shrink from one written batch to the next.

    Per key and batch the largest ``total_orders`` and ``total_items_sold``
    are taken; a row is reported when either is smaller than in the key's
    previous batch (a NULL never counts as smaller).
    """
    per_batch = (changes.where(F.col("rowkey").isNotNull())
                 .groupBy("rowkey", "batch_id")
                 .agg(F.max("total_orders").alias("orders"),
                      F.max("total_items_sold").alias("items")))
    w = Window.partitionBy("rowkey").orderBy("batch_id")
    with_prev = per_batch.select(
        "rowkey", "batch_id",
        F.lag("batch_id").over(w).alias("prev_batch_id"),
        F.lag("orders").over(w).alias("prev_orders"), "orders",
        F.lag("items").over(w).alias("prev_items"), "items")
    shrunk = (F.coalesce(F.col("orders") < F.col("prev_orders"), F.lit(False))
              | F.coalesce(F.col("items") < F.col("prev_items"), F.lit(False)))
    return with_prev.where(F.col("prev_batch_id").isNotNull() & shrunk)


def latest_per_group(changes: DataFrame, keys: list[str], version: str = "batch_id") -> DataFrame:
    """Last row written per group (NULL is a group value), by ``version``.

    An update-mode changelog's final state: for each group the row of the
    highest ``version``.  An aggregate, so rows combine before the shuffle. They
    are not sorted either, if text stands only in ``keys``; what depends on the
    group, like its row key, can be among them.
    """
    newest = [F.max_by(c, version).alias(c) for c in changes.columns if c not in keys]
    return changes.groupBy(*keys).agg(*newest).select(*changes.columns)
