"""Reports and maintenance of the file-based serving table's changelog.

``served_changes`` holds one row per total written by a micro-batch (the
folder ``batch_id=N``).  These plans compact it, read it as of a batch,
audit it, and turn it into the SQL store's narrow form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.store_form import round_half_away, to_store_form
from ordertally.operators.changelog import (
    batch_summary, latest_per_key, shrinking_totals, snapshot_as_of,
)
from ordertally.operators.rollup import rollup_changes
from ordertally.session import new_work_dir
from ordertally.sources.tables import read_table
from ordertally.streaming.levels import clean_up, read_levelled


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file-based serving table's changelog, every batch folder."""
    return read_table(spark, tables_dir, "served_changes")


def compact_served_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot holding only the newest total per rowkey (NULL keys left out)."""
    return latest_per_key(changes(spark, tables_dir))


def snapshot_as_of_batch(spark: SparkSession, tables_dir: str, batch_id: int = 1440) -> DataFrame:
    """The file-based serving table as it stood after micro-batch ``batch_id``."""
    return snapshot_as_of(changes(spark, tables_dir), batch_id)


def changelog_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch: rows, distinct keys, retry repeats and rows without a key."""
    return batch_summary(changes(spark, tables_dir))


def changelog_monotonic_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose running totals shrink between consecutive written batches."""
    return shrinking_totals(changes(spark, tables_dir))


def narrow_changes_for_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog rows in the SQL store's narrow form (a value out of INT range fails)."""
    c = changes(spark, tables_dir)
    return c.select(
        "batch_id", "rowkey",
        *to_store_form(F.col("region"), F.col("shopid"), F.col("itemid"), F.col("timestamp"),
                       F.col("total_expenditure"), F.col("total_items_sold"), F.col("total_orders"),
                       F.col("min_processing_time"), F.col("max_processing_time")))


def expenditure_rounding_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What whole-number expenditure loses, per region, on the compacted snapshot."""
    snap = latest_per_key(changes(spark, tables_dir)).where(F.col("total_expenditure").isNotNull())
    rounded = round_half_away(F.col("total_expenditure"))
    return (snap.groupBy("region")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("total_expenditure").alias("exact_expenditure"),
                 F.sum(rounded.cast("bigint")).alias("stored_expenditure"),
                 F.max(F.abs(F.col("total_expenditure") - rounded)).alias("max_abs_row_loss"))
            .select("region", "row_count", "exact_expenditure", "stored_expenditure",
                    (F.col("exact_expenditure") - F.col("stored_expenditure")).alias("loss"),
                    "max_abs_row_loss"))


def rollup_from_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly dashboard totals per market after every batch that changed them."""
    return rollup_changes(changes(spark, tables_dir)).select(
        "batch_id", "region", "hour", "row_count", "orders", "items_sold", F.col("expenditure").cast("double"))


def levelled_serving_table(spark: SparkSession, tables_dir: str, batches_per_clean_up: int = 240) -> DataFrame:
    """The changelog as a table of few pieces, cleaned up after every so many batches."""
    table = new_work_dir(spark, "levelled-table")
    changes = read_table(spark, tables_dir, "served_changes")
    stretch = F.floor(F.col("batch_id") / batches_per_clean_up)
    for row in changes.select(stretch.alias("n")).distinct().orderBy("n").collect():
        clean_up(table, changes, (row.n + 1) * batches_per_clean_up - 1)
    return read_levelled(spark, table)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TS = "make_timestamp(epoch_us({c}))"

CHANGES_SQL = f"""
SELECT batch_id, rowkey, region, shopid, itemid, {_TS.format(c='"timestamp"')} AS "timestamp",
       total_expenditure, total_items_sold, total_orders,
       {_TS.format(c='min_processing_time')} AS min_processing_time,
       {_TS.format(c='max_processing_time')} AS max_processing_time
FROM served_changes
"""

_PRECEDENCE = ("batch_id DESC NULLS FIRST, total_orders DESC NULLS LAST, "
               "max_processing_time DESC NULLS LAST, total_items_sold DESC NULLS LAST, "
               "total_expenditure DESC NULLS LAST, min_processing_time DESC NULLS LAST, "
               "region DESC NULLS LAST, shopid DESC NULLS LAST, itemid DESC NULLS LAST, "
               '"timestamp" DESC NULLS LAST')


def _latest_sql(where: str = "TRUE") -> str:
    return f"""
SELECT batch_id, rowkey, region, shopid, itemid, "timestamp", total_expenditure, total_items_sold,
       total_orders, min_processing_time, max_processing_time
FROM (SELECT *, row_number() OVER (PARTITION BY rowkey ORDER BY {_PRECEDENCE}) AS rn
      FROM ({CHANGES_SQL}) AS c WHERE rowkey IS NOT NULL AND {where}) AS r
WHERE rn = 1
"""


COMPACT_SERVED_CHANGES_SQL = _latest_sql()

SNAPSHOT_AS_OF_BATCH_SQL = _latest_sql("batch_id <= 1440")

CHANGELOG_BATCH_SUMMARY_SQL = """
SELECT batch_id, count(*) AS row_count, count(DISTINCT rowkey) AS distinct_rowkeys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM served_changes AS d
                                          WHERE d.batch_id = c.batch_id) AS x) AS repeated_rows,
       count(*) FILTER (WHERE rowkey IS NULL) AS null_key_rows
FROM served_changes AS c
GROUP BY batch_id
"""

CHANGELOG_MONOTONIC_CHECK_SQL = """
WITH b AS (SELECT rowkey, batch_id, max(total_orders) AS orders, max(total_items_sold) AS items
           FROM served_changes WHERE rowkey IS NOT NULL GROUP BY ALL),
     l AS (SELECT rowkey, batch_id,
                  lag(batch_id) OVER w AS prev_batch_id,
                  lag(orders) OVER w AS prev_orders, orders,
                  lag(items) OVER w AS prev_items, items
           FROM b WINDOW w AS (PARTITION BY rowkey ORDER BY batch_id))
SELECT * FROM l
WHERE prev_batch_id IS NOT NULL
  AND (coalesce(orders < prev_orders, false) OR coalesce(items < prev_items, false))
"""

NARROW_CHANGES_FOR_STORE_SQL = """
SELECT batch_id, rowkey, left(region, 10) AS region, CAST(shopid AS INTEGER) AS shopid,
       CAST(itemid AS INTEGER) AS itemid,
       CAST(epoch_us("timestamp") // 1000000 AS INTEGER) AS "timestamp",
       CAST(round(total_expenditure) AS INTEGER) AS total_expenditure,
       CAST(total_items_sold AS INTEGER) AS total_items_sold,
       CAST(total_orders AS INTEGER) AS total_orders,
       CAST(epoch_us(min_processing_time) // 1000000 AS INTEGER) AS min_processing_time,
       CAST(epoch_us(max_processing_time) // 1000000 AS INTEGER) AS max_processing_time
FROM served_changes
"""

EXPENDITURE_ROUNDING_LOSS_SQL = f"""
SELECT region, count(*) AS row_count, sum(total_expenditure) AS exact_expenditure,
       CAST(sum(CAST(round(total_expenditure) AS BIGINT)) AS BIGINT) AS stored_expenditure,
       sum(total_expenditure) - sum(CAST(round(total_expenditure) AS BIGINT)) AS loss,
       max(abs(total_expenditure - round(total_expenditure))) AS max_abs_row_loss
FROM ({COMPACT_SERVED_CHANGES_SQL}) AS s
WHERE total_expenditure IS NOT NULL
GROUP BY region
"""

# Every version of a key holds until the next batch that writes the key.
ROLLUP_FROM_CHANGES_SQL = f"""
WITH versions AS (
    SELECT batch_id, region, date_trunc('hour', "timestamp") AS hour, total_orders, total_items_sold,
           total_expenditure, lead(batch_id) OVER (PARTITION BY rowkey ORDER BY batch_id) AS until
    FROM (SELECT *, row_number() OVER (PARTITION BY rowkey, batch_id ORDER BY {_PRECEDENCE}) AS rn
          FROM ({CHANGES_SQL}) AS c WHERE rowkey IS NOT NULL) AS r
    WHERE rn = 1),
touched AS (
    SELECT batch_id, region, hour FROM versions WHERE hour IS NOT NULL
    UNION
    SELECT until, region, hour FROM versions WHERE hour IS NOT NULL AND until IS NOT NULL)
SELECT t.batch_id, t.region, t.hour, count(v.batch_id) AS row_count, CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(total_items_sold) AS BIGINT) AS items_sold, sum(total_expenditure) AS expenditure
FROM touched AS t LEFT JOIN versions AS v
  ON v.hour = t.hour AND v.region IS NOT DISTINCT FROM t.region
 AND v.batch_id <= t.batch_id AND (v.until IS NULL OR v.until > t.batch_id)
GROUP BY t.batch_id, t.region, t.hour
"""
