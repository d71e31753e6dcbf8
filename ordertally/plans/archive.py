"""Archived JSON-lines files of orders: decoding, summaries, totals, backfills.

``archive_lines`` holds the files' lines as ``(path, line_no, line)``.  The
same plans run on real files through
:func:`ordertally.sources.archive.read_archive_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.decode import encode_orders
from ordertally.functions.time_buckets import utc_date
from ordertally.operators.changelog import latest_per_key
from ordertally.operators.store import storable, totals_to_store_rows, upsert_snapshot
from ordertally.operators.totals import MINUTE, SECOND, order_totals
from ordertally.plans.decode_sql import DECODED_ARCHIVE_LINES_SQL
from ordertally.plans.totals import DUCK_ROWKEY
from ordertally.schema import ORDER_FIELDS
from ordertally.session import new_work_dir
from ordertally.sources.archive import decoded_archive_lines
from ordertally.sources.tables import read_table

REPLAY_TOPIC = "shop-orders-replay"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archived JSON-lines files as ``(path, line_no, line)`` rows."""
    return read_table(spark, tables_dir, "archive_lines")


def decode_archive_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-blank archived line decoded with the fixed order schema."""
    decoded = decoded_archive_lines(lines(spark, tables_dir))
    return decoded.select("path", "line_no", *ORDER_FIELDS, "malformed")


def archive_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived file: lines, blank and malformed lines, timed orders, event-time range."""
    decoded = decoded_archive_lines(lines(spark, tables_dir), include_blank=True)
    timed = ~F.col("blank") & ~F.col("malformed") & F.col("timestamp").isNotNull()
    return (decoded.groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("blank")).alias("blank_lines"),
                 F.count_if(~F.col("blank") & F.col("malformed")).alias("malformed_lines"),
                 F.count_if(timed).alias("timed_orders"),
                 F.min(F.when(timed, F.col("timestamp"))).alias("min_event_time"),
                 F.max(F.when(timed, F.col("timestamp"))).alias("max_event_time")))


def archive_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship's per-second totals over the archived lines (for backfill)."""
    return order_totals(decoded_archive_lines(lines(spark, tables_dir)), grain=SECOND)


def republish_archive_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived orders encoded as JSON messages (integer-second time), without key,
    for the replay topic.  Malformed lines are left out.

    :func:`ordertally.streaming.sinks.publish_to_kafka` sends the result with
    producer retries.
    """
    decoded = decoded_archive_lines(lines(spark, tables_dir)).where(~F.col("malformed"))
    return decoded.select(F.lit(REPLAY_TOPIC).alias("topic"),
                          F.lit(None).cast("binary").alias("key"),
                          encode_orders().alias("value"))


def write_backfill(archived: DataFrame, path: str, grain: str = SECOND) -> DataFrame:
    """Totals of archived lines in the store's form, written under the new folder ``path``.

    ``rows`` holds one row per row key, ``counts`` one row with the blank and malformed
    lines and the groups set aside because the store cannot hold them (no row key, or
    shop or time out of range). Returns the rows.
    """
    lines_read, groups = Observation("archived lines"), Observation("groups")
    decoded = decoded_archive_lines(archived, include_blank=True).observe(
        lines_read, F.count_if(F.col("blank")).alias("blank_lines"),
        F.count_if(~F.col("blank") & F.col("malformed")).alias("malformed_lines"))
    totals = order_totals(decoded.where(~F.col("blank")), grain=grain, keep_exact=True)
    totals = totals.observe(groups, F.count_if(~storable(totals)).alias("groups_set_aside"))
    rows = latest_per_key(totals_to_store_rows(totals.where(storable(totals))), precedence=["total_orders"])
    rows.write.parquet(f"{path}/rows")
    spark = archived.sparkSession
    counts = [F.lit(n).cast("bigint").alias(name) for name, n in {**lines_read.get, **groups.get}.items()]
    spark.range(1).select(*counts).write.parquet(f"{path}/counts")
    return spark.read.parquet(f"{path}/rows")


def archive_backfill_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute totals of the archived files, upserted into an empty minute store."""
    return write_backfill(lines(spark, tables_dir), new_work_dir(spark, "minute-backfill"), MINUTE)


def archive_backfill_to_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second totals of the archived files upserted by rowkey into the serving store."""
    written = write_backfill(lines(spark, tables_dir), new_work_dir(spark, "backfill"))
    return upsert_snapshot(read_table(spark, tables_dir, "served_totals"), written)


def store_vs_archive_diff(spark: SparkSession, tables_dir: str, day: str = "2024-05-05") -> DataFrame:
    """Reconcile the stored totals of ``day`` with totals recomputed from the archive.

    status: ``missing`` (only recomputed), ``extra`` (only stored), ``stale``
    (both, some total differs; NULL equals only NULL) or ``same``.  The
    recomputed expenditure is rounded like the store rounds it.
    """
    computed = (order_totals(decoded_archive_lines(lines(spark, tables_dir)),
                             grain=SECOND, keep_exact=True)
                .where(F.col("rowkey").isNotNull() & (utc_date(F.col("timestamp")) == F.lit(day).cast("date")))
                .select("rowkey",
                        F.col("total_orders").alias("computed_orders"),
                        F.col("total_items_sold").alias("computed_items"),
                        F.round("exact_expenditure", 0).cast("bigint").alias("computed_expenditure")))
    # Groups that share a key overwrite each other in the store.
    computed = latest_per_key(computed, precedence=["computed_orders"])
    stored = (read_table(spark, tables_dir, "served_totals")
              .where(utc_date(F.timestamp_seconds("timestamp")) == F.lit(day).cast("date"))
              .select("rowkey",
                      F.col("total_orders").cast("bigint").alias("stored_orders"),
                      F.col("total_items_sold").cast("bigint").alias("stored_items"),
                      F.col("total_expenditure").cast("bigint").alias("stored_expenditure")))
    same = (F.col("stored_orders").eqNullSafe(F.col("computed_orders"))
            & F.col("stored_items").eqNullSafe(F.col("computed_items"))
            & F.col("stored_expenditure").eqNullSafe(F.col("computed_expenditure")))
    in_stored = F.col("_in_stored")
    in_computed = F.col("_in_computed")
    both = (stored.withColumn("_in_stored", F.lit(True))
            .join(computed.withColumn("_in_computed", F.lit(True)), "rowkey", "full_outer"))
    status = (F.when(in_stored.isNull(), "missing")
              .when(in_computed.isNull(), "extra")
              .when(same, "same").otherwise("stale"))
    return both.select("rowkey", status.alias("status"), "stored_orders", "computed_orders",
                       "stored_items", "computed_items", "stored_expenditure", "computed_expenditure")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

DECODE_ARCHIVE_LINES_SQL = f"""
SELECT path, line_no, itemid, "count", "timestamp", price, orderid, shopid, region, malformed
FROM ({DECODED_ARCHIVE_LINES_SQL}) AS d
"""

ARCHIVE_FILE_SUMMARY_SQL = f"""
WITH d AS ({DECODED_ARCHIVE_LINES_SQL})
SELECT a.path, count(*) AS lines,
       count(*) FILTER (WHERE d.path IS NULL) AS blank_lines,
       count(*) FILTER (WHERE d.malformed) AS malformed_lines,
       count(*) FILTER (WHERE NOT d.malformed AND d."timestamp" IS NOT NULL) AS timed_orders,
       min(d."timestamp") FILTER (WHERE NOT d.malformed) AS min_event_time,
       max(d."timestamp") FILTER (WHERE NOT d.malformed) AS max_event_time
FROM archive_lines AS a LEFT JOIN d ON a.path = d.path AND a.line_no = d.line_no
GROUP BY a.path
"""

ARCHIVE_ORDER_TOTALS_SQL = f"""
SELECT region, shopid, itemid, "timestamp",
       CAST(sum(price) AS DOUBLE) AS total_expenditure,
       CAST(sum("count") AS BIGINT) AS total_items_sold,
       count(orderid) AS total_orders,
       {DUCK_ROWKEY.format(ts='"timestamp"')} AS rowkey
FROM ({DECODED_ARCHIVE_LINES_SQL}) AS o
WHERE "timestamp" IS NOT NULL
GROUP BY region, shopid, itemid, "timestamp"
"""

_IN_INT = "BETWEEN -2147483648 AND 2147483647"

ARCHIVE_BACKFILL_MINUTE_SQL = f"""
SELECT rowkey, left(region, 10) AS region, CAST(shopid AS INTEGER) AS shopid,
       CAST(itemid AS INTEGER) AS itemid, CAST(epoch_us(minute) // 1000000 AS INTEGER) AS "timestamp",
       CAST(round(expenditure) AS INTEGER) AS total_expenditure,
       CAST(items AS INTEGER) AS total_items_sold, CAST(orders AS INTEGER) AS total_orders
FROM (SELECT region, shopid, itemid, minute, sum(price) AS expenditure, sum("count") AS items,
             count(orderid) AS orders, {DUCK_ROWKEY.format(ts='minute')} AS rowkey
      FROM (SELECT *, date_trunc('minute', "timestamp") AS minute
            FROM ({DECODED_ARCHIVE_LINES_SQL}) AS d WHERE "timestamp" IS NOT NULL) AS o
      GROUP BY region, shopid, itemid, minute) AS t
WHERE rowkey IS NOT NULL AND epoch_us(minute) // 1000000 {_IN_INT}
"""

ARCHIVE_BACKFILL_TO_STORE_SQL = f"""
WITH w AS (
  SELECT rowkey, left(region, 10) AS region, CAST(shopid AS INTEGER) AS shopid,
         CAST(itemid AS INTEGER) AS itemid, CAST(epoch_us("timestamp") // 1000000 AS INTEGER) AS "timestamp",
         CAST(round(expenditure) AS INTEGER) AS total_expenditure,
         CAST(items AS INTEGER) AS total_items_sold, CAST(orders AS INTEGER) AS total_orders
  FROM (SELECT region, shopid, itemid, "timestamp", sum(price) AS expenditure, sum("count") AS items,
               count(orderid) AS orders, {DUCK_ROWKEY.format(ts='"timestamp"')} AS rowkey
        FROM ({DECODED_ARCHIVE_LINES_SQL}) AS d WHERE "timestamp" IS NOT NULL
        GROUP BY region, shopid, itemid, "timestamp") AS t
  WHERE rowkey IS NOT NULL AND epoch_us("timestamp") // 1000000 {_IN_INT}
)
SELECT rowkey, region, shopid, itemid, "timestamp", total_expenditure, total_items_sold, total_orders
FROM served_totals WHERE rowkey NOT IN (SELECT rowkey FROM w)
UNION ALL
SELECT * FROM w
"""

STORE_VS_ARCHIVE_DIFF_SQL = f"""
WITH c AS (
  SELECT rowkey, total_orders AS computed_orders, total_items_sold AS computed_items,
         CAST(round(CAST(expenditure AS DECIMAL(38, 2))) AS BIGINT) AS computed_expenditure
  FROM (SELECT region, shopid, itemid, "timestamp", sum(price) AS expenditure,
               CAST(sum("count") AS BIGINT) AS total_items_sold, count(orderid) AS total_orders,
               {DUCK_ROWKEY.format(ts='"timestamp"')} AS rowkey
        FROM ({DECODED_ARCHIVE_LINES_SQL}) AS d WHERE "timestamp" IS NOT NULL
        GROUP BY region, shopid, itemid, "timestamp") AS t
  WHERE rowkey IS NOT NULL AND CAST("timestamp" AS DATE) = DATE '2024-05-05'
),
s AS (
  SELECT rowkey, CAST(total_orders AS BIGINT) AS stored_orders,
         CAST(total_items_sold AS BIGINT) AS stored_items,
         CAST(total_expenditure AS BIGINT) AS stored_expenditure
  FROM served_totals
  WHERE CAST(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS DATE) = DATE '2024-05-05'
)
SELECT coalesce(s.rowkey, c.rowkey) AS rowkey,
       CASE WHEN s.rowkey IS NULL THEN 'missing' WHEN c.rowkey IS NULL THEN 'extra'
            WHEN s.stored_orders IS NOT DISTINCT FROM c.computed_orders
             AND s.stored_items IS NOT DISTINCT FROM c.computed_items
             AND s.stored_expenditure IS NOT DISTINCT FROM c.computed_expenditure THEN 'same'
            ELSE 'stale' END AS status,
       stored_orders, computed_orders, stored_items, computed_items, stored_expenditure, computed_expenditure
FROM s FULL OUTER JOIN c ON s.rowkey = c.rowkey
"""
