"""Totals over the order topics: the flagship and its rollups.

The flagship groups timed orders per region, shop, item and exact event
second; the other plans reuse the same decoded, de-duplicated orders.
Orders are filtered to timed ones and projected to the needed columns
*before* the de-duplication shuffle, which therefore moves narrow rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.functions.decode import is_blank, message_text, strip_line
from ordertally.functions.keys import row_key
from ordertally.functions.store_form import fits_int
from ordertally.functions.time_buckets import utc_date, utc_hour, utc_minute
from ordertally.operators.totals import (
    MINUTE, SECOND, order_totals, totals_of_distinct_texts, weighted_revenue,
)
from ordertally.plans.decode_sql import ARCHIVE_TEXT_SQL, DECODED_MESSAGES_SQL, json_order_decode_sql
from ordertally.schema import MESSAGE_ID
from ordertally.sources.messages import decoded_messages, distinct_messages
from ordertally.sources.tables import read_table

TOTAL_FIELDS = ["region", "shopid", "itemid", "timestamp", "price", "count", "orderid"]


def timed_orders(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Decoded orders with an event time, one per distinct message."""
    msgs = read_table(spark, tables_dir, "order_messages")
    decoded = decoded_messages(msgs, distinct=False)
    timed = decoded.where(F.col("timestamp").isNotNull())
    cols = list(dict.fromkeys([*MESSAGE_ID, *(extra or []), *TOTAL_FIELDS]))
    return distinct_messages(timed.select(*cols))


def order_totals_per_second(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: totals per region, shop, item and exact event second, with row key."""
    return order_totals(timed_orders(spark, tables_dir), grain=SECOND)


def order_totals_epoch_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship totals for export, with every time as 64-bit epoch seconds.

    The same rows as the flagship; only the three time columns become BIGINT
    seconds.  Event times read from millisecond values lie tens of thousands
    of years ahead, beyond what many clients' date types hold (Python's
    ``datetime`` ends at year 9999), so exports carry plain numbers.
    """
    t = order_totals_per_second(spark, tables_dir)
    return t.select(
        "region", "shopid", "itemid", F.unix_seconds("timestamp").alias("timestamp"),
        "total_expenditure", "total_items_sold", "total_orders",
        F.unix_seconds("min_processing_time").alias("min_processing_time"),
        F.unix_seconds("max_processing_time").alias("max_processing_time"), "rowkey")


def order_totals_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute rollup keyed by the epoch-aligned minute start."""
    return order_totals(timed_orders(spark, tables_dir), grain=MINUTE)


def order_totals_with_delimited_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship totals with an unambiguous ``|``-separated row key."""
    return order_totals(timed_orders(spark, tables_dir), grain=SECOND, key="delimited")


def order_totals_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second totals where a message sent again byte for byte counts once."""
    msgs = read_table(spark, tables_dir, "order_messages")
    return totals_of_distinct_texts(msgs.select(F.sha2(F.col("value"), 256).alias("_digest"),
                                                message_text(F.col("value")).alias("_text")))


def unified_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second totals over live messages and archived files together.

    Both sources' texts are stripped of a byte-order mark and surrounding
    white space; identical texts count as one order, so the replay topic's
    copies of archived lines are counted once.
    """
    msgs = read_table(spark, tables_dir, "order_messages")
    lines = read_table(spark, tables_dir, "archive_lines")
    msg_text = msgs.select(strip_line(message_text(F.col("value"))).alias("_text"))
    line_text = (lines.where(~is_blank(F.col("line")))
                 .select(strip_line(F.col("line")).alias("_text")))
    texts = msg_text.unionByName(line_text)
    return totals_of_distinct_texts(
        texts.select(F.unhex(F.sha2(F.col("_text").cast("binary"), 256)).alias("_digest"), "_text"))


def minute_revenue_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity-weighted revenue (sum of price x count) per region, shop, item, minute."""
    return weighted_revenue(timed_orders(spark, tables_dir))


def hourly_region_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard rollup: orders, items sold and expenditure per region and event hour."""
    orders = timed_orders(spark, tables_dir)
    return (orders.groupBy("region", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count("orderid").alias("orders"),
                 F.sum("count").alias("items_sold"),
                 F.sum("price").cast("double").alias("expenditure")))


def daily_shop_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and UTC day: orders, items sold, expenditure and distinct items."""
    orders = timed_orders(spark, tables_dir)
    return (orders.groupBy("shopid", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count("orderid").alias("orders"),
                 F.sum("count").alias("items_sold"),
                 F.sum("price").cast("double").alias("expenditure"),
                 F.count_distinct("itemid").alias("distinct_items")))


def top_items_per_region_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items by quantity per region and UTC day.

    The rank filter lets Spark limit each window group to ``k`` rows before
    the shuffle (window group limit), so a busy region-day is never moved
    whole.
    """
    orders = (timed_orders(spark, tables_dir)
              .where(F.col("region").isNotNull() & F.col("itemid").isNotNull()))
    per_item = (orders.groupBy("region", utc_date(F.col("timestamp")).alias("day"), "itemid")
                .agg(F.sum("count").alias("items_sold"))
                .where(F.col("items_sold").isNotNull()))
    w = Window.partitionBy("region", "day").orderBy(F.desc("items_sold"), F.asc("itemid"))
    ranked = per_item.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("region", "day", F.col("rank").cast("int").alias("rank"),
                         "itemid", "items_sold")


# Markets charted by the series report, as sent (exact text).
SERIES_REGIONS = ["TW", "ID", "TH", "VN", "MY", "PH", "SG", "BR"]


def _epoch(text: str) -> int:
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def item_minute_series(spark: SparkSession, tables_dir: str, itemid: int = 417321,
                       regions: list[str] | None = None,
                       start: str = "2024-05-06T00:00:00",
                       end: str = "2024-05-09T00:00:00") -> DataFrame:
    """Dense per-minute series of one item per market, zero minutes filled.

    The grid of (region, minute) is generated from one ``range`` - its size
    is fixed by the parameters - and left-joined with the item's per-minute
    counts, which are at most that many rows.
    """
    regions = regions or SERIES_REGIONS
    lo, hi = _epoch(start), _epoch(end)
    minutes = (hi - lo) // 60
    orders = timed_orders(spark, tables_dir)
    sel = orders.where((F.col("itemid") == itemid) & F.col("region").isin(regions)
                       & (F.col("timestamp") >= F.timestamp_seconds(F.lit(lo)))
                       & (F.col("timestamp") < F.timestamp_seconds(F.lit(hi))))
    # Orders are counted by their ids, items over all orders, as in the totals.
    counts = (sel.groupBy("region", utc_minute(F.col("timestamp")).alias("minute"))
              .agg(F.count("orderid").alias("orders"),
                   F.coalesce(F.sum("count"), F.lit(0)).alias("items_sold")))
    region_array = F.array(*[F.lit(r) for r in regions])
    grid = spark.range(len(regions) * minutes).select(
        F.element_at(region_array, (F.col("id") / minutes).cast("int") + 1).alias("region"),
        F.timestamp_seconds(F.lit(lo) + (F.col("id") % minutes) * 60).alias("minute"))
    joined = grid.join(counts, ["region", "minute"], "left")
    return joined.select("region", "minute",
                         F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                         F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"))


def flash_sale_minutes(spark: SparkSession, tables_dir: str, start: str = "2024-05-06T00:00:00",
                       end: str = "2024-05-09T00:00:00", min_orders: int = 5,
                       burst_factor: float = 10.0) -> DataFrame:
    """Item-minutes with a burst of orders: at least ``min_orders`` and at least
    ``burst_factor`` times the item's mean orders per minute over the range."""
    lo, hi = _epoch(start), _epoch(end)
    range_minutes = (hi - lo) / 60.0
    orders = timed_orders(spark, tables_dir)
    sel = orders.where(F.col("itemid").isNotNull() & F.col("orderid").isNotNull()
                       & (F.col("timestamp") >= F.timestamp_seconds(F.lit(lo)))
                       & (F.col("timestamp") < F.timestamp_seconds(F.lit(hi))))
    per_minute = (sel.groupBy("itemid", utc_minute(F.col("timestamp")).alias("minute"))
                  .agg(F.count(F.lit(1)).alias("orders")))
    item_total = F.sum("orders").over(Window.partitionBy("itemid"))
    with_mean = per_minute.withColumn("mean_orders", item_total / F.lit(range_minutes))
    return (with_mean.where((F.col("orders") >= min_orders)
                            & (F.col("orders") >= F.lit(burst_factor) * F.col("mean_orders")))
            .select("itemid", "minute", "orders", "mean_orders"))


def rowkey_collision_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys shared by two or more distinct groups (they would overwrite each other)."""
    totals = order_totals_per_second(spark, tables_dir).where(F.col("rowkey").isNotNull())
    return (totals.groupBy("rowkey").agg(F.count(F.lit(1)).alias("groups"))
            .where(F.col("groups") >= 2))


def groups_corrected_late(spark: SparkSession, tables_dir: str, min_lag_seconds: int = 60) -> DataFrame:
    """Per-second groups corrected by an order arriving ``min_lag_seconds`` or
    more after its event time."""
    orders = timed_orders(spark, tables_dir, extra=["append_time"])
    lag = F.unix_seconds("append_time") - F.unix_seconds("timestamp")
    late = orders.withColumn("lag", lag).where(F.col("lag") >= min_lag_seconds)
    grouped = late.groupBy("region", "shopid", "itemid", "timestamp").agg(
        F.count(F.lit(1)).alias("late_orders"), F.max("lag").alias("max_lag_seconds"))
    return grouped.select("region", "shopid", "itemid", "timestamp", "late_orders",
                          "max_lag_seconds",
                          row_key(F.col("region"), F.col("itemid"), F.col("shopid"),
                                  F.col("timestamp")).alias("rowkey"))


def unstorable_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-second totals the SQL store cannot hold, with the reason.

    ``null_rowkey``: a key part (region, item, shop) is NULL.
    ``time_out_of_range``: the event second does not fit the store's INT
    column - typically millisecond times read as seconds.
    ``shop_out_of_range``: the shop id does not fit its INT column.  The store jobs set
    these totals aside instead of failing every batch on them.
    """
    t = order_totals_per_second(spark, tables_dir)
    secs = F.unix_seconds("timestamp")
    reason = (F.when(F.col("rowkey").isNull(), "null_rowkey")
              .when((secs < F.lit(-(2 ** 31))) | (secs > F.lit(2 ** 31 - 1)), "time_out_of_range")
              .when(~fits_int(F.col("shopid")), "shop_out_of_range"))
    return (t.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("region", "shopid", "itemid", "timestamp", "total_orders",
                    "total_items_sold", "rowkey", "reason"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what each plan returns; used by the tests.

DUCK_ROWKEY = ("ltrim(md5(region || CAST(itemid AS VARCHAR) || CAST(shopid AS VARCHAR) || "
               "CAST(epoch_us({ts}) // 1000000 AS VARCHAR)), '0')")

TIMED_ORDERS_SQL = f"""SELECT * FROM ({DECODED_MESSAGES_SQL}) AS d WHERE "timestamp" IS NOT NULL"""

ORDER_TOTALS_SQL = f"""
SELECT region, shopid, itemid, "timestamp",
       CAST(sum(price) AS DOUBLE) AS total_expenditure,
       CAST(sum("count") AS BIGINT) AS total_items_sold,
       count(orderid) AS total_orders,
       {DUCK_ROWKEY.format(ts='"timestamp"')} AS rowkey
FROM ({TIMED_ORDERS_SQL}) AS o
GROUP BY region, shopid, itemid, "timestamp"
"""

ORDER_TOTALS_MINUTE_SQL = f"""
SELECT region, shopid, itemid, minute AS "timestamp",
       CAST(sum(price) AS DOUBLE) AS total_expenditure,
       CAST(sum("count") AS BIGINT) AS total_items_sold,
       count(orderid) AS total_orders,
       {DUCK_ROWKEY.format(ts='minute')} AS rowkey
FROM (SELECT *, date_trunc('minute', "timestamp") AS minute FROM ({TIMED_ORDERS_SQL}) AS t) AS o
GROUP BY region, shopid, itemid, minute
"""

ORDER_TOTALS_DELIMITED_KEY_SQL = f"""
SELECT region, shopid, itemid, "timestamp",
       CAST(sum(price) AS DOUBLE) AS total_expenditure,
       CAST(sum("count") AS BIGINT) AS total_items_sold,
       count(orderid) AS total_orders,
       ltrim(md5(region || '|' || CAST(itemid AS VARCHAR) || '|' || CAST(shopid AS VARCHAR) || '|' ||
                 CAST(epoch_us("timestamp") // 1000000 AS VARCHAR)), '0') AS rowkey
FROM ({TIMED_ORDERS_SQL}) AS o
GROUP BY region, shopid, itemid, "timestamp"
"""


def _totals_over_texts_sql(texts_sql: str) -> str:
    decoded = json_order_decode_sql(texts_sql, ["k"])
    return f"""
SELECT region, shopid, itemid, "timestamp",
       CAST(sum(price) AS DOUBLE) AS total_expenditure,
       CAST(sum("count") AS BIGINT) AS total_items_sold,
       count(orderid) AS total_orders,
       {DUCK_ROWKEY.format(ts='"timestamp"')} AS rowkey
FROM ({decoded}) AS o
WHERE "timestamp" IS NOT NULL
GROUP BY region, shopid, itemid, "timestamp"
"""


ORDER_TOTALS_DEDUPLICATED_SQL = _totals_over_texts_sql(
    "SELECT DISTINCT decode(value) AS t, 1 AS k FROM order_messages")

UNIFIED_ORDER_TOTALS_SQL = _totals_over_texts_sql(rf"""
SELECT DISTINCT t, 1 AS k FROM (
  SELECT regexp_replace(regexp_replace(decode(value), '^' || chr(65279), ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS t
  FROM order_messages
  UNION ALL
  SELECT t FROM ({ARCHIVE_TEXT_SQL}) AS a
) AS u
""")

MINUTE_REVENUE_WEIGHTED_SQL = f"""
SELECT region, shopid, itemid, date_trunc('minute', "timestamp") AS minute,
       CAST(sum(price * "count") AS DOUBLE) AS revenue,
       count(orderid) AS orders
FROM ({TIMED_ORDERS_SQL}) AS o
GROUP BY ALL
"""

HOURLY_REGION_SALES_SQL = f"""
SELECT region, date_trunc('hour', "timestamp") AS hour,
       count(orderid) AS orders, CAST(sum("count") AS BIGINT) AS items_sold,
       CAST(sum(price) AS DOUBLE) AS expenditure
FROM ({TIMED_ORDERS_SQL}) AS o
GROUP BY ALL
"""

DAILY_SHOP_SALES_SQL = f"""
SELECT shopid, CAST("timestamp" AS DATE) AS day,
       count(orderid) AS orders, CAST(sum("count") AS BIGINT) AS items_sold,
       CAST(sum(price) AS DOUBLE) AS expenditure, count(DISTINCT itemid) AS distinct_items
FROM ({TIMED_ORDERS_SQL}) AS o
GROUP BY ALL
"""

TOP_ITEMS_PER_REGION_DAY_SQL = f"""
SELECT region, day, rank, itemid, items_sold FROM (
  SELECT region, day, itemid, items_sold,
         CAST(row_number() OVER (PARTITION BY region, day ORDER BY items_sold DESC, itemid) AS INTEGER) AS rank
  FROM (SELECT region, CAST("timestamp" AS DATE) AS day, itemid, CAST(sum("count") AS BIGINT) AS items_sold
        FROM ({TIMED_ORDERS_SQL}) AS o
        WHERE region IS NOT NULL AND itemid IS NOT NULL
        GROUP BY ALL) AS p
  WHERE items_sold IS NOT NULL
) AS r WHERE rank <= 10
"""

ITEM_MINUTE_SERIES_SQL = f"""
WITH grid AS (
  SELECT r.region, m.minute
  FROM (SELECT unnest(['TW', 'ID', 'TH', 'VN', 'MY', 'PH', 'SG', 'BR']) AS region) AS r,
       (SELECT make_timestamp(CAST(1714953600 + 60 * i AS BIGINT) * 1000000) AS minute
        FROM range(4320) AS t(i)) AS m
),
c AS (
  SELECT region, date_trunc('minute', "timestamp") AS minute, count(orderid) AS orders,
         CAST(coalesce(sum("count"), 0) AS BIGINT) AS items_sold
  FROM ({TIMED_ORDERS_SQL}) AS o
  WHERE itemid = 417321
  GROUP BY ALL
)
SELECT g.region, g.minute, coalesce(c.orders, 0) AS orders, coalesce(c.items_sold, 0) AS items_sold
FROM grid AS g LEFT JOIN c ON g.region = c.region AND g.minute = c.minute
"""

FLASH_SALE_MINUTES_SQL = f"""
WITH s AS (
  SELECT itemid, date_trunc('minute', "timestamp") AS minute
  FROM ({TIMED_ORDERS_SQL}) AS o
  WHERE itemid IS NOT NULL AND orderid IS NOT NULL
    AND "timestamp" >= TIMESTAMP '2024-05-06 00:00:00' AND "timestamp" < TIMESTAMP '2024-05-09 00:00:00'
),
p AS (SELECT itemid, minute, count(*) AS orders FROM s GROUP BY ALL),
m AS (SELECT itemid, sum(orders) / 4320.0 AS mean_orders FROM p GROUP BY itemid)
SELECT p.itemid, p.minute, p.orders, CAST(m.mean_orders AS DOUBLE) AS mean_orders
FROM p JOIN m USING (itemid)
WHERE p.orders >= 5 AND p.orders >= 10 * m.mean_orders
"""

ROWKEY_COLLISION_AUDIT_SQL = f"""
SELECT rowkey, count(*) AS groups
FROM ({ORDER_TOTALS_SQL}) AS t
WHERE rowkey IS NOT NULL
GROUP BY rowkey
HAVING count(*) >= 2
"""

GROUPS_CORRECTED_LATE_SQL = f"""
SELECT region, shopid, itemid, "timestamp", count(*) AS late_orders, max(lag) AS max_lag_seconds,
       {DUCK_ROWKEY.format(ts='"timestamp"')} AS rowkey
FROM (SELECT *, epoch_us(append_time) // 1000000 - epoch_us("timestamp") // 1000000 AS lag
      FROM ({TIMED_ORDERS_SQL}) AS t) AS o
WHERE lag >= 60
GROUP BY region, shopid, itemid, "timestamp"
"""

UNSTORABLE_TOTALS_SQL = f"""
SELECT region, shopid, itemid, "timestamp", total_orders, total_items_sold, rowkey,
       CASE WHEN rowkey IS NULL THEN 'null_rowkey' 
            WHEN epoch_us("timestamp") // 1000000 NOT BETWEEN -2147483648 AND 2147483647 THEN 'time_out_of_range'
            ELSE 'shop_out_of_range' END AS reason
FROM ({ORDER_TOTALS_SQL}) AS t
WHERE rowkey IS NULL OR epoch_us("timestamp") // 1000000 NOT BETWEEN -2147483648 AND 2147483647
   OR shopid NOT BETWEEN -2147483648 AND 2147483647
"""

ORDER_TOTALS_EXPORT_SQL = f"""
SELECT region, shopid, itemid, epoch_us("timestamp") // 1000000 AS "timestamp",
       total_expenditure, total_items_sold, total_orders, rowkey
FROM ({ORDER_TOTALS_SQL}) AS t
"""
