"""How late orders arrive, and approximate dashboard statistics.

Lag is the message's append second (fraction dropped) minus the order's
event second.  These reports size watermarks and triggers; the approximate
ones use Spark's streaming-friendly sketches (``percentile_approx``,
``approx_count_distinct``) so they are cheap enough for every micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.functions.time_buckets import utc_date, utc_hour, utc_minute
from ordertally.plans.totals import TIMED_ORDERS_SQL, timed_orders

LAG_BUCKETS = [(0, "0"), (60, "1-59"), (600, "60-599"), (3600, "600-3599"), (86400, "3600-86399")]


def _lagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = timed_orders(spark, tables_dir, extra=["append_time"])
    return orders.withColumn("lag", F.unix_seconds("append_time") - F.unix_seconds("timestamp"))


def lag_bucket(lag):
    """Bucket label of a lag in seconds: ahead, 0, 1-59, ..., 86400+."""
    expr = F.when(lag < 0, "ahead").when(lag == 0, "0")
    for upper, label in LAG_BUCKETS[1:]:
        expr = expr.when(lag < upper, label)
    return expr.otherwise("86400+")


def lateness_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per topic and lag bucket, to choose a watermark delay."""
    lagged = _lagged(spark, tables_dir)
    return (lagged.groupBy("topic", lag_bucket(F.col("lag")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("orders")))


def future_timestamp_orders(spark: SparkSession, tables_dir: str, max_ahead: int = 3600) -> DataFrame:
    """Orders stamped more than ``max_ahead`` seconds after they arrived."""
    lagged = _lagged(spark, tables_dir).where(F.col("lag") < -max_ahead)
    return lagged.select("topic", "partition", "offset", "timestamp", "append_time",
                         (-F.col("lag")).alias("ahead_seconds"))


def watermark_loss_report(spark: SparkSession, tables_dir: str, delay: int = 120, max_ahead: int = 3600) -> DataFrame:
    """Orders that watermarked minute totals would leave out, per topic and append hour.

    Orders are taken in one batch per append minute, both topics together. Those
    stamped more than ``max_ahead`` seconds ahead of their arrival never move the
    watermark, which lies ``delay`` seconds behind the newest order of all earlier
    batches; an order is late when its event minute ended by then.
    """
    ahead = F.col("lag") < -max_ahead
    orders = _lagged(spark, tables_dir).select(
        "topic", "timestamp", "count", ahead.alias("is_ahead"), utc_minute(F.col("append_time")).alias("batch"))
    # One row per minute is left for the running maximum.
    newest = orders.where(~F.col("is_ahead")).groupBy("batch").agg(F.max("timestamp").alias("newest"))
    batches = orders.select("batch").distinct().join(newest, "batch", "left")
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    watermark = F.unix_micros(F.max("newest").over(earlier)) - delay * 1_000_000
    batches = batches.select("batch", watermark.alias("watermark"))

    per_minute = (orders.groupBy("topic", "batch", "is_ahead", utc_minute(F.col("timestamp")).alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("count"), F.lit(0)).alias("items")))
    minute_end = (F.unix_seconds("minute") + 60) * F.lit(1_000_000).cast("decimal(20,0)")
    late = ~F.col("is_ahead") & F.coalesce(minute_end <= F.col("watermark"), F.lit(False))
    total = lambda column, where: F.sum(F.when(where, F.col(column)).otherwise(0))
    return (per_minute.join(batches, "batch").withColumn("is_late", late)
            .groupBy("topic", utc_hour(F.col("batch")).alias("hour"))
            .agg(F.sum("n").alias("orders"), total("n", F.col("is_late")).alias("late"),
                 total("n", F.col("is_ahead")).alias("ahead"),
                 total("items", F.col("is_late") | F.col("is_ahead")).alias("lost_items")))


def lateness_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate lag percentiles per topic (rank error at most n / accuracy)."""
    lagged = _lagged(spark, tables_dir)
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99, 0.999], accuracy)
    return (lagged.groupBy("topic").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("topic", "orders", *[F.col("q")[i].alias(name) for i, name in
                                         enumerate(["p50", "p90", "p99", "p999"])]))


def approx_basket_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of quantity per order, per region."""
    orders = timed_orders(spark, tables_dir).where(F.col("count").isNotNull())
    q = F.percentile_approx("count", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (orders.groupBy("region").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("region", "orders", *[F.col("q")[i].cast("int").alias(name) for i, name in
                                          enumerate(["p25", "p50", "p75", "p95"])]))


def approx_distinct_items_per_region_hour(spark: SparkSession, tables_dir: str,
                                          rsd: float = 0.01) -> DataFrame:
    """Approximate distinct items sold per region and event hour (HyperLogLog++)."""
    orders = timed_orders(spark, tables_dir).where(F.col("itemid").isNotNull())
    return (orders.groupBy("region", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("itemid", rsd).alias("distinct_items")))


def approx_heavy_hitter_items(spark: SparkSession, tables_dir: str, share: float = 0.01,
                              tracked: int = 20000) -> DataFrame:
    """Items taking about ``share`` of a UTC day's orders or more, in one bounded-memory pass.

    Counts are within ``3.5 / tracked`` of the day's orders. Items are listed from a
    twentieth below ``share`` on, so that none above it is missed.
    """
    least = 0.95 * share
    orders = timed_orders(spark, tables_dir).where(F.col("itemid").isNotNull())
    top = F.expr(f"approx_top_k(itemid, {int(1 / least) + 1}, {tracked})")
    days = (orders.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("day_orders"), top.alias("top")))
    items = days.select("day", F.inline("top").alias("itemid", "est_orders"), "day_orders")
    return items.where(F.col("est_orders") >= least * F.col("day_orders"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LAGGED_SQL = f"""
SELECT *, epoch_us(append_time) // 1000000 - epoch_us("timestamp") // 1000000 AS lag
FROM ({TIMED_ORDERS_SQL}) AS t
"""

LATENESS_HISTOGRAM_SQL = f"""
SELECT topic,
       CASE WHEN lag < 0 THEN 'ahead' WHEN lag = 0 THEN '0' WHEN lag < 60 THEN '1-59'
            WHEN lag < 600 THEN '60-599' WHEN lag < 3600 THEN '600-3599'
            WHEN lag < 86400 THEN '3600-86399' ELSE '86400+' END AS bucket,
       count(*) AS orders
FROM ({_LAGGED_SQL}) AS l
GROUP BY ALL
"""

FUTURE_TIMESTAMP_ORDERS_SQL = f"""
SELECT topic, "partition", "offset", "timestamp", append_time, -lag AS ahead_seconds
FROM ({_LAGGED_SQL}) AS l
WHERE lag < -3600
"""

WATERMARK_LOSS_REPORT_SQL = f"""
WITH o AS (SELECT *, epoch_us("timestamp") // 1000000 - epoch_us(append_time) // 1000000 > 3600 AS is_ahead,
                  epoch_us(append_time) // 60000000 AS batch
           FROM ({TIMED_ORDERS_SQL}) AS t),
     b AS (SELECT batch, max(max(epoch_us("timestamp")) FILTER (WHERE NOT is_ahead)) OVER (
                      ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000000 AS watermark
           FROM o GROUP BY batch),
     l AS (SELECT o.*, NOT is_ahead AND coalesce(
                      (floor(epoch_us("timestamp") / 60000000) + 1) * 60000000 <= watermark, false) AS is_late
           FROM o JOIN b USING (batch))
SELECT topic, make_timestamp((batch // 60) * 3600000000) AS hour, count(*) AS orders,
       count(*) FILTER (WHERE is_late) AS late, count(*) FILTER (WHERE is_ahead) AS ahead,
       coalesce(sum("count") FILTER (WHERE is_late OR is_ahead), 0) AS lost_items
FROM l GROUP BY ALL
"""
