"""Orders checked against the item catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.operators.catalogue import attach_catalogue, unlisted_orders
from ordertally.plans.decode_sql import DECODED_MESSAGES_SQL
from ordertally.sources.messages import decoded_messages
from ordertally.sources.tables import read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = read_table(spark, tables_dir, "order_messages")
    return decoded_messages(msgs)


def orders_with_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message with its catalogue price and shop (NULL when unlisted)."""
    orders = _orders(spark, tables_dir).select("topic", "partition", "offset", "itemid", "price", "shopid")
    cat = read_table(spark, tables_dir, "item_catalogue")
    return attach_catalogue(orders, cat).select(
        "topic", "partition", "offset", "itemid", "price", "shopid", "catalogue_price", "catalogue_shopid")


def price_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed item: orders, orders priced off the catalogue (to the cent), their range."""
    joined = (orders_with_catalogue(spark, tables_dir)
              .where(F.col("price").isNotNull() & F.col("catalogue_price").isNotNull()))
    listed = F.round(F.col("catalogue_price"), 2).cast("decimal(12,2)")
    mismatch = F.col("price") != listed
    grouped = joined.groupBy("itemid").agg(
        F.first("catalogue_price").alias("catalogue_price"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(mismatch).alias("mismatched"),
        F.min(F.when(mismatch, F.col("price"))).alias("min_price"),
        F.max(F.when(mismatch, F.col("price"))).alias("max_price"))
    return grouped.where(F.col("mismatched") > 0)


def unknown_item_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders for items missing from the catalogue, per item, with when they were seen."""
    orders = _orders(spark, tables_dir).select("itemid", "append_time")
    cat = read_table(spark, tables_dir, "item_catalogue")
    return (unlisted_orders(orders, cat).groupBy("itemid")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("append_time").alias("first_append"),
                 F.max("append_time").alias("last_append")))


def shop_mismatch_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose shop differs from the catalogue's shop for their item."""
    joined = orders_with_catalogue(spark, tables_dir)
    off = joined.where(F.col("shopid").isNotNull() & F.col("catalogue_shopid").isNotNull()
                       & (F.col("shopid") != F.col("catalogue_shopid")))
    return (off.groupBy("itemid", "shopid")
            .agg(F.first("catalogue_shopid").alias("catalogue_shopid"),
                 F.count(F.lit(1)).alias("messages")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ORDERS_WITH_CATALOGUE_SQL = f"""
SELECT d.topic, d."partition", d."offset", d.itemid, d.price, d.shopid,
       c.price AS catalogue_price, c.shopid AS catalogue_shopid
FROM ({DECODED_MESSAGES_SQL}) AS d LEFT JOIN item_catalogue AS c ON c.itemid = d.itemid
"""

PRICE_MISMATCH_REPORT_SQL = f"""
SELECT itemid, any_value(catalogue_price) AS catalogue_price, count(*) AS orders,
       count(*) FILTER (WHERE price <> CAST(round(catalogue_price, 2) AS DECIMAL(12, 2))) AS mismatched,
       min(price) FILTER (WHERE price <> CAST(round(catalogue_price, 2) AS DECIMAL(12, 2))) AS min_price,
       max(price) FILTER (WHERE price <> CAST(round(catalogue_price, 2) AS DECIMAL(12, 2))) AS max_price
FROM ({ORDERS_WITH_CATALOGUE_SQL}) AS j
WHERE price IS NOT NULL AND catalogue_price IS NOT NULL
GROUP BY itemid
HAVING count(*) FILTER (WHERE price <> CAST(round(catalogue_price, 2) AS DECIMAL(12, 2))) > 0
"""

UNKNOWN_ITEM_ORDERS_SQL = f"""
SELECT itemid, count(*) AS messages, min(append_time) AS first_append, max(append_time) AS last_append
FROM ({DECODED_MESSAGES_SQL}) AS d
WHERE itemid IS NOT NULL AND itemid NOT IN (SELECT itemid FROM item_catalogue)
GROUP BY itemid
"""

SHOP_MISMATCH_ORDERS_SQL = f"""
SELECT itemid, shopid, any_value(catalogue_shopid) AS catalogue_shopid, count(*) AS messages
FROM ({ORDERS_WITH_CATALOGUE_SQL}) AS j
WHERE shopid IS NOT NULL AND catalogue_shopid IS NOT NULL AND shopid <> catalogue_shopid
GROUP BY itemid, shopid
"""
