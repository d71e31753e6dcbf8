"""Orders and the serving store for SQL clients, with the row key as an SQL function."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertally.plans.decode_sql import DECODED_ARCHIVE_LINES_SQL
from ordertally.sources.archive import decoded_archive_lines
from ordertally.sources.tables import read_table

# The same key as :func:`ordertally.functions.keys.row_key`.
ROW_KEY = """
CREATE OR REPLACE TEMPORARY FUNCTION row_key(region STRING, itemid BIGINT, shopid BIGINT, event_time TIMESTAMP)
RETURNS STRING
COMMENT 'Key of the stored total that an order belongs to; NULL if any part is NULL'
RETURN regexp_replace(md5(CAST(concat(region, CAST(itemid AS STRING), CAST(shopid AS STRING),
                                      CAST(unix_seconds(event_time) AS STRING)) AS BINARY)), '^0+(?=.)', '')
"""


def offer_to_sql(orders: DataFrame, store: DataFrame) -> None:
    """Make the views ``decoded_orders`` and ``order_store`` and the function ``row_key``.

    They last as long as the session. Spark puts the function's text into the queries that
    call it, so a lookup by a computed key reaches the store's scan as a filter.
    """
    orders.createOrReplaceTempView("decoded_orders")
    store.createOrReplaceTempView("order_store")
    orders.sparkSession.sql(ROW_KEY)


TRACE_ORDERS = """
SELECT o.path, o.line_no, o.orderid, o.rowkey, s.rowkey IS NOT NULL AS found, s.total_orders AS stored_orders,
       s.total_items_sold AS stored_items, s.total_expenditure AS stored_expenditure
FROM (SELECT *, row_key(region, itemid, shopid, timestamp) AS rowkey FROM decoded_orders) AS o
LEFT JOIN order_store AS s ON s.rowkey = o.rowkey
"""


def trace_orders_in_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored total that each archived order went into, found with SQL alone."""
    offer_to_sql(decoded_archive_lines(read_table(spark, tables_dir, "archive_lines")),
                 read_table(spark, tables_dir, "served_totals"))
    return spark.sql(TRACE_ORDERS)


# Reference SQL (DuckDB).
TRACE_ORDERS_IN_STORE_SQL = f"""
WITH o AS (SELECT path, line_no, orderid, ltrim(md5(region || CAST(itemid AS VARCHAR) || CAST(shopid AS VARCHAR) ||
                  CAST(epoch_us("timestamp") // 1000000 AS VARCHAR)), '0') AS rowkey
           FROM ({DECODED_ARCHIVE_LINES_SQL}) AS a)
SELECT path, line_no, orderid, o.rowkey, s.rowkey IS NOT NULL AS found, s.total_orders AS stored_orders,
       s.total_items_sold AS stored_items, s.total_expenditure AS stored_expenditure
FROM o LEFT JOIN served_totals AS s ON s.rowkey = o.rowkey
"""
