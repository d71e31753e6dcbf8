"""Fixed schemas of orders, totals and the serving store."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven order fields, in the order producers send them.
ORDER_FIELDS = ["itemid", "count", "timestamp", "price", "orderid", "shopid", "region"]

# Name of the column that collects the text of a value that did not parse.
CORRUPT_COLUMN = "_corrupt_record"

# Schema used to parse one JSON order.  ``price`` is parsed as a JSON number
# (DOUBLE) so that quoted prices are rejected as text; it is converted to an
# exact DECIMAL(12,2) right after parsing.
ORDER_PARSE_SCHEMA = T.StructType([
    T.StructField("itemid", T.IntegerType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("orderid", T.LongType()),
    T.StructField("shopid", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])

PRICE_TYPE = T.DecimalType(12, 2)

# Envelope of a message as a message-bus source delivers it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_ID = ["topic", "partition", "offset"]

GROUP_KEY = ["region", "shopid", "itemid", "timestamp"]

# Columns of a total, in output order.
TOTALS_COLUMNS = [
    "region", "shopid", "itemid", "timestamp",
    "total_expenditure", "total_items_sold", "total_orders",
    "min_processing_time", "max_processing_time", "rowkey",
]

# Columns of the SQL serving store (narrow form), in table order.
STORE_COLUMNS = [
    "rowkey", "region", "shopid", "itemid", "timestamp",
    "total_expenditure", "total_items_sold", "total_orders",
    "min_processing_time", "max_processing_time", "utime",
]

STORE_SCHEMA = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("shopid", T.IntegerType()),
    T.StructField("itemid", T.IntegerType()),
    T.StructField("timestamp", T.IntegerType()),
    T.StructField("total_expenditure", T.IntegerType()),
    T.StructField("total_items_sold", T.IntegerType()),
    T.StructField("total_orders", T.IntegerType()),
    T.StructField("min_processing_time", T.IntegerType()),
    T.StructField("max_processing_time", T.IntegerType()),
    T.StructField("utime", T.TimestampType()),
])

# Width of the store's region column (characters).
STORE_REGION_WIDTH = 10
