"""The SQL serving store's narrow form of a total.

The store keeps epoch-second integers for all times, whole-number
expenditure (cents are lost), 32-bit ids and totals, and a ten-character
region.  Values that do not fit are an error, never a wrapped number - the
check is explicit so it holds whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertally.functions.keys import epoch_seconds
from ordertally.schema import STORE_REGION_WIDTH

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def round_half_away(value: Column) -> Column:
    """Nearest integer, halves away from zero (exact for decimals)."""
    return F.round(value, 0)


def checked_int(value: Column, name: str) -> Column:
    """Cast to INT, raising an error for a value outside the INT range."""
    fits = value.isNull() | ((value >= F.lit(INT_MIN)) & (value <= F.lit(INT_MAX)))
    return F.when(fits, value.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} out of INT range: "), value.cast("string")))
    ).cast("int")


def fits_int(value: Column) -> Column:
    """True when ``value`` is NULL or fits a 32-bit integer."""
    return value.isNull() | ((value >= F.lit(INT_MIN)) & (value <= F.lit(INT_MAX)))


def store_region(region: Column) -> Column:
    """Region as the store keeps it: its first ten characters."""
    return F.substring(region, 1, STORE_REGION_WIDTH)


def to_store_form(region: Column, shopid: Column, itemid: Column, ts: Column,
                  expenditure: Column, items: Column, orders: Column,
                  min_pt: Column, max_pt: Column) -> list[Column]:
    """Narrow-form columns (without ``rowkey`` and ``utime``), in store order."""
    return [
        store_region(region).alias("region"),
        checked_int(shopid, "shopid").alias("shopid"),
        checked_int(itemid, "itemid").alias("itemid"),
        checked_int(epoch_seconds(ts), "timestamp").alias("timestamp"),
        checked_int(round_half_away(expenditure), "total_expenditure").alias("total_expenditure"),
        checked_int(items, "total_items_sold").alias("total_items_sold"),
        checked_int(orders, "total_orders").alias("total_orders"),
        checked_int(epoch_seconds(min_pt), "min_processing_time").alias("min_processing_time"),
        checked_int(epoch_seconds(max_pt), "max_processing_time").alias("max_processing_time"),
    ]
