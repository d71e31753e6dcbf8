"""Next-hour demand forecast over an hourly series, per key.

    forecast(h+1) = 0.5 * wma3(h) + 0.5 * value(h+1-24h)   if the day-ago hour exists
                  = wma3(h)                                otherwise,
    wma3(h) = (3 * value(h) + 2 * value(h-1) + value(h-2)) / 6  (over the hours present)

The forecast made at hour ``h`` uses only hours up to ``h``.  Windows are
partitioned by key over hourly rows - a few thousand rows per key, whatever
the order volume behind them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_hour_forecast(series: DataFrame, key: str, value: str) -> DataFrame:
    """Per key and hour: the value, the forecast of the next hour, and (on
    history) the actual next value and the absolute error.

    ``series`` has one row per key and hour with a value. Hours missing between a
    key's first and last one count as zero; the windows reach for them by their
    distance in hours, so a gap of any length costs nothing.
    """
    series = series.withColumn("_hour", F.floor(F.unix_seconds("hour") / 3600))
    whole = Window.partitionBy(key)
    first, last = F.min("_hour").over(whole), F.max("_hour").over(whole)

    def at(distance: int) -> Column:
        frame = whole.orderBy("_hour").rangeBetween(distance, distance)
        there = F.col("_hour") + distance
        return F.when(there.between(first, last), F.coalesce(F.sum(value).over(frame), F.lit(0)))

    lag1, lag2 = at(-1), at(-2)
    weights = F.lit(3) + F.when(lag1.isNotNull(), 2).otherwise(0) + F.when(lag2.isNotNull(), 1).otherwise(0)
    wma = (F.lit(3) * F.col(value) + F.coalesce(lag1 * 2, F.lit(0)) + F.coalesce(lag2, F.lit(0))) / weights
    day_ago_next = at(-23)
    forecast = F.when(day_ago_next.isNotNull(), 0.5 * wma + 0.5 * day_ago_next).otherwise(wma)
    out = series.select(
        key, "hour", F.col(value).cast("bigint").alias(value),
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        forecast.cast("double").alias(f"forecast_{value}"),
        at(1).cast("bigint").alias(f"actual_{value}"))
    return out.withColumn("abs_error", F.abs(F.col(f"forecast_{value}") - F.col(f"actual_{value}")))
