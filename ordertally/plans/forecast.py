"""Next-hour demand per region, from the per-second totals.

For capacity and stock planning: per region the per-second totals are
rolled up to hours (missing hours count zero), and each hour carries a
forecast of the *next* hour that blends a weighted moving average of the
last three hours with the same hour one day earlier (see
:mod:`ordertally.operators.forecast`).  Each row also carries the actual
next-hour value (NULL for the last hour) and the absolute error, so the
forecast can be judged on history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.time_buckets import utc_hour
from ordertally.operators.forecast import next_hour_forecast
from ordertally.plans.totals import order_totals_per_second


def region_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and hour: items sold, and the forecast for the following hour.

    Event times after the run time (clock errors, such as milliseconds read
    as seconds) are left out; ``future_timestamp_orders`` lists them.
    """
    totals = (order_totals_per_second(spark, tables_dir)
              .where(F.col("region").isNotNull() & (F.col("timestamp") <= F.current_timestamp())))
    hourly = (totals.groupBy("region", utc_hour(F.col("timestamp")).alias("hour"))
              .agg(F.coalesce(F.sum("total_items_sold"), F.lit(0)).alias("items_sold")))
    return next_hour_forecast(hourly, "region", "items_sold")
