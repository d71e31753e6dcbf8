"""The next-hour demand forecast, judged on made-up hourly series and held-out hours."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ordertally.operators.forecast import next_hour_forecast
from ordertally.plans.forecast import region_demand_forecast
from ordertally.plans.totals import hourly_region_sales

T0 = dt.datetime(2024, 5, 1)


def _series(spark, values, region="TW"):
    rows = [(region, T0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "region string, hour timestamp, items_sold long")


def test_formula_and_gaps(spark):
    hourly = _series(spark, [6, 12, 18]).where("items_sold <> 12")          # hour 1 missing
    out = next_hour_forecast(hourly, "region", "items_sold")
    rows = out.orderBy("hour").collect()
    assert [r["items_sold"] for r in rows] == [6, 18]
    assert rows[0]["forecast_items_sold"] == 6.0                             # only the hour itself
    assert rows[1]["forecast_items_sold"] == (3 * 18 + 2 * 0 + 6) / 6   # the gap counts as zero
    assert rows[1]["actual_items_sold"] is None and rows[0]["abs_error"] == 6.0


def test_no_history_is_cut_off(spark):
    hourly = _series(spark, [5] * (24 * 40))
    out = next_hour_forecast(hourly, "region", "items_sold")
    assert out.count() == 24 * 40 and out.agg(F.sum("items_sold")).first()[0] == 5 * 24 * 40


def test_no_look_ahead(spark):
    values = [10 + (i % 24) * 3 + (i * 7) % 5 for i in range(72)]
    full = next_hour_forecast(_series(spark, values), "region", "items_sold")
    cut = 50
    held = next_hour_forecast(_series(spark, values[:cut + 1]), "region", "items_sold")
    a = {r["hour"]: r["forecast_items_sold"] for r in full.collect()}
    b = {r["hour"]: r["forecast_items_sold"] for r in held.collect()}
    assert all(a[h] == b[h] for h in b)                                      # later hours never used


def test_daily_pattern_beats_last_value_on_held_out_hours(spark):
    values = [round(100 + 80 * math.sin(2 * math.pi * i / 24)) for i in range(24 * 7)]
    out = next_hour_forecast(_series(spark, values), "region", "items_sold")
    rows = [r for r in out.orderBy("hour").collect()[-48:] if r["actual_items_sold"] is not None]
    model = sum(abs(r["forecast_items_sold"] - r["actual_items_sold"]) for r in rows)
    naive = sum(abs(r["items_sold"] - r["actual_items_sold"]) for r in rows)
    assert model < naive


def test_region_rollup_matches_the_hourly_sales(spark, sf001):
    fc = region_demand_forecast(spark, sf001).where(F.col("items_sold") > 0)
    sales = (hourly_region_sales(spark, sf001)
             .where(F.col("region").isNotNull() & (F.col("hour") <= F.current_timestamp()))
             .select("region", "hour", F.col("items_sold").alias("sold")))
    joined = fc.join(sales, ["region", "hour"])
    assert joined.count() == fc.count()
    assert joined.where(F.col("items_sold") != F.col("sold")).count() == 0
