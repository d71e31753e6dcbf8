"""Hourly totals per market, kept current from the changelog of totals.

A changelog row replaces the earlier row of its key. So a batch changes an hour by
what it puts in less what it takes out, and the serving table need not be read
again: only the earlier rows of the keys that a batch writes are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertally.functions.time_buckets import utc_hour
from ordertally.operators.changelog import latest_per_key

# Columns of the rollup and what they sum. Money is summed in decimals, so that
# adding and taking away leaves no rounding error.
SUMS = {
    "orders": "CAST(total_orders AS DECIMAL(38,0))",
    "items_sold": "CAST(total_items_sold AS DECIMAL(38,0))",
    "expenditure": "try_cast(total_expenditure AS DECIMAL(38,10))",
}
# How many rows have a value for each sum; without any, the sum is NULL.
VALUES = {name: f"rows_with_{name}" for name in SUMS}
MEASURES = ["row_count", *SUMS, *VALUES.values()]


def _contents(row: Column, sign: int) -> Column:
    """What a row adds to its hour, or takes from it."""
    return F.struct(
        row["region"].alias("region"), row["hour"].alias("hour"), F.lit(sign).alias("row_count"),
        *[(sign * F.coalesce(row[name], F.lit(0))).alias(name) for name in SUMS],
        *[F.when(row[name].isNull(), 0).otherwise(sign).alias(count) for name, count in VALUES.items()])


def rollup_changes(changes: DataFrame, table: DataFrame | None = None, rollup: DataFrame | None = None) -> DataFrame:
    """Totals of each region and hour after every batch of ``changes`` that touched them.

    Gives ``batch_id, region, hour`` and :data:`MEASURES`. To go on from earlier
    batches, pass the serving table as they left it as ``table`` and the newest row of
    each region and hour as ``rollup``. Rows without a key or a batch are left out, and
    rows without a time belong to no hour. A batch written twice counts once.
    """
    keyed = changes.where(F.col("rowkey").isNotNull() & F.col("batch_id").isNotNull())
    rows = latest_per_key(keyed.withColumn("key_in_batch", F.struct("rowkey", "batch_id")), "key_in_batch")
    columns = ["batch_id", "rowkey", F.struct("region", utc_hour(F.col("timestamp")).alias("hour"),
                                              *[F.expr(value).alias(name) for name, value in SUMS.items()]).alias("row")]
    versions = rows.select(*columns)
    if table is not None:
        written = versions.select("rowkey").distinct()
        before = table.withColumn("batch_id", F.lit(None).cast("long")).join(written, "rowkey", "left_semi")
        versions = versions.union(before.select(*columns))
    replaced = F.lag("row").over(Window.partitionBy("rowkey").orderBy(F.asc_nulls_first("batch_id")))
    steps = versions.withColumn("replaced", replaced).where("batch_id IS NOT NULL").select("batch_id", F.inline(
        F.array_compact(F.array(_contents(F.col("row"), 1),
                                F.when(F.col("replaced").isNotNull(), _contents(F.col("replaced"), -1))))))
    touched = (steps.where("hour IS NOT NULL").groupBy("batch_id", "region", "hour")
               .agg(*[F.sum(m).alias(m) for m in MEASURES]))
    if rollup is not None:
        touched = touched.unionByName(rollup.select(
            F.lit(None).cast("long").alias("batch_id"), "region", "hour",
            *[F.coalesce(m, F.lit(0)).alias(m) for m in MEASURES]))
    so_far = (Window.partitionBy("region", "hour").orderBy(F.asc_nulls_first("batch_id"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = touched.select("batch_id", "region", "hour", *[F.sum(m).over(so_far).alias(m) for m in MEASURES])
    return totals.where("batch_id IS NOT NULL").select(
        "batch_id", "region", "hour", "row_count",
        *[F.when(F.col(VALUES[name]) > 0, F.col(name)).cast(
            "decimal(38,10)" if name == "expenditure" else "long").alias(name) for name in SUMS],
        *VALUES.values())
