"""Running totals that go on from what an earlier job left, and checks of a job's state.

The old totals enter as rows of the stream, each like many orders at once. So the state
of the totals starts from them, the checkpoint knows that they were read, and a restart
doesn't read them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.keys import row_key
from ordertally.operators.changelog import CHANGELOG_COLUMNS, NEWEST_FIRST, latest_per_key
from ordertally.operators.store import storable, totals_to_store_rows
from ordertally.schema import GROUP_KEY, STORE_COLUMNS, TOTALS_COLUMNS
from ordertally.streaming.job import timed_order_stream

EXACT = "decimal(22,2)"
STARTING_SCHEMA = ("region string, shopid bigint, itemid int, timestamp timestamp, total_expenditure double, "
                   "total_items_sold bigint, total_orders bigint, min_processing_time timestamp, "
                   "max_processing_time timestamp, rowkey string")
# What the state of the totals holds for each group.
STATE = (f"struct<exact_expenditure: {EXACT}, nothing_spent: boolean, total_items_sold: bigint, total_orders: bigint, "
         "min_processing_time: timestamp, max_processing_time: timestamp>")
# Compared between a job's total and the store's row; processing times may differ.
COMPARED = ["region", "shopid", "itemid", "timestamp", "total_expenditure", "total_items_sold", "total_orders"]


def write_starting_totals(changes: DataFrame, path: str) -> None:
    """Write the newest total of each group in a changelog, with or without a row key."""
    newest = changes.groupBy(*GROUP_KEY).agg(
        F.max_by(F.struct(*CHANGELOG_COLUMNS), F.struct(*NEWEST_FIRST)).alias("row"))
    newest.select(*[F.col(f"row.{c}").alias(c) for c in TOTALS_COLUMNS]).write.parquet(path)


def starting_totals(spark: SparkSession, path: str) -> DataFrame:
    """The written starting totals, as a stream that is read once."""
    return spark.readStream.schema(STARTING_SCHEMA).parquet(path)


def resumed_totals(messages: DataFrame, starting: DataFrame, dedupe: bool = True) -> DataFrame:
    """Running totals per second of a message stream, on top of ``starting`` ones.

    A part that is NULL or absent adds nothing; a sum is NULL if neither part has a value.
    """
    now = F.current_timestamp()
    orders = timed_order_stream(messages, dedupe=dedupe).select(
        *GROUP_KEY, F.col("price").cast(EXACT).alias("spent"), F.col("count").cast("long").alias("items"),
        F.col("orderid").isNotNull().cast("long").alias("orders"), now.alias("first_run"), now.alias("last_run"))
    before = starting.select(*GROUP_KEY, F.col("total_expenditure").cast(EXACT), "total_items_sold", "total_orders",
                             "min_processing_time", "max_processing_time")
    added = orders.union(before).groupBy(*GROUP_KEY).agg(
        F.sum("spent").alias("exact_expenditure"), F.sum("items").alias("total_items_sold"),
        F.sum("orders").alias("total_orders"), F.min("first_run").alias("min_processing_time"),
        F.max("last_run").alias("max_processing_time"))
    return added.select(
        "*", F.col("exact_expenditure").cast("double").alias("total_expenditure"),
        row_key(*[F.col(c) for c in ("region", "itemid", "shopid", "timestamp")]).alias("rowkey")).select(
        *TOTALS_COLUMNS, "exact_expenditure")


def totals_in_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The totals that an order job holds, from its checkpoint; no message is read again."""
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint)
    # Two of the state's fields are both called "sum": a cast renames them by their place.
    totals = state.withColumn("value", F.col("value").cast(STATE)).select("key.*", "value.*")
    return totals.withColumns({
        "exact_expenditure": F.when(~F.col("nothing_spent"), F.col("exact_expenditure")),
        "rowkey": row_key(*[F.col(c) for c in ("region", "itemid", "shopid", "timestamp")])}).drop("nothing_spent")


def store_repairs(totals: DataFrame, store: DataFrame, set_aside: Observation | None = None) -> DataFrame:
    """Totals to write to the store again: ``missing`` there, or ``different``.

    Totals take the store's form. Those that it can't hold are left out; ``set_aside``
    counts them. Writing the rows and comparing again gives none.
    """
    if set_aside:
        totals = totals.observe(set_aside, F.count_if(~storable(totals)).alias("totals"))
    held = latest_per_key(totals_to_store_rows(totals.where(storable(totals))),
                          precedence=["total_orders", "max_processing_time", "total_items_sold"])
    stored = store.select(F.col("rowkey").alias("stored_key"), F.struct(*COMPARED).alias("stored"))
    both = held.join(stored, F.col("rowkey") == F.col("stored_key"), "left")
    status = F.when(F.col("stored_key").isNull(), "missing").when(
        ~F.struct(*COMPARED).eqNullSafe(F.col("stored")), "different")
    return both.select("rowkey", status.alias("status"), *STORE_COLUMNS[1:-1]).where("status IS NOT NULL")
