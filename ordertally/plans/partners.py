"""Intake of partners' orders into the order topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.decode import encode_orders, message_text
from ordertally.functions.last_field import decode_last_fields
from ordertally.functions.regions import market_of
from ordertally.functions.time_buckets import from_epoch_number
from ordertally.schema import ORDER_FIELDS
from ordertally.session import new_work_dir
from ordertally.sources.tables import read_table

# A total's row key needs these fields.
NEEDED = ["region", "itemid", "shopid", "timestamp"]


def repaired_orders(partner_messages: DataFrame) -> DataFrame:
    """``offset``, the raw ``value``, the seven order fields and ``reason`` for each message.

    Times in milli-, micro- or nanoseconds are brought to whole seconds, and regions
    to market codes. ``reason`` names what keeps a message out of the order topic:
    ``malformed`` if none of the needed fields can be read, else the fields it lacks.
    It is NULL for a message that can be published.
    """
    texts = partner_messages.select("offset", "value", message_text(F.col("value")).alias("text"))
    orders = decode_last_fields(texts, "text", ["offset", "value"], sent_time="sent_time")
    orders = orders.withColumns({
        "timestamp": F.when(F.col("sent_time").isNotNull(), from_epoch_number(F.col("sent_time")))
        .otherwise(F.col("timestamp")),
        "region": market_of(F.col("region"))})
    lacking = F.array_compact(F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in NEEDED]))
    reason = (F.when(F.size(lacking) == 0, F.lit(None).cast("string"))
              .when((F.size(lacking) == len(NEEDED)) & F.col("malformed"), "malformed")
              .otherwise(F.concat(F.lit("no "), F.array_join(lacking, ", "))))
    return orders.select("offset", "value", *ORDER_FIELDS, reason.alias("reason"))


def take_in_orders(partner_messages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Orders to publish, and messages set aside with their raw value and reason.

    Both are written once, under the new folder ``path``, so that a repeated
    publication sends the same orders. Fails if a message is in neither.
    """
    spark = partner_messages.sparkSession
    orders = repaired_orders(partner_messages)
    orders.withColumn("set_aside", F.col("reason").isNotNull()).write.partitionBy("set_aside").parquet(path)
    written = spark.read.schema(orders.schema.add("set_aside", "boolean")).parquet(path)
    missing = partner_messages.count() - written.count()
    if missing:
        raise RuntimeError(f"{missing} partner messages were neither taken in nor set aside")
    return (written.where("NOT set_aside").select("offset", *ORDER_FIELDS),
            written.where("set_aside").select("offset", "value", "reason"))


def as_messages(orders: DataFrame) -> DataFrame:
    """Orders in the topic's common form, without key, for
    :func:`ordertally.streaming.sinks.publish_to_kafka`."""
    return orders.select(F.lit(None).cast("binary").alias("key"), encode_orders().alias("value"))


def partner_orders_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partners' orders that can join the order topic, with times and markets repaired."""
    orders, _ = take_in_orders(read_table(spark, tables_dir, "partner_messages"),
                               new_work_dir(spark, "partner-orders"))
    return orders
