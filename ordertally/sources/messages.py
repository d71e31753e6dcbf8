"""Order messages: batch tables, the message bus and file replays.

All three deliver the same envelope (``key, value, topic, partition, offset,
timestamp, timestampType``), so everything downstream is shared.

A message is identified by ``(topic, partition, offset)``.  Archived copies
of the bus can hold the same message more than once (a consumer re-appended
rows); such rows are identical in every column and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.functions.decode import decode_orders, message_text
from ordertally.functions.time_buckets import utc_date
from ordertally.schema import MESSAGE_ID, MESSAGE_SCHEMA


def distinct_messages(messages: DataFrame, streaming_dedup: bool = True) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Rows sharing a message id are identical copies, so in batch this is a
    ``distinct()`` over the (already narrowed) row: a hash aggregate whose
    shuffle hashes the whole row - and so is spread evenly whatever the skew
    of items or shops - or needs no shuffle at all when the rows are already
    spread by message id.  On a stream the seen ids are kept in the
    state store, so a copy arriving in a later micro-batch is dropped too; a
    Kafka source never repeats an offset, so ``streaming_dedup=False`` saves
    that state there.
    """
    if messages.isStreaming:
        return messages.dropDuplicates(MESSAGE_ID) if streaming_dedup else messages
    return messages.distinct()


def decoded_messages(messages: DataFrame, extra: list | None = None,
                     distinct: bool = True) -> DataFrame:
    """Decode message values into typed orders.

    Output: ``topic, partition, offset, append_time, *extra, itemid, count,
    timestamp, price, orderid, shopid, region, malformed``.  Decoding happens
    before de-duplication so that the shuffle carries narrow typed rows, not
    raw JSON text.
    """
    extra = list(extra or [])
    base = messages.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("append_time"),
        *extra,
        message_text(F.col("value")).alias("_text"),
    )
    keep = [c for c in base.columns if c != "_text"]
    decoded = decode_orders(base, "_text", keep)
    if distinct:
        decoded = distinct_messages(decoded)
    return decoded


def envelope_as_text(messages: DataFrame) -> DataFrame:
    """The envelope with key and value as UTF-8 text (invalid bytes -> U+FFFD)."""
    return messages.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("append_time"),
        message_text(F.col("key")).alias("key"),
        message_text(F.col("value")).alias("value"),
    )


def kafka_source(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to order topics on a Kafka cluster as a streaming DataFrame.

    Needs the Kafka connector on the classpath.  Offsets are tracked by the
    query's checkpoint, so a restart resumes after the last committed batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def replay_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1,
                  file_format: str = "parquet") -> DataFrame:
    """Replay archived message envelopes (Parquet files) as a stream.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch;
    the file source's checkpointed log makes a restart resume after the last
    committed file.
    """
    reader = spark.readStream.format(file_format).schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages that yield no timed order, with their raw text and a reason.

    ``reason`` is ``malformed`` when the value is not a clean order, else
    ``untimed`` (no event time).  Works on a batch or a stream; only the bad
    messages are de-duplicated, so a stream keeps little state for it.
    """
    decoded = decoded_messages(messages, extra=["value"], distinct=False)
    bad = distinct_messages(decoded.where(F.col("malformed") | F.col("timestamp").isNull()))
    return bad.select(
        "topic", "partition", "offset", "append_time",
        message_text(F.col("value")).alias("value"),
        F.when(F.col("malformed"), "malformed").otherwise("untimed").alias("reason"),
    )


def write_decoded_messages(messages: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Decode once: write every distinct message, decoded, as Parquet partitioned
    by append date.

    Reports that read this table skip JSON parsing and the de-duplication
    shuffle; the partition column lets a date filter prune whole folders.
    """
    decoded = decoded_messages(messages).withColumn("append_date", utc_date(F.col("append_time")))
    decoded.write.mode(mode).partitionBy("append_date").parquet(path)
