"""The order job: source -> decode -> running totals -> sink.

One entry point, :func:`start_order_job`, wires a :class:`JobProfile`:
the source is the message bus (Kafka topics) or a replay folder of archived
envelopes, the sink is a SQL store (JDBC) or a folder-per-batch table.  The
transformation in between is the same DataFrame code as the batch plans:

* values are decoded with the fixed order schema;
* each message id is counted once (copies in a replay are dropped; the seen
  ids live in the state store);
* totals per region, shop, item and second (or minute) are kept in update
  mode with **no watermark and no eviction**, so an order of any age
  corrects its group; each micro-batch emits the full new totals of the
  groups it touched;
* processing time is taken once per micro-batch.

A checkpoint location is required: it records source offsets and state, so
a restart resumes after the last committed batch, and a batch that was cut
short runs again with the same input (the sinks replace, never append).
Malformed and untimed messages are counted per micro-batch as observed
metrics named ``decode_quality`` in the query's progress.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertally.functions.decode import decode_orders, is_blank, message_text, strip_line
from ordertally.operators.totals import MINUTE, SECOND, order_totals, totals_of_distinct_texts
from ordertally.schema import MESSAGE_ID
from ordertally.sources.messages import (
    decoded_messages, distinct_messages, envelope_as_text, kafka_source, quarantined_messages,
    replay_source,
)
from ordertally.session import RECOMMENDED_CONF, build_session
from ordertally.streaming.sinks import FolderPerBatchSink, JdbcUpsertSink

# Spark's own state store copies all state in memory for every micro-batch. This one keeps
# it on disk; jobs that keep their own state by key, with timers, need it.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
KEYED_STATE = {name: value for name, value in RECOMMENDED_CONF.items() if "stateStore" in name}
TOTAL_FIELDS = ["region", "shopid", "itemid", "timestamp", "price", "count", "orderid"]


def timed_order_stream(messages: DataFrame, dedupe: bool = True, observe: bool = True) -> DataFrame:
    """Decoded, timed orders of a message stream, each message id once."""
    decoded = decoded_messages(messages, distinct=False)
    if observe:
        decoded = decoded.observe(
            "decode_quality",
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("malformed")).alias("malformed"),
            F.count_if(~F.col("malformed") & F.col("timestamp").isNull()).alias("untimed"))
    timed = decoded.where(F.col("timestamp").isNotNull()).select(*MESSAGE_ID, "append_time", *TOTAL_FIELDS)
    return timed.dropDuplicates(MESSAGE_ID) if dedupe else timed


def set_ahead_aside(orders: DataFrame, max_ahead: str, observe: bool = True) -> DataFrame:
    """Orders stamped at most ``max_ahead`` after their arrival.

    The others are counted as the observed metric ``stamped_ahead``.
    """
    ahead = F.col("timestamp") > F.col("append_time") + F.expr(f"INTERVAL {max_ahead}")
    if observe:
        orders = orders.observe("stamped_ahead", F.count_if(ahead).alias("orders"))
    return orders.where(~ahead)


@contextmanager
def starting_settings(spark: SparkSession, state_partitions: int | None = None,
                      conf: dict[str, str] | None = None) -> Iterator[None]:
    """Settings for queries that start meanwhile: a query takes over the session's.

    State is kept on disk, unless the session names a state store itself. A restarted
    query goes on with the store that its checkpoint was begun with.
    """
    conf = ({} if spark.conf.get(STATE_STORE, None) else KEYED_STATE) | (conf or {})
    if state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def running_totals(messages: DataFrame, grain: str = SECOND, dedupe: bool = True,
                   watermark: str | None = None, max_ahead: str | None = None,
                   observe: bool = True) -> DataFrame:
    """Running totals of a message stream (or a batch of messages).

    ``watermark`` (e.g. ``"2 minutes"``) turns on state eviction and drops
    orders older than the watermark; ``max_ahead`` (e.g. ``"1 hour"``) first
    sets aside orders stamped further ahead of their arrival, which would
    otherwise push a watermark into the future, and counts them as the observed
    metric ``stamped_ahead``.
    """
    orders = timed_order_stream(messages, dedupe=dedupe and not watermark, observe=observe)
    if max_ahead:
        orders = set_ahead_aside(orders, max_ahead, observe)
    if watermark:
        # With the event time among the keys, seen ids are evicted like the totals.
        orders = orders.withWatermark("timestamp", watermark)
        if dedupe:
            orders = orders.dropDuplicates([*MESSAGE_ID, "timestamp"])
    return order_totals(orders, grain=grain, keep_exact=True)


def deduplicated_running_totals(messages: DataFrame, grain: str = SECOND) -> DataFrame:
    """Running totals where a value sent again byte for byte counts once.

    Producer retries re-send identical bytes at a later offset; the SHA-256
    digests of the values seen so far are kept in the state store, so a copy
    is dropped in whatever micro-batch it arrives.  Different values that
    share an order id still count separately.
    """
    texts = messages.select(F.sha2(F.col("value"), 256).alias("_digest"),
                            message_text(F.col("value")).alias("_text"))
    return totals_of_distinct_texts(texts, grain=grain, keep_exact=True)


def minute_window_files(messages: DataFrame, delay: str = "2 minutes",
                        max_ahead: str | None = "1 hour") -> DataFrame:
    """Closed one-minute windows of order totals, for an append-mode file sink.

    With a watermark of ``delay`` each window is written once, when the
    watermark passes its end; orders arriving after that are dropped (and
    counted in the query progress as ``numRowsDroppedByWatermark``).  Orders
    stamped more than ``max_ahead`` after their arrival are set aside first,
    so a clock error cannot push the watermark into the future.
    """
    totals = running_totals(messages, grain=MINUTE, watermark=delay, max_ahead=max_ahead)
    return totals.drop("exact_expenditure")


def start_minute_files(spark: SparkSession, messages: DataFrame, path: str, checkpoint: str,
                       delay: str = "2 minutes", max_ahead: str | None = "1 hour",
                       available_now: bool = False, processing_time: str | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Append closed minute windows to Parquet files under ``path``.

    The file sink's own log (``path/_spark_metadata``) makes each batch's
    files visible atomically and exactly once; read the table back with
    ``spark.read.parquet(path)``.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    writer = (minute_window_files(messages, delay, max_ahead).writeStream
              .outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with starting_settings(spark, state_partitions):
        return writer.start()


def start_quarantine(spark: SparkSession, messages: DataFrame, path: str, checkpoint: str,
                     available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append every message that yields no timed order to a Parquet table.

    Run beside the totals job on the same source: rows carry the message
    id, append time, raw text and reason (``malformed`` or ``untimed``).
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    writer = (quarantined_messages(messages).writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def archive_line_stream(lines: DataFrame) -> DataFrame:
    """Decoded, timed orders of archived text lines (``value`` column of a text source)."""
    base = lines.where(~is_blank(F.col("value"))).select(strip_line(F.col("value")).alias("_text"))
    decoded = decode_orders(base, "_text")
    return decoded.where(F.col("timestamp").isNotNull())


@dataclass
class JobProfile:
    """Where the job reads and writes.

    ``source``: ``"kafka"`` (``bootstrap_servers``, ``topics``) or
    ``"files"`` (``input_path`` of archived Parquet envelopes).
    ``sink``: a ``foreachBatch`` callable, e.g.
    :class:`~ordertally.streaming.sinks.FolderPerBatchSink` or
    :class:`~ordertally.streaming.sinks.JdbcUpsertSink`.
    """
    checkpoint: str
    sink: Callable[[DataFrame, int], None]
    source: str = "files"
    input_path: str | None = None
    bootstrap_servers: str | None = None
    topics: list[str] = field(default_factory=lambda: ["shop-orders", "shop-orders-replay"])
    max_per_trigger: int | None = None
    grain: str = SECOND
    # De-duplicate message ids: None means yes for file replays (archived
    # copies can repeat a message) and no for Kafka, which never delivers an
    # offset twice within a query - that saves one state row per message.
    dedupe: bool | None = None
    available_now: bool = False
    processing_time: str | None = None
    state_partitions: int | None = None
    query_name: str | None = None


def dedupe_ids(profile: JobProfile) -> bool:
    """Whether the job keeps seen message ids in state (see ``JobProfile.dedupe``)."""
    return profile.source != "kafka" if profile.dedupe is None else profile.dedupe


def open_source(spark: SparkSession, profile: JobProfile) -> DataFrame:
    """The profile's message stream: Kafka topics or a replay folder."""
    if profile.source == "kafka":
        if not profile.bootstrap_servers:
            raise ValueError("a Kafka source needs bootstrap_servers")
        return kafka_source(spark, profile.bootstrap_servers, profile.topics,
                            max_offsets_per_trigger=profile.max_per_trigger)
    if profile.source == "files":
        if not profile.input_path:
            raise ValueError("a file source needs input_path")
        return replay_source(spark, profile.input_path, profile.max_per_trigger)
    raise ValueError(f"unknown source {profile.source!r}")


def topic_stream(spark: SparkSession, profile: JobProfile) -> DataFrame:
    """Messages of the subscribed topics, each message once, key and value as text.

    Kafka subscribes to ``profile.topics`` itself; a replay folder is
    filtered to them.  ``profile.max_per_trigger`` caps messages (Kafka) or
    files (replay) per micro-batch; the checkpoint resumes after the last
    committed offsets.
    """
    messages = open_source(spark, profile)
    if profile.source == "files":
        messages = messages.where(F.col("topic").isin(profile.topics))
    return envelope_as_text(distinct_messages(messages, streaming_dedup=dedupe_ids(profile)))


def start_stream(spark: SparkSession, frame: DataFrame, sink: Callable[[DataFrame, int], None],
                 checkpoint: str, output_mode: str = "update", available_now: bool = False,
                 processing_time: str | None = None, state_partitions: int | None = None,
                 query_name: str | None = None, conf: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``frame`` into a ``foreachBatch`` sink with a required checkpoint.

    ``state_partitions`` sets the number of state partitions for a *new*
    checkpoint (it is fixed by the checkpoint afterwards).  ``conf`` holds for this
    query only, e.g. :data:`KEYED_STATE` for jobs with timers.
    """
    if not checkpoint:
        raise ValueError("a checkpoint location is required")
    writer = (frame.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with starting_settings(spark, state_partitions, conf):
        return writer.start()


def start_order_job(spark: SparkSession, profile: JobProfile) -> StreamingQuery:
    """Start the order job described by ``profile``."""
    messages = open_source(spark, profile)
    totals = running_totals(messages, grain=profile.grain, dedupe=dedupe_ids(profile))
    return start_stream(spark, totals, profile.sink, profile.checkpoint,
                        available_now=profile.available_now,
                        processing_time=profile.processing_time,
                        state_partitions=profile.state_partitions,
                        query_name=profile.query_name)


def chosen_sink(table: str, store_form: bool = False, jdbc_url: str | None = None, connect: str | None = None,
                jdbc_properties: str | None = None, dialect: str = "ansi") -> Callable[[DataFrame, int], None]:
    """The sink that the command line names: folders, or with ``jdbc_url`` a database.

    ``connect`` names a function, as ``module:function``, that opens a connection to
    the same database for the merge. ``jdbc_properties`` is a JSON file, which keeps
    user and password off the command line.
    """
    if not jdbc_url:
        return FolderPerBatchSink(table, store_form=store_form)
    if not connect:
        raise ValueError("a database sink needs a function that connects to it")
    module, function = connect.split(":")
    properties = json.loads(Path(jdbc_properties).read_text()) if jdbc_properties else {}
    return JdbcUpsertSink(jdbc_url, table, getattr(import_module(module), function), properties, dialect)


def main(argv: list[str] | None = None) -> None:
    """Command line: run the order job from Kafka or a replay folder into folders or a database."""

    p = argparse.ArgumentParser(description="Running order totals into a serving table")
    p.add_argument("--source", choices=["kafka", "files"], default="files")
    p.add_argument("--input", help="replay folder of Parquet message envelopes")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topics", default="shop-orders,shop-orders-replay")
    p.add_argument("--table", required=True, help="folder-per-batch serving table, or the database's table")
    p.add_argument("--jdbc-url", help="upsert into this database instead of folders")
    p.add_argument("--connect", help="module:function that opens a connection to the database")
    p.add_argument("--jdbc-properties", help="JSON file with properties of the JDBC connection")
    p.add_argument("--dialect", choices=["ansi", "mysql"], default="ansi")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--grain", choices=[SECOND, MINUTE], default=SECOND)
    p.add_argument("--store-form", action="store_true", help="write the SQL store's narrow form")
    p.add_argument("--available-now", action="store_true", help="drain what is there, then stop")
    p.add_argument("--max-per-trigger", type=int)
    p.add_argument("--state-partitions", type=int,
                   help="state partitions of a new checkpoint (fixed by it afterwards)")
    p.add_argument("--dedupe", choices=["auto", "yes", "no"], default="auto",
                   help="keep seen message ids in state (auto: yes for files, no for Kafka)")
    a = p.parse_args(argv)
    spark = build_session("ordertally-job")
    profile = JobProfile(checkpoint=a.checkpoint,
                         sink=chosen_sink(a.table, a.store_form, a.jdbc_url, a.connect, a.jdbc_properties,
                                          a.dialect),
                         source=a.source, input_path=a.input,
                         bootstrap_servers=a.bootstrap_servers, topics=a.topics.split(","),
                         max_per_trigger=a.max_per_trigger, grain=a.grain,
                         dedupe={"auto": None, "yes": True, "no": False}[a.dedupe],
                         available_now=a.available_now, state_partitions=a.state_partitions)
    start_order_job(spark, profile).awaitTermination()


def archive_replay_totals(spark: SparkSession, files_glob: str,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Running per-second totals of archived JSON-lines files replayed as a stream.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch;
    the update-mode output of each batch is its changelog.
    """
    lines = (spark.readStream.format("text")
             .option("maxFilesPerTrigger", str(max_files_per_trigger))
             .load(files_glob).select("value"))
    return order_totals(archive_line_stream(lines), grain=SECOND, keep_exact=True)


if __name__ == "__main__":
    main()
