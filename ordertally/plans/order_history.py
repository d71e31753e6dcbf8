"""The clean order history of topics and archive, and checks of what is missing in it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.functions.decode import decode_orders, is_blank, message_text, strip_line
from ordertally.functions.regions import FULL_WIDTH, LETTERS, market_code
from ordertally.functions.time_buckets import utc_date
from ordertally.plans.archive import REPLAY_TOPIC
from ordertally.plans.decode_sql import (
    ARCHIVE_TEXT_SQL, DECODED_ARCHIVE_LINES_SQL, DECODED_MESSAGES_SQL, json_order_decode_sql)
from ordertally.schema import ORDER_FIELDS
from ordertally.session import new_work_dir
from ordertally.sources.archive import decoded_archive_lines
from ordertally.sources.messages import decoded_messages
from ordertally.sources.tables import read_table

# Event times of so many seconds or more were sent in milliseconds.
FIRST_MILLISECONDS = 100_000_000_000
# Ids that one task compares with each other when looking for gaps.
IDS_PER_TASK = 1 << 20


def order_texts(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Texts of all messages and of all archived lines that are not blank, with ``archived``."""
    sent = messages.select(strip_line(message_text(F.col("value"))).alias("text"), F.lit(False).alias("archived"))
    kept = lines.where(~is_blank(F.col("line"))).select(strip_line(F.col("line")), F.lit(True))
    return sent.union(kept)


def distinct_orders(texts: DataFrame) -> DataFrame:
    """One decoded order per distinct text.

    ``copies`` counts the text, ``archived`` tells whether an archived line holds it,
    and ``text`` is kept only for orders without event time. Texts are told apart by
    their digests, so that the shuffle moves narrow rows, already combined.
    """
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("digest")
    decoded = decode_orders(texts.select("text", "archived", digest), "text", ["digest", "archived", "text"])
    decoded = decoded.withColumn("text", F.when(F.col("timestamp").isNull(), F.col("text")))
    return decoded.groupBy("digest", "text", *ORDER_FIELDS, "malformed").agg(
        F.count(F.lit(1)).alias("copies"), F.max("archived").alias("archived"))


def order_history(orders: DataFrame) -> DataFrame:
    """Timed orders with times repaired, markets unified and their UTC day."""
    seconds = F.unix_seconds("timestamp")
    repaired = F.when(seconds >= FIRST_MILLISECONDS, F.timestamp_seconds(F.floor(seconds / 1000))).otherwise(
        F.col("timestamp"))
    return (orders.where(F.col("timestamp").isNotNull()).withColumn("timestamp", repaired)
            .select(*ORDER_FIELDS, market_code(F.col("region")).alias("market"),
                    utc_date(F.col("timestamp")).alias("day"), "archived", "malformed"))


def write_order_history(messages: DataFrame, lines: DataFrame, path: str) -> None:
    """Write the history under the new folder ``path``.

    * ``orders``: one folder per day. Spark evens out the files: busy days are split
      over several tasks, and quiet ones do not scatter into small files.
    * ``set_aside``: texts without an event time, with the reason.
    * ``counts``: one row with the texts read, merged into equal ones, written and
      set aside.
    """
    orders = distinct_orders(order_texts(messages, lines))
    order_history(orders).hint("rebalance", "day").write.partitionBy("day").parquet(f"{path}/orders")
    untimed = orders.where(F.col("timestamp").isNull())
    untimed.select("text", F.when(F.col("malformed"), "malformed").otherwise("untimed").alias("reason"),
                   "copies").write.parquet(f"{path}/set_aside")
    spark = messages.sparkSession
    read = order_texts(messages, lines).count()
    written, aside = (spark.read.parquet(f"{path}/{part}").count() for part in ("orders", "set_aside"))
    counts = {"read": read, "merged": read - written - aside, "written": written, "set_aside": aside}
    spark.range(1).select(*[F.lit(n).cast("long").alias(name) for name, n in counts.items()]).write.parquet(
        f"{path}/counts")


def build_order_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table that SQL engines and dashboards read: each order of topics and
    archive once."""
    path = new_work_dir(spark, "order-history")
    messages, lines = (read_table(spark, tables_dir, t) for t in ("order_messages", "archive_lines"))
    write_order_history(messages, lines, path)
    columns = [*ORDER_FIELDS, "market", F.col("day").cast("date").alias("day"), "archived", "malformed"]
    return spark.read.parquet(f"{path}/orders").select(*columns)


def id_gaps(ids: DataFrame) -> DataFrame:
    """Unbroken ranges of whole numbers missing between the least and the largest ``id``.

    Ids are compared within stretches of a million numbers; the ends of the
    stretches, one row each, are then compared with each other.
    """
    stretch = F.floor(F.col("id") / IDS_PER_TASK).alias("stretch")
    ids = ids.where(F.col("id").isNotNull()).distinct().select("id", stretch)
    within = ids.select(F.lag("id").over(Window.partitionBy("stretch").orderBy("id")).alias("before"), "id")
    ends = ids.groupBy("stretch").agg(F.min("id").alias("least"), F.max("id").alias("largest"))
    between = ends.select(F.lag("largest").over(Window.orderBy("stretch")), "least")
    # Ids at both ends of the range of numbers are further apart than a number can tell.
    largest = (1 << 63) - 1
    missing = F.col("id").cast("decimal(20,0)") - F.col("before") - 1
    gaps = within.union(between).where((F.col("before") < F.col("id")) & (F.col("before") < largest)).where(
        F.col("id") > F.col("before") + 1)
    return gaps.select((F.col("before") + 1).alias("first_id"), (F.col("id") - 1).alias("last_id"),
                       F.least(missing, F.lit(largest)).cast("long").alias("missing"))


def missing_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranges of order ids that neither topics nor archive hold, to ask for them again.

    Producers number orders in steps of one.
    """
    sent = decoded_messages(read_table(spark, tables_dir, "order_messages"), distinct=False)
    kept = decoded_archive_lines(read_table(spark, tables_dir, "archive_lines"))
    return id_gaps(sent.select(F.col("orderid").alias("id")).union(kept.select("orderid")))


def replay_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived file, how many orders reached the replay topic, and the first line
    that did not.

    A line is covered when a message holds the same seven values. Equal lines of a
    file are combined first.
    """
    lines = decoded_archive_lines(read_table(spark, tables_dir, "archive_lines")).where(~F.col("malformed"))
    lines = lines.groupBy("path", *ORDER_FIELDS).agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"))
    messages = read_table(spark, tables_dir, "order_messages").where(F.col("topic") == REPLAY_TOPIC)
    sent = (decoded_messages(messages, distinct=False).where(~F.col("malformed"))
            .select(*[F.col(name).alias(f"sent_{name}") for name in ORDER_FIELDS]).distinct()
            .withColumn("sent", F.lit(True)))
    same = [F.col(name).eqNullSafe(F.col(f"sent_{name}")) for name in ORDER_FIELDS]
    missing = F.col("sent").isNull()
    return (lines.join(sent, same, "left").groupBy("path")
            .agg(F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(~missing, F.col("n"))), F.lit(0)).alias("covered"),
                 F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("missing"),
                 F.min(F.when(missing, F.col("first"))).alias("first_missing_line")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

STRIPPED_SQL = r"regexp_replace(regexp_replace({t}, '^' || chr(65279), ''), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
WHITE_SQL = "' ' || chr(9) || chr(10) || chr(13) || chr(160) || chr(12288)"

MISSING_ORDER_IDS_SQL = f"""
WITH ids AS (SELECT orderid AS id FROM ({DECODED_MESSAGES_SQL}) AS m WHERE orderid IS NOT NULL
             UNION SELECT orderid FROM ({DECODED_ARCHIVE_LINES_SQL}) AS a WHERE orderid IS NOT NULL),
     pairs AS (SELECT lag(id) OVER (ORDER BY id) AS before, id FROM ids)
SELECT before + 1 AS first_id, id - 1 AS last_id, id - before - 1 AS missing FROM pairs WHERE id > before + 1
"""

_SAME = " AND ".join(f'm."{name}" IS NOT DISTINCT FROM a."{name}"' for name in ORDER_FIELDS)

REPLAY_COVERAGE_SQL = f"""
WITH m AS (SELECT * FROM ({DECODED_MESSAGES_SQL}) AS d WHERE topic = '{REPLAY_TOPIC}' AND NOT malformed),
     a AS (SELECT *, EXISTS (SELECT 1 FROM m WHERE {_SAME}) AS sent
           FROM ({DECODED_ARCHIVE_LINES_SQL}) AS a WHERE NOT malformed)
SELECT path, count(*) AS lines, count(*) FILTER (WHERE sent) AS covered,
       count(*) FILTER (WHERE NOT sent) AS missing, min(line_no) FILTER (WHERE NOT sent) AS first_missing_line
FROM a GROUP BY path
"""

BUILD_ORDER_HISTORY_SQL = f"""
WITH texts AS (SELECT t, bool_or(archived) AS archived
               FROM (SELECT {STRIPPED_SQL.format(t="decode(value)")} AS t, false AS archived FROM order_messages
                     UNION ALL SELECT t, true FROM ({ARCHIVE_TEXT_SQL}) AS a) AS u GROUP BY t),
     d AS ({json_order_decode_sql("SELECT * FROM texts", ["archived"])}),
     r AS (SELECT * REPLACE (CASE WHEN epoch_us("timestamp") >= {FIRST_MILLISECONDS} * 1000000
                                  THEN make_timestamp(epoch_us("timestamp") // 1000000000 * 1000000)
                                  ELSE "timestamp" END AS "timestamp"),
                  upper(trim(translate(region, '{FULL_WIDTH}', '{"".join(LETTERS)}'), {WHITE_SQL})) AS code
           FROM d WHERE "timestamp" IS NOT NULL)
SELECT itemid, "count", "timestamp", price, orderid, shopid, region,
       CASE WHEN regexp_full_match(code, '[A-Z]{{2}}') THEN code END AS market,
       CAST("timestamp" AS DATE) AS day, archived, malformed
FROM r
"""
