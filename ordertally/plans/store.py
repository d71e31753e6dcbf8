"""Reads, audits and maintenance of the SQL serving store (``served_totals``).

The store is kept in its narrow form: epoch-second INT times, whole-number
expenditure, INT ids and totals, ten-character region.  Lookups are plain
predicates, so Spark pushes them into the Parquet scan (and, through the
JDBC source, into the database).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ordertally.functions.store_form import to_store_form
from ordertally.functions.time_buckets import utc_date
from ordertally.operators.changelog import latest_per_key
from ordertally.operators.layout import write_clustered
from ordertally.operators.store import lookup, recomputed_rowkey, shard_of, upsert_snapshot
from ordertally.plans.totals import UNIFIED_ORDER_TOTALS_SQL, unified_order_totals
from ordertally.schema import STORE_COLUMNS
from ordertally.session import new_work_dir
from ordertally.sources.tables import read_table


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL serving store as exported, in its narrow form."""
    return read_table(spark, tables_dir, "served_totals")


def store_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals rolled up per stored region and UTC hour."""
    s = store(spark, tables_dir).where(F.col("timestamp").isNotNull())
    hour = F.timestamp_seconds(F.floor(F.col("timestamp") / 3600) * 3600)
    return (s.groupBy("region", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sum("total_orders").alias("orders"),
                 F.sum("total_items_sold").alias("items_sold"),
                 F.sum("total_expenditure").alias("expenditure")))


def store_top_shops_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` shops with the highest stored expenditure per UTC day."""
    s = store(spark, tables_dir).where(F.col("timestamp").isNotNull() & F.col("shopid").isNotNull()
                                       & F.col("total_expenditure").isNotNull())
    per_shop = (s.groupBy(utc_date(F.timestamp_seconds("timestamp")).alias("day"), "shopid")
                .agg(F.sum("total_expenditure").alias("expenditure")))
    w = Window.partitionBy("day").orderBy(F.desc("expenditure"), F.asc("shopid"))
    ranked = per_shop.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "shopid", "expenditure")


def shard_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store written with one folder for each shard, and read back.

    The shard (0-15) is a function of the row key alone, so a lookup opens one folder.
    """
    path = new_work_dir(spark, "shards")
    s = store(spark, tables_dir)
    write_shards(s.select(*STORE_COLUMNS, shard_of(F.col("rowkey")).alias("shard")), path)
    return spark.read.parquet(path).select(*STORE_COLUMNS, F.col("shard").cast("int"))


def wide_store(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per row key of the narrow store or of ``totals``.

    Wide rows keep cents, whole region names and event times of any size. Values
    come from the recomputed total as a whole where there is one (``origin`` is
    ``recomputed``), else from the stored row (``stored``). Where several groups
    share a key, the one with the most orders is taken.
    """
    seconds = [F.unix_seconds(name).alias(name) for name in ("timestamp", "min_processing_time", "max_processing_time")]
    computed = totals.where(F.col("rowkey").isNotNull()).select(
        "rowkey", "region", "shopid", "itemid", seconds[0], "total_expenditure", "total_items_sold", "total_orders",
        *seconds[1:], F.current_timestamp().alias("utime"), F.lit("recomputed").alias("origin"))
    computed = latest_per_key(computed, precedence=["total_orders", "total_items_sold"])
    kept = latest_per_key(stored.withColumn("origin", F.lit("stored")), precedence=["utime"])
    kept = kept.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in computed.schema])

    as_row = lambda rows, name: rows.select("rowkey", F.struct(*rows.columns).alias(name))
    both = as_row(computed, "computed").join(as_row(kept, "kept"), "rowkey", "full_outer")
    return both.select(F.coalesce("computed", "kept").alias("row")).select("row.*")


def write_wide_store(stored: DataFrame, totals: DataFrame, path: str) -> int:
    """Write :func:`wide_store` to the new folder ``path`` and check it.

    Raises an error if a stored key is lost or there twice. Returns how many totals
    were left out for want of a row key. The narrow store stays as it is.
    """
    left_out = Observation("totals without a row key")
    counted = totals.observe(left_out, F.count_if(F.col("rowkey").isNull()).alias("n"))
    wide_store(stored, counted).write.parquet(path)
    written = stored.sparkSession.read.parquet(path).select("rowkey", F.lit(0).alias("before"), F.lit(1).alias("now"))
    keys = written.union(stored.where(F.col("rowkey").isNotNull()).select("rowkey", F.lit(1), F.lit(0)))
    found = keys.groupBy("rowkey").agg(F.sum("before").alias("before"), F.sum("now").alias("now"))
    lost, doubled = found.agg(F.coalesce(F.sum(F.when(F.col("now") == 0, F.col("before"))), F.lit(0)),
                              F.count_if(F.col("now") > 1)).first()
    if lost or doubled:
        raise RuntimeError(f"the wide store in {path} lost {lost} stored keys and holds {doubled} keys twice")
    return left_out.get["n"]


def migrate_store_to_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the serving store to a wide table, recomputing from topics and archive
    whatever they still hold."""
    path = new_work_dir(spark, "wide-store")
    write_wide_store(store(spark, tables_dir), unified_order_totals(spark, tables_dir), path)
    return spark.read.parquet(path)


def write_shards(sharded: DataFrame, path: str, files_per_shard: int = 64) -> None:
    """Write one folder per shard (``shard=N``), each by up to ``files_per_shard`` tasks."""
    (sharded.repartition("shard", F.pmod(F.xxhash64("rowkey"), F.lit(files_per_shard))).write.mode("overwrite")
     .partitionBy("shard").parquet(path))


def clustered_serving_table(spark: SparkSession, tables_dir: str, rows_per_block: int = 1000) -> DataFrame:
    """The store laid out so that lookups by shop, item, hour or row key skip most blocks."""
    path = new_work_dir(spark, "clustered-store")
    write_clustered(store(spark, tables_dir), path, rows_per_block)
    return spark.read.parquet(path)


def store_lookup_by_shop_time(spark: SparkSession, tables_dir: str, shopid: int = 52999,
                              start: int = 1714910400, end: int = 1714914000) -> DataFrame:
    """A shop's stored totals with event second in ``[start, end)``."""
    return lookup(store(spark, tables_dir), F.col("shopid") == shopid,
                  F.col("timestamp") >= start, F.col("timestamp") < end)


def store_lookup_by_region_item(spark: SparkSession, tables_dir: str, region: str = "TW",
                                itemid: int = 417321) -> DataFrame:
    """Every stored total of one item in one market (exact region text)."""
    return lookup(store(spark, tables_dir), F.col("region") == region, F.col("itemid") == itemid)


def store_keys_in_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose rowkey a changelog is about to overwrite."""
    keys = (read_table(spark, tables_dir, "served_changes")
            .where(F.col("rowkey").isNotNull()).select("rowkey"))
    return store(spark, tables_dir).join(keys, "rowkey", "left_semi")


def store_rowkey_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute each stored key from its columns; report matches and key length."""
    s = store(spark, tables_dir)
    computed = recomputed_rowkey(s)
    return s.select("rowkey", computed.alias("computed_rowkey"),
                    F.coalesce(computed == F.col("rowkey"), F.lit(False)).alias("key_matches"),
                    F.length("rowkey").alias("key_length"))


def apply_changes(stored: DataFrame, changes: DataFrame, set_aside: Observation | None = None) -> DataFrame:
    """The store after upserting a changelog batch by batch.

    For every written key that leaves its newest changelog row. A value that the store
    can't hold fails its batch, also where a later batch replaces it, so each row takes
    the store's form before the newest is chosen. ``set_aside`` counts rows without a key.
    """
    if set_aside:
        changes = changes.observe(set_aside, F.count_if(F.col("rowkey").isNull()).alias("rows"))
    form = F.struct(*to_store_form(
        F.col("region"), F.col("shopid"), F.col("itemid"), F.col("timestamp"), F.col("total_expenditure"),
        F.col("total_items_sold"), F.col("total_orders"), F.col("min_processing_time"), F.col("max_processing_time")))
    newest = latest_per_key(changes.withColumn("form", F.when(F.col("rowkey").isNotNull(), form)))
    return upsert_snapshot(stored, newest.select("rowkey", "form.*", F.current_timestamp().alias("utime")))


def jdbc_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL store after applying the changelog batch by batch as upserts.

    :mod:`ordertally.streaming.sinks` holds the per-batch JDBC writer (stage, then one
    MERGE) that a live job uses against a database.
    """
    return apply_changes(store(spark, tables_dir), read_table(spark, tables_dir, "served_changes"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

STORE_SQL = """
SELECT rowkey, region, shopid, itemid, "timestamp", total_expenditure, total_items_sold, total_orders,
       min_processing_time, max_processing_time, make_timestamp(epoch_us(utime)) AS utime
FROM served_totals
"""

STORE_HOURLY_ROLLUP_SQL = """
SELECT region, make_timestamp(CAST(("timestamp" // 3600) * 3600 AS BIGINT) * 1000000) AS hour,
       count(*) AS row_count, CAST(sum(total_orders) AS BIGINT) AS orders,
       CAST(sum(total_items_sold) AS BIGINT) AS items_sold,
       CAST(sum(total_expenditure) AS BIGINT) AS expenditure
FROM served_totals WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""

STORE_TOP_SHOPS_DAY_SQL = """
SELECT day, rank, shopid, expenditure FROM (
  SELECT day, shopid, expenditure,
         CAST(row_number() OVER (PARTITION BY day ORDER BY expenditure DESC, shopid) AS INTEGER) AS rank
  FROM (SELECT CAST(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS DATE) AS day, shopid,
               CAST(sum(total_expenditure) AS BIGINT) AS expenditure
        FROM served_totals
        WHERE "timestamp" IS NOT NULL AND shopid IS NOT NULL AND total_expenditure IS NOT NULL
        GROUP BY ALL) AS p) AS r
WHERE rank <= 5
"""

SHARD_SERVING_TABLE_SQL = f"""
SELECT *, CAST(('0x' || right(rowkey, 1))::INTEGER AS INTEGER) AS shard FROM ({STORE_SQL}) AS s
"""

STORE_LOOKUP_BY_SHOP_TIME_SQL = f"""
SELECT * FROM ({STORE_SQL}) AS s
WHERE shopid = 52999 AND "timestamp" >= 1714910400 AND "timestamp" < 1714914000
"""

STORE_LOOKUP_BY_REGION_ITEM_SQL = f"""
SELECT * FROM ({STORE_SQL}) AS s WHERE region = 'TW' AND itemid = 417321
"""

STORE_KEYS_IN_CHANGELOG_SQL = f"""
SELECT * FROM ({STORE_SQL}) AS s
WHERE rowkey IN (SELECT rowkey FROM served_changes WHERE rowkey IS NOT NULL)
"""

STORE_ROWKEY_AUDIT_SQL = """
SELECT rowkey, computed_rowkey, coalesce(computed_rowkey = rowkey, false) AS key_matches,
       CAST(length(rowkey) AS INTEGER) AS key_length
FROM (SELECT rowkey,
             ltrim(md5(region || CAST(itemid AS VARCHAR) || CAST(shopid AS VARCHAR) ||
                       CAST("timestamp" AS VARCHAR)), '0') AS computed_rowkey
      FROM served_totals) AS a
"""


def _jdbc_upsert_sql() -> str:
    from ordertally.plans.changelog import COMPACT_SERVED_CHANGES_SQL
    return f"""
SELECT rowkey, region, shopid, itemid, "timestamp", total_expenditure, total_items_sold, total_orders,
       min_processing_time, max_processing_time
FROM served_totals
WHERE rowkey NOT IN (SELECT rowkey FROM served_changes WHERE rowkey IS NOT NULL)
UNION ALL
SELECT rowkey, left(region, 10), CAST(shopid AS INTEGER), CAST(itemid AS INTEGER),
       CAST(epoch_us("timestamp") // 1000000 AS INTEGER), CAST(round(total_expenditure) AS INTEGER),
       CAST(total_items_sold AS INTEGER), CAST(total_orders AS INTEGER),
       CAST(epoch_us(min_processing_time) // 1000000 AS INTEGER),
       CAST(epoch_us(max_processing_time) // 1000000 AS INTEGER)
FROM ({COMPACT_SERVED_CHANGES_SQL}) AS c
"""


JDBC_UPSERT_CHANGES_SQL = _jdbc_upsert_sql()

MIGRATE_STORE_TO_WIDE_SQL = f"""
WITH c AS (SELECT rowkey, region, shopid, itemid, epoch_us("timestamp") // 1000000 AS "timestamp", total_expenditure,
                  total_items_sold, total_orders, 'recomputed' AS origin
           FROM ({UNIFIED_ORDER_TOTALS_SQL}) AS t WHERE rowkey IS NOT NULL)
SELECT * FROM c
UNION ALL
SELECT rowkey, region, shopid, itemid, "timestamp", total_expenditure, total_items_sold, total_orders, 'stored'
FROM served_totals WHERE rowkey NOT IN (SELECT rowkey FROM c)
"""
