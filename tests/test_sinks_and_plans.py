"""Sinks, physical plans and invariants of the maintenance operators."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from ordertally.operators.changelog import latest_per_group, latest_per_key
from ordertally.operators.store import shard_of
from ordertally.plans import changelog, store, totals


def _plan(df) -> str:
    """The formatted physical plan, with scan metadata written out in full."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain(mode="formatted")
        return out.getvalue()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_flagship_plan_parses_once_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(totals.order_totals_per_second(spark, sf001))
    assert plan.count("from_json(") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Spread-by-id (doubling as the de-duplication shuffle) and the group shuffle.
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) <= 2
    assert "SortAggregate" not in plan


def test_flagship_combines_groups_before_the_group_shuffle(spark, sf001):
    """A hot group is summed on the map side: partial aggregates feed the
    exchange on the group key, so no task receives a group's raw rows."""
    plan = _plan(totals.order_totals_per_second(spark, sf001))
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    top_exchange = exchanges[0]
    assert "HashAggregate" in lines[top_exchange + 1]             # the partial aggregate below it
    assert "partial_sum(price" in plan and "partial_count(orderid" in plan


def test_decoded_messages_written_once_read_many(spark, odd, scratch):
    from ordertally.sources.messages import decoded_messages, write_decoded_messages
    msgs = spark.read.parquet(f"{odd}/order_messages.parquet")
    write_decoded_messages(msgs, f"{scratch}/decoded")
    back = spark.read.parquet(f"{scratch}/decoded").drop("append_date")
    direct = decoded_messages(msgs)
    assert back.exceptAll(direct.select(*back.columns)).count() == 0
    assert direct.select(*back.columns).exceptAll(back).count() == 0


def test_lookups_push_filters_into_the_scan(spark, sf001):
    plan = _plan(store.store_lookup_by_shop_time(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(shopid,52999)" in plan
    assert "GreaterThanOrEqual(timestamp,1714910400)" in plan
    plan = _plan(changelog.snapshot_as_of_batch(spark, sf001))
    assert "LessThanOrEqual(batch_id,1440)" in plan


def test_compaction_is_idempotent(spark, odd):
    once = changelog.compact_served_changes(spark, odd)
    twice = latest_per_key(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy("rowkey").count().where("count > 1").count() == 0


def test_shards_cover_every_row_once_and_are_balanced(spark, sf001):
    sharded = store.shard_serving_table(spark, sf001)
    base = spark.read.parquet(f"{sf001}/served_totals.parquet")
    assert sharded.count() == base.count()
    counts = {r["shard"]: r["count"] for r in sharded.groupBy("shard").count().collect()}
    assert set(counts) <= set(range(16))
    assert max(counts.values()) <= 2 * base.count() / 16
    again = store.shard_serving_table(spark, sf001).select("rowkey", F.col("shard").alias("s2"))
    assert sharded.join(again, "rowkey").where("shard <> s2").count() == 0
    odd_keys = spark.createDataFrame([("not-a-hex-key!",), ("abc",)], "rowkey string")
    assert all(0 <= r[0] < 16 for r in odd_keys.select(shard_of(F.col("rowkey"))).collect())


def _totals_rows(spark, n, ts):
    rows = [("SG", 1, 1, ts, 1.0, 1, 1, ts, ts, f"k{i}") for i in range(n)]
    return spark.createDataFrame(rows, "region string, shopid long, itemid int, timestamp timestamp, "
                                       "total_expenditure double, total_items_sold long, "
                                       "total_orders long, min_processing_time timestamp, "
                                       "max_processing_time timestamp, rowkey string")


def test_shards_are_written_one_folder_each(spark, odd, scratch):
    sharded = store.shard_serving_table(spark, odd)
    store.write_shards(sharded, f"{scratch}/shards")
    folders = sorted(d for d in os.listdir(f"{scratch}/shards") if d.startswith("shard="))
    assert 1 < len(folders) <= 16
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == sharded.count()
    one = back.where("shard = 3").select("rowkey").distinct()
    assert one.join(sharded.where("shard <> 3"), "rowkey").count() == 0


class _FakeConnection:
    """Stands in for a DB-API connection; records what the sink does (made up for the test)."""

    def __init__(self, log):
        self.log = log

    def cursor(self):
        log = self.log

        class _Cursor:
            def execute(self, statement):
                log.append(("execute", statement))
        return _Cursor()

    def commit(self):
        self.log.append(("commit",))

    def close(self):
        self.log.append(("close",))


def test_catalogue_join_without_broadcast_gives_the_same_rows(spark, odd):
    from ordertally.operators.catalogue import attach_catalogue
    from ordertally.sources.messages import decoded_messages
    orders = decoded_messages(spark.read.parquet(f"{odd}/order_messages.parquet")).select(
        "topic", "partition", "offset", "itemid")
    cat = spark.read.parquet(f"{odd}/item_catalogue.parquet")
    small = attach_catalogue(orders, cat)
    assert "BroadcastHashJoin" in _plan(small)
    expected = small.collect()
    # Above the size limit no hint is given; with Spark's own broadcast also
    # off, the join is a shuffle join.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = attach_catalogue(orders, cat, max_broadcast_rows=0)
        assert "BroadcastHashJoin" not in _plan(large)
        assert sorted(map(tuple, large.collect()), key=str) == sorted(map(tuple, expected), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_latest_totals_are_found_without_sorting(spark):
    rows = spark.createDataFrame([(1, "TW", "a", 5), (3, "TW", "a", None), (2, "TW", "a", 7), (1, None, None, 2)],
                                 "batch_id long, region string, rowkey string, total_orders long")
    latest = latest_per_group(rows, ["region", "rowkey"])
    assert {tuple(r) for r in latest.collect()} == {(3, "TW", "a", None), (1, None, None, 2)}
    assert "SortAggregate" not in _plan(latest)
