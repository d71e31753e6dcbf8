"""A serving table in levels: right rows, few pieces, few rewrites."""

from __future__ import annotations

import random

import pytest

from ordertally.operators.changelog import CHANGELOG_COLUMNS, latest_per_key
from ordertally.plans.order_history import id_gaps
from ordertally.plans.store import apply_changes
from ordertally.streaming import levels
from ordertally.streaming.levels import clean_up, newest_record, read_levelled

CHANGES = ("batch_id long, rowkey string, region string, shopid long, itemid int, timestamp timestamp, "
           "total_expenditure double, total_items_sold long, total_orders long, min_processing_time timestamp, "
           "max_processing_time timestamp")


def changed(batch, key, orders, shopid=1):
    return (batch, key, "TW", shopid, 1, None, 1.5, orders, orders, None, None)


@pytest.fixture(scope="module")
def changes(spark, tmp_path_factory):
    rng = random.Random(4)
    rows = [changed(batch, rng.choice([None, *map(str, range(60))]), batch + 1) for batch in range(26) for _ in range(4)]
    path = str(tmp_path_factory.mktemp("changes") / "rows")
    spark.createDataFrame(rows, CHANGES).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def rows_of(df):
    return sorted(tuple(r) for r in df.select(*CHANGELOG_COLUMNS).collect())


def test_levels(spark, scratch, changes, monkeypatch):
    for n in range(13):
        clean_up(scratch, changes, 2 * n + 1)
        assert rows_of(read_levelled(spark, scratch)) == rows_of(latest_per_key(changes.where(f"batch_id < {2 * n + 2}")))
        record = newest_record(spark, scratch)
        # One piece for each binary digit of the number of clean-ups that is set.
        assert [p.clean_ups for p in record.pieces] == [1 << k for k in (3, 2, 1, 0) if (n + 1) >> k & 1]
    table = read_levelled(spark, scratch)
    assert max(r.rewrites for r in table.collect()) <= 4
    assert record.without_key == changes.where("batch_id > 23 AND rowkey IS NULL").count()

    # Neither a clean-up that is repeated nor one that is cut short changes the table.
    before = sorted(map(tuple, table.collect()))
    clean_up(scratch, changes, 25)
    # Fails after the new piece is written and before its record is.
    monkeypatch.setattr(levels, "Row", None)
    with pytest.raises(TypeError):
        clean_up(scratch, changes, 27)
    monkeypatch.undo()
    assert sorted(map(tuple, read_levelled(spark, scratch).collect())) == before


def test_a_value_out_of_range_fails_its_batch_even_if_replaced(spark):
    empty = spark.createDataFrame([], "rowkey string, region string, shopid int, itemid int, timestamp int, "
                                  "total_expenditure int, total_items_sold int, total_orders int, "
                                  "min_processing_time int, max_processing_time int, utime timestamp")
    fits, beyond = changed(2, "a", 3), changed(1, "a", 2, shopid=1 << 40)
    assert apply_changes(empty, spark.createDataFrame([fits, changed(1, None, 1, 1 << 40)], CHANGES)).count() == 1
    with pytest.raises(Exception, match="shopid out of INT range"):
        apply_changes(empty, spark.createDataFrame([beyond, fits], CHANGES)).collect()


def test_gaps_between_ids_at_the_ends_of_the_range(spark):
    least, largest = -(1 << 63), (1 << 63) - 1
    ids = spark.createDataFrame([(i,) for i in (least, 0, 1, 5, largest, None)], "id long")
    assert sorted(map(tuple, id_gaps(ids).collect())) == [
        (least + 1, -1, largest), (2, 4, 3), (6, largest - 1, largest - 6)]


def test_compaction_sends_each_column_once(spark):
    """Long texts would double the shuffle if rows travelled beside what ranks them."""
    changes = spark.range(1000).selectExpr("id AS batch_id", "md5(string(id)) AS rowkey", "repeat(md5(string(-id)), 9) AS region")
    newest = latest_per_key(changes, precedence=["batch_id"])
    plan = newest._jdf.queryExecution().optimizedPlan()
    aggregate = plan.toString().split("Aggregate [rowkey", 1)[1].splitlines()[0]
    assert aggregate.count("region") <= 2   # name and value
    assert newest.exceptAll(changes).count() == 0 and newest.count() == 1000
