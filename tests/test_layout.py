"""The clustered store: what is in it, and how much of it lookups read."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordertally.functions.keys import row_key
from ordertally.operators.layout import write_clustered
from ordertally.plans.sql_access import offer_to_sql

ROWS, PER_BLOCK = 64_000, 1000


@pytest.fixture(scope="module")
def clustered(spark, tmp_path_factory):
    """A store of random items, one of them in a third of all rows, and its clustered copy."""
    item = F.when(F.rand(1) < 0.3, 7).otherwise(F.floor(F.rand(2) * 2000)).cast("int")
    store = spark.range(ROWS).select(
        F.md5(F.col("id").cast("string")).alias("rowkey"), item.alias("itemid"),
        F.floor(F.rand(3) * 200_000).cast("int").alias("timestamp")).withColumn("shopid", F.floor(F.col("itemid") / 20).cast("int"))
    odd = spark.createDataFrame([("x", None, None, None)], store.schema)
    path = str(tmp_path_factory.mktemp("store") / "clustered")
    store.union(odd).write.parquet(f"{path}-before")
    store = spark.read.parquet(f"{path}-before")
    write_clustered(store, path, PER_BLOCK)
    return store, spark.read.parquet(path)


def rows_scanned(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_every_row_once_in_full_blocks(clustered):
    store, table = clustered
    assert table.drop("block").exceptAll(store).count() == 0 and table.count() == ROWS + 1
    sizes = [r["count"] for r in table.groupBy("block").count().collect()]
    assert max(sizes) <= PER_BLOCK and len(sizes) <= ROWS / 250 + 4


@pytest.mark.parametrize("lookup", ["shopid = 50", "itemid = 1234", "timestamp BETWEEN 3600 AND 7199",
                                    "rowkey = md5('77')"])
def test_lookups_read_a_small_part(clustered, lookup):
    store, table = clustered
    found = table.where(lookup)
    assert found.count() == store.where(lookup).count() > 0
    assert rows_scanned(table.where(lookup)) < ROWS / 3


def test_row_key_in_sql(spark):
    orders = spark.sql("""
        SELECT * FROM VALUES ('TW', 1, 2L, TIMESTAMP '2024-05-05 00:00:01.5'), ('ＴＷ ', 417321, 52999L, TIMESTAMP '1969-01-01'),
                             (NULL, 1, 2L, TIMESTAMP '2024-05-05'), ('', NULL, 2L, NULL) AS t(region, itemid, shopid, timestamp)
        UNION ALL SELECT 'SG', CAST(id AS INT), id, TIMESTAMP '2024-05-05' FROM range(100)""")
    wanted = orders.withColumn("rowkey", row_key(*[F.col(c) for c in ("region", "itemid", "shopid", "timestamp")]))
    offer_to_sql(orders, wanted)
    found = spark.sql("SELECT *, row_key(region, itemid, shopid, timestamp) AS rowkey FROM decoded_orders")
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
