"""Skewed input: one group holds a third of all messages.

The messages are made up for the test.  Results are compared with a
brute-force pandas computation over the same rows.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ordertally.plans import lateness, totals

BASE = 1714953600  # 2024-05-06 00:00:00 UTC


def _messages(n: int = 30_000, seed: int = 5) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    hot = n // 3
    items = np.where(np.arange(n) < hot, 417321, rng.integers(410000, 440000, n))
    regions = np.where(np.arange(n) < hot, "TW", rng.choice(["TW", "ID", "TH", "SG"], n))
    seconds = np.where(np.arange(n) < hot, BASE + 5, BASE + rng.integers(0, 86400, n))
    counts = rng.integers(1, 100, n)
    prices = np.round(rng.uniform(0, 100, n), 2)
    values = [json.dumps({"itemid": int(i), "price": float(p), "shopid": 52000 + int(i) % 1500,
                          "count": int(c), "timestamp": int(s), "region": str(r),
                          "orderid": 10**12 + k})
              for k, (i, p, c, s, r) in enumerate(zip(items, prices, counts, seconds, regions))]
    return pd.DataFrame({"value": values, "item": items, "region": regions, "second": seconds,
                         "count": counts, "price": prices})


def _write_table(df: pd.DataFrame, folder: str) -> None:
    n = len(df)
    os.makedirs(folder, exist_ok=True)
    table = pa.table({
        "key": pa.array([None] * n, pa.binary()),
        "value": pa.array([v.encode() for v in df["value"]], pa.binary()),
        "topic": pa.array(["shop-orders"] * n),
        "partition": pa.array((np.arange(n) % 6).astype("int32")),
        "offset": pa.array(np.arange(n) // 6, pa.int64()),
        "timestamp": pa.array(((BASE + 60 + np.arange(n)) * 1_000_000), pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array(np.zeros(n, dtype="int32")),
    })
    pq.write_table(table, f"{folder}/order_messages.parquet", row_group_size=4096)


def test_hot_group_totals_are_exact(spark, scratch):
    df = _messages()
    _write_table(df, scratch)
    got = totals.order_totals_per_second(spark, scratch)
    hot = got.where((F.col("itemid") == 417321) & (F.unix_seconds("timestamp") == BASE + 5)
                    & (F.col("region") == "TW")).first()
    sel = df[(df["item"] == 417321) & (df["second"] == BASE + 5) & (df["region"] == "TW")]
    assert hot["total_orders"] == len(sel) >= len(df) // 3
    assert hot["total_items_sold"] == sel["count"].sum()
    assert abs(hot["total_expenditure"] - float(sel["price"].map(lambda p: round(p, 2)).sum())) < 1e-6
    brute = df.groupby(["region", "item", "second"]).agg(orders=("count", "size"), items=("count", "sum"))
    assert got.count() == len(brute)
    assert got.agg(F.sum("total_orders")).first()[0] == len(df)


def test_hot_item_dominates_heavy_hitters_and_top_items(spark, scratch):
    df = _messages()
    _write_table(df, scratch)
    hits = lateness.approx_heavy_hitter_items(spark, scratch).collect()
    assert any(r["itemid"] == 417321 and r["est_orders"] >= len(df) // 3 for r in hits)
    top = totals.top_items_per_region_day(spark, scratch).where("region = 'TW' AND rank = 1").first()
    assert top["itemid"] == 417321
