"""Approximate reports checked against brute-force exact answers.

The exact answers are computed with pandas from the same decoded orders,
so the checks are independent of the sketches under test.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordertally.plans import lateness
from ordertally.plans.totals import timed_orders


def _orders(spark, tables_dir):
    o = timed_orders(spark, tables_dir, extra=["append_time"])
    return o.select("topic", "region", "itemid", "count",
                    F.unix_seconds("timestamp").alias("ts"),
                    (F.unix_seconds("append_time") - F.unix_seconds("timestamp")).alias("lag")).toPandas()


def _rank_ok(values: np.ndarray, reported: int, q: float, tol: float = 0.01) -> bool:
    """``reported`` occurs and some rank of it lies within tol*n of the exact
    (nearest-rank) position ceil(q*n)."""
    n = len(values)
    s = np.sort(values)
    if reported not in set(s.tolist()):
        return False
    lo = np.searchsorted(s, reported, "left") + 1
    hi = np.searchsorted(s, reported, "right")
    target = max(1, math.ceil(q * n))
    return (lo - tol * n) <= target <= (hi + tol * n)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_lateness_quantiles(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    exact = _orders(spark, d)
    out = lateness.lateness_quantiles(spark, d).collect()
    assert {r["topic"] for r in out} == set(exact["topic"])
    for r in out:
        lags = exact.loc[exact["topic"] == r["topic"], "lag"].to_numpy()
        assert r["orders"] == len(lags)
        for name, q in [("p50", .5), ("p90", .9), ("p99", .99), ("p999", .999)]:
            assert _rank_ok(lags, r[name], q), (r["topic"], name)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_basket_quantiles(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    exact = _orders(spark, d)
    exact = exact[exact["count"].notna()]
    out = lateness.approx_basket_quantiles(spark, d).collect()
    assert len(out) == exact["region"].nunique(dropna=False)
    for r in out:
        sel = exact["region"].isna() if r["region"] is None else exact["region"] == r["region"]
        counts = exact.loc[sel, "count"].astype(int).to_numpy()
        assert r["orders"] == len(counts)
        for name, q in [("p25", .25), ("p50", .5), ("p75", .75), ("p95", .95)]:
            assert _rank_ok(counts, r[name], q), (r["region"], name)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_distinct_items_per_region_hour(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    exact = _orders(spark, d)
    exact = exact[exact["itemid"].notna()].copy()
    exact["hour"] = exact["ts"] // 3600
    truth = exact.groupby(["region", "hour"], dropna=False).agg(
        orders=("itemid", "size"), items=("itemid", "nunique")).reset_index()
    out = (lateness.approx_distinct_items_per_region_hour(spark, d)
           .select("region", (F.unix_seconds("hour") / 3600).cast("long").alias("hour"),
                   "orders", "distinct_items").toPandas())
    merged = truth.merge(out, on=["region", "hour"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["orders_x"] == merged["orders_y"]).all()
    rel = (merged["distinct_items"] - merged["items"]).abs() / merged["items"]
    assert (rel <= 0.05).mean() >= 0.95
    bound = np.maximum(0.15 * merged["items"], 1)
    assert ((merged["distinct_items"] - merged["items"]).abs() <= bound).all()


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_heavy_hitters(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    exact = _orders(spark, d)
    exact = exact[exact["itemid"].notna()].copy()
    exact["day"] = exact["ts"] // 86400
    counts = exact.groupby(["day", "itemid"]).size().rename("exact").reset_index()
    n = exact.groupby("day").size().rename("n").reset_index()
    counts = counts.merge(n, on="day")
    out = (lateness.approx_heavy_hitter_items(spark, d)
           .select(F.unix_date("day").cast("long").alias("day"), "itemid", "est_orders", "day_orders")
           .toPandas())
    merged = counts.merge(out, on=["day", "itemid"], how="left")
    must = merged[merged["exact"] >= 0.01 * merged["n"]]
    assert must["est_orders"].notna().all()
    listed = merged[merged["est_orders"].notna()]
    assert len(listed) == len(out)
    assert (listed["exact"] >= 0.009 * listed["n"]).all()
    assert ((listed["est_orders"] - listed["exact"]).abs() <= 0.001 * listed["n"]).all()
    assert (listed["day_orders"] == listed["n"]).all()


def test_heavy_hitters_with_fewer_tracked_than_distinct_items(spark, sf001):
    """Items over the share are found although most items are not tracked."""
    exact = lateness.approx_heavy_hitter_items(spark, sf001).where("est_orders >= 0.02 * day_orders")
    exact = {(r.day, r.itemid): r.est_orders for r in exact.where("day_orders >= 1000").collect()}
    few = lateness.approx_heavy_hitter_items(spark, sf001, tracked=1000).where("day_orders >= 1000")
    few = {(r.day, r.itemid): r for r in few.collect()}
    assert exact and set(exact) <= set(few)
    for key, count in exact.items():
        assert abs(few[key].est_orders - count) <= 0.0036 * few[key].day_orders
