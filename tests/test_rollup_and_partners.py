"""Hourly totals kept from the changelog, and the intake of partners' orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordertally.functions.decode import decode_orders
from ordertally.operators.changelog import latest_per_group, snapshot_as_of
from ordertally.operators.rollup import rollup_changes
from ordertally.plans.changelog import changes
from ordertally.plans.partners import as_messages, take_in_orders


def test_rollup_goes_on_from_earlier_batches(spark, sf001):
    every = changes(spark, sf001)
    middle = every.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    whole = rollup_changes(every)
    first = rollup_changes(every.where(F.col("batch_id") <= middle))
    later = rollup_changes(every.where(F.col("batch_id") > middle), snapshot_as_of(every, middle),
                           latest_per_group(first, ["region", "hour"]))
    rows = {tuple(r) for r in first.union(later).collect()}
    assert rows == {tuple(r) for r in whole.collect()} and later.count() > 0


# Orders made up for the test, with what becomes of them: second and market, or the reason.
PARTNER_ORDERS = [
    ('{"itemid":1,"shopid":2,"region":"tw","timestamp":1714955057}', (1714955057, "TW")),
    ('{"itemid":1,"shopid":2,"region":886.0,"timestamp":1714955057999}', (1714955057, "TW")),
    ('{"itemid":1,"shopid":2,"region":6.2E+01,"timestamp":1714955057000001}', (1714955057, "ID")),
    ('{"itemid":1,"shopid":2,"region":"55e0","timestamp":1714955057999999999}', (1714955057, "BR")),
    ('{"itemid":1,"shopid":2,"region":65,"timestamp":99999999999}', (99999999999, "SG")),
    ('{"itemid":1,"shopid":2,"region":887,"timestamp":1714955057}', "no region"),
    ('{"itemid":1,"shopid":2,"region":"TW","timestamp":"1714955057"}', "no timestamp"),
    ('{"itemid":1,"itemid":null,"region":"TW","timestamp":99999999999999999999999999999999}', "no itemid, shopid, timestamp"),
    ("not json", "malformed"),
    ("{}", "no region, itemid, shopid, timestamp"),
    (None, "no region, itemid, shopid, timestamp"),
]


def test_partner_orders_are_published_or_set_aside(spark, scratch):
    rows = [(i, text and text.encode()) for i, (text, _) in enumerate(PARTNER_ORDERS)]
    orders, aside = take_in_orders(spark.createDataFrame(rows, "offset long, value binary"), f"{scratch}/intake")
    found = {r[0]: (r[1], r[2]) for r in orders.select("offset", F.unix_seconds("timestamp"), "region").collect()}
    found |= {r.offset: r.reason for r in aside.collect()}
    assert found == {i: fate for i, (_, fate) in enumerate(PARTNER_ORDERS)}
    assert {r.offset: r.value for r in aside.collect()}[8] == b"not json"
    # Published messages read like any other order.
    sent = decode_orders(as_messages(orders)).collect()
    assert len(sent) == 5 and not any(r.malformed for r in sent)
