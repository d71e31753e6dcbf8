"""Decoding rules, row keys and the encode/decode round trip on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordertally.functions.decode import decode_orders, encode_orders, is_blank, strip_line
from ordertally.functions.keys import delimited_row_key, row_key
from ordertally.functions.regions import market_code
from ordertally.plans.archive import republish_archive_orders
from ordertally.plans.decode_sql import json_order_decode_sql

T0 = 1704067205  # 2024-01-01 00:00:05 UTC


def _decode(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    out = decode_orders(df, "value", ["i"]).withColumn("ts", F.unix_seconds("timestamp"))
    return {r["i"]: r for r in out.drop("timestamp").collect()}


def test_decoding_edge_cases(spark):
    # Made-up messages for the test; several are deliberately malformed.
    values = [
        '{"itemid": 100000, "count": 2, "timestamp": %d, "price": 10.25, "orderid": 1, '
        '"shopid": 100400, "region": "SG"}' % T0,
        '{"timestamp": "2024-01-01T00:00:05Z"}',
        '{"timestamp": 1704067205000}',
        '{"timestamp": 1704067205.5, "itemid": 7}',
        '{"timestamp": "1704067205", "itemid": 7}',
        '{"itemid": "x417321", "count": 3}',
        '{"itemid": 3000000000, "count": 3}',
        '{"price": 19.99}',
        '{"price": "12.0", "count": 1}',
        '{"price": 2.675}',
        '{"region": 7}',
        '{"ItemId": 5, "note": "extra field"}',
        '{}',
        'not json',
        '{"itemid": 1, "price": 2',
        '[{"itemid": 1}]',
        '',
        None,
        '{"region": "ＴＷ "}',
        '{"count": -2}',
    ]
    r = _decode(spark, values)
    assert (r[0]["itemid"], r[0]["count"], r[0]["ts"], r[0]["price"], r[0]["orderid"],
            r[0]["shopid"], r[0]["region"], r[0]["malformed"]) == (
        100000, 2, T0, Decimal("10.25"), 1, 100400, "SG", False)
    assert r[1]["ts"] == T0 and not r[1]["malformed"]
    assert r[2]["ts"] == 1704067205000 and not r[2]["malformed"]       # read as seconds
    assert r[3]["ts"] is None and r[3]["itemid"] == 7 and r[3]["malformed"]
    assert r[4]["ts"] is None and r[4]["itemid"] == 7 and r[4]["malformed"]
    assert r[5]["itemid"] is None and r[5]["count"] == 3 and r[5]["malformed"]
    assert r[6]["itemid"] is None and r[6]["count"] == 3 and r[6]["malformed"]
    assert r[7]["price"] == Decimal("19.99") and not r[7]["malformed"]
    assert r[8]["price"] is None and r[8]["count"] == 1 and r[8]["malformed"]
    assert r[9]["price"] == Decimal("2.68")                           # halves away from zero
    assert r[10]["region"] == "7" and not r[10]["malformed"]
    assert r[11]["itemid"] is None and not r[11]["malformed"]        # wrong case is ignored
    assert all(r[12][f] is None for f in ("itemid", "count", "ts", "price")) and not r[12]["malformed"]
    assert r[13]["malformed"] and r[14]["malformed"] and r[15]["malformed"]
    assert not r[16]["malformed"] and r[16]["itemid"] is None
    assert not r[17]["malformed"] and r[17]["itemid"] is None
    assert r[18]["region"] == "ＴＷ " and not r[18]["malformed"]       # kept as sent
    assert r[19]["count"] == -2 and not r[19]["malformed"]


def test_only_the_outer_region_decides(spark):
    # Made-up messages with regions in nested objects.
    values = ['{"meta":{"region":true},"region":"TW"}', '{"region":true}', '{"region":[1],"meta":{"region":"x"}}',
              '{"region":{"a":1}}', '{"region":886,"meta":{"region":false}}', '{"region":"true"}',
              '{"meta":{"region":true}}', '{"region":null,"meta":{"region":{}}}']
    found = [(r["region"], r["malformed"]) for _, r in sorted(_decode(spark, values).items())]
    assert found == [("TW", False), (None, True), (None, True), (None, True), ("886", False), ("true", False),
                     (None, False), (None, False)]


def test_blank_and_strip(spark):
    lines = ["   ", "", "\ufeff  ", '\ufeff{"itemid": 2}\r', ' {"itemid": 3} \r']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    rows = df.select(is_blank(F.col("line")).alias("b"), strip_line(F.col("line")).alias("s")).collect()
    assert [r["b"] for r in rows] == [True, True, True, False, False]
    assert rows[3]["s"] == '{"itemid": 2}' and rows[4]["s"] == '{"itemid": 3}'


def test_row_keys_match_known_values(spark):
    cases = [
        ("SG", 100000, 100400, 1704067205, "856feda979b7d5c377025be039dc682b"),
        ("SG", 100000, 100400, 1704067200, "1bbbda5f8b871d51468ba3c3afd45025"),
        ("SG", 100000, 100400, 1704067228, "620409bfe5394dc0e7645acb55600f9"),
        ("SG", 1, 23, 1704067205, "bdf7cca9a53ca2789d3cd36b79f923b2"),
        ("SG", 12, 3, 1704067205, "bdf7cca9a53ca2789d3cd36b79f923b2"),
        (None, 1, 23, 1704067205, None),
        ("SG", None, 23, 1704067205, None),
    ]
    df = spark.createDataFrame([c[:4] for c in cases], "region string, itemid int, shopid bigint, s long")
    df = df.withColumn("ts", F.timestamp_seconds("s"))
    keys = [r[0] for r in df.select(row_key(F.col("region"), F.col("itemid"), F.col("shopid"),
                                            F.col("ts"))).collect()]
    assert keys == [c[4] for c in cases]
    delimited = [r[0] for r in df.select(delimited_row_key(F.col("region"), F.col("itemid"),
                                                           F.col("shopid"), F.col("ts"))).collect()]
    assert delimited[3] != delimited[4]                               # no collision when separated
    assert delimited[5] is None and delimited[6] is None


def test_encode_decode_round_trip(spark):
    rows = [(100000, 2, dt.datetime(2024, 1, 1, 0, 0, 5), Decimal("10.25"), 1, 100400, "SG"),
            (None, None, dt.datetime(2024, 1, 1, 0, 0, 6), None, None, None, None),
            (7, -1, dt.datetime(2024, 1, 1, 0, 0, 7), Decimal("0.00"), 2, 3, "ＴＷ")]
    schema = ("itemid int, count int, timestamp timestamp, price decimal(12,2), orderid long, "
              "shopid long, region string")
    df = spark.createDataFrame(rows, schema)
    encoded = df.select(encode_orders().alias("value"))
    back = decode_orders(encoded, "value").drop("malformed")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert not any(r[0] for r in decode_orders(encoded, "value").select("malformed").collect())


def test_republished_archive_round_trips(spark, sf001):
    from ordertally.plans.archive import decode_archive_lines
    published = republish_archive_orders(spark, sf001)
    assert set(r[0] for r in published.select("topic").distinct().collect()) == {"shop-orders-replay"}
    assert published.where(F.col("key").isNotNull()).count() == 0
    fields = ["itemid", "count", "timestamp", "price", "orderid", "shopid", "region"]
    redecoded = decode_orders(published, "value")
    assert redecoded.where("malformed").count() == 0
    original = decode_archive_lines(spark, sf001).where(~F.col("malformed")).select(*fields)
    again = redecoded.select(*fields)
    assert original.exceptAll(again).count() == 0 and again.exceptAll(original).count() == 0


def test_reference_decode_sql_is_self_consistent():
    sql = json_order_decode_sql("SELECT 1 AS k, '{}' AS t", ["k"])
    import duckdb
    assert duckdb.sql(sql).fetchall() == [(1, None, None, None, None, None, None, None, False)]


def test_timestamp_tokens_the_rules_reject(spark):
    # Made-up messages for the test: timestamp tokens in layouts that are not accepted.
    values = [
        '{"timestamp": "2024-05-06 10:11:12", "itemid": 1}',          # no T, no zone
        '{"timestamp": "2024-05-06T10:11:12", "itemid": 1}',          # no zone
        '{"timestamp": 9223372036855, "itemid": 1}',                  # microseconds overflow
        '{"timestamp": -9300000000000000000, "itemid": 1}',
        '{"timestamp": "2024-05-06T10:11:12.5+02:00", "itemid": 1}',  # accepted
        '{"timestamp":9223372036854,"itemid":1}',                     # largest accepted
        '{"note": "\\"timestamp\\": \\"x\\"", "timestamp": 1714990272}',  # key text inside a string
    ]
    r = _decode(spark, values)
    for i in range(4):
        assert r[i]["ts"] is None and r[i]["malformed"] and r[i]["itemid"] == 1, i
    assert r[4]["ts"] == 1714983072 and not r[4]["malformed"]       # 08:11:12.5 UTC
    assert r[5]["ts"] == 9223372036854 and not r[5]["malformed"]
    assert r[6]["ts"] == 1714990272 and not r[6]["malformed"]


def test_market_codes_with_and_without_cleaning(spark):
    sent = {"TW": "TW", "tw": "TW", " Tw\u3000": "TW", "TW\n": "TW", "\uff34\uff37": "TW", "TWN": None, "T1": None, "": None,
            None: None}
    regions = spark.createDataFrame([(region,) for region in sent], "region string")
    assert [row[0] for row in regions.select(market_code(F.col("region"))).collect()] == list(sent.values())
