"""Property checks against independent brute-force versions."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordertally.functions.decode import decode_orders, encode_orders
from ordertally.functions.keys import delimited_row_key, row_key

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

regions = st.one_of(st.none(), st.text(min_size=0, max_size=12))
ints = st.one_of(st.none(), st.integers(-2**31, 2**31 - 1))
longs = st.one_of(st.none(), st.integers(-2**63, 2**63 - 1))
prices = st.one_of(st.none(), st.decimals(min_value=Decimal("-9999999999.99"), max_value=Decimal("9999999999.99"),
                                          places=2, allow_nan=False, allow_infinity=False))
seconds = st.integers(0, 253402300799)          # up to 9999-12-31 UTC
orders = st.tuples(ints, ints, seconds, prices, longs, longs, regions)

SCHEMA = ("itemid int, count int, s long, price decimal(12,2), orderid long, shopid long, region string")


@SETTINGS
@given(rows=st.lists(orders, min_size=1, max_size=25))
def test_encode_then_decode_gives_the_same_order(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("timestamp", F.timestamp_seconds("s")).drop("s")
    fields = ["itemid", "count", "timestamp", "price", "orderid", "shopid", "region"]
    encoded = df.select(encode_orders().alias("value"))
    decoded = decode_orders(encoded, "value")
    assert decoded.where("malformed").count() == 0
    back = decoded.select(*fields)
    assert df.select(*fields).exceptAll(back).count() == 0 and back.exceptAll(df.select(*fields)).count() == 0


def _md5_key(text: str | None) -> str | None:
    if text is None:
        return None
    digest = hashlib.md5(text.encode("utf-8")).hexdigest().lstrip("0")
    return digest or "0"


@SETTINGS
@given(parts=st.lists(st.tuples(regions, ints, longs, seconds), min_size=1, max_size=25))
def test_row_keys_equal_a_plain_md5(spark, parts):
    df = spark.createDataFrame(parts, "region string, itemid int, shopid long, s long")
    df = df.withColumn("ts", F.timestamp_seconds("s"))
    got = df.select(row_key(F.col("region"), F.col("itemid"), F.col("shopid"), F.col("ts")).alias("k"),
                    delimited_row_key(F.col("region"), F.col("itemid"), F.col("shopid"), F.col("ts")).alias("d"),
                    "region", "itemid", "shopid", "s").collect()
    for r in got:
        parts_ = [r["region"], r["itemid"], r["shopid"], r["s"]]
        if any(p is None for p in parts_):
            assert r["k"] is None and r["d"] is None
            continue
        assert r["k"] == _md5_key("".join(str(p) for p in parts_))
        assert r["d"] == _md5_key("|".join(str(p) for p in parts_))


# Token values of every JSON type, including ones each field must reject.
_TOKENS = st.one_of(
    st.none(), st.booleans(), st.integers(-2**70, 2**70),
    st.floats(allow_nan=False, allow_infinity=False, width=64),
    st.sampled_from(["SG", "x12", "12.5", "", "1714990800", "2024-05-06T10:11:12Z",
                     "2024-05-06T10:11:12.5+02:00", "2024-05-06 10:11:12", "ＴＷ"]),
    st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.sampled_from(["a"]), st.integers(0, 3), max_size=1),
)
_FIELDS = ["itemid", "count", "timestamp", "price", "orderid", "shopid", "region"]


@SETTINGS
@given(objs=st.lists(st.dictionaries(st.sampled_from(_FIELDS + ["note", "ItemId"]), _TOKENS, max_size=8),
                     min_size=1, max_size=30))
def test_decoding_agrees_with_the_independent_statement(spark, objs):
    import duckdb
    import json

    import pyarrow as pa

    from ordertally.plans.decode_sql import json_order_decode_sql
    # A region sent as a float is printed differently by the two engines; the
    # decoding rules only say a number becomes "its text".
    objs = [o for o in objs if not isinstance(o.get("region"), float)]
    texts = [json.dumps(o) for o in objs]
    if not texts:
        return
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r[0]: tuple(r) for r in decode_orders(df, "t", ["i"]).select(
        "i", "itemid", "count", F.unix_micros("timestamp"), F.col("price").cast("string"),
        "orderid", "shopid", "region", "malformed").collect()}
    con = duckdb.connect()
    con.register("src", pa.table({"i": list(range(len(texts))), "t": texts}))
    sql = json_order_decode_sql("SELECT i, t FROM src", ["i"])
    want = {r[0]: tuple(r) for r in con.sql(
        f'SELECT i, itemid, "count", epoch_us("timestamp"), CAST(price AS VARCHAR), orderid, shopid, '
        f'region, malformed FROM ({sql})').fetchall()}
    for i, text in enumerate(texts):
        assert got[i] == want[i], text
