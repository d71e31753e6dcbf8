"""Running totals of orders per region, shop, item and time bucket.

``order_totals`` is the flagship aggregate: one row per distinct
``(region, shopid, itemid, timestamp)`` - NULL is a group value and region
text is compared exactly - with

* ``total_expenditure``: the exact sum of the unit prices as sent, **not**
  weighted by quantity, as DOUBLE (summed as DECIMAL so the result does not
  depend on row order or batching);
* ``total_items_sold``: the sum of quantities;
* ``total_orders``: the number of non-NULL order ids, repeats included;
* ``min_processing_time`` / ``max_processing_time``: the earliest and latest
  run time of a (micro-)batch that touched the group;
* ``rowkey``: the deterministic MD5 key of the group.

The same function builds a batch plan or a streaming plan (update mode, no
watermark: every late order corrects its group).  Spark plans it as a
partial aggregate before the shuffle and a final one after it, so a hot
group is combined on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions.decode import decode_orders
from ordertally.functions.keys import delimited_row_key, row_key
from ordertally.schema import TOTALS_COLUMNS

SECOND = "second"
MINUTE = "minute"


def stamp_processing_time(orders: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``processing_time``: the run time of the batch (one value per micro-batch)."""
    return orders.withColumn("processing_time", clock if clock is not None else F.current_timestamp())


def drop_untimed(orders: DataFrame) -> DataFrame:
    """Orders without an event time cannot be placed in a bucket."""
    return orders.where(F.col("timestamp").isNotNull())


def _bucket(grain: str, window_length: str = "1 minute") -> tuple[Column, bool]:
    if grain == SECOND:
        return F.col("timestamp"), False
    if grain == MINUTE:
        return F.window("timestamp", window_length).alias("window"), True
    raise ValueError(f"unknown grain {grain!r}")


def order_sums(times: str | None = None) -> list[Column]:
    """The three totals of a group, with each order counted ``times`` times."""
    price, count, orders = F.col("price"), F.col("count"), F.count("orderid")
    if times:
        price, count = (price * F.col(times)).cast("decimal(22,2)"), count * F.col(times)
        orders = F.coalesce(F.sum(F.when(F.col("orderid").isNotNull(), F.col(times))), F.lit(0))
    return [F.sum(price).alias("exact_expenditure"), F.sum(count).alias("total_items_sold"),
            orders.alias("total_orders")]


def order_totals(orders: DataFrame, grain: str = SECOND, clock: Column | None = None,
                 key: str = "plain", keep_exact: bool = False,
                 window_length: str = "1 minute", times: str | None = None) -> DataFrame:
    """Totals per region, shop, item and event second (or minute start).

    ``orders`` holds decoded orders (``region, shopid, itemid, timestamp,
    price, count, orderid``).  ``key`` is ``"plain"`` (the store's key) or
    ``"delimited"`` (parts joined by ``|``).  With ``keep_exact`` the exact
    DECIMAL sum of prices is kept as ``exact_expenditure`` for the store's
    rounding.  ``times`` names a column that tells how often each order counts,
    negative to take it back.
    """
    timed = stamp_processing_time(drop_untimed(orders), clock)
    bucket, windowed = _bucket(grain, window_length)
    grouped = timed.groupBy("region", "shopid", "itemid", bucket).agg(
        *order_sums(times),
        F.min("processing_time").alias("min_processing_time"),
        F.max("processing_time").alias("max_processing_time"),
    )
    ts = F.col("window.start") if windowed else F.col("timestamp")
    keyer = delimited_row_key if key == "delimited" else row_key
    out = grouped.select(
        "region", "shopid", "itemid", ts.alias("timestamp"),
        F.col("exact_expenditure").cast("double").alias("total_expenditure"),
        "total_items_sold", "total_orders",
        "min_processing_time", "max_processing_time",
        keyer(F.col("region"), F.col("itemid"), F.col("shopid"), ts).alias("rowkey"),
        "exact_expenditure",
    )
    cols = TOTALS_COLUMNS + (["exact_expenditure"] if keep_exact else [])
    return out.select(*cols)


def weighted_revenue(orders: DataFrame, window_length: str = "1 minute") -> DataFrame:
    """Quantity-weighted revenue per region, shop, item and minute.

    ``revenue`` is the exact sum of ``price * count`` over orders where both
    are present (negative counts subtract), NULL when there is none;
    ``orders`` counts non-NULL order ids.
    """
    timed = drop_untimed(orders)
    grouped = timed.groupBy("region", "shopid", "itemid",
                            F.window("timestamp", window_length).alias("window")).agg(
        F.sum(F.col("price") * F.col("count")).alias("revenue"),
        F.count("orderid").alias("orders"),
    )
    return grouped.select(
        "region", "shopid", "itemid", F.col("window.start").alias("minute"),
        F.col("revenue").cast("double").alias("revenue"), "orders",
    )


ORDER_FIELDS_FOR_TOTALS = ["region", "shopid", "itemid", "timestamp", "price", "count", "orderid"]


def totals_of_distinct_texts(texts: DataFrame, grain: str = SECOND, keep_exact: bool = False,
                             deduplicate: bool = True) -> DataFrame:
    """Totals where identical order texts count once.

    ``texts`` holds ``_digest`` (a SHA-256 of the bytes that define
    identity) and ``_text`` (the JSON to decode).  De-duplication is on the
    digest, so the shuffle moves a 32-byte key and the decoded fields, never
    the payload; a digest collision between different orders is not a
    practical concern.  In batch, identical texts decode identically and a
    ``distinct()`` is a plain hash aggregate; on a stream the seen digests
    are kept in the state store, so a copy arriving in a later micro-batch
    is dropped too.
    """
    decoded = decode_orders(texts.select("_digest", "_text"), "_text", ["_digest"])
    timed = decoded.where(F.col("timestamp").isNotNull()).select("_digest", *ORDER_FIELDS_FOR_TOTALS)
    if not deduplicate:
        kept = timed
    else:
        kept = timed.dropDuplicates(["_digest"]) if timed.isStreaming else timed.distinct()
    return order_totals(kept, grain=grain, keep_exact=keep_exact)
