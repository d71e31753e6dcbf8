"""The item catalogue, attached to orders.

The catalogue is the list of items on sale - bounded by the assortment,
not by order volume - so it is broadcast to the order scan when its row
count is within ``max_broadcast_rows``; beyond that the join falls back to
a shuffle join (where adaptive execution splits a hot item's partition).
The row count of a Parquet table comes from file footers, not a data scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def catalogue_side(catalogue: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The catalogue as a join side: broadcast only when its size is checked small."""
    side = catalogue.select(F.col("itemid").alias("_cat_itemid"),
                            F.col("price").alias("catalogue_price"),
                            F.col("shopid").alias("catalogue_shopid"))
    if catalogue.count() <= max_broadcast_rows:
        return F.broadcast(side)
    return side


def attach_catalogue(orders: DataFrame, catalogue: DataFrame,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``catalogue_price`` and ``catalogue_shopid`` by item (left join).

    Works on a batch or a streaming ``orders`` (stream-static join).  Both
    are NULL when the item is NULL or not listed.
    """
    side = catalogue_side(catalogue, max_broadcast_rows)
    joined = orders.join(side, orders["itemid"].cast("bigint") == side["_cat_itemid"], "left")
    return joined.drop("_cat_itemid")


def unlisted_orders(orders: DataFrame, catalogue: DataFrame,
                    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Orders whose (non-NULL) item has no catalogue row (anti join)."""
    side = catalogue_side(catalogue, max_broadcast_rows)
    keyed = orders.where(F.col("itemid").isNotNull())
    return keyed.join(side, keyed["itemid"].cast("bigint") == side["_cat_itemid"], "left_anti")
