"""The keyed serving store: narrow form, upserts, shards and lookups.

The store holds one row per ``rowkey``; a write replaces the whole row
(last write wins).  On distributed storage an upsert is expressed as a new
snapshot: the stored rows whose keys are not written, and the written rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertally.functions.keys import epoch_seconds, row_key
from ordertally.functions.store_form import fits_int, round_half_away, to_store_form
from ordertally.schema import STORE_COLUMNS

SHARDS = 16


def totals_to_store_rows(totals: DataFrame, utime: Column | None = None) -> DataFrame:
    """Turn totals into store rows (narrow form), with ``utime`` the write time.

    Uses ``exact_expenditure`` (the DECIMAL sum) for rounding when present.
    Rows whose shop or event time does not fit the store's INT columns cannot be
    stored; callers set them aside first with :func:`storable`.
    """
    expenditure = (F.col("exact_expenditure") if "exact_expenditure" in totals.columns
                   else F.col("total_expenditure"))
    return totals.select(
        "rowkey",
        *to_store_form(F.col("region"), F.col("shopid"), F.col("itemid"), F.col("timestamp"),
                       expenditure, F.col("total_items_sold"), F.col("total_orders"),
                       F.col("min_processing_time"), F.col("max_processing_time")),
        (utime if utime is not None else F.current_timestamp()).alias("utime"),
    )


def storable(totals: DataFrame) -> Column:
    """True for totals the store can hold: a key, and shop and event second within INT."""
    secs = epoch_seconds(F.col("timestamp"))
    return (F.col("rowkey").isNotNull()
            & secs.isNotNull() & fits_int(secs) & fits_int(F.col("shopid")))


def upsert_snapshot(store: DataFrame, written: DataFrame, key: str = "rowkey") -> DataFrame:
    """The store after writing ``written`` (one row per key) over ``store``.

    Stored rows whose key is not written stay as they are, also those without a
    key.  When few keys are written Spark sends them to the store's scan, and the
    store is not shuffled.
    """
    kept = store.join(written.select(key), key, "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(written.select(*STORE_COLUMNS))


def shard_of(rowkey: Column, shards: int = SHARDS) -> Column:
    """Shard of a key: a function of the key alone, the same on every run.

    MD5 keys are uniform, so their last hexadecimal digit spreads rows
    evenly over 16 shards; other keys fall back to a 64-bit hash.
    """
    last_hex = F.conv(F.substring(rowkey, -1, 1), 16, 10).cast("int")
    hashed = F.pmod(F.xxhash64(rowkey), F.lit(shards)).cast("int")
    if shards == 16:
        return F.when(rowkey.rlike("[0-9a-f]$"), last_hex).otherwise(hashed).cast("int")
    return hashed


def recomputed_rowkey(store: DataFrame) -> Column:
    """Key recomputed from the stored columns (time already epoch seconds)."""
    text = F.concat(F.col("region"), F.col("itemid").cast("string"),
                    F.col("shopid").cast("string"), F.col("timestamp").cast("string"))
    return F.regexp_replace(F.md5(text.cast("binary")), "^0+(?=.)", "")


def lookup(store: DataFrame, *predicates: Column) -> DataFrame:
    """Serving read: rows matching all predicates (pushed down to the scan)."""
    out = store
    for p in predicates:
        out = out.where(p)
    return out


__all__ = [
    "totals_to_store_rows", "storable", "upsert_snapshot", "shard_of", "recomputed_rowkey",
    "lookup", "row_key", "round_half_away", "SHARDS",
]
