"""Deterministic row keys of totals.

A total is keyed by the MD5 of ``region || itemid || shopid || epoch seconds``
(item before shop, no separator), written as lower-case hexadecimal with its
leading zeros removed - the form existing serving tables already hold, so
about one key in sixteen is shorter than 32 characters.  The key is NULL when
any part is NULL.  All of it is one built-in expression: no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of a timestamp, fraction dropped."""
    return F.unix_seconds(ts)


def key_text(region: Column, itemid: Column, shopid: Column, ts: Column,
             separator: str = "") -> Column:
    """The text that is hashed: parts as decimals, NULL if any part is NULL."""
    parts = [region, itemid.cast("string"), shopid.cast("string"),
             epoch_seconds(ts).cast("string")]
    if separator:
        joined = []
        for i, part in enumerate(parts):
            if i:
                joined.append(F.lit(separator))
            joined.append(part)
        parts = joined
    # concat (unlike concat_ws) is NULL as soon as one part is NULL.
    return F.concat(*parts)


def key_digest(text: Column) -> Column:
    """MD5 of the UTF-8 text as lower-case hex without leading zeros."""
    return F.regexp_replace(F.md5(text.cast("binary")), "^0+(?=.)", "")


def row_key(region: Column, itemid: Column, shopid: Column, ts: Column) -> Column:
    """The serving store's primary key of a total."""
    return key_digest(key_text(region, itemid, shopid, ts))


def delimited_row_key(region: Column, itemid: Column, shopid: Column, ts: Column,
                      separator: str = "|") -> Column:
    """Unambiguous key for ids of varying width: the parts are separated."""
    return key_digest(key_text(region, itemid, shopid, ts, separator))
