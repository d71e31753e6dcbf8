"""UTC times and time buckets that do not depend on the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; these
helpers work on epoch seconds instead, so an hour or a day is always the UTC
one whatever the caller's session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Largest whole number of seconds whose microseconds fit a 64-bit integer.
MAX_EPOCH_SECONDS = 9223372036854


def from_epoch_number(number: Column) -> Column:
    """The second that ``number`` stands for, in seconds or a smaller unit.

    From 10^11 on it is taken for milliseconds, from 10^14 on for microseconds and from
    10^17 on for nanoseconds. NULL if that is out of range.
    """
    seconds = number
    for digits, unit in ((11, 3), (14, 6), (17, 9)):
        seconds = F.when(number >= F.lit(10 ** digits), (number - F.pmod(number, F.lit(10 ** unit))) / F.lit(10 ** unit)).otherwise(seconds)
    return F.when(F.abs(seconds) <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds.try_cast("bigint")))


def _floor_seconds(ts: Column, step: int) -> Column:
    secs = F.unix_seconds(ts)
    return secs - F.pmod(secs, F.lit(step))


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return F.timestamp_seconds(_floor_seconds(ts, 60))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_seconds(_floor_seconds(ts, 3600))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date((_floor_seconds(ts, 86400) / F.lit(86400)).cast("int"))
