"""Alerts for markets that stop sending orders, raised while the silence lasts.

A market is silent from a message on that no other follows for more than ``limit``. The
newest message of the topic, of any market or none, tells the time. So the alert comes
from a timer, without a further order; the order that ends the silence completes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ordertally.functions.regions import market_code
from ordertally.sources.messages import decoded_messages

ALERT = "market string, silent_from long, silent_until long"


class Silence(StatefulProcessor):
    """The last message of a market, and a timer that runs out when it is silent too long."""

    def __init__(self, limit: int) -> None:
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "appended long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        times = pd.concat([*[frame[end] for frame in rows for end in ("first", "last")]]).sort_values()
        if self.last.exists():
            last = self.last.get()[0]
            times = pd.concat([pd.Series([last]), times[times > last]])
        before = times.shift(fill_value=times.iloc[0])
        silent = times - before > self.limit
        self.last.update((int(times.iloc[-1]),))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.handle.registerTimer(int(times.iloc[-1]) + self.limit + 1)
        yield pd.DataFrame({"market": key[0], "silent_from": before[silent], "silent_until": times[silent]})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"market": [key[0]], "silent_from": [self.last.get()[0]],
                            "silent_until": pd.Series([None], dtype="Int64")})

    def close(self) -> None:
        pass


def ends_of_periods(limit: int):
    """For each batch of rows, the first and last message of a market in each half of ``limit``.

    They are all that matters: messages between them are less than the limit apart.
    """
    def shorten(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            period = (frame["appended"] // (limit // 2)).rename("period")
            ends = frame.groupby(["market", period])["appended"].agg(["min", "max"]).reset_index("market")
            yield ends.set_axis(["market", "first", "last"], axis=1)
    return shorten


def silence_alerts(messages: DataFrame, limit_minutes: int = 30, disorder: str = "0 seconds") -> DataFrame:
    """``market, silent_from, silent_until`` for each silence in a stream of messages.

    A silence that lasts has a NULL ``silent_until`` and comes again, complete, when it
    ends; the last row for a market and ``silent_from`` is valid. Messages without a
    market only tell the time. Where partitions are not read in step, ``disorder`` holds
    alerts back for so long.
    """
    limit = limit_minutes * 60_000
    sent = decoded_messages(messages.withWatermark("timestamp", disorder), distinct=False).select(
        market_code(F.col("region")).alias("market"), F.unix_millis("append_time").alias("appended"))
    ends = sent.mapInPandas(ends_of_periods(limit), "market string, first long, last long")
    alerts = ends.groupBy("market").transformWithStateInPandas(Silence(limit), ALERT, "Update", "EventTime")
    return alerts.select("market", *[F.timestamp_millis(c).alias(c) for c in ("silent_from", "silent_until")])
