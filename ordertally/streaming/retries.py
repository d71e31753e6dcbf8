"""Totals of a message stream where a producer's quick retries count once.

A retry repeats a message byte for byte. It is a copy if it was appended at most
``window`` after the message before it, be that a copy too. The same bytes appended
later are an order of their own.

Values are remembered as digests with their append times, in one state per group of
digests: a micro-batch reads and writes each group once. The watermark on the append time
tells which messages can still come, so digests are forgotten ``window`` after it has
passed them, also in groups that receive nothing more. Those that a micro-batch's own
messages leave so far behind are never written to the state.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ordertally.functions.decode import decode_orders, message_text
from ordertally.operators.totals import SECOND, order_totals


def counted(times: list[int], window: int) -> int:
    """How many of the equal messages appended at ``times`` (in order) are no copies."""
    return sum(i == 0 or time - times[i - 1] > window for i, time in enumerate(times))


class RetryWindow(StatefulProcessor):
    """How often each message text of a micro-batch adds to the totals.

    A message that arrives behind later ones can turn one of those into a copy. Then its
    text is taken back once (``orders`` is -1).
    """

    def __init__(self, window: int) -> None:
        self.window = window

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.recent = handle.getValueState("recent", "appended map<string, array<bigint>>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        recent = self._remembered(timerValues)
        texts, before, watermark = {}, {}, 0
        for frame in rows:
            # The next watermark is at least this high.
            watermark = max(watermark, int(frame["watermark"].max()))
            for digest, text, appended in zip(frame["digest"], frame["text"], frame["appended"]):
                times = recent.setdefault(digest, [])
                if digest not in before:
                    texts[digest], before[digest] = text, counted(times, self.window)
                if times[(at := bisect_left(times, appended)):at + 1] != [appended]:
                    insort(times, appended)
        added = {digest: counted(recent[digest], self.window) - n for digest, n in before.items()}
        self._remember(self._within_reach(recent, watermark))
        yield pd.DataFrame([(texts[digest], n) for digest, n in added.items() if n], columns=["text", "orders"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._remember(self._remembered(timerValues))
        return iter(())

    def _remembered(self, timers) -> dict[str, list[int]]:
        if not self.recent.exists():
            return {}
        return self._within_reach(self.recent.get()[0], timers.getCurrentWatermarkInMs())

    def _within_reach(self, recent: dict[str, list[int]], watermark: int) -> dict[str, list[int]]:
        """Append times whose window has not passed for messages that can still come."""
        kept = {digest: [t for t in times if t >= watermark - self.window] for digest, times in recent.items()}
        return {digest: times for digest, times in kept.items() if times}

    def _remember(self, recent: dict[str, list[int]]) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if recent:
            self.recent.update((recent,))
            self.handle.registerTimer(max(times[-1] for times in recent.values()) + self.window + 1)
        else:
            self.recent.clear()

    def close(self) -> None:
        pass


def totals_with_retry_window(messages: DataFrame, window_seconds: int = 20, disorder: str = "1 minute",
                             grain: str = SECOND, digest_groups: int = 1024) -> DataFrame:
    """Running totals of a message stream in which quick retries count once.

    Messages may arrive up to ``disorder`` behind the newest one, as partitions are not
    read in step; values are remembered that much longer. No message is dropped for being
    late, and totals are never evicted. Digests are remembered in ``digest_groups`` state
    entries, several for each state partition; their number is fixed by the checkpoint.
    """
    digest = F.sha2("value", 256)
    # The time goes on as a number, which carries no watermark: late messages are kept.
    values = messages.where(F.col("value").isNotNull()).withWatermark("timestamp", disorder).select(
        F.pmod(F.xxhash64("value"), F.lit(digest_groups)).alias("digest_group"), digest.alias("digest"),
        message_text(F.col("value")).alias("text"), F.unix_millis("timestamp").alias("appended"),
        F.unix_millis(F.col("timestamp") - F.expr(f"INTERVAL {disorder}")).alias("watermark"))
    texts = values.groupBy("digest_group").transformWithStateInPandas(
        RetryWindow(window_seconds * 1000), "text string, orders long", "Append", "EventTime")
    return order_totals(decode_orders(texts, "text", ["orders"]), grain=grain, keep_exact=True, times="orders")
