"""Minute totals for tables that only grow: first totals when a minute closes, then corrections.

A minute closes when the watermark passes its end. Its totals are written once, and its
state is dropped. Minutes that open and close within one micro-batch never become state. Orders that come later are written as totals of their own, marked as
corrections, so that no order is lost and readers add up what they find.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ordertally.functions.keys import row_key
from ordertally.streaming.job import set_ahead_aside, timed_order_stream

MINUTE_MS = 60_000
# Sums of a group in a minute. Values and their numbers tell "nothing" from zero.
SUMS = ["orders", "cents", "priced", "items", "counted", "numbered"]
KEYS = ["minute", "product"]
OPEN = f"minute long, product string, {', '.join(f'{name} long' for name in SUMS)}"
PRODUCT = "region string, shopid long, itemid int"


class ClosingMinutes(StatefulProcessor):
    """Sums of the minutes that are still open, and a timer for the one that closes next."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getListState("open", OPEN)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(rows))
        late = new["minute"] + MINUTE_MS <= timerValues.getCurrentWatermarkInMs()
        if late.any():
            yield self._summed(new[late]).assign(is_correction=True)
        if not late.all():
            sums = self._summed(pd.concat([self._kept(), new.loc[~late, [*KEYS, *SUMS]]]))
            # The next watermark is at least this high, so later orders will be corrections.
            closed = sums["minute"] + MINUTE_MS <= new["watermark"].max()
            self._keep(sums[~closed])
            yield sums[closed].assign(is_correction=False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        kept = self._kept()
        closed = kept["minute"] + MINUTE_MS <= timerValues.getCurrentWatermarkInMs()
        self._keep(kept[~closed])
        yield kept[closed].assign(is_correction=False)

    @staticmethod
    def _summed(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.groupby(KEYS, as_index=False)[SUMS].sum()

    def _kept(self) -> pd.DataFrame:
        return pd.DataFrame(list(self.open.get()), columns=[*KEYS, *SUMS]).astype({c: "int64" for c in ["minute", *SUMS]})

    def _keep(self, rows: pd.DataFrame) -> None:
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if rows.empty:
            self.open.clear()
        else:
            self.open.put([tuple(row) for row in rows.astype(object).values.tolist()])
            self.handle.registerTimer(int(rows["minute"].min()) + MINUTE_MS)

    def close(self) -> None:
        pass


def minute_totals_and_corrections(messages: DataFrame, delay: str = "2 minutes", max_ahead: str = "1 hour",
                                  dedupe: bool = True, groups: int = 1024) -> DataFrame:
    """Rows to append to a table of minute totals: see :func:`corrected_minute_totals`.

    Orders stamped more than ``max_ahead`` after their arrival are set aside and counted,
    as they would close minutes too early. The open minutes are kept in ``groups`` state
    entries, several for each state partition; their number is fixed by the checkpoint.
    """
    orders = set_ahead_aside(timed_order_stream(messages, dedupe=dedupe), max_ahead).withWatermark("timestamp", delay)
    # The minute goes on as a number, which carries no watermark: late orders are kept.
    product = F.to_json(F.struct("region", "shopid", "itemid"))
    known = lambda name: F.col(name).isNotNull().cast("long")
    sums = [F.lit(1).cast("long"), F.coalesce((F.col("price") * 100).cast("long"), F.lit(0)), known("price"),
            F.coalesce(F.col("count").cast("long"), F.lit(0)), known("count"), known("orderid")]
    rows = orders.select(F.pmod(F.xxhash64(product), F.lit(groups)).alias("group"),
                         (F.floor(F.unix_millis("timestamp") / MINUTE_MS) * MINUTE_MS).alias("minute"),
                         F.unix_millis(F.col("timestamp") - F.expr(f"INTERVAL {delay}")).alias("watermark"),
                         product.alias("product"), *[c.alias(name) for c, name in zip(sums, SUMS)])
    return rows.groupBy("group").transformWithStateInPandas(
        ClosingMinutes(), f"{OPEN}, is_correction boolean", "Append", "EventTime")


def corrected_minute_totals(written: DataFrame) -> DataFrame:
    """Totals of closed minutes: first totals and corrections added up.

    ``corrections`` counts the orders that came after their minute had closed.
    """
    added = written.groupBy(*KEYS).agg(
        *[F.sum(name).alias(name) for name in SUMS],
        F.coalesce(F.sum(F.when(F.col("is_correction"), F.col("orders"))), F.lit(0)).alias("corrections"))
    of = added.withColumn("product", F.from_json("product", PRODUCT)).select(
        "product.*", F.timestamp_millis("minute").alias("timestamp"), *SUMS, "corrections")
    return of.select(
        "region", "shopid", "itemid", "timestamp",
        F.when(F.col("priced") > 0, (F.col("cents").cast("decimal(38,2)") / 100).cast("double")).alias("total_expenditure"),
        F.when(F.col("counted") > 0, F.col("items")).alias("total_items_sold"), F.col("numbered").alias("total_orders"),
        row_key(F.col("region"), F.col("itemid"), F.col("shopid"), F.col("timestamp")).alias("rowkey"), "corrections")
