"""Alerts when a holding has fallen far below its highest price since it was bought."""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioscope.functions.exprs import utc_date
from folioscope.operators.common import QUOTE_TABLE_ROWS, bounded_broadcast
from folioscope.plans.storage import BatchLog, fold_latest, write_once
from folioscope.streaming.live import COMPACT_EVERY
from folioscope.streaming.ticks import TickIngest, usable_price

FALL_PCT = 10.0
FEED_START = dt.date(2025, 6, 23)
# Prices this close to the limit, relative to it, count as having reached it.
TOLERANCE = 1e-9

_HOUR = ["symbol", "hour"]
_WATCH = ["symbol", "since", "first_high"]
_SPANS = {"day": 86_400, "hour": 3_600, "minute": 60, "second": 1}


def span_start(span: str, ts: str = "ts"):
    """Start of the UTC day, hour, minute or second that holds the time."""
    seconds = _SPANS[span]
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / seconds) * seconds)


def falls(ticks: DataFrame, keys: list[str], pct: float = FALL_PCT, first_high=0.0) -> DataFrame:
    """Add each tick's ``high`` so far and whether it is the first ``fall`` by ``pct`` below that high.

    The high starts at ``first_high`` and only rises. So a low tick is the first below its high if all low ticks before it
    had a lower one, and one sort by time serves both steps.
    """
    in_time = Window.partitionBy(*keys).orderBy("ts", "tick_id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    low = F.col("price") <= F.col("high") * ((100 - pct) / 100 * (1 + TOLERANCE))
    start = F.lit(first_high) if isinstance(first_high, float) else first_high
    return (
        ticks.withColumn("high", F.greatest(F.max("price").over(so_far), start))
        .withColumn("fallen_from", F.when(low, F.col("high")))
        .withColumn("last_fallen_from", F.max("fallen_from").over(before))
        .withColumn("fall", F.coalesce(F.col("fallen_from") > F.coalesce("last_fallen_from", F.lit(0.0)), F.lit(False)))
        .drop("fallen_from", "last_fallen_from")
    )


def turning_points(ticks: DataFrame, keys: list[str], pct: float = FALL_PCT) -> DataFrame:
    """The ticks of each key that can matter for any high reached before them.

    These are new highs, new lows, and the first fall below each new high. Whatever the high was before, the
    first tick to rise above it is a new high, and the first one far enough below it is a new low.
    So the few ticks kept give the same alerts as all of them.
    """
    before = Window.partitionBy(*keys).orderBy("ts", "tick_id").rowsBetween(Window.unboundedPreceding, -1)
    highest, lowest = F.max("price").over(before), F.min("price").over(before)
    record = highest.isNull() | (F.col("price") > highest) | (F.col("price") < lowest)
    return falls(ticks.withColumn("record", record), keys, pct).filter("record or fall").drop("record", "high", "fall")


def watched_positions(positions: DataFrame, prices: DataFrame, feed_start: dt.date = FEED_START) -> DataFrame:
    """Positions with the time from which ticks count for them, and the highest close before the feed.

    ``positions`` are ``portfolio_id, ticker, opened``. Closes count from the day of ``opened``; without any,
    ``first_high`` is 0. Positions in one security opened before the feed mostly share both values, and so their alerts.
    """
    feed = F.lit(dt.datetime.combine(feed_start, dt.time(), dt.timezone.utc))
    held = positions.select("portfolio_id", F.col("ticker").alias("symbol"), "opened", utc_date("opened").alias("day"))
    closes = prices.filter((F.col("close") > 0) & (F.col("price_date") < F.lit(feed_start)))
    # Closes and opening days meet in one pass per symbol from the last day back, one row a day.
    days = (
        closes.select("symbol", F.col("price_date").alias("day"), "close")
        .unionByName(held.select("symbol", "day", F.lit(None).cast("double").alias("close")))
        .groupBy("symbol", "day").agg(F.max("close").alias("close"))
    )
    from_day_on = Window.partitionBy("symbol").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    highs = days.select("symbol", "day", F.coalesce(F.max("close").over(from_day_on), F.lit(0.0)).alias("first_high"))
    return held.join(highs, ["symbol", "day"]).select("portfolio_id", "symbol", F.greatest("opened", feed).alias("since"), "first_high")


def began_within(watches: DataFrame, span: str) -> DataFrame:
    """The watches that began within a day, hour, minute or second and not at its start, with that start."""
    return watches.withColumn(span, span_start(span, "since")).filter(F.col(span) < F.col("since"))


def in_first(ticks: DataFrame, watches: DataFrame, span: str) -> DataFrame:
    """The ticks of those spans within which watches on their symbol began."""
    spans = began_within(watches, span).select("symbol", span).distinct()
    return ticks.withColumn(span, span_start(span)).join(bounded_broadcast(spans, QUOTE_TABLE_ROWS), ["symbol", span], "left_semi")


def ticks_since(watches: DataFrame, hours: DataFrame, ticks: DataFrame, pct: float = FALL_PCT) -> DataFrame:
    """For each watch, the ticks from ``since`` on that can matter to it.

    ``hours`` are the turning points of all hours, ``ticks`` all ticks of first hours, both with their ``hour``. A watch takes
    the turning points of each whole day since it began, of the whole hours left of its first day, of the whole minutes left of its
    first hour and of the whole seconds left of its first minute, then the ticks left of its first second.
    So it takes few rows, however many ticks its first hour has.
    """
    hours = hours.withColumn("day", span_start("day"))
    minutes = turning_points(ticks.withColumn("minute", span_start("minute")), ["symbol", "hour", "minute"], pct)
    seconds = turning_points(in_first(ticks, watches, "minute").withColumn("second", span_start("second")), ["symbol", "minute", "second"], pct)
    steps = [
        turning_points(hours, ["symbol", "day"], pct).join(watches, "symbol").filter("day >= since"),
        hours.join(began_within(watches, "day"), ["symbol", "day"]).filter("hour >= since"),
        minutes.join(began_within(watches, "hour"), ["symbol", "hour"]).filter("minute >= since"),
        seconds.join(began_within(watches, "minute"), ["symbol", "minute"]).filter("second >= since"),
        in_first(ticks, watches, "second").join(began_within(watches, "second"), ["symbol", "second"]).filter("ts >= since"),
    ]
    return reduce(DataFrame.union, [step.select(*_WATCH, "ts", "tick_id", "price") for step in steps])


class TrailingStops:
    """Keeps the alerts of a tick stream under ``root``.

    Each batch lands its ticks, which drops copies, makes the turning points of the hours anew that it touches,
    and from them the alerts of the securities in the batch. Late ticks so correct earlier alerts, and a
    batch that is repeated after a stop changes nothing. Of earlier hours only turning points are read, and all ticks
    only of hours in which positions were opened.

    Alerts are kept once for all positions that share them. The positions are those given at the first start.
    """

    def __init__(
        self, spark: SparkSession, root: str, positions: DataFrame, prices: DataFrame,
        pct: float = FALL_PCT, feed_start: dt.date = FEED_START, compact_every: int = COMPACT_EVERY,
    ):
        self.pct = pct
        self.ticks = TickIngest(spark, os.path.join(root, "ticks"), os.path.join(root, "quarantine"))
        self.points = BatchLog(spark, os.path.join(root, "points"), lambda log: fold_latest(log, _HOUR, ["points"]), compact_every)
        self.alerts = BatchLog(spark, os.path.join(root, "alerts"), lambda log: fold_latest(log, _WATCH, ["alerts"]), compact_every)
        self.positions = write_once(watched_positions(positions, prices, feed_start), os.path.join(root, "positions"))
        self.watches = write_once(self.positions.select(*_WATCH).distinct(), os.path.join(root, "watches"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.ticks.process_batch(batch, batch_id)
        hours = batch.filter(usable_price()).select("symbol", span_start("hour").alias("hour"), utc_date("ts").alias("day")).distinct().persist()
        try:
            days = [r.day for r in hours.select("day").distinct().collect()]
            landed = self.ticks.read().select("symbol", "ts", "tick_id", "price", "trade_date", span_start("hour").alias("hour"))
            touched = landed.filter(F.col("trade_date").isin(days)).join(hours, _HOUR, "left_semi").drop("trade_date")
            points = turning_points(touched, _HOUR, self.pct).groupBy(*_HOUR).agg(F.collect_list(F.struct("ts", "tick_id", "price")).alias("points"))
            self.points.write(points, batch_id)
            self._write_alerts(landed, hours.select("symbol").distinct(), batch_id)
        finally:
            hours.unpersist()

    def _write_alerts(self, landed: DataFrame, symbols: DataFrame, batch_id: int) -> None:
        """The alerts of all watches on the symbols, as an array each."""
        watches = bounded_broadcast(self.watches.join(symbols, "symbol", "left_semi"), QUOTE_TABLE_ROWS)
        hours = self.points.latest(_HOUR, ["points"]).select("symbol", "hour", F.inline("points"))
        first_hours = in_first(landed, watches, "hour").select(*_HOUR, "ts", "tick_id", "price").persist()
        try:
            # Falls are few. The first tick of each watch stays too, so that one without alerts is written as well.
            first = F.row_number().over(Window.partitionBy(*_WATCH).orderBy("ts", "tick_id")) == 1
            found = falls(ticks_since(watches, hours, first_hours, self.pct), _WATCH, self.pct, F.col("first_high"))
            found = found.withColumn("first", first).filter("fall or first")
            alert = F.when(F.col("fall"), F.struct("tick_id", "ts", "price", "high"))
            self.alerts.write(found.groupBy(*_WATCH).agg(F.collect_list(alert).alias("alerts")), batch_id)
        finally:
            first_hours.unpersist()

    def run(self, ticks: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the stream; with ``available_now`` it drains and stops."""
        writer = ticks.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self) -> DataFrame | None:
        """The alerts as they are now: ``portfolio_id, ticker, tick_id, ts, price, high``."""
        alerts = self.alerts.latest(_WATCH, ["alerts"])
        if alerts is None:
            return None
        raised = bounded_broadcast(alerts.filter(F.size("alerts") > 0), QUOTE_TABLE_ROWS)
        return self.positions.join(raised, _WATCH).select("portfolio_id", F.col("symbol").alias("ticker"), F.inline("alerts"))
