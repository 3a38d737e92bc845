"""Five-minute price bars from the live feed, corrected when quotes arrive late."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.exprs import utc_date
from folioscope.plans.storage import BatchLog, fold_latest
from folioscope.streaming.live import COMPACT_EVERY
from folioscope.streaming.ticks import TickIngest

MINUTES = 5
KEYS = ["symbol", "bar_start"]
COLUMNS = ["open", "high", "low", "close", "ticks"]


def bar_start(ts: str = "ts"):
    """Start of the bar that holds the time: a full five minutes in UTC."""
    seconds = 60 * MINUTES
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / (seconds * 1_000_000)) * seconds)


def price_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low and close of every symbol and bar, from distinct usable ticks."""
    order = F.struct("ts", "tick_id")
    return ticks.groupBy("symbol", bar_start().alias("bar_start")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count("*").alias("ticks"),
    )


class TickBars:
    """Keeps the bars of a tick stream under ``root``.

    Each batch lands its ticks, which drops copies however late they come, and then makes the bars anew
    that it touches, from all ticks landed for them. So a late tick corrects its bar, and a
    batch that is repeated after a stop changes nothing. Only the days in the batch are read.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY):
        self.ticks = TickIngest(spark, os.path.join(root, "ticks"), os.path.join(root, "quarantine"))
        self.log = BatchLog(spark, os.path.join(root, "bars"), fold=lambda log: fold_latest(log, KEYS, COLUMNS), compact_every=compact_every)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.ticks.process_batch(batch, batch_id, bar_start().alias("bar_start"))
        try:
            days = [r.day for r in touched.select(utc_date("bar_start").alias("day")).distinct().collect()]
            landed = self.ticks.read().filter(F.col("trade_date").isin(days)).withColumn("bar_start", bar_start())
            self.log.write(price_bars(landed.join(touched, KEYS, "left_semi")), batch_id)
        finally:
            touched.unpersist()

    def run(self, ticks: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the stream; with ``available_now`` it drains and stops."""
        writer = ticks.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self) -> DataFrame | None:
        """The bars as they are now: ``symbol, bar_start, open, high, low, close, ticks``."""
        bars = self.log.latest(KEYS, COLUMNS)
        return None if bars is None else bars.drop("batch_id")
