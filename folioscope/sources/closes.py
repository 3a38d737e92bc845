"""The stored price history, completed each evening from the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.functions.exprs import utc_date
from folioscope.plans.storage import BatchLog

HISTORY, FEED = "history", "feed"


def feed_closes(ticks: DataFrame) -> DataFrame:
    """The last usable quote of each symbol and weekday, by event time in UTC."""
    last = F.max_by("price", F.struct("ts", "tick_id"))
    return (
        ticks.filter("price > 0")
        .withColumn("price_date", utc_date("ts"))
        .filter(F.weekday("price_date") < 5)
        .groupBy("symbol", "price_date")
        .agg(last.alias("close"))
    )


class PriceHistory:
    """Daily closes under ``path``: symbol, price_date, close, source.

    Only closes above 0 are kept. Every write adds a folder beside the earlier ones, and readers see it once it
    is complete. So a run that stops at any moment leaves the history as it was, and a repeated one adds nothing.
    """

    COLUMNS = ("symbol", "price_date", "close", "source")

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path, fold=lambda rows: rows, compact_every=100)

    def read(self) -> DataFrame:
        return self._log.read().select(*self.COLUMNS)

    def load(self, prices: DataFrame) -> None:
        """Begin the history anew with the usable closes of ``prices(symbol, price_date, close)``."""
        usable = prices.filter("close > 0").select("symbol", "price_date", "close").distinct()
        self._log.replace(usable.withColumn("source", F.lit(HISTORY)), self._log.next_batch())

    def update(self, ticks: DataFrame) -> None:
        """Fill days without a usable close from ``ticks``; stored closes stay.

        Writes only the closes it adds, and looks only at stored ones from the feed's first day on.
        """
        quoted = feed_closes(ticks)
        first = quoted.agg(F.min("price_date")).first()[0]
        if first is None:
            return
        keys = ["symbol", "price_date"]
        stored = self.read().filter(F.col("price_date") >= first).select(*keys)
        new = quoted.join(stored, keys, "left_anti").select(*keys, "close", F.lit(FEED).alias("source"))
        self._log.write(new, self._log.next_batch())
