"""Exchange rates of held currencies, kept up to date from the live feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators import market
from folioscope.plans.storage import BatchLog, fold_latest, write_and_read
from folioscope.policy import DEFAULT_POLICY, Policy
from folioscope.streaming.live import COMPACT_EVERY


class LiveRates:
    """The rate of each currency among ``lots``, its source and the quote's event time.

    A handler of :class:`folioscope.streaming.live.LiveQuotes`. All currencies start from
    the fallback table; a micro-batch rewrites those whose pair it quotes.
    """

    COLUMNS = ["rate", "rate_source", "ts"]

    def __init__(
        self, spark: SparkSession, root: str, lots: DataFrame, fx_fallback: DataFrame, policy: Policy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.policy = policy
        self.currencies = write_and_read(market.lot_currencies(lots, policy.base_currency), os.path.join(root, "currencies"))
        self.fallback = fx_fallback
        self.log = BatchLog(
            spark,
            os.path.join(root, "rates"),
            fold=lambda log: fold_latest(log, ["currency"], self.COLUMNS),
            compact_every=COMPACT_EVERY,
        )

    def _write(self, currencies: DataFrame, current: DataFrame, batch_id: int) -> None:
        base = self.policy.base_currency
        rates = market.attach_fx(currencies, "currency", market.pair_quotes(current, base), self.fallback, self.policy)
        times = current.select(F.col("symbol").alias("pair"), "ts")
        rows = rates.join(times, market.fx_symbol("currency", base) == F.col("pair"), "left").select(
            "currency", "rate", "rate_source", F.when(F.col("rate_source") == "market", F.col("ts")).alias("ts")
        )
        self.log.write(rows, batch_id)

    def initialize(self) -> None:
        """Rates of all currencies before any live quote (batch -1)."""
        if not self.log.has_batch(-1):
            self._write(self.currencies, self.spark.createDataFrame([], "symbol string, price double, ts timestamp"), -1)

    def on_batch(self, changed: DataFrame, current: DataFrame, batch_id: int) -> None:
        pair = market.fx_symbol("currency", self.policy.base_currency)
        touched = self.currencies.join(changed.withColumnRenamed("symbol", "pair"), pair == F.col("pair"), "left_semi")
        self._write(touched, current, batch_id)

    def read(self) -> DataFrame:
        return self.log.latest(["currency"], self.COLUMNS).drop("batch_id")
