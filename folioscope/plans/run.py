"""One analysis run: the input tables, the policy, and the shared chain.

``PortfolioRun`` wires the operators into the pipeline

    raw holdings -> current lots -> valued lots -> positions -> totals
                 -> weights -> orders

and exposes each stage as a lazily built DataFrame. A report that reads a stage
several times has it written to the run's folder and read back; nothing is
kept in memory, so the next run sees the tables as they are then. Market dimensions (quotes, FX pairs,
fallback rates, high-beta list, bucket targets) are size-checked and
broadcast, so lots are never shuffled by ticker or currency; aggregates
combine map-side before shuffling on their keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioscope.operators import market, positions as pos, rebalance as reb, valuation as val
from folioscope.operators.common import QUOTE_TABLE_ROWS, SMALL_TABLE_ROWS, bounded_broadcast
from folioscope.plans.storage import run_folder, write_and_read
from folioscope.policy import DEFAULT_POLICY, Policy
from folioscope.sources.holdings import ingest_holdings
from folioscope.sources.ledger import ingest_ledger
from folioscope.sources.tables import Tables


class PortfolioRun:
    """Lazily built stages of one run over the tables in ``tables_dir``.

    Pass ``tables`` to supply DataFrames directly (any subset of the table
    names); the others are read from ``tables_dir``. Stages named in ``stored``
    are written under the session's shared folder when first used.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str | None = None,
        policy: Policy = DEFAULT_POLICY,
        tables: dict[str, DataFrame] | None = None,
        stored: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.policy = policy
        self._given = dict(tables or {})
        self._tables = Tables(spark, tables_dir) if tables_dir else None
        self._stored = stored
        self._folder = run_folder(spark, "stages")
        self._orders: dict[str, DataFrame] = {}

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """``df``, or its copy in the run's folder if the stage is one of those to store."""
        return write_and_read(df, f"{self._folder}/{name}") if name in self._stored else df

    def table(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self._tables is None:
            raise ValueError(f"no table {name!r} given and no tables_dir")
        return getattr(self._tables, name)

    _STAGES = ("lots", "snapshots", "quotes", "positions", "totals")

    def use(self, **stages: DataFrame) -> "PortfolioRun":
        """Start later stages from stored tables, e.g. ``use(lots=spark.read...)``."""
        for name, df in stages.items():
            if name not in self._STAGES:
                raise ValueError(f"unknown stage {name!r}; expected one of {self._STAGES}")
            self.__dict__[name] = df
        return self

    # -- ingest -------------------------------------------------------------
    @cached_property
    def _holdings_ingest(self):
        return ingest_holdings(self.table("holdings"), self.policy)

    @cached_property
    def lots(self) -> DataFrame:
        """Typed current lots, one per kept line of each latest export."""
        return self._holdings_ingest[0]

    @property
    def holdings_quarantine(self) -> DataFrame:
        return self._holdings_ingest[1]

    @cached_property
    def _ledger_ingest(self):
        return ingest_ledger(self.table("ledger"))

    @cached_property
    def snapshots(self) -> DataFrame:
        return self._ledger_ingest[0]

    @property
    def ledger_quarantine(self) -> DataFrame:
        return self._ledger_ingest[1]

    # -- market -------------------------------------------------------------
    @cached_property
    def quotes(self) -> DataFrame:
        """Latest quote per symbol on the shared calendar (all symbols)."""
        return market.latest_quotes(self.table("prices"), self.policy)

    @cached_property
    def quotes_dim(self) -> DataFrame:
        """The quote table as a size-checked dimension."""
        return market.quotes_dimension(self.quotes)

    @cached_property
    def pairs(self) -> DataFrame:
        """Latest FX pair quotes, a subset of the checked quote dimension."""
        return market.pair_quotes(self.quotes_dim, self.policy.base_currency)

    @cached_property
    def fx_fallback(self) -> DataFrame:
        return bounded_broadcast(self.table("fx_fallback"), SMALL_TABLE_ROWS)

    @property
    def fx(self) -> DataFrame:
        """Rate per lot currency: (currency, rate, rate_source)."""
        return market.resolve_fx(self.lots, self.pairs, self.fx_fallback, self.policy)

    @cached_property
    def high_beta(self) -> DataFrame:
        return bounded_broadcast(self.table("high_beta").select("ticker"), SMALL_TABLE_ROWS)

    @cached_property
    def bucket_targets(self) -> DataFrame:
        return bounded_broadcast(self.table("bucket_targets"), SMALL_TABLE_ROWS)

    # -- valuation ----------------------------------------------------------
    @cached_property
    def valued_all(self) -> DataFrame:
        """Every current lot with price, rate and money (capital rows unpriced)."""
        return self._keep(
            "valued_all",
            val.value_all_lots(self.lots, self.quotes_dim, self.pairs, self.fx_fallback, self.policy),
        )

    @property
    def valued_lots(self) -> DataFrame:
        return val.lot_valuation(self.valued_all)

    @cached_property
    def positions(self) -> DataFrame:
        return self._keep("positions", pos.consolidate_positions(self.valued_all, self.high_beta))

    @cached_property
    def totals(self) -> DataFrame:
        return self._keep("totals", val.portfolio_totals(self.valued_all))

    def weights(self, basis: str | None = None) -> DataFrame:
        return pos.position_weights(self.positions, self.totals, basis or self.policy.basis)

    def orders(self, basis: str | None = None) -> DataFrame:
        """Weighted positions with drift, orders, action and label."""
        basis = basis or self.policy.basis
        if basis not in self._orders:
            self._orders[basis] = self._keep(
                "orders" if basis == self.policy.basis else f"orders_{basis}",
                reb.rebalance_orders(self.weights(basis), self.pairs, self.fx_fallback, self.policy),
            )
        return self._orders[basis]

    # -- performance --------------------------------------------------------
    @cached_property
    def series(self) -> DataFrame:
        """Each portfolio's ledger snapshots closed by today's live total."""
        from folioscope.operators import performance as perf

        return self._keep("series", perf.ledger_with_live(self.snapshots, self.totals, self.policy))

    @cached_property
    def instruments(self) -> DataFrame:
        """Held tickers with their currencies, stored once."""
        from folioscope.operators import performance as perf

        return write_and_read(perf.instrument_pairs(self.positions, self.policy.base_currency), f"{self._folder}/instruments")

    @cached_property
    def _few_instruments(self) -> bool:
        return self.instruments.count() <= QUOTE_TABLE_ROWS // 2

    def _by_instrument(self, df: DataFrame) -> DataFrame:
        """Mark a table of at most two rows per held instrument for broadcast if there are few enough of them."""
        return F.broadcast(df) if self._few_instruments else df

    @cached_property
    def base_series(self) -> DataFrame:
        """Filled daily closes of held instruments in the base currency."""
        from folioscope.operators import performance as perf

        held, base = self.instruments, self.policy.base_currency
        symbols = held.select(F.col("ticker").alias("symbol")).union(held.select(market.fx_symbol("currency", base))).distinct()
        filled = market.forward_filled_prices(self.table("prices"), self.policy, self._by_instrument(symbols))
        return perf.prices_in_base(filled, self._by_instrument(held), base)

    @cached_property
    def instrument_returns(self) -> DataFrame:
        """Price returns of each held instrument, as a dimension."""
        from folioscope.operators import performance as perf

        return self._by_instrument(perf.instrument_returns(self.base_series, self.policy))

    @property
    def position_returns(self) -> DataFrame:
        """Price return per position and period, in the base currency."""
        from folioscope.operators import performance as perf

        return perf.position_returns(self.positions, self.instrument_returns, self.policy.base_currency)
