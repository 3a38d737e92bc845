"""Entry points: one function per report, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the input tables as ``<name>.parquet``. Every function
builds a :class:`PortfolioRun` with the given ``policy`` (report date, basis, band,
list lengths and thresholds) and returns the report as a DataFrame with its documented columns. Reports that are jobs (ingest,
orders, scorecard, TWR, CSV export, nightly refresh) also write their tables
into a fresh run folder under the shared work folder and return what they
wrote, so a returned DataFrame never reads files another call replaced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from folioscope.operators import crossing
from folioscope.operators import market
from folioscope.operators import performance as perf
from folioscope.operators import rebalance as reb
from folioscope.operators import statements
from folioscope.operators import valuation as val
from folioscope.plans.run import PortfolioRun
from folioscope.plans.storage import run_folder, write_and_read
from folioscope.policy import DEFAULT_POLICY, Policy

# Default start date of the stand-alone TWR report.
TWR_START = dt.date(2025, 1, 1)
# Default search pattern and role filter of the position screens.
SEARCH_PATTERN = "fund|^b"
FILTER_ROLE = "Core"


def _run(spark: SparkSession, tables_dir: str, *stored: str, policy: Policy = DEFAULT_POLICY) -> PortfolioRun:
    """A run over the tables; ``stored`` names the stages that the report reads several times."""
    return PortfolioRun(spark, tables_dir, policy, stored=stored)


# -- ingest ------------------------------------------------------------------
def holdings_ingest(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean the latest holdings export per portfolio into a typed lots table.

    Writes ``lots`` and ``quarantine`` (lines without a ticker) into a fresh
    run folder; see :func:`folioscope.sources.holdings.write_holdings_ingest`
    for the job writing to a fixed location.
    """
    from folioscope.sources.holdings import write_holdings_ingest

    r = _run(spark, tables_dir, policy=policy)
    return write_holdings_ingest(r.table("holdings"), run_folder(spark, "holdings"), r.policy)


def ledger_ingest(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Parse account-history lines into typed snapshots, quarantining bad lines."""
    from folioscope.sources.ledger import write_ledger_ingest

    r = _run(spark, tables_dir, policy=policy)
    return write_ledger_ingest(r.table("ledger"), run_folder(spark, "ledger"))


def holdings_changes(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """What each investor changed from one sheet export to the next."""
    from folioscope.operators.history import holdings_changes as changes

    r = _run(spark, tables_dir, policy=policy)
    return changes(r.table("holdings"), r.policy)


# -- market ------------------------------------------------------------------
def symbol_universe(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, policy=policy)
    return market.symbol_universe(r.lots, r.policy.base_currency)


def latest_quotes(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _run(spark, tables_dir, policy=policy).quotes


def forward_filled_prices(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, policy=policy)
    return market.forward_filled_prices(r.table("prices"), r.policy)


def price_history_window(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, policy=policy)
    return market.price_history_window(r.table("prices"), r.lots, r.policy)


def fx_rate_resolution(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _run(spark, tables_dir, policy=policy).fx


def daily_close_update(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The price history after the evening job filled its gaps from the live feed."""
    from folioscope.sources.closes import PriceHistory

    r = _run(spark, tables_dir, policy=policy)
    history = PriceHistory(spark, run_folder(spark, "closes"))
    history.load(r.table("prices"))
    history.update(r.table("ticks"))
    return history.read()


# -- valuation ---------------------------------------------------------------
def lot_valuation(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _run(spark, tables_dir, policy=policy).valued_lots


def value_at_cost(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return val.value_at_cost(_run(spark, tables_dir, policy=policy).lots)


def contributed_capital(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return val.contributed_capital(_run(spark, tables_dir, policy=policy).lots)


def portfolio_totals(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _run(spark, tables_dir, policy=policy).totals


def position_consolidation(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _run(spark, tables_dir, policy=policy).positions


def position_weights(spark: SparkSession, tables_dir: str, basis: str | None = None, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _run(spark, tables_dir, "valued_all", policy=policy).weights(basis).select(
        "portfolio_id", "ticker", "basis", "denominator", "mv", "weight_pct"
    )


# -- rebalancing and screens -------------------------------------------------
def rebalance_orders(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """From raw tables to orders in one call; writes the orders table of the run."""
    orders = _run(spark, tables_dir, "valued_all", policy=policy).orders().select(*reb.ORDER_COLUMNS)
    return write_and_read(orders, run_folder(spark, "orders"))


def rebalance_orders_invested(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Drift and orders against invested equity instead of total value.

    Investors who treat cash as outside the plan size positions against what
    is invested; targets are not rescaled, so the same target fraction asks
    for a smaller order when the portfolio holds cash.
    """
    return _run(spark, tables_dir, "valued_all", policy=policy).orders("invested").select(*reb.ORDER_COLUMNS)


def position_notes(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, "valued_all", policy=policy)
    return reb.position_notes(r.orders(), r.policy)


def filter_positions(
    spark: SparkSession, tables_dir: str, role: str | None = FILTER_ROLE, currency: str | None = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    orders = _run(spark, tables_dir, "valued_all", policy=policy).orders()
    return reb.filter_positions(orders, role=role, currency=currency).select(
        "portfolio_id",
        "ticker",
        "role",
        "currency",
        "mv",
        "weight_pct",
        "target_pct",
        "drift_pct",
        "rebalance",
        "action",
    )


def search_positions(spark: SparkSession, tables_dir: str, pattern: str = SEARCH_PATTERN, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reb.search_positions(_run(spark, tables_dir, "valued_all", policy=policy).orders(), pattern).select(
        "portfolio_id", "ticker", "name", "mv", "weight_pct", "drift_pct", "action"
    )


def watchlist_positions(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reb.watchlist(_run(spark, tables_dir, "valued_all", policy=policy).orders()).select(
        "portfolio_id", "ticker", "shares", "target_pct", "rebalance", "rebalance_native", "order_label"
    )


def untargeted_positions(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reb.untargeted(_run(spark, tables_dir, "valued_all", policy=policy).orders()).select(
        "portfolio_id", "ticker", "mv", "weight_pct"
    )


def position_facets(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reb.position_facets(_run(spark, tables_dir, policy=policy).positions)


def trim_candidates(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, "valued_all", policy=policy)
    return reb.trim_candidates(r.orders(), r.policy)


def add_candidates(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, "valued_all", policy=policy)
    return reb.add_candidates(r.orders(), r.policy)


def near_stop(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, policy=policy)
    return reb.near_stop(r.positions, r.policy)


def drift_ranking(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return reb.drift_ranking(_run(spark, tables_dir, "valued_all", policy=policy).orders())


def rebalance_execution_plan(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, "valued_all", "positions", "totals", policy=policy)
    return reb.execution_plan(r.orders(), r.positions, r.policy)


def block_orders(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One order per security, netted over the rebalance orders of all portfolios."""
    return reb.block_orders(_run(spark, tables_dir, "valued_all", policy=policy).orders())


def cross_allocation(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Who buys how much of each security from whom, before anything goes to the market."""
    return crossing.cross_allocation(_run(spark, tables_dir, "valued_all", "orders", policy=policy).orders())


# -- performance -------------------------------------------------------------
def _series(r: PortfolioRun) -> DataFrame:
    return r.series


def ledger_with_live(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _series(_run(spark, tables_dir, policy=policy))


def ledger_flows(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return perf.ledger_flows(_series(_run(spark, tables_dir, "series", policy=policy)))


def account_statements(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Monthly statements of every account, written as a table of the run."""
    monthly = statements.account_statements(_series(_run(spark, tables_dir, policy=policy)))
    return write_and_read(monthly, run_folder(spark, "statements"))


def reporting_periods(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, "series", policy=policy)
    return perf.reporting_periods(_series(r), r.policy)


def twr_from_date(spark: SparkSession, tables_dir: str, start: dt.date = TWR_START, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return perf.twr_from_date(_series(_run(spark, tables_dir, "series", policy=policy)), start)


def _twr_periods(r: PortfolioRun) -> DataFrame:
    return perf.twr_by_period(_series(r), r.policy)


def twr_by_period(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """TWR per portfolio and period; writes the result table of the run."""
    return write_and_read(_twr_periods(_run(spark, tables_dir, "series", policy=policy)), run_folder(spark, "twr_by_period"))


def prices_in_base_series(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _run(spark, tables_dir, policy=policy).base_series


def position_returns(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _run(spark, tables_dir, "positions", policy=policy).position_returns


def returns_matrix(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return perf.returns_matrix(_run(spark, tables_dir, "positions", policy=policy).position_returns)


def _pulse(r: PortfolioRun) -> DataFrame:
    return perf.price_pulse(r.positions, r.totals, r.instrument_returns, r.policy)


def price_pulse(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return _pulse(_run(spark, tables_dir, "valued_all", "positions", "totals", policy=policy))


def performance_report(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    r = _run(spark, tables_dir, "valued_all", "positions", "totals", "series", policy=policy)
    return perf.performance_report(_twr_periods(r), _pulse(r))


def daily_refresh(spark: SparkSession, tables_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The nightly batch; returns the manifest of tables it wrote."""
    from folioscope.plans.refresh import run_daily_refresh

    return run_daily_refresh(spark, tables_dir, run_folder(spark, "daily"), policy)
