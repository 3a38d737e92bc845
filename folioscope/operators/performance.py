"""Time-weighted return of accounts and price returns of holdings.

The account series is the parsed ledger closed by today's live value. Each
step's growth factor removes the external flow, counted at the start of the
step; chaining the factors after a baseline gives the time-weighted return.
Price returns use daily closes converted into the base currency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.operators.common import bounded_broadcast
from folioscope.operators.market import fx_symbol, is_fx_symbol
from folioscope.policy import DEFAULT_POLICY, Policy

PRICE_PERIODS = ("WTD", "MTD", "QTD", "YTD", "1Y")
SINCE_START = "Since Start"


def period_starts(as_of: dt.date) -> dict[str, dt.date]:
    """Start dates of the calendar reporting periods ending on ``as_of``.

    WTD starts on Monday of the week, MTD on the 1st of the month, QTD on the
    first day of the calendar quarter, YTD on 1 January, 1Y 365 days back.
    """
    return {
        "WTD": as_of - dt.timedelta(days=as_of.weekday()),
        "MTD": as_of.replace(day=1),
        "QTD": dt.date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1),
        "YTD": dt.date(as_of.year, 1, 1),
        "1Y": as_of - dt.timedelta(days=365),
    }


def ledger_with_live(
    snapshots: DataFrame, totals: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Snapshots before ``as_of`` closed by a live row dated ``as_of``.

    Only portfolios with both a ledger and current holdings. step numbers the
    rows by snap_date then row_seq, the live row last.
    """
    as_of = F.lit(policy.as_of)
    t = totals.select("portfolio_id", "total", "capital")
    snaps = (
        snapshots.filter(F.col("snap_date") < as_of)
        .join(t.select("portfolio_id"), "portfolio_id", "left_semi")
        .select(
            "portfolio_id",
            "snap_date",
            "row_seq",
            "total_value",
            "capital",
            F.lit(False).alias("is_live"),
        )
    )
    live = t.join(snapshots.select("portfolio_id").distinct(), "portfolio_id", "left_semi").select(
        "portfolio_id",
        as_of.alias("snap_date"),
        F.lit(None).cast("long").alias("row_seq"),
        F.col("total").alias("total_value"),
        "capital",
        F.lit(True).alias("is_live"),
    )
    w = Window.partitionBy("portfolio_id").orderBy("is_live", "snap_date", "row_seq")
    return (
        snaps.unionByName(live)
        .withColumn("step", F.row_number().over(w).cast("int"))
        .select("portfolio_id", "step", "snap_date", "row_seq", "total_value", "capital", "is_live")
    )


def ledger_flows(series: DataFrame) -> DataFrame:
    """Flow, return denominator and growth factor of each step after the first."""
    w = Window.partitionBy("portfolio_id").orderBy("step")
    prev_cap = F.lag("capital").over(w)
    prev_val = F.lag("total_value").over(w)
    prev_date = F.lag("snap_date").over(w)
    flows = series.select(
        "portfolio_id",
        "step",
        "snap_date",
        prev_date.alias("prev_date"),
        (F.col("capital") - prev_cap).alias("flow"),
        (prev_val + F.col("capital") - prev_cap).alias("denom"),
        "total_value",
    ).filter(F.col("step") >= 2)
    return flows.select(
        "portfolio_id",
        "step",
        "snap_date",
        "prev_date",
        "flow",
        "denom",
        F.when(F.col("denom") > 0, F.col("total_value") / F.col("denom")).alias("growth"),
    )


def reporting_periods(series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The six reporting periods of each portfolio in ``series`` with start dates."""
    starts = period_starts(policy.as_of)
    first = series.groupBy("portfolio_id").agg(F.min("snap_date").alias("_first"))
    rows = F.array(
        *[F.struct(F.lit(p).alias("period"), F.lit(starts[p]).alias("start")) for p in PRICE_PERIODS],
        F.struct(F.lit(SINCE_START).alias("period"), F.col("_first").alias("start")),
    )
    return first.select("portfolio_id", F.inline(rows))


def growth_steps(series: DataFrame) -> DataFrame:
    """Series rows with value, capital, growth factor (null on the first row) and first date."""
    w = Window.partitionBy("portfolio_id").orderBy("step")
    prev_cap = F.lag("capital").over(w)
    denom = F.lag("total_value").over(w) + F.col("capital") - prev_cap
    return series.select(
        "portfolio_id",
        "step",
        "snap_date",
        "total_value",
        "capital",
        F.when(denom > 0, F.col("total_value") / denom).alias("growth"),
        F.min("snap_date").over(Window.partitionBy("portfolio_id")).alias("_first"),
    )


def _chain(rows: DataFrame, keys) -> DataFrame:
    """Chain growth after each baseline, in one aggregate per ``keys``.

    ``rows`` are series rows (with growth) tagged with a period ``start``.
    The baseline is the last row on or before start, else the first row; in
    both cases the steps after it are exactly the rows dated after start
    with step >= 2, so no second pass over the series is needed.
    """
    after = (F.col("snap_date") > F.col("start")) & (F.col("step") >= 2)
    agg = rows.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.count_if(after).alias("_steps"),
        F.count_if(after & F.col("growth").isNull()).alias("_bad"),
        F.product(F.when(after, F.col("growth"))).alias("_prod"),
        F.max(F.when(F.col("snap_date") <= F.col("start"), F.col("snap_date"))).alias("_base"),
        F.min("snap_date").alias("_first"),
    )
    ok = (F.col("_rows") >= 2) & (F.col("_steps") > 0) & (F.col("_bad") == 0)
    return agg.select(
        *keys,
        F.when(ok, (F.col("_prod") - 1) * 100).alias("twr_pct"),
        F.coalesce(F.col("_base"), F.col("_first")).alias("base_date"),
    )


def twr_from_date(series: DataFrame, start: dt.date) -> DataFrame:
    """Time-weighted return per portfolio from ``start`` to the end of its series."""
    rows = growth_steps(series).withColumn("start", F.lit(start))
    return _chain(rows, ["portfolio_id"])


def twr_by_period(series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Time-weighted return for each reporting period, with a late-start flag.

    Each series row is tagged with the six periods (a fixed fan-out), so the
    whole report is one window pass and one aggregate, both clustered by
    portfolio.
    """
    starts = period_starts(policy.as_of)
    periods = F.array(
        *[F.struct(F.lit(p).alias("period"), F.lit(starts[p]).alias("start")) for p in PRICE_PERIODS],
        F.struct(F.lit(SINCE_START).alias("period"), F.col("_first").alias("start")),
    )
    rows = growth_steps(series).select("portfolio_id", "step", "snap_date", "growth", F.inline(periods))
    chained = _chain(rows, ["portfolio_id", "period", "start"])
    late = F.when(
        F.col("twr_pct").isNotNull(),
        F.datediff(F.col("base_date"), F.col("start")) > policy.late_start_days,
    )
    return chained.select(
        "portfolio_id", "period", "start", "twr_pct", "base_date", late.alias("late_start")
    )


def instrument_pairs(positions: DataFrame, base_currency: str = "AUD") -> DataFrame:
    """Distinct (ticker, currency) of positions, a null currency read as the base."""
    return positions.select(
        "ticker", F.coalesce(F.col("currency"), F.lit(base_currency)).alias("currency")
    ).distinct()


def prices_in_base(
    filled: DataFrame, pairs: DataFrame, base_currency: str = "AUD"
) -> DataFrame:
    """Filled close series of held instruments converted into the base currency.

    A foreign instrument is divided by its FX pair's close on the same date,
    dropping dates where the pair has no close or a close of 0; when the pair
    has no series at all the native series is used. Fallback rates are never
    used. A pair's whole series is one small row, so neither currencies nor dates are
    shuffled; ``pairs`` should come as a size-checked broadcast dimension.
    Columns: ticker, currency, price_date, close_base.
    """
    fx = (
        filled.filter(is_fx_symbol("symbol", base_currency))
        .groupBy(F.col("symbol").alias("_pair"))
        .agg(F.map_from_entries(F.collect_list(F.struct("price_date", "close"))).alias("_rates"))
    )
    series = (
        filled.withColumnRenamed("symbol", "ticker").join(pairs, "ticker")
        .withColumn("_pair", fx_symbol("currency", base_currency))
        .join(bounded_broadcast(fx), "_pair", "left")
    )
    rate = F.col("_rates")[F.col("price_date")]
    native = (F.col("currency") == base_currency) | F.col("_rates").isNull()
    close_base = F.when(native, F.col("close")).when(rate != 0, F.col("close") / rate)
    return (
        series.select("ticker", "currency", "price_date", close_base.alias("close_base"))
        .filter(F.col("close_base").isNotNull())
    )


def instrument_returns(base_series: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per (ticker, currency), the return of each price period from the last close before its start.

    The base is the last close strictly before the period start, else the
    first close of the series; the end is the final close. One aggregate per
    instrument computes all five periods. Columns: ticker, currency, and ``returns``
    with a (period, return_pct) for each of ``PRICE_PERIODS``, in that order.
    """
    starts = period_starts(policy.as_of)
    aggs = [
        F.min_by("close_base", "price_date").alias("_first"),
        F.max_by("close_base", "price_date").alias("_last"),
    ]
    for i, p in enumerate(PRICE_PERIODS):
        before = F.when(F.col("price_date") < F.lit(starts[p]), F.col("price_date"))
        aggs.append(F.max_by("close_base", before).alias(f"_b{i}"))
    per = base_series.groupBy("ticker", "currency").agg(*aggs)
    rows = []
    for i, p in enumerate(PRICE_PERIODS):
        base = F.coalesce(F.col(f"_b{i}"), F.col("_first"))
        ret = F.when(base > 0, (F.col("_last") / base - 1) * 100).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(p).alias("period"), ret.alias("return_pct")))
    return per.select("ticker", "currency", F.array(*rows).alias("returns"))


def _with_returns(positions: DataFrame, returns: DataFrame, base_currency: str, how: str = "inner") -> DataFrame:
    """Positions with the returns of their instrument, a null currency read as the base."""
    currency = F.coalesce(F.col("currency"), F.lit(base_currency))
    return positions.select("portfolio_id", "ticker", currency.alias("currency"), "mv").join(returns, ["ticker", "currency"], how)


def position_returns(
    positions: DataFrame, returns: DataFrame, base_currency: str = "AUD"
) -> DataFrame:
    """Instrument returns attached to every position holding the instrument, one row per period.

    ``returns`` should come as a size-checked broadcast dimension, so that a fund in most portfolios is no hot key.
    """
    held = _with_returns(positions, returns, base_currency)
    return held.select("portfolio_id", "ticker", F.inline("returns"))


def returns_matrix(returns: DataFrame) -> DataFrame:
    """Position returns pivoted to one column per period."""
    cols = {"WTD": "wtd", "MTD": "mtd", "QTD": "qtd", "YTD": "ytd", "1Y": "one_year"}
    piv = returns.groupBy("portfolio_id", "ticker").agg(
        *[F.max(F.when(F.col("period") == p, F.col("return_pct"))).alias(c) for p, c in cols.items()]
    )
    return piv


def price_pulse(
    positions: DataFrame, totals: DataFrame, returns: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Value-weighted price return of priced positions per period, with coverage.

    ``returns`` are those of instruments. w = mv / equity over positions with a return; the pulse needs the
    weights to sum above ``min_pulse_coverage``. A position's five returns are summed side by side.
    """
    eq = totals.filter(F.col("equity") != 0).select("portfolio_id", "equity")
    weights = _with_returns(positions, returns, policy.base_currency, "left").join(eq, "portfolio_id").withColumn("w", F.col("mv") / F.col("equity"))
    sums = []
    for i in range(len(PRICE_PERIODS)):
        pct = F.col("returns")[i]["return_pct"]
        sums += [F.sum(F.when(pct.isNotNull(), F.col("w"))).alias(f"_w{i}"), F.sum(F.col("w") * pct).alias(f"_wr{i}")]
    periods = [
        F.struct(F.lit(p).alias("period"), F.coalesce(f"_w{i}", F.lit(0.0)).alias("_w"), F.col(f"_wr{i}").alias("_wr"))
        for i, p in enumerate(PRICE_PERIODS)
    ]
    return weights.groupBy("portfolio_id").agg(*sums).select("portfolio_id", F.inline(F.array(*periods))).select(
        "portfolio_id",
        "period",
        F.when(F.col("_w") > policy.min_pulse_coverage, F.col("_wr") / F.col("_w")).alias("pulse_pct"),
        (F.col("_w") * 100).alias("coverage_pct"),
    )


def performance_report(twr: DataFrame, pulse: DataFrame) -> DataFrame:
    """Account TWR beside the holdings' price pulse, per portfolio and period."""
    return twr.select(
        "portfolio_id", "period", "twr_pct", "base_date", "late_start"
    ).join(pulse, ["portfolio_id", "period"], "full_outer").select(
        "portfolio_id",
        "period",
        "twr_pct",
        "base_date",
        "late_start",
        "pulse_pct",
        "coverage_pct",
    )
