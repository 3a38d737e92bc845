"""Market-data operators: symbol universe, quotes, filled price series, FX.

Market series are computed once per instrument and joined to positions
afterwards; daily prices are never joined to lots. Price tables are long:
one row per (symbol, price_date), FX pairs named ``AUD<CCY>=X`` holding units
of CCY per 1 AUD.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.operators.common import QUOTE_TABLE_ROWS, bounded_broadcast
from folioscope.policy import DEFAULT_POLICY, Policy


def fx_symbol(currency, base_currency: str = "AUD"):
    """Market symbol of the pair quoting ``currency`` per one unit of the base."""
    c = F.col(currency) if isinstance(currency, str) else currency
    return F.concat(F.lit(base_currency), c, F.lit("=X"))


def is_fx_symbol(symbol="symbol", base_currency: str = "AUD"):
    s = F.col(symbol) if isinstance(symbol, str) else symbol
    return s.startswith(base_currency) & s.endswith("=X")


def add_months(d: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping to the month's last day."""
    y, m = divmod(d.year * 12 + (d.month - 1) + months, 12)
    m += 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def history_start(policy: Policy = DEFAULT_POLICY) -> dt.date:
    return add_months(policy.as_of, -policy.history_months)


def symbol_universe(lots: DataFrame, base_currency: str = "AUD") -> DataFrame:
    """Symbols that valuation needs quoted: security tickers and FX pairs.

    Pairs cover every non-null, non-base currency of security or cash lots.
    Capital rows contribute nothing. Columns: symbol, kind.
    """
    securities = (
        lots.filter(F.col("row_kind") == "security")
        .select(F.col("ticker").alias("symbol"), F.lit("security").alias("kind"))
    )
    pairs = (
        lots.filter(
            F.col("row_kind").isin("security", "cash")
            & F.col("currency").isNotNull()
            & (F.col("currency") != base_currency)
        )
        .select(fx_symbol("currency", base_currency).alias("symbol"), F.lit("fx").alias("kind"))
    )
    return securities.unionByName(pairs).distinct()


def usable_closes(prices: DataFrame, as_of: dt.date, start: dt.date | None = None) -> DataFrame:
    """Non-null closes on or before ``as_of`` (and from ``start``), filters pushed to the scan."""
    cond = F.col("close").isNotNull() & (F.col("price_date") <= F.lit(as_of))
    if start is not None:
        cond = cond & (F.col("price_date") >= F.lit(start))
    return prices.filter(cond).select("symbol", "price_date", "close")


def quote_calendar(prices: DataFrame, policy: Policy = DEFAULT_POLICY) -> list:
    """The ``quote_days`` latest trading dates on or before ``as_of``, newest first.

    The last weeks are searched first, so the scan skips older partitions and
    row groups; only when they hold too few dates is the whole history read. At
    most ``quote_days`` dates come back, which the price scan then takes as a
    literal filter instead of a join after reading every close.
    """
    found: list = []
    for start in (policy.as_of - dt.timedelta(days=4 * policy.quote_days + 10), None):
        dates = (
            usable_closes(prices, policy.as_of, start)
            .select("price_date")
            .distinct()
            .orderBy(F.col("price_date").desc())
            .limit(policy.quote_days)
        )
        found = [r.price_date for r in dates.collect()]
        if len(found) == policy.quote_days:
            break
    return found


def latest_quotes(prices: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Latest close and day change per symbol on the shared quote calendar.

    A symbol's close is carried forward along the calendar; ``price`` is its
    carried close on the last calendar date and ``prev_price`` on the one
    before (``price`` itself for a one-date calendar). ``day_pct`` is 0 when
    the previous close is missing or 0. Columns: symbol, price, prev_price,
    day_pct.
    """
    calendar = quote_calendar(prices, policy)
    closes = usable_closes(prices, policy.as_of).filter(
        F.col("price_date").isin(*calendar) if calendar else F.lit(False)
    )
    latest_date = calendar[0] if calendar else None
    agg = closes.groupBy("symbol").agg(
        F.max_by("close", "price_date").alias("price"),
        F.max_by(
            "close", F.when(F.col("price_date") < F.lit(latest_date), F.col("price_date"))
        ).alias("_prev"),
    )
    prev = F.col("price") if len(calendar) == 1 else F.col("_prev")
    return agg.select(
        "symbol",
        "price",
        prev.alias("prev_price"),
        F.when(prev.isNull() | (prev == 0), F.lit(0.0))
        .otherwise((F.col("price") / prev - 1) * 100)
        .alias("day_pct"),
    )


def history_dates(prices: DataFrame, policy: Policy = DEFAULT_POLICY) -> list[dt.date]:
    """The trading dates of the history window in order; at most one a day."""
    closes = usable_closes(prices, policy.as_of, history_start(policy))
    return sorted(r.price_date for r in closes.select("price_date").distinct().collect())


def history_calendar(closes: DataFrame) -> DataFrame:
    """Trading dates of a price window with their index (0-based) and count.

    Bounded by the number of days in the window, so it is safe to broadcast.
    """
    whole = Window.partitionBy()
    return (
        closes.select("price_date")
        .distinct()
        .select(
            "price_date",
            (F.row_number().over(whole.orderBy("price_date")) - 1).alias("cal_idx"),
            (F.count("*").over(whole) - 1).alias("cal_last"),
        )
    )


def forward_filled_prices(
    prices: DataFrame, policy: Policy = DEFAULT_POLICY, symbols: DataFrame | None = None
) -> DataFrame:
    """Daily closes on the shared calendar of the history window, gaps filled.

    Each close is repeated for the calendar dates up to the symbol's next
    close (or the last date). The calendar has at most one date a day and comes first, as a literal; the only
    shuffle clusters closes by symbol. ``symbols`` (one column, symbol) restricts the series, not the
    calendar. Columns: symbol, price_date, close.
    """
    days = F.array(*[F.lit(d) for d in history_dates(prices, policy)]).cast("array<date>")
    closes = usable_closes(prices, policy.as_of, history_start(policy))
    if symbols is not None:
        closes = closes.join(symbols, "symbol", "left_semi")
    # Repeated rows are whole copies; collapsing them map-side first keeps a
    # heavily repeated row from piling into its symbol's window partition.
    by_symbol = Window.partitionBy("symbol").orderBy("price_date")
    runs = closes.distinct().withColumn("_next", F.lead("price_date").over(by_symbol))
    at = F.array_position(days, F.col("price_date"))
    until = F.coalesce(F.array_position(days, F.col("_next")), F.size(days) + 1)
    return runs.select("symbol", F.explode(F.slice(days, at.cast("int"), (until - at).cast("int"))).alias("price_date"), "close")


def price_history_window(
    prices: DataFrame, lots: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """One year of closes for held tickers and the FX pairs of security lots.

    Columns: symbol, price_date, close; one row per (symbol, price_date).
    """
    base = policy.base_currency
    sec = lots.filter(F.col("row_kind") == "security")
    symbols = (
        sec.select(F.col("ticker").alias("symbol"))
        .unionByName(
            sec.filter(F.col("currency").isNotNull() & (F.col("currency") != base)).select(
                fx_symbol("currency", base).alias("symbol")
            )
        )
        .distinct()
    )
    symbols = bounded_broadcast(symbols, QUOTE_TABLE_ROWS)
    return (
        usable_closes(prices, policy.as_of, history_start(policy))
        .join(symbols, "symbol", "left_semi")
        .dropDuplicates(["symbol", "price_date"])
    )


def lot_currencies(lots: DataFrame, base_currency: str = "AUD") -> DataFrame:
    """Distinct currencies of security and cash lots, null read as the base."""
    return (
        lots.filter(F.col("row_kind").isin("security", "cash"))
        .select(F.coalesce(F.col("currency"), F.lit(base_currency)).alias("currency"))
        .distinct()
    )


def pair_quotes(quotes: DataFrame, base_currency: str = "AUD") -> DataFrame:
    """Latest FX pair quotes as (_pair, _market); a subset of the quote table."""
    return quotes.filter(is_fx_symbol("symbol", base_currency)).select(
        F.col("symbol").alias("_pair"), F.col("price").alias("_market")
    )


def attach_fx(
    df: DataFrame,
    currency,
    pairs: DataFrame,
    fallback: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Add ``rate`` and ``rate_source`` for the currency in column ``currency``.

    A null currency is the base. Base: 1 (base). Otherwise the latest pair
    quote when above 0 (market), else the fallback rate (fallback), else 1
    (default). ``pairs`` (from :func:`pair_quotes`, at most one row per
    currency) and ``fallback`` (currency, rate) are small dimensions,
    broadcast so ``df`` keeps its partitioning and its few hot currency keys
    never meet in one task. Codes compare exactly.
    """
    base = policy.base_currency
    ccy = F.coalesce(F.col(currency) if isinstance(currency, str) else currency, F.lit(base))
    fb = fallback.select(F.col("currency").alias("_fb_ccy"), F.col("rate").alias("_fb"))
    joined = (
        df.withColumn("_ccy", ccy)
        .withColumn("_pair_key", fx_symbol("_ccy", base))
        .join(F.broadcast(pairs), F.col("_pair_key") == F.col("_pair"), "left")
        .join(F.broadcast(fb), F.col("_ccy") == F.col("_fb_ccy"), "left")
    )
    is_base = F.col("_ccy") == base
    market_ok = F.col("_market") > 0
    rate = (
        F.when(is_base, F.lit(1.0))
        .when(market_ok, F.col("_market"))
        .when(F.col("_fb").isNotNull(), F.col("_fb"))
        .otherwise(F.lit(1.0))
    )
    source = (
        F.when(is_base, "base")
        .when(market_ok, "market")
        .when(F.col("_fb").isNotNull(), "fallback")
        .otherwise("default")
    )
    return joined.withColumns({"rate": rate, "rate_source": source}).drop(
        "_ccy", "_pair_key", "_pair", "_market", "_fb_ccy", "_fb"
    )


def resolve_fx(
    lots: DataFrame, pairs: DataFrame, fallback: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rate per currency of security and cash lots: (currency, rate, rate_source)."""
    cur = lot_currencies(lots, policy.base_currency)
    return attach_fx(cur, "currency", pairs, fallback, policy).select(
        "currency", "rate", "rate_source"
    )


def quotes_dimension(quotes: DataFrame) -> DataFrame:
    """The latest-quote table as a join dimension (broadcast when its size allows)."""
    return bounded_broadcast(quotes, QUOTE_TABLE_ROWS)
