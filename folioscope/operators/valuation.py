"""Lot valuation, contributed capital and portfolio totals.

Money is converted into the base currency at today's rate, for cost as well
as value (so position P&L omits the currency gain on cost). Rates are units
of the foreign currency per one base unit: divide to value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.exprs import ratio_pct
from folioscope.operators.market import attach_fx
from folioscope.policy import DEFAULT_POLICY, Policy

VALUED_LOT_COLUMNS = [
    "portfolio_id",
    "row_seq",
    "row_kind",
    "ticker",
    "currency",
    "platform",
    "shares",
    "avg_cost",
    "price",
    "price_missing",
    "day_pct",
    "rate",
    "mv",
    "cost",
    "pnl",
]


def value_all_lots(
    lots: DataFrame,
    quotes: DataFrame,
    pairs: DataFrame,
    fallback: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Price every lot and convert it; capital rows are kept with null money.

    ``quotes`` (symbol, price, day_pct) is a size-checked dimension joined
    without shuffling the lots; only security rows carry a quote key, so cash
    and capital rows never probe it. Rates come from the FX pair quotes and
    the fallback table (see :func:`folioscope.operators.market.attach_fx`).
    Keeps every lot column and adds price, price_missing, day_pct, rate, mv,
    cost, pnl.
    """
    is_sec = F.col("row_kind") == "security"
    is_cash = F.col("row_kind") == "cash"
    q = quotes.select(
        F.col("symbol").alias("_q_symbol"),
        F.col("price").alias("_q_price"),
        F.col("day_pct").alias("_q_day"),
    )
    joined = attach_fx(
        lots.withColumn("_q_key", F.when(is_sec, F.col("ticker"))).join(
            q, F.col("_q_key") == F.col("_q_symbol"), "left"
        ),
        "currency",
        pairs,
        fallback,
        policy,
    ).drop("rate_source")
    price = (
        F.when(is_sec, F.coalesce(F.col("_q_price"), F.col("avg_cost")))
        .when(is_cash, F.lit(1.0))
    )
    missing = F.when(is_sec, F.col("_q_price").isNull()).when(is_cash, F.lit(False))
    day = F.when(is_sec, F.coalesce(F.col("_q_day"), F.lit(0.0))).when(is_cash, F.lit(0.0))
    rate = F.when(is_sec | is_cash, F.col("_rate"))

    def convert(native):
        return F.when(rate > 0, native / rate).otherwise(native)

    mv = convert(price * F.col("shares"))
    cost = convert(F.col("avg_cost") * F.col("shares"))
    return (
        joined.withColumnRenamed("rate", "_rate")
        .withColumns(
            {
                "price": price,
                "price_missing": missing,
                "day_pct": day,
                "rate": rate,
                "mv": mv,
                "cost": cost,
            }
        )
        .withColumn("pnl", F.col("mv") - F.col("cost"))
        .drop("_rate", "_q_key", "_q_symbol", "_q_price", "_q_day")
    )


def lot_valuation(valued_all: DataFrame) -> DataFrame:
    """Valued security and cash lots (capital rows excluded)."""
    return valued_all.filter(F.col("row_kind") != "capital").select(*VALUED_LOT_COLUMNS)


def value_at_cost(lots: DataFrame) -> DataFrame:
    """Valuation without market data: every lot at its average cost, unconverted.

    price = avg_cost; mv = cost = avg_cost x shares; pnl = day_pct = 0;
    securities are flagged as missing a price, cash is not.
    """
    native = F.col("avg_cost") * F.col("shares")
    return lots.filter(F.col("row_kind") != "capital").select(
        "portfolio_id",
        "row_seq",
        "row_kind",
        "ticker",
        F.col("avg_cost").alias("price"),
        native.alias("mv"),
        native.alias("cost"),
        F.lit(0.0).alias("pnl"),
        F.lit(0.0).alias("day_pct"),
        (F.col("row_kind") == "security").alias("price_missing"),
    )


def capital_expr():
    """Contributed capital from a portfolio's CAPITAL rows, as an aggregate.

    The sum of their shares, or of their average cost when that sum is 0;
    0 without capital rows. Never converted by currency.
    """
    is_cap = F.col("row_kind") == "capital"
    shares = F.sum(F.when(is_cap, F.col("shares")))
    costs = F.sum(F.when(is_cap, F.col("avg_cost")))
    return F.coalesce(F.when(shares != 0, shares), costs, F.lit(0.0))


def contributed_capital(lots: DataFrame) -> DataFrame:
    """Capital per portfolio with at least one current lot."""
    return lots.groupBy("portfolio_id").agg(capital_expr().alias("capital"))


def portfolio_totals(valued_all: DataFrame) -> DataFrame:
    """Headline money per portfolio in one aggregate over its valued lots.

    cash and equity sum the mv of cash and security lots (cash may be
    negative); empty sums are 0, so capital-only and all-cash portfolios keep
    a row. Percentages are 0 when their divisor is 0.
    """
    is_sec = F.col("row_kind") == "security"
    is_cash = F.col("row_kind") == "cash"
    agg = valued_all.groupBy("portfolio_id").agg(
        F.coalesce(F.sum(F.when(is_cash, F.col("mv"))), F.lit(0.0)).alias("cash"),
        F.coalesce(F.sum(F.when(is_sec, F.col("mv"))), F.lit(0.0)).alias("equity"),
        capital_expr().alias("capital"),
        F.coalesce(F.sum(F.when(is_sec, F.col("pnl"))), F.lit(0.0)).alias("stock_pnl"),
    )
    total = F.col("cash") + F.col("equity")
    lifetime = F.col("total") - F.col("capital")
    return (
        agg.withColumn("total", total)
        .withColumn("lifetime_pnl", lifetime)
        .select(
            "portfolio_id",
            "cash",
            "equity",
            "total",
            "capital",
            "lifetime_pnl",
            ratio_pct("lifetime_pnl", "capital", positive_only=False).alias("lifetime_pnl_pct"),
            "stock_pnl",
            ratio_pct("cash", "total", positive_only=False).alias("cash_pct"),
        )
    )
