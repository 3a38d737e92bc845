"""Drift from target, rebalance orders, and the screens built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.exprs import signed_amount_label
from folioscope.operators.common import rank_within
from folioscope.operators.market import attach_fx
from folioscope.policy import DEFAULT_POLICY, Policy

NO_LABEL = "—"  # em dash shown instead of an order label without a target


def rebalance_orders(
    weighted: DataFrame, pairs: DataFrame, fallback: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Drift from target and the order restoring it, per position.

    target_pct = target_weight x 100; drift_pct = weight_pct - target_pct;
    rebalance = -drift_pct / 100 x denominator (positive means buy), all null
    without a target. rebalance_native converts the order into the trading
    currency (null currency = base). Keeps every weighted-position column.
    """
    base = policy.base_currency
    target_pct = F.col("target_weight") * 100
    drift = F.col("weight_pct") - F.col("target_pct")
    rebalance = -F.col("drift_pct") / 100 * F.col("denominator")
    out = (
        attach_fx(weighted, "currency", pairs, fallback, policy)
        .withColumnRenamed("rate", "_rate")
        .drop("rate_source")
        .withColumn("target_pct", target_pct)
        .withColumn("drift_pct", drift)
        .withColumn("rebalance", rebalance)
        .withColumn("rebalance_native", F.col("rebalance") * F.col("_rate"))
    )
    band = F.lit(policy.band)
    action = (
        F.when(F.col("target_pct").isNull(), "NO_TARGET")
        .when(F.col("rebalance") > band, "ADD")
        .when(F.col("rebalance") < -band, "TRIM")
        .otherwise("OK")
    )
    label = F.when(F.col("target_pct").isNull(), F.lit(NO_LABEL)).otherwise(
        signed_amount_label(F.col("rebalance_native"), F.col("currency"), base)
    )
    return out.withColumns({"action": action, "order_label": label}).drop("_rate")


ORDER_COLUMNS = [
    "portfolio_id",
    "ticker",
    "currency",
    "mv",
    "weight_pct",
    "target_pct",
    "drift_pct",
    "rebalance",
    "rebalance_native",
    "action",
    "order_label",
]


def position_notes(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The positions table with one advisory note each, largest value first.

    note, first match: SET_TARGET without a target; NEAR_STOP when the stop
    distance is below ``note_near_stop_pct``; TRIM / ADD when the order is
    outside the band; else HOLD.
    """
    band = F.lit(policy.band)
    note = (
        F.when(F.col("target_pct").isNull(), "SET_TARGET")
        .when(F.col("stop_dist_pct") < policy.note_near_stop_pct, "NEAR_STOP")
        .when(F.col("rebalance") < -band, "TRIM")
        .when(F.col("rebalance") > band, "ADD")
        .otherwise("HOLD")
    )
    return orders.select(
        "portfolio_id",
        rank_within(["portfolio_id"], [F.col("mv").desc(), F.col("ticker")]).alias("rank"),
        "ticker",
        "role",
        "platforms",
        "shares",
        "avg_cost_native",
        "price",
        "day_pct",
        "currency",
        "mv",
        "pnl",
        "pnl_pct",
        "weight_pct",
        "target_pct",
        "drift_pct",
        "stop_price",
        "stop_dist_pct",
        note.alias("note"),
    )


def filter_positions(orders: DataFrame, role: str | None = None, currency: str | None = None) -> DataFrame:
    """Positions whose role and currency equal the given values (exact text).

    A filter left as None keeps everything; weights are not recomputed.
    """
    cond = F.lit(True)
    if role is not None:
        cond = cond & (F.col("role") == role)
    if currency is not None:
        cond = cond & (F.col("currency") == currency)
    return orders.filter(cond)


def search_positions(orders: DataFrame, pattern: str) -> DataFrame:
    """Positions whose ticker or name matches a regular expression, ignoring case.

    Java regular-expression syntax, Unicode-aware case folding; a null name
    never matches.
    """
    rx = "(?iu)" + pattern
    hit = F.col("ticker").rlike(rx) | F.coalesce(F.col("name").rlike(rx), F.lit(False))
    return orders.filter(hit)


def watchlist(orders: DataFrame) -> DataFrame:
    """Positions with a target but no shares (summed shares 0 or below)."""
    return orders.filter(F.col("target_pct").isNotNull() & (F.col("shares") <= 0))


def untargeted(orders: DataFrame) -> DataFrame:
    """Positions without a target weight (a target of 0 is a target)."""
    return orders.filter(F.col("target_pct").isNull())


def position_facets(positions: DataFrame) -> DataFrame:
    """Distinct non-null roles and currencies per portfolio: (portfolio_id, facet, value)."""
    roles = positions.select("portfolio_id", F.lit("role").alias("facet"), F.col("role").alias("value"))
    ccys = positions.select(
        "portfolio_id", F.lit("currency").alias("facet"), F.col("currency").alias("value")
    )
    return roles.unionByName(ccys).filter(F.col("value").isNotNull()).distinct()


def trim_candidates(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Orders selling more than the band, largest sale first."""
    kept = orders.filter(F.col("rebalance") < -policy.band)
    return kept.select(
        "portfolio_id",
        rank_within(["portfolio_id"], [F.col("rebalance").asc(), F.col("ticker")]).alias("rank"),
        "ticker",
        "drift_pct",
        "rebalance",
        "rebalance_native",
        "order_label",
    )


def add_candidates(orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Orders buying more than the band, largest purchase first."""
    kept = orders.filter(F.col("rebalance") > policy.band)
    return kept.select(
        "portfolio_id",
        rank_within(["portfolio_id"], [F.col("rebalance").desc(), F.col("ticker")]).alias("rank"),
        "ticker",
        "drift_pct",
        "rebalance",
        "rebalance_native",
        "order_label",
    )


def near_stop(positions: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Positions within ``near_stop_pct`` above their stop or below it, closest first."""
    kept = positions.filter(F.col("stop_dist_pct") < policy.near_stop_pct)
    return kept.select(
        "portfolio_id",
        rank_within(["portfolio_id"], [F.col("stop_dist_pct").asc(), F.col("ticker")]).alias("rank"),
        "ticker",
        "price",
        "stop_price",
        "stop_dist_pct",
    )


def drift_ranking(orders: DataFrame) -> DataFrame:
    """Rank by absolute drift (untargeted last) and by signed drift (targeted only)."""
    targeted = F.col("drift_pct").isNotNull()
    abs_rank = rank_within(
        ["portfolio_id"], [F.abs("drift_pct").desc_nulls_last(), F.col("ticker")]
    )
    signed = rank_within(
        ["portfolio_id", F.col("drift_pct").isNull()], [F.col("drift_pct").asc(), F.col("ticker")]
    )
    return orders.select(
        "portfolio_id",
        "ticker",
        "drift_pct",
        abs_rank.alias("abs_rank"),
        F.when(targeted, signed).alias("signed_rank"),
    )


def execution_plan(
    orders: DataFrame, positions: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """The to-do lists of every portfolio in one table.

    TRIM, ADD and NEAR_STOP keep their own ranks; WATCHLIST and NO_TARGET are
    ranked by ticker. A position can appear in several lists.
    """
    trims = trim_candidates(orders, policy).select(
        "portfolio_id",
        F.lit("TRIM").alias("list"),
        "rank",
        "ticker",
        F.col("rebalance").alias("amount"),
        "order_label",
        F.lit(None).cast("double").alias("stop_dist_pct"),
    )
    adds = add_candidates(orders, policy).select(
        "portfolio_id",
        F.lit("ADD").alias("list"),
        "rank",
        "ticker",
        F.col("rebalance").alias("amount"),
        "order_label",
        F.lit(None).cast("double").alias("stop_dist_pct"),
    )
    stops = near_stop(positions, policy).select(
        "portfolio_id",
        F.lit("NEAR_STOP").alias("list"),
        "rank",
        "ticker",
        F.lit(None).cast("double").alias("amount"),
        F.lit(None).cast("string").alias("order_label"),
        "stop_dist_pct",
    )
    watch = watchlist(orders).select(
        "portfolio_id",
        F.lit("WATCHLIST").alias("list"),
        rank_within(["portfolio_id"], [F.col("ticker")]).alias("rank"),
        "ticker",
        F.col("rebalance").alias("amount"),
        "order_label",
        F.lit(None).cast("double").alias("stop_dist_pct"),
    )
    untgt = untargeted(orders).select(
        "portfolio_id",
        F.lit("NO_TARGET").alias("list"),
        rank_within(["portfolio_id"], [F.col("ticker")]).alias("rank"),
        "ticker",
        F.lit(None).cast("double").alias("amount"),
        F.lit(None).cast("string").alias("order_label"),
        F.lit(None).cast("double").alias("stop_dist_pct"),
    )
    return trims.unionByName(adds).unionByName(stops).unionByName(watch).unionByName(untgt)


def block_orders(orders: DataFrame) -> DataFrame:
    """One order per security from the ADD and TRIM orders of all portfolios.

    ``crossed`` is what buyers and sellers can settle among themselves, ``net`` what is
    left for the market (positive to buy). Amounts are in the base currency. Sums combine
    before the shuffle, so a security that most portfolios hold is no burden.
    """
    buys, amount = F.col("action") == "ADD", F.col("rebalance")
    per = orders.filter(F.col("action").isin("ADD", "TRIM")).groupBy("ticker").agg(
        F.sum(F.when(buys, amount).otherwise(0.0)).alias("buy"),
        F.sum(F.when(buys, 0.0).otherwise(-amount)).alias("sell"),
        F.count_if(buys).alias("buyers"),
        F.count_if(~buys).alias("sellers"),
    )
    return per.select(
        "ticker", "buy", "sell", F.least("buy", "sell").alias("crossed"), (F.col("buy") - F.col("sell")).alias("net"), "buyers", "sellers"
    )
