"""Settling rebalance orders between investors before anything goes to the market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.operators.ranges import in_ranges, running
from folioscope.operators.rebalance import block_orders
from folioscope.plans.storage import run_folder

SMALLEST_DEAL = 1.0


def cross_allocation(orders: DataFrame) -> DataFrame:
    """``ticker, buyer_id, seller_id, amount``: who buys how much of each security from whom.

    Every buyer of a security gets the same share of its order and every seller sells the same share of its own, so
    that both sides add up to what can be crossed. Lined up by ``portfolio_id``, the
    orders of each side cover that amount without gaps. Each overlap of a buyer's part with a seller's is a
    deal; a security thus has fewer deals than orders. Deals under one unit of the base currency are left out.

    Running totals are made over ranges of orders, so a security that most portfolios trade
    is no burden for one task.
    """
    folder = run_folder(orders.sparkSession, "crossing")
    sides = block_orders(orders).filter(F.col("crossed") > 0).select("ticker", "buy", "sell", "crossed")
    buys = F.col("action") == "ADD"
    parts = (
        orders.filter(F.col("action").isin("ADD", "TRIM")).join(sides, "ticker")
        .select(
            "ticker", buys.alias("buys"), "portfolio_id",
            (F.abs("rebalance") * F.col("crossed") / F.when(buys, F.col("buy")).otherwise(F.col("sell"))).alias("part"),
        )
    )
    lined = running(
        in_ranges(parts, ["ticker", "buys", "portfolio_id"], f"{folder}/orders"),
        ["ticker", "buys"], ["portfolio_id"], {"end": ("sum", F.col("part"))}, f"{folder}/lined",
    )
    edges = lined.select("ticker", (F.col("end") - F.col("part")).alias("start"), "end", "buys", "portfolio_id")
    order = F.struct("start", "end", "portfolio_id")
    # At each start, the latest order of either side is the one whose turn it is.
    turns = running(
        in_ranges(edges, ["ticker", "start", "end", "portfolio_id"], f"{folder}/edges"),
        ["ticker"], ["start", "end", "portfolio_id"],
        {"buyer": ("max", F.when(F.col("buys"), order)), "seller": ("max", F.when(~F.col("buys"), order))}, f"{folder}/turns",
    )
    amount = F.least("buyer.end", "seller.end") - F.col("start")
    return turns.filter(F.col("buyer").isNotNull() & F.col("seller").isNotNull()).select(
        "ticker", F.col("buyer.portfolio_id").alias("buyer_id"), F.col("seller.portfolio_id").alias("seller_id"), amount.alias("amount")
    ).filter(F.col("amount") >= SMALLEST_DEAL)
