"""Consolidation of lots into positions, and position weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.exprs import first_non_null, ratio, ratio_pct, region

POSITION_COLUMNS = [
    "portfolio_id",
    "ticker",
    "name",
    "role",
    "sector",
    "currency",
    "platforms",
    "target_weight",
    "shares",
    "native_cost",
    "avg_cost_native",
    "price",
    "day_pct",
    "mv",
    "cost",
    "pnl",
    "pnl_pct",
    "stop_price",
    "stop_dist_pct",
    "price_missing",
    "region",
    "high_beta",
]


def consolidate_positions(valued_all: DataFrame, high_beta: DataFrame) -> DataFrame:
    """One position per (portfolio_id, ticker) from the valued security lots.

    Descriptive columns take the first non-null value in sheet order, column
    by column; platforms are the sorted distinct names joined by `` + ``;
    money and shares are summed, price and day change averaged over lots,
    the stop is the highest, and a position misses a price if any lot does.
    Sums, means and extremes combine map-side before the shuffle on
    (portfolio_id, ticker), so a portfolio with very many lots is reduced
    before it moves.
    ``high_beta`` (one column, ticker, each listed once) should come as a
    size-checked broadcast dimension.
    """
    sec = valued_all.filter(F.col("row_kind") == "security")
    grouped = sec.groupBy("portfolio_id", "ticker").agg(
        first_non_null("name", "row_seq").alias("name"),
        first_non_null("role", "row_seq").alias("role"),
        first_non_null("sector", "row_seq").alias("sector"),
        first_non_null("currency", "row_seq").alias("currency"),
        first_non_null("target_weight", "row_seq").alias("target_weight"),
        F.array_join(F.array_sort(F.collect_set("platform")), " + ").alias("platforms"),
        F.sum("shares").alias("shares"),
        F.sum(F.col("shares") * F.col("avg_cost")).alias("native_cost"),
        F.sum("mv").alias("mv"),
        F.sum("cost").alias("cost"),
        F.sum("pnl").alias("pnl"),
        F.avg("price").alias("price"),
        F.avg("day_pct").alias("day_pct"),
        F.max("stop_price").alias("stop_price"),
        F.bool_or("price_missing").alias("price_missing"),
    )
    beta = high_beta.withColumnRenamed("ticker", "_hb")
    stop_ok = (F.col("price") > 0) & (F.col("stop_price") > 0)
    return (
        grouped.join(beta, F.col("ticker") == F.col("_hb"), "left")
        .withColumns(
            {
                "avg_cost_native": ratio("native_cost", "shares", default=None),
                "pnl_pct": ratio_pct("pnl", "cost"),
                "stop_dist_pct": F.when(
                    stop_ok, (F.col("price") - F.col("stop_price")) / F.col("price") * 100
                ),
                "region": region("ticker", "currency"),
                "high_beta": F.col("_hb").isNotNull(),
            }
        )
        .select(*POSITION_COLUMNS)
    )


def position_weights(positions: DataFrame, totals: DataFrame, basis: str = "total") -> DataFrame:
    """Weight of each position against the portfolio's denominator.

    The denominator is total value on the ``total`` basis and equity on the
    ``invested`` basis; weight_pct is 0 when it is 0 or below. Keeps every
    position column and adds basis, denominator and weight_pct.
    """
    if basis not in ("total", "invested"):
        raise ValueError(f"basis must be 'total' or 'invested', not {basis!r}")
    den_col = "total" if basis == "total" else "equity"
    t = totals.select("portfolio_id", F.col(den_col).alias("denominator"))
    return positions.join(t, "portfolio_id").withColumns(
        {
            "basis": F.lit(basis),
            "weight_pct": ratio_pct("mv", "denominator"),
        }
    )
