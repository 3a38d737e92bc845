"""What changed between a portfolio's sheet exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioscope.functions.exprs import clean_text, parse_decimal
from folioscope.policy import DEFAULT_POLICY, Policy
from folioscope.sources.holdings import CAPITAL_TICKER, CASH_TICKER

# Share counts closer than this are the same.
SAME_SHARES = 1e-6


def holdings_changes(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Positions opened, closed, increased or reduced from one export to the next.

    ``raw`` holds sheet lines of any number of exports, in any order. Every export is
    compared with the portfolio's export before it; the first has nothing to
    compare with. A ticker that only one of the two lists was OPENED or CLOSED,
    even with 0 shares; an unchanged share count gives no row.

    Each export's position counts once as the new state and once as the old state of
    the export after it, so one aggregate by ticker compares them without a join of exports.
    """
    lines = raw.select("portfolio_id", "exported_at", "row_seq", "ticker", "shares").distinct()
    order = Window.partitionBy("portfolio_id").orderBy("exported_at")
    exports = (
        lines.select("portfolio_id", "exported_at")
        .distinct()
        .withColumns({"before": F.lag("exported_at").over(order), "after": F.lead("exported_at").over(order)})
    )
    held = (
        lines.withColumn("ticker", clean_text("ticker", policy.empty_text_tokens))
        .filter(~F.col("ticker").isin(CAPITAL_TICKER, CASH_TICKER))
        .groupBy("portfolio_id", "exported_at", "ticker")
        .agg(F.sum(F.coalesce(parse_decimal("shares"), F.lit(0.0))).alias("held"))
        .join(exports, ["portfolio_id", "exported_at"])
    )
    nothing = F.lit(None).cast("double")
    sides = F.array(
        F.struct(F.col("exported_at").alias("later"), F.col("before").alias("earlier"), F.col("held").alias("now"), nothing.alias("then")),
        F.struct(F.col("after").alias("later"), F.col("exported_at").alias("earlier"), nothing.alias("now"), F.col("held").alias("then")),
    )
    compared = (
        held.select("portfolio_id", "ticker", F.inline(sides))
        .filter("later is not null and earlier is not null")
        .groupBy("portfolio_id", "later", "earlier", "ticker")
        .agg(F.max("now").alias("now"), F.max("then").alias("then"))
    )
    change = F.coalesce("now", F.lit(0.0)) - F.coalesce("then", F.lit(0.0))
    kind = (
        F.when(F.col("then").isNull(), "OPENED")
        .when(F.col("now").isNull(), "CLOSED")
        .when(change > SAME_SHARES, "INCREASED")
        .when(change < -SAME_SHARES, "REDUCED")
    )
    return compared.select(
        "portfolio_id",
        F.col("later").alias("exported_at"),
        F.col("earlier").alias("prev_exported_at"),
        "ticker",
        F.coalesce("then", F.lit(0.0)).alias("prev_shares"),
        F.coalesce("now", F.lit(0.0)).alias("shares"),
        change.alias("change"),
        kind.alias("change_type"),
    ).filter("change_type is not null")


def open_positions(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Securities held now, with the export since which every export lists them.

    ``portfolio_id, ticker, opened, shares`` of each portfolio's latest export, shares above 0. A ticker that was
    missing from one export counts as opened anew in the next.
    """
    lines = raw.select("portfolio_id", "exported_at", "row_seq", "ticker", "shares").distinct()
    newest_first = Window.partitionBy("portfolio_id").orderBy(F.desc("exported_at"))
    exports = lines.select("portfolio_id", "exported_at").distinct().withColumn("back", F.row_number().over(newest_first))
    listed = Window.partitionBy("portfolio_id", "ticker").orderBy("back")
    return (
        lines.withColumn("ticker", clean_text("ticker", policy.empty_text_tokens))
        .filter(~F.col("ticker").isin(CAPITAL_TICKER, CASH_TICKER))
        .groupBy("portfolio_id", "exported_at", "ticker")
        .agg(F.sum(F.coalesce(parse_decimal("shares"), F.lit(0.0))).alias("shares"))
        .join(exports, ["portfolio_id", "exported_at"])
        .withColumn("nth", F.row_number().over(listed))
        .filter("nth = back")
        .groupBy("portfolio_id", "ticker")
        .agg(F.min("exported_at").alias("opened"), F.max_by("shares", "exported_at").alias("shares"))
        .filter("shares > 0")
    )
