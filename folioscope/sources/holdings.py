"""Holdings sheet ingest: latest export per portfolio, cleaned and typed lots.

A holdings sheet is exported as text; one portfolio may be exported several
times and a whole export may be delivered twice. The current lots of a
portfolio are the lines of its latest export, each counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.exprs import clean_text, parse_decimal
from folioscope.policy import DEFAULT_POLICY, Policy
from folioscope.sources.tables import HOLDINGS_RAW_SCHEMA, HOLDINGS_REQUIRED, conform

# Sentinel tickers, compared exactly (case matters).
CAPITAL_TICKER = "CAPITAL"
CASH_TICKER = "Cash"

LOT_COLUMNS = [
    "portfolio_id",
    "row_seq",
    "row_kind",
    "ticker",
    "name",
    "platform",
    "currency",
    "shares",
    "avg_cost",
    "target_weight",
    "stop_price",
    "role",
    "sector",
]


def export_flags(raw: DataFrame) -> DataFrame:
    """One row per portfolio: its latest export and whether that export fills stop_price.

    Two map-side-combined aggregates (per export, then per portfolio), so a
    portfolio or an export with a huge number of lines is reduced before
    any shuffle instead of landing whole in one task.
    """
    per_export = raw.groupBy("portfolio_id", "exported_at").agg(
        F.max(F.col("stop_price").isNotNull()).alias("has_stop_column")
    )
    latest = F.max_by(F.struct("exported_at", "has_stop_column"), F.col("exported_at"))
    return per_export.groupBy("portfolio_id").agg(latest.alias("_e")).select(
        "portfolio_id", "_e.exported_at", "_e.has_stop_column"
    )


def latest_export(raw: DataFrame) -> DataFrame:
    """Lines of each portfolio's latest export, redelivered lines counted once.

    Older exports go first, by a join with one row per portfolio that is broadcast while it is
    small, so their texts are not shuffled. Lines equal in (portfolio_id, exported_at, row_seq) are
    whole copies; a hash ``distinct`` over the whole line then removes them, which spreads
    a portfolio with very many lines over all tasks. Adds ``has_stop_column``.
    """
    return raw.join(export_flags(raw), ["portfolio_id", "exported_at"]).distinct()


def target_fraction(c, honour_percent_sign: bool = False):
    """Target weight as a fraction: ``%`` dropped, divided by 100 when above 1."""
    raw = F.col(c) if isinstance(c, str) else c
    v = parse_decimal(raw, remove="%")
    if honour_percent_sign:
        return F.when(raw.contains("%"), v / 100).when(v > 1, v / 100).otherwise(v)
    return F.when(v > 1, v / 100).otherwise(v)


def clean_lines(lines: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Clean text and numbers of raw sheet lines and classify each row.

    Expects ``has_stop_column`` from :func:`latest_export`. Keeps
    ``exported_at`` and every line, null tickers included; callers split
    those off. The stop level comes from ``stop_price`` when any line of the
    same export fills that column, else from ``stop_loss_price``.
    """
    tokens = policy.empty_text_tokens

    def text(c):
        return clean_text(c, tokens)

    ticker = text("ticker")
    shares = F.coalesce(parse_decimal("shares"), F.lit(0.0))
    avg_cost = F.coalesce(parse_decimal("avg_cost"), F.lit(0.0))
    stop = F.when(F.col("has_stop_column"), parse_decimal("stop_price")).otherwise(
        parse_decimal("stop_loss_price")
    )
    cleaned = lines.select(
        "portfolio_id",
        "row_seq",
        "exported_at",
        ticker.alias("ticker"),
        text("name").alias("name"),
        text("platform").alias("platform"),
        text("currency").alias("currency"),
        shares.alias("shares"),
        avg_cost.alias("avg_cost"),
        target_fraction("target_weight", policy.honour_percent_sign).alias("target_weight"),
        stop.alias("stop_price"),
        text("strategy_role").alias("role"),
        text("sector").alias("sector"),
    )
    kind = (
        F.when(F.col("ticker") == CAPITAL_TICKER, "capital")
        .when(F.col("ticker") == CASH_TICKER, "cash")
        .otherwise("security")
    )
    return cleaned.withColumn("row_kind", kind)


def ingest_holdings(raw: DataFrame, policy: Policy = DEFAULT_POLICY, with_exported_at: bool = False):
    """Return ``(lots, quarantine)`` from raw holdings exports.

    ``lots`` holds one typed row per kept line of each portfolio's latest
    export; ``quarantine`` the lines of those exports dropped for a null ticker.
    """
    raw = conform(raw, HOLDINGS_RAW_SCHEMA, HOLDINGS_REQUIRED)
    cleaned = clean_lines(latest_export(raw), policy)
    cols = LOT_COLUMNS[:2] + (["exported_at"] if with_exported_at else []) + LOT_COLUMNS[2:]
    lots = cleaned.filter(F.col("ticker").isNotNull()).select(*cols)
    quarantine = cleaned.filter(F.col("ticker").isNull()).select(
        "portfolio_id", "row_seq", "exported_at", F.lit("null ticker").alias("reason")
    )
    return lots, quarantine


def current_lots(raw: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Typed current lots (see :func:`ingest_holdings`)."""
    return ingest_holdings(raw, policy)[0]


def write_holdings_ingest(raw: DataFrame, out_dir: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write ``<out_dir>/lots`` and ``<out_dir>/quarantine``; return the lots table.

    The cleaned lines are computed once (kept while both tables are written)
    and each table is written with overwrite, so rerunning on the same input
    leaves both unchanged.
    """
    import os

    from pyspark import StorageLevel

    raw = conform(raw, HOLDINGS_RAW_SCHEMA, HOLDINGS_REQUIRED)
    cleaned = clean_lines(latest_export(raw), policy).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cleaned.filter(F.col("ticker").isNull()).select(
            "portfolio_id", "row_seq", "exported_at", F.lit("null ticker").alias("reason")
        ).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        lots_path = os.path.join(out_dir, "lots")
        cleaned.filter(F.col("ticker").isNotNull()).select(*LOT_COLUMNS).write.mode(
            "overwrite"
        ).parquet(lots_path)
    finally:
        cleaned.unpersist()
    return raw.sparkSession.read.parquet(lots_path)
