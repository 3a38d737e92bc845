"""Account-history ledger ingest: parse snapshot dates and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioscope.functions.exprs import parse_decimal, parse_iso_date
from folioscope.sources.tables import LEDGER_RAW_SCHEMA, LEDGER_REQUIRED, conform

SNAPSHOT_COLUMNS = ["portfolio_id", "row_seq", "snap_date", "total_value", "capital"]


def parse_ledger(raw: DataFrame) -> DataFrame:
    """Typed ledger lines, one per (portfolio_id, row_seq), with a drop reason.

    Dates must be ISO ``yyyy-mm-dd`` after trimming; amounts plain decimals
    after trimming and removing thousands commas (an exponent is allowed, as in
    1.0063e+06; currency signs are not). ``reason`` is null for a usable line.
    """
    raw = conform(raw, LEDGER_RAW_SCHEMA, LEDGER_REQUIRED)
    # Lines equal in (portfolio_id, row_seq) are whole copies.
    parsed = raw.distinct().select(
        "portfolio_id",
        "row_seq",
        parse_iso_date("snap_date").alias("snap_date"),
        parse_decimal("total_value", trim=True).alias("total_value"),
        parse_decimal("capital", trim=True).alias("capital"),
        F.col("snap_date").alias("raw_snap_date"),
        F.col("total_value").alias("raw_total_value"),
        F.col("capital").alias("raw_capital"),
    )
    reason = (
        F.when(F.col("snap_date").isNull(), "invalid snap_date")
        .when(F.col("total_value").isNull(), "invalid total_value")
        .when(F.col("capital").isNull(), "invalid capital")
    )
    return parsed.withColumn("reason", reason)


def ingest_ledger(raw: DataFrame):
    """Return ``(snapshots, quarantine)`` from raw ledger lines."""
    parsed = parse_ledger(raw)
    snapshots = parsed.filter(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS)
    quarantine = parsed.filter(F.col("reason").isNotNull()).select(
        "portfolio_id", "row_seq", "raw_snap_date", "raw_total_value", "raw_capital", "reason"
    )
    return snapshots, quarantine


def snapshots(raw: DataFrame) -> DataFrame:
    """Usable ledger snapshots (see :func:`ingest_ledger`)."""
    return ingest_ledger(raw)[0]


def write_ledger_ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/snapshots`` and ``<out_dir>/quarantine``; return the snapshots.

    Parsed lines are computed once for both tables; each is written with
    overwrite, so rerunning on the same input leaves them unchanged.
    """
    import os

    from pyspark import StorageLevel

    parsed = parse_ledger(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parsed.filter(F.col("reason").isNotNull()).select(
            "portfolio_id", "row_seq", "raw_snap_date", "raw_total_value", "raw_capital", "reason"
        ).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        path = os.path.join(out_dir, "snapshots")
        parsed.filter(F.col("reason").isNull()).select(*SNAPSHOT_COLUMNS).write.mode(
            "overwrite"
        ).parquet(path)
    finally:
        parsed.unpersist()
    return raw.sparkSession.read.parquet(path)
