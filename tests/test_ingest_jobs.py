"""Ingest jobs write their tables idempotently and quarantine what they drop."""

from __future__ import annotations

import os

from folioscope.sources.holdings import write_holdings_ingest
from folioscope.sources.ledger import write_ledger_ingest
from folioscope.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_holdings_ingest_rerun_leaves_tables_unchanged(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "holdings")
    first = _rows(write_holdings_ingest(raw, scratch))
    quarantine = _rows(spark.read.parquet(os.path.join(scratch, "quarantine")))
    second = _rows(write_holdings_ingest(raw, scratch))
    assert first == second
    assert quarantine == _rows(spark.read.parquet(os.path.join(scratch, "quarantine")))
    keys = [(r[0], r[1]) for r in first]
    assert len(keys) == len(set(keys))


def test_ledger_ingest_quarantines_every_dropped_line(spark, odd_dir, scratch):
    raw = read_table(spark, odd_dir, "ledger")
    kept = write_ledger_ingest(raw, scratch)
    dropped = spark.read.parquet(os.path.join(scratch, "quarantine"))
    distinct_lines = raw.select("portfolio_id", "row_seq").distinct().count()
    assert kept.count() + dropped.count() == distinct_lines
    assert dropped.filter("reason IS NULL").count() == 0
