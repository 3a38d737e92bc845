"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Row bounds below which a dimension table is broadcast to every executor.
# Above them the join stays a shuffle join, where adaptive execution splits
# skewed keys.
SMALL_TABLE_ROWS = 100_000
QUOTE_TABLE_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows now.

    The row count is the proof of size: nothing is broadcast on faith, and
    nothing is remembered, so a table that has grown or changed since the last
    call is counted and read anew. Above the bound ``df`` comes back unhinted.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def rank_within(partition_cols, order_cols):
    """``row_number()`` over a per-key window, as an int rank from 1."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return F.row_number().over(w).cast("int")
