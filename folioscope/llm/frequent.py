"""The most frequent rows of a table of counts, in a number with a fixed bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, column: str, most: int) -> DataFrame:
    """The rows of ``counts`` with the highest values in ``column``, at most ``most`` of them.

    Values from a power of two on are kept, the lowest one that keeps few enough. So only a
    handful of totals reach the driver to choose it, and no task sends rows that are not kept.
    """
    totals = counts.groupBy(F.floor(F.log2(column)).cast("int").alias("power")).count().collect()
    least, kept = 62, 0
    for power, rows in sorted(((r.power, r["count"]) for r in totals), reverse=True):
        kept += rows
        if kept > most:
            break
        least = power
    return counts.filter(F.col(column) >= 1 << least)
