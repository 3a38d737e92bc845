"""Replaced inputs are read anew, and stopped jobs continue without loss."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from folioscope.operators.market import quote_calendar
from folioscope.plans import queries
from folioscope.plans.storage import BatchLog, fold_latest
from folioscope.sources.tables import TICKS_SCHEMA


def _ticks(spark, folder, *files):
    """Write each list of (id, price) as a file of made-up ticks and stream the folder."""
    at = dt.datetime(2025, 6, 30, 15)
    for n, rows in enumerate(files):
        frame = spark.createDataFrame([(i, "AAA", at, p, at) for i, p in rows], TICKS_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(os.path.join(folder, "feed"))
    os.makedirs(os.path.join(folder, "feed"), exist_ok=True)
    return spark.readStream.schema(TICKS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "feed"))


def test_an_unfinished_batch_is_not_read(spark, scratch):
    log = BatchLog(spark, scratch)
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    log.write(spark.createDataFrame([("a", 2), ("b", 2)], "k string, v int"), 1)
    os.remove(os.path.join(scratch, "log", "batch_id=1", "attempt=0", "_SUCCESS"))
    assert {r.v for r in log.latest(["k"], ["v"]).collect()} == {1}
    log.write(spark.createDataFrame([("a", 2), ("b", 2)], "k string, v int"), 1)
    assert {r.v for r in log.latest(["k"], ["v"]).collect()} == {2}


def test_folders_stay_bounded(spark, scratch):
    log = BatchLog(spark, scratch, fold=lambda d: fold_latest(d, ["k"], ["v"]), compact_every=2)
    for batch in range(12):
        log.write(spark.createDataFrame([("a", batch), (str(batch), 0)], "k string, v int"), batch)
    attempts = [d for d, _, _ in os.walk(scratch) if os.path.basename(d).startswith("attempt=")]
    assert len(attempts) <= 7
    assert {r.k: r.v for r in log.latest(["k"], ["v"]).collect()} == {"a": 11} | {str(b): 0 for b in range(12)}


def test_quote_dates_are_found_across_a_long_gap(spark):
    days = [dt.date(2025, 6, 30), dt.date(2025, 6, 27), dt.date(2025, 1, 3), dt.date(2024, 12, 2), dt.date(2024, 3, 1), dt.date(2024, 2, 1)]
    prices = spark.createDataFrame([("AAA", d, 1.0) for d in days], "symbol string, price_date date, close double")
    assert quote_calendar(prices) == days[:5]


def test_reports_take_parameters(spark, sf0001):
    found = queries.search_positions(spark, sf0001, pattern="zzz-no-such-name")
    assert found.isEmpty()
    roles = {r.role for r in queries.filter_positions(spark, sf0001, role="Growth").collect()}
    assert roles == {"Growth"}
    assert {r.basis for r in queries.position_weights(spark, sf0001, "invested").select("basis").distinct().collect()} == {"invested"}
    late = queries.twr_from_date(spark, sf0001, dt.date(2025, 6, 1)).count()
    assert late <= queries.twr_from_date(spark, sf0001).count()
