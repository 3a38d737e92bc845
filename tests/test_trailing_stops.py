"""Trailing stops against a plain loop. All quotes and positions are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from folioscope.operators.history import open_positions
from folioscope.sources.tables import TICKS_SCHEMA
from folioscope.streaming.trailing import TrailingStops, falls, span_start, ticks_since, turning_points

START = dt.datetime(2025, 6, 23)
PRICES = "symbol string, price_date date, close double"


def quotes(seed: int) -> list[tuple]:
    """Two days of a price that wanders widely, with equal times, bad prices and copies."""
    draw, price, rows = random.Random(seed), 100.0, []
    for i in range(900):
        price = max(20.0, price * draw.choice([0.96, 0.98, 1.0, 1.0, 1.02, 1.04]))
        ts = START + dt.timedelta(minutes=3 * (i // 2) + draw.choice([0, 60]))
        rows.append((i, "AB"[i % 3 == 0], ts, draw.choice([price] * 30 + [None, 0.0]), ts))
    return rows + rows[::50]


def plain_alerts(ticks: list[tuple], positions: list[tuple], closes: list[tuple]) -> set[tuple]:
    found = set()
    for portfolio, ticker, opened in positions:
        high = max([c for s, d, c in closes if s == ticker and c and opened.date() <= d < START.date()], default=0.0)
        raised = False
        for number, _, ts, price, _ in sorted({t for t in ticks if t[1] == ticker and t[3] and t[2] >= opened}, key=lambda t: (t[2], t[0])):
            if price > high:
                high, raised = price, False
            elif price <= high * 0.9 * (1 + 1e-9) and not raised:
                found.add((portfolio, ticker, number, ts, price, high))
                raised = True
    return found


@pytest.mark.parametrize("batches", [1, 3])
def test_alerts_equal_a_plain_loop(spark, scratch, batches):
    ticks = quotes(batches)
    days = [dt.date(2025, 6, d) for d in (16, 18, 20, 24)]
    closes = [("A", d, c) for d, c in zip(days, (160.0, 150.0, 90.0, 999.0), strict=True)] + [("B", days[0], None)]
    opened = [dt.datetime(2025, 6, 10), dt.datetime(2025, 6, 17, 23), dt.datetime(2025, 6, 21), START + dt.timedelta(hours=5, minutes=20), START + dt.timedelta(hours=9)]
    positions = [(i, t, o) for i, o in enumerate(opened) for t in "AB"] + [(9, "C", opened[0])]
    held = spark.createDataFrame(positions, "portfolio_id long, ticker string, opened timestamp")
    random.Random(7).shuffle(ticks)
    prices = spark.createDataFrame(closes, PRICES)
    for number in range(batches):
        job = TrailingStops(spark, scratch, held, prices, compact_every=2)  # a new object, as after a restart
        batch = spark.createDataFrame(ticks[number::batches], TICKS_SCHEMA)
        job.process_batch(batch, number)
    job.process_batch(batch, number)
    want = plain_alerts(ticks, positions, closes)
    got = [tuple(r) for r in job.read().collect()]
    assert len(want) > 20 and len(got) == len(set(got)) and set(got) == want


def test_positions_opened_in_a_busy_hour_take_few_ticks(spark):
    draw, price, ticks = random.Random(3), 100.0, []
    for i in range(20_000):
        price = min(300.0, max(20.0, price * draw.choice([0.98, 0.99, 1.0, 1.01, 1.02])))
        ts = START + dt.timedelta(hours=5, milliseconds=180 * i)
        ticks.append((i, "A", ts, price, ts))
    after = [0, 1, 60, 61.5, 600, 725.04, 1800, 3599.9, 3600] + [draw.uniform(0, 3600) for _ in range(31)]
    opened = [START + dt.timedelta(hours=5, seconds=s) for s in after]
    watches = spark.createDataFrame([("A", o, 0.0) for o in opened], "symbol string, since timestamp, first_high double")
    landed = spark.createDataFrame(ticks, TICKS_SCHEMA).drop("received_at").withColumn("hour", span_start("hour"))
    taken = ticks_since(watches, turning_points(landed, ["symbol", "hour"]), landed).persist()
    found = falls(taken, ["symbol", "since", "first_high"]).filter("fall")
    got = [(opened.index(r.since), "A", r.tick_id, r.ts, r.price, r.high) for r in found.collect()]
    want = plain_alerts(ticks, [(i, "A", o) for i, o in enumerate(opened)], [])
    assert len(want) > 100 and len(got) == len(want) and set(got) == want
    left = sum(t[2] >= o for t in ticks for o in opened)
    assert 5 * taken.count() < left


def test_falls_take_one_sort(spark):
    ticks = spark.createDataFrame(quotes(1), TICKS_SCHEMA)
    for found in (falls(ticks, ["symbol"]), turning_points(ticks, ["symbol"])):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and plan.count("Sort [") == 1


def test_a_wider_limit_takes_back_alerts(spark, scratch):
    held = spark.createDataFrame([(1, "A", START)], "portfolio_id long, ticker string, opened timestamp")
    closes = spark.createDataFrame([], PRICES)
    ticks = [(i, "A", START + dt.timedelta(minutes=i), price, START) for i, price in enumerate((100.0, 89.0, 95.0))]
    job = TrailingStops(spark, scratch, held, closes)
    job.process_batch(spark.createDataFrame(ticks[:2], TICKS_SCHEMA), 0)
    assert [r.tick_id for r in job.read().collect()] == [1]
    job = TrailingStops(spark, scratch, held, closes, pct=20.0)
    job.process_batch(spark.createDataFrame(ticks[2:], TICKS_SCHEMA), 1)
    assert job.read().isEmpty()


def test_a_position_is_open_since_every_export_lists_it(spark):
    first, second, third = (dt.datetime(2025, m, 1) for m in (1, 2, 3))
    raw = spark.createDataFrame(
        [
            (1, first, 1, "A", "1"), (1, second, 1, " A", "2"), (1, third, 1, "A", "3"), (1, third, 2, "A", "4"),
            (1, first, 2, "B", "1"), (1, third, 3, "B", "1"),  # missing in between
            (1, second, 2, "C", "1"), (1, third, 4, "D", "0"), (1, third, 5, "Cash", "9"), (1, third, 6, None, "9"),
        ],
        "portfolio_id long, exported_at timestamp, row_seq long, ticker string, shares string",
    )
    assert {tuple(r) for r in open_positions(raw).collect()} == {(1, "A", first, 7.0), (1, "B", third, 1.0)}
