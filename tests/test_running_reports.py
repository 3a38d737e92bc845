"""Deals between investors, falls of accounts and price bars against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from folioscope.operators.crossing import cross_allocation
from folioscope.plans import queries
from folioscope.sources.tables import TICKS_SCHEMA
from folioscope.streaming.bars import TickBars


@pytest.fixture()
def many_ranges(spark):
    """Keep small ranges apart, so that one ticker or account spreads over several."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def deals(orders):
    """The first buyer buys from the first seller until one of them is done, and so on."""
    found = {}
    for ticker in {o[1] for o in orders}:
        buys = [[p, r] for p, t, a, r in sorted(orders) if t == ticker and a == "ADD"]
        sells = [[p, -r] for p, t, a, r in sorted(orders) if t == ticker and a == "TRIM"]
        buy, sell = sum(r for _, r in buys), sum(r for _, r in sells)
        for side, whole in ((buys, buy), (sells, sell)):
            for order in side:
                order[1] *= min(buy, sell) / whole
        while buys and sells:
            amount = min(buys[0][1], sells[0][1])
            if amount >= 1:
                found[ticker, buys[0][0], sells[0][0]] = amount
            for side in (buys, sells):
                side[0][1] -= amount
                if side[0][1] < 1e-6:
                    side.pop(0)
    return found


def test_orders_are_crossed_in_turn(spark, many_ranges):
    draw = random.Random(3)
    orders = [(p, "BIG", *draw.choice([("ADD", draw.uniform(1000, 9000)), ("TRIM", -draw.uniform(1000, 9000))])) for p in range(400)]
    orders += [(p, "ONE", "ADD", 5000.0) for p in range(5)]
    orders += [(1, "TWO", "TRIM", -3000.0), (2, "TWO", "ADD", 1500.0), (3, "TWO", "ADD", 1500.0), (4, "TWO", "HOLD", 900.0)]
    frame = spark.createDataFrame(orders, "portfolio_id long, ticker string, action string, rebalance double")
    found = {(r.ticker, r.buyer_id, r.seller_id): r.amount for r in cross_allocation(frame).collect()}
    assert found == pytest.approx(deals([o for o in orders if o[2] != "HOLD"]))
    assert found["TWO", 3, 1] == pytest.approx(1500) and not any(t == "ONE" for t, _, _ in found)


def falls(series):
    """Falls of one account, from (step, date, growth)."""
    found, index, high, peak, fall = [], 1.0, 1.0, None, None
    for step, date, growth in series:
        if growth is None:
            index, high, peak, fall = 1.0, 1.0, (step, date), None
            continue
        index *= growth
        if index < high * (1 - 1e-9):
            if fall is None:
                fall = [*peak, date, index / high, None]
                found.append(fall)
            elif index / high < fall[3] - 1e-9:
                fall[2:4] = date, index / high
            continue
        if fall is not None:
            fall[4], fall = date, None
        high, peak = max(high, index), (step, date)
    return {(p, d): (low, (depth - 1) * 100, back) for p, d, low, depth, back in found}


def test_bars_read_each_batch_once(spark, scratch):
    noon = dt.datetime(2025, 6, 30, 12)
    read = spark.sparkContext.accumulator(0)

    def counted(symbol):
        read.add(1)
        return symbol

    ticks = [(i, "A", noon + dt.timedelta(minutes=i), 1.0 + i, noon) for i in range(20)]
    batch = spark.createDataFrame(ticks + ticks[:5], TICKS_SCHEMA).withColumn("symbol", F.udf(counted)("symbol"))
    bars = TickBars(spark, scratch)
    bars.process_batch(batch, 0)
    assert read.value == 25
    assert sorted((r.open, r.close, r.ticks) for r in bars.read().collect()) == [(1.0 + i, 5.0 + i, 5) for i in range(0, 20, 5)]
