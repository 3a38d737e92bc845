"""Monthly statements on made-up account histories, and against the totals report."""

from __future__ import annotations

import datetime as dt

import pytest

from folioscope.operators.statements import account_statements
from folioscope.plans import queries
from folioscope.plans.run import PortfolioRun


def test_statements_by_hand(spark):
    series = [
        (1, 1, dt.date(2025, 1, 5), 100.0, 100.0), (1, 2, dt.date(2025, 1, 31), 110.0, 100.0),
        (1, 3, dt.date(2025, 3, 1), 242.0, 210.0), (1, 4, dt.date(2025, 3, 1), 121.0, 89.0),  # no entry in February
        (2, 1, dt.date(2025, 3, 1), 50.0, 40.0), (2, 2, dt.date(2025, 4, 1), 10.0, -20.0), (2, 3, dt.date(2025, 4, 2), 11.0, -20.0),
    ]
    got = account_statements(spark.createDataFrame(series, "portfolio_id long, step int, snap_date date, total_value double, capital double"))
    found = {tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in got.collect()}
    assert found == {
        (1, dt.date(2025, 1, 1), 0.0, 100.0, 10.0, 110.0, 10.0),
        (1, dt.date(2025, 3, 1), 110.0, -11.0, 22.0, 121.0, 10.0),
        (2, dt.date(2025, 3, 1), 0.0, 40.0, 10.0, 50.0, None),
        (2, dt.date(2025, 4, 1), 50.0, -60.0, 21.0, 11.0, None),  # more was withdrawn than there was
    }


def test_statements_add_up_to_the_totals(spark, odd_dir):
    sums = queries.account_statements(spark, odd_dir).groupBy("portfolio_id").sum("paid_in", "gain")
    totals = PortfolioRun(spark, odd_dir).totals.select("portfolio_id", "capital", "lifetime_pnl")
    both = sums.join(totals, "portfolio_id").collect()
    assert both
    for _, paid_in, gain, capital, pnl in both:
        assert paid_in == pytest.approx(capital, abs=1e-4) and gain == pytest.approx(pnl, abs=1e-4)
