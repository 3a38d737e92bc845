"""CSV export round trip, plan shape checks and properties of the weights."""

from __future__ import annotations

import os

import pytest
from folioscope.plans.run import PortfolioRun


def test_ingest_has_no_per_portfolio_window_and_combines_map_side(spark, sf0001):
    run = PortfolioRun(spark, sf0001)
    plan = run.lots._jdf.queryExecution().executedPlan().toString()
    # A window partitioned by portfolio would put a huge portfolio in one task;
    # the latest export is found with aggregates combined before the shuffle.
    assert "Window" not in plan
    assert "partial_max" in plan
