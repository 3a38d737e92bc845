"""Reports of the core chain agree with their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from folioscope.plans import queries as q
from folioscope.plans.queries_sql import SQL_BY_QUERY
from frames import diff_rows, duck, duck_rows, spark_rows

QUERIES = {
    **{name: getattr(q, name) for name in dir(q) if not name.startswith("_")},
}

KEY_LEN = {
    "holdings_ingest": 2,
    "latest_quotes": 1,
    "fx_rate_resolution": 1,
    "lot_valuation": 2,
    "position_consolidation": 2,
    "portfolio_totals": 1,
    "rebalance_orders": 2,
    "ledger_ingest": 2,
    "ledger_with_live": 2,
    "ledger_flows": 2,
    "twr_by_period": 2,
    "forward_filled_prices": 2,
    "prices_in_base_series": 3,
    "position_returns": 3,
    "price_pulse": 2,
    "symbol_universe": 1,
    "price_history_window": 2,
    "value_at_cost": 2,
    "contributed_capital": 1,
    "position_weights": 2,
    "position_notes": 3,
    "filter_positions": 2,
    "search_positions": 2,
    "watchlist_positions": 2,
    "untargeted_positions": 2,
    "position_facets": 3,
    "trim_candidates": 3,
    "add_candidates": 3,
    "near_stop": 3,
    "drift_ranking": 2,
    "rebalance_execution_plan": 4,
    "reporting_periods": 2,
    "twr_from_date": 1,
    "returns_matrix": 2,
    "performance_report": 2,
}


@pytest.mark.parametrize("name", sorted(SQL_BY_QUERY))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, which):
    import os

    tables = os.path.join(data_root, which)
    if not os.path.isdir(tables):
        pytest.skip(f"no {which} tables")
    df = QUERIES[name](spark, tables)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck(tables), SQL_BY_QUERY[name], cols)
    problems = diff_rows(got, want, KEY_LEN[name])
    assert not problems, problems[:5]
    assert len(got) == len(want)
