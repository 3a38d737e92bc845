"""Screens, rankings and groups on a few made-up rows, ties and nulls among them; expected values by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from folioscope.operators import market, performance, rebalance, valuation
from folioscope.policy import Policy

DAY = dt.date(2025, 6, 30)
LOTS = "portfolio_id long, row_seq long, row_kind string, ticker string, currency string, shares double, avg_cost double"


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def lots(spark):
    return spark.createDataFrame(
        [
            (1, 1, "security", "A", "USD", 2.0, 10.0), (1, 2, "security", "A", None, 1.0, 5.0), (1, 3, "security", "B", "AUD", 0.0, 7.0),
            (1, 4, "cash", "Cash", "JPY", 100.0, 1.0), (1, 5, "capital", "CAPITAL", "SEK", 50.0, 0.0), (2, 1, "security", "B", "USD", -1.0, 4.0),
        ],
        LOTS,
    )


def test_symbols_to_quote(lots):
    assert rows(market.symbol_universe(lots)) == {("A", "security"), ("B", "security"), ("AUDUSD=X", "fx"), ("AUDJPY=X", "fx")}


def test_price_history_has_a_year_of_held_symbols(spark, lots):
    days = [dt.date(2024, 6, 29), dt.date(2024, 6, 30), DAY, dt.date(2025, 7, 1)]
    prices = [("A", d, float(i)) for i, d in enumerate(days)]
    prices += [("A", DAY, 2.0), ("B", DAY, None), ("C", DAY, 1.0), ("AUDUSD=X", DAY, 0.7), ("AUDJPY=X", DAY, 90.0)]
    got = market.price_history_window(spark.createDataFrame(prices, "symbol string, price_date date, close double"), lots, Policy(as_of=DAY))
    # The pair of a currency held only as cash is not part of the history.
    assert rows(got.select("symbol", "price_date", "close")) == {("A", days[1], 1.0), ("A", DAY, 2.0), ("AUDUSD=X", DAY, 0.7)}


def test_value_at_cost(lots):
    got = valuation.value_at_cost(lots).select("portfolio_id", "row_seq", "mv", "cost", "price_missing")
    assert rows(got) == {(1, 1, 20.0, 20.0, True), (1, 2, 5.0, 5.0, True), (1, 3, 0.0, 0.0, True), (1, 4, 100.0, 100.0, False), (2, 1, -4.0, -4.0, True)}


@pytest.fixture(scope="module")
def orders(spark):
    """Two sales and two purchases of equal size, orders at the band, and positions without target, shares or role."""
    return spark.createDataFrame(
        [
            (1, "D", "Core", "AUD", "Tech", 300.0, 30.0, 5.0, 20.0, 10.0, -2000.0), (1, "C", "Core", "USD", "Tech", 300.0, 30.0, 5.0, 20.0, 10.0, -2000.0),
            (1, "B", "Growth", "USD", None, 0.0, 0.0, 0.0, 10.0, -10.0, 2000.0), (1, "A", None, None, None, 100.0, 10.0, -1.0, 20.0, -10.0, 2000.0),
            (1, "E", "Core", "AUD", "Food", 100.0, 10.0, 1.0, 5.0, 5.0, -1000.0), (1, "F", "Core", "AUD", "Food", 0.0, 0.0, 1.0, 5.0, -5.0, 1000.0),
            (1, "G", "Core", "AUD", "Food", 200.0, 20.0, 0.0, None, None, None), (1, "H", "Core", "AUD", "Food", 0.0, 0.0, 2.0, 0.0, 0.0, 0.0),
            (2, "A", "Core", "AUD", None, 50.0, 50.0, 1.0, 0.0, 50.0, -1500.0),
        ],
        "portfolio_id long, ticker string, role string, currency string, sector string, mv double, weight_pct double, shares double,"
        " target_pct double, drift_pct double, rebalance double",
    ).selectExpr("*", "rebalance as rebalance_native", "'-' as order_label", "1000.0D as denominator")


def test_watchlist_and_untargeted(orders):
    assert rows(rebalance.watchlist(orders).select("portfolio_id", "ticker")) == {(1, "A"), (1, "B")}
    assert rows(rebalance.untargeted(orders).select("portfolio_id", "ticker")) == {(1, "G")}


def test_facets_leave_out_nulls(orders):
    assert rows(rebalance.position_facets(orders)) == {
        (1, "role", "Core"), (1, "role", "Growth"), (1, "currency", "AUD"), (1, "currency", "USD"), (2, "role", "Core"), (2, "currency", "AUD"),
    }


def test_sales_and_purchases_beyond_the_band(orders):
    columns = ["portfolio_id", "rank", "ticker"]
    assert rows(rebalance.trim_candidates(orders).select(*columns)) == {(1, 1, "C"), (1, 2, "D"), (2, 1, "A")}
    assert rows(rebalance.add_candidates(orders).select(*columns)) == {(1, 1, "A"), (1, 2, "B")}


def test_drift_ranks(orders):
    got = rebalance.drift_ranking(orders).filter("portfolio_id = 1").select("ticker", "abs_rank", "signed_rank")
    assert rows(got) == {
        ("A", 1, 1), ("B", 2, 2), ("C", 3, 6), ("D", 4, 7), ("E", 5, 5), ("F", 6, 3), ("H", 7, 4), ("G", 8, None),
    }


def test_near_stop_takes_those_below_the_limit(spark):
    positions = spark.createDataFrame(
        [(1, "B", 10.0, 9.5, 5.0), (1, "A", 20.0, 19.0, 5.0), (1, "C", 10.0, 12.0, -20.0), (1, "D", 10.0, 9.0, 10.0), (1, "E", 10.0, None, None)],
        "portfolio_id long, ticker string, price double, stop_price double, stop_dist_pct double",
    )
    assert rows(rebalance.near_stop(positions).select("rank", "ticker")) == {(1, "C"), (2, "A"), (3, "B")}


def test_returns_side_by_side(spark):
    returns = spark.createDataFrame(
        [(1, "A", p, float(i)) for i, p in enumerate(performance.PRICE_PERIODS)] + [(2, "A", "YTD", -3.0)],
        "portfolio_id long, ticker string, period string, return_pct double",
    )
    assert rows(performance.returns_matrix(returns)) == {(1, "A", 0.0, 1.0, 2.0, 3.0, 4.0), (2, "A", None, None, None, -3.0, None)}


def test_returns_and_pulse_across_gaps_and_currencies(spark):
    """A has a gap, U trades in USD, whose rate is missing on the last day and 0 on another; N is never quoted."""
    day = {n: dt.date(2025, 6, n) for n in (2, 3, 27, 30)}
    closes = [
        ("A", day[2], 10.0), ("A", day[30], 12.0), ("U", day[2], 10.0), ("U", day[3], 10.0), ("U", day[27], 14.0), ("U", day[30], 21.0),
        ("AUDUSD=X", day[2], 0.5), ("AUDUSD=X", day[3], 0.0), ("AUDUSD=X", day[27], 0.7),
    ]
    filled = market.forward_filled_prices(spark.createDataFrame(closes, "symbol string, price_date date, close double"), Policy(as_of=DAY))
    assert rows(filled.filter("symbol = 'A'")) == {("A", day[2], 10.0), ("A", day[3], 10.0), ("A", day[27], 10.0), ("A", day[30], 12.0)}
    positions = spark.createDataFrame(
        [(1, "A", None, 300.0), (1, "U", "USD", 100.0), (1, "N", "AUD", 100.0), (2, "N", "AUD", 5.0)],
        "portfolio_id long, ticker string, currency string, mv double",
    )
    base = performance.prices_in_base(filled, performance.instrument_pairs(positions))
    assert rows(base.filter("ticker = 'U'")) == {("U", "USD", day[2], 20.0), ("U", "USD", day[27], 14.0 / 0.7), ("U", "USD", day[30], 21.0 / 0.7)}
    returns = performance.instrument_returns(base, Policy(as_of=DAY))
    got = {(r.portfolio_id, r.ticker, r.period): round(r.return_pct, 9) for r in performance.position_returns(positions, returns).collect()}
    assert got == {(1, t, p): want for t, want in (("A", 20.0), ("U", 50.0)) for p in performance.PRICE_PERIODS}
    totals = spark.createDataFrame([(1, 500.0), (2, 5.0), (3, 0.0)], "portfolio_id long, equity double")
    pulse = {tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in performance.price_pulse(positions, totals, returns).collect()}
    assert pulse == {(i, p, *want) for i, want in ((1, (27.5, 80.0)), (2, (None, 0.0))) for p in performance.PRICE_PERIODS}
