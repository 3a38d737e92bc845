"""One small hand-checked portfolio run through every report.

The holdings sheet, ledger and closes below are made up for the test; the
expected figures are worked out by hand from the documented rules.
"""

from __future__ import annotations

import datetime as dt

import pytest
from folioscope.operators import market
from folioscope.operators import performance as perf
from folioscope.operators import rebalance as reb
from folioscope.plans.run import PortfolioRun
from folioscope.policy import Policy

AS_OF = dt.date(2024, 5, 15)
EXPORTED = dt.datetime(2024, 5, 15, 8, 0, 0)

HOLDINGS_COLUMNS = (
    "portfolio_id exported_at row_seq ticker name platform currency shares avg_cost "
    "target_weight strategy_role sector stop_price stop_loss_price"
).split()

# ticker, name, platform, currency, shares, avg_cost, target, role, sector, stop
SHEET = [
    ("CAPITAL", "", "", "", "80,000", "", "", "", "", ""),
    ("Cash", "", "North", "AUD", "6,000", "1", "", "", "", ""),
    ("Cash", "", "South", "USD", "2,000", "", "", "", "", ""),
    ("AAA", "", "North", "USD", "100", "80", "", "Core", "Tech", "90"),
    (" AAA ", "Alpha", "South", "USD", "100", "100", "35%", "Growth", "Tech", "96"),
    ("BBB.AX", "Beta", "North", "", "1,000", "25", "0.35", "Core", "Banks", "27.6"),
    ("CCC.T", "Gamma", "South", "JPY", "500", "4,000", "15", "Growth", "Parts", ""),
    ("DDD", "Delta", "North", "USD", "40", "50", "", "", "", ""),
    ("DDD", "Delta", "North", "USD", "5", "50", "", "", "", ""),
    ("EEE", "Epsilon", "South", "EUR", "10", "30.5", "1%", "Tactical", "Energy", ""),
    ("FFF", "Phi", "North", "USD", "oops", "", "5%", "Growth", "Tech", ""),
    ("", "orphan", "North", "USD", "1", "1", "", "", "", ""),
]

LEDGER = [
    ("2024-03-31", "66,000", "60,000"),
    ("2023-12-31", "50,000", "50,000"),
    ("2024-05-01", "77,400", "80,000"),
    ("2024-05-13", "80,000", "80,000"),
    ("2024-05-15", "1", "1"),
    ("not a date", "5", "5"),
    ("2024-04-15", "", "60,000"),
]

DATES = [dt.date(2024, 4, 30), dt.date(2024, 5, 10), dt.date(2024, 5, 13), dt.date(2024, 5, 14), AS_OF]
CLOSES = {
    "AAA": [50, 80, 90, 80, 100],
    "BBB.AX": [24, 25, 28, 30, None],
    "CCC.T": [None, None, 2500, 3200, 3000],
    "EEE": [25, 30.5, 30.5, 30.5, 30.5],
    "FFF": [10, 10, 10, 10, 10],
    "AUDUSD=X": [0.625, 0.5, 0.5, 0.5, 0.5],
    "AUDJPY=X": [100, 100, 100, 100, 100],
}


@pytest.fixture(scope="module")
def run(spark):
    holdings = spark.createDataFrame(
        [
            (1, EXPORTED, i + 1, *row, None)
            for i, row in enumerate(SHEET)
        ],
        ", ".join(
            f"{c} {'bigint' if c in ('portfolio_id', 'row_seq') else 'timestamp' if c == 'exported_at' else 'string'}"
            for c in HOLDINGS_COLUMNS
        ),
    )
    ledger = spark.createDataFrame(
        [(1, i + 1, *row) for i, row in enumerate(LEDGER)],
        "portfolio_id bigint, row_seq bigint, snap_date string, total_value string, capital string",
    )
    prices = spark.createDataFrame(
        [
            (sym, d, float(c))
            for sym, closes in CLOSES.items()
            for d, c in zip(DATES, closes)
            if c is not None
        ],
        "symbol string, price_date date, close double",
    )
    fallback = spark.createDataFrame(
        [("USD", 0.66), ("JPY", 99.0), ("SEK", 6.85), ("EUR", 0.61), ("GBP", 0.52)],
        "currency string, rate double",
    )
    buckets = spark.createDataFrame(
        [("Core", 55.0), ("Growth", 25.0), ("Tactical", 10.0), ("Cash", 10.0)],
        "bucket string, strategic_pct double",
    )
    high_beta = spark.createDataFrame([("EEE",)], "ticker string")
    return PortfolioRun(
        spark,
        policy=Policy(as_of=AS_OF),
        tables={
            "holdings": holdings,
            "ledger": ledger,
            "prices": prices,
            "fx_fallback": fallback,
            "bucket_targets": buckets,
            "high_beta": high_beta,
        },
    )


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_lots_drop_the_blank_ticker_and_parse_junk(run):
    lots = by(run.lots, "row_seq")
    assert len(lots) == 11
    assert lots[11]["shares"] == 0.0 and lots[11]["avg_cost"] == 0.0  # FFF "oops"
    assert lots[5]["ticker"] == "AAA" and lots[5]["target_weight"] == 0.35
    assert lots[10]["target_weight"] == 1.0  # "1%" means 100%
    assert lots[1]["row_kind"] == "capital" and lots[2]["row_kind"] == "cash"


def test_positions_orders_and_notes(run):
    orders = by(run.orders(), "ticker")
    expected = {
        # ticker: region, mv, cost, day %, weight, target, rebalance, native, stop %, action
        "AAA": ("United States", 40000, 36000, 25, 40, 35, -5000, -2500, 4, "TRIM"),
        "BBB.AX": ("Australia", 30000, 25000, 0, 30, 35, 5000, 5000, 8, "ADD"),
        "CCC.T": ("Japan", 15000, 20000, -6.25, 15, 15, 0, 0, None, "OK"),
        "DDD": ("United States", 4500, 4500, 0, 4.5, None, None, None, None, "NO_TARGET"),
        "EEE": ("Europe", 500, 500, 0, 0.5, 100, 99500, 60695, None, "ADD"),
        "FFF": ("United States", 0, 0, 0, 0, 5, 5000, 2500, None, "ADD"),
    }
    assert set(orders) == set(expected)
    for t, (region, mv, cost, day, w, tgt, rb, nat, stop, action) in expected.items():
        o = orders[t]
        assert o["region"] == region
        assert o["mv"] == pytest.approx(mv)
        assert o["cost"] == pytest.approx(cost)
        assert o["day_pct"] == pytest.approx(day)
        assert o["weight_pct"] == pytest.approx(w)
        for got, want in ((o["target_pct"], tgt), (o["rebalance"], rb), (o["rebalance_native"], nat)):
            assert (got is None) == (want is None)
            if want is not None:
                assert got == pytest.approx(want, abs=1e-6)
        if stop is None:
            assert o["stop_dist_pct"] is None
        else:
            assert o["stop_dist_pct"] == pytest.approx(stop)
        assert o["action"] == action
    aaa = orders["AAA"]
    assert aaa["role"] == "Core" and aaa["name"] == "Alpha" and aaa["platforms"] == "North + South"
    assert aaa["avg_cost_native"] == pytest.approx(90)
    assert aaa["order_label"] == "-2,500 USD"
    assert orders["DDD"]["order_label"] == "—"
    assert orders["BBB.AX"]["order_label"] == "+5,000 AUD"
    notes = by(reb.position_notes(run.orders(), run.policy), "ticker")
    assert {t: n["note"] for t, n in notes.items()} == {
        "AAA": "NEAR_STOP",
        "BBB.AX": "ADD",
        "CCC.T": "HOLD",
        "DDD": "SET_TARGET",
        "EEE": "ADD",
        "FFF": "ADD",
    }
    assert notes["AAA"]["rank"] == 1 and notes["FFF"]["rank"] == 6


def test_totals(run):
    t = run.totals.collect()[0]
    assert (t.cash, t.equity, t.total, t.capital) == pytest.approx((10000, 90000, 100000, 80000))
    assert t.lifetime_pnl == pytest.approx(20000) and t.lifetime_pnl_pct == pytest.approx(25)
    assert t.stock_pnl == pytest.approx(4000)


def test_time_weighted_returns(run):
    series = perf.ledger_with_live(run.snapshots, run.totals, run.policy)
    twr = by(perf.twr_by_period(series, run.policy), "period")
    want = {
        "WTD": ("2024-05-13", "2024-05-13", 25.0, False),
        "MTD": ("2024-05-01", "2024-05-01", 29.198966, False),
        "QTD": ("2024-04-01", "2024-03-31", 16.279070, False),
        "YTD": ("2024-01-01", "2023-12-31", 27.906977, False),
        "1Y": ("2023-05-16", "2023-12-31", 27.906977, True),
        "Since Start": ("2023-12-31", "2023-12-31", 27.906977, False),
    }
    for p, (start, base, pct, late) in want.items():
        r = twr[p]
        assert str(r["start"]) == start and str(r["base_date"]) == base
        assert r["twr_pct"] == pytest.approx(pct, abs=1e-5)
        assert r["late_start"] is late


def test_price_pulse(run):
    filled = market.forward_filled_prices(run.table("prices"), run.policy)
    base = perf.prices_in_base(filled, perf.instrument_pairs(run.positions))
    returns = perf.instrument_returns(base, run.policy)
    pulse = by(perf.price_pulse(run.positions, run.totals, returns, run.policy), "period")
    assert pulse["WTD"]["pulse_pct"] == pytest.approx(22.222222, abs=1e-5)
    assert pulse["MTD"]["pulse_pct"] == pytest.approx(82.584795, abs=1e-5)
    assert pulse["WTD"]["coverage_pct"] == pytest.approx(95)
