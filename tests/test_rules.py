"""Edge cases of the documented rules, on small made-up sheets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from folioscope.functions.exprs import parse_decimal, signed_amount_label
from folioscope.operators import performance as perf
from folioscope.plans.run import PortfolioRun
from folioscope.policy import Policy
from folioscope.sources.holdings import ingest_holdings
from folioscope.sources.tables import MissingColumnsError

AS_OF = dt.date(2024, 5, 15)
T0 = dt.datetime(2024, 5, 15, 8, 0)
COLS = (
    "ticker name platform currency shares avg_cost target_weight strategy_role sector "
    "stop_price stop_loss_price"
).split()
SCHEMA = "portfolio_id bigint, exported_at timestamp, row_seq bigint, " + ", ".join(
    f"{c} string" for c in COLS
)


def sheet(spark, rows, pid=1):
    """Holdings lines from dicts of cell text (missing cells are empty)."""
    return spark.createDataFrame(
        [(pid, T0, i + 1, *[r.get(c, "") for c in COLS]) for i, r in enumerate(rows)], SCHEMA
    )


def make_run(spark, rows, closes=None, ledger=None, fallback=None, policy=None):
    closes = closes or {}
    prices = spark.createDataFrame(
        [(s, d, float(c)) for s, series in closes.items() for d, c in series],
        "symbol string, price_date date, close double",
    )
    fb = spark.createDataFrame(fallback or [("USD", 0.66)], "currency string, rate double")
    led = spark.createDataFrame(
        [(1, i + 1, *r) for i, r in enumerate(ledger or [])],
        "portfolio_id bigint, row_seq bigint, snap_date string, total_value string, capital string",
    )
    return PortfolioRun(
        spark,
        policy=policy or Policy(as_of=AS_OF),
        tables={
            "holdings": rows if not isinstance(rows, list) else sheet(spark, rows),
            "prices": prices,
            "fx_fallback": fb,
            "ledger": led,
            "high_beta": spark.createDataFrame([], "ticker string"),
            "bucket_targets": spark.createDataFrame(
                [("Core", 55.0), ("Cash", 10.0)], "bucket string, strategic_pct double"
            ),
        },
    )


def test_missing_required_column_is_named(spark):
    raw = sheet(spark, [{"ticker": "A", "shares": "1", "avg_cost": "1"}]).drop("avg_cost")
    with pytest.raises(MissingColumnsError, match="avg_cost"):
        ingest_holdings(raw)


def test_target_parsing(spark):
    rows = [{"ticker": f"T{i}", "target_weight": t} for i, t in enumerate(["0.5%", "1", "1.01", "150%", "1,5", "x"])]
    lots = {r.ticker: r.target_weight for r in ingest_holdings(sheet(spark, rows))[0].collect()}
    assert lots == {"T0": 0.5, "T1": 1.0, "T2": pytest.approx(0.0101), "T3": 1.5, "T4": None, "T5": None}


def test_numbers_reject_junk(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["1,234.5", "inf", "NA", "#N/A", "$12", "1d", "-5", "1e3", "9.9.9", "-", "1e999"]],
        "v string",
    )
    got = [r.x for r in df.select(parse_decimal("v").alias("x")).collect()]
    assert got == [1234.5, None, None, None, None, None, -5.0, 1000.0, None, None, None]


def test_stop_price_column_wins_even_when_blank(spark):
    rows = [
        {"ticker": "A", "stop_price": "", "stop_loss_price": "9"},
        {"ticker": "B", "stop_price": "", "stop_loss_price": "8"},
    ]
    lots = ingest_holdings(sheet(spark, rows))[0].collect()
    assert [r.stop_price for r in lots] == [None, None]
    raw = sheet(spark, rows).withColumn("stop_price", F.lit(None).cast("string"))
    lots = ingest_holdings(raw)[0].orderBy("row_seq").collect()
    assert [r.stop_price for r in lots] == [9.0, 8.0]


def test_sentinels_are_case_sensitive_and_whitespace_is_unicode(spark):
    rows = [{"ticker": "cash"}, {"ticker": "Capital"}, {"ticker": " Cash\t"}, {"ticker": "nan"}]
    lots = ingest_holdings(sheet(spark, rows))[0].orderBy("row_seq").collect()
    assert [(r.ticker, r.row_kind) for r in lots] == [
        ("cash", "security"),
        ("Capital", "security"),
        ("Cash", "cash"),
    ]


def test_fx_fallback_and_default(spark):
    rows = [
        {"ticker": "Cash", "currency": "USD", "shares": "100"},
        {"ticker": "Cash", "currency": "XYZ", "shares": "100"},
        {"ticker": "Cash", "currency": "", "shares": "100"},
    ]
    run = make_run(spark, rows, closes={"AUDUSD=X": [(AS_OF, 0.0)]})
    fx = {r.currency: (r.rate, r.rate_source) for r in run.fx.collect()}
    assert fx == {"USD": (0.66, "fallback"), "XYZ": (1.0, "default"), "AUD": (1.0, "base")}


def test_region_and_short_position(spark):
    rows = [
        {"ticker": "X.T", "shares": "10", "avg_cost": "5"},
        {"ticker": "S", "currency": "USD", "shares": "-10", "avg_cost": "5"},
    ]
    pos = {r.ticker: r for r in make_run(spark, rows).positions.collect()}
    assert pos["X.T"].region == "Australia"
    assert pos["S"].avg_cost_native is None and pos["S"].pnl_pct == 0.0


def _twr(run):
    s = perf.ledger_with_live(run.snapshots, run.totals, run.policy)
    return {
        r.period: r.twr_pct
        for r in perf.twr_by_period(s, run.policy).collect()
    }


def test_withdrawal_beyond_value_voids_twr_and_zero_value_is_minus_100(spark):
    rows = [{"ticker": "Cash", "shares": "0", "avg_cost": "1"}]
    ledger = [("2024-05-01", "1000", "1000"), ("2024-05-10", "1000", "-500")]
    twr = _twr(make_run(spark, rows, ledger=ledger))
    assert twr["MTD"] is None and twr["WTD"] is not None
    ledger = [("2024-05-13", "1000", "1000")]
    rows = rows + [{"ticker": "CAPITAL", "shares": "1,000"}]
    twr = _twr(make_run(spark, rows, ledger=ledger))
    assert twr["WTD"] == pytest.approx(-100.0)


def test_deposit_without_gain_leaves_twr_unchanged(spark):
    base = [("2024-05-01", "1000", "1000"), ("2024-05-13", "1100", "1000")]
    with_deposit = base + [("2024-05-14", "1600", "1500")]
    before = [{"ticker": "Cash", "shares": "1100", "avg_cost": "1"}, {"ticker": "CAPITAL", "shares": "1000"}]
    after = [{"ticker": "Cash", "shares": "1600", "avg_cost": "1"}, {"ticker": "CAPITAL", "shares": "1500"}]
    a = _twr(make_run(spark, before, ledger=base))
    b = _twr(make_run(spark, after, ledger=with_deposit))
    assert a["MTD"] == pytest.approx(10.0) and b["MTD"] == pytest.approx(10.0)


def test_pulse_needs_more_than_half_coverage(spark):
    rows = [
        {"ticker": "A", "shares": "1", "avg_cost": "50"},
        {"ticker": "B", "shares": "1", "avg_cost": "50"},
    ]
    closes = {"A": [(dt.date(2024, 5, 1), 50.0), (AS_OF, 50.0)]}
    run = make_run(spark, rows, closes=closes)
    from folioscope.operators import market

    base = perf.prices_in_base(market.forward_filled_prices(run.table("prices"), run.policy), perf.instrument_pairs(run.positions))
    returns = perf.instrument_returns(base, run.policy)
    pulse = perf.price_pulse(run.positions, run.totals, returns, run.policy).collect()
    assert {p.coverage_pct for p in pulse} == {50.0}
    assert {p.pulse_pct for p in pulse} == {None}


def test_order_label_rounds_half_to_even(spark):
    df = spark.createDataFrame(
        [(2500.5, "USD"), (3500.5, None), (-0.4, "JPY"), (-1234567.5, "EUR")], "x double, c string"
    )
    got = [r.l for r in df.select(signed_amount_label("x", "c").alias("l")).collect()]
    assert got == ["+2,500 USD", "+3,500 AUD", "+0 JPY", "-1,234,568 EUR"]


def test_late_older_export_never_replaces_newer(spark):
    older = sheet(spark, [{"ticker": "OLD"}]).withColumn("exported_at", F.lit(dt.datetime(2024, 1, 1)))
    newer = sheet(spark, [{"ticker": "NEW"}, {"ticker": "NEW2"}])
    lots = ingest_holdings(newer.unionByName(older).unionByName(newer))[0]
    assert sorted(r.ticker for r in lots.collect()) == ["NEW", "NEW2"]


def test_percent_sign_can_be_honoured(spark):
    rows = [{"ticker": "A", "target_weight": "1%"}, {"ticker": "B", "target_weight": "0.5"}]
    lots = ingest_holdings(sheet(spark, rows), Policy(honour_percent_sign=True))[0]
    got = {r.ticker: r.target_weight for r in lots.collect()}
    assert got == {"A": pytest.approx(0.01), "B": 0.5}


def test_search_ignores_case_for_unicode_letters_and_skips_null_names(spark):
    from folioscope.operators.rebalance import search_positions

    # Made-up positions whose names use non-ASCII letters.
    df = spark.createDataFrame(
        [(1, "ZZZ", "ÉCOLE Fund"), (1, "bank", None), (1, "YYY", "Ölwerk"), (1, "XXX", None)],
        "portfolio_id bigint, ticker string, name string",
    )
    hits = {r.ticker for r in search_positions(df, "école|^B|ölwerk").collect()}
    assert hits == {"ZZZ", "bank", "YYY"}
    assert {r.ticker for r in search_positions(df, "none").collect()} == set()
