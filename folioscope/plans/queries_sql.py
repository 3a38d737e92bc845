"""Reference SQL (DuckDB dialect) for reports of :mod:`folioscope.plans.queries`.

Each ``*_SQL`` constant is one self-contained statement over views named as
the input tables (holdings, ledger, prices, fx_fallback, high_beta,
bucket_targets). They restate the documented rules in plain set-based SQL,
written apart from the DataFrame code, and the test suite compares both on
the sample tables. Report date: 2025-06-30, total basis, default policy.
"""

from __future__ import annotations

AS_OF = "DATE '2025-06-30'"

# Unicode white space that sheet cells may carry at either end.
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN {s} IN ('', 'nan') THEN NULL ELSE {s} END)"


def _num(x: str) -> str:
    pattern = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{pattern}') "
        f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)"
    )


_TARGET = _num("replace(target_weight, '%', '')")

LOTS_CTE = f"""
lat AS (
  SELECT DISTINCT * EXCLUDE (_mx) FROM (
    SELECT *, max(exported_at) OVER (PARTITION BY portfolio_id) AS _mx FROM holdings)
  WHERE exported_at = _mx),
cl AS (
  SELECT portfolio_id, row_seq, exported_at,
    {_text('ticker')} AS ticker, {_text('name')} AS name, {_text('platform')} AS platform,
    {_text('currency')} AS currency,
    coalesce({_num("replace(shares, ',', '')")}, 0.0) AS shares,
    coalesce({_num("replace(avg_cost, ',', '')")}, 0.0) AS avg_cost,
    CASE WHEN {_TARGET} > 1 THEN {_TARGET} / 100 ELSE {_TARGET} END AS target_weight,
    CASE WHEN bool_or(stop_price IS NOT NULL) OVER (PARTITION BY portfolio_id, exported_at)
         THEN {_num("replace(stop_price, ',', '')")}
         ELSE {_num("replace(stop_loss_price, ',', '')")} END AS stop_price,
    {_text('strategy_role')} AS role, {_text('sector')} AS sector
  FROM lat),
lots AS (
  SELECT portfolio_id, row_seq,
    CASE WHEN ticker = 'CAPITAL' THEN 'capital' WHEN ticker = 'Cash' THEN 'cash'
         ELSE 'security' END AS row_kind,
    ticker, name, platform, currency, shares, avg_cost, target_weight, stop_price, role, sector
  FROM cl WHERE ticker IS NOT NULL)"""

QUOTES_CTE = f"""
pc AS (SELECT DISTINCT symbol, price_date, close FROM prices
       WHERE close IS NOT NULL AND price_date <= {AS_OF}),
cal AS (SELECT price_date, rk FROM (
          SELECT price_date, row_number() OVER (ORDER BY price_date DESC) AS rk
          FROM (SELECT DISTINCT price_date FROM pc)) WHERE rk <= 5),
q0 AS (SELECT symbol, arg_max(close, price_date) AS price,
              arg_max(close, price_date) FILTER (WHERE rk >= 2) AS prev0
       FROM pc JOIN cal USING (price_date) GROUP BY symbol),
quotes AS (
  SELECT symbol, price, prev_price,
    CASE WHEN prev_price IS NULL OR prev_price = 0 THEN 0.0
         ELSE (price / prev_price - 1) * 100 END AS day_pct
  FROM (SELECT symbol, price,
          CASE WHEN (SELECT count(*) FROM cal) = 1 THEN price ELSE prev0 END AS prev_price
        FROM q0))"""

FX_CTE = """
cur AS (SELECT DISTINCT coalesce(currency, 'AUD') AS currency FROM lots
        WHERE row_kind IN ('security', 'cash')),
fx AS (
  SELECT c.currency,
    CASE WHEN c.currency = 'AUD' THEN 1.0 WHEN q.price > 0 THEN q.price
         WHEN f.rate IS NOT NULL THEN f.rate ELSE 1.0 END AS rate,
    CASE WHEN c.currency = 'AUD' THEN 'base' WHEN q.price > 0 THEN 'market'
         WHEN f.rate IS NOT NULL THEN 'fallback' ELSE 'default' END AS rate_source
  FROM cur c
  LEFT JOIN quotes q ON q.symbol = 'AUD' || c.currency || '=X'
  LEFT JOIN fx_fallback f ON f.currency = c.currency)"""

VALUED_CTE = """
v0 AS (
  SELECT l.*,
    CASE WHEN l.row_kind = 'security' THEN coalesce(q.price, l.avg_cost) ELSE 1.0 END AS price,
    CASE WHEN l.row_kind = 'security' THEN q.price IS NULL ELSE false END AS price_missing,
    CASE WHEN l.row_kind = 'security' THEN coalesce(q.day_pct, 0.0) ELSE 0.0 END AS day_pct,
    x.rate
  FROM lots l
  LEFT JOIN quotes q ON l.row_kind = 'security' AND q.symbol = l.ticker
  LEFT JOIN fx x ON x.currency = coalesce(l.currency, 'AUD')
  WHERE l.row_kind <> 'capital'),
valued AS (
  SELECT *, mv - cost AS pnl FROM (
    SELECT *,
      CASE WHEN rate > 0 THEN price * shares / rate ELSE price * shares END AS mv,
      CASE WHEN rate > 0 THEN avg_cost * shares / rate ELSE avg_cost * shares END AS cost
    FROM v0))"""

POSITIONS_CTE = """
p0 AS (
  SELECT portfolio_id, ticker,
    arg_min(name, row_seq) AS name, arg_min(role, row_seq) AS role,
    arg_min(sector, row_seq) AS sector, arg_min(currency, row_seq) AS currency,
    arg_min(target_weight, row_seq) AS target_weight,
    coalesce(array_to_string(list_sort(list_distinct(
      list(platform) FILTER (WHERE platform IS NOT NULL))), ' + '), '') AS platforms,
    sum(shares) AS shares, sum(shares * avg_cost) AS native_cost,
    sum(mv) AS mv, sum(cost) AS cost, sum(pnl) AS pnl,
    avg(price) AS price, avg(day_pct) AS day_pct, max(stop_price) AS stop_price,
    bool_or(price_missing) AS price_missing
  FROM valued WHERE row_kind = 'security' GROUP BY portfolio_id, ticker),
positions AS (
  SELECT portfolio_id, ticker, name, role, sector, currency, platforms, target_weight,
    shares, native_cost,
    CASE WHEN shares > 0 THEN native_cost / shares END AS avg_cost_native,
    price, day_pct, mv, cost, pnl,
    CASE WHEN cost > 0 THEN pnl / cost * 100 ELSE 0.0 END AS pnl_pct,
    stop_price,
    CASE WHEN price > 0 AND stop_price > 0 THEN (price - stop_price) / price * 100 END
      AS stop_dist_pct,
    price_missing,
    CASE WHEN ends_with(ticker, '.AX') OR currency = 'AUD' OR currency IS NULL THEN 'Australia'
         WHEN ends_with(ticker, '.T') OR currency = 'JPY' THEN 'Japan'
         WHEN ends_with(ticker, '.ST') OR currency = 'SEK' THEN 'Sweden'
         WHEN currency = 'EUR' THEN 'Europe'
         WHEN currency = 'GBP' THEN 'UK'
         ELSE 'United States' END AS region,
    ticker IN (SELECT ticker FROM high_beta) AS high_beta
  FROM p0)"""

TOTALS_CTE = """
totals AS (
  SELECT portfolio_id, cash, equity, cash + equity AS total, capital,
    cash + equity - capital AS lifetime_pnl,
    CASE WHEN capital <> 0 THEN (cash + equity - capital) / capital * 100 ELSE 0.0 END
      AS lifetime_pnl_pct,
    stock_pnl,
    CASE WHEN cash + equity <> 0 THEN cash / (cash + equity) * 100 ELSE 0.0 END AS cash_pct
  FROM (
    SELECT l.portfolio_id,
      coalesce(sum(v.mv) FILTER (WHERE l.row_kind = 'cash'), 0.0) AS cash,
      coalesce(sum(v.mv) FILTER (WHERE l.row_kind = 'security'), 0.0) AS equity,
      coalesce(
        CASE WHEN sum(l.shares) FILTER (WHERE l.row_kind = 'capital') <> 0
             THEN sum(l.shares) FILTER (WHERE l.row_kind = 'capital') END,
        sum(l.avg_cost) FILTER (WHERE l.row_kind = 'capital'), 0.0) AS capital,
      coalesce(sum(v.pnl) FILTER (WHERE l.row_kind = 'security'), 0.0) AS stock_pnl
    FROM lots l LEFT JOIN valued v USING (portfolio_id, row_seq)
    GROUP BY l.portfolio_id))"""

ORDERS_CTE = """
weights AS (
  SELECT p.*, 'total' AS basis, t.total AS denominator,
    CASE WHEN t.total > 0 THEN p.mv / t.total * 100 ELSE 0.0 END AS weight_pct
  FROM positions p JOIN totals t USING (portfolio_id)),
o0 AS (
  SELECT w.*, w.target_weight * 100 AS target_pct,
    w.weight_pct - w.target_weight * 100 AS drift_pct,
    -(w.weight_pct - w.target_weight * 100) / 100 * w.denominator AS rebalance,
    -(w.weight_pct - w.target_weight * 100) / 100 * w.denominator * x.rate AS rebalance_native
  FROM weights w LEFT JOIN fx x ON x.currency = coalesce(w.currency, 'AUD')),
orders AS (
  SELECT *,
    CASE WHEN target_pct IS NULL THEN 'NO_TARGET' WHEN rebalance > 1000 THEN 'ADD'
         WHEN rebalance < -1000 THEN 'TRIM' ELSE 'OK' END AS action,
    CASE WHEN target_pct IS NULL THEN '—'
         ELSE (CASE WHEN round_even(rebalance_native, 0) < 0 THEN '-' ELSE '+' END)
              || format('{:,}', abs(round_even(rebalance_native, 0))::HUGEINT)
              || ' ' || coalesce(currency, 'AUD') END AS order_label
  FROM o0)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes)


_CHAIN = (LOTS_CTE, QUOTES_CTE, FX_CTE, VALUED_CTE, POSITIONS_CTE, TOTALS_CTE, ORDERS_CTE)

HOLDINGS_INGEST_SQL = _with(LOTS_CTE) + "\nSELECT * FROM lots"

LATEST_QUOTES_SQL = _with(QUOTES_CTE) + "\nSELECT symbol, price, prev_price, day_pct FROM quotes"

FX_RATE_RESOLUTION_SQL = _with(LOTS_CTE, QUOTES_CTE, FX_CTE) + "\nSELECT * FROM fx"

LOT_VALUATION_SQL = _with(LOTS_CTE, QUOTES_CTE, FX_CTE, VALUED_CTE) + """
SELECT portfolio_id, row_seq, row_kind, ticker, currency, platform, shares, avg_cost, price,
       price_missing, day_pct, rate, mv, cost, pnl FROM valued"""

POSITION_CONSOLIDATION_SQL = _with(*_CHAIN[:5]) + "\nSELECT * FROM positions"

PORTFOLIO_TOTALS_SQL = _with(*_CHAIN[:6]) + "\nSELECT * FROM totals"

REBALANCE_ORDERS_SQL = _with(*_CHAIN) + """
SELECT portfolio_id, ticker, currency, mv, weight_pct, target_pct, drift_pct, rebalance,
       rebalance_native, action, order_label FROM orders"""

LEDGER_CTE = f"""
lp AS (
  SELECT DISTINCT portfolio_id, row_seq,
    CASE WHEN regexp_full_match({_strip('snap_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime({_strip('snap_date')}, '%Y-%m-%d') AS DATE) END AS snap_date,
    {_num(_strip("replace(total_value, ',', '')"))} AS total_value,
    {_num(_strip("replace(capital, ',', '')"))} AS capital
  FROM ledger),
snapshots AS (SELECT * FROM lp
  WHERE snap_date IS NOT NULL AND total_value IS NOT NULL AND capital IS NOT NULL)"""

LEDGER_INGEST_SQL = _with(LEDGER_CTE) + "\nSELECT * FROM snapshots"

SERIES_CTE = f"""
series AS (
  SELECT portfolio_id, CAST(row_number() OVER (
      PARTITION BY portfolio_id ORDER BY is_live, snap_date, row_seq) AS INTEGER) AS step,
    snap_date, row_seq, total_value, capital, is_live
  FROM (
    SELECT portfolio_id, snap_date, row_seq, total_value, capital, false AS is_live
    FROM snapshots
    WHERE snap_date < {AS_OF} AND portfolio_id IN (SELECT portfolio_id FROM totals)
    UNION ALL
    SELECT portfolio_id, {AS_OF}, NULL, total, capital, true FROM totals
    WHERE portfolio_id IN (SELECT portfolio_id FROM snapshots))),
flows AS (
  SELECT portfolio_id, step, snap_date, prev_date, flow, denom,
    CASE WHEN denom > 0 THEN total_value / denom END AS growth
  FROM (
    SELECT *, lag(snap_date) OVER w AS prev_date,
      capital - lag(capital) OVER w AS flow,
      lag(total_value) OVER w + capital - lag(capital) OVER w AS denom
    FROM series WINDOW w AS (PARTITION BY portfolio_id ORDER BY step))
  WHERE step >= 2),
periods AS (
  SELECT portfolio_id, p.period, p.start FROM (SELECT DISTINCT portfolio_id FROM series)
  CROSS JOIN (VALUES ('WTD', DATE '2025-06-30'), ('MTD', DATE '2025-06-01'),
    ('QTD', DATE '2025-04-01'), ('YTD', DATE '2025-01-01'), ('1Y', DATE '2024-06-30')) p(period, start)
  UNION ALL
  SELECT portfolio_id, 'Since Start', min(snap_date) FROM series GROUP BY portfolio_id),
base AS (
  SELECT pr.portfolio_id, pr.period, pr.start,
    coalesce(max(s.step) FILTER (WHERE s.snap_date <= pr.start), 1) AS base_step,
    count(*) AS n_rows
  FROM periods pr JOIN series s USING (portfolio_id)
  GROUP BY pr.portfolio_id, pr.period, pr.start),
twr AS (
  SELECT b.portfolio_id, b.period, b.start,
    CASE WHEN b.n_rows >= 2 AND count(f.step) > 0 AND bool_and(f.growth IS NOT NULL)
         THEN (product(f.growth) - 1) * 100 END AS twr_pct,
    (SELECT s.snap_date FROM series s WHERE s.portfolio_id = b.portfolio_id
       AND s.step = b.base_step) AS base_date
  FROM base b LEFT JOIN flows f ON f.portfolio_id = b.portfolio_id AND f.step > b.base_step
  GROUP BY b.portfolio_id, b.period, b.start, b.n_rows, b.base_step)"""

TWR_BY_PERIOD_SQL = _with(*_CHAIN[:6], LEDGER_CTE, SERIES_CTE) + """
SELECT portfolio_id, period, start, twr_pct, base_date,
  CASE WHEN twr_pct IS NOT NULL THEN date_diff('day', start, base_date) > 3 END AS late_start
FROM twr"""

LEDGER_WITH_LIVE_SQL = _with(*_CHAIN[:6], LEDGER_CTE, SERIES_CTE) + "\nSELECT * FROM series"

LEDGER_FLOWS_SQL = _with(*_CHAIN[:6], LEDGER_CTE, SERIES_CTE) + "\nSELECT * FROM flows"

FORWARD_FILLED_PRICES_SQL = f"""
WITH pc AS (SELECT DISTINCT symbol, price_date, close FROM prices
            WHERE close IS NOT NULL AND price_date BETWEEN DATE '2024-06-30' AND {AS_OF}),
cal AS (SELECT DISTINCT price_date FROM pc),
first AS (SELECT symbol, min(price_date) AS d0 FROM pc GROUP BY symbol)
SELECT f.symbol, c.price_date,
  (SELECT arg_max(p.close, p.price_date) FROM pc p
   WHERE p.symbol = f.symbol AND p.price_date <= c.price_date) AS close
FROM first f JOIN cal c ON c.price_date >= f.d0"""

SQL_BY_QUERY = {
    "holdings_ingest": HOLDINGS_INGEST_SQL,
    "latest_quotes": LATEST_QUOTES_SQL,
    "fx_rate_resolution": FX_RATE_RESOLUTION_SQL,
    "lot_valuation": LOT_VALUATION_SQL,
    "position_consolidation": POSITION_CONSOLIDATION_SQL,
    "portfolio_totals": PORTFOLIO_TOTALS_SQL,
    "rebalance_orders": REBALANCE_ORDERS_SQL,
    "ledger_ingest": LEDGER_INGEST_SQL,
    "ledger_with_live": LEDGER_WITH_LIVE_SQL,
    "ledger_flows": LEDGER_FLOWS_SQL,
    "twr_by_period": TWR_BY_PERIOD_SQL,
    "forward_filled_prices": FORWARD_FILLED_PRICES_SQL,
}


def _on_orders(body: str) -> str:
    return _with(*_CHAIN) + "\n" + body.strip("\n")


_DIMS = ("role", "sector", "currency", "platforms", "region")

ALLOCATION_BY_DIMENSION_SQL = _on_orders(
    """
, dims AS ("""
    + "\n  UNION ALL\n".join(
        f"  SELECT portfolio_id, '{d}' AS dimension, coalesce({d}, 'Unassigned') AS grp, mv, weight_pct FROM orders"
        for d in _DIMS
    )
    + """),
g AS (
  SELECT portfolio_id, dimension, grp, sum(mv) AS mv, sum(weight_pct) AS weight_pct,
         count(*) AS positions
  FROM dims GROUP BY portfolio_id, dimension, grp
  UNION ALL
  SELECT t.portfolio_id, d.dimension, 'Cash', t.cash,
         CASE WHEN t.total <> 0 THEN t.cash / t.total * 100 ELSE 0.0 END, 1
  FROM totals t CROSS JOIN (VALUES """
    + ", ".join(f"('{d}')" for d in _DIMS)
    + """) d(dimension)
  WHERE t.cash > 0)
SELECT portfolio_id, dimension, grp, mv, weight_pct, positions,
  row_number() OVER (PARTITION BY portfolio_id, dimension ORDER BY mv DESC, grp) AS rank
FROM g"""
).replace("\n, dims AS", ",\ndims AS")

HOLDINGS_ALLOCATION_SQL = _on_orders(
    """
, h AS (SELECT portfolio_id, CASE WHEN weight_pct >= 1 THEN ticker END AS t, mv, weight_pct
        FROM orders),
g AS (
  SELECT portfolio_id, coalesce(t, 'Other (' || count(*) || ')') AS grp,
         sum(mv) AS mv, sum(weight_pct) AS weight_pct
  FROM h GROUP BY portfolio_id, t
  UNION ALL
  SELECT portfolio_id, 'Cash', cash, CASE WHEN total <> 0 THEN cash / total * 100 ELSE 0.0 END
  FROM totals WHERE cash > 0)
SELECT portfolio_id, grp, mv, weight_pct,
  row_number() OVER (PARTITION BY portfolio_id ORDER BY mv DESC, grp) AS rank
FROM g"""
).replace("\n, h AS", ",\nh AS")

ALLOCATION_HIERARCHY_SQL = _on_orders(
    """
, leaves AS (
  SELECT o.portfolio_id, coalesce(o.role, 'Unassigned') AS role, o.ticker, o.mv, o.pnl_pct,
         o.denominator FROM orders o),
roles AS (
  SELECT portfolio_id, role, sum(mv) AS mv,
    CASE WHEN sum(mv) <> 0 THEN sum(mv * pnl_pct) / sum(mv) END AS pnl_pct
  FROM leaves GROUP BY portfolio_id, role
  UNION ALL
  SELECT portfolio_id, 'Cash', cash, 0.0 FROM totals WHERE cash > 0),
nodes AS (
  SELECT portfolio_id, 1 AS level, role, NULL AS ticker, mv, pnl_pct,
    sum(mv) OVER (PARTITION BY portfolio_id) AS parent FROM roles
  UNION ALL
  SELECT portfolio_id, 2, role, ticker, mv, pnl_pct,
    sum(mv) OVER (PARTITION BY portfolio_id, role) FROM leaves)
SELECT n.portfolio_id, n.level, n.role, n.ticker, n.mv,
  CASE WHEN t.total > 0 THEN n.mv / t.total * 100 ELSE 0.0 END AS weight_pct,
  CASE WHEN n.parent <> 0 THEN n.mv / n.parent * 100 END AS parent_pct,
  n.pnl_pct
FROM nodes n JOIN totals t USING (portfolio_id)"""
).replace("\n, leaves AS", ",\nleaves AS")

BUCKETS_CTE = """
b0 AS (
  SELECT portfolio_id, coalesce(role, 'Unassigned') AS bucket, sum(mv) AS mv,
    sum(weight_pct) AS current_pct, coalesce(sum(target_pct), 0.0) AS targets_pct,
    count(*) AS positions
  FROM orders GROUP BY portfolio_id, coalesce(role, 'Unassigned')
  UNION ALL
  SELECT portfolio_id, 'Cash', cash, CASE WHEN total > 0 THEN cash / total * 100 ELSE 0.0 END,
    NULL, 1 FROM totals),
buckets AS (
  SELECT b.portfolio_id, b.bucket, b.mv, b.current_pct, b.targets_pct, b.positions,
    s.strategic_pct,
    b.current_pct - s.strategic_pct AS gap_pct,
    (b.current_pct - s.strategic_pct) / 100 * t.total AS gap,
    s.strategic_pct - b.targets_pct AS dry_powder_pct,
    (s.strategic_pct - b.targets_pct) / 100 * t.total AS dry_powder
  FROM b0 b JOIN totals t USING (portfolio_id)
  LEFT JOIN bucket_targets s ON s.bucket = b.bucket)"""

BUCKET_ROLLUP_SQL = _with(*_CHAIN, BUCKETS_CTE) + "\nSELECT * FROM buckets"

TOTAL_DRY_POWDER_SQL = _with(*_CHAIN, BUCKETS_CTE) + """
SELECT t.portfolio_id, amount, amount > 1000 AS flagged FROM (
  SELECT t.portfolio_id,
    coalesce(sum(CASE WHEN b.dry_powder > 0 THEN b.dry_powder ELSE 0.0 END)
             FILTER (WHERE b.bucket IN ('Core', 'Growth', 'Tactical')), 0.0) AS amount
  FROM totals t LEFT JOIN buckets b USING (portfolio_id) GROUP BY t.portfolio_id) t"""

THEME_CONCENTRATION_SQL = _on_orders(
    """
SELECT portfolio_id, theme, mv, weight_pct, positions,
  row_number() OVER (PARTITION BY portfolio_id ORDER BY mv DESC, theme) AS rank
FROM (SELECT portfolio_id, coalesce(sector, 'Unassigned') AS theme, sum(mv) AS mv,
        sum(weight_pct) AS weight_pct, count(*) AS positions
      FROM orders GROUP BY portfolio_id, coalesce(sector, 'Unassigned'))"""
)

RANKED_CTE = """
ranked AS (SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY mv DESC, ticker) AS rn
           FROM orders)"""

RISK_STATUS_SQL = _with(*_CHAIN, RANKED_CTE) + """
SELECT portfolio_id, top3_pct, cash_pct, invested_pct, positions,
  CASE WHEN top3_pct > 45 OR cash_pct < 5 THEN 'ELEVATED'
       WHEN top3_pct > 35 OR cash_pct < 8 THEN 'WATCH' ELSE 'NORMAL' END AS status
FROM (
  SELECT t.portfolio_id,
    CASE WHEN t.total <> 0 THEN coalesce(p.top3, 0.0) / t.total * 100 ELSE 0.0 END AS top3_pct,
    CASE WHEN t.total <> 0 THEN t.cash / t.total * 100 ELSE 0.0 END AS cash_pct,
    CASE WHEN t.total <> 0 THEN t.equity / t.total * 100 ELSE 0.0 END AS invested_pct,
    coalesce(p.n, 0) AS positions
  FROM totals t LEFT JOIN (
    SELECT portfolio_id, sum(mv) FILTER (WHERE rn <= 3) AS top3, count(*) AS n
    FROM ranked GROUP BY portfolio_id) p USING (portfolio_id))"""

TOP_POSITIONS_SQL = _with(*_CHAIN, RANKED_CTE) + """
SELECT portfolio_id, rn AS rank, ticker, mv, weight_pct,
  sum(mv) OVER (PARTITION BY portfolio_id) AS top_mv,
  CASE WHEN denominator > 0 THEN sum(mv) OVER (PARTITION BY portfolio_id) / denominator * 100
       ELSE 0.0 END AS top_pct
FROM ranked WHERE rn <= 10"""

LARGEST_POSITION_SQL = _with(*_CHAIN, RANKED_CTE) + """
SELECT r.portfolio_id, r.ticker, r.mv, r.mv / t.total * 100 AS pct_of_total
FROM ranked r JOIN totals t USING (portfolio_id) WHERE r.rn = 1 AND t.total <> 0"""

RISK_EXPOSURES_SQL = _on_orders(
    """
, ex AS (
  SELECT portfolio_id, 'high_beta' AS exposure, mv, denominator, ticker, coalesce(high_beta, false) AS hit FROM orders
  UNION ALL SELECT portfolio_id, 'JPY', mv, denominator, ticker, coalesce(currency = 'JPY', false) FROM orders
  UNION ALL SELECT portfolio_id, 'USD', mv, denominator, ticker, coalesce(currency = 'USD', false) FROM orders)
SELECT portfolio_id, exposure, mv, CASE WHEN den > 0 THEN mv / den * 100 ELSE 0.0 END AS pct, n,
  tickers
FROM (
  SELECT portfolio_id, exposure, coalesce(sum(mv) FILTER (WHERE hit), 0.0) AS mv,
    max(denominator) AS den, count(*) FILTER (WHERE hit) AS n,
    coalesce(array_to_string(list_sort(list(ticker) FILTER (WHERE hit)), ', '), '') AS tickers
  FROM ex GROUP BY portfolio_id, exposure)"""
).replace("\n, ex AS", ",\nex AS")

CONCENTRATION_HHI_SQL = _on_orders(
    """
SELECT portfolio_id, hhi, 1 / hhi AS effective_n,
  CASE WHEN hhi < 0.10 THEN 'DIVERSIFIED' WHEN hhi < 0.18 THEN 'MODERATE'
       ELSE 'CONCENTRATED' END AS state
FROM (SELECT p.portfolio_id, sum((p.mv / t.equity) * (p.mv / t.equity)) AS hhi
      FROM positions p JOIN totals t USING (portfolio_id) WHERE t.equity > 0
      GROUP BY p.portfolio_id)"""
)

DAY_PNL_SQL = _on_orders(
    """
SELECT p.portfolio_id, sum(p.day_pct / 100 * p.mv) AS day_pnl
FROM positions p JOIN totals t USING (portfolio_id) WHERE t.equity > 0
GROUP BY p.portfolio_id"""
)

DAILY_MOVERS_SQL = _on_orders(
    """
, moved AS (SELECT * FROM positions WHERE portfolio_id IN
            (SELECT portfolio_id FROM positions WHERE day_pct <> 0))
SELECT portfolio_id, 'top' AS side, rank, ticker, day_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY day_pct DESC, ticker) AS rank
  FROM moved) WHERE rank <= 3
UNION ALL
SELECT portfolio_id, 'bottom', rank, ticker, day_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY day_pct ASC, ticker) AS rank
  FROM moved) WHERE rank <= 3"""
).replace("\n, moved AS", ",\nmoved AS")

DQ_MISSING_FIELDS_SQL = _on_orders(
    """
SELECT portfolio_id, 'no_price' AS "check", ticker FROM positions WHERE price_missing
UNION ALL SELECT portfolio_id, 'no_target', ticker FROM positions WHERE target_weight IS NULL
UNION ALL SELECT portfolio_id, 'no_sector', ticker FROM positions WHERE sector IS NULL
UNION ALL SELECT portfolio_id, 'no_role', ticker FROM positions WHERE role IS NULL"""
)

DQ_DUPLICATE_LOTS_SQL = _with(LOTS_CTE) + """
SELECT portfolio_id, ticker, platform, count(*) AS n FROM lots
WHERE row_kind = 'security' AND platform IS NOT NULL
GROUP BY portfolio_id, ticker, platform HAVING count(*) > 1"""

DQ_RECONCILIATION_SQL = _on_orders(
    """
SELECT portfolio_id, parts, total, parts - total AS diff, abs(parts - total) < 1 AS ok FROM (
  SELECT t.portfolio_id, coalesce(sum(p.mv), 0.0) + t.cash AS parts, t.total
  FROM totals t LEFT JOIN positions p USING (portfolio_id)
  GROUP BY t.portfolio_id, t.cash, t.total)"""
)

DQ_TARGET_BUDGET_SQL = _on_orders(
    """
SELECT portfolio_id, target_sum, strategic_sum, strategic_sum - target_sum AS unallocated FROM (
  SELECT t.portfolio_id, coalesce(sum(coalesce(p.target_weight, 0.0) * 100), 0.0) AS target_sum,
    (SELECT coalesce(sum(strategic_pct), 0.0) FROM bucket_targets WHERE bucket <> 'Cash')
      AS strategic_sum
  FROM totals t LEFT JOIN positions p USING (portfolio_id) GROUP BY t.portfolio_id)"""
)

EXPORT_REPORT_SQL = _on_orders(
    """
, body AS (
  SELECT portfolio_id, 0 AS section, ticker, role, sector, currency, platforms, shares,
    avg_cost_native, price, cost, mv, pnl, pnl_pct, weight_pct, target_pct, drift_pct, rebalance
  FROM orders
  UNION ALL
  SELECT portfolio_id, 1, 'Cash', NULL, NULL, NULL, NULL, NULL, NULL, NULL, cash, cash, NULL,
    NULL, NULL, NULL, NULL, NULL FROM totals
  UNION ALL
  SELECT t.portfolio_id, 2, 'TOTAL', NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    coalesce((SELECT sum(o.cost) FROM orders o WHERE o.portfolio_id = t.portfolio_id), 0.0) + t.cash,
    t.total, t.lifetime_pnl, NULL, NULL, NULL, NULL, NULL FROM totals t)
SELECT portfolio_id,
  row_number() OVER (PARTITION BY portfolio_id ORDER BY section, mv DESC, ticker) AS line_no,
  ticker, role, sector, currency, platforms, shares, avg_cost_native, price, cost, mv, pnl,
  pnl_pct, weight_pct, target_pct, drift_pct, rebalance
FROM body"""
).replace("\n, body AS", ",\nbody AS")

FILLED_CTE = f"""
fpc AS (SELECT DISTINCT symbol, price_date, close FROM prices
        WHERE close IS NOT NULL AND price_date BETWEEN DATE '2024-06-30' AND {AS_OF}),
fcal AS (SELECT DISTINCT price_date FROM fpc),
ffirst AS (SELECT symbol, min(price_date) AS d0 FROM fpc GROUP BY symbol),
filled AS (
  SELECT f.symbol, c.price_date,
    (SELECT arg_max(p.close, p.price_date) FROM fpc p
     WHERE p.symbol = f.symbol AND p.price_date <= c.price_date) AS close
  FROM ffirst f JOIN fcal c ON c.price_date >= f.d0),
inst AS (SELECT DISTINCT ticker, coalesce(currency, 'AUD') AS currency FROM positions),
base_series AS (
  SELECT i.ticker, i.currency, f.price_date,
    CASE WHEN i.currency = 'AUD'
           OR NOT EXISTS (SELECT 1 FROM filled h WHERE h.symbol = 'AUD' || i.currency || '=X')
         THEN f.close ELSE f.close / x.close END AS close_base
  FROM inst i JOIN filled f ON f.symbol = i.ticker
  LEFT JOIN filled x ON x.symbol = 'AUD' || i.currency || '=X' AND x.price_date = f.price_date
  WHERE i.currency = 'AUD'
     OR NOT EXISTS (SELECT 1 FROM filled h WHERE h.symbol = 'AUD' || i.currency || '=X')
     OR (x.close IS NOT NULL AND x.close <> 0)),
pstarts AS (SELECT * FROM (VALUES ('WTD', DATE '2025-06-30'), ('MTD', DATE '2025-06-01'),
  ('QTD', DATE '2025-04-01'), ('YTD', DATE '2025-01-01'), ('1Y', DATE '2024-06-30')) v(period, start)),
inst_returns AS (
  SELECT ticker, currency, period,
    CASE WHEN base > 0 THEN (last / base - 1) * 100 ELSE 0.0 END AS return_pct
  FROM (
    SELECT s.ticker, s.currency, p.period,
      coalesce(arg_max(s.close_base, s.price_date) FILTER (WHERE s.price_date < p.start),
               arg_min(s.close_base, s.price_date)) AS base,
      arg_max(s.close_base, s.price_date) AS last
    FROM base_series s CROSS JOIN pstarts p GROUP BY s.ticker, s.currency, p.period)),
returns AS (
  SELECT p.portfolio_id, p.ticker, r.period, r.return_pct
  FROM positions p JOIN inst_returns r
    ON r.ticker = p.ticker AND r.currency = coalesce(p.currency, 'AUD'))"""

PRICES_IN_BASE_SERIES_SQL = _with(*_CHAIN, FILLED_CTE) + "\nSELECT * FROM base_series"

POSITION_RETURNS_SQL = _with(*_CHAIN, FILLED_CTE) + "\nSELECT * FROM returns"

PRICE_PULSE_SQL = _with(*_CHAIN, FILLED_CTE) + """
SELECT portfolio_id, period,
  CASE WHEN sw > 0.5 THEN swr / sw END AS pulse_pct, sw * 100 AS coverage_pct
FROM (
  SELECT p.portfolio_id, s.period,
    coalesce(sum(p.mv / t.equity) FILTER (WHERE r.return_pct IS NOT NULL), 0.0) AS sw,
    sum(p.mv / t.equity * r.return_pct) AS swr
  FROM positions p JOIN totals t USING (portfolio_id)
  CROSS JOIN pstarts s
  LEFT JOIN returns r ON r.portfolio_id = p.portfolio_id AND r.ticker = p.ticker
    AND r.period = s.period
  WHERE t.equity <> 0
  GROUP BY p.portfolio_id, s.period)"""

SQL_BY_QUERY.update(
    {
        "prices_in_base_series": PRICES_IN_BASE_SERIES_SQL,
        "position_returns": POSITION_RETURNS_SQL,
        "price_pulse": PRICE_PULSE_SQL,
    }
)

SYMBOL_UNIVERSE_SQL = _with(LOTS_CTE) + """
SELECT DISTINCT ticker AS symbol, 'security' AS kind FROM lots WHERE row_kind = 'security'
UNION
SELECT DISTINCT 'AUD' || currency || '=X', 'fx' FROM lots
WHERE row_kind IN ('security', 'cash') AND currency IS NOT NULL AND currency <> 'AUD'"""

PRICE_HISTORY_WINDOW_SQL = _with(LOTS_CTE) + f"""
SELECT DISTINCT p.symbol, p.price_date, p.close FROM prices p
WHERE p.close IS NOT NULL AND p.price_date BETWEEN DATE '2024-06-30' AND {AS_OF}
  AND p.symbol IN (
    SELECT ticker FROM lots WHERE row_kind = 'security'
    UNION
    SELECT 'AUD' || currency || '=X' FROM lots
    WHERE row_kind = 'security' AND currency IS NOT NULL AND currency <> 'AUD')"""

VALUE_AT_COST_SQL = _with(LOTS_CTE) + """
SELECT portfolio_id, row_seq, row_kind, ticker, avg_cost AS price, avg_cost * shares AS mv,
  avg_cost * shares AS cost, 0.0 AS pnl, 0.0 AS day_pct, row_kind = 'security' AS price_missing
FROM lots WHERE row_kind <> 'capital'"""

CONTRIBUTED_CAPITAL_SQL = _with(*_CHAIN[:6]) + "\nSELECT portfolio_id, capital FROM totals"

POSITION_WEIGHTS_SQL = _on_orders(
    "SELECT portfolio_id, ticker, basis, denominator, mv, weight_pct FROM weights"
)

POSITION_NOTES_SQL = _on_orders(
    """
SELECT portfolio_id,
  row_number() OVER (PARTITION BY portfolio_id ORDER BY mv DESC, ticker) AS rank,
  ticker, role, platforms, shares, avg_cost_native, price, day_pct, currency, mv, pnl, pnl_pct,
  weight_pct, target_pct, drift_pct, stop_price, stop_dist_pct,
  CASE WHEN target_pct IS NULL THEN 'SET_TARGET' WHEN stop_dist_pct < 5 THEN 'NEAR_STOP'
       WHEN rebalance < -1000 THEN 'TRIM' WHEN rebalance > 1000 THEN 'ADD' ELSE 'HOLD' END AS note
FROM orders"""
)

FILTER_POSITIONS_SQL = _on_orders(
    """
SELECT portfolio_id, ticker, role, currency, mv, weight_pct, target_pct, drift_pct, rebalance,
  action FROM orders WHERE role = 'Core'"""
)

SEARCH_POSITIONS_SQL = _on_orders(
    """
SELECT portfolio_id, ticker, name, mv, weight_pct, drift_pct, action FROM orders
WHERE regexp_matches(ticker, '(?i)fund|^b')
   OR coalesce(regexp_matches(name, '(?i)fund|^b'), false)"""
)

WATCHLIST_POSITIONS_SQL = _on_orders(
    """
SELECT portfolio_id, ticker, shares, target_pct, rebalance, rebalance_native, order_label
FROM orders WHERE target_pct IS NOT NULL AND shares <= 0"""
)

UNTARGETED_POSITIONS_SQL = _on_orders(
    "SELECT portfolio_id, ticker, mv, weight_pct FROM orders WHERE target_pct IS NULL"
)

POSITION_FACETS_SQL = _on_orders(
    """
SELECT DISTINCT portfolio_id, 'role' AS facet, role AS value FROM positions WHERE role IS NOT NULL
UNION
SELECT DISTINCT portfolio_id, 'currency', currency FROM positions WHERE currency IS NOT NULL"""
)

CANDIDATES_CTE = """
trims AS (
  SELECT portfolio_id,
    row_number() OVER (PARTITION BY portfolio_id ORDER BY rebalance ASC, ticker) AS rank,
    ticker, drift_pct, rebalance, rebalance_native, order_label
  FROM orders WHERE rebalance < -1000),
adds AS (
  SELECT portfolio_id,
    row_number() OVER (PARTITION BY portfolio_id ORDER BY rebalance DESC, ticker) AS rank,
    ticker, drift_pct, rebalance, rebalance_native, order_label
  FROM orders WHERE rebalance > 1000),
stops AS (
  SELECT portfolio_id,
    row_number() OVER (PARTITION BY portfolio_id ORDER BY stop_dist_pct ASC, ticker) AS rank,
    ticker, price, stop_price, stop_dist_pct
  FROM positions WHERE stop_dist_pct IS NOT NULL AND stop_dist_pct < 10)"""

TRIM_CANDIDATES_SQL = _with(*_CHAIN, CANDIDATES_CTE) + "\nSELECT * FROM trims"
ADD_CANDIDATES_SQL = _with(*_CHAIN, CANDIDATES_CTE) + "\nSELECT * FROM adds"
NEAR_STOP_SQL = _with(*_CHAIN, CANDIDATES_CTE) + "\nSELECT * FROM stops"

DRIFT_RANKING_SQL = _on_orders(
    """
SELECT portfolio_id, ticker, drift_pct,
  row_number() OVER (PARTITION BY portfolio_id ORDER BY abs(drift_pct) DESC NULLS LAST, ticker)
    AS abs_rank,
  CASE WHEN drift_pct IS NOT NULL THEN row_number() OVER (
    PARTITION BY portfolio_id, drift_pct IS NULL ORDER BY drift_pct ASC, ticker) END AS signed_rank
FROM orders"""
)

REBALANCE_EXECUTION_PLAN_SQL = _with(*_CHAIN, CANDIDATES_CTE) + """
SELECT portfolio_id, 'TRIM' AS list, rank, ticker, rebalance AS amount, order_label,
  NULL::DOUBLE AS stop_dist_pct FROM trims
UNION ALL
SELECT portfolio_id, 'ADD', rank, ticker, rebalance, order_label, NULL FROM adds
UNION ALL
SELECT portfolio_id, 'NEAR_STOP', rank, ticker, NULL, NULL, stop_dist_pct FROM stops
UNION ALL
SELECT portfolio_id, 'WATCHLIST',
  row_number() OVER (PARTITION BY portfolio_id ORDER BY ticker), ticker, rebalance, order_label, NULL
FROM orders WHERE target_pct IS NOT NULL AND shares <= 0
UNION ALL
SELECT portfolio_id, 'NO_TARGET',
  row_number() OVER (PARTITION BY portfolio_id ORDER BY ticker), ticker, NULL, NULL, NULL
FROM orders WHERE target_pct IS NULL"""

CASH_BAND_SQL = _with(*_CHAIN[:6]) + """
SELECT portfolio_id, cash, cash_pct,
  CASE WHEN cash_pct < 5 THEN 'BELOW_FLOOR' WHEN cash_pct <= 15 THEN 'WITHIN_BAND'
       ELSE 'ABOVE_BAND' END AS cash_state
FROM totals"""

PORTFOLIO_KPIS_SQL = (
    RISK_STATUS_SQL.replace(
        "\nSELECT portfolio_id, top3_pct, cash_pct, invested_pct, positions,",
        ",\nstatus AS (SELECT portfolio_id, top3_pct, cash_pct, invested_pct, positions,",
        1,
    )
    + """),
day AS (SELECT p.portfolio_id, sum(p.day_pct / 100 * p.mv) AS day_pnl
        FROM positions p JOIN totals t USING (portfolio_id) WHERE t.equity > 0
        GROUP BY p.portfolio_id),
largest AS (SELECT r.portfolio_id, r.ticker, r.mv / t.total * 100 AS pct
            FROM ranked r JOIN totals t USING (portfolio_id) WHERE r.rn = 1 AND t.total <> 0)
SELECT t.portfolio_id, t.total, t.equity, t.cash, t.cash_pct, t.lifetime_pnl, t.lifetime_pnl_pct,
  d.day_pnl, l.ticker AS largest_ticker, l.pct AS largest_pct, s.top3_pct, s.positions, s.status
FROM totals t LEFT JOIN day d USING (portfolio_id) LEFT JOIN largest l USING (portfolio_id)
LEFT JOIN status s USING (portfolio_id)"""
)

REPORTING_PERIODS_SQL = _with(*_CHAIN[:6], LEDGER_CTE, SERIES_CTE) + "\nSELECT * FROM periods"

TWR_FROM_DATE_SQL = _with(*_CHAIN[:6], LEDGER_CTE, SERIES_CTE) + """
, b1 AS (
  SELECT portfolio_id, coalesce(max(step) FILTER (WHERE snap_date <= DATE '2025-01-01'), 1)
    AS base_step, count(*) AS n_rows
  FROM series GROUP BY portfolio_id)
SELECT b.portfolio_id,
  CASE WHEN b.n_rows >= 2 AND count(f.step) > 0 AND bool_and(f.growth IS NOT NULL)
       THEN (product(f.growth) - 1) * 100 END AS twr_pct,
  (SELECT s.snap_date FROM series s WHERE s.portfolio_id = b.portfolio_id
     AND s.step = b.base_step) AS base_date
FROM b1 b LEFT JOIN flows f ON f.portfolio_id = b.portfolio_id AND f.step > b.base_step
GROUP BY b.portfolio_id, b.n_rows, b.base_step""".replace("\n, b1 AS", ",\nb1 AS")

RETURNS_MATRIX_SQL = _with(*_CHAIN, FILLED_CTE) + """
SELECT portfolio_id, ticker,
  max(return_pct) FILTER (WHERE period = 'WTD') AS wtd,
  max(return_pct) FILTER (WHERE period = 'MTD') AS mtd,
  max(return_pct) FILTER (WHERE period = 'QTD') AS qtd,
  max(return_pct) FILTER (WHERE period = 'YTD') AS ytd,
  max(return_pct) FILTER (WHERE period = '1Y') AS one_year
FROM returns GROUP BY portfolio_id, ticker"""

DQ_SCORECARD_SQL = _on_orders(
    """
, missing AS (
  SELECT portfolio_id, 'no_price' AS chk, ticker FROM positions WHERE price_missing
  UNION ALL SELECT portfolio_id, 'no_target', ticker FROM positions WHERE target_weight IS NULL
  UNION ALL SELECT portfolio_id, 'no_sector', ticker FROM positions WHERE sector IS NULL
  UNION ALL SELECT portfolio_id, 'no_role', ticker FROM positions WHERE role IS NULL),
dups AS (
  SELECT portfolio_id, ticker || ' (' || platform || ')' AS item FROM lots
  WHERE row_kind = 'security' AND platform IS NOT NULL
  GROUP BY portfolio_id, ticker, platform HAVING count(*) > 1),
recon AS (
  SELECT t.portfolio_id, abs(coalesce(sum(p.mv), 0.0) + t.cash - t.total) < 1 AS ok
  FROM totals t LEFT JOIN positions p USING (portfolio_id) GROUP BY t.portfolio_id, t.cash, t.total),
fails AS (
  SELECT portfolio_id, chk, array_to_string(list_sort(list(ticker)), ', ') AS offenders
  FROM missing GROUP BY portfolio_id, chk
  UNION ALL
  SELECT portfolio_id, 'duplicate_lots', array_to_string(list_sort(list(item)), ', ')
  FROM dups GROUP BY portfolio_id
  UNION ALL
  SELECT portfolio_id, 'reconciliation', '' FROM recon WHERE NOT ok),
grid AS (
  SELECT t.portfolio_id, c.chk FROM totals t CROSS JOIN (VALUES ('no_price'), ('no_target'),
    ('no_sector'), ('no_role'), ('duplicate_lots'), ('reconciliation')) c(chk))
SELECT g.portfolio_id, g.chk AS "check", f.offenders IS NULL AS passed,
  coalesce(f.offenders, '') AS offenders,
  count(f.offenders) OVER (PARTITION BY g.portfolio_id) AS issues
FROM grid g LEFT JOIN fails f USING (portfolio_id, chk)"""
).replace("\n, missing AS", ",\nmissing AS")

SQL_BY_QUERY.update(
    {
        "symbol_universe": SYMBOL_UNIVERSE_SQL,
        "price_history_window": PRICE_HISTORY_WINDOW_SQL,
        "value_at_cost": VALUE_AT_COST_SQL,
        "contributed_capital": CONTRIBUTED_CAPITAL_SQL,
        "position_weights": POSITION_WEIGHTS_SQL,
        "position_notes": POSITION_NOTES_SQL,
        "filter_positions": FILTER_POSITIONS_SQL,
        "search_positions": SEARCH_POSITIONS_SQL,
        "watchlist_positions": WATCHLIST_POSITIONS_SQL,
        "untargeted_positions": UNTARGETED_POSITIONS_SQL,
        "position_facets": POSITION_FACETS_SQL,
        "trim_candidates": TRIM_CANDIDATES_SQL,
        "add_candidates": ADD_CANDIDATES_SQL,
        "near_stop": NEAR_STOP_SQL,
        "drift_ranking": DRIFT_RANKING_SQL,
        "rebalance_execution_plan": REBALANCE_EXECUTION_PLAN_SQL,
        "reporting_periods": REPORTING_PERIODS_SQL,
        "twr_from_date": TWR_FROM_DATE_SQL,
        "returns_matrix": RETURNS_MATRIX_SQL,
    }
)

RISK_REPORT_SQL = (
    RISK_STATUS_SQL.replace(
        "\nSELECT portfolio_id, top3_pct, cash_pct, invested_pct, positions,",
        ",\nstatus AS (SELECT portfolio_id, top3_pct, cash_pct, invested_pct, positions,",
        1,
    )
    + """),
top10 AS (SELECT portfolio_id, CASE WHEN max(denominator) > 0
            THEN sum(mv) / max(denominator) * 100 ELSE 0.0 END AS top10_pct
          FROM ranked WHERE rn <= 10 GROUP BY portfolio_id),
hhi AS (SELECT portfolio_id, hhi, 1 / hhi AS effective_n,
          CASE WHEN hhi < 0.10 THEN 'DIVERSIFIED' WHEN hhi < 0.18 THEN 'MODERATE'
               ELSE 'CONCENTRATED' END AS hhi_state
        FROM (SELECT p.portfolio_id, sum((p.mv / t.equity) * (p.mv / t.equity)) AS hhi
              FROM positions p JOIN totals t USING (portfolio_id) WHERE t.equity > 0
              GROUP BY p.portfolio_id)),
expo AS (SELECT portfolio_id,
           CASE WHEN max(denominator) > 0 THEN coalesce(sum(mv) FILTER (WHERE high_beta), 0.0)
                / max(denominator) * 100 ELSE 0.0 END AS high_beta_pct,
           CASE WHEN max(denominator) > 0 THEN coalesce(sum(mv) FILTER (WHERE currency = 'JPY'), 0.0)
                / max(denominator) * 100 ELSE 0.0 END AS jpy_pct,
           CASE WHEN max(denominator) > 0 THEN coalesce(sum(mv) FILTER (WHERE currency = 'USD'), 0.0)
                / max(denominator) * 100 ELSE 0.0 END AS usd_pct
         FROM orders GROUP BY portfolio_id),
day AS (SELECT p.portfolio_id, sum(p.day_pct / 100 * p.mv) AS day_pnl
        FROM positions p JOIN totals t USING (portfolio_id) WHERE t.equity > 0
        GROUP BY p.portfolio_id),
themes AS (SELECT portfolio_id, count(DISTINCT coalesce(sector, 'Unassigned')) AS n
           FROM orders GROUP BY portfolio_id)
SELECT t.portfolio_id, coalesce(x.top10_pct, 0.0) AS top10_pct, h.hhi, h.effective_n, h.hhi_state,
  t.cash_pct,
  CASE WHEN t.cash_pct < 5 THEN 'BELOW_FLOOR' WHEN t.cash_pct <= 15 THEN 'WITHIN_BAND'
       ELSE 'ABOVE_BAND' END AS cash_state,
  coalesce(e.high_beta_pct, 0.0) AS high_beta_pct, coalesce(e.jpy_pct, 0.0) AS jpy_pct,
  coalesce(e.usd_pct, 0.0) AS usd_pct, d.day_pnl, coalesce(th.n, 0) AS theme_count, s.status
FROM totals t LEFT JOIN top10 x USING (portfolio_id) LEFT JOIN hhi h USING (portfolio_id)
LEFT JOIN expo e USING (portfolio_id) LEFT JOIN day d USING (portfolio_id)
LEFT JOIN themes th USING (portfolio_id) LEFT JOIN status s USING (portfolio_id)"""
)

PERFORMANCE_REPORT_SQL = _with(*_CHAIN, FILLED_CTE, LEDGER_CTE, SERIES_CTE) + """
, tw AS (
  SELECT portfolio_id, period, twr_pct, base_date,
    CASE WHEN twr_pct IS NOT NULL THEN date_diff('day', start, base_date) > 3 END AS late_start
  FROM twr),
pulse AS (
  SELECT portfolio_id, period, CASE WHEN sw > 0.5 THEN swr / sw END AS pulse_pct,
    sw * 100 AS coverage_pct
  FROM (
    SELECT p.portfolio_id, s.period,
      coalesce(sum(p.mv / t.equity) FILTER (WHERE r.return_pct IS NOT NULL), 0.0) AS sw,
      sum(p.mv / t.equity * r.return_pct) AS swr
    FROM positions p JOIN totals t USING (portfolio_id) CROSS JOIN pstarts s
    LEFT JOIN returns r ON r.portfolio_id = p.portfolio_id AND r.ticker = p.ticker
      AND r.period = s.period
    WHERE t.equity <> 0 GROUP BY p.portfolio_id, s.period))
SELECT coalesce(tw.portfolio_id, pulse.portfolio_id) AS portfolio_id,
  coalesce(tw.period, pulse.period) AS period, tw.twr_pct, tw.base_date, tw.late_start,
  pulse.pulse_pct, pulse.coverage_pct
FROM tw FULL OUTER JOIN pulse ON tw.portfolio_id = pulse.portfolio_id AND tw.period = pulse.period
""".replace("\n, tw AS", ",\ntw AS")

SQL_BY_QUERY.update(
    {
        "performance_report": PERFORMANCE_REPORT_SQL,
    }
)

HOLDINGS_CURRENT_MERGE_SQL = _with(LOTS_CTE) + """
SELECT portfolio_id, row_seq, exported_at,
  CASE WHEN ticker = 'CAPITAL' THEN 'capital' WHEN ticker = 'Cash' THEN 'cash'
       ELSE 'security' END AS row_kind,
  ticker, name, platform, currency, shares, avg_cost, target_weight, stop_price, role, sector
FROM cl WHERE ticker IS NOT NULL"""

TICK_INGEST_SQL = """
SELECT DISTINCT tick_id, symbol, ts, price, received_at,
  CAST(timezone('UTC', ts) AS DATE) AS trade_date
FROM ticks WHERE price > 0"""

STREAM_LATEST_QUOTES_SQL = """
SELECT DISTINCT ON (symbol) symbol, price, ts, tick_id
FROM ticks WHERE price > 0
ORDER BY symbol, ts DESC, tick_id DESC"""

MARKET_SESSION_TAGS_SQL = """
SELECT tick_id, symbol, ts,
  CASE WHEN isodow(l) >= 6 THEN 'WEEKEND'
       WHEN m >= 240 AND m < 570 THEN 'PRE_MARKET'
       WHEN m >= 570 AND m < 960 THEN 'OPEN'
       WHEN m >= 960 AND m < 1200 THEN 'POST_MARKET'
       ELSE 'OVERNIGHT' END AS session
FROM (
  SELECT DISTINCT tick_id, symbol, ts, l, hour(l) * 60 + minute(l) AS m
  FROM (SELECT tick_id, symbol, ts, timezone('UTC', ts) - INTERVAL 5 HOUR AS l FROM ticks))"""

SQL_BY_QUERY.update(
    {
    }
)

LIVE_CTE = """
live AS (SELECT DISTINCT ON (symbol) symbol, price FROM ticks WHERE price > 0
         ORDER BY symbol, ts DESC, tick_id DESC)"""

STREAM_REVALUATION_SQL = _with(LOTS_CTE, LIVE_CTE) + """,
lv AS (
  SELECT l.*,
    CASE WHEN l.row_kind = 'security' THEN coalesce(q.price, l.avg_cost)
         WHEN l.row_kind = 'cash' THEN 1.0 END AS px,
    l.row_kind = 'security' AND q.price IS NULL AS missing,
    CASE WHEN coalesce(l.currency, 'AUD') = 'AUD' THEN 1.0 WHEN x.price > 0 THEN x.price
         WHEN f.rate IS NOT NULL THEN f.rate ELSE 1.0 END AS rate
  FROM lots l
  LEFT JOIN live q ON l.row_kind = 'security' AND q.symbol = l.ticker
  LEFT JOIN live x ON x.symbol = 'AUD' || coalesce(l.currency, 'AUD') || '=X'
  LEFT JOIN fx_fallback f ON f.currency = coalesce(l.currency, 'AUD')),
t AS (
  SELECT portfolio_id,
    coalesce(sum(px * shares / rate) FILTER (WHERE row_kind = 'cash'), 0.0) AS cash,
    coalesce(sum(px * shares / rate) FILTER (WHERE row_kind = 'security'), 0.0) AS equity,
    coalesce(
      CASE WHEN sum(shares) FILTER (WHERE row_kind = 'capital') <> 0
           THEN sum(shares) FILTER (WHERE row_kind = 'capital') END,
      sum(avg_cost) FILTER (WHERE row_kind = 'capital'), 0.0) AS capital,
    coalesce(sum((px - avg_cost) * shares / rate) FILTER (WHERE row_kind = 'security'), 0.0)
      AS stock_pnl,
    count(DISTINCT ticker) FILTER (WHERE missing) AS unpriced_positions
  FROM lv GROUP BY portfolio_id)
SELECT portfolio_id, cash, equity, cash + equity AS total, capital,
  cash + equity - capital AS lifetime_pnl, stock_pnl, unpriced_positions FROM t"""

STREAM_NEAR_STOP_SQL = _with(*_CHAIN, LIVE_CTE) + """
SELECT p.portfolio_id, p.ticker, q.price AS live_price, p.stop_price,
  (q.price - p.stop_price) / q.price * 100 AS live_dist_pct,
  (q.price - p.stop_price) / q.price * 100 < 0 AS breached
FROM positions p JOIN live q ON q.symbol = p.ticker
WHERE p.stop_price > 0 AND (q.price - p.stop_price) / q.price * 100 < 10"""

STREAM_DAILY_MOVERS_SQL = _with(*_CHAIN, LIVE_CTE) + """,
lp AS (
  SELECT p.portfolio_id, p.ticker,
    CASE WHEN c.price = 0 THEN 0.0 ELSE (q.price / c.price - 1) * 100 END AS live_pct
  FROM positions p JOIN live q ON q.symbol = p.ticker JOIN quotes c ON c.symbol = p.ticker),
moved AS (SELECT * FROM lp WHERE portfolio_id IN (SELECT portfolio_id FROM lp WHERE live_pct <> 0))
SELECT portfolio_id, 'top' AS side, rank, ticker, live_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY live_pct DESC, ticker) AS rank
  FROM moved) WHERE rank <= 3
UNION ALL
SELECT portfolio_id, 'bottom', rank, ticker, live_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY portfolio_id ORDER BY live_pct ASC, ticker) AS rank
  FROM moved) WHERE rank <= 3"""

SQL_BY_QUERY.update(
    {
    }
)
