"""Helpers for comparing query results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("holdings", "ledger", "prices", "ticks", "bucket_targets", "fx_fallback", "high_beta")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(records, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in records]


def spark_rows(df, columns):
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    recs = [dict(zip(names, r)) for r in cur.fetchall()]
    return rows_of(recs, columns)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def diff_rows(left, right, key_len):
    """Match rows by their first ``key_len`` values; return a list of differences."""
    def key(r):
        return tuple(str(x) for x in r[:key_len])

    lm, rm = {}, {}
    problems = []
    for r in left:
        if key(r) in lm:
            problems.append(("duplicate key left", r))
        lm[key(r)] = r
    for r in right:
        if key(r) in rm:
            problems.append(("duplicate key right", r))
        rm[key(r)] = r
    for k in lm.keys() - rm.keys():
        problems.append(("only spark", lm[k]))
    for k in rm.keys() - lm.keys():
        problems.append(("only sql", rm[k]))
    for k in lm.keys() & rm.keys():
        a, b = lm[k], rm[k]
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(("differs", a, b))
    return problems
