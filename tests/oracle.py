"""Run a job's DuckDB SQL over a folder of Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "cost_usage",
    "cost_export_lines",
    "team_budgets",
    "team_growth",
    "seasonal_factors",
    "weekday_factors",
    "planned_spikes",
    "exchange_rates",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (round(x, 6) if isinstance(x, float) else str(x))) for x in row)


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def same_value(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want, ordered: bool = False, rel: float = 1e-9):
    gcols, grows = got
    wcols, wrows = want
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    assert len(grows) == len(wrows), f"row counts differ: {len(grows)} vs {len(wrows)}"
    if not ordered:
        grows = sorted(grows, key=_key)
        wrows = sorted(wrows, key=_key)
    for i, (g, w) in enumerate(zip(grows, wrows)):
        for c, a, b in zip(gcols, g, w):
            assert same_value(a, b, rel), f"row {i} column {c}: {a!r} vs {b!r}\n{g}\n{w}"
