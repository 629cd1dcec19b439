"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("uplink_log", "tracker_frames", "mqtt_inbox", "route_rules", "store_records", "export_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows_of_sql(data_dir: str, sql: str) -> list[dict]:
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if hasattr(v, "asDict"):
        return {k: norm(x) for k, x in v.asDict().items()}
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same(a, b, tol=1e-9) -> bool:
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(same(a[k], b[k], tol) for k in a)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a == b
    return a == b


def assert_same_rows(got: list[dict], want: list[dict], key: list[str], tol=1e-9):
    """Rows match by key; every column of ``want`` must be equal in ``got``."""
    def k(r):
        return tuple("" if r[c] is None else str(norm(r[c])) for c in key)

    g = sorted(got, key=k)
    w = sorted(want, key=k)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for x, y in zip(g, w):
        for c in y:
            assert c in x, f"missing column {c}"
            assert same(x[c], y[c], tol), f"key {k(y)} column {c}: {x[c]!r} != {y[c]!r}"
