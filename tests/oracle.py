"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import math
import os

import duckdb
import datetime

FEEDS = (
    "sensor_readings",
    "gate_commands",
    "log_lines",
    "page_actions",
    "login_attempts",
    "order_events",
    "bus_records",
)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo else v
    return v


def _key(x):
    return (x is None, str(type(x)), x if x is not None else 0)


def _row_key(r):
    # Rows line up by their exact (non-float) columns first, so values equal
    # within tolerance never change places; floats only break ties.
    exact = tuple(_key(x) for x in r if not isinstance(x, float))
    approx = tuple(round(x, 3) for x in r if isinstance(x, float))
    return (exact, approx)


def _sorted(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_row_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got, want) -> bool:
    return len(got) == len(want) and all(
        len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)) for g, w in zip(got, want)
    )


def spark_rows(df, cols=None) -> list[tuple]:
    cols = cols or df.columns
    return _sorted(tuple(r) for r in df.select(*cols).collect())


def sql_rows(base_dir: str, sql: str, cols) -> list[tuple]:
    con = duck(base_dir)
    rel = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    return _sorted(rel.fetchall())


def assert_same(df, base_dir: str, sql: str) -> int:
    cols = df.columns
    got = spark_rows(df, cols)
    want = sql_rows(base_dir, sql, cols)
    if not same_rows(got, want):
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}; extra {extra}; missing {missing}"
        )
    return len(got)
