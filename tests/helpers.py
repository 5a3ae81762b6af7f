"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    """Folder of the test tables at ``scale`` (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(DATA_DIR, scale)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 9)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, table_dir: str, names) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(got: Counter, want: Counter, n: int = 5) -> str:
    extra = list((got - want).elements())[:n]
    missing = list((want - got).elements())[:n]
    return f"extra={extra} missing={missing} (got {sum(got.values())}, want {sum(want.values())})"
