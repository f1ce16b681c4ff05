"""Comparison of query results as multisets, floats to ten significant digits."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def norm(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]):
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"missing {missing} extra {extra} ({len(actual)} vs {len(expected)})"


def duckdb_with_tables(tables_dir: str, names: list[str]):
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        path = os.path.join(tables_dir, f"{n}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{path}')")
    return con
