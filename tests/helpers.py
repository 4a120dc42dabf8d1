"""Comparison helpers: run reference SQL in DuckDB over the tables and compare multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from quire.schemas import TABLES


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in list(TABLES):
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def assert_same(df, root: str, sql: str):
    cols, got_sql = duck(root, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    expected = sorted((tuple(norm(x) for x in r) for r in got_sql), key=repr)
    actual = rows(df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    diff = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not diff, diff[:3]
