"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "access_log access_feed traffic_records ip_ranges ip_requests click_log log_rules rule_conditions "
    "topic_records flume_events text_lines cell_puts heartbeats"
).split()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return v


def spark_rows(df):
    rows = []
    for r in df.collect():
        rows.append(tuple(_norm(_row_value(x)) for x in r))
    return rows


def _row_value(x):
    from pyspark.sql import Row

    if isinstance(x, Row):
        return tuple(_row_value(v) for v in x)
    if isinstance(x, list):
        return [_row_value(v) for v in x]
    return x


def duck_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    out = [tuple(_norm(_duck_value(x)) for x in r) for r in con.execute(sql).fetchall()]
    cols = [d[0] for d in con.description]
    return cols, out


def _duck_value(x):
    if isinstance(x, dict):
        return tuple(_duck_value(v) for v in x.values())
    if isinstance(x, list):
        return [_duck_value(v) for v in x]
    return x


def assert_same(df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    cg, ce = Counter(got), Counter(expected)
    if cg != ce:
        missing = list((ce - cg).elements())[:5]
        extra = list((cg - ce).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
