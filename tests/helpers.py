"""Comparison helpers shared by the tests."""

import datetime as dt
import math

import duckdb
import pandas as pd

from flightdeck.schemas import TABLES

INPUT_TABLES = list(TABLES)


def duckdb_over(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def spark_rows(df):
    return normalized(tuple(r) for r in df.collect())


def duck_rows(con, sql):
    return normalized(con.execute(sql).fetchall())


def _close(a, e, tolerance):
    if isinstance(a, float) and isinstance(e, float):
        return abs(a - e) <= tolerance
    if isinstance(a, tuple) and isinstance(e, tuple) and len(a) == len(e):
        return all(_close(x, y, tolerance) for x, y in zip(a, e))
    return a == e


def assert_same_rows(actual, expected, limit=5, tolerance=1e-6):
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    diffs = [(a, e) for a, e in zip(actual, expected) if not _close(a, e, tolerance)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:limit]}"
