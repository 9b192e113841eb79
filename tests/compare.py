"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os

import duckdb

TABLES = (
    "shape_datasets", "space_points", "point_lines", "wide_points", "bound_overrides",
    "embeddings", "orders",
)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _micros(v: dt.datetime) -> int:
    if v.tzinfo is None:
        return calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond
    return int(round(v.timestamp() * 1_000_000))


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return _micros(v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(_coarse(x))) for x in r)


def close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, root: str, sql: str, rel: float = 1e-9) -> int:
    """Both sides give the same columns and rows; floats agree to ``rel``."""
    left_cols = spark_df.columns
    left = sorted((tuple(norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right_cols, raw = duck_rows(root, sql)
    right = sorted((tuple(norm(v) for v in r) for r in raw), key=_key)
    assert left_cols == right_cols, (left_cols, right_cols)
    assert len(left) == len(right), (len(left), len(right))
    for x, y in zip(left, right):
        assert close(x, y, rel), (x, y)
    return len(left)
