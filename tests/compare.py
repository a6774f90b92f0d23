"""Run DuckDB statements and compare results with Spark DataFrames.

Both sides are compared as Python values: NULL is ``None``, NaN stays NaN,
timestamps are compared in UTC, doubles with a relative tolerance of 1e-9.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from tests.conftest import LANDED_TABLES


class Result:
    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def duckdb_result(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, bool):
            return (2, str(v))
        if isinstance(v, (int, float)):
            f = float(v)
            return (1, "nan") if math.isnan(f) else (1, f"{round(f, 6):+.6f}")
        return (3, str(v))
    return tuple(k(v) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (float, int)) and isinstance(b, (float, int)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, expected: Result, ordered: bool = False) -> None:
    """Same columns and the same rows (as a multiset unless ``ordered``)."""
    assert list(spark_df.columns) == expected.columns, (spark_df.columns, expected.columns)
    got = spark_rows(spark_df)
    want = [tuple(_norm(v) for v in r) for r in expected.rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), \
            f"row {i}: {g} != {w}"


def assert_same_frames(got, want, ordered: bool = False) -> None:
    """Two Spark DataFrames hold the same rows (doubles within tolerance)."""
    assert_same_rows(got, Result(want.columns, [tuple(r) for r in want.collect()]), ordered)
