"""Column rules checked against plain Python on generated values.

Each example is a batch of values evaluated by Spark in one DataFrame."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.functions.columns import (
    beds_value,
    facility_key,
    strict_work_date,
    total_nurse_hours,
)

KEY_CHARS = st.text(alphabet="0123456789ABCE ", max_size=9)
DATE_TEXT = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(
        lambda d: d.strftime("%m/%d/%Y")),
    st.from_regex(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\Z"),
    st.from_regex(r"\A[0-9]{8}\Z"),
    st.text(max_size=12))
HOURS = st.one_of(st.none(), st.just(float("nan")),
                  st.floats(min_value=0, max_value=1e4, allow_nan=False))


def _python_key(s):
    if s is None:
        return None
    return s.rjust(6, "0")[:6]


def _python_date(s):
    if s is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%m/%d/%Y").date()
    except ValueError:
        return None


def _zero(v):
    return 0.0 if v is None or math.isnan(v) else v


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), KEY_CHARS), min_size=1, max_size=200))
def test_facility_key(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(facility_key("k")).collect()]
    assert got == [_python_key(k) for k in keys]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), DATE_TEXT), min_size=1, max_size=200))
def test_strict_work_date(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_work_date("t")).collect()]
    assert got == [_python_date(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(HOURS, HOURS, HOURS), min_size=1, max_size=200))
def test_total_nurse_hours(spark, rows):
    df = spark.createDataFrame(rows, "hrs_rn double, hrs_lpn double, hrs_cna double")
    got = [r[0] for r in df.select(total_nurse_hours()).collect()]
    want = [(_zero(a) + _zero(b)) + _zero(c) for a, b, c in rows]
    assert all(math.isclose(g, w, rel_tol=1e-12, abs_tol=1e-12) for g, w in zip(got, want))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.none(), st.just("N/A"), st.just(""), st.just("  "),
    st.integers(min_value=0, max_value=999).map(str),
    st.integers(min_value=0, max_value=999).map(lambda n: f"  {n} ")), min_size=1, max_size=100))
def test_beds_value(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(beds_value("t")).collect()]
    want = [float(t.strip()) if t is not None and t.strip().isdigit() else None for t in texts]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.sampled_from(["a", "B", "b", "É"])),
                          st.one_of(st.none(), st.sampled_from(["1", "10", "2"]))),
                min_size=1, max_size=120))
def test_null_last_key_picks_first_row(spark, rows):
    from pyspark.sql import functions as F

    from carelake.functions.columns import null_last_key

    df = spark.createDataFrame(rows, "g int, a string, b string")
    got = {r["g"]: (r["m"]["v0"], r["m"]["v1"]) for r in
           df.groupBy("g").agg(F.min(null_last_key("a", "b")).alias("m")).collect()}

    def order(row):
        _, a, b = row
        return (a is None, (a or "").encode(), b is None, (b or "").encode())

    want = {}
    for row in sorted(rows, key=order):
        want.setdefault(row[0], (row[1], row[2]))
    assert got == want


def test_lookalike_numbers_and_dates_are_null(spark):
    rows = spark.createDataFrame([(x,) for x in ("NaN", "Infinity", "120d", "12f", "1e2", " 40 ")], "x string")
    assert [r[0] for r in rows.select(beds_value("x")).collect()] == [None] * 4 + [100.0, 40.0]
    rows = spark.createDataFrame([("01/02/2024\n",), ("01/02/0000",), ("01/02/2024",)], "x string")
    assert [str(r[0]) for r in rows.select(strict_work_date("x")).collect()] == ["None", "None", "2024-01-02"]
