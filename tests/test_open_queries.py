"""Queries without a DuckDB statement, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
import pandas as pd

from carelake import jobs
from carelake.operators.quality import discover_schema
from carelake.operators.standardize import standardize_staffing
from carelake.plans import analytics


def _monthly_census_by_hand(path: str) -> dict:
    """Average daily census per facility and month, computed with pandas from
    the raw file: latest load per file, padded key, strict dates, day sums."""
    staff = pd.read_parquet(path)
    staff = staff[staff["load_date"] == staff.groupby("source_file")["load_date"].transform("max")]
    ccn = staff["provnum"].where(staff["provnum"].isna(),
                                 staff["provnum"].str.pad(6, side="left", fillchar="0").str[:6])
    shaped = staff["workdate"].fillna("").str.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}")
    day = pd.to_datetime(staff["workdate"].where(shaped), format="%m/%d/%Y", errors="coerce")
    frame = pd.DataFrame({"ccn": ccn, "day": day, "census": staff["mdscensus"].fillna(0)})
    frame = frame.dropna(subset=["ccn", "day"])
    daily = frame.groupby(["ccn", "day"], as_index=False)["census"].sum()
    daily["m"] = daily["day"].dt.year * 12 + daily["day"].dt.month
    monthly = daily.groupby(["ccn", "m"])["census"].mean()
    out = {}
    for (key, m), v in monthly.items():
        out.setdefault(key, []).append((int(m), float(v)))
    return out


def test_census_forecast_matches_least_squares(spark, sf001):
    monthly = _monthly_census_by_hand(f"{sf001}/staff_daily.parquet")
    got = {r["ccn"]: r for r in jobs.census_forecast(spark, sf001).collect()}
    assert got.keys() == monthly.keys()
    for ccn, series in monthly.items():
        series.sort()
        last = series[-1][0]
        xs = np.array([x for x, _ in series], float)
        ys = np.array([v for _, v in series], float)
        if len(series) > 1:
            slope, intercept = np.polyfit(xs, ys, 1)
            want = max(intercept + slope * (last + 1), 0.0)
        else:
            want = max(ys[0], 0.0)
        assert got[ccn]["months_used"] == len(series)
        assert abs(got[ccn]["forecast_avg_daily_census"] - want) <= 1e-6 * max(1.0, abs(want))


def test_anomalies_find_tenfold_typos(spark):
    # Invented daily rows: steady staffing with two tenfold typing errors.
    rows = []
    start = dt.date(2024, 1, 1)
    for i in range(60):
        day = (start + dt.timedelta(days=i)).strftime("%m/%d/%Y")
        cna = 80.0 + (i % 5)
        if i in (17, 41):
            cna *= 10
        rows.append(("015009", day, 50 + (i % 3), 20.0, 30.0, cna))
    df = spark.createDataFrame(
        rows, "provnum string, workdate string, mdscensus bigint, hrs_rn double, "
              "hrs_lpn double, hrs_cna double")
    flagged = analytics.staffing_anomalies(standardize_staffing(df)).collect()
    days = sorted(r["work_date"] for r in flagged)
    assert days == [start + dt.timedelta(days=17), start + dt.timedelta(days=41)]
    assert all(r["reason"] == "hours" for r in flagged)


def test_schema_discovery_matches_python(spark, odd):
    roster = spark.read.parquet(f"{odd}/provider_roster.parquet")
    got = {r[0]: (r[1], r[2]) for r in discover_schema(roster).collect()}
    pdf = roster.toPandas()
    for field in roster.schema.fields:
        col = pdf[field.name]
        if field.dataType.simpleString() != "string":
            assert got[field.name] == (field.dataType.simpleString(), int(col.isna().sum()))
            continue
        vals = [v.strip(" ") for v in col if v is not None and v.strip(" ") != ""]
        empty = len(col) - len(vals)
        if field.name == "cms_certification_number" or not vals \
                or any(re.match(r"0[0-9]", v) for v in vals):
            kind = "string"
        elif all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in vals):
            kind = "bigint"
        elif all(re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", v) for v in vals):
            kind = "double"
        else:
            kind = "string"
        assert got[field.name] == (kind, empty), field.name
