"""Approximate summaries stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake import jobs


def test_distinct_facilities_within_five_percent(spark, sf001):
    exact = {r[0]: r[1] for r in jobs.standardize_staffing(spark, sf001)
             .groupBy("year_month").agg(F.countDistinct("ccn")).collect()}
    got = {r[0]: r[1] for r in jobs.approx_facilities_by_month(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_rank_within_one_percent(spark, odd):
    rows = jobs.fact_with_state(spark, odd).filter(F.col("nurse_to_patient_ratio").isNotNull())
    values = {}
    for state, ratio in rows.select("facility_state", "nurse_to_patient_ratio").collect():
        values.setdefault(state, []).append(ratio)
    for r in jobs.ratio_quantiles_by_state(spark, odd).collect():
        v = sorted(values[r["facility_state"]])
        n = len(v)
        assert r["ratios"] == n
        for q, got in ((0.5, r["median_ratio"]), (0.9, r["p90_ratio"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_heavy_hitters(spark, odd):
    fact = jobs.staffing_enriched(spark, odd)
    total = fact.count()
    exact = {r[0]: r[1] / total for r in fact.groupBy("ccn").count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in jobs.busiest_facilities_approx(spark, odd).collect()}
    assert {k for k, s in exact.items() if s >= 0.05} <= set(got)
    assert all(exact[k] >= 0.04 and abs(exact[k] - s) <= 0.005 for k, s in got.items())
