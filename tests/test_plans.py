"""Physical plans: no Python evaluation, pruned and pushed-down scans,
broadcast joins against the roster, top-k without a full sort."""

from __future__ import annotations

import pytest

from carelake import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["staffing_enriched", "monthly_staffing_kpis", "facility_kpis",
                                  "top_utilization_providers", "facility_rolling_7day_hprd",
                                  "staffing_duplicate_rows", "provider_history_scd2",
                                  "run_summary", "listing_stream_ingest"])
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_fact_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(jobs.monthly_ratio_trend(spark, sf001))
    assert "hrs_medaide" not in plan and "provname" not in plan
    assert "GreaterThanOrEqual(load_date" in plan


def test_roster_is_broadcast_and_latest_load_pushed(spark, sf001):
    plan = _plan(jobs.staffing_enriched(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "EqualTo(load_date" in plan


def test_top_k_keeps_ten_per_task(spark, sf001):
    plan = _plan(jobs.top_nurse_hours_providers(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_broadcast_bound_falls_back_to_a_shuffle_join(spark):
    from carelake.operators.joins import join_checked, row_limit
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(50).withColumnRenamed("id", "k")
    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(join_checked(big, small, "k", "inner"))
    assert not hinted(join_checked(big, small, "k", "inner", limit=10))
    wide = spark.range(1).selectExpr(*[f"'x' AS c{i}" for i in range(40)])
    assert row_limit(wide) < 2_000_000
    assert join_checked(big, small, "k", "inner", limit=10).count() == 50
