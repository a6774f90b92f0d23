"""Invariants of the model on the test tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from carelake import jobs
from carelake.operators.model import build_fact
from carelake.operators.standardize import standardize_provider, standardize_staffing
from carelake.sources.tables import latest_load, latest_load_per_file, read_table


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_dimension_key_is_unique(spark, tables):
    dim = jobs.dim_facility(spark, tables)
    assert dim.count() == dim.select("ccn").distinct().count()


def test_report_totals_agree(spark, tables):
    monthly = jobs.monthly_staffing_kpis(spark, tables).agg(F.sum("total_nurse_hours")).head()[0]
    facility = jobs.facility_kpis(spark, tables).agg(F.sum("total_nurse_hours")).head()[0]
    overall = (jobs.monthly_kpis_rollup(spark, tables).filter(F.col("level") == "all")
               .select("total_nurse_hours").head()[0])
    assert math.isclose(monthly, facility, rel_tol=1e-9)
    assert math.isclose(monthly, overall, rel_tol=1e-9)


def test_fact_rows_equal_staffing_rows_with_unique_roster_keys(spark, tables):
    staffing = standardize_staffing(latest_load_per_file(read_table(spark, tables, "staff_daily")))
    roster = standardize_provider(latest_load(read_table(spark, tables, "provider_roster")))
    unique = roster.dropDuplicates(["ccn"])
    assert build_fact(staffing, unique).count() == staffing.count()
    repeated = roster.filter(F.col("ccn").isNotNull()).groupBy("ccn").count().filter("count > 1")
    extra = (staffing.join(repeated, "ccn").agg(F.sum(F.col("count") - 1)).head()[0]) or 0
    assert build_fact(staffing, roster).count() == staffing.count() + extra


def test_enriched_keeps_every_fact_row(spark, tables):
    assert jobs.staffing_enriched(spark, tables).count() == jobs.staffing_batch_refresh(
        spark, tables).count()


def test_second_run_changes_nothing(spark, tables):
    first = sorted(map(str, jobs.facility_kpis(spark, tables).collect()))
    second = sorted(map(str, jobs.facility_kpis(spark, tables).collect()))
    assert first == second


def test_validation_splits_rows_without_loss(spark, tables):
    from carelake.operators.quality import split_valid
    raw = latest_load_per_file(read_table(spark, tables, "staff_daily"))
    valid, rejected = split_valid(raw)
    assert rejected.columns == raw.columns + ["reason"]
    together = valid.unionByName(rejected.drop("reason"))
    assert sorted(map(str, together.collect())) == sorted(map(str, raw.collect()))
    assert valid.filter(F.col("provnum").isNull() | F.col("mdscensus").isNull()).count() == 0
