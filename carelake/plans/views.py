"""Named, replaceable reporting views over the processed tables."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.model import enrich, with_state
from carelake.plans import batch, reports

ENRICHED_VIEW = "v_fact_staffing_enriched"
MONTHLY_VIEW = "v_monthly_staffing_kpis"
FACILITY_VIEW = "v_top_facilities_utilization"


def register_reporting_views(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Publish the enriched fact, the monthly KPIs and the facility KPIs as
    views over the processed tables (replacing views of the same name) and
    return one row per view with its row count."""
    fact = batch.read_fact(spark, paths[batch.FACT_TABLE])
    enriched = enrich(fact, spark.read.parquet(paths[batch.DIMENSION_TABLE]))
    views = {ENRICHED_VIEW: enriched, MONTHLY_VIEW: reports.monthly_kpis(enriched),
             FACILITY_VIEW: reports.facility_kpis(enriched)}
    for name, rows in views.items():
        rows.createOrReplaceTempView(name)
    counts = [rows.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("view_name"), "row_count") for name, rows in views.items()]
    return functools.reduce(DataFrame.unionByName, counts)


def reports_from_processed(spark: SparkSession, processed_root: str) -> dict[str, DataFrame]:
    """The dashboard and KPI reports computed from the processed tables (the
    written fact and dimension), by report name.

    The fact is read with its month partitions, so a month filter on any of
    these reports prunes folders; the dimension is joined after a size check.
    """
    paths = batch.table_paths(processed_root)
    fact = batch.read_fact(spark, paths[batch.FACT_TABLE])
    dim = spark.read.parquet(paths[batch.DIMENSION_TABLE])
    enriched = enrich(fact, dim)
    stated = with_state(fact, dim)
    return {
        "monthly_staffing_kpis": reports.monthly_kpis(fact),
        "facility_kpis": reports.facility_kpis(enriched),
        "monthly_ratio_trend": reports.monthly_ratio_trend(fact),
        "state_staffing_ranking": reports.state_staffing_ranking(stated),
        "facility_monthly_trend": reports.facility_monthly_trend(enriched),
        "top_utilization_providers": reports.top_utilization_providers(enriched),
        "top_nurse_hours_providers": reports.top_nurse_hours_providers(enriched),
        "state_month_kpis": reports.state_month_kpis(enriched),
        "monthly_kpis_rollup": reports.monthly_kpis_rollup(enriched),
        "role_mix_by_state": reports.role_mix_by_state(enriched),
        "over_capacity_days": reports.over_capacity_days(fact),
    }
