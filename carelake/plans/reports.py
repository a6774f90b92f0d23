"""Reporting views and dashboard datasets over the staffing fact.

Averages are unweighted over fact rows and skip NULLs; sums skip NULLs;
NULL grouping values form their own groups.  Every aggregate here is
decomposable, so Spark aggregates partially before the shuffle and one hot
facility cannot overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import hours_or_zero

# Number of groups in the dashboard top lists.
DASHBOARD_TOP = 10


def monthly_kpis(enriched: DataFrame) -> DataFrame:
    """Per month: mean hours per resident, mean utilization, total nurse hours
    and mean census (missing census counted as zero)."""
    return enriched.groupBy("year_month").agg(
        F.avg("nurse_to_patient_ratio").alias("avg_nurse_to_patient_ratio"),
        F.avg("bed_utilization_rate").alias("avg_bed_utilization_rate"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
        F.avg("mds_census").cast("double").alias("avg_mds_census"))


def facility_kpis(enriched: DataFrame) -> DataFrame:
    """Per (provider name, facility): mean utilization, mean hours per resident
    and total nurse hours, for every facility, unordered."""
    return enriched.groupBy("provider_name", "ccn").agg(
        F.avg("bed_utilization_rate").alias("avg_bed_utilization_rate"),
        F.avg("nurse_to_patient_ratio").alias("avg_nurse_to_patient_ratio"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"))


def facility_monthly_trend(enriched: DataFrame) -> DataFrame:
    """The monthly KPIs for each facility and provider name."""
    return enriched.groupBy("ccn", "provider_name", "year_month").agg(
        F.avg("nurse_to_patient_ratio").alias("avg_nurse_to_patient_ratio"),
        F.avg("bed_utilization_rate").alias("avg_bed_utilization_rate"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
        F.avg("mds_census").cast("double").alias("avg_mds_census"))


def monthly_ratio_trend(fact: DataFrame) -> DataFrame:
    """Mean hours per resident by month, months ascending, NULL month last."""
    return (fact.groupBy("year_month")
            .agg(F.avg("nurse_to_patient_ratio").alias("avg_ratio"))
            .orderBy(F.asc_nulls_last("year_month")))


def state_staffing_ranking(fact_with_state: DataFrame) -> DataFrame:
    """Mean hours per resident by facility state, highest first (NULL means
    last), ties by state ascending with NULL last."""
    return (fact_with_state.groupBy("facility_state")
            .agg(F.avg("nurse_to_patient_ratio").alias("avg_ratio"))
            .orderBy(F.desc_nulls_last("avg_ratio"), F.asc_nulls_last("facility_state")))


def top_utilization_providers(enriched: DataFrame, k: int = DASHBOARD_TOP) -> DataFrame:
    """The ``k`` provider names with the highest mean bed utilization.

    Grouping is by name alone, so facilities that share a name merge and rows
    without a name form one group.  The top-k is a ``TakeOrderedAndProject``:
    each task keeps its own ``k`` best before the final merge.
    """
    return (enriched.groupBy("provider_name")
            .agg(F.avg("bed_utilization_rate").alias("avg_utilization"))
            .orderBy(F.desc_nulls_last("avg_utilization"), F.asc_nulls_last("provider_name"))
            .limit(k))


def top_nurse_hours_providers(enriched: DataFrame, k: int = DASHBOARD_TOP) -> DataFrame:
    """The ``k`` provider names with the most nurse hours (name-based groups)."""
    return (enriched.groupBy("provider_name")
            .agg(F.sum("total_nurse_hours").alias("total_nurse_hours"))
            .orderBy(F.desc_nulls_last("total_nurse_hours"), F.asc_nulls_last("provider_name"))
            .limit(k))


def state_month_kpis(enriched: DataFrame) -> DataFrame:
    """Per (state, month): mean hours per resident, total hours, mean census
    and the number of distinct reporting facilities."""
    return enriched.groupBy("facility_state", "year_month").agg(
        F.avg("nurse_to_patient_ratio").alias("avg_nurse_to_patient_ratio"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
        F.avg("mds_census").cast("double").alias("avg_mds_census"),
        F.countDistinct("ccn").alias("facilities"))


def monthly_kpis_rollup(enriched: DataFrame) -> DataFrame:
    """KPIs by (state, month), by state and overall in one ``ROLLUP``.

    ``grouping_id`` tells rollup rows from groups whose value is NULL:
    level ``state_month``, ``state`` or ``all``.
    """
    rolled = enriched.rollup("facility_state", "year_month").agg(
        F.grouping_id().alias("gid"),
        F.sum("total_nurse_hours").alias("total_nurse_hours"),
        F.avg("nurse_to_patient_ratio").alias("avg_nurse_to_patient_ratio"),
        F.count(F.lit(1)).alias("rows"))
    level = (F.when(F.col("gid") == 0, "state_month")
             .when(F.col("gid") == 1, "state")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "facility_state", "year_month",
                         "total_nurse_hours", "avg_nurse_to_patient_ratio", "rows")


def role_mix_by_state(enriched: DataFrame) -> DataFrame:
    """Share of registered nurse, practical nurse and aide hours in the total,
    per state (NULL/NaN hours as zero; shares NULL when the total is zero)."""
    sums = enriched.groupBy("facility_state").agg(
        F.sum(hours_or_zero("hrs_rn")).alias("rn"),
        F.sum(hours_or_zero("hrs_lpn")).alias("lpn"),
        F.sum(hours_or_zero("hrs_cna")).alias("cna"))
    total = F.col("rn") + F.col("lpn") + F.col("cna")

    def share(c: str):
        return F.when(F.col("total_hours") != 0, F.col(c) / F.col("total_hours"))

    return (sums.withColumn("total_hours", total)
            .select("facility_state", "total_hours", share("rn").alias("rn_share"),
                    share("lpn").alias("lpn_share"), share("cna").alias("cna_share")))


def over_capacity_days(fact: DataFrame) -> DataFrame:
    """Facilities whose daily census exceeded certified beds: distinct days,
    rows and the greatest utilization."""
    over = fact.filter(F.col("bed_utilization_rate") > 1)
    return over.groupBy("ccn").agg(
        F.countDistinct("work_date").alias("over_days"),
        F.count(F.lit(1)).alias("over_rows"),
        F.max("bed_utilization_rate").alias("max_utilization"))


def shared_provider_names(dimension: DataFrame) -> DataFrame:
    """Provider names held by two or more facilities (exact text), with the
    number of facilities and of distinct states."""
    named = dimension.filter(F.col("provider_name").isNotNull())
    return (named.groupBy("provider_name")
            .agg(F.countDistinct("ccn").alias("facilities"),
                 F.countDistinct("facility_state").alias("states"))
            .filter(F.col("facilities") >= 2))


def preview(table: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """``n`` rows of a table for a quick look.

    Which rows is left open, so only a few are read; ``order_by`` makes the
    choice repeatable at the cost of reading the table.
    """
    if order_by:
        table = table.orderBy(*[F.asc_nulls_last(c) for c in order_by])
    return table.limit(n)
