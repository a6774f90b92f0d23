"""Approximate and heavy-hitter summaries of the staffing fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_facilities_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct reporting facilities per month (HyperLogLog++
    sketches merged across tasks; NULL keys are not counted)."""
    return fact.groupBy("year_month").agg(
        F.approx_count_distinct("ccn", rsd).cast("double").alias("facilities_estimate"))


def ratio_quantiles_by_state(fact_with_state: DataFrame,
                             accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate median and 90th percentile of daily hours
    per resident, per state, from mergeable quantile sketches."""
    rated = fact_with_state.filter(F.col("nurse_to_patient_ratio").isNotNull())
    q = F.percentile_approx("nurse_to_patient_ratio", [0.5, 0.9], accuracy)
    return (rated.groupBy("facility_state")
            .agg(F.count(F.lit(1)).alias("ratios"), q.alias("q"))
            .select("facility_state", "ratios", F.col("q")[0].alias("median_ratio"),
                    F.col("q")[1].alias("p90_ratio")))


def heavy_hitter_facilities(fact: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Facilities holding at least ``min_share`` of all fact rows.

    Rows per facility are counted with a partial aggregate (one row per task
    and facility reaches the shuffle), which also gives the exact share.  The
    total, rows without a key included, is one scalar taken from the same
    counts and applied as a literal.
    """
    per_key = fact.groupBy("ccn").agg(F.count(F.lit(1)).alias("n"))
    total = per_key.agg(F.sum("n")).head()[0] or 0
    if total == 0:
        return per_key.select("ccn", F.lit(None).cast("double").alias("share_estimate")).limit(0)
    return (per_key.filter(F.col("ccn").isNotNull())
            .select("ccn", (F.col("n") / F.lit(float(total))).alias("share_estimate"))
            .filter(F.col("share_estimate") >= min_share))
