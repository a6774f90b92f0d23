"""The daily staffing fact, the facility dimension and their joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import null_last_key, ratio_when_positive
from carelake.operators.joins import join_checked, join_spread
from carelake.operators.standardize import ROSTER_ATTRIBUTES

FACT_COLUMNS = (
    "ccn", "work_date", "year_month", "provider_name", "facility_state",
    "certified_beds", "mds_census", "hrs_rn", "hrs_lpn", "hrs_cna",
    "total_nurse_hours", "nurse_to_patient_ratio", "bed_utilization_rate")

ATTRIBUTE_TYPES = {"provider_name": "string", "facility_state": "string",
                   "certified_beds": "string"}


def _present_attributes(df: DataFrame) -> list[str]:
    return [c for c in ROSTER_ATTRIBUTES if c in df.columns]


def build_fact(staffing: DataFrame, roster: DataFrame,
               roster_rows: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Join standardized staffing rows to standardized roster rows on ``ccn``.

    Every staffing row is kept; a roster key that repeats multiplies rows;
    NULL keys never match.  ``bed_utilization_rate`` is census / beds when the
    beds text is a number above zero (not capped), and an all-NULL double when
    the roster has no beds column.  The roster side is one row per facility
    and is broadcast after a size check; beyond the bound, facilities with
    very many rows are spread over tasks.  ``keep`` names staffing columns to
    return besides those of the fact.
    """
    attrs = _present_attributes(roster)
    side_cols = ["ccn", *attrs] + (["beds_value"] if "beds_value" in roster.columns else [])
    side = roster.filter(F.col("ccn").isNotNull()).select(*side_cols)
    fact = join_spread(staffing, side, "ccn", known_rows=roster_rows)
    if "beds_value" in side_cols:
        util = ratio_when_positive("mds_census", "beds_value")
    else:
        util = F.lit(None).cast("double")
    fact = fact.withColumn("bed_utilization_rate", util)
    for name in ROSTER_ATTRIBUTES:
        if name not in fact.columns:
            fact = fact.withColumn(name, F.lit(None).cast(ATTRIBUTE_TYPES[name]))
    return fact.select(*FACT_COLUMNS, *keep)


def facility_attributes(roster: DataFrame) -> DataFrame:
    """One row per roster ``ccn`` with its first (name, state, beds) row,
    ascending with NULLs last.

    A partial aggregate (``min`` of an ordering struct), so each task sends
    one row per key to the shuffle however many rows a key has.
    """
    attrs = _present_attributes(roster)
    best = (roster.filter(F.col("ccn").isNotNull())
            .groupBy("ccn")
            .agg(F.min(null_last_key(*attrs)).alias("first")))
    return best.select("ccn", *[F.col(f"first.v{i}").alias(a) for i, a in enumerate(attrs)])


def build_dimension(fact: DataFrame, roster: DataFrame,
                    roster_rows: int | None = None) -> DataFrame:
    """The facility dimension: one row per distinct ``ccn`` of the fact (NULL
    included), attributes from the first matching roster row; facilities
    unknown to the roster get NULL attributes, roster facilities without
    staffing rows are absent."""
    keys = fact.select("ccn").distinct()
    attrs = facility_attributes(roster)
    return join_checked(keys, attrs, "ccn", "left", known_rows=roster_rows)


def enrich(fact: DataFrame, dimension_attrs: DataFrame,
           attrs_rows: int | None = None) -> DataFrame:
    """Fact rows with facility attributes taken from the dimension (NULL for a
    NULL or unknown key), in the fact's column order."""
    measures = fact.drop(*[c for c in ROSTER_ATTRIBUTES if c in fact.columns])
    joined = join_spread(measures, dimension_attrs, "ccn", known_rows=attrs_rows)
    for name in ROSTER_ATTRIBUTES:
        if name not in joined.columns:
            joined = joined.withColumn(name, F.lit(None).cast(ATTRIBUTE_TYPES[name]))
    return joined.select(*FACT_COLUMNS)


def with_state(fact: DataFrame, dimension_attrs: DataFrame,
               attrs_rows: int | None = None) -> DataFrame:
    """Fact rows with a non-NULL key and the dimension's state (NULL for
    facilities unknown to the roster)."""
    keyed = fact.filter(F.col("ccn").isNotNull()).select(
        "ccn", "year_month", "nurse_to_patient_ratio")
    state = dimension_attrs.select(
        "ccn", *(["facility_state"] if "facility_state" in dimension_attrs.columns else []))
    joined = join_spread(keyed, state, "ccn", known_rows=attrs_rows)
    if "facility_state" not in joined.columns:
        joined = joined.withColumn("facility_state", F.lit(None).cast("string"))
    return joined.select("ccn", "year_month", "facility_state", "nurse_to_patient_ratio")
