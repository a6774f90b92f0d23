"""Standardize landed staffing and roster rows into model columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import (
    beds_value,
    census_default,
    facility_key,
    month_bucket,
    ratio_when_positive,
    strict_work_date,
    total_nurse_hours,
)

# Staffing columns the model cannot do without.
STAFFING_REQUIRED = ("provnum", "workdate", "mdscensus", "hrs_rn", "hrs_lpn", "hrs_cna")

# Roster header names, by model name.  The first header found is used; the
# key is required, the attributes are optional.
ROSTER_HEADERS = {
    "ccn": ("cms_certification_number", "cms certification number (ccn)",
            "federal_provider_number"),
    "provider_name": ("provider_name", "provider name"),
    "facility_state": ("provider_state", "provider state", "state"),
    "certified_beds": ("number_of_certified_beds", "number of certified beds"),
    "ownership_type": ("ownership_type", "ownership type"),
}

ROSTER_ATTRIBUTES = ("provider_name", "facility_state", "certified_beds")

STANDARDIZED_STAFFING_COLUMNS = (
    "ccn", "work_date", "year_month", "total_nurse_hours", "mds_census",
    "nurse_to_patient_ratio", "source_file", "load_date")


def require_columns(df: DataFrame, names, what: str) -> None:
    """Fail with the names of any required columns that are absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required column(s): {', '.join(missing)}")


def standardize_staffing(raw: DataFrame) -> DataFrame:
    """Derive the model columns of staffing rows.

    Adds ``ccn`` (padded key), ``work_date`` (strict ``MM/dd/yyyy``),
    ``year_month``, ``total_nurse_hours`` (rn + lpn + cna, NULL/NaN as 0),
    ``mds_census`` (NULL as 0) and ``nurse_to_patient_ratio`` (hours per
    resident, NULL unless the census is above zero).  All raw columns stay.
    """
    require_columns(raw, STAFFING_REQUIRED, "staffing input")
    return (raw
            .withColumn("ccn", facility_key("provnum"))
            .withColumn("work_date", strict_work_date("workdate"))
            .withColumn("year_month", month_bucket("work_date"))
            .withColumn("total_nurse_hours", total_nurse_hours())
            .withColumn("mds_census", census_default("mdscensus"))
            .withColumn("nurse_to_patient_ratio",
                        ratio_when_positive("total_nurse_hours", "mds_census")))


def resolve_roster_headers(roster: DataFrame) -> dict[str, str]:
    """Map model names to the roster's actual header names (absent ones left out)."""
    found = {}
    for model_name, candidates in ROSTER_HEADERS.items():
        for header in candidates:
            if header in roster.columns:
                found[model_name] = header
                break
    if "ccn" not in found:
        raise ValueError("roster input is missing its key column: "
                         + " or ".join(ROSTER_HEADERS["ccn"]))
    return found


def standardize_provider(roster: DataFrame) -> DataFrame:
    """Rename the roster key, name, state and beds columns to model names.

    ``ccn`` is the padded key; ``beds_value`` is the beds text read as a number.
    Attributes whose header is absent are left out (see ``ROSTER_HEADERS``).
    Other roster columns are kept under their own names.
    """
    headers = resolve_roster_headers(roster)
    renamed = roster.withColumnsRenamed(
        {src: dst for dst, src in headers.items() if src != dst})
    out = renamed.withColumn("ccn", facility_key("ccn"))
    if "certified_beds" in out.columns:
        out = out.withColumn("certified_beds", F.col("certified_beds").cast("string"))
        out = out.withColumn("beds_value", beds_value("certified_beds"))
    return out
