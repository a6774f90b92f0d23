"""Column expressions shared by the staffing model and the reports."""

from carelake.functions.columns import (
    beds_value,
    census_default,
    facility_key,
    hours_or_zero,
    month_bucket,
    null_last_key,
    quarter_label,
    ratio_when_positive,
    strict_work_date,
    total_nurse_hours,
)

__all__ = [
    "beds_value",
    "census_default",
    "facility_key",
    "hours_or_zero",
    "month_bucket",
    "null_last_key",
    "quarter_label",
    "ratio_when_positive",
    "strict_work_date",
    "total_nurse_hours",
]
