"""Column-level rules of the staffing model.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that the rules stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Facility certification numbers are six characters: a two-digit state code
# and four more characters.  Keys that lost their leading zeros are padded.
FACILITY_KEY_WIDTH = 6

# Work dates are accepted only in this exact form (two-digit month and day).
WORK_DATE_PATTERN = "MM/dd/yyyy"
WORK_DATE_SHAPE = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"

# A decimal number, which casts alone do not ensure: they also take NaN,
# Infinity and type suffixes like 120d.
NUMBER_SHAPE = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The three nurse roles that make up total nurse hours.
NURSE_ROLES = ("rn", "lpn", "cna")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def facility_key(c: str | Column) -> Column:
    """Left-pad a facility id with '0' to six characters; longer ids are cut to
    the first six, nothing is trimmed, NULL stays NULL."""
    return F.lpad(_col(c).cast("string"), FACILITY_KEY_WIDTH, "0")


def strict_work_date(c: str | Column) -> Column:
    """Parse ``MM/dd/yyyy`` text into a date; any other shape or an impossible
    date (``02/30/2024``) gives NULL instead of an error.

    Once the shape is checked, the text is reordered to ``yyyy-MM-dd`` and
    cast, which uses Spark's built-in date parser instead of a per-row
    pattern formatter.
    """
    text = _col(c)
    iso = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 1, 2),
                   F.lit("-"), F.substring(text, 4, 2))
    return F.when(text.rlike(WORK_DATE_SHAPE), iso.try_cast("date"))


def month_bucket(c: str | Column) -> Column:
    """``yyyy-MM`` text of a date; NULL for a NULL date."""
    return F.date_format(_col(c), "yyyy-MM")


def quarter_label(c: str | Column) -> Column:
    """``yyyyQn`` label of a date, e.g. ``2024Q2``."""
    d = _col(c)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def hours_or_zero(c: str | Column) -> Column:
    """Hours with NULL and NaN counted as zero."""
    return F.nanvl(F.coalesce(_col(c), F.lit(0.0)), F.lit(0.0))


def total_nurse_hours(rn: str | Column = "hrs_rn", lpn: str | Column = "hrs_lpn",
                      cna: str | Column = "hrs_cna") -> Column:
    """Registered nurse + practical nurse + aide hours, NULL or NaN as zero;
    never NULL."""
    return hours_or_zero(rn) + hours_or_zero(lpn) + hours_or_zero(cna)


def census_default(c: str | Column = "mdscensus") -> Column:
    """Residents that day, a missing census counted as zero."""
    return F.coalesce(_col(c).cast("bigint"), F.lit(0).cast("bigint"))


def ratio_when_positive(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` when the denominator is above zero, else NULL
    (zero or negative divisors give NULL, never an error)."""
    den = _col(denominator)
    return F.when(den > 0, _col(numerator).cast("double") / den.cast("double"))


def beds_value(c: str | Column) -> Column:
    """Certified beds text, trimmed and read as a number; NULL when it is not
    one (``N/A``, ``NaN``, ``120d``, empty, NULL)."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_SHAPE), text.try_cast("double"))


def null_last_key(*cols: str | Column) -> Column:
    """A struct that orders rows by the given columns ascending with NULLs
    last; ``min`` of it picks the first row in that order.

    Each value is preceded by an is-NULL flag, so non-NULL values sort first
    and two NULLs compare equal and fall through to the next column.
    """
    fields = []
    for i, c in enumerate(cols):
        col = _col(c)
        fields.append(col.isNull().alias(f"n{i}"))
        fields.append(col.alias(f"v{i}"))
    return F.struct(*fields)
