"""Data-quality checks on landed staffing and roster rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import strict_work_date
from carelake.operators.joins import (
    BROADCAST_ROW_LIMIT,
    fits_broadcast,
    gather_equal_rows,
    join_checked,
    semi_join_checked,
)

# Reasons a staffing row cannot feed the fact, in the order they are tested.
REJECT_REASONS = ("null_key", "bad_date", "bad_census", "bad_hours")
VALIDATED_HOURS = ("hrs_rn", "hrs_lpn", "hrs_cna")


def _row_hash(df: DataFrame):
    """64-bit hash of a whole row; doubles get ``+ 0.0`` so -0.0 and 0.0 hash
    alike, as they group alike."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        cols.append(c)
    return F.xxhash64(*cols)


def exact_copies(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Groups of identical rows (NULL equals NULL, NaN equals NaN) with more
    than one member, with a ``copies`` count.

    First only a 64-bit hash per row is counted, which shuffles a few bytes
    per row.  When the repeated hashes fit the broadcast bound, just the rows
    carrying them are kept (broadcast semi-join, no shuffle of whole rows) and
    grouped exactly on all columns, so hash collisions cannot merge different
    rows.  Otherwise the rows are grouped exactly in one pass.
    """
    cols = [f"`{c}`" for c in df.columns]
    hashed = df.withColumn("_h", _row_hash(df))
    repeated = (hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).select("_h"))
    if fits_broadcast(repeated, limit):
        rows = hashed.join(F.broadcast(repeated), "_h", "left_semi").drop("_h")
    else:
        rows = df
    return (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def staffing_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Staffing lines landed more than once within the same load."""
    return exact_copies(raw).select(
        "source_file", "load_date", "provnum", "workdate", "mdscensus", "hrs_rn",
        F.col("copies").cast("bigint").alias("copies"))


def validation_reason(df: DataFrame):
    """The first failed check of a staffing row, or NULL when it passes."""
    key = F.col("provnum")
    bad_key = key.isNull() | (F.trim(key) == "")
    bad_date = strict_work_date("workdate").isNull()
    census = F.col("mdscensus")
    bad_census = census.isNull() | (census < 0)
    bad_hours = F.lit(False)
    for h in VALIDATED_HOURS:
        c = F.col(h)
        bad_hours = bad_hours | c.isNull() | F.isnan(c) | (c < 0)
    return (F.when(bad_key, REJECT_REASONS[0]).when(bad_date, REJECT_REASONS[1])
            .when(bad_census, REJECT_REASONS[2]).when(bad_hours, REJECT_REASONS[3]))


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, rejected rows with all raw columns and a reason)."""
    tagged = raw.withColumn("reason", validation_reason(raw))
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull())
    return valid, rejected


def date_parse_failures(std: DataFrame) -> DataFrame:
    """Per source file: rows, rows whose work date did not parse, and the least
    unparsed text (code-point order)."""
    failed = F.col("work_date").isNull()
    return std.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(failed, 1)).alias("unparsed_rows"),
        F.min(F.when(failed, F.col("workdate"))).alias("example"))


def late_rows(std_all: DataFrame) -> DataFrame:
    """Per quarter label: facility-days, those that first landed after the
    quarter's first landing, and the greatest delay in days.

    The quarter's first landing is a partial aggregate straight over the rows
    (one row per quarter), so the facility-day aggregate is shuffled once.
    """
    keyed = std_all.filter(F.col("ccn").isNotNull() & F.col("work_date").isNotNull())
    first = keyed.groupBy("ccn", "work_date", "cy_qtr").agg(
        F.min("load_date").alias("first_load"))
    quarter = keyed.groupBy("cy_qtr").agg(F.min("load_date").alias("quarter_first"))
    q = quarter.withColumnRenamed("cy_qtr", "q")
    joined = join_checked(first, q, first["cy_qtr"].eqNullSafe(q["q"]), "inner")
    delay = F.datediff("first_load", "quarter_first")
    return joined.groupBy("cy_qtr").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(delay > 0, 1)).alias("late_keys"),
        F.coalesce(F.max(delay), F.lit(0)).cast("bigint").alias("max_delay_days"))


def reload_pairs(raw: DataFrame) -> DataFrame:
    """(file, previous load, latest load) for files loaded at least twice."""
    loads = raw.groupBy("source_file").agg(
        F.sort_array(F.collect_set("load_date"), asc=False).alias("d"))
    return (loads.filter(F.size("d") >= 2)
            .select("source_file", F.col("d")[1].alias("previous_load"),
                    F.col("d")[0].alias("latest_load")))


def reload_changes(raw: DataFrame) -> DataFrame:
    """For each file loaded at least twice, lines added and removed between its
    previous and latest load (multiset difference; NULL equals NULL).

    Rows of the two compared loads are kept with a broadcast join against the
    per-file pairs and counted per line and side in one aggregate.
    """
    pairs = reload_pairs(raw)
    files = pairs.count()
    sides = pairs.select("source_file", F.col("latest_load").alias("load_date"),
                         F.lit(True).alias("_new")).unionByName(
        pairs.select("source_file", F.col("previous_load").alias("load_date"),
                     F.lit(False).alias("_new")))
    rows = join_checked(raw, sides, ["source_file", "load_date"], "inner", known_rows=2 * files)
    line = [c for c in raw.columns if c != "load_date"]
    line_cols = [f"`{c}`" for c in line]
    per_line = gather_equal_rows(rows, line).groupBy(*line_cols).agg(
        F.count(F.when(F.col("_new"), 1)).alias("_in_new"),
        F.count(F.when(~F.col("_new"), 1)).alias("_in_old"))
    diff = per_line.groupBy("source_file").agg(
        F.sum(F.greatest(F.col("_in_new") - F.col("_in_old"), F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(F.col("_in_old") - F.col("_in_new"), F.lit(0))).alias("rows_removed"))
    return join_checked(pairs, diff, "source_file", "left", known_rows=files).select(
        "source_file", "previous_load", "latest_load",
        F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"),
        F.coalesce("rows_removed", F.lit(0)).cast("bigint").alias("rows_removed"))


def duplicate_provider_keys(roster_std: DataFrame) -> DataFrame:
    """Facility keys with more than one row in a roster load, with the number
    of distinct beds texts."""
    return (roster_std.filter(F.col("ccn").isNotNull())
            .groupBy("ccn").agg(F.count(F.lit(1)).alias("roster_rows"),
                                F.countDistinct("certified_beds").alias("distinct_beds"))
            .filter(F.col("roster_rows") > 1))


# Text shapes used to infer a column type from its values.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
LEADING_ZERO = r"^0[0-9]"


def discover_schema(df: DataFrame, identifier_columns=("cms_certification_number",)) -> DataFrame:
    """Infer a type for each column from its text values in one pass.

    Non-text columns report their stored type.  For text, values are trimmed
    and empty ones ignored: identifiers and columns with a value starting
    with '0' and a digit stay 'string'; otherwise 'bigint' if all values are
    64-bit whole numbers, 'double' if all are decimal numbers, else 'string'.
    All counters come from a single aggregate; the per-column rows are made
    with ``stack`` on that one-row result.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            v = F.trim(c)
            present = c.isNotNull() & (v != "")
            aggs += [
                F.count(F.when(~present, 1)).alias(f"{f.name}__empty"),
                F.count(F.when(present, 1)).alias(f"{f.name}__n"),
                F.count(F.when(present & v.rlike(LEADING_ZERO), 1)).alias(f"{f.name}__zero"),
                F.count(F.when(present & v.rlike(WHOLE_NUMBER) & v.try_cast("bigint").isNotNull(), 1))
                .alias(f"{f.name}__whole"),
                F.count(F.when(present & v.rlike(DECIMAL_NUMBER) & v.try_cast("double").isNotNull(), 1))
                .alias(f"{f.name}__dec"),
            ]
        else:
            aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__empty"))
    counts = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        name = F.lit(f.name)
        empty = F.col(f"`{f.name}__empty`")
        if isinstance(f.dataType, T.StringType):
            n, zero = F.col(f"`{f.name}__n`"), F.col(f"`{f.name}__zero`")
            whole, dec = F.col(f"`{f.name}__whole`"), F.col(f"`{f.name}__dec`")
            kind = (F.when(F.lit(f.name in identifier_columns) | (zero > 0) | (n == 0), "string")
                    .when(whole == n, "bigint").when(dec == n, "double").otherwise("string"))
        else:
            kind = F.lit(f.dataType.simpleString())
        rows.append(F.struct(name.alias("column_name"), kind.alias("inferred_type"),
                             empty.cast("bigint").alias("empty_or_null")))
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
