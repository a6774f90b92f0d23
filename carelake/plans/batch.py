"""The batch refresh: raw loads in, processed fact, dimension and quality out.

The fact is written as Parquet partitioned by ``year_month`` and replaced as
a whole; the dimension and the quality table are replaced too.  Each table
is written by one Spark job, and the dimension is derived from the fact just
written instead of recomputing the join.  Rerunning the refresh on the same
input (also after a stop between writes) gives identical tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.joins import checked
from carelake.operators.model import (
    FACT_COLUMNS,
    build_dimension,
    build_fact,
)
from carelake.operators.standardize import standardize_provider, standardize_staffing
from carelake.sources.tables import latest_load, latest_load_per_file, latest_load_sized

FACT_SCHEMA = T.StructType([
    T.StructField("ccn", T.StringType()),
    T.StructField("work_date", T.DateType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("facility_state", T.StringType()),
    T.StructField("certified_beds", T.StringType()),
    T.StructField("mds_census", T.LongType()),
    T.StructField("hrs_rn", T.DoubleType()),
    T.StructField("hrs_lpn", T.DoubleType()),
    T.StructField("hrs_cna", T.DoubleType()),
    T.StructField("total_nurse_hours", T.DoubleType()),
    T.StructField("nurse_to_patient_ratio", T.DoubleType()),
    T.StructField("bed_utilization_rate", T.DoubleType()),
    T.StructField("year_month", T.StringType()),
])

FACT_TABLE = "fact_staffing_daily"
DIMENSION_TABLE = "dim_facility"
QUALITY_TABLE = "quality_measures"


def table_paths(processed_root: str) -> dict[str, str]:
    """Locations of the three processed tables below ``processed_root``."""
    root = processed_root.rstrip("/")
    return {t: f"{root}/{t}" for t in (FACT_TABLE, DIMENSION_TABLE, QUALITY_TABLE)}


def staffing_fact(staffing_raw: DataFrame, roster_raw: DataFrame) -> DataFrame:
    """The daily staffing fact from raw loads: each staffing file's latest
    load joined with the roster's latest load."""
    staffing = standardize_staffing(latest_load_per_file(staffing_raw))
    roster_rows, n = latest_load_sized(roster_raw)
    return build_fact(staffing, standardize_provider(roster_rows), n)


def by_month_and_facility(fact: DataFrame, *first: str) -> DataFrame:
    """The fact in ranges of month, facility and day, one for each task, within
    those of the columns ``first``.

    Each written file then holds a narrow range of one month's facilities, so
    a report on one facility skips nearly all files by their statistics.  The
    day in the range cuts a facility that fills many files by itself.
    """
    order = [*first, "year_month", "ccn", "work_date"]
    return fact.repartitionByRange(*order).sortWithinPartitions(*order)


def write_fact(fact: DataFrame, path: str) -> None:
    """Replace the whole fact, one folder per month, clustered by facility.

    Static overwrite removes months absent from the new fact.
    """
    (by_month_and_facility(fact).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("year_month").parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read the processed fact; ``year_month`` comes from the partition
    folders (text, NULL for the default partition), so month filters prune
    folders."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def write_dimension(dimension: DataFrame, path: str) -> None:
    """Replace the facility dimension (unpartitioned Parquet)."""
    dimension.write.mode("overwrite").parquet(path)


def quality_latest(quality_raw: DataFrame) -> DataFrame:
    """The latest quality-measure load, every column unchanged."""
    return latest_load(quality_raw)


def write_quality(quality: DataFrame, path: str) -> None:
    """Replace the quality table with the given rows, unchanged."""
    quality.write.mode("overwrite").parquet(path)


def run_batch_refresh(spark: SparkSession, staffing_raw: DataFrame, roster_raw: DataFrame,
                      quality_raw: DataFrame | None, processed_root: str,
                      latest_only: bool = False) -> dict[str, str]:
    """Rebuild the three processed tables and return their paths.

    ``latest_only`` says the inputs already hold only the latest loads (as
    ``sources.rawzone.read_latest_loads`` returns them), which skips the
    latest-load filters and their extra pass over the data.
    """
    paths = table_paths(processed_root)
    roster_rows, n = (roster_raw, None) if latest_only else latest_load_sized(roster_raw)
    roster = standardize_provider(roster_rows)
    staffing = standardize_staffing(staffing_raw if latest_only
                                    else latest_load_per_file(staffing_raw))
    write_fact(build_fact(staffing, roster, n), paths[FACT_TABLE])
    written = read_fact(spark, paths[FACT_TABLE])
    write_dimension(build_dimension(written, roster, n), paths[DIMENSION_TABLE])
    if quality_raw is not None:
        write_quality(quality_raw if latest_only else quality_latest(quality_raw),
                      paths[QUALITY_TABLE])
    return paths


def touched_months(staffing_raw: DataFrame, cutoff) -> list[str | None]:
    """Months (NULL included) of rows of the source files whose newest load is
    after ``cutoff``, in their load as of ``cutoff`` or in their newest load.
    The list is bounded by the number of months."""
    newest = staffing_raw.groupBy("source_file").agg(F.max("load_date").alias("newest"))
    touched = newest.filter(F.col("newest") > F.lit(cutoff)).select("source_file")
    before = latest_load_per_file(staffing_raw.filter(F.col("load_date") <= F.lit(cutoff)))
    after = latest_load_per_file(staffing_raw)
    rows = before.unionByName(after).join(checked(touched), "source_file", "left_semi")
    months = standardize_staffing(rows).select("year_month").distinct().collect()
    return sorted((r[0] for r in months), key=lambda m: (m is None, m or ""))


def refresh_months(spark: SparkSession, staffing_raw: DataFrame, roster_raw: DataFrame,
                   fact_path: str, months: list[str | None], latest_only: bool = False) -> None:
    """Rewrite only the given month partitions of a written fact.

    Months with rows are replaced through dynamic partition overwrite; a
    month left without rows (the NULL month included) is overwritten with an
    empty result through a static partition insert, so its old files go.
    Other months' files are not touched.
    """
    if not months:
        return
    fact = (build_fact(standardize_staffing(staffing_raw), standardize_provider(roster_raw))
            if latest_only else staffing_fact(staffing_raw, roster_raw))
    wanted = F.col("year_month").isin([m for m in months if m is not None])
    if None in months:
        wanted = wanted | F.col("year_month").isNull()
    fresh = fact.filter(wanted)
    present = {r[0] for r in fresh.select("year_month").distinct().collect()}
    location = fact_path.replace("\\", "\\\\").replace("'", "\\'")
    table = f"carelake_fact_{uuid.uuid4().hex[:12]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous_mode = spark.conf.get(mode_key)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
              f"PARTITIONED BY (year_month) LOCATION '{location}'")
    view = f"{table}_rows"
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        by_month_and_facility(fresh).select(*[f.name for f in FACT_SCHEMA.fields]).createOrReplaceTempView(view)
        if present:
            spark.conf.set(mode_key, "dynamic")
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (year_month) SELECT * FROM {view}")
        spark.conf.set(mode_key, "static")
        data_cols = ", ".join(f"`{f.name}`" for f in FACT_SCHEMA.fields[:-1])
        for month in months:
            if month in present:
                continue
            value = "NULL" if month is None else f"'{month}'"
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (year_month={value}) "
                      f"SELECT {data_cols} FROM {view} WHERE false")
    finally:
        spark.conf.set(mode_key, previous_mode)
        spark.catalog.dropTempView(view)
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def table_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per processed table with its row count, read from the files."""
    parts = [
        read_fact(spark, paths[FACT_TABLE]).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(FACT_TABLE).alias("table_name"), "row_count")]
    for name in (DIMENSION_TABLE, QUALITY_TABLE):
        parts.append(spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def month_row_counts(spark: SparkSession, fact_path: str, months: list[str | None]) -> DataFrame:
    """Rows of the written fact in each given month (0 for a month now gone)."""
    schema = T.StructType([T.StructField("year_month", T.StringType())])
    wanted = spark.createDataFrame([(m,) for m in months], schema)
    counts = read_fact(spark, fact_path).groupBy("year_month").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    joined = wanted.join(counts, wanted["year_month"].eqNullSafe(counts["year_month"]), "left")
    return joined.select(wanted["year_month"],
                         F.coalesce(counts["fact_rows"], F.lit(0)).cast("bigint").alias("fact_rows"))
