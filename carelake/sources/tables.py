"""Reading the landed tables and picking their latest loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.joins import semi_join_checked

# Landed tables of the reporting job.
STAFFING = "staff_daily"
ROSTER = "provider_roster"
QUALITY = "quality_claims"
LISTING = "source_listing"
ROUTES = "ingest_routes"
CHECKPOINT = "ingest_checkpoint"
SOURCE_LINES = "source_rows"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def latest_load_per_file(df: DataFrame, file_col: str = "source_file",
                         date_col: str = "load_date") -> DataFrame:
    """Keep, for every source file, only the rows of its most recent load.

    The per-file maximum is a partial aggregate over two columns (one row per
    file afterwards).  One small job counts those rows and finds the oldest
    latest load; the rows are then kept with a semi-join against the
    per-file maxima, broadcast when the file count is within the bound, and a
    range predicate on the oldest latest load lets the scan skip row groups
    and partitions of loads that can no longer qualify.
    """
    latest = df.groupBy(file_col).agg(F.max(date_col).alias(date_col))
    files, oldest = latest.agg(F.count(F.lit(1)), F.min(date_col)).head()
    narrowed = df if oldest is None else df.filter(F.col(date_col) >= F.lit(oldest))
    return semi_join_checked(narrowed, latest, [file_col, date_col], known_rows=files)


def latest_load_sized(df: DataFrame, date_col: str = "load_date") -> tuple[DataFrame, int]:
    """The rows of the table's greatest load date and how many there are.

    One small job finds the newest date with its row count; comparing
    against it as a literal lets the filter reach the Parquet scan (row-group
    skipping, partition pruning).  The count bounds any table derived from
    these rows, so joins against them need no further size check.
    """
    newest = (df.groupBy(date_col).agg(F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc_nulls_last(date_col)).limit(1).head())
    if newest is None or newest[0] is None:
        return df.limit(0), 0
    return df.filter(F.col(date_col) == F.lit(newest[0])), int(newest[1])


def latest_load(df: DataFrame, date_col: str = "load_date") -> DataFrame:
    """Keep the rows of the table's greatest load date."""
    return latest_load_sized(df, date_col)[0]
