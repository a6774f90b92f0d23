"""A catalogue of the raw zone, written as files land.

Every landed file has one entry per load date: where it lies, its version, its
columns in file order, its data rows and the months they fall in.  A refresh
finds the current files and their columns here, so it neither lists old loads
nor opens a file for its header, and a refresh of some months opens only the
files that hold them.

Files land together.  Their lines come as one table, are cut into parts of
bounded size with the header on each, and are written by one job for each
raw-zone prefix, however many files there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.columns import month_bucket, strict_work_date
from carelake.operators.joins import join_checked, semi_join_checked
from carelake.sources.fs import newest_version, next_version
from carelake.sources.rawzone import load_folder, read_columns

PART_ROWS = 100_000
VERSION = ["file_id", "landed_version"]
ENTRY = ["name", "load_date"]

CATALOG = """name string, load_date date, dataset string, prefix string, target_path string,
    landed_version timestamp, columns array<string>, data_rows bigint, months array<string>,
    undated_rows bigint"""


def _versions(lines: DataFrame) -> DataFrame:
    return lines.withColumnRenamed("modified_time", "landed_version")


def describe(landings: DataFrame, routes: DataFrame, lines: DataFrame) -> DataFrame:
    """Landings with the catalogue's columns, ``header_row`` and ``header_cells``.

    ``lines`` hold each file version's cells by row number, of which the
    lowest is the header.  A version without lines has no data rows.
    Months are those of the ``workdate`` column of staffing files.
    """
    versions = landings.select(*VERSION).distinct()
    held = _versions(lines).join(versions, VERSION, "left_semi")
    first = held.groupBy(*VERSION).agg(F.min(F.struct("row_number", "cells")).alias("line")).select(
        *VERSION, F.col("line.row_number").alias("header_row"), F.col("line.cells").alias("header_cells"),
        F.array_position(F.transform("line.cells", F.lower), "workdate").cast("int").alias("date_column"))
    data = join_checked(held, first.drop("header_cells"), VERSION, "inner").where("row_number > header_row")
    day = F.when(F.col("date_column") > 0, F.get("cells", F.col("date_column") - 1))
    counts = data.withColumn("month", month_bucket(strict_work_date(day))).groupBy(*VERSION).agg(
        F.count("*").alias("data_rows"), F.sort_array(F.collect_set("month")).alias("months"),
        F.count(F.when(F.col("month").isNull(), 1)).alias("undated_rows"))
    named = join_checked(landings, routes.select("name", "dataset", "prefix"), "name", "inner")
    found = join_checked(join_checked(named, first.drop("date_column"), VERSION, "left"), counts, VERSION, "left")
    dated = F.col("dataset") == "staffing"
    return found.withColumns({
        "target_path": F.concat("prefix", F.lit("load_date="), F.col("load_date").cast("string"), F.lit("/"), "name"),
        "columns": F.transform("header_cells", F.lower),
        "data_rows": F.coalesce("data_rows", F.lit(0)),
        "months": F.when(dated, F.coalesce("months", F.array().cast("array<string>"))).otherwise(F.array()),
        "undated_rows": F.when(dated, F.coalesce("undated_rows", F.lit(0))).otherwise(0).cast("bigint")})


def last_of_day(landings: DataFrame) -> DataFrame:
    """Of several landings of a name on one day, the last, which replaced the others."""
    latest = Window.partitionBy(*ENTRY).orderBy(F.desc("poll_time"), F.desc("poll_id"))
    return landings.withColumn("_place", F.row_number().over(latest)).where("_place = 1").drop("_place")


def current(catalog: DataFrame) -> DataFrame:
    """Add ``is_current``: whether an entry is its file's last landing."""
    last = F.max("load_date").over(Window.partitionBy("name"))
    return catalog.withColumn("is_current", F.col("load_date") == last)


def header(columns: str = "columns"):
    """Column names without empty and repeated ones."""
    return F.array_distinct(F.filter(columns, lambda x: x.isNotNull()))


# ---------------------------------------------------------------- landing --

def _as_csv(cells):
    """Cells as one CSV line: text quoted, NULL as nothing."""
    return F.array_join(F.transform(cells, lambda x: F.when(x.isNull(), "").otherwise(
        F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('""')), F.lit('"')))), ",")


def land(spark: SparkSession, described: DataFrame, lines: DataFrame, raw_root: str) -> None:
    """Write the described landings' lines as CSV below their prefixes.

    A file becomes ``<prefix>load_date=<D>/source_file=<name>/part=<n>/``; each
    part has the header.  Landing a file again on the same day replaces that
    day's copy, and earlier days stay.  Only the prefixes reach the driver.
    """
    targets = described.select(*VERSION, "load_date", F.col("name").alias("source_file"), "prefix",
                               "header_row", _as_csv("header_cells").alias("header_line"))
    data = join_checked(_versions(lines), targets, VERSION, "inner").where("row_number > header_row")
    part = F.floor((F.col("row_number") - F.col("header_row") - 1) / PART_ROWS).cast("int").alias("part")
    parts = data.groupBy("prefix", "load_date", "source_file", part).agg(
        F.first("header_line").alias("header_line"),
        F.sort_array(F.collect_list(F.struct("row_number", _as_csv("cells").alias("line")))).alias("rows"))
    text = F.concat("header_line", F.lit("\n"), F.array_join("rows.line", "\n")).alias("value")
    for row in described.select("prefix").distinct().collect():
        (parts.where(F.col("prefix") == row[0]).select("load_date", "source_file", "part", text)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("load_date", "source_file", "part").text(f"{raw_root.rstrip('/')}/{row[0].strip('/')}"))


def read_version(spark: SparkSession, path: str | None) -> DataFrame:
    """One stored version of the catalogue; None stands for the empty one."""
    return spark.read.schema(CATALOG).parquet(path) if path else spark.createDataFrame([], CATALOG)


def add(spark: SparkSession, described: DataFrame, path: str) -> str:
    """Write a new version of the catalogue, in which the entries of the
    described landings are added or replaced, and return its path."""
    before = read_version(spark, newest_version(spark, path))
    fresh, target = described.select(*before.columns), next_version(spark, path)
    before.join(fresh.select(*ENTRY), ENTRY, "left_anti").unionByName(fresh).write.parquet(target)
    return target


# ---------------------------------------------------------------- reading --

def read_files(spark: SparkSession, entries: DataFrame, raw_root: str,
               types: dict[str, str] | None = None) -> DataFrame | None:
    """The rows of the given entries' files, bound by column name.

    Files with equal columns are read together.  Columns that a file lacks
    are NULL.  Without entries the result is None.  The list of files, bounded
    by the expected names, reaches the driver; no file is opened to plan.
    """
    folders: dict[tuple, list[str]] = {}
    for row in entries.select("prefix", *ENTRY, "columns").collect():
        folders.setdefault(tuple(row["columns"]), []).append(
            load_folder(raw_root, row["prefix"], row["load_date"], row["name"]))
    return read_columns(spark, folders, types) if folders else None


def holding(entries: DataFrame, months: list[str | None]) -> DataFrame:
    """The entries whose files have rows in one of the months; None stands for
    rows without a readable date."""
    dated = F.arrays_overlap("months", F.array(*map(F.lit, [m for m in months if m is not None])).cast("array<string>"))
    return entries.where(dated | ((F.col("undated_rows") > 0) & F.lit(None in months)))


def touched_months(before: DataFrame, after: DataFrame) -> list[str | None]:
    """The months of staffing files that landed between two catalogues, in the
    version that was current before and in the new one.  No file is read."""
    old, new = (current(x).where("is_current and dataset = 'staffing'") for x in (before, after))
    changed = new.join(old.select(*ENTRY, "landed_version"), [*ENTRY, "landed_version"], "left_anti").select("name")
    rows = semi_join_checked(old.unionByName(new), changed, "name")
    found = rows.select(F.explode("months").alias("m")).union(
        rows.where("undated_rows > 0").select(F.lit(None).cast("string"))).distinct().collect()
    return sorted((r[0] for r in found), key=lambda m: (m is None, m or ""))
