"""Catching up on all polls recorded since the last run.

A run that was off for days finds many polls in the listing log.  Every version
that a scheduled run would have landed is landed under the day of its poll,
then the processed tables are refreshed once.  The state, the last landed
version of each name and the last poll seen, is saved only after that, so a
run that stops anywhere is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.model import build_dimension
from carelake.operators.standardize import STAFFING_REQUIRED, standardize_provider
from carelake.plans import batch, catalog, ingest
from carelake.plans.pipeline import NO_ROSTER
from carelake.sources.fs import newest_version, next_version, path_exists
from carelake.sources.rawzone import QUALITY_TYPES, STAFFING_TYPES


def workspace(root: str) -> dict[str, str]:
    """Where a catch-up keeps its tables below one folder."""
    return {name: f"{root.rstrip('/')}/{name}" for name in ("raw", "catalog", "state", "processed", "missing")}


def _saved(spark: SparkSession, state: str) -> tuple[int | None, str | None]:
    """The last poll that a finished run has seen, and its catalogue."""
    newest = newest_version(spark, state)
    found = spark.read.parquet(newest).select("seen_until", "catalog").first() if newest else None
    return (found[0], found[1]) if found else (None, None)


def _rows(spark: SparkSession, entries: DataFrame, dataset: str, raw_root: str) -> DataFrame | None:
    """The rows of a dataset's files; without staffing or roster files, none."""
    types = {"staffing": STAFFING_TYPES, "quality": QUALITY_TYPES}.get(dataset)
    found = catalog.read_files(spark, entries.where(F.col("dataset") == dataset), raw_root, types)
    if found is None and dataset == "staffing":
        return spark.createDataFrame([], ", ".join(f"{c} {types.get(c, 'string')}" for c in STAFFING_REQUIRED))
    return spark.createDataFrame([], NO_ROSTER) if found is None and dataset == "provider" else found


def catch_up(spark: SparkSession, listing: DataFrame, routes: DataFrame, lines: DataFrame,
             paths: dict[str, str], until=None) -> int:
    """Land every new version since the last run, refresh, and save the state.

    ``paths`` come from ``workspace``.  ``lines`` hold the cells of each file
    version.  Polls after ``until`` wait for the next run.  Returned is the
    number of landings.  Expected files that the newest poll lacks are written
    to ``missing`` and do not stop the run; a version without data rows does,
    before anything is written.
    """
    seen, refreshed = _saved(spark, paths["state"])
    polls = listing if seen is None else listing.where(F.unix_micros("poll_time") > seen)
    polls = polls if until is None else polls.where(F.col("poll_time") <= ingest.time_literal(until))
    last = ingest.latest_poll_time(polls)
    if last is None:
        return 0
    ingest.missing_files(routes, ingest.listing_at(polls, last)).write.mode("overwrite").parquet(paths["missing"])
    state = ingest.read_checkpoint(spark, paths["state"])
    landings = catalog.describe(ingest.landed_versions(polls, routes, state), routes, lines).cache()
    try:
        count = landings.count()
        empty = sorted({r["name"] for r in landings.where("data_rows = 0").select("name").distinct().collect()})
        if empty:
            raise ValueError(f"changed file(s) without data rows: {', '.join(empty)}")
        if count:
            kept = catalog.last_of_day(landings)
            catalog.land(spark, kept, lines, paths["raw"])
            landed = catalog.add(spark, kept, paths["catalog"])
            refresh(spark, paths, refreshed and catalog.read_version(spark, refreshed),
                    catalog.read_version(spark, landed))
            refreshed = landed
        versions = landings.groupBy("name").agg(F.max_by(
            "landed_version", F.struct("poll_time", "poll_id")).alias("modified_time"))
        (ingest.upsert_checkpoint(state, versions)
         .withColumns({"seen_until": F.lit(last), "catalog": F.lit(refreshed).cast("string")})
         .coalesce(1).write.parquet(next_version(spark, paths["state"])))
    finally:
        landings.unpersist()
    return count


def refresh(spark: SparkSession, paths: dict[str, str], before: DataFrame | None, after: DataFrame) -> None:
    """Bring the processed tables from one catalogue to the next.

    Without an earlier refresh, or if a roster landed, all months are built
    from all current files.  Otherwise only the months that the new staffing
    files touch are, from the files that hold them.
    """
    files = catalog.current(after).where("is_current")
    tables = batch.table_paths(paths["processed"])
    fresh = lambda dataset: before is None or not after.where(F.col("dataset") == dataset).join(
        before, [*catalog.ENTRY, "landed_version"], "left_anti").isEmpty()
    roster = _rows(spark, files, "provider", paths["raw"])
    quality = _rows(spark, files, "quality", paths["raw"]) if fresh("quality") else None
    if fresh("provider") or not path_exists(spark, tables[batch.FACT_TABLE]):
        batch.run_batch_refresh(spark, _rows(spark, files, "staffing", paths["raw"]), roster, quality,
                                paths["processed"], latest_only=True)
        return
    months = catalog.touched_months(before, after)
    if months:
        staffing = _rows(spark, catalog.holding(files, months), "staffing", paths["raw"])
        batch.refresh_months(spark, staffing, roster, tables[batch.FACT_TABLE], months, latest_only=True)
        batch.write_dimension(build_dimension(batch.read_fact(spark, tables[batch.FACT_TABLE]),
                                              standardize_provider(roster)), tables[batch.DIMENSION_TABLE])
    if quality is not None:
        batch.write_quality(quality, tables[batch.QUALITY_TABLE])
