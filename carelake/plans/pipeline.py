"""The scheduled entry point: ingest changed files, refresh, then checkpoint.

Order of effects in one run:

1. the status of every expected file is computed and written to the run's
   folder (so later steps see one fixed change set, not a recomputation);
2. landed files are copied into the raw zone;
3. the batch refresh runs only if a file landed, and its errors propagate;
4. only then is a new checkpoint version written (never over the one read).

A failed refresh leaves the checkpoint where it was, so the next run lands
the same files again under its own load date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans import ingest
from carelake.plans.batch import run_batch_refresh
from carelake.plans import batch
from carelake.operators.model import build_dimension
from carelake.operators.standardize import standardize_provider, standardize_staffing
from carelake.sources.fs import lists_in_few_tasks, path_exists
from carelake.sources.rawzone import (
    QUALITY_TYPES,
    STAFFING_TYPES,
    landed_files,
    read_latest_loads,
    read_load_dirs,
)

# Raw-zone prefixes of the three datasets the refresh reads.
PREFIXES = {"staffing": ["raw/staffing/"], "provider": ["raw/provider/"], "quality": ["raw/quality/"]}

# The roster columns the model needs, for a refresh before any roster landed.
NO_ROSTER = ("cms_certification_number string, provider_name string, provider_state string, "
             "number_of_certified_beds string")


def routed_prefixes(routes: DataFrame) -> dict[str, list[str]]:
    """The raw-zone prefixes of each dataset, as the routes name them."""
    rows = routes.groupBy("dataset").agg(F.sort_array(F.collect_set("prefix")).alias("p")).collect()
    return {r["dataset"]: r["p"] for r in rows}


def _roots(spark: SparkSession, raw_root: str, prefixes: dict[str, list[str]] | None,
           dataset: str) -> list[str]:
    """The folders of a dataset that exist, that is, where a file has landed."""
    found = [f"{raw_root.rstrip('/')}/{p}" for p in (prefixes or PREFIXES).get(dataset, [])]
    return [x for x in found if path_exists(spark, x)]


def run_ingestion(spark: SparkSession, listing: DataFrame, routes: DataFrame,
                  checkpoint_path: str, source_root: str, raw_root: str, run_dir: str,
                  run_time, refresh: Callable[[], object] | None = None,
                  source_template: str = ingest.DEFAULT_SOURCE_TEMPLATE) -> DataFrame:
    """One ingestion run at ``run_time``; returns the per-file status rows
    (name, status, previous_version, listed_version, target_path)."""
    load_date = ingest.load_date_of(run_time)
    checkpoint = ingest.read_checkpoint(spark, checkpoint_path)
    manifest = ingest.listed_files(ingest.listing_at(listing, run_time))
    status = ingest.ingest_status(routes, manifest, checkpoint, load_date)
    status_path = f"{run_dir.rstrip('/')}/status"
    status.coalesce(1).write.mode("errorifexists").parquet(status_path)
    status = spark.read.parquet(status_path)
    landed = status.filter(F.col("status") == "landed")
    if landed.limit(1).count() > 0:
        ingest.land_files(spark, landed, source_root, raw_root, load_date, source_template)
        if refresh is not None:
            refresh()
        versions = landed.select("name", F.col("listed_version").alias("modified_time"))
        ingest.write_checkpoint_version(
            spark, ingest.upsert_checkpoint(checkpoint, versions), checkpoint_path)
    return status.select(*ingest.RUN_COLUMNS)


def _current(spark: SparkSession, roots: list[str], types=None) -> DataFrame | None:
    return read_latest_loads(spark, roots, types) if roots else None


def _current_roster(spark: SparkSession, roots: list[str]) -> DataFrame:
    found = _current(spark, roots)
    return spark.createDataFrame([], NO_ROSTER) if found is None else found


@lists_in_few_tasks
def refresh_from_raw_zone(spark: SparkSession, raw_root: str, processed_root: str,
                          prefixes: dict[str, list[str]] | None = None) -> dict[str, str]:
    """The batch refresh over the landed raw zone, opening only the latest
    load of each source file.

    Files that did not change land only once, so every file's own latest load
    counts, whenever it landed.  A dataset that never landed is left out:
    without a roster its attributes are NULL, without quality files or
    without staffing files their tables stay as they are.
    """
    roots = {d: _roots(spark, raw_root, prefixes, d) for d in PREFIXES}
    quality = _current(spark, roots["quality"], QUALITY_TYPES)
    paths = batch.table_paths(processed_root)
    if not roots["staffing"]:
        if quality is not None:
            batch.write_quality(quality, paths[batch.QUALITY_TABLE])
        return paths
    return run_batch_refresh(spark, _current(spark, roots["staffing"], STAFFING_TYPES),
                             _current_roster(spark, roots["provider"]), quality, processed_root,
                             latest_only=True)


def _landed_on(spark: SparkSession, roots: list[str], load_date) -> DataFrame | None:
    """The files that landed on a day; None if there are none."""
    if not roots:
        return None
    files = landed_files(spark, roots).filter(F.col("load_date") == F.lit(load_date))
    return None if files.isEmpty() else files


@lists_in_few_tasks
def refresh_touched_months(spark: SparkSession, raw_root: str, processed_root: str, load_date,
                           prefixes: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Refresh the processed tables after a landing on ``load_date``,
    rewriting only the fact months the landed staffing files touch.

    A month is touched when rows of a landed staffing file fall in it, in
    the file's previous load or in the new one; those two loads are found
    in the listing and only they are read to find the months.  The touched
    months are rebuilt from the latest loads and replaced; the others keep
    their files.  The dimension is rebuilt from the written fact; quality
    is rewritten only if a quality file landed.  Without a fact yet, or when
    a roster file landed (attributes and utilization change in every month),
    everything is rebuilt.
    """
    roots = {d: _roots(spark, raw_root, prefixes, d) for d in PREFIXES}
    paths = batch.table_paths(processed_root)
    if not path_exists(spark, paths[batch.FACT_TABLE]) or _landed_on(
            spark, roots["provider"], load_date) is not None:
        return refresh_from_raw_zone(spark, raw_root, processed_root, prefixes)
    staffing_now = _landed_on(spark, roots["staffing"], load_date)
    if staffing_now is not None:
        roster = _current_roster(spark, roots["provider"])
        names = staffing_now.select("source_file").distinct()
        earlier = landed_files(spark, roots["staffing"]).join(
            names, "source_file", "left_semi").filter(F.col("load_date") < F.lit(load_date))
        previous = earlier.join(
            earlier.groupBy("source_file").agg(F.max("load_date").alias("load_date")),
            ["source_file", "load_date"], "left_semi")
        rows = read_load_dirs(spark, staffing_now.unionByName(previous), STAFFING_TYPES)
        months = sorted({r[0] for r in standardize_staffing(rows).select("year_month")
                         .distinct().collect()}, key=lambda m: (m is None, m or ""))
        batch.refresh_months(spark, _current(spark, roots["staffing"], STAFFING_TYPES), roster,
                             paths[batch.FACT_TABLE], months, latest_only=True)
        batch.write_dimension(build_dimension(batch.read_fact(spark, paths[batch.FACT_TABLE]),
                                              standardize_provider(roster)),
                              paths[batch.DIMENSION_TABLE])
    if _landed_on(spark, roots["quality"], load_date) is not None:
        batch.write_quality(_current(spark, roots["quality"], QUALITY_TYPES),
                            paths[batch.QUALITY_TABLE])
    return paths


def ingest_then_refresh(spark: SparkSession, listing: DataFrame, routes: DataFrame,
                        checkpoint_path: str, source_root: str, raw_root: str, run_dir: str,
                        processed_root: str, run_time,
                        source_template: str = ingest.DEFAULT_SOURCE_TEMPLATE,
                        mode: str = "full") -> DataFrame:
    """Ingest, rebuild the processed tables if anything landed, and return the
    run summary (status, uploaded/skipped/missing lists, refresh flag).

    ``mode="full"`` rebuilds every table; ``mode="months"`` rewrites only the
    fact months the landed staffing files touch (see
    ``refresh_touched_months``), which gives the same tables.
    """
    if mode not in ("full", "months"):
        raise ValueError(f"unknown refresh mode: {mode}")
    load_date = ingest.load_date_of(run_time)

    prefixes = routed_prefixes(routes)

    def refresh():
        if mode == "full":
            return refresh_from_raw_zone(spark, raw_root, processed_root, prefixes)
        return refresh_touched_months(spark, raw_root, processed_root, load_date, prefixes)

    status = run_ingestion(
        spark, listing, routes, checkpoint_path, source_root, raw_root, run_dir, run_time,
        refresh=refresh, source_template=source_template)
    summary = ingest.run_summary(status)
    return summary.select(F.lit("success").alias("status"), "uploaded_files", "skipped_files",
                          "missing_files", "refresh_triggered")
