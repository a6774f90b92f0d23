"""Published queries: one function ``(spark, tables_dir)`` per query.

``tables_dir`` holds the landed tables as ``<name>.parquet``.  Each function
returns a DataFrame; queries that write tables write them below a fresh
folder in the shared folder named by ``spark.checkpoint.dir`` and return what
they read back.  Parameters that a scheduler would pass (the run time, a
refresh cutoff) default to values taken from the data: the newest recorded
poll and the landing day before the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import facility_key
from carelake.operators import history, quality, sketches
from carelake.operators import standardize as stdz
from carelake.operators.joins import anti_join_checked
from carelake.operators.model import (
    build_dimension,
    build_fact,
    enrich,
    facility_attributes,
    with_state,
)
from carelake.operators.standardize import STANDARDIZED_STAFFING_COLUMNS
from carelake.plans import analytics, batch, catalog, catchup, feeds, ingest, publish, reports, revisions
from carelake.plans.views import register_reporting_views as publish_views
from carelake.session import fresh_dir
from carelake.sources.tables import (
    CHECKPOINT,
    LISTING,
    QUALITY,
    ROSTER,
    ROUTES,
    SOURCE_LINES,
    STAFFING,
    latest_load,
    latest_load_per_file,
    latest_load_sized,
    read_table,
)

# ------------------------------------------------------------------ inputs --


def _staffing_raw(spark, d):
    return read_table(spark, d, STAFFING)


def _roster_raw(spark, d):
    return read_table(spark, d, ROSTER)


def _staffing_latest(spark, d):
    return latest_load_per_file(_staffing_raw(spark, d))


def _std(spark, d):
    return stdz.standardize_staffing(_staffing_latest(spark, d))


def _roster_sized(spark, d):
    """Standardized latest roster rows and their count (a bound for every
    roster-derived side, so those joins need no further size check)."""
    rows, n = latest_load_sized(_roster_raw(spark, d))
    return stdz.standardize_provider(rows), n


def _roster_std(spark, d):
    return _roster_sized(spark, d)[0]


def _fact(spark, d):
    roster, n = _roster_sized(spark, d)
    return build_fact(_std(spark, d), roster, n)


def _model(spark, d):
    """(fact, facility attributes, bound on attribute rows)."""
    roster, n = _roster_sized(spark, d)
    return build_fact(_std(spark, d), roster, n), facility_attributes(roster), n


def _enriched(spark, d):
    fact, attrs, n = _model(spark, d)
    return enrich(fact, attrs, n)


def _fact_with_state(spark, d):
    fact, attrs, n = _model(spark, d)
    return with_state(fact, attrs, n)


def _snapshot(spark, d):
    return history.latest_snapshot(stdz.standardize_provider(_roster_raw(spark, d)))


def _quality_latest_distinct(spark, d):
    q = latest_load(read_table(spark, d, QUALITY)).dropDuplicates()
    return q.withColumn("ccn", facility_key("cms_certification_number"))


# ------------------------------------------------------------ standardize --

def raw_latest_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed staffing rows of each source file's most recent load, unchanged."""
    return _staffing_latest(spark, tables_dir)


def standardize_staffing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-load staffing rows with padded key, parsed date, month, total
    hours, census and hours per resident."""
    return _std(spark, tables_dir).select(*STANDARDIZED_STAFFING_COLUMNS)


def standardize_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest roster rows with model column names and a padded key."""
    return _roster_std(spark, tables_dir).select(
        "ccn", "provider_name", "facility_state", "certified_beds", "beds_value")


def discover_roster_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type and empty count of every roster column."""
    return quality.discover_schema(_roster_raw(spark, tables_dir))


# ------------------------------------------------------- fact and writes --

def staffing_batch_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the processed tables and return the fact as written."""
    root = fresh_dir(spark, "processed")
    paths = batch.run_batch_refresh(spark, _staffing_raw(spark, tables_dir),
                                    _roster_raw(spark, tables_dir),
                                    read_table(spark, tables_dir, QUALITY), root)
    return batch.read_fact(spark, paths[batch.FACT_TABLE])


def processed_fact_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read back the month-partitioned fact written by the batch refresh."""
    return staffing_batch_refresh(spark, tables_dir)


def dim_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The facility dimension, written as Parquet and read back."""
    path = fresh_dir(spark, batch.DIMENSION_TABLE)
    roster, n = _roster_sized(spark, tables_dir)
    fact = build_fact(_std(spark, tables_dir), roster, n)
    batch.write_dimension(build_dimension(fact, roster, n), path)
    return spark.read.parquet(path)


def quality_measures_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest quality-measure load, written as Parquet and read back."""
    path = fresh_dir(spark, batch.QUALITY_TABLE)
    batch.write_quality(batch.quality_latest(read_table(spark, tables_dir, QUALITY)), path)
    return spark.read.parquet(path)


def fact_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten fact rows for a quick look."""
    return reports.preview(_fact(spark, tables_dir), 10)


def batch_refresh_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a refresh after the fact write, rerun it, and count the rows of
    the three tables."""
    root = fresh_dir(spark, "processed")
    paths = batch.table_paths(root)
    staffing, roster = _staffing_raw(spark, tables_dir), _roster_raw(spark, tables_dir)
    qual = read_table(spark, tables_dir, QUALITY)
    batch.write_fact(batch.staffing_fact(staffing, roster), paths[batch.FACT_TABLE])
    batch.run_batch_refresh(spark, staffing, roster, qual, root)
    return batch.table_row_counts(spark, paths)


def default_cutoff(staffing_raw: DataFrame):
    """The landing day before the newest one (the state before the latest
    landing), or the newest if there is only one."""
    days = [r[0] for r in staffing_raw.select("load_date").distinct()
            .orderBy(F.desc("load_date")).limit(2).collect()]
    return days[-1] if days else None


def fact_month_refresh(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Write the fact as of ``cutoff``, then refresh only the months touched by
    later loads; return rows per touched month afterwards."""
    staffing, roster = _staffing_raw(spark, tables_dir), _roster_raw(spark, tables_dir)
    cutoff = cutoff if cutoff is not None else default_cutoff(staffing)
    path = fresh_dir(spark, batch.FACT_TABLE)
    old = staffing.filter(F.col("load_date") <= F.lit(cutoff))
    batch.write_fact(batch.staffing_fact(old, roster), path)
    months = batch.touched_months(staffing, cutoff)
    batch.refresh_months(spark, staffing, roster, path, months)
    return batch.month_row_counts(spark, path, months)


def versioned_refresh_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the processed tables as of every landing day and list the
    versions with their row counts."""
    inputs = [read_table(spark, tables_dir, t) for t in (STAFFING, ROSTER, QUALITY)]
    root = fresh_dir(spark, "published")
    days = sorted({r[0] for x in inputs for r in x.select("load_date").distinct().collect()})
    for day in days:
        publish.publish(spark, *inputs, root, day)
    rows = [(v["version_date"], v["fact_rows"], v["facility_rows"], v["quality_rows"], v["version_date"] == days[-1])
            for v in publish.versions(spark, root)]
    return spark.createDataFrame(rows, "version_date date, fact_rows bigint, facility_rows bigint, "
                                       "quality_rows bigint, is_current boolean")


# ------------------------------------------------------------ model views --

def staffing_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact measures with facility attributes from the dimension."""
    return _enriched(spark, tables_dir)


def fact_with_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed fact rows with the dimension's state."""
    return _fact_with_state(spark, tables_dir)


def register_reporting_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the processed tables, publish the three reporting views over
    them and return each view's row count."""
    root = fresh_dir(spark, "processed")
    paths = batch.run_batch_refresh(spark, _staffing_raw(spark, tables_dir),
                                    _roster_raw(spark, tables_dir),
                                    read_table(spark, tables_dir, QUALITY), root)
    return publish_views(spark, paths)


# ---------------------------------------------------------------- reports --

def monthly_staffing_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KPIs.  No roster attribute is needed, so they come straight
    from the fact (the enriched view has the same rows)."""
    return reports.monthly_kpis(_fact(spark, tables_dir))


def facility_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-facility KPIs over the enriched view."""
    return reports.facility_kpis(_enriched(spark, tables_dir))


def monthly_ratio_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per resident over the fact's rows by month, ascending."""
    return reports.monthly_ratio_trend(_fact(spark, tables_dir))


def state_staffing_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hours per resident by state, highest first."""
    return reports.state_staffing_ranking(_fact_with_state(spark, tables_dir))


def facility_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly KPIs per facility."""
    return reports.facility_monthly_trend(_enriched(spark, tables_dir))


def top_utilization_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten provider names by mean bed utilization."""
    return reports.top_utilization_providers(_enriched(spark, tables_dir))


def top_nurse_hours_providers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten provider names by nurse hours."""
    return reports.top_nurse_hours_providers(_enriched(spark, tables_dir))


def state_month_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs and facility counts by state and month."""
    return reports.state_month_kpis(_enriched(spark, tables_dir))


def monthly_kpis_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs by state and month, by state and overall."""
    return reports.monthly_kpis_rollup(_enriched(spark, tables_dir))


def role_mix_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role shares of nurse hours per state."""
    return reports.role_mix_by_state(_enriched(spark, tables_dir))


def over_capacity_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities whose census exceeded their beds."""
    return reports.over_capacity_days(_fact(spark, tables_dir))


def shared_provider_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider names shared by several facilities of the dimension."""
    roster, n = _roster_sized(spark, tables_dir)
    dim = build_dimension(build_fact(_std(spark, tables_dir), roster, n), roster, n)
    return reports.shared_provider_names(dim)


def unmatched_staffing_facilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys without a roster row (NULL key as its own row): rows and
    first and last work date.  Unmatched rows appear once in the fact, so they
    are the staffing rows whose key is not a roster key."""
    roster, n = _roster_sized(spark, tables_dir)
    keys = roster.filter(F.col("ccn").isNotNull()).select("ccn").distinct()
    unmatched = anti_join_checked(_std(spark, tables_dir), keys, "ccn", known_rows=n)
    return unmatched.groupBy("ccn").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.min("work_date").alias("first_work_date"),
        F.max("work_date").alias("last_work_date"))


def providers_without_staffing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-roster facilities with no staffing rows in the latest loads."""
    roster = _roster_std(spark, tables_dir).filter(F.col("ccn").isNotNull())
    staffed = _std(spark, tables_dir).filter(F.col("ccn").isNotNull()).select("ccn").distinct()
    lonely = anti_join_checked(roster, staffed, "ccn")
    return facility_attributes(lonely.drop("certified_beds", "beds_value")).select(
        "ccn", "provider_name", "facility_state")


def approx_facilities_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting facilities per month."""
    return sketches.approx_facilities_by_month(_std(spark, tables_dir))


def ratio_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours per resident by state."""
    return sketches.ratio_quantiles_by_state(_fact_with_state(spark, tables_dir))


def busiest_facilities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities holding at least 5% of the fact rows."""
    return sketches.heavy_hitter_facilities(_fact(spark, tables_dir))


# -------------------------------------------------------------- analytics --

def facility_quarter_hprd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per resident day per facility and quarter."""
    return analytics.facility_quarter_hprd(_std(spark, tables_dir))


def contract_staff_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract share of nurse hours per facility and month."""
    return analytics.contract_staff_share(_std(spark, tables_dir))


def weekend_staffing_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday versus weekend hours per resident day."""
    return analytics.weekend_staffing_gap(_std(spark, tables_dir))


def facility_rolling_7day_hprd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling hours per resident day."""
    return analytics.rolling_7day_hprd(_std(spark, tables_dir))


def low_staffing_streaks(spark: SparkSession, tables_dir: str,
                         floor: float = analytics.LOW_STAFFING_FLOOR) -> DataFrame:
    """Longest low-staffing streak per facility."""
    return analytics.low_staffing_streaks(_std(spark, tables_dir), floor)


def census_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily census per month and its month-over-month change."""
    return analytics.census_month_over_month(_std(spark, tables_dir))


def days_without_rn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with residents but no registered nurse hours."""
    return analytics.days_without_rn(_std(spark, tables_dir))


def reporting_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreported days between each facility's first and last report."""
    return analytics.reporting_coverage_gaps(_std(spark, tables_dir))


def staffing_vs_quality(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    """Quality scores by measure and staffing band of the year."""
    hprd = analytics.facility_hprd_for_year(_std(spark, tables_dir), year)
    return analytics.staffing_vs_quality(hprd, _quality_latest_distinct(spark, tables_dir))


def quality_measure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest quality load by measure and state."""
    return analytics.quality_measure_summary(_quality_latest_distinct(spark, tables_dir),
                                             _snapshot(spark, tables_dir))


def state_hprd_percentile_rank(spark: SparkSession, tables_dir: str,
                               year: int = 2024) -> DataFrame:
    """Facility hours per resident day ranked within the state."""
    hprd = analytics.facility_hprd_for_year(_std(spark, tables_dir), year)
    return analytics.state_hprd_percentile_rank(hprd, _snapshot(spark, tables_dir))


def state_hprd_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed each state's hours per resident day from 2023 to 2024."""
    return analytics.state_hprd_change_drivers(_std(spark, tables_dir), _snapshot(spark, tables_dir))


def census_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's average daily census per facility from a linear trend."""
    return analytics.census_forecast(_std(spark, tables_dir))


def staffing_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility days with unusual hours or census against their own history."""
    return analytics.staffing_anomalies(_std(spark, tables_dir))


def minimum_staffing_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly hours per resident day by staff group against the federal
    minimums."""
    return analytics.minimum_staffing_compliance(_std(spark, tables_dir))


def staffing_by_ownership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly staffing level and contract share by ownership type, ownership
    taken from each facility's current roster row."""
    roster = stdz.standardize_provider(_roster_raw(spark, tables_dir))
    owners = history.latest_snapshot(roster, extra=("ownership_type",))
    return analytics.staffing_by_ownership(_std(spark, tables_dir), owners)


def staffing_by_star_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly staffing level and contract share by overall star rating, the
    rating taken from each facility's current roster row."""
    roster = stdz.standardize_provider(_roster_raw(spark, tables_dir))
    ratings = history.latest_snapshot(roster, extra=("overall_rating",))
    return analytics.staffing_by_star_rating(_std(spark, tables_dir), ratings)


# ------------------------------------------------------------ data quality --

def staffing_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staffing lines landed more than once in a load."""
    return quality.staffing_duplicate_rows(_staffing_raw(spark, tables_dir))


def staffing_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility-days that first landed after their quarter's first landing."""
    return quality.late_rows(stdz.standardize_staffing(_staffing_raw(spark, tables_dir)))


def reload_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines added and removed by each file's latest reload."""
    return quality.reload_changes(_staffing_raw(spark, tables_dir))


def duplicate_provider_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated facility keys in the latest roster load."""
    return quality.duplicate_provider_keys(_roster_std(spark, tables_dir))


def date_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable work dates per source file."""
    return quality.date_parse_failures(_std(spark, tables_dir))


def raw_staffing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine latest-load staffing rows the fact cannot use, with a reason;
    the quarantine table is written and its key columns returned."""
    _, rejected = quality.split_valid(_staffing_latest(spark, tables_dir))
    path = fresh_dir(spark, "quarantine")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "source_file", "load_date", "provnum", "workdate", "reason")


def _apply_loads(loads: DataFrame, merge, path: str) -> None:
    """Start a stored table from all earlier loads, then merge the newest."""
    newest = F.lit(loads.agg(F.max("load_date")).head()[0])
    merge(loads.sparkSession, path, loads.filter(F.col("load_date") < newest))
    merge(loads.sparkSession, path, loads.filter(F.col("load_date") == newest))


def provider_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored current roster, with the newest load merged into the earlier ones."""
    path = fresh_dir(spark, "roster-snapshot")
    _apply_loads(stdz.standardize_provider(_roster_raw(spark, tables_dir)),
                 history.upsert_snapshot_into, path)
    return history.read_versioned(spark, path)


def provider_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored roster history, with the newest load merged into the earlier ones."""
    path = fresh_dir(spark, "roster-history")
    _apply_loads(stdz.standardize_provider(_roster_raw(spark, tables_dir)),
                 history.merge_roster_load_into, path)
    return history.read_versioned(spark, path)


def staffing_corrections_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored keyed staffing table, with the newest load merged into the earlier ones."""
    path = fresh_dir(spark, "keyed-staffing")
    _apply_loads(_staffing_raw(spark, tables_dir), history.merge_staffing_load_into, path)
    return history.read_keyed_staffing(spark, path)


# -------------------------------------------------------------- ingestion --

def _listing(spark, d):
    return read_table(spark, d, LISTING)


def _run_time(spark, d, run_time):
    return run_time if run_time is not None else ingest.latest_poll_time(_listing(spark, d))


def _checkpoint(spark, d):
    return ingest.read_checkpoint(spark, f"{d.rstrip('/')}/{CHECKPOINT}.parquet")


def _routed(spark, d, t):
    manifest = ingest.manifest_by_name(ingest.listing_at(_listing(spark, d), t))
    return ingest.route_files(manifest, read_table(spark, d, ROUTES), ingest.load_date_of(t))


def source_manifest(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Files currently listed in each source folder at the run time."""
    t = _run_time(spark, tables_dir, run_time)
    return ingest.source_manifest(ingest.listing_at(_listing(spark, tables_dir), t))


def manifest_by_name(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """One listed entry per file name at the run time."""
    t = _run_time(spark, tables_dir, run_time)
    return ingest.manifest_by_name(ingest.listing_at(_listing(spark, tables_dir), t))


def route_files(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Listed files matched to expected names, with raw-zone target paths."""
    return _routed(spark, tables_dir, _run_time(spark, tables_dir, run_time))


def missing_files(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Expected files absent from the listing at the run time."""
    t = _run_time(spark, tables_dir, run_time)
    return ingest.missing_files(read_table(spark, tables_dir, ROUTES),
                                ingest.listing_at(_listing(spark, tables_dir), t))


def unrouted_file_matches(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Listed files that no route picks up, with the expected file most like each."""
    t = _run_time(spark, tables_dir, run_time)
    return ingest.unrouted_files(read_table(spark, tables_dir, ROUTES),
                                 ingest.listing_at(_listing(spark, tables_dir), t))


def read_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last-landed version per file name (empty on a first run)."""
    return _checkpoint(spark, tables_dir)


def detect_changes(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Routed files classified as new, changed or unchanged."""
    t = _run_time(spark, tables_dir, run_time)
    return ingest.detect_changes(_routed(spark, tables_dir, t), _checkpoint(spark, tables_dir))


def land_changed_files(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """The files a run at the run time lands, with their targets."""
    t = _run_time(spark, tables_dir, run_time)
    return ingest.changed_files(_routed(spark, tables_dir, t), _checkpoint(spark, tables_dir),
                                ingest.load_date_of(t))


def upsert_checkpoint(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """The stored checkpoint after a run at the run time: a new version if a
    file landed, else the one there was."""
    t = _run_time(spark, tables_dir, run_time)
    routed, cp = _routed(spark, tables_dir, t), _checkpoint(spark, tables_dir)
    landed = ingest.changed_files(routed, cp, ingest.load_date_of(t)).select("name")
    if landed.isEmpty():
        return cp
    path = fresh_dir(spark, "checkpoint")
    ingest.write_checkpoint_version(
        spark, ingest.upsert_checkpoint(cp, routed.join(landed, "name", "inner")), path)
    return ingest.read_checkpoint(spark, path)


def ingest_status(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """One status row per expected file for a run at the run time."""
    t = _run_time(spark, tables_dir, run_time)
    manifest = ingest.listed_files(ingest.listing_at(_listing(spark, tables_dir), t))
    return ingest.ingest_status(read_table(spark, tables_dir, ROUTES), manifest,
                                _checkpoint(spark, tables_dir), ingest.load_date_of(t))


def run_summary(spark: SparkSession, tables_dir: str, run_time=None) -> DataFrame:
    """Landed paths, skipped and missing names of a run at the run time."""
    return ingest.run_summary(ingest_status(spark, tables_dir, run_time))


def listing_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing implied by the listing log, from the checkpoint on."""
    return ingest.listing_landings(_listing(spark, tables_dir),
                                   read_table(spark, tables_dir, ROUTES),
                                   _checkpoint(spark, tables_dir))


def ingest_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landings, first and last landing and rollbacks per expected file."""
    return ingest.change_history(listing_stream_ingest(spark, tables_dir),
                                 read_table(spark, tables_dir, ROUTES))


def catch_up_ingest_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staffing fact after all recorded polls were caught up on, from an
    empty raw zone on."""
    paths = catchup.workspace(fresh_dir(spark, "catch-up"))
    catchup.catch_up(spark, _listing(spark, tables_dir), read_table(spark, tables_dir, ROUTES),
                     read_table(spark, tables_dir, SOURCE_LINES), paths)
    return batch.read_fact(spark, batch.table_paths(paths["processed"])[batch.FACT_TABLE])


def raw_load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored catalogue of all files that landed over the recorded polls."""
    routes = read_table(spark, tables_dir, ROUTES)
    landings = ingest.landed_versions(_listing(spark, tables_dir), routes,
                                      spark.createDataFrame([], ingest.CHECKPOINT_SCHEMA))
    described = catalog.describe(landings, routes, read_table(spark, tables_dir, SOURCE_LINES))
    written = catalog.add(spark, catalog.last_of_day(described.where("data_rows > 0")), fresh_dir(spark, "catalog"))
    return catalog.current(catalog.read_version(spark, written)).select(
        "name", "load_date", "dataset", "target_path", "landed_version", catalog.header().alias("header"),
        "data_rows", "months", "undated_rows", "is_current")


# -------------------------------------------------------- changes over time --

def _roster_versions(spark, d):
    return history.roster_history(stdz.standardize_provider(_roster_raw(spark, d)))


def staffing_with_roster_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staffing rows with the facility attributes valid on their work date."""
    return revisions.staffing_with_roster_as_of(_std(spark, tables_dir),
                                                _roster_versions(spark, tables_dir))


def staffing_around_ownership_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours per resident day in the 90 days before and after each new owner type."""
    return revisions.staffing_around_ownership_change(_std(spark, tables_dir),
                                                      _roster_versions(spark, tables_dir))


def monthly_kpis_as_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly KPIs as a refresh on each landing day would have given them."""
    return revisions.monthly_kpis_as_published(
        stdz.standardize_staffing(_staffing_raw(spark, tables_dir)),
        stdz.standardize_provider(_roster_raw(spark, tables_dir)))


def source_header_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header changes between landed versions of each file, from an empty checkpoint on."""
    landings = ingest.landed_versions(_listing(spark, tables_dir), read_table(spark, tables_dir, ROUTES),
                                      spark.createDataFrame([], ingest.CHECKPOINT_SCHEMA))
    return revisions.source_header_changes(landings, read_table(spark, tables_dir, SOURCE_LINES))


def clean_facility_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per facility and day, written by month and read back."""
    days = feeds.clean_facility_days(_std(spark, tables_dir), _roster_versions(spark, tables_dir))
    path = fresh_dir(spark, "facility-days")
    batch.by_month_and_facility(days).write.partitionBy("year_month").parquet(path)
    return spark.read.schema(days.schema).parquet(path).select(*days.columns)


def staffing_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feed of rows that each landing day added or withdrew."""
    path = fresh_dir(spark, "staffing-changes")
    feeds.append_changes(spark, stdz.standardize_staffing(_staffing_raw(spark, tables_dir)), path)
    return feeds.read_feed(spark, path)
