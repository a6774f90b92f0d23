"""Tables that other systems read: clean facility days and a feed of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.columns import beds_value, hours_or_zero, ratio_when_positive
from carelake.operators.joins import gather_equal_rows, join_checked
from carelake.plans.revisions import with_roster_of_day
from carelake.sources.fs import committed_subdirs, next_version

# Days for which a reported census stands in for missing ones after it.
CENSUS_CARRY_DAYS = 7

CHANGE_KEY = ("ccn", "work_date", "mds_census", "hrs_rn", "hrs_lpn", "hrs_cna")


def clean_facility_days(staffing: DataFrame, history: DataFrame,
                        carry_days: int = CENSUS_CARRY_DAYS) -> DataFrame:
    """One row per facility and reported day, from standardized staffing rows.

    Exact repeats of a line count once.  A day's census is missing if any of
    its lines has none or a negative one; the facility's last reported census
    of the ``carry_days`` before then takes its place.  Facility attributes
    are those valid on the day.  The window runs over one row per day.
    """
    keyed = staffing.where("ccn is not null and work_date is not null")
    lines = gather_equal_rows(keyed, keyed.columns).dropDuplicates()
    hours = sum((hours_or_zero(x) for x in ("hrs_rn", "hrs_lpn", "hrs_cna")), F.lit(0.0))
    known = F.coalesce(F.col("mdscensus") >= 0, F.lit(False))
    days = lines.groupBy("ccn", "work_date", "year_month").agg(
        F.sum(hours).alias("nurse_hours"),
        F.when(F.min(known), F.sum("mdscensus")).alias("reported"))
    before = (Window.partitionBy("ccn").orderBy(F.unix_date("work_date"))
              .rangeBetween(-carry_days, -1))
    filled = days.withColumn("earlier", F.last("reported", ignorenulls=True).over(before)).select(
        "ccn", "work_date", "year_month", "nurse_hours", F.coalesce("reported", "earlier").alias("census"),
        (F.col("reported").isNull() & F.col("earlier").isNotNull()).alias("census_filled"))
    return with_roster_of_day(filled, history).select(
        *filled.columns, ratio_when_positive("nurse_hours", "census").alias("hprd"),
        "facility_state", "certified_beds",
        ratio_when_positive("census", beds_value("certified_beds")).alias("bed_utilization_rate"))


def staffing_changes(staffing: DataFrame, after=None) -> DataFrame:
    """Staffing rows that each landing day added (``change`` above zero) or
    withdrew (below zero), for landing days later than ``after``.

    A load adds its rows on its own date and takes them back on the date of
    its file's next load; what both loads hold cancels out.  So every load is
    read once, whatever the number of landing days.
    """
    following = F.lead("load_date").over(Window.partitionBy("source_file").orderBy("load_date"))
    steps = (staffing.select("source_file", "load_date").distinct().withColumn("until", following)
             .select("source_file", "load_date", F.explode(F.array(
                 F.struct(F.col("load_date").alias("as_of"), F.lit(1).alias("sign")),
                 F.struct(F.col("until").alias("as_of"), F.lit(-1).alias("sign")))).alias("step"))
             .select("source_file", "load_date", "step.*").where("as_of is not null"))
    if after is not None:
        steps = steps.where(F.col("as_of") > F.lit(after))
    rows = staffing.select("source_file", "load_date", *CHANGE_KEY)
    return (join_checked(rows, steps, ["source_file", "load_date"], "inner")
            .groupBy("as_of", *CHANGE_KEY).agg(F.sum("sign").alias("change")).where("change <> 0"))


def read_feed(spark: SparkSession, path: str) -> DataFrame | None:
    """All changes stored in a feed; None before the first."""
    parts = [f"{path.rstrip('/')}/{x}" for x in committed_subdirs(spark, path, "v=")]
    return spark.read.parquet(*parts) if parts else None


def append_changes(spark: SparkSession, staffing: DataFrame, path: str) -> None:
    """Append the changes of all landing days that a stored feed lacks.

    They become visible together once written, so a stopped run is simply
    repeated.  Landing days up to the newest in the feed are done with.
    """
    stored = read_feed(spark, path)
    newest = stored.agg(F.max("as_of")).head()[0] if stored is not None else None
    if newest is None or not staffing.where(F.col("load_date") > F.lit(newest)).isEmpty():
        staffing_changes(staffing, newest).write.parquet(next_version(spark, path))
