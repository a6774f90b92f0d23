"""Reports on how facilities, files and published figures changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import beds_value, ratio_when_positive
from carelake.operators.joins import join_checked

CHANGE_SPAN_DAYS = 90


ATTRIBUTES = ("provider_name", "facility_state", "certified_beds", "ownership_type")


def with_roster_of_day(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows with a facility and a work date, and the facility's attributes then.

    ``history`` has one row per facility version, valid from ``valid_from`` up
    to but without ``valid_to``.  Versions do not overlap, so no row is
    repeated; a row without a version for its day gets NULL attributes.
    """
    versions = history.select(F.col("ccn").alias("version_of"), "valid_from", "valid_to", *ATTRIBUTES)
    valid = ((F.col("ccn") == F.col("version_of")) & (F.col("work_date") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("work_date") < F.col("valid_to"))))
    return join_checked(rows, versions, valid, "left").select(*rows.columns, *ATTRIBUTES)


def staffing_with_roster_as_of(staffing: DataFrame, history: DataFrame) -> DataFrame:
    """Standardized staffing rows with the facility attributes of their day."""
    rows = staffing.select("ccn", "work_date", "mds_census", "total_nurse_hours")
    return with_roster_of_day(rows, history).select(
        "ccn", "work_date", *ATTRIBUTES, "mds_census", "total_nurse_hours",
        ratio_when_positive("mds_census", beds_value("certified_beds")).alias("bed_utilization_rate"))


def staffing_around_ownership_change(staffing: DataFrame, history: DataFrame,
                                     days: int = CHANGE_SPAN_DAYS) -> DataFrame:
    """Hours per resident day before and after each change of ownership type.

    Staffing is summed by facility and day first, so a facility with many rows
    a day does not make the join larger.
    """
    owned = history.where("ownership_type is not null")
    before = F.lag("ownership_type").over(Window.partitionBy("ccn").orderBy("valid_from"))
    changes = (owned.select("ccn", F.col("valid_from").alias("change_date"),
                            before.alias("old_ownership"), F.col("ownership_type").alias("new_ownership"))
               .where("old_ownership <> new_ownership"))
    daily = (staffing.where("ccn is not null and work_date is not null").groupBy("ccn", "work_date")
             .agg(F.sum("total_nurse_hours").alias("hours"), F.sum("mds_census").alias("census")))
    spans = changes.select(F.col("ccn").alias("changed"), "change_date")
    near = ((F.col("ccn") == F.col("changed"))
            & (F.col("work_date") >= F.date_sub("change_date", days))
            & (F.col("work_date") < F.date_add("change_date", days)))
    earlier = F.col("work_date") < F.col("change_date")
    measures = [m for side, rows in (("before", earlier), ("after", ~earlier)) for m in (
        ratio_when_positive(F.sum(F.when(rows, F.col("hours"))), F.sum(F.when(rows, F.col("census"))))
        .alias(f"hprd_{side}"), F.count(F.when(rows, 1)).alias(f"days_{side}"))]
    found = join_checked(daily, spans, near, "inner").groupBy("ccn", "change_date").agg(*measures)
    return changes.join(found, ["ccn", "change_date"], "left").select(
        "ccn", "change_date", "old_ownership", "new_ownership", "hprd_before", "hprd_after",
        F.coalesce("days_before", F.lit(0)).cast("bigint").alias("days_before"),
        F.coalesce("days_after", F.lit(0)).cast("bigint").alias("days_after"))


def monthly_kpis_as_published(staffing: DataFrame, roster: DataFrame) -> DataFrame:
    """The monthly KPIs that a refresh on each landing day would have given.

    Both inputs are standardized and hold all loads.  Sums by load, facility
    and month are made once and joined to each roster that was current while
    the load was; a landing day then only adds up the loads current on it.
    Only the distinct landing days reach the driver.
    """
    rosters = sorted(r[0] for r in roster.select("load_date").distinct().collect())
    days = sorted({*rosters, *(r[0] for r in staffing.select("load_date").distinct().collect())})
    dates = lambda values: F.array(*map(F.lit, values)).cast("array<date>")
    following = F.lead("load_date").over(Window.partitionBy("source_file").orderBy("load_date"))
    current = (staffing.select("source_file", "load_date").distinct().withColumn("until", following)
               .select("source_file", "load_date", F.explode(F.filter(
                   dates(days), lambda d: (d >= F.col("load_date"))
                   & (F.col("until").isNull() | (d < F.col("until"))))).alias("as_of"))
               .withColumn("roster_date", F.array_max(F.filter(
                   dates(rosters), lambda d: d <= F.col("as_of")))))

    load = ["source_file", "load_date"]
    sums = staffing.groupBy(*load, "ccn", "year_month").agg(
        F.count("*").alias("rows"), F.sum("mds_census").alias("census"),
        F.sum("total_nurse_hours").alias("hours"), F.sum("nurse_to_patient_ratio").alias("ratio"),
        F.count("nurse_to_patient_ratio").alias("ratios"))
    # A key listed twice in a roster counts its staffing rows twice, as in the fact.
    listed = (roster.where("ccn is not null").groupBy("ccn", F.col("load_date").alias("roster_date"))
              .agg(F.count("*").alias("times"), F.count(F.when(F.col("beds_value") > 0, 1)).alias("with_beds"),
                   F.sum(F.when(F.col("beds_value") > 0, 1 / F.col("beds_value"))).alias("per_bed")))
    pairs = current.select(*load, "roster_date").distinct()
    joined = join_checked(join_checked(sums, pairs, load, "inner"), listed, ["ccn", "roster_date"], "left")
    times = F.coalesce("times", F.lit(1))
    parts = {"rows": F.col("rows") * times, "census": F.col("census") * times,
             "hours": F.col("hours") * times, "ratio": F.col("ratio") * times,
             "ratios": F.col("ratios") * times, "used": F.col("census") * F.col("per_bed"),
             "uses": F.col("rows") * F.col("with_beds")}
    by_load = joined.groupBy(*load, "roster_date", "year_month").agg(
        *[F.sum(part).alias(name) for name, part in parts.items()])
    total = (by_load.withColumnRenamed("roster_date", "used_roster")
             .join(current, load).where(F.col("used_roster").eqNullSafe(F.col("roster_date")))
             .groupBy("as_of", "year_month").agg(*[F.sum(name).alias(name) for name in parts]))
    return total.select(
        "as_of", "year_month", ratio_when_positive("ratio", "ratios").alias("avg_nurse_to_patient_ratio"),
        ratio_when_positive("used", "uses").alias("avg_bed_utilization_rate"),
        F.col("hours").alias("total_nurse_hours"),
        ratio_when_positive("census", "rows").alias("avg_mds_census"))


def source_header_changes(landings: DataFrame, lines: DataFrame) -> DataFrame:
    """Columns added, removed or moved by each landed version of a file.

    ``landings`` name the landed file id and version; ``lines`` hold each
    version's cells by row number, of which the lowest is the header.  Letter
    case and empty header cells do not count.
    """
    first = (lines.groupBy("file_id", F.col("modified_time").alias("landed_version"))
             .agg(F.min(F.struct("row_number", "cells")).alias("line")))
    names = F.array_distinct(F.transform(F.filter("line.cells", lambda x: x.isNotNull()), F.lower))
    headers = landings.join(first, ["file_id", "landed_version"]).withColumn("header", names)
    before = F.lag("header").over(Window.partitionBy("name").orderBy("poll_time", "poll_id"))
    return (headers.withColumn("before", before).where("header <> before").select(
        "name", "poll_id", "landed_version",
        F.sort_array(F.array_except("header", "before")).alias("added"),
        F.sort_array(F.array_except("before", "header")).alias("removed"),
        (F.array_intersect("header", "before") != F.array_intersect("before", "header")).alias("reordered")))
