"""Roster history, current roster snapshot and the keyed staffing fact.

All three are upserts: applying a load twice, or applying loads one at a time
instead of all at once, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.columns import (
    census_default,
    facility_key,
    null_last_key,
    strict_work_date,
    total_nurse_hours,
)
from carelake.operators.joins import gather_equal_rows
from carelake.sources.fs import committed_subdirs, newest_version, next_version, subdirs

SNAPSHOT_COLUMNS = ("ccn", "provider_name", "facility_state", "certified_beds", "load_date")
HISTORY_ATTRIBUTES = ("provider_name", "facility_state", "certified_beds", "ownership_type")


def _with_attrs(df: DataFrame, names) -> DataFrame:
    for n in names:
        if n not in df.columns:
            df = df.withColumn(n, F.lit(None).cast("string"))
    return df


def latest_snapshot(roster_std: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One current row per facility: its row from the greatest load date, the
    first by name, state and beds text ascending with NULLs last.  ``extra``
    roster columns of that row are carried along.

    A single partial aggregate: ``min`` over (negated load day, ordering
    struct), so no facility's rows are ever gathered in one place.
    """
    carried = [*SNAPSHOT_COLUMNS[1:], *extra]
    rows = _with_attrs(roster_std, (*SNAPSHOT_COLUMNS, *extra)).filter(F.col("ccn").isNotNull())
    order = F.struct(
        (-F.unix_date("load_date")).alias("newest"),
        null_last_key("provider_name", "facility_state", "certified_beds").alias("k"),
        F.struct(*[F.col(c) for c in carried]).alias("row"))
    best = rows.groupBy("ccn").agg(F.min(order).alias("b"))
    return best.select("ccn", *[F.col(f"b.row.{c}").alias(c) for c in carried])


def upsert_snapshot(snapshot: DataFrame, load_std: DataFrame) -> DataFrame:
    """Apply one roster load to a snapshot: a facility's row is replaced by the
    load's when the load is at least as new; other facilities stay."""
    incoming = _with_attrs(load_std, SNAPSHOT_COLUMNS).select(*SNAPSHOT_COLUMNS)
    return latest_snapshot(snapshot.select(*SNAPSHOT_COLUMNS).unionByName(incoming))


def read_versioned(spark, table_path: str) -> DataFrame:
    """The newest complete version of a stored snapshot or history."""
    return spark.read.parquet(newest_version(spark, table_path))


def _add_version(spark, table_path: str, build) -> None:
    """Write the next version of a table, computed from the newest complete
    one.  A stopped write leaves that one in place."""
    current = newest_version(spark, table_path)
    build(spark.read.parquet(current) if current else None).write.parquet(
        next_version(spark, table_path))


def upsert_snapshot_into(spark, table_path: str, load_std: DataFrame) -> None:
    """Apply one roster load to a stored current-roster table (created on the
    first load).  Reapplying a load changes nothing."""
    _add_version(spark, table_path, lambda current: latest_snapshot(load_std) if current is None
                   else upsert_snapshot(current, load_std))


def merge_roster_load_into(spark, table_path: str, load_std: DataFrame) -> None:
    """Merge the next roster load into a stored type-2 history table (created
    on the first load), closing changed versions."""
    _add_version(spark, table_path, lambda current: roster_history(load_std) if current is None
                   else merge_roster_load(current, load_std))


def _per_load_rows(roster_std: DataFrame) -> DataFrame:
    """One row per (facility, load date): the first by name, state, beds text
    and ownership, ascending with NULLs last."""
    rows = _with_attrs(roster_std, HISTORY_ATTRIBUTES).filter(F.col("ccn").isNotNull())
    key = null_last_key(*HISTORY_ATTRIBUTES)
    best = rows.groupBy("ccn", "load_date").agg(F.min(key).alias("k"))
    return best.select("ccn", "load_date", *[
        F.col(f"k.v{i}").alias(a) for i, a in enumerate(HISTORY_ATTRIBUTES)])


def roster_history(roster_std: DataFrame) -> DataFrame:
    """Versioned facility attributes (type-2 history) over all roster loads.

    Walking a facility's loads upward, a version starts at its first load and
    wherever (name, state, beds, ownership) differs from the previous load's
    (NULL equal to NULL).  ``valid_to`` is the next version's start;
    ``is_current`` marks the open version of a facility in the greatest load.
    The window is per facility over one row per load.
    """
    newest = roster_std.where("ccn is not null").agg(F.max("load_date")).head()[0]
    w = Window.partitionBy("ccn").orderBy("load_date")
    same = F.lit(True)
    for a in HISTORY_ATTRIBUTES:
        same = same & F.lag(a).over(w).eqNullSafe(F.col(a))
    loads = _per_load_rows(roster_std).select(
        "*", (F.lag("load_date").over(w).isNull() | ~same).alias("starts"),
        F.max("load_date").over(Window.partitionBy("ccn")).alias("last_load"))
    versions = loads.where("starts").withColumn("valid_to", F.lead("load_date").over(w))
    is_current = F.col("valid_to").isNull() & (F.col("last_load") == F.lit(newest))
    return versions.select(
        "ccn", F.col("load_date").alias("valid_from"), "valid_to",
        *HISTORY_ATTRIBUTES, is_current.alias("is_current"))


def merge_roster_load(history: DataFrame, load_std: DataFrame) -> DataFrame:
    """Merge the next roster load (loads applied in load-date order) into a
    type-2 history table.

    Each stored version stands for the load it started at; the new load is
    compared with the facility's open version, so an unchanged load adds
    nothing, a changed one closes the open version, and facilities missing
    from the new load stop being current.  Reapplying a load changes nothing.
    """
    as_loads = history.select(
        "ccn", F.col("valid_from").alias("load_date"), *HISTORY_ATTRIBUTES)
    incoming = _with_attrs(load_std, HISTORY_ATTRIBUTES).select("ccn", "load_date", *HISTORY_ATTRIBUTES)
    return roster_history(as_loads.unionByName(incoming))


def _with_keys(raw: DataFrame) -> DataFrame:
    """Staffing rows that have a facility and a work date."""
    return (raw.withColumn("ccn", facility_key("provnum"))
            .withColumn("work_date", strict_work_date("workdate"))
            .filter(F.col("ccn").isNotNull() & F.col("work_date").isNotNull()))


def _measures(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "ccn", "work_date", "load_date", "source_file",
        census_default("mdscensus").alias("mds_census"),
        total_nurse_hours().alias("total_nurse_hours"))


def keyed_staffing(raw: DataFrame) -> DataFrame:
    """Staffing rows keyed by (facility, work date) after applying loads in
    load-date order: each key keeps all rows of its greatest load date, exact
    repeated lines within a load once.  Rows without a key are left out.

    The window is partitioned by (ccn, work_date), at most one facility-day of
    rows; the following de-duplication reuses that partitioning, so the rows
    are read once and shuffled once.
    """
    w = Window.partitionBy("ccn", "work_date")
    newest = _with_keys(raw).withColumn("newest", F.max("load_date").over(w))
    kept = newest.filter(F.col("load_date") == F.col("newest")).drop("newest")
    return kept.dropDuplicates()


def staffing_corrections(raw: DataFrame) -> DataFrame:
    """The keyed staffing fact with its measures."""
    return _measures(keyed_staffing(raw))


def _stored_loads(spark, table_path: str) -> dict[str, str]:
    """The newest complete folder of each load date in a stored keyed table."""
    root = table_path.rstrip("/")
    return {day.partition("=")[2]: f"{root}/{version}/{day}"
            for version in committed_subdirs(spark, root, "v=")
            for day in subdirs(spark, f"{root}/{version}")}


def merge_staffing_load_into(spark, table_path: str, loads: DataFrame) -> None:
    """Merge one or more raw staffing loads into a stored keyed table.

    The table keeps the distinct rows of each load date in a folder of their
    own, and readers take each facility-day from its greatest load date.  A
    merge so costs in proportion to what it adds, whatever the table holds,
    and leaves other loads' files alone.  Rows for a load date that is stored
    already join those in a new folder.  A stopped merge changes nothing.
    """
    stored = _stored_loads(spark, table_path)
    days = {str(r[0]) for r in loads.select("load_date").distinct().collect()}
    if not days:
        return
    rows = _with_keys(loads)
    if days & stored.keys():
        again = spark.read.parquet(*[stored[day] for day in sorted(days & stored.keys())])
        rows = rows.unionByName(again, allowMissingColumns=True)
    (gather_equal_rows(rows, rows.columns).dropDuplicates().withColumn("stored_for", F.col("load_date"))
     .write.partitionBy("stored_for").parquet(next_version(spark, table_path)))


def read_keyed_staffing(spark, table_path: str) -> DataFrame:
    """The keyed staffing table with its measures (as ``staffing_corrections``).

    Each facility-day's greatest load date is found by a partial aggregate, so
    however many rows a facility-day has, they are never gathered in one place.
    """
    rows = spark.read.parquet(*_stored_loads(spark, table_path).values())
    key = ["ccn", "work_date", "load_date"]
    newest = rows.groupBy("ccn", "work_date").agg(F.max("load_date").alias("load_date"))
    return _measures(rows.join(newest, key, "left_semi"))


def merge_staffing_load(keyed: DataFrame, load: DataFrame) -> DataFrame:
    """Merge one raw staffing load into a keyed table of raw rows (as produced
    by ``keyed_staffing``): resubmitted facility-days replace earlier rows,
    new ones are added, and reapplying a load changes nothing."""
    raw_cols = [c for c in load.columns]
    return keyed_staffing(keyed.select(*raw_cols).unionByName(load.select(*raw_cols)))
