"""Incremental file ingestion as DataFrame operations.

A source folder is polled; the listing of each poll is a table (folder,
poll, file id, name, version).  At a run time ``T`` the files are compared
with a checkpoint of last-landed versions per name, routed files that are
new or changed are copied into the raw zone under ``load_date=<UTC date of
T>``, and the checkpoint advances only after the refresh that follows
succeeded.  Routes, manifests and checkpoints are per-file tables (small);
file contents are read and written by Spark so large files split across
executors.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.joins import anti_join_checked, join_checked, semi_join_checked
from carelake.sources.csvfiles import describe_files
from carelake.sources.fs import (
    data_files,
    escape_glob,
    full_path,
    lists_in_few_tasks,
    newest_version,
    next_version,
    path_exists,
)
from carelake.sources.rawzone import CSV_READ_OPTIONS, decoded, load_folder

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("modified_time", T.TimestampType())])

RUN_COLUMNS = ("name", "status", "previous_version", "listed_version", "target_path")

# Layout of a source file below the source root, by folder and file name.
# ``file_id`` and ``version`` (epoch microseconds) may be used too.
DEFAULT_SOURCE_TEMPLATE = "{root}/{folder_id}/{name}"

# Bytes up to which a source file is copied as one text; greater ones are split.
COPIED_WHOLE = 16 * 1024 * 1024


# ---------------------------------------------------------------- run time --

def as_micros(run_time) -> int:
    """A run time as microseconds since the epoch (naive datetimes are UTC)."""
    if isinstance(run_time, int):
        return run_time
    if isinstance(run_time, dt.datetime):
        if run_time.tzinfo is None:
            run_time = run_time.replace(tzinfo=dt.timezone.utc)
        delta = run_time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    raise TypeError(f"unsupported run time: {run_time!r}")


def time_literal(run_time):
    """A timestamp literal for the run time, independent of session time zone."""
    return F.timestamp_micros(F.lit(as_micros(run_time)))


def load_date_of(run_time) -> dt.date:
    """The UTC calendar date of a run time: the raw-zone load date."""
    micros = as_micros(run_time)
    return (dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
            + dt.timedelta(microseconds=micros)).date()


def latest_poll_time(listing: DataFrame) -> int | None:
    """The time of the newest recorded poll, in epoch microseconds."""
    return listing.agg(F.unix_micros(F.max("poll_time"))).head()[0]


# ------------------------------------------------------------ the listing --

def listing_at(listing: DataFrame, run_time) -> DataFrame:
    """Rows of each folder's latest poll at or before ``run_time``, trashed
    entries dropped.  Folders never polled by then contribute nothing."""
    polled = listing.filter(F.col("poll_time") <= time_literal(run_time))
    newest = (polled.groupBy("folder_id")
              .agg(F.max(F.struct("poll_time", "poll_id")).alias("p"))
              .select("folder_id", F.col("p.poll_id").alias("poll_id")))
    rows = semi_join_checked(polled, newest, ["folder_id", "poll_id"])
    return rows.filter(~F.coalesce(F.col("trashed"), F.lit(False)))


def folder_listing(spark: SparkSession, source_root: str, poll_time, poll_id: int = 0,
                   folder_id: str | None = None) -> DataFrame:
    """One poll of a source folder on any Spark-readable filesystem, as
    listing rows (the listing-table schema).

    Uses the ``binaryFile`` source with only path, length and modification
    time selected, so file contents are never read.  The file id is the
    path; Spark's listing leaves out zero-byte files and names starting with
    ``_`` or ``.``, which then count as missing.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(source_root).select("path", "modificationTime", "length"))
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    folder = F.lit(folder_id) if folder_id is not None else F.regexp_extract(
        "path", r"([^/]+)/[^/]+$", 1)
    return files.select(
        F.lit(poll_id).cast("bigint").alias("poll_id"), folder.alias("folder_id"),
        time_literal(poll_time).alias("poll_time"), F.col("path").alias("file_id"),
        name.alias("name"), F.col("modificationTime").alias("modified_time"),
        F.col("length").alias("size_bytes"), F.lit(None).cast("string").alias("mime_type"),
        F.lit(False).alias("trashed"))


def source_manifest(listing_now: DataFrame) -> DataFrame:
    """The files currently listed: folder, file id, name and version."""
    return listing_now.select("folder_id", "file_id", "name", "modified_time")


def listed_files(listing_now: DataFrame) -> DataFrame:
    """One entry per exact file name, with the folder that lists it: the newest
    version, then the greatest file id (an uploaded copy under the same name
    loses to the newer one)."""
    best = listing_now.groupBy("name").agg(
        F.max(F.struct("modified_time", "file_id", "folder_id")).alias("b"))
    return best.select("name", "b.file_id", "b.modified_time",
                       F.col("b.folder_id").alias("listed_folder"))


def manifest_by_name(listing_now: DataFrame) -> DataFrame:
    """The file id and version of each listed name."""
    return listed_files(listing_now).drop("listed_folder")


def target_path(load_date: dt.date, prefix: str | None = None):
    """``<prefix>load_date=<yyyy-MM-dd>/<name>``: the raw-zone target of a file."""
    pre = F.col("prefix") if prefix is None else F.lit(prefix)
    return F.concat(pre, F.lit(f"load_date={load_date.isoformat()}/"), F.col("name"))


def route_files(manifest: DataFrame, routes: DataFrame, load_date: dt.date) -> DataFrame:
    """Listed files whose name exactly equals an expected name, with their
    raw-zone target path (near-miss names never match)."""
    routed = join_checked(manifest, routes.select("name", "prefix", "dataset", "folder_id"),
                          "name", "inner")
    return routed.select("name", "dataset", "file_id", "modified_time",
                         target_path(load_date).alias("target_path"))


def missing_files(routes: DataFrame, listing_now: DataFrame) -> DataFrame:
    """Expected files absent from the listing (trashed entries count as absent)."""
    listed = listing_now.select("name").distinct()
    return anti_join_checked(routes, listed, "name").select("name", "dataset", "folder_id")


def unrouted_files(routes: DataFrame, listing_now: DataFrame) -> DataFrame:
    """Listed files that no route expects, with the expected name of their
    folder that is most like theirs, and whether that one is itself missing."""
    stray = anti_join_checked(listing_now, routes.select("name").distinct(), "name").select(
        "folder_id", "file_id", "name", "modified_time")
    expected = routes.select("folder_id", F.col("name").alias("expected"))
    distance = F.levenshtein(F.lower("name"), F.lower("expected")).cast("bigint")
    closest = F.when(F.col("expected").isNotNull(), F.struct(distance.alias("distance"), "expected"))
    matched = (join_checked(stray, expected, "folder_id").groupBy(*stray.columns)
               .agg(F.min(closest).alias("closest"))
               .select(*stray.columns, F.col("closest.expected").alias("closest_name"), "closest.distance"))
    listed = listing_now.select(F.col("name").alias("closest_name"), F.lit(True).alias("listed")).distinct()
    return join_checked(matched, listed, "closest_name").select(
        *stray.columns, "closest_name", "distance",
        F.when(F.col("closest_name").isNotNull(), F.col("listed").isNull()).alias("closest_missing"))


# ------------------------------------------------------------ checkpoint --

def read_checkpoint(spark: SparkSession, path: str) -> DataFrame:
    """Last-landed version per file name.

    A checkpoint is either one Parquet table or a folder of versions
    ``v=<n>/`` of which the newest committed one (with ``_SUCCESS``) is read.
    An absent path, or one that holds only versions whose writing stopped,
    means a first run (empty result); a present but unreadable one raises.
    """
    newest = newest_version(spark, path) if path_exists(spark, path) else None
    if newest is None and not data_files(spark, path):
        return spark.createDataFrame([], CHECKPOINT_SCHEMA)
    df = spark.read.parquet(newest or path)
    missing = [c for c in ("name", "modified_time") if c not in df.columns]
    if missing:
        raise ValueError(f"checkpoint at {path} lacks column(s): {', '.join(missing)}")
    return df.select(F.col("name").cast("string"), F.col("modified_time").cast("timestamp"))


def write_checkpoint_version(spark: SparkSession, checkpoint: DataFrame, path: str) -> str:
    """Write a checkpoint as a new version folder next to the existing ones
    (never over the version being read) and return its path."""
    target = next_version(spark, path)
    checkpoint.select("name", "modified_time").coalesce(1).write.mode("errorifexists").parquet(target)
    return target


# ------------------------------------------------------- change detection --

def detect_changes(routed: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Classify routed, listed files against the checkpoint: 'new' without an
    entry, 'unchanged' when the versions are equal, else 'changed' (an older
    listed version also counts as changed; content is never compared)."""
    cp = checkpoint.select("name", F.col("modified_time").alias("checkpoint_version"))
    joined = join_checked(routed, cp, "name", "left")
    listed = F.col("modified_time")
    status = (F.when(F.col("checkpoint_version").isNull(), "new")
              .when(listed == F.col("checkpoint_version"), "unchanged")
              .otherwise("changed"))
    return joined.select("name", listed.alias("listed_version"), "checkpoint_version",
                         status.alias("status"))


def changed_files(routed: DataFrame, checkpoint: DataFrame, load_date: dt.date) -> DataFrame:
    """Routed files that are new or changed: name, dataset, load date, target."""
    status = detect_changes(routed, checkpoint).filter(F.col("status").isin("new", "changed"))
    return routed.join(status.select("name"), "name", "inner").select(
        "name", "dataset", F.lit(load_date).alias("load_date"), "target_path")


def upsert_checkpoint(checkpoint: DataFrame, landed: DataFrame) -> DataFrame:
    """Checkpoint after a run: landed names take their listed version, every
    other entry stays (missing and unrouted names included)."""
    new = landed.select("name", F.col("modified_time").alias("_new"))
    merged = checkpoint.join(new, "name", "full_outer")
    return merged.select("name", F.coalesce("_new", "modified_time").alias("modified_time"))


def ingest_status(routes: DataFrame, manifest: DataFrame, checkpoint: DataFrame,
                  load_date: dt.date) -> DataFrame:
    """One row per expected file: 'missing' when not listed, 'skipped' when the
    listed version equals the checkpoint's, otherwise 'landed' with its
    target path.  ``manifest`` comes from ``listed_files``; ``folder_id`` is the
    folder that lists the file, which may differ from the expected one."""
    m = manifest.select("name", F.col("modified_time").alias("listed_version"), "file_id",
                        "listed_folder")
    cp = checkpoint.select("name", F.col("modified_time").alias("previous_version"))
    joined = join_checked(join_checked(routes, m, "name", "left"), cp, "name", "left")
    status = (F.when(F.col("listed_version").isNull(), "missing")
              .when(F.col("listed_version") == F.col("previous_version"), "skipped")
              .otherwise("landed"))
    out = joined.withColumn("status", status)
    return out.select(
        "name", "status", "previous_version", "listed_version",
        F.when(F.col("status") == "landed", target_path(load_date)).alias("target_path"),
        "dataset", "prefix", F.coalesce("listed_folder", "folder_id").alias("folder_id"), "file_id")


def run_summary(status: DataFrame) -> DataFrame:
    """One row: landed target paths, skipped and missing names (each sorted,
    empty when none), their counts and whether a refresh is due.  The input
    has one row per expected file, so the lists are bounded by the routes."""
    def names(kind: str, col: str):
        return F.sort_array(F.collect_list(F.when(F.col("status") == kind, F.col(col))))

    def count(kind: str):
        return F.count(F.when(F.col("status") == kind, 1))

    agg = status.agg(
        names("landed", "target_path").alias("uploaded_files"),
        names("skipped", "name").alias("skipped_files"),
        names("missing", "name").alias("missing_files"),
        count("landed").alias("landed"), count("skipped").alias("skipped"),
        count("missing").alias("missing"))
    return agg.withColumn("refresh_triggered", F.col("landed") > 0)


# --------------------------------------------------------------- landing --

def _source_path(row, source_root: str, template: str) -> str:
    fields = row.asDict()
    version = fields.get("listed_version")
    return template.format(
        root=source_root.rstrip("/"), folder_id=row["folder_id"], name=row["name"], file_id=fields.get("file_id"),
        version=version and as_micros(version.astimezone(dt.timezone.utc)))


def _parts_by_source(spark: SparkSession, paths: dict[str, str]) -> dict[str, list]:
    """The described CSV files of each source name, whose path is a file or a
    folder of files."""
    def plain(path):
        return re.sub(r"^[\w+.-]+:/+", "/", path)

    names = {plain(full_path(spark, path)): name for name, path in paths.items()}
    found: dict[str, list] = {name: [] for name in paths}
    for part in describe_files(spark, list(paths.values()), sizes=True).withColumn("plain", decoded(F.col("path"))).collect():
        place = plain(part["plain"])
        while place not in names:
            place = place.rpartition("/")[0]
        found[names[place]].append(part)
    return found


@lists_in_few_tasks
def land_files(spark: SparkSession, landed: DataFrame, source_root: str, raw_root: str,
               load_date: dt.date, source_template: str = DEFAULT_SOURCE_TEMPLATE) -> list[str]:
    """Copy the rows of landed files into the raw zone.

    ``landed`` has one row per file (name, prefix, folder_id, and file_id and
    listed_version where the template uses them).  Rows stay text (keys keep
    their zeros) and are written as CSV below
    ``<raw_root>/<prefix>load_date=<D>/source_file=<name>/``; a second landing
    on the same day replaces that day's copy and earlier days stay.  Each file
    keeps its own header.  A file without data rows fails the run before
    anything is written (it would leave an older load looking like the
    latest).

    One pass over all files finds their headers and whether quoted cells hold
    line breaks.  Files up to ``COPIED_WHOLE`` are then copied as they are, all
    of one prefix by one job, whatever their headers.  Greater files, and
    sources of several parts, are parsed: those of one prefix with equal
    headers by one job, split among tasks where no cell holds a line break.
    Only the per-file list (bounded by the routes) reaches the driver.
    """
    rows = {r["name"]: r for r in landed.collect()}
    paths = {name: _source_path(rows[name], source_root, source_template) for name in sorted(rows)}
    parts = _parts_by_source(spark, paths)
    together: dict[tuple, list[str]] = {}
    whole: dict[str, list[str]] = {}
    for name, found in parts.items():
        if len(found) == 1 and found[0]["size"] <= COPIED_WHOLE:
            whole.setdefault(rows[name]["prefix"], []).append(name)
            continue
        headers = {p["header"] for p in found}
        header = headers.pop() if len(headers) == 1 else None
        alone = header is None or re.search("load_date|_file", header, re.IGNORECASE)
        together.setdefault((rows[name]["prefix"], header, all(p["one_line_each"] for p in found),
                             name if alone else None), []).append(name)

    def read(names, one_line_each):
        options = CSV_READ_OPTIONS | {"multiLine": str(not one_line_each).lower()}
        return spark.read.options(**options).csv([escape_glob(paths[n]) for n in names])

    # A header with a line break counts as data until the file is parsed.
    empty = [n for n, found in parts.items() if not any(p["data_lines"] for p in found)
             or (any(p["header"] is None for p in found) and read([n], False).isEmpty())]
    if empty:
        raise ValueError(f"changed file(s) without data rows: {', '.join(empty)}")

    def named(data, names):
        sources = spark.createDataFrame([(p["path"], n) for n in names for p in parts[n]],
                                        "_file string, source_file string")
        tagged = data.select("*", F.col("_metadata.file_path").alias("_file"), F.lit(load_date).alias("load_date"))
        return join_checked(tagged, sources, "_file", "inner").drop("_file")

    def by_file(writer):
        return writer.option("partitionOverwriteMode", "dynamic").partitionBy("load_date", "source_file")

    for prefix, names in whole.items():
        texts = spark.read.options(wholetext="true", recursiveFileLookup="true").text(
            [escape_glob(paths[n]) for n in names])
        by_file(named(texts, names).withColumn("value", F.rtrim("value", F.lit("\n"))).write.mode("overwrite")).text(
            f"{raw_root.rstrip('/')}/{prefix.strip('/')}")
    for (prefix, _, one_line_each, _), names in together.items():
        data = read(names, one_line_each)
        if len(names) == 1:
            _csv_writer(data).csv(load_folder(raw_root, prefix, load_date, names[0]))
            continue
        by_file(_csv_writer(named(data, names))).csv(f"{raw_root.rstrip('/')}/{prefix.strip('/')}")
    return [load_folder(raw_root, rows[n]["prefix"], load_date, n) for n in paths]


def _csv_writer(rows: DataFrame):
    return rows.write.mode("overwrite").options(
        header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")


# ------------------------------------------------------ the listing log --

def listing_landings(listing: DataFrame, routes: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Every landing the listing log implies (see ``landed_versions``)."""
    return landed_versions(listing, routes, checkpoint).drop("file_id")


def landed_versions(listing: DataFrame, routes: DataFrame, checkpoint: DataFrame) -> DataFrame:
    """Every landing with the id of the landed file, polls taken in time order.

    Per poll, each routed name's listed version is its newest entry (then the
    greatest file id).  The state of a name after a poll that lists it is
    that version, so a poll lands a name exactly when its version differs
    from the one the name had at its previous listing poll (or from the
    checkpoint entry before the first).  That is one ``lag`` per name over
    its polls, which is independent of how polls are grouped into runs.
    """
    live = listing.filter(~F.coalesce(F.col("trashed"), F.lit(False)))
    per_poll = live.groupBy("name", "poll_id", "poll_time").agg(
        F.max(F.struct("modified_time", "file_id")).alias("b"))
    routed = semi_join_checked(per_poll, routes.select("name"), "name")
    cp = checkpoint.select("name", F.col("modified_time").alias("_start"))
    seeded = join_checked(routed, cp, "name", "left")
    w = Window.partitionBy("name").orderBy("poll_time", "poll_id")
    version = F.col("b.modified_time")
    before = F.lag(version).over(w)
    prev = F.when(F.row_number().over(w) == 1, F.col("_start")).otherwise(before)
    steps = seeded.select("name", "poll_id", "poll_time", version.alias("landed_version"),
                          prev.alias("previous_version"), "b.file_id")
    lands = steps.filter(~F.col("landed_version").eqNullSafe(F.col("previous_version")))
    return lands.withColumn("load_date", utc_date("poll_time"))


def utc_date(c: str):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    day = F.floor(F.unix_micros(F.col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(day)


def change_history(landings: DataFrame, routes: DataFrame) -> DataFrame:
    """Per expected file: landings, first and last landing time and rollbacks
    (landings of a version older than the one before)."""
    rollback = F.col("landed_version") < F.col("previous_version")
    agg = landings.groupBy("name").agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("poll_time").alias("first_landed_at"),
        F.max("poll_time").alias("last_landed_at"),
        F.count(F.when(rollback, 1)).alias("rollbacks"))
    out = join_checked(routes.select("name"), agg, "name", "left")
    return out.select("name", F.coalesce("landings", F.lit(0)).cast("bigint").alias("landings"),
                      "first_landed_at", "last_landed_at",
                      F.coalesce("rollbacks", F.lit(0)).cast("bigint").alias("rollbacks"))
