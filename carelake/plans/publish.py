"""Publishing the processed tables together, one version for each landing day.

A version names the folders of each of its tables.  Tables are written to new
folders, and only then is the list of versions replaced by one that has the
new version.  Readers look up the newest complete list once, so they never see
a mixed or half-written set, and those who began on an older version can
finish.  What did not change is shared with the version before: a whole table,
and within the fact the rows of each staffing file's load.  A new load so adds
only its own rows; a new roster, whose attributes every row holds, joins the
standardized rows of the current loads again without reading the raw ones.
"""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.joins import semi_join_checked
from carelake.operators.model import FACT_COLUMNS, build_dimension, build_fact
from carelake.operators.standardize import ROSTER_ATTRIBUTES, standardize_provider, standardize_staffing
from carelake.plans import batch
from carelake.sources.fs import newest_version, next_version, subdirs
from carelake.sources.tables import latest_load_sized

# ``loads`` has the current load of each staffing file: its rows as landed, and
# the folders of its standardized rows and of its rows of the fact.
VERSIONS = ("version_date date, loads array<struct<source_file string, load_date date, landed_rows bigint, "
            "staffing_path string, fact_path string>>, roster_rows bigint, dimension_path string, "
            "quality_path string, fact_rows bigint, facility_rows bigint, quality_rows bigint")

# The folder that Spark writes the rows of a file with an empty name to.
UNNAMED = "__HIVE_DEFAULT_PARTITION__"

BY_FILE = T.StructType([*batch.FACT_SCHEMA.fields, T.StructField("source_file", T.StringType())])
STANDARDIZED = T.StructType([f for f in BY_FILE if f.name not in (*ROSTER_ATTRIBUTES, "bed_utilization_rate")])


def versions(spark: SparkSession, root: str) -> list[Row]:
    """All published versions, the oldest first.  There is one for each landing day."""
    newest = newest_version(spark, f"{root.rstrip('/')}/versions")
    return spark.read.schema(VERSIONS).parquet(newest).orderBy("version_date").collect() if newest else []


def read_published(spark: SparkSession, root: str, day: dt.date | None = None) -> dict[str, DataFrame]:
    """The three tables of the newest version, or of the one for a day."""
    found = [v for v in versions(spark, root) if day in (None, v["version_date"])]
    if not found:
        raise LookupError(f"no published version{f' for {day}' if day else ''} below {root}")
    return {batch.FACT_TABLE: _read_loads(spark, root, [x["fact_path"] for x in found[-1]["loads"]], BY_FILE)
            .select(*FACT_COLUMNS),
            batch.DIMENSION_TABLE: spark.read.parquet(found[-1]["dimension_path"]),
            batch.QUALITY_TABLE: spark.read.parquet(found[-1]["quality_path"])}


def _read_loads(spark: SparkSession, root: str, paths: list[str], schema: T.StructType) -> DataFrame:
    """Rows of the folders of some loads."""
    if not paths:
        return spark.createDataFrame([], schema)
    return (spark.read.option("basePath", f"{root.rstrip('/')}/tables").schema(schema).parquet(*paths)
            .select(*schema.fieldNames()))


def _write_loads(spark: SparkSession, rows: DataFrame, path: str, *columns: str) -> dict[str, str]:
    """Write rows in one folder for each staffing file and return the folders."""
    rows.write.partitionBy("source_file", *columns).parquet(path)
    folders = {x.split("=", 1)[1]: f"{path}/{x}" for x in subdirs(spark, path) if x.startswith("source_file=")}
    return {"" if x == UNNAMED else unquote(x): folder for x, folder in folders.items()}


def _current_loads(staffing: DataFrame) -> dict[str, dict]:
    """The newest load of each staffing file and its number of rows."""
    loads = (staffing.where(F.col("source_file").isNotNull() & F.col("load_date").isNotNull())
             .groupBy("source_file", "load_date").agg(F.count(F.lit(1)).alias("landed_rows"))
             .groupBy("source_file").agg(F.max(F.struct("load_date", "landed_rows")).alias("newest"))
             .select("source_file", "newest.*").collect())
    return {x["source_file"]: x.asDict() for x in loads}


def _publish_fact(spark: SparkSession, staffing: DataFrame, roster: DataFrame, roster_rows: int,
                  before: dict[str, dict], new_roster: bool, root: str, label: str) -> list[dict]:
    """Write what the fact lacks of the current loads, of which ``before`` has
    those published last, and return the current loads."""
    loads = _current_loads(staffing)
    same = {n for n, x in loads.items() if x.items() <= before.get(n, {}).items()}
    loads |= {n: before[n] for n in same}
    fresh = [(x["source_file"], x["load_date"]) for n, x in loads.items() if n not in same]
    if fresh:
        wanted = spark.createDataFrame(fresh, "source_file string, load_date date")
        landed = semi_join_checked(staffing.where(F.col("load_date").isin(sorted({d for _, d in fresh}))), wanted,
                                   ["source_file", "load_date"], known_rows=len(fresh))
        folders = _write_loads(spark, standardize_staffing(landed).select(*STANDARDIZED.fieldNames()),
                               f"{root}/tables/part=staffing-{label}")
        for name, _ in fresh:
            loads[name]["staffing_path"] = folders[name]
    stale = list(loads) if new_roster else [n for n, _ in fresh]
    if stale:
        rows = _read_loads(spark, root, [loads[n]["staffing_path"] for n in stale], STANDARDIZED)
        fact = build_fact(rows, roster, roster_rows, keep=("source_file",))
        folders = _write_loads(spark, batch.by_month_and_facility(fact, "source_file"),
                               f"{root}/tables/part=fact-{label}", "year_month")
        for name in stale:
            loads[name] = loads[name] | {"fact_path": folders[name]}
    return [loads[n] for n in sorted(loads)]


def publish(spark: SparkSession, staffing: DataFrame, roster: DataFrame, quality: DataFrame,
            root: str, day: dt.date) -> None:
    """Publish the tables as of a landing day, from raw loads that may hold later ones.

    Days are published in order; one that is published already stays as it is.
    """
    root, known = root.rstrip("/"), versions(spark, root)
    if any(v["version_date"] == day for v in known):
        return
    if known and day < known[-1]["version_date"]:
        raise ValueError(f"{day} is older than the newest published version")
    last = known[-1]["version_date"] if known else None
    inputs = [x.where(F.col("load_date") <= F.lit(day)) for x in (staffing, roster, quality)]
    changed = [last is None or not x.where(F.col("load_date") > F.lit(last)).isEmpty() for x in inputs]
    label = f"{day}-{uuid.uuid4().hex[:8]}"
    version = known[-1].asDict(recursive=True) if known else {}
    if changed[0] or changed[1]:
        newest, n = latest_load_sized(inputs[1])
        facilities = standardize_provider(newest)
        new_roster = changed[1] or n != version["roster_rows"]
        loads = _publish_fact(spark, inputs[0], facilities, n, {x["source_file"]: x for x in version.get("loads", [])},
                              new_roster, root, label)
        fact = _read_loads(spark, root, [x["fact_path"] for x in loads], BY_FILE)
        dimension = f"{root}/tables/{label}/{batch.DIMENSION_TABLE}"
        batch.write_dimension(build_dimension(fact, facilities, n), dimension)
        version |= {"loads": loads, "roster_rows": n, "dimension_path": dimension, "fact_rows": fact.count(),
                    "facility_rows": spark.read.parquet(dimension).count()}
    if changed[2]:
        path = f"{root}/tables/{label}/{batch.QUALITY_TABLE}"
        batch.write_quality(batch.quality_latest(inputs[2]), path)
        version |= {"quality_path": path, "quality_rows": spark.read.parquet(path).count()}
    schema = spark.createDataFrame([], VERSIONS).schema
    rows = [tuple(v[c] for c in schema.fieldNames())
            for v in (*(x.asDict(recursive=True) for x in known), version | {"version_date": day})]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(next_version(spark, f"{root}/versions"))
