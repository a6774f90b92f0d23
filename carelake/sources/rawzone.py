"""Reading the raw zone: landed CSV files below ``<prefix>load_date=<D>/``.

Two layouts are read alike: files landed by Spark
(``load_date=<D>/source_file=<name>/part-*``) and byte copies
(``load_date=<D>/<name>``).  ``load_date`` and ``source_file`` come from each
file's path, so one root may mix both layouts.  Every value is read as text
and only the declared columns are cast (with ``try_cast``), so keys keep their
leading zeros and an unexpected value becomes NULL instead of failing the job.
"""

from __future__ import annotations

import csv
import functools
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.columns import NUMBER_SHAPE
from carelake.operators.joins import join_checked
from carelake.sources.csvfiles import describe_files
from carelake.sources.fs import escape_glob

# Declared types of the staffing columns; other columns stay text.
STAFFING_TYPES = {"mdscensus": "bigint"} | {
    f"hrs_{role}{part}": "double"
    for role in ("rndon", "rnadmin", "rn", "lpnadmin", "lpn", "cna", "natrn", "medaide")
    for part in ("", "_emp", "_ctr")}

QUALITY_TYPES = {"adjusted_score": "double", "observed_score": "double",
                 "expected_score": "double"}

CSV_READ_OPTIONS = {"header": "true", "escape": '"', "recursiveFileLookup": "true",
                    "mode": "PERMISSIVE", "enforceSchema": "false", "multiLine": "true"}

# Signs that Spark writes as %XX in the folder names of partitions.
ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def load_folder(raw_root: str, prefix: str, load_date: object, name: str) -> str:
    """The folder of one file's load, named as a partitioned write names it."""
    escaped = ESCAPED.sub(lambda m: f"%{ord(m.group()):02X}", name)
    return f"{raw_root.rstrip('/')}/{prefix.strip('/')}/load_date={load_date}/source_file={escaped}"


def read_raw_zone(spark: SparkSession, dataset_root: str, types: dict[str, str] | None = None,
                  options: dict[str, str] | None = None) -> DataFrame:
    """All landed loads of one dataset, with ``load_date`` and ``source_file``.

    Header names are lower-cased; the declared ``types`` are applied to the
    columns present.
    """
    return _read_text(spark, dataset_root, types, options)


def landed_files(spark: SparkSession, dataset_root: str | list[str]) -> DataFrame:
    """One row per landed file below a dataset root: its path, the load
    directory to read it by, ``load_date`` and ``source_file``.

    Built from the filesystem listing (``binaryFile`` with only the path
    selected), so no file content is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(dataset_root).select("path"))
    path = F.col("path")
    load_dir = F.regexp_extract(path, r"^(.*/source_file=[^/]+)", 1)
    return files.select(
        "path", F.when(load_dir != "", load_dir).otherwise(path).alias("load_dir"),
        F.regexp_extract(path, r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
        .try_cast("date").alias("load_date"),
        _source_file(path).alias("source_file"))


def read_latest_loads(spark: SparkSession, dataset_root: str | list[str], types: dict[str, str] | None = None,
                      per_file: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Read only the newest load of each source file (``per_file``) or the
    dataset's newest load day, choosing them from the listing.

    Old loads stay in the raw zone for history but are never opened, so a
    refresh reads in proportion to the current data, not to every load ever
    landed.  The list of load directories read is bounded by the number of
    source files.
    """
    files = landed_files(spark, dataset_root).filter(F.col("load_date").isNotNull())
    if per_file:
        newest = files.groupBy("source_file").agg(F.max("load_date").alias("load_date"))
        chosen = files.join(newest, ["source_file", "load_date"], "left_semi")
    else:
        day = files.agg(F.max("load_date")).head()[0]
        chosen = files.filter(F.col("load_date") == F.lit(day))
    dirs = sorted(r[0] for r in chosen.select("load_dir").distinct().collect())
    if not dirs:
        raise ValueError(f"no landed files below {dataset_root}")
    return _read_text(spark, dirs, types, options)


def read_load_dirs(spark: SparkSession, files: DataFrame, types: dict[str, str] | None = None,
                   options: dict[str, str] | None = None) -> DataFrame | None:
    """Read the load directories of the given ``landed_files`` rows (None
    when there are none).  The directory list is bounded by the files."""
    dirs = sorted(r[0] for r in files.select("load_dir").distinct().collect())
    return _read_text(spark, dirs, types, options) if dirs else None


def column_names(header: str, sep: str = ",") -> list[str]:
    """The names that Spark gives the columns of a CSV file with this header:
    unnamed columns and names that repeat take their place as a suffix."""
    cells = next(csv.reader([header], delimiter=sep))
    times = Counter(c.lower() for c in cells)
    return [f"_c{i}" if c == "" else f"{c}{i}" if times[c.lower()] > 1 else c for i, c in enumerate(cells)]


def _read_text(spark: SparkSession, paths, types, options) -> DataFrame:
    """Rows of all paths, bound by header name, with NULL for what a file lacks.

    Loads may add, drop or reorder columns.  One pass finds the header of each
    file, and one scan then reads all files by place and picks every column
    from where its file has it.  The number of jobs and the plan so stay the
    same however many files and headers there are; the driver holds one header
    for each file.
    """
    opts = {**CSV_READ_OPTIONS, **(options or {})}
    if isinstance(paths, str):
        paths = [r[0] for r in landed_files(spark, paths).select("load_dir").distinct().collect()]
    headers = {}
    for file in (describe_files(spark, paths).select("path", decoded(F.col("path")).alias("plain"), "header", "data_lines")
                 .orderBy("plain").collect()):
        if file["header"] is not None and "\r" not in file["header"]:
            headers[file["path"]] = column_names(file["header"], opts.get("sep", ","))
        elif file["data_lines"]:                    # a header with a line break
            headers[file["path"]] = spark.read.options(**opts).csv(escape_glob(file["plain"])).columns
    headers = {path: [c.strip().lower() for c in names] for path, names in headers.items()}
    out = _read_by_place(spark, paths, headers, opts)
    for name, kind in (types or {}).items():
        if name in out.columns:
            out = out.withColumn(name, F.trim(F.col(name)).try_cast(kind))
    return out


def _read_by_place(spark: SparkSession, paths: list[str], headers: dict[str, list[str]], opts: dict[str, str]) -> DataFrame:
    """Rows of CSV files by column name, from the columns of each file in order."""
    tags = ["load_date", "source_file"]
    first = next(iter(headers.values()), [])
    names = list(dict.fromkeys([*(c for c in first if c not in tags), *tags, *(c for h in headers.values() for c in h)]))
    places = {h: [h.index(n) if n in h else None for n in names] for h in set(map(tuple, headers.values()))}
    known = spark.createDataFrame([(path, places[tuple(h)]) for path, h in headers.items()],
                                  "_file string, _places array<int>")
    cells = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(max(map(len, places), default=1))])
    rows = _tagged(spark.read.options(**opts | {"enforceSchema": "true"}).schema(cells).csv(sorted(map(escape_glob, paths))),
                   F.col("_metadata.file_path").alias("_file"))
    rows = rows.select("_file", *tags, F.array(*cells.fieldNames()).alias("_cells"))
    placed = join_checked(rows, known, "_file", "inner", known_rows=len(headers))
    return placed.select(*[n if n in tags else F.get("_cells", F.col("_places")[i]).alias(n)
                           for i, n in enumerate(names)])


def read_columns(spark: SparkSession, folders: dict[tuple, list[str]],
                 types: dict[str, str] | None = None) -> DataFrame:
    """Rows of landed files whose columns are known, by columns in file order.

    No file is opened to plan.  Unnamed columns and repetitions of a name are
    left out, columns that some files lack are NULL there, and text that is no
    number is NULL in the columns declared in ``types``.
    """
    groups = []
    for columns, paths in sorted(folders.items(), key=lambda x: x[1]):
        wanted = [c for c in dict.fromkeys(columns) if c is not None]
        places = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(columns))])
        rows = (spark.read.options(**CSV_READ_OPTIONS | {"enforceSchema": "true"}).schema(places)
                .csv(sorted(map(escape_glob, paths))))
        groups.append(_tagged(rows).select(*[F.col(f"c{columns.index(c)}").alias(c) for c in wanted],
                                           "load_date", "source_file"))
    out = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), groups)
    for name, kind in (types or {}).items():
        if name in out.columns:
            text = F.trim(F.col(name))
            out = out.withColumn(name, F.when(text.rlike(NUMBER_SHAPE), text.try_cast(kind)))
    return out


def decoded(text):
    """A path as it is, from the form that Spark gives it in ``_metadata``."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _source_file(path):
    """The file name in a plain path: that of the load's folder, which is
    escaped, or of a byte copy."""
    partition_name = F.regexp_extract(path, r"source_file=([^/]+)", 1)
    landed_name = F.regexp_extract(path, r"load_date=[^/]+/([^/]+)", 1)
    return F.when(partition_name != "", decoded(partition_name)).otherwise(landed_name)


def _tagged(raw: DataFrame, *more) -> DataFrame:
    path = decoded(F.col("_metadata.file_path"))
    return raw.select(
        "*", F.regexp_extract(path, r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
        .try_cast("date").alias("load_date"), _source_file(path).alias("source_file"), *more)
