"""Small filesystem helpers over Spark's Hadoop filesystem layer, so paths on
any supported store (local, HDFS, object stores) behave alike."""

from __future__ import annotations

import functools
import re

from pyspark.sql import SparkSession

# Most tasks that list the folders of one read.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def hadoop_fs(spark: SparkSession, path: str):
    """(filesystem, Path) for a path, from the session's Hadoop configuration."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def lists_in_few_tasks(function):
    """Let a function, whose first argument is the session, read thousands of
    folders without one task for each.

    Spark lists them so by default, although starting a task takes far longer
    than listing a folder.  A lower setting of the session stays as it is.
    """
    @functools.wraps(function)
    def run(spark: SparkSession, *args, **kwargs):
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
        try:
            return function(spark, *args, **kwargs)
        finally:
            spark.conf.set(LISTING_TASKS, before)
    return run


def escape_glob(path: str) -> str:
    """A path that Spark takes literally, whatever signs a file name has."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its filesystem."""
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its store, as the filesystem names it."""
    fs, p = hadoop_fs(spark, path)
    return fs.makeQualified(p).toString()


def subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of all sub-folders of ``path``, sorted."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return sorted(x.getPath().getName() for x in fs.listStatus(p) if x.isDirectory())


def data_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` directly holds files, other than hidden ones."""
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p) and (not fs.getFileStatus(p).isDirectory() or any(
        x.isFile() and x.getPath().getName()[0] not in "._" for x in fs.listStatus(p)))


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version folder ``v=<n>`` of a table."""
    versions = committed_subdirs(spark, path, "v=")
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def next_version(spark: SparkSession, path: str) -> str:
    """A version folder after all others, also those of stopped writes."""
    numbers = [int(x[2:]) for x in subdirs(spark, path) if x.startswith("v=") and x[2:].isdigit()]
    return f"{path.rstrip('/')}/v={max(numbers, default=0) + 1:08d}"


def committed_subdirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the sub-folders of ``path`` starting with ``prefix`` that hold a
    ``_SUCCESS`` marker (written completely), sorted."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(name)
    return sorted(found)
