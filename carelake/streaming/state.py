"""Batch-versioned Parquet state for ``foreachBatch`` streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.fs import committed_subdirs


def _versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in committed_subdirs(spark, root, "batch="))


def previous_version(spark: SparkSession, root: str, batch_id: int) -> str | None:
    """Path of the newest committed version written before ``batch_id``."""
    earlier = [v for v in _versions(spark, root) if v < batch_id]
    return f"{root.rstrip('/')}/batch={earlier[-1]:012d}" if earlier else None


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version."""
    found = _versions(spark, root)
    return f"{root.rstrip('/')}/batch={found[-1]:012d}" if found else None


def write_version(df: DataFrame, root: str, batch_id: int) -> str:
    """Write (or rewrite, on replay) the version of ``batch_id``."""
    path = f"{root.rstrip('/')}/batch={batch_id:012d}"
    df.write.mode("overwrite").parquet(path)
    return path
