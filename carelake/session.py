"""Session settings and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC for load dates and
# listing timestamps, adaptive execution for runtime join and skew handling.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "carelake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable recommended settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and run outputs that have no path of their own are
    written below it, so every executor can reach them.  The setting is read
    from the session; it is never invented here.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/carelake/{label}-{uuid.uuid4().hex[:16]}"
