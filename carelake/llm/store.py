"""Tables that cut lineage, kept in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.session import fresh_dir


def stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """Write the rows once below ``spark.checkpoint.dir`` and read them back."""
    path = fresh_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
