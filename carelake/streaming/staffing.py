"""Streaming staffing loads: exact de-duplication and the monthly trend."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelake.operators.joins import checked, join_checked
from carelake.operators.standardize import standardize_staffing
from carelake.sources.fs import path_exists
from carelake.streaming.state import latest_version, previous_version, write_version


def _same_row(left: DataFrame, right: DataFrame, cols) -> F.Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _line_hash(df: DataFrame, cols) -> F.Column:
    """64-bit hash of a whole line (-0.0 hashed as 0.0, as they compare equal)."""
    values = []
    for f in df.select(*cols).schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        values.append(c)
    return F.xxhash64(*values)


def dedup_batch(spark: SparkSession, batch: DataFrame, history_path: str,
                schema: T.StructType) -> None:
    """Append the batch's distinct rows that the history does not hold yet.

    Copies are rows equal in every column (NULL equals NULL, NaN equals
    NaN).  The history is partitioned by ``load_date`` (copies never span
    loads) and stores a 64-bit hash of each line next to it.  Only the hashes
    of the batch and of its load dates in the history are shuffled to find
    those that occur more than once.  Rows with any other hash are new and
    go from the source to the history as they are; the few that remain are
    compared on every column.  Replaying a batch therefore appends nothing.
    """
    cols = [f.name for f in schema.fields]
    rows = batch.select(*cols).withColumn("_h", _line_hash(batch, cols))
    hashes, history = rows.select("_h"), None
    if path_exists(spark, history_path):
        dates = [r[0] for r in rows.select("load_date").distinct().collect()]
        history = spark.read.parquet(history_path).filter(
            F.col("load_date").isin(dates) | F.col("load_date").isNull())
        hashes = hashes.unionByName(history.select("_h"))
    again = hashes.groupBy("_h").count().where("count > 1").select("_h").checkpoint()
    known = again.count()
    maybe = join_checked(rows, again, "_h", "left_semi", known_rows=known).select(*cols, "_h").dropDuplicates()
    if history is not None:
        stored = join_checked(history, again, "_h", "left_semi", known_rows=known).select(*cols, "_h")
        maybe = maybe.join(stored, _same_row(maybe, stored, cols), "left_anti")
    fresh = join_checked(rows, again, "_h", "left_anti", known_rows=known).select(*cols, "_h").unionByName(maybe)
    fresh.write.mode("append").partitionBy("load_date").parquet(history_path)


def start_dedup(stream: DataFrame, history_path: str, checkpoint_path: str,
                available_now: bool = True) -> StreamingQuery:
    """Write the distinct rows of a staffing stream to a history table."""
    spark = stream.sparkSession
    schema = stream.schema
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda b, i: dedup_batch(spark, b, history_path, schema)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_history(spark: SparkSession, history_path: str, schema: T.StructType) -> DataFrame:
    """The de-duplicated history, columns in the stream's order (the stored
    line hash left out)."""
    return spark.read.parquet(history_path).select(*schema.fieldNames())


MONTH_STATE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("load_date", T.DateType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("ratio_sum", T.DoubleType()),
    T.StructField("ratio_count", T.LongType()),
])


def month_partials(rows: DataFrame) -> DataFrame:
    """Per (file, load, month): sum and count of non-NULL hours per resident."""
    std = standardize_staffing(rows)
    return std.groupBy("source_file", "load_date", "year_month").agg(
        F.sum("nurse_to_patient_ratio").alias("ratio_sum"),
        F.count("nurse_to_patient_ratio").alias("ratio_count"))


def merge_month_state(state: DataFrame, partials: DataFrame) -> DataFrame:
    """Keep, per file, only the partials of its newest load seen so far; parts
    of one load that arrive in several batches add up."""
    both = state.unionByName(partials)
    newest = both.groupBy("source_file").agg(F.max("load_date").alias("load_date"))
    kept = both.join(checked(newest), ["source_file", "load_date"], "left_semi")
    return kept.groupBy("source_file", "load_date", "year_month").agg(
        F.sum("ratio_sum").alias("ratio_sum"), F.sum("ratio_count").alias("ratio_count"))


def trend_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Fold one batch of staffing rows into the per-file monthly state.

    The batch is read once; what follows works on its sums for each file and
    month.
    """
    before = previous_version(spark, state_root, batch_id)
    state = (spark.read.schema(MONTH_STATE).parquet(before) if before
             else spark.createDataFrame([], MONTH_STATE))
    partials = month_partials(batch).select(*MONTH_STATE.fieldNames()).checkpoint()
    merged = merge_month_state(state, partials)
    write_version(merged.coalesce(1), state_root, batch_id)


def start_monthly_trend(stream: DataFrame, state_root: str, checkpoint_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the monthly hours-per-resident trend of a staffing stream."""
    spark = stream.sparkSession
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda b, i: trend_batch(spark, b, i, state_root)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def monthly_trend_result(spark: SparkSession, state_root: str) -> DataFrame:
    """The trend from the newest state: one row per month, NULL month last."""
    path = latest_version(spark, state_root)
    state = (spark.read.schema(MONTH_STATE).parquet(path) if path
             else spark.createDataFrame([], MONTH_STATE))
    agg = state.groupBy("year_month").agg(
        F.sum("ratio_sum").alias("s"), F.sum("ratio_count").alias("n"))
    return (agg.select("year_month", F.when(F.col("n") > 0, F.col("s") / F.col("n"))
                       .alias("avg_ratio"))
            .orderBy(F.asc_nulls_last("year_month")))
