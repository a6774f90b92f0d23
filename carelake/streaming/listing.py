"""The listing log as a stream of polls: land each new version once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from carelake.operators.joins import checked, semi_join_checked
from carelake.plans.ingest import utc_date
from carelake.streaming.state import previous_version, write_version

NAME_STATE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("version", T.TimestampType()),
    T.StructField("poll_time", T.TimestampType()),
    T.StructField("poll_id", T.LongType()),
])

LANDING = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("poll_time", T.TimestampType()),
    T.StructField("landed_version", T.TimestampType()),
    T.StructField("previous_version", T.TimestampType()),
    T.StructField("load_date", T.DateType()),
])


def initial_state(checkpoint: DataFrame) -> DataFrame:
    """State from a checkpoint table: the last landed version per name."""
    return checkpoint.select(
        "name", F.col("modified_time").alias("version"),
        F.lit(None).cast("timestamp").alias("poll_time"), F.lit(None).cast("bigint").alias("poll_id"))


def step(polls: DataFrame, routes: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply a batch of polls (in time order) to the per-name state.

    Returns (landings, new state).  Within the batch a name lands at a poll
    when its listed version differs from the version it had at its previous
    listing poll, the first compared with the state.  Windows are per name
    over the batch's polls of that name.
    """
    live = polls.filter(~F.coalesce(F.col("trashed"), F.lit(False)))
    per_poll = live.groupBy("name", "poll_id", "poll_time").agg(
        F.max(F.struct("modified_time", "file_id")).alias("b"))
    routed = semi_join_checked(per_poll, routes.select("name"), "name")
    seeded = routed.join(checked(state.select("name", F.col("version").alias("_start"))),
                         "name", "left")
    w = Window.partitionBy("name").orderBy("poll_time", "poll_id")
    version = F.col("b.modified_time")
    prev = F.when(F.row_number().over(w) == 1, F.col("_start")).otherwise(F.lag(version).over(w))
    steps = seeded.select("name", "poll_id", "poll_time", version.alias("landed_version"),
                          prev.alias("previous_version"))
    landings = (steps.filter(~F.col("landed_version").eqNullSafe(F.col("previous_version")))
                .withColumn("load_date", utc_date("poll_time")))
    last = routed.groupBy("name").agg(
        F.max(F.struct("poll_time", "poll_id", F.col("b.modified_time").alias("v"))).alias("l"))
    updates = last.select("name", F.col("l.v").alias("version"),
                          F.col("l.poll_time").alias("poll_time"), F.col("l.poll_id").alias("poll_id"))
    kept = state.join(updates.select("name"), "name", "left_anti")
    return landings, kept.unionByName(updates)


def poll_batch(spark: SparkSession, batch: DataFrame, batch_id: int, routes: DataFrame,
               start: DataFrame, state_root: str, landings_root: str) -> None:
    """Process one micro-batch of listing rows."""
    before = previous_version(spark, state_root, batch_id)
    state = spark.read.schema(NAME_STATE).parquet(before) if before else start
    landings, new_state = step(batch, routes, state)
    write_version(landings.select(*LANDING.fieldNames()).coalesce(1), landings_root, batch_id)
    write_version(new_state.coalesce(1), state_root, batch_id)


def start_listing_ingest(stream: DataFrame, routes: DataFrame, checkpoint: DataFrame,
                         state_root: str, landings_root: str, checkpoint_path: str,
                         available_now: bool = True) -> StreamingQuery:
    """Land every new version of each routed file exactly once as polls stream in
    (polls must arrive in time order, as a listing log does)."""
    spark = stream.sparkSession
    start = initial_state(checkpoint)
    writer = (stream.writeStream.option("checkpointLocation", checkpoint_path)
              .foreachBatch(lambda b, i: poll_batch(spark, b, i, routes, start,
                                                    state_root, landings_root)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_landings(spark: SparkSession, landings_root: str) -> DataFrame:
    """All landings written so far (each batch's version once)."""
    return (spark.read.schema(LANDING).option("basePath", landings_root)
            .parquet(f"{landings_root.rstrip('/')}/batch=*").select(*LANDING.fieldNames()))
