"""Streams restart and replay batches without double counting.

Rows below are invented for the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from carelake.operators.standardize import standardize_staffing
from carelake.plans import ingest, reports
from carelake.sources.tables import latest_load_per_file
from carelake.streaming import listing, staffing

SCHEMA = ("provnum string, workdate string, mdscensus bigint, hrs_rn double, hrs_lpn double, "
          "hrs_cna double, load_date date, source_file string")
D1, D2 = dt.date(2024, 2, 1), dt.date(2024, 3, 1)
ROWS_A = [("015009", "01/05/2024", 50, 40.0, 60.0, 100.0, D1, "q1.csv"),
          ("015009", "01/05/2024", 50, 40.0, 60.0, 100.0, D1, "q1.csv"),
          ("01A193", "01/06/2024", None, float("nan"), 1.0, 2.0, D1, "q1.csv"),
          (None, "bad", 10, 5.0, 5.0, 0.0, D1, "q1.csv")]
ROWS_B = [("015009", "01/05/2024", 55, 44.0, 60.0, 100.0, D2, "q1.csv"),
          ("015009", "02/07/2024", 40, 10.0, 10.0, 10.0, D2, "q1.csv"),
          ("01A193", "01/06/2024", None, float("nan"), 1.0, 2.0, D1, "q1.csv"),
          ("14E247", "01/02/2024", 30, 30.0, 30.0, 30.0, D1, "q2.csv")]


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _sorted(df):
    return sorted(map(str, df.collect()))


def test_dedup_restart_writes_each_row_once(spark, tmp_path):
    src, hist, cp = (str(tmp_path / n) for n in ("src", "history", "cp"))
    _write(spark, ROWS_A, src)
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    staffing.start_dedup(stream, hist, cp).awaitTermination()
    _write(spark, ROWS_B + ROWS_A[:1], src)
    staffing.start_dedup(stream, hist, cp).awaitTermination()
    got = staffing.read_history(spark, hist, schema)
    want = spark.createDataFrame(ROWS_A + ROWS_B, SCHEMA).dropDuplicates()
    assert _sorted(got) == _sorted(want)
    staffing.dedup_batch(spark, spark.createDataFrame(ROWS_B, SCHEMA), hist, schema)
    assert _sorted(staffing.read_history(spark, hist, schema)) == _sorted(want)


def test_replayed_rows_without_load_date_are_written_once(spark, tmp_path):
    rows = spark.createDataFrame([(*ROWS_A[0][:6], None, "q1.csv")] * 2 + ROWS_A, SCHEMA)
    for _ in range(2):
        staffing.dedup_batch(spark, rows, str(tmp_path / "history"), rows.schema)
    got = staffing.read_history(spark, str(tmp_path / "history"), rows.schema)
    assert _sorted(got) == _sorted(rows.dropDuplicates())


def test_trend_state_replay_is_exact(spark, tmp_path):
    root = str(tmp_path / "state")
    a, b = spark.createDataFrame(ROWS_A, SCHEMA), spark.createDataFrame(ROWS_B, SCHEMA)
    staffing.trend_batch(spark, b, 0, root)
    staffing.trend_batch(spark, a, 1, root)
    staffing.trend_batch(spark, a, 1, root)
    got = staffing.monthly_trend_result(spark, root)
    everything = a.unionByName(b)
    want = reports.monthly_ratio_trend(standardize_staffing(latest_load_per_file(everything)))
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_listing_batches_equal_batch_landings(spark, tmp_path):
    schema = ("poll_id bigint, folder_id string, poll_time timestamp, file_id string, name string, "
              "modified_time timestamp, size_bytes bigint, mime_type string, trashed boolean")
    t = [dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc) + dt.timedelta(hours=12 * i)
         for i in range(6)]
    v = [dt.datetime(2023, 12, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    rows = [(1, "f", t[0], "x", "a.csv", v[0], 1, "text/csv", False),
            (2, "f", t[1], "x", "a.csv", v[0], 1, "text/csv", False),
            (3, "f", t[2], "x", "a.csv", v[1], 1, "text/csv", False),
            (3, "f", t[2], "y", "a.csv", v[2], 1, "text/csv", True),
            (4, "f", t[3], "x", "a.csv", v[0], 1, "text/csv", False),
            (4, "f", t[3], "z", "b.csv", v[2], 1, "text/csv", False),
            (5, "f", t[4], "z", "b.csv", v[2], 1, "text/csv", False),
            (5, "f", t[4], "q", "other.csv", v[2], 1, "text/csv", False)]
    log = spark.createDataFrame(rows, schema)
    routes = spark.createDataFrame([("a.csv",), ("b.csv",)], "name string")
    checkpoint = spark.createDataFrame([("b.csv", v[1])], "name string, modified_time timestamp")
    want = ingest.listing_landings(log, routes, checkpoint)
    state, landings = str(tmp_path / "state"), str(tmp_path / "landings")
    start = listing.initial_state(checkpoint)
    batches = [log.filter(F.col("poll_id") <= 2), log.filter(F.col("poll_id").between(3, 4)),
               log.filter(F.col("poll_id") == 5)]
    for i, batch in enumerate(batches):
        listing.poll_batch(spark, batch, i, routes, start, state, landings)
    listing.poll_batch(spark, batches[1], 1, routes, start, state, landings)
    listing.poll_batch(spark, batches[2], 2, routes, start, state, landings)
    got = listing.read_landings(spark, landings)
    assert _sorted(got) == _sorted(want.select(*got.columns))
    assert sorted(r["poll_id"] for r in got.collect()) == [1, 3, 4, 4]
    assert os.path.isdir(os.path.join(state, "batch=000000000002"))


def test_trend_stream_restart_gives_the_batch_result(spark, tmp_path):
    src, state, cp = (str(tmp_path / n) for n in ("src", "state", "cp"))
    _write(spark, ROWS_B, src)
    schema = spark.createDataFrame([], SCHEMA).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    staffing.start_monthly_trend(stream, state, cp).awaitTermination()
    _write(spark, ROWS_A, src)
    staffing.start_monthly_trend(stream, state, cp).awaitTermination()
    everything = spark.createDataFrame(ROWS_A + ROWS_B, SCHEMA)
    want = reports.monthly_ratio_trend(standardize_staffing(latest_load_per_file(everything)))
    got = staffing.monthly_trend_result(spark, state)
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]


def test_listing_stream_restart_lands_each_version_once(spark, tmp_path):
    schema = ("poll_id bigint, folder_id string, poll_time timestamp, file_id string, name string, "
              "modified_time timestamp, size_bytes bigint, mime_type string, trashed boolean")
    t = [dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc) + dt.timedelta(hours=12 * i)
         for i in range(4)]
    v = [dt.datetime(2023, 12, d, tzinfo=dt.timezone.utc) for d in (1, 2)]
    first = [(1, "f", t[0], "x", "a.csv", v[0], 1, "text/csv", False),
             (2, "f", t[1], "x", "a.csv", v[1], 1, "text/csv", False)]
    second = [(3, "f", t[2], "x", "a.csv", v[1], 1, "text/csv", False),
              (4, "f", t[3], "x", "a.csv", v[0], 1, "text/csv", False)]
    routes = spark.createDataFrame([("a.csv",)], "name string")
    checkpoint = spark.createDataFrame([], "name string, modified_time timestamp")
    src = str(tmp_path / "polls")
    paths = {n: str(tmp_path / n) for n in ("state", "landings", "cp")}
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src)
    log_schema = spark.createDataFrame([], schema).schema
    stream = spark.readStream.schema(log_schema).option("maxFilesPerTrigger", 1).parquet(src)
    listing.start_listing_ingest(stream, routes, checkpoint, paths["state"], paths["landings"],
                                 paths["cp"]).awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(src)
    listing.start_listing_ingest(stream, routes, checkpoint, paths["state"], paths["landings"],
                                 paths["cp"]).awaitTermination()
    got = listing.read_landings(spark, paths["landings"])
    want = ingest.listing_landings(spark.createDataFrame(first + second, schema), routes, checkpoint)
    assert _sorted(got) == _sorted(want.select(*got.columns))
    assert sorted(r["poll_id"] for r in got.collect()) == [1, 2, 4]


def test_trend_reads_each_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = spark.createDataFrame(ROWS_A, SCHEMA)
    staffing.trend_batch(spark, spark.createDataFrame(rows.rdd.map(counted), rows.schema), 0, str(tmp_path))
    assert read.value == len(ROWS_A)
    assert [tuple(r) for r in staffing.monthly_trend_result(spark, str(tmp_path)).collect()] == [
        ("2024-01", 4.0), (None, 1.0)]
