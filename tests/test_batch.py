"""The batch refresh writes, reruns, month refresh and processed reads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from carelake import jobs
from carelake.plans import batch
from carelake.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def _raw(spark, tables):
    return (read_table(spark, tables, "staff_daily"), read_table(spark, tables, "provider_roster"),
            read_table(spark, tables, "quality_claims"))


def _local(path):
    return path.split(":", 1)[1] if path.startswith("file:") else path


def test_refresh_writes_month_partitions_and_rerun_is_identical(spark, sf001, tmp_path):
    staffing, roster, quality = _raw(spark, sf001)
    root = str(tmp_path / "processed")
    paths = batch.run_batch_refresh(spark, staffing, roster, quality, root)
    months = sorted(d for d in os.listdir(paths[batch.FACT_TABLE]) if d.startswith("year_month="))
    assert "year_month=__HIVE_DEFAULT_PARTITION__" in months and len(months) > 12
    first = {t: _rows(spark.read.parquet(p)) for t, p in paths.items()}
    batch.run_batch_refresh(spark, staffing, roster, quality, root)
    assert {t: _rows(spark.read.parquet(p)) for t, p in paths.items()} == first


def test_rebuild_without_a_month_removes_its_folder(spark, sf001, tmp_path):
    staffing, roster, quality = _raw(spark, sf001)
    root = str(tmp_path / "processed")
    paths = batch.run_batch_refresh(spark, staffing, roster, quality, root)
    assert os.path.isdir(os.path.join(paths[batch.FACT_TABLE], "year_month=2024-05"))
    without = staffing.filter(~F.col("workdate").startswith("05/") | ~F.col("workdate").endswith("2024"))
    batch.run_batch_refresh(spark, without, roster, quality, root)
    assert not os.path.exists(os.path.join(paths[batch.FACT_TABLE], "year_month=2024-05"))


def test_restart_after_stop_equals_clean_run(spark, sf001, tmp_path):
    staffing, roster, quality = _raw(spark, sf001)
    clean = batch.table_paths(str(tmp_path / "clean"))
    batch.run_batch_refresh(spark, staffing, roster, quality, str(tmp_path / "clean"))
    stopped = batch.table_paths(str(tmp_path / "stopped"))
    old = staffing.filter(F.col("load_date") < F.lit("2024-06-01"))
    batch.write_fact(batch.staffing_fact(old, roster), stopped[batch.FACT_TABLE])
    batch.run_batch_refresh(spark, staffing, roster, quality, str(tmp_path / "stopped"))
    for table in clean:
        assert _rows(spark.read.parquet(stopped[table])) == _rows(spark.read.parquet(clean[table]))
    assert (sorted(os.listdir(stopped[batch.FACT_TABLE]))
            == sorted(os.listdir(clean[batch.FACT_TABLE])))


def test_month_refresh_equals_full_rebuild_and_leaves_other_months(spark, odd, tmp_path):
    staffing, roster, _ = _raw(spark, odd)
    cutoff = jobs.default_cutoff(staffing)
    path = str(tmp_path / "fact")
    batch.write_fact(batch.staffing_fact(staffing.filter(F.col("load_date") <= F.lit(cutoff)),
                                         roster), path)
    months = batch.touched_months(staffing, cutoff)
    untouched = {}
    for d in os.listdir(path):
        if d.startswith("year_month=") and d.split("=", 1)[1] not in months \
                and d != "year_month=__HIVE_DEFAULT_PARTITION__":
            untouched[d] = sorted(os.listdir(os.path.join(path, d)))
    batch.refresh_months(spark, staffing, roster, path, months)
    assert _rows(batch.read_fact(spark, path)) == _rows(batch.staffing_fact(staffing, roster))
    for d, files in untouched.items():
        assert sorted(os.listdir(os.path.join(path, d))) == files


def test_processed_scan_prunes_months(spark, sf001, tmp_path):
    staffing, roster, quality = _raw(spark, sf001)
    paths = batch.run_batch_refresh(spark, staffing, roster, quality, str(tmp_path / "p"))
    scan = batch.read_fact(spark, paths[batch.FACT_TABLE]).filter(F.col("year_month") == "2024-03")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_month" in plan and "2024-03" in plan
    assert scan.count() == batch.staffing_fact(staffing, roster).filter(
        F.col("year_month") == "2024-03").count()
    nulls = batch.read_fact(spark, paths[batch.FACT_TABLE]).filter(F.col("year_month").isNull())
    assert nulls.count() == nulls.filter(F.col("work_date").isNull()).count() > 0


def test_views_read_processed_tables(spark, sf001):
    counts = {r[0]: r[1] for r in jobs.register_reporting_views(spark, sf001).collect()}
    assert counts["v_fact_staffing_enriched"] == jobs.staffing_enriched(spark, sf001).count()
    assert counts["v_monthly_staffing_kpis"] == jobs.monthly_staffing_kpis(spark, sf001).count()
    assert counts["v_top_facilities_utilization"] == jobs.facility_kpis(spark, sf001).count()
    files = spark.table("v_fact_staffing_enriched").inputFiles()
    assert files and all("/fact_staffing_daily/" in f or "/dim_facility/" in f for f in files)


def test_batch_restart_counts(spark, odd):
    counts = {r[0]: r[1] for r in jobs.batch_refresh_restart(spark, odd).collect()}
    assert counts["fact_staffing_daily"] == jobs.staffing_enriched(spark, odd).count()
    assert counts["quality_measures"] == jobs.quality_measures_refresh(spark, odd).count()
    assert counts["dim_facility"] == jobs.dim_facility(spark, odd).count()


def test_fact_preview_rows_come_from_the_fact(spark, odd):
    preview = jobs.fact_preview(spark, odd).collect()
    fact = jobs.staffing_batch_refresh(spark, odd).collect()
    assert len(preview) == 10
    pool = list(map(str, fact))
    for row in map(str, preview):
        pool.remove(row)


def test_preview_of_any_processed_table(spark, odd, tmp_path):
    from carelake.plans.reports import preview
    staffing, roster, quality = _raw(spark, odd)
    paths = batch.run_batch_refresh(spark, staffing, roster, quality, str(tmp_path / "p"))
    for table, path in paths.items():
        df = spark.read.parquet(path)
        rows = preview(df).collect()
        assert len(rows) == min(10, df.count())


def test_month_refresh_empties_a_month_that_lost_all_rows(spark, tmp_path):
    # Two invented loads of one file: the later one no longer has February.
    schema = ("provnum string, workdate string, mdscensus bigint, hrs_rn double, hrs_lpn double, "
              "hrs_cna double, load_date date, source_file string")
    import datetime as dt
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    old_rows = [("015009", "01/05/2024", 10, 1.0, 1.0, 1.0, d1, "q1.csv"),
                ("015009", "02/05/2024", 10, 1.0, 1.0, 1.0, d1, "q1.csv"),
                ("015009", "bad date", 10, 1.0, 1.0, 1.0, d1, "q1.csv"),
                ("015009", "03/05/2024", 10, 1.0, 1.0, 1.0, d1, "q2.csv")]
    new_rows = [("015009", "01/06/2024", 12, 2.0, 2.0, 2.0, d2, "q1.csv")]
    staffing = spark.createDataFrame(old_rows + new_rows, schema)
    roster = spark.createDataFrame([("015009", "Alder House", "AL", "100", d1, "r.csv")],
                                   "cms_certification_number string, provider_name string, "
                                   "provider_state string, number_of_certified_beds string, "
                                   "load_date date, source_file string")
    path = str(tmp_path / "fact")
    batch.write_fact(batch.staffing_fact(staffing.filter(F.col("load_date") <= d1), roster), path)
    march_files = sorted(os.listdir(os.path.join(path, "year_month=2024-03")))
    months = batch.touched_months(staffing, d1)
    assert months == ["2024-01", "2024-02", None]
    batch.refresh_months(spark, staffing, roster, path, months)
    counts = {r[0]: r[1] for r in batch.month_row_counts(spark, path, months + ["2024-03"]).collect()}
    assert counts == {"2024-01": 1, "2024-02": 0, None: 0, "2024-03": 1}
    assert _rows(batch.read_fact(spark, path)) == _rows(batch.staffing_fact(staffing, roster))
    assert sorted(os.listdir(os.path.join(path, "year_month=2024-03"))) == march_files
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_reports_from_processed_tables_equal_reports_from_landed(spark, odd, tmp_path):
    from carelake.plans.views import reports_from_processed
    staffing, roster, quality = _raw(spark, odd)
    root = str(tmp_path / "p")
    batch.run_batch_refresh(spark, staffing, roster, quality, root)
    from tests.compare import assert_same_frames
    for name, df in reports_from_processed(spark, root).items():
        assert_same_frames(df, getattr(jobs, name)(spark, odd))


def test_reading_one_facility_skips_most_files(spark, sf001, tmp_path):
    """Each file of a month holds a narrow range of facilities."""
    import pyarrow.parquet as pq

    path = str(tmp_path / "fact")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        fact = batch.staffing_fact(read_table(spark, sf001, "staff_daily"),
                                   read_table(spark, sf001, "provider_roster")).where("year_month = '2024-02'")
        batch.write_fact(fact, path)
    finally:
        spark.conf.set(setting, before)
    ranges = []
    for file in (tmp_path / "fact" / "year_month=2024-02").glob("*.parquet"):
        keys = pq.read_table(file, partitioning=None)["ccn"].drop_null().to_pylist()
        assert keys == sorted(keys)
        ranges.append((keys[0], keys[-1]))
    assert len(ranges) > 3
    ranges.sort()
    assert all(last <= first for (_, last), (first, _) in zip(ranges, ranges[1:]))
