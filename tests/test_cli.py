"""The command line runs a report and a refresh in the current session."""

from __future__ import annotations

import os

from carelake import jobs
from carelake.__main__ import main


def test_report_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "monthly")
    main(["report", "monthly_ratio_trend", "--tables", sf001, "--output", out])
    written = spark.read.parquet(out)
    assert sorted(map(str, written.collect())) == sorted(
        map(str, jobs.monthly_ratio_trend(spark, sf001).collect()))


def test_ingest_then_refresh_from_a_folder(spark, tmp_path):
    # Invented source files for the test.
    src = tmp_path / "source"
    src.mkdir()
    (src / "staff.csv").write_text(
        "provnum,workdate,mdscensus,hrs_rn,hrs_lpn,hrs_cna\n15009,04/01/2024,50,40,60,100\n")
    (src / "roster.csv").write_text(
        "cms_certification_number,provider_name,provider_state,number_of_certified_beds\n"
        "015009,Alder House,AL,100\n")
    (src / "quality.csv").write_text("cms_certification_number,measure_code\n015009,Q551\n")
    routes = str(tmp_path / "routes")
    spark.createDataFrame(
        [("staff.csv", "raw/staffing/", "staffing", "source"),
         ("roster.csv", "raw/provider/", "provider", "source"),
         ("quality.csv", "raw/quality/", "quality", "source")],
        "name string, prefix string, dataset string, folder_id string").write.parquet(routes)
    result = main(["ingest", "--source-root", str(src), "--routes", routes,
                   "--checkpoint", str(tmp_path / "cp"), "--raw-root", str(tmp_path / "lake"),
                   "--processed-root", str(tmp_path / "processed"),
                   "--run-dir", str(tmp_path / "run")])
    assert result["refresh_triggered"] and len(result["uploaded_files"]) == 3
    fact = spark.read.parquet(str(tmp_path / "processed" / "fact_staffing_daily"))
    row = fact.first()
    assert row["ccn"] == "015009" and row["bed_utilization_rate"] == 0.5
    again = main(["ingest", "--source-root", str(src), "--routes", routes,
                  "--checkpoint", str(tmp_path / "cp"), "--raw-root", str(tmp_path / "lake"),
                  "--processed-root", str(tmp_path / "processed"),
                  "--run-dir", str(tmp_path / "run2")])
    assert not again["refresh_triggered"] and len(again["skipped_files"]) == 3
    assert os.path.isdir(str(tmp_path / "lake" / "raw" / "staffing"))


def test_report_from_processed_tables(spark, odd, tmp_path):
    from carelake.plans import batch
    from carelake.sources.tables import read_table
    root = str(tmp_path / "processed")
    batch.run_batch_refresh(spark, read_table(spark, odd, "staff_daily"),
                            read_table(spark, odd, "provider_roster"),
                            read_table(spark, odd, "quality_claims"), root)
    out = str(tmp_path / "ranking")
    main(["report", "state_staffing_ranking", "--processed-root", root, "--output", out])
    from tests.compare import assert_same_frames
    assert_same_frames(spark.read.parquet(out), jobs.state_staffing_ranking(spark, odd))
