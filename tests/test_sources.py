"""Raw-zone reads over both landed layouts.

The file contents are invented for the test."""

from __future__ import annotations

import datetime as dt

from carelake.sources.rawzone import STAFFING_TYPES, landed_files, read_latest_loads, read_raw_zone


def _zone(tmp_path):
    root = tmp_path / "raw" / "staffing"
    copied = root / "load_date=2024-01-10"
    copied.mkdir(parents=True)
    (copied / "q1.csv").write_text("ProvNum,WorkDate,MDScensus\n015009,01/02/2024,50\n")
    landed = root / "load_date=2024-02-10" / "source_file=q1.csv"
    landed.mkdir(parents=True)
    (landed / "part-00000.csv").write_text("provnum,workdate,mdscensus\n015009,01/02/2024, 55 \n")
    other = root / "load_date=2024-01-20" / "source_file=q2.csv"
    other.mkdir(parents=True)
    (other / "part-00000.csv").write_text("provnum,workdate,mdscensus\n14E247,01/03/2024,abc\n")
    return str(root)


def test_both_layouts_read_with_path_columns(spark, tmp_path):
    root = _zone(tmp_path)
    rows = {(r["source_file"], str(r["load_date"])): r
            for r in read_raw_zone(spark, root, STAFFING_TYPES).collect()}
    assert set(rows) == {("q1.csv", "2024-01-10"), ("q1.csv", "2024-02-10"),
                         ("q2.csv", "2024-01-20")}
    assert rows[("q1.csv", "2024-01-10")]["provnum"] == "015009"
    assert rows[("q1.csv", "2024-02-10")]["mdscensus"] == 55
    assert rows[("q2.csv", "2024-01-20")]["mdscensus"] is None
    assert rows[("q2.csv", "2024-01-20")]["provnum"] == "14E247"


def test_latest_loads_come_from_the_listing(spark, tmp_path):
    root = _zone(tmp_path)
    assert landed_files(spark, root).count() == 3
    latest = read_latest_loads(spark, root, STAFFING_TYPES).collect()
    assert sorted((r["source_file"], r["load_date"]) for r in latest) == [
        ("q1.csv", dt.date(2024, 2, 10)), ("q2.csv", dt.date(2024, 1, 20))]
    newest_day = read_latest_loads(spark, root, per_file=False).collect()
    assert [r["source_file"] for r in newest_day] == ["q1.csv"]
