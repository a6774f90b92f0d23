"""Upserts applied one load at a time equal the one-pass results, and
reapplying a load changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators import history
from carelake.operators.standardize import standardize_provider
from carelake.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def _loads(df):
    return sorted(r[0] for r in df.select("load_date").distinct().collect())


def test_snapshot_upserts_equal_one_pass(spark, odd):
    roster = standardize_provider(read_table(spark, odd, "provider_roster"))
    loads = _loads(roster)
    snap = history.latest_snapshot(roster.filter(F.col("load_date") == loads[0]))
    for d in loads[1:]:
        snap = history.upsert_snapshot(snap, roster.filter(F.col("load_date") == d))
        snap = spark.createDataFrame(snap.collect(), snap.schema)
    assert _rows(snap) == _rows(history.latest_snapshot(roster))
    again = history.upsert_snapshot(snap, roster.filter(F.col("load_date") == loads[-1]))
    assert _rows(again) == _rows(snap)


def test_history_merges_equal_one_pass(spark, odd):
    roster = standardize_provider(read_table(spark, odd, "provider_roster"))
    loads = _loads(roster)
    hist = history.roster_history(roster.filter(F.col("load_date") == loads[0]))
    for d in loads[1:]:
        hist = history.merge_roster_load(hist, roster.filter(F.col("load_date") == d))
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert _rows(hist) == _rows(history.roster_history(roster))
    again = history.merge_roster_load(hist, roster.filter(F.col("load_date") == loads[-1]))
    assert _rows(again) == _rows(hist)


def test_staffing_merges_equal_one_pass(spark, odd):
    raw = read_table(spark, odd, "staff_daily")
    loads = _loads(raw)
    keyed = history.keyed_staffing(raw.filter(F.col("load_date") == loads[0]))
    for d in loads[1:]:
        keyed = history.merge_staffing_load(keyed, raw.filter(F.col("load_date") == d))
    once = history.keyed_staffing(raw)
    assert _rows(keyed.drop("ccn", "work_date")) == _rows(once.drop("ccn", "work_date"))
    again = history.merge_staffing_load(keyed, raw.filter(F.col("load_date") == loads[-1]))
    assert again.count() == keyed.count()


def test_keyed_table_merges_leave_other_loads_alone(spark, odd, tmp_path):
    raw = read_table(spark, odd, "staff_daily")
    path = str(tmp_path / "keyed")
    loads = _loads(raw)
    for i, d in enumerate(loads):
        before = {f: f.stat().st_mtime_ns for f in (tmp_path / "keyed").rglob("*") if f.is_file()}
        history.merge_staffing_load_into(spark, path, raw.filter(F.col("load_date") == d))
        assert before == {f: f.stat().st_mtime_ns for f in before}
        if i in (0, len(loads) // 2):
            so_far = history.staffing_corrections(raw.filter(F.col("load_date") <= d))
            assert _rows(history.read_keyed_staffing(spark, path)) == _rows(so_far)
    want = _rows(history.staffing_corrections(raw))
    assert _rows(history.read_keyed_staffing(spark, path)) == want
    history.merge_staffing_load_into(spark, path, raw.filter(F.col("load_date") == loads[-1]))
    assert _rows(history.read_keyed_staffing(spark, path)) == want


def test_stopped_merge_leaves_the_load_as_it_was(spark, odd, tmp_path):
    raw = read_table(spark, odd, "staff_daily")
    path = str(tmp_path / "keyed")
    last = raw.filter(F.col("load_date") == _loads(raw)[-1])
    history.merge_staffing_load_into(spark, path, last)
    want = _rows(history.read_keyed_staffing(spark, path))
    # A version without its success marker.
    (tmp_path / "keyed" / "v=00000002" / f"stored_for={_loads(last)[0]}").mkdir(parents=True)
    assert _rows(history.read_keyed_staffing(spark, path)) == want
    history.merge_staffing_load_into(spark, path, last)
    assert _rows(history.read_keyed_staffing(spark, path)) == want


def test_stored_snapshot_and_history_follow_the_loads(spark, odd, tmp_path):
    roster = standardize_provider(read_table(spark, odd, "provider_roster"))
    snap_path, hist_path = str(tmp_path / "snapshot"), str(tmp_path / "history")
    loads = _loads(roster)
    for d in loads + [loads[-1]]:
        load = roster.filter(F.col("load_date") == d)
        history.upsert_snapshot_into(spark, snap_path, load)
        history.merge_roster_load_into(spark, hist_path, load)
    assert _rows(history.read_versioned(spark, snap_path)) == _rows(history.latest_snapshot(roster))
    assert _rows(history.read_versioned(spark, hist_path)) == _rows(history.roster_history(roster))
