"""Ingestion runs on a small source folder written by the test.

The three routed files and their rows are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from carelake.plans import ingest, pipeline
from carelake.sources.rawzone import read_raw_zone

FOLDER = "fld-test"
ROUTES = [("a.csv", "raw/staffing/", "staffing"), ("b.csv", "raw/provider/", "provider"),
          ("c.csv", "raw/quality/", "quality")]
LISTING_SCHEMA = ("poll_id bigint, folder_id string, poll_time timestamp, file_id string, "
                  "name string, modified_time timestamp, size_bytes bigint, mime_type string, "
                  "trashed boolean")
T0 = dt.datetime(2024, 5, 1, 5, 0, tzinfo=dt.timezone.utc)


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


class Workspace:
    def __init__(self, spark, root):
        self.spark = spark
        self.root = str(root)
        self.source = os.path.join(self.root, "source")
        self.raw = os.path.join(self.root, "lake")
        self.checkpoint = os.path.join(self.root, "checkpoint")
        self.polls = []
        self.runs = 0
        self.refreshes = 0
        os.makedirs(os.path.join(self.source, FOLDER))
        for name, _, _ in ROUTES:
            self.write(name, [("015009", "04/01/2024", name)])

    def write(self, name, rows):
        with open(os.path.join(self.source, FOLDER, name), "w") as fh:
            fh.write("provnum,workdate,note\n")
            for r in rows:
                fh.write(",".join(r) + "\n")

    def poll(self, at: dt.datetime, files: dict, trashed=()):
        poll_id = len(self.polls) + 1
        for name, version in files.items():
            self.polls.append((poll_id, FOLDER, at, f"id-{name}", name, version, 10, "text/csv",
                               name in trashed))
        return at

    def listing(self):
        return self.spark.createDataFrame(self.polls, LISTING_SCHEMA)

    def routes(self):
        return self.spark.createDataFrame(
            [(i, n, p, d, FOLDER) for i, (n, p, d) in enumerate(ROUTES)],
            "route_id bigint, name string, prefix string, dataset string, folder_id string")

    def run(self, at, refresh=None):
        self.runs += 1

        def counted():
            self.refreshes += 1
            if refresh:
                refresh()

        status = pipeline.run_ingestion(
            self.spark, self.listing(), self.routes(), self.checkpoint, self.source, self.raw,
            os.path.join(self.root, f"run{self.runs}"), at, counted)
        rows = {r["name"]: r for r in status.collect()}
        return rows

    def checkpoint_rows(self):
        return {r[0]: r[1] for r in ingest.read_checkpoint(self.spark, self.checkpoint).collect()}

    def versions(self):
        if not os.path.exists(self.checkpoint):
            return []
        return sorted(os.listdir(self.checkpoint))


def counts(rows):
    kinds = [r["status"] for r in rows.values()]
    return kinds.count("landed"), kinds.count("skipped"), kinds.count("missing")


V1 = {"a.csv": ts(-48), "b.csv": ts(-48), "c.csv": ts(-48)}


@pytest.fixture()
def ws(spark, tmp_path):
    return Workspace(spark, tmp_path)


def test_first_run_lands_everything(ws):
    rows = ws.run(ws.poll(ts(0), V1))
    assert counts(rows) == (3, 0, 0)
    assert ws.refreshes == 1
    assert len(ws.checkpoint_rows()) == 3
    assert rows["a.csv"]["target_path"] == "raw/staffing/load_date=2024-05-01/a.csv"
    landed = read_raw_zone(ws.spark, os.path.join(ws.raw, "raw/staffing/"))
    assert [tuple(r) for r in landed.select("provnum", "load_date", "source_file").collect()] == [
        ("015009", dt.date(2024, 5, 1), "a.csv")]


def test_nothing_changed_skips_and_keeps_checkpoint(ws):
    ws.run(ws.poll(ts(0), V1))
    versions = ws.versions()
    rows = ws.run(ws.poll(ts(12), V1))
    assert counts(rows) == (0, 3, 0)
    assert ws.refreshes == 1 and ws.versions() == versions


@pytest.mark.parametrize("shift", [24, -96], ids=["newer", "older"])
def test_one_version_differs(ws, shift):
    ws.run(ws.poll(ts(0), V1))
    changed = dict(V1, **{"b.csv": ts(shift)})
    rows = ws.run(ws.poll(ts(36), changed))
    assert counts(rows) == (1, 2, 0) and rows["b.csv"]["status"] == "landed"
    assert ws.refreshes == 2
    assert ws.checkpoint_rows()["b.csv"].replace(tzinfo=dt.timezone.utc) == ts(shift)


def test_removed_file_is_missing_and_entry_kept(ws):
    ws.run(ws.poll(ts(0), V1))
    rows = ws.run(ws.poll(ts(12), {k: v for k, v in V1.items() if k != "c.csv"}))
    assert counts(rows) == (0, 2, 1) and rows["c.csv"]["status"] == "missing"
    assert "c.csv" in ws.checkpoint_rows()


def test_trashed_and_unrouted_files(ws):
    ws.run(ws.poll(ts(0), V1))
    rows = ws.run(ws.poll(ts(12), dict(V1, **{"A.csv": ts(1), "a (1).csv": ts(2)})))
    assert counts(rows) == (0, 3, 0)
    rows = ws.run(ws.poll(ts(24), V1, trashed={"a.csv"}))
    assert rows["a.csv"]["status"] == "missing"


def test_same_day_landing_replaces_that_day(ws):
    ws.run(ws.poll(ts(0), V1))
    ws.write("a.csv", [("015009", "04/02/2024", "second")])
    ws.run(ws.poll(ts(6), dict(V1, **{"a.csv": ts(5)})))
    landed = read_raw_zone(ws.spark, os.path.join(ws.raw, "raw/staffing/"))
    assert [r["note"] for r in landed.collect()] == ["second"]


def test_later_day_landing_keeps_both(ws):
    ws.run(ws.poll(ts(0), V1))
    ws.write("a.csv", [("015009", "04/02/2024", "second")])
    ws.run(ws.poll(ts(30), dict(V1, **{"a.csv": ts(29)})))
    landed = read_raw_zone(ws.spark, os.path.join(ws.raw, "raw/staffing/"))
    got = sorted((str(r["load_date"]), r["note"]) for r in landed.collect())
    assert got == [("2024-05-01", "a.csv"), ("2024-05-02", "second")]


def test_failed_refresh_keeps_checkpoint_and_relands(ws):
    ws.run(ws.poll(ts(0), V1))
    before = ws.checkpoint_rows()

    def fail():
        raise RuntimeError("refresh failed")

    changed = dict(V1, **{"b.csv": ts(20)})
    with pytest.raises(RuntimeError, match="refresh failed"):
        ws.run(ws.poll(ts(24), changed), refresh=fail)
    assert ws.checkpoint_rows() == before
    rows = ws.run(ws.poll(ts(48), changed))
    assert counts(rows) == (1, 2, 0)
    assert rows["b.csv"]["target_path"] == "raw/provider/load_date=2024-05-03/b.csv"


def test_corrupt_checkpoint_fails_without_writing(ws):
    os.makedirs(ws.checkpoint)
    with open(os.path.join(ws.checkpoint, "part-0.parquet"), "w") as fh:
        fh.write("not parquet")  # deliberately corrupted for the test
    with pytest.raises(Exception):
        ws.run(ws.poll(ts(0), V1))
    assert not os.path.exists(os.path.join(ws.raw, "raw"))


def test_header_only_file_fails(ws):
    ws.write("a.csv", [])
    with pytest.raises(ValueError, match="a.csv"):
        ws.run(ws.poll(ts(0), V1))


def test_folder_listing_reads_no_content(spark, tmp_path):
    root = tmp_path / "src" / FOLDER
    root.mkdir(parents=True)
    (root / "a.csv").write_text("provnum\n015009\n")
    (root / "b (1).csv").write_text("provnum\n015009\n")
    (root / "_hidden.csv").write_text("provnum\n")
    at = dt.datetime(2024, 5, 1, 5, tzinfo=dt.timezone.utc)
    listing = ingest.folder_listing(spark, str(tmp_path / "src"), at, poll_id=7)
    rows = {r["name"]: r for r in listing.collect()}
    assert set(rows) == {"a.csv", "b (1).csv"}
    assert rows["a.csv"]["folder_id"] == FOLDER and rows["a.csv"]["poll_id"] == 7
    plan = listing._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1]
    manifest = ingest.manifest_by_name(ingest.listing_at(listing, at))
    assert manifest.count() == 2


def test_absent_checkpoint_reads_empty(spark, tmp_path):
    cp = ingest.read_checkpoint(spark, str(tmp_path / "nothing-here"))
    assert cp.columns == ["name", "modified_time"] and cp.count() == 0


def test_latest_loads_are_chosen_from_the_listing(ws):
    from carelake.sources.rawzone import landed_files, read_latest_loads
    ws.run(ws.poll(ts(0), V1))
    ws.write("a.csv", [("015009", "04/02/2024", "second"), ("014E24", "04/03/2024", "second")])
    ws.run(ws.poll(ts(30), dict(V1, **{"a.csv": ts(29)})))
    root = os.path.join(ws.raw, "raw/staffing/")
    assert landed_files(ws.spark, root).select("load_date").distinct().count() == 2
    latest = read_latest_loads(ws.spark, root)
    assert sorted(r["note"] for r in latest.collect()) == ["second", "second"]
    assert {str(r["load_date"]) for r in latest.collect()} == {"2024-05-02"}
    assert all("load_date=2024-05-02" in f for f in latest.inputFiles())


def test_month_mode_refresh_equals_full_refresh(spark, tmp_path):
    # Invented staffing, roster and quality files for the test.
    src = tmp_path / "source" / "f"
    src.mkdir(parents=True)
    head = "provnum,workdate,mdscensus,hrs_rn,hrs_lpn,hrs_cna\n"
    (src / "s1.csv").write_text(head + "15009,01/05/2024,50,40,60,100\n"
                                "15009,02/05/2024,40,10,10,10\n")
    (src / "s2.csv").write_text(head + "01A193,12/05/2023,20,8,8,8\n")
    (src / "r.csv").write_text("cms_certification_number,provider_name,provider_state,"
                               "number_of_certified_beds\n015009,Alder House,AL,100\n"
                               "01A193,Birch Court,AL, 40 \n")
    (src / "q.csv").write_text("cms_certification_number,measure_code,adjusted_score\n"
                               "015009,Q551,1.5\n")
    routes = spark.createDataFrame(
        [("s1.csv", "raw/staffing/", "staffing", "f"), ("s2.csv", "raw/staffing/", "staffing", "f"),
         ("r.csv", "raw/provider/", "provider", "f"), ("q.csv", "raw/quality/", "quality", "f")],
        "name string, prefix string, dataset string, folder_id string")
    lake, processed, cp = (str(tmp_path / n) for n in ("lake", "processed", "cp"))

    def run(at, label):
        listing = ingest.folder_listing(spark, str(tmp_path / "source"), at)
        return pipeline.ingest_then_refresh(
            spark, listing, routes, cp, str(tmp_path / "source"), lake, str(tmp_path / label),
            processed, at, mode="months").first()

    assert run(ts(0), "run1")["refresh_triggered"]
    fact_dir = os.path.join(processed, "fact_staffing_daily")
    december = sorted(os.listdir(os.path.join(fact_dir, "year_month=2023-12")))
    (src / "s1.csv").write_text(head + "15009,02/05/2024,44,11,11,11\n"
                                "15009,03/05/2024,30,9,9,9\n")
    second = run(ts(30), "run2")
    assert second["uploaded_files"] == ["raw/staffing/load_date=2024-05-02/s1.csv"]
    full = str(tmp_path / "full")
    pipeline.refresh_from_raw_zone(spark, lake, full)
    for table in ("fact_staffing_daily", "dim_facility", "quality_measures"):
        got = sorted(map(str, spark.read.parquet(os.path.join(processed, table)).collect()))
        want = sorted(map(str, spark.read.parquet(os.path.join(full, table)).collect()))
        assert got == want, table
    assert sorted(os.listdir(os.path.join(fact_dir, "year_month=2023-12"))) == december
    assert spark.read.parquet(fact_dir).filter("year_month = '2024-01'").count() == 0


def test_loads_with_other_headers_are_read_by_name(ws):
    ws.run(ws.poll(ts(0), V1))
    with open(os.path.join(ws.source, FOLDER, "a.csv"), "w") as fh:
        fh.write("Extra,Note,WorkDate,PROVNUM\nx,later,04/02/2024,015010\n")
    ws.run(ws.poll(ts(30), dict(V1, **{"a.csv": ts(29)})))
    rows = read_raw_zone(ws.spark, os.path.join(ws.raw, "raw/staffing/")).collect()
    assert sorted((r["provnum"], r["note"], r["extra"]) for r in rows) == [
        ("015009", "a.csv", None), ("015010", "later", "x")]


def test_file_is_landed_from_the_folder_that_lists_it(spark, tmp_path):
    # Names with odd signs and a quoted line break, made up for the test.
    name = "a b+c (1).csv"
    for folder, note in (("old", "stale"), ("new", '"two\nlines"')):
        (tmp_path / "src" / folder).mkdir(parents=True)
        (tmp_path / "src" / folder / name).write_text(f"provnum,note\n015009,{note}\n")
    listing = spark.createDataFrame(
        [(1, "old", ts(0), "i1", name, ts(-9), 1, "text/csv", False),
         (2, "new", ts(0), "i2", name, ts(-1), 1, "text/csv", False)], LISTING_SCHEMA)
    routes = spark.createDataFrame([(name, "raw/staffing/", "staffing", "old")],
                                   "name string, prefix string, dataset string, folder_id string")
    pipeline.run_ingestion(spark, listing, routes, str(tmp_path / "cp"), str(tmp_path / "src"),
                           str(tmp_path / "lake"), str(tmp_path / "run"), ts(0))
    rows = read_raw_zone(spark, str(tmp_path / "lake/raw/staffing")).collect()
    assert [(r["note"], r["source_file"]) for r in rows] == [("two\nlines", name)]


def test_stopped_checkpoint_write_does_not_block_later_runs(ws):
    os.makedirs(os.path.join(ws.checkpoint, "v=00000001"))     # stopped before its first file
    assert counts(ws.run(ws.poll(ts(0), V1))) == (3, 0, 0)
    os.makedirs(os.path.join(ws.checkpoint, "v=00000003"))
    assert counts(ws.run(ws.poll(ts(12), dict(V1, **{"a.csv": ts(3)})))) == (1, 2, 0)
    assert len(ws.checkpoint_rows()) == 3 and "v=00000004" in ws.versions()


def test_refresh_keeps_unchanged_rosters_and_goes_on_without_quality(spark, tmp_path):
    # Invented staffing and roster files for the test.
    src = tmp_path / "source" / "f"
    src.mkdir(parents=True)
    (src / "s.csv").write_text("provnum,workdate,mdscensus,hrs_rn,hrs_lpn,hrs_cna\n"
                               "015009,01/05/2024,50,4,6,1\n01A193,01/05/2024,20,8,8,8\n")
    head = "cms_certification_number,provider_name,provider_state,number_of_certified_beds\n"
    (src / "r1.csv").write_text(head + "015009,Alder House,AL,100\n")
    (src / "r2.csv").write_text(head + "01A193,Birch Court,AL,40\n")
    routes = spark.createDataFrame(
        [("s.csv", "in/hours/", "staffing", "f"), ("r1.csv", "in/roster/", "provider", "f"),
         ("r2.csv", "in/roster/", "provider", "f"), ("q.csv", "in/quality/", "quality", "f")],
        "name string, prefix string, dataset string, folder_id string")
    names = {"s.csv": ts(-1), "r1.csv": ts(-1), "r2.csv": ts(-1)}
    for at, versions in ((ts(0), names), (ts(30), dict(names, **{"r2.csv": ts(29)}))):
        listing = spark.createDataFrame([(1, "f", at, n, n, v, 1, "text/csv", False)
                                         for n, v in versions.items()], LISTING_SCHEMA)
        summary = pipeline.ingest_then_refresh(
            spark, listing, routes, str(tmp_path / "cp"), str(tmp_path / "source"),
            str(tmp_path / "lake"), str(tmp_path / f"run{at:%d}"), str(tmp_path / "out"), at).first()
        assert summary["missing_files"] == ["q.csv"]
    fact = spark.read.parquet(str(tmp_path / "out/fact_staffing_daily")).collect()
    assert sorted(r["provider_name"] for r in fact) == ["Alder House", "Birch Court"]
