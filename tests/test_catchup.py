"""Catching up on recorded polls: whole, in pieces, and after failures."""

from __future__ import annotations

import datetime as dt

import pytest

from carelake import duckdb_sql
from carelake.plans import batch, catalog, catchup
from carelake.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_result

LISTING = ("poll_id bigint, folder_id string, poll_time timestamp, file_id string, name string, "
           "modified_time timestamp, size_bytes bigint, mime_type string, trashed boolean")
LINES = "file_id string, modified_time timestamp, row_number bigint, cells array<string>"
HEADER = ["PROVNUM", "WorkDate", "MDScensus", "Hrs_RN", "Hrs_LPN", "Hrs_CNA"]


def at(day: int, hour: int = 5) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)


def fact(spark, paths):
    return batch.read_fact(spark, batch.table_paths(paths["processed"])[batch.FACT_TABLE])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_runs_that_stop_on_the_way_end_like_one_run(spark, request, folder, tmp_path, monkeypatch):
    tables = request.getfixturevalue(folder)
    listing, routes, lines = (read_table(spark, tables, t) for t in ("source_listing", "ingest_routes", "source_rows"))
    paths = catchup.workspace(str(tmp_path))
    polls = sorted(r[0] for r in listing.select("poll_time").distinct().collect())
    run = lambda until=None: catchup.catch_up(spark, listing, routes, lines, paths, until)
    stamp = lambda i: polls[i].astimezone(dt.timezone.utc)
    total = run(stamp(len(polls) // 3))

    def fail(*_, **__):
        raise RuntimeError("refresh stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(batch, "run_batch_refresh", fail)
        stopped.setattr(batch, "refresh_months", fail)
        with pytest.raises(RuntimeError):
            run()
    total += run(stamp(2 * len(polls) // 3)) + run()
    assert run() == 0
    assert total == len(duckdb_result(tables, "WITH " + duckdb_sql.POLLED_VERSIONS + " SELECT * FROM landed").rows)
    assert_same_rows(fact(spark, paths), duckdb_result(tables, duckdb_sql.CAUGHT_UP_FACT))


@pytest.fixture
def small(spark, tmp_path, monkeypatch):
    """Two staffing files and their polls, made up for the test."""
    monkeypatch.setattr(catalog, "PART_ROWS", 2)
    routes = spark.createDataFrame([(1, "a 'x'.csv", "raw/staffing/", "staffing", "f"), (2, "b.csv", "raw/staffing/", "staffing", "f"),
                                    (3, "never.csv", "raw/provider/", "provider", "f")],
                                   "route_id bigint, name string, prefix string, dataset string, folder_id string")
    row = lambda key, day, census="4": [key, day, census, "1.5", None, "2"]
    versions = {
        ("A", 1): [HEADER, row("1", "04/01/2024"), row('"q", é', "04/02/2024"), row("li\nne\\", "04/03/2024"), row("é", "bad", "x")],
        ("B", 1): [HEADER[::-1], ["1", "1", "2", "2", "05/01/2024", "7"]],
        ("B", 2): [[*HEADER, None], [*row("7", "06/01/2024"), "more"]],
    }
    lines = spark.createDataFrame([(f, at(v), i, cells) for (f, v), rows in versions.items()
                                   for i, cells in enumerate(rows, 1)], LINES)
    poll = lambda n, day, b: [(n, "f", at(day), "A", "a 'x'.csv", at(1), 1, "", False), (n, "f", at(day), "B", "b.csv", at(b), 1, "", False)]
    listing = spark.createDataFrame(poll(1, 3, 1) + poll(2, 4, 2), LISTING)
    return listing, routes, lines, catchup.workspace(str(tmp_path))


def test_only_files_that_hold_a_touched_month_are_opened(spark, small, monkeypatch):
    listing, routes, lines, paths = small
    assert catchup.catch_up(spark, listing, routes, lines, paths, at(3)) == 2
    keys = lambda: sorted((r.ccn, r.year_month, r.mds_census, r.hrs_rn) for r in fact(spark, paths).collect() if r.year_month)
    assert keys() == sorted([("000001", "2024-04", 4, 1.5), ('"q", é', "2024-04", 4, 1.5),
                             ("li\nne\\", "2024-04", 4, 1.5), ("000007", "2024-05", 2, 2.0)])
    opened = []
    read = catalog.read_files

    def watched(session, entries, *rest):
        opened.extend(r["name"] for r in entries.collect())
        return read(session, entries, *rest)

    monkeypatch.setattr(catalog, "read_files", watched)
    assert catchup.catch_up(spark, listing, routes, lines, paths) == 1
    assert opened == ["b.csv"]
    assert {k[1] for k in keys()} == {"2024-04", "2024-06"}
    assert [r["name"] for r in spark.read.parquet(paths["missing"]).collect()] == ["never.csv"]


def test_landed_text_comes_back_unchanged(spark, small):
    listing, routes, lines, paths = small
    catchup.catch_up(spark, listing, routes, lines, paths)
    entries = catalog.current(catalog.read_version(spark, f"{paths['catalog']}/v=00000001")).where("is_current")
    rows = catalog.read_files(spark, entries, paths["raw"]).collect()
    assert sorted(r["provnum"] for r in rows) == sorted(["1", '"q", é', "li\nne\\", "é", "7"])
    assert {r["source_file"] for r in rows} == {"a 'x'.csv", "b.csv"}
    assert {r["load_date"] for r in rows} == {dt.date(2024, 5, 3), dt.date(2024, 5, 4)}


def test_a_version_without_data_stops_the_run_before_it_writes(spark, small):
    listing, routes, lines, paths = small
    with pytest.raises(ValueError, match="b.csv"):
        catchup.catch_up(spark, listing, routes, lines.where("file_id = 'A' or row_number = 1"), paths)
    assert catalog.read_version(spark, None).count() == 0
    assert catchup.catch_up(spark, listing, routes, lines, paths) == 3
