"""Published versions against counts as of each landing day, and stops on the way."""

from __future__ import annotations

import os

import duckdb
import pytest

from carelake import duckdb_sql, jobs
from carelake.plans import batch, publish
from carelake.sources.tables import read_table

INPUTS = ("staff_daily", "provider_roster", "quality_claims")
COUNTED = (duckdb_sql.STAFFING_FACT, duckdb_sql.DIM_FACILITY, duckdb_sql.QUALITY_MEASURES_REFRESH)


def test_counts_equal_the_tables_as_of_each_day(spark, odd):
    con, expected = duckdb.connect(), []
    file = lambda t: os.path.join(odd, f"{t}.parquet")
    days = sorted({r[0] for t in INPUTS for r in con.execute(f"SELECT DISTINCT load_date FROM '{file(t)}'").fetchall()})
    for day in days:
        for t in INPUTS:
            con.execute(f"CREATE OR REPLACE TABLE {t} AS SELECT * FROM '{file(t)}' WHERE load_date <= '{day}'")
        expected.append((day, *[con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0] for sql in COUNTED],
                         day == days[-1]))
    assert [tuple(r) for r in jobs.versioned_refresh_publish(spark, odd).orderBy("version_date").collect()] == expected


def test_readers_keep_the_old_version_until_the_new_one_is_whole(spark, odd, tmp_path, monkeypatch):
    inputs = [read_table(spark, odd, t) for t in INPUTS]
    days = sorted({r[0] for r in inputs[0].select("load_date").distinct().collect()})[-2:]
    root = str(tmp_path)
    publish.publish(spark, *inputs, root, days[0])
    started = publish.read_published(spark, root)[batch.FACT_TABLE]
    rows = started.count()
    with monkeypatch.context() as stopped:
        stopped.setattr(batch, "write_dimension", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish.publish(spark, *inputs, root, days[1])
    assert [v["version_date"] for v in publish.versions(spark, root)] == days[:1]
    publish.publish(spark, *inputs, root, days[1])
    before = publish.versions(spark, root)
    publish.publish(spark, *inputs, root, days[1])
    assert publish.versions(spark, root) == before and len(before) == 2
    assert started.count() == rows == publish.read_published(spark, root, days[0])[batch.FACT_TABLE].count()
    with pytest.raises(ValueError):
        publish.publish(spark, *inputs, root, min(days).replace(year=2000))


def test_a_new_load_adds_only_its_own_rows_to_the_fact(spark, odd, tmp_path):
    inputs = [read_table(spark, odd, t) for t in INPUTS]
    rosters = {r[0] for r in inputs[1].select("load_date").distinct().collect()}
    days = sorted({r[0] for x in inputs[:2] for r in x.select("load_date").distinct().collect()})
    before, day = [(a, b) for a, b in zip(days, days[1:]) if b not in rosters][-1]
    for d in (before, day):
        publish.publish(spark, *inputs, str(tmp_path), d)
    old, new = ({x["source_file"]: x for x in v["loads"]} for v in publish.versions(spark, str(tmp_path)))
    landed = {r[0] for r in inputs[0].where(inputs[0]["load_date"] == day).select("source_file").distinct().collect()}
    assert len(new) > len(landed) and all((old.get(n) == x) == (n not in landed) for n, x in new.items())
    found = publish.read_published(spark, str(tmp_path))[batch.FACT_TABLE]
    whole = batch.staffing_fact(*(x.where(x["load_date"] <= day) for x in inputs[:2]))
    assert found.exceptAll(whole).isEmpty() and whole.exceptAll(found).isEmpty()
