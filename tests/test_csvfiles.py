"""Describing CSV files and landing many at once.

All file contents are invented for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from carelake.plans import ingest
from carelake.sources.csvfiles import describe_files
from carelake.sources.fs import path_exists
from carelake.sources.rawzone import column_names, read_raw_zone

DAY = dt.date(2024, 5, 1)
FILES = {
    "plain": ("a,b\n1,2\n3,4\n", "a,b", 2, True),
    "quoted": ('a,b\n"x, ""y""",2\n"",""\n', "a,b", 2, True),
    "broken cell": ('a,b\n"two\nlines",2\n', "a,b", 2, False),
    "comma at the break": ('a,b\n"x,\n,y",2\n', "a,b", 2, False),
    "inch sign": ('a,b\n5" pipe,2\n', "a,b", 1, False),
    "dos": ("a,b\r\n1,2\r\n3,4", "a,b", 2, True),
    "dos later": ("a,b\n1,2\r\n", "a,b", 1, False),
    "old mac": ("a,b\r1,2\r", "a,b\r1,2", 0, False),
    "blank lines": ("\na,b\n\n1,2\n\n", "a,b", 1, True),
    "line of blanks": ("a,b\n  \n", "a,b", 1, False),
    "broken header": ('"a\nb",c\n1,2\n', None, 2, False),
    "header only": ("a,b\n", "a,b", 0, True),
}


def test_files_are_described_by_header_lines_and_breaks(spark, tmp_path):
    for name, (text, *_) in FILES.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    (tmp_path / "empty.csv").write_text("")
    got = {r["path"].rpartition("/")[2].replace("%20", " ")[:-4]: tuple(r)[1:]
           for r in describe_files(spark, [str(tmp_path)]).collect()}
    assert got == {name: tuple(rest) for name, (_, *rest) in FILES.items()}


def test_description_holds_when_files_are_split(spark, tmp_path):
    text = "a,b\n" + "".join(f"{i},x\n" for i in range(2000))
    (tmp_path / "good.csv").write_text(text)
    (tmp_path / "bad.csv").write_text(text + '"two\nlines",x\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = {r["path"][-8:]: tuple(r)[1:] for r in describe_files(spark, [str(tmp_path)]).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {"good.csv": ("a,b", 2000, True), "/bad.csv": ("a,b", 2002, False)}


def _land(spark, tmp_path, files):
    folder = tmp_path / "source" / "f"
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    listed = spark.createDataFrame([(n, "raw/staffing/", "f") for n in files],
                                   "name string, prefix string, folder_id string")
    return ingest.land_files(spark, listed, str(tmp_path / "source"), str(tmp_path / "lake"), DAY)


def _landed(spark, tmp_path):
    rows = read_raw_zone(spark, str(tmp_path / "lake/raw/staffing")).collect()
    return sorted((r["source_file"], r["a"], r["b"]) for r in rows)


def test_landed_rows_are_those_of_the_files(spark, tmp_path):
    names = ["x y+z (1)%.csv", "50% [a]=b.csv", "c.csv", "d.csv", "e.csv", "f.csv"]
    texts = ["a,b\n1,2\n", 'a,b\n"x, ""y""",007\n', 'a,b\n"two\nlines",2\n', 'a,b\n"more\nlines",3\n',
             "b,a\n2,1\n", "a,b,load_date\n1, 2 ,soon\n"]
    paths = _land(spark, tmp_path, dict(zip(names, texts)))
    assert len(set(paths)) == 6 and all(path_exists(spark, p) for p in paths)
    assert _landed(spark, tmp_path) == sorted([
        (names[0], "1", "2"), (names[1], 'x, "y"', "007"), ("c.csv", "two\nlines", "2"),
        ("d.csv", "more\nlines", "3"), ("e.csv", "1", "2"), ("f.csv", "1", " 2 ")])


def test_landing_again_replaces_only_the_same_files(spark, tmp_path):
    _land(spark, tmp_path, {n: f"a,b\n{n},1\n" for n in ("p", "q", "r")})
    _land(spark, tmp_path, {n: f"a,b\n{n},2\n" for n in ("p", "q")})
    assert _landed(spark, tmp_path) == [("p", "p", "2"), ("q", "q", "2"), ("r", "r", "1")]


@pytest.mark.parametrize("text", ["", "a,b\n", '"a\nb",c\n'])
def test_nothing_lands_when_a_file_has_no_rows(spark, tmp_path, text):
    with pytest.raises(ValueError, match="bare"):
        _land(spark, tmp_path, {"good": "a,b\n1,2\n", "bare": text})
    assert not (tmp_path / "lake").exists()


def test_number_of_jobs_does_not_grow_with_the_files(spark, tmp_path):
    def jobs(count):
        group = f"landing {count}"
        spark.sparkContext.setJobGroup(group, group)
        _land(spark, tmp_path / str(count), {f"{i}.csv": f"a,b\n{i},2\n" for i in range(count)})
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(80) <= jobs(40)         # Spark lists more than 32 paths by a job
    assert len(_landed(spark, tmp_path / "80")) == 80


def _jobs(spark, name, work):
    spark.sparkContext.setJobGroup(name, name)
    work()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))


def _with_own_headers(count):
    return {f"{i}.csv": f"a,b,extra{i}\n{i},2,3\n" for i in range(count)}


def test_number_of_jobs_does_not_grow_with_the_headers(spark, tmp_path):
    few, many = (_jobs(spark, f"own headers {n}", lambda n=n: _land(spark, tmp_path / str(n), _with_own_headers(n)))
                 for n in (3, 12))
    assert many == few
    assert len(_landed(spark, tmp_path / "12")) == 12


def test_reading_takes_no_more_jobs_for_more_headers(spark, tmp_path):
    def jobs(count):
        _land(spark, tmp_path / str(count), _with_own_headers(count))
        return _jobs(spark, f"reading {count}", lambda: _landed(spark, tmp_path / str(count)))

    assert jobs(12) == jobs(3)


def test_columns_are_named_as_spark_names_them(spark, tmp_path):
    for i, header in enumerate(['a,"b, ""c""",', "a,A,b", " a ,,b", "a"]):
        path = tmp_path / f"{i}.csv"
        path.write_text(f"{header}\n1,2,3\n")
        assert column_names(header) == spark.read.options(header="true", escape='"').csv(str(path)).columns


def test_files_land_alike_whether_copied_or_parsed(spark, tmp_path, monkeypatch):
    files = {"p.csv": 'a,b\n"two\nlines",007\n', "q.csv": "b,a\r\n1, 2 \r\n", "r.csv": "a,b,c\n1,2,3\n\n4,5\n"}
    _land(spark, tmp_path / "copied", files)
    monkeypatch.setattr(ingest, "COPIED_WHOLE", 0)
    _land(spark, tmp_path / "parsed", files)
    assert _landed(spark, tmp_path / "copied") == _landed(spark, tmp_path / "parsed")
    assert len(_landed(spark, tmp_path / "copied")) == 4


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    most, jobs = 4 * spark.sparkContext.defaultParallelism, spark.sparkContext.statusTracker()
    files = max(33, most + 1)           # Spark lists more than 32 paths by a job
    spark.sparkContext.setJobGroup("few tasks", "few tasks")
    _land(spark, tmp_path, {f"{i}.csv": f"a,b\n{i},2\n" for i in range(files)})
    stages = [s for j in jobs.getJobIdsForGroup("few tasks") for s in jobs.getJobInfo(j).stageIds]
    assert max(x.numTasks for x in map(jobs.getStageInfo, stages) if x) <= most
    assert len(_landed(spark, tmp_path)) == files
