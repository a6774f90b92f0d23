"""The stored change feed follows the landing days."""

from __future__ import annotations

from pyspark.sql import functions as F

from carelake.operators.standardize import standardize_staffing
from carelake.plans import feeds
from carelake.sources.tables import latest_load_per_file, read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_feed_appends_each_landing_day_once(spark, odd, tmp_path):
    staffing = standardize_staffing(read_table(spark, odd, "staff_daily"))
    path = str(tmp_path / "feed")
    days = sorted(r[0] for r in staffing.select("load_date").distinct().collect())
    for day in (days[0], days[len(days) // 2], days[-1], days[-1]):
        feeds.append_changes(spark, staffing.where(F.col("load_date") <= F.lit(day)), path)
    assert _rows(feeds.read_feed(spark, path)) == _rows(feeds.staffing_changes(staffing))


def test_changes_add_up_to_the_current_rows(spark, odd):
    staffing = standardize_staffing(read_table(spark, odd, "staff_daily"))
    key = list(feeds.CHANGE_KEY)
    total = feeds.staffing_changes(staffing).groupBy(*key).agg(F.sum("change").alias("n")).where("n <> 0")
    current = latest_load_per_file(staffing).groupBy(*key).agg(F.count("*").alias("n"))
    assert _rows(total) == _rows(current)
