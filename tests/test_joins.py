"""Joins beyond the broadcast bound: same rows, and no task holds a hot key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.operators import model
from carelake.operators.joins import gather_equal_rows, join_spread
from carelake.operators.standardize import standardize_provider, standardize_staffing
from carelake.sources.tables import latest_load, latest_load_per_file, read_table


@pytest.fixture
def shuffle_joins(spark):
    """Spark neither broadcasts by itself nor splits or merges partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def skewed(spark):
    """A third of the rows has one key, a third has none; columns that the join
    could want for itself are taken."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id") % 50))
    return spark.range(6000).select(key.alias("key"), F.col("id").alias("share"), F.lit(1).alias("shares"))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_spread_join_equals_plain_join(spark, shuffle_joins, skewed, how):
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("k1", 3), ("k1", 3), (None, 4), ("other", 5)],
                                  "key string, found int")
    got = join_spread(skewed, small, "key", how, limit=1, share_rows=100)
    want = skewed.join(small, "key", how)
    assert got.columns == want.columns
    assert _rows(got) == _rows(want)


def test_hot_and_missing_keys_spread_over_tasks(spark, shuffle_joins, skewed):
    small = spark.createDataFrame([("hot", 1), ("k1", 3)], "key string, found int")
    joined = join_spread(skewed, small, "key", limit=1, share_rows=100)
    shares = joined.groupBy("key", F.spark_partition_id().alias("task")).count()
    largest = {r["key"]: r["n"] for r in shares.groupBy("key").agg(F.max("count").alias("n")).collect()}
    assert largest["hot"] < 1000 and largest[None] < 500


def test_fact_is_the_same_beyond_the_broadcast_bound(spark, shuffle_joins, odd):
    staffing = standardize_staffing(latest_load_per_file(read_table(spark, odd, "staff_daily")))
    roster = standardize_provider(latest_load(read_table(spark, odd, "provider_roster")))
    assert _rows(model.build_fact(staffing, roster, 10**12)) == _rows(model.build_fact(staffing, roster))


def test_unsupported_join_kind_is_refused(skewed):
    with pytest.raises(ValueError):
        join_spread(skewed, skewed, "key", "full")


def test_grouping_gathered_rows_needs_no_second_shuffle(spark):
    rows = spark.createDataFrame([("a", 1, 0.5), ("a", 1, 0.5), ("a", 1, -0.0), ("a", 1, 0.0), (None, 2, None)],
                                 "k string, n bigint, x double")
    distinct = gather_equal_rows(rows, rows.columns).dropDuplicates()
    assert distinct.count() == 3
    assert distinct._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
