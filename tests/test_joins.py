"""The salted join returns what a plain join returns, and reads the large side once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import joins, sessions
from feedpulse.operators.joins import join_hot_keys, join_short_list


@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_a_plain_join(spark, how):
    # Made-up keys: 7 holds most rows, some rows have no key and some keys no partner.
    key = F.when(F.col("id") % 10 < 7, 7).when(F.col("id") % 10 == 8, None).otherwise(F.col("id") % 50)
    big = spark.range(1000).select(key.alias("k"), (F.col("id") % 20).alias("x"))
    small = spark.range(30).select(F.col("id").cast("int").alias("k"), (F.col("id") * 2).alias("y"))
    got = sorted(map(str, join_hot_keys(big, small, "k", how).collect()))
    assert got == sorted(map(str, big.join(small, "k", how).collect()))


def test_a_dealt_join_on_two_keys_equals_a_plain_one(spark):
    big = spark.range(200).select((F.col("id") % 3).alias("k"), (F.col("id") % 5).alias("l"), "id")
    small = spark.range(12).select((F.col("id") % 3).alias("k"), F.floor(F.col("id") / 3).alias("l"), (F.col("id") * 2).alias("y"))
    got = sorted(map(str, join_hot_keys(big, small, ["k", "l"], dealt=True).collect()))
    assert got == sorted(map(str, big.join(small, ["k", "l"]).collect()))


@pytest.mark.parametrize("most_rows", [29, 30])
def test_a_short_list_and_a_longer_one_give_the_same_rows(spark, monkeypatch, most_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most_rows)
    big = spark.range(100).select((F.col("id") % 50).alias("k"), "id")
    small = spark.range(30).select(F.col("id").alias("k"), (F.col("id") * 2).alias("y"))
    found = join_short_list(big, small, "k", "left")
    assert sorted(map(str, found.collect())) == sorted(map(str, big.join(small, "k", "left").collect()))


def test_a_hot_key_is_spread(spark):
    big = spark.range(1000).select(F.lit(7).alias("k"), "id")
    small = spark.createDataFrame([(7, "a")], "k int, y string")
    plan = join_hot_keys(big, small, "k", salts=4)._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan and plan.count("Range (") == 1


def test_other_joins_are_refused(spark):
    one = spark.range(1).toDF("k")
    with pytest.raises(ValueError):
        join_hot_keys(one, one, "k", "outer")


def test_sessions_keep_all_partitions(spark):
    # Merged into one partition, many narrow rows would be sorted in one task.
    rows = [(user, "view", dt.datetime(2024, 2, 1, hour)) for user in range(50) for hour in range(3)]
    found = sessions.feed_sessions(spark.createDataFrame(rows, "user_id long, action string, time timestamp_ntz"))
    assert found.count() == 150
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
