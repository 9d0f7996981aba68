"""Sketch-based estimates against exact counts, and quantiles against the exact ranks."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_day, is_view
from feedpulse.operators import sketches
from feedpulse.sources.logs import read_feed_actions, read_message_actions, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def logs(spark, request):
    import os

    d = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return read_feed_actions(spark, table_path(d, "feed_actions")), read_message_actions(
        spark, table_path(d, "message_actions")
    )


def within(estimate, exact, rel=0.05, small=100):
    if exact <= small:
        return estimate == exact
    return abs(estimate - exact) <= rel * exact


def test_feed_dau_estimate_is_bounded(logs):
    feed, _ = logs
    est = {r["day"]: r for r in sketches.feed_dau_approx(feed).collect()}
    exact = {
        r["day"]: r
        for r in feed.groupBy(event_day("time").alias("day"))
        .agg(F.count_distinct("user_id").alias("n"), F.count_if(F.col("action") == "like").alias("likes"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for day, row in exact.items():
        assert within(est[day]["dau_estimate"], row["n"]), (day, est[day], row)
        assert est[day]["likes"] == row["likes"]


def test_messenger_estimates_are_bounded(logs):
    _, messages = logs
    est = {r["day"]: r for r in sketches.messenger_dau_approx(messages).collect()}
    exact = messages.groupBy(event_day("time").alias("day")).agg(
        F.count_distinct("user_id").alias("s"), F.count_distinct("receiver_id").alias("r"), F.count(F.lit(1)).alias("m")
    )
    for row in exact.collect():
        e = est[row["day"]]
        assert within(e["senders_estimate"], row["s"]) and within(e["receivers_estimate"], row["r"])
        assert e["messages"] == row["m"]


def test_post_reach_estimate_is_bounded(logs):
    feed, _ = logs
    est = {r["post_id"]: r for r in sketches.post_reach_approx(feed).collect()}
    exact = feed.groupBy("post_id").agg(
        F.count_distinct(F.when(is_view(), F.col("user_id"))).alias("reach"), F.count_if(is_view()).alias("views")
    )
    rows = exact.collect()
    assert len(rows) == len(est)
    for row in rows:
        e = est[row["post_id"]]
        assert abs(e["reach_estimate"] - row["reach"]) <= max(0.05 * row["reach"], 1)
        assert e["views"] == row["views"]


def test_quantiles_respect_rank_error(logs):
    feed, _ = logs
    counts = defaultdict(list)
    for r in feed.groupBy(event_day("time").alias("day"), "user_id").count().collect():
        counts[r["day"]].append(r["count"])
    for row in sketches.actions_per_user_quantiles(feed).collect():
        ns = counts[row["day"]]
        assert row["users"] == len(ns)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert v in ns
            assert sum(n <= v for n in ns) / len(ns) >= q - 0.01
            assert sum(n < v for n in ns) / len(ns) <= q + 0.01


def test_daily_sketches_union_over_range(logs):
    feed, _ = logs
    est = sketches.distinct_users_from_sketches(sketches.feed_dau_sketches(feed)).first()["users_estimate"]
    exact = feed.select("user_id").distinct().count()
    assert within(est, exact)


def test_weekly_and_monthly_rollups_are_bounded(logs):
    feed, _ = logs
    est = {(r["period"], r["period_start"]): r["users_estimate"] for r in sketches.feed_users_sketch_rollup(feed).collect()}
    days = feed.select("user_id", event_day("time").alias("day"))
    exact = {}
    for period, start in (("week", F.to_date(F.date_trunc("week", "day"))), ("month", F.to_date(F.date_trunc("month", "day")))):
        for r in days.groupBy(start.alias("s")).agg(F.count_distinct("user_id").alias("n")).collect():
            exact[(period, r["s"])] = r["n"]
    assert est.keys() == exact.keys()
    for key, n in exact.items():
        assert within(est[key], n), (key, est[key], n)
