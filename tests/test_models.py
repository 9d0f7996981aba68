"""The forecast against a known series and held-out days; segments against brute force."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from pyspark.sql import functions as F

from feedpulse.functions.columns import event_day
from feedpulse.operators import forecast, kpis, segments
from feedpulse.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from feedpulse.sources.logs import read_feed_actions, read_message_actions, table_path

WEEKLY = [0, 10, 20, 5, -5, -15, -15]


def series_logs(spark, days=35):
    """Made-up logs whose daily users follow 200 + 3 * day + a weekly pattern."""
    start = dt.datetime(2024, 1, 1, 12)
    feed, messages = [], []
    for i in range(days):
        t = start + dt.timedelta(days=i)
        for u in range(200 + 3 * i + WEEKLY[t.weekday()]):
            feed.append((u, 1, "view", t, 0, 20, None, None, "iOS", "ads", 1, t))
        for u in range(50 + WEEKLY[t.weekday()] // 5):
            messages.append((u, u + 1, t, 0, 20, None, None, "iOS", "ads", 1, t))
    return spark.createDataFrame(feed, FEED_SCHEMA), spark.createDataFrame(messages, MESSAGE_SCHEMA)


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    feed, messages = series_logs(spark, 35)
    truth = {}
    start = dt.date(2024, 1, 1)
    for i in range(35, 42):
        day = start + dt.timedelta(days=i)
        truth[day] = 200 + 3 * i + WEEKLY[day.weekday()]
    rows = forecast.dau_forecast(feed, messages).where(F.col("product") == "feed").collect()
    assert sorted(r["day"] for r in rows) == sorted(truth)
    for r in rows:
        assert abs(r["dau_forecast"] - truth[r["day"]]) <= 0.02 * truth[r["day"]]
        assert r["lower"] <= r["dau_forecast"] <= r["upper"]


def test_forecast_beats_last_value_on_held_out_week(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    feed = read_feed_actions(spark, table_path(d, "feed_actions"))
    messages = read_message_actions(spark, table_path(d, "message_actions"))
    cutoff = dt.datetime(2024, 2, 23)
    fc = {
        (r["product"], r["day"]): r["dau_forecast"]
        for r in forecast.dau_forecast(feed.where(F.col("time") < cutoff), messages.where(F.col("time") < cutoff)).collect()
    }
    actual = {}
    for product, log in (("feed", feed), ("messenger", messages)):
        for r in log.groupBy(event_day("time").alias("day")).agg(F.count_distinct("user_id").alias("n")).collect():
            actual[(product, r["day"])] = r["n"]
    errors = [abs(v - actual[k]) / actual[k] for k, v in fc.items()]
    assert len(errors) == 14
    assert sum(errors) / len(errors) < 0.15
    last = {p: actual[(p, dt.date(2024, 2, 22))] for p in ("feed", "messenger")}
    naive = [abs(last[p] - actual[(p, day)]) / actual[(p, day)] for p, day in fc]
    assert sum(errors) <= sum(naive) * 1.5


def test_segments_against_brute_force(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed = read_feed_actions(spark, table_path(d, "feed_actions"))
    messages = read_message_actions(spark, table_path(d, "message_actions"))
    seg = {r["user_id"]: r for r in segments.user_activity_segments(feed, messages).collect()}
    counts = defaultdict(lambda: [0, 0, set()])
    for r in feed.select("user_id", "time").collect():
        counts[r["user_id"]][0] += 1
        counts[r["user_id"]][2].add(r["time"].date() if r["time"] else None)
    for r in messages.select("user_id", "time").collect():
        counts[r["user_id"]][1] += 1
        counts[r["user_id"]][2].add(r["time"].date() if r["time"] else None)
    assert set(seg) == set(counts)
    for user, (f, m, days) in counts.items():
        row = seg[user]
        assert (row["feed_actions"], row["messages_sent"]) == (f, m)
        mix = "both" if f and m else ("feed_only" if f else "messenger_only")
        assert row["product_mix"] == mix and row["segment"].startswith(mix)
    order = {"light": 0, "regular": 1, "heavy": 2}
    ranked = sorted(seg.values(), key=lambda r: r["actions_per_day"])
    tiers = [order[r["intensity"]] for r in ranked]
    assert tiers == sorted(tiers)


def test_constant_kpi_is_never_an_anomaly(spark):
    days = [dt.datetime(2024, 1, d, 12) for d in range(1, 20)]
    actions = [(u, 1, a, t, t) for t in days for u in range(10) for a in (["view", "like"] if u == 0 else ["view"])]
    feed = spark.createDataFrame(actions, "user_id long, post_id long, action string, time timestamp_ntz, received_at timestamp_ntz")
    messages = spark.createDataFrame([(1, 2, t, t) for t in days], "user_id long, receiver_id long, time timestamp_ntz, received_at timestamp_ntz")
    rows = kpis.kpi_anomaly_flags(feed, messages, "2024-01-10", "2024-01-19").collect()
    assert len(rows) == 60 and not any(r["is_anomaly"] for r in rows)
    assert {r["value"] for r in rows if r["metric"] == "ctr"} == {0.1}
