"""Churn, recommendations, erasure, influence and automated accounts on rows made up here and on held-out weeks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from feedpulse.operators import automation, history, influence, recommend
from feedpulse.plans import erasure
from feedpulse.sources.logs import read_feed_actions, read_message_actions, read_posts, table_path

RUN_DATE = dt.date(2024, 2, 22)


@pytest.fixture(scope="module")
def logs(spark, sf001):
    return read_feed_actions(spark, table_path(sf001, "feed_actions")), read_message_actions(spark, table_path(sf001, "message_actions"))


def _known(log):
    start = dt.datetime.combine(RUN_DATE, dt.time())
    return log.where((F.col("time") < F.lit(start)) & (F.col("received_at") < F.lit(start)))


def test_recommendations_are_new_to_their_users_and_liked(spark, sf001, logs):
    feed, posts = logs[0], read_posts(spark, table_path(sf001, "posts"))
    found = defaultdict(list)
    for r in recommend.post_recommendations(feed, posts, RUN_DATE).orderBy("user_id", "rank").collect():
        found[r["user_id"]].append(r["post_id"])
    seen, later = defaultdict(set), defaultdict(set)
    for r in _known(feed).select("user_id", "post_id").distinct().collect():
        seen[r["user_id"]].add(r["post_id"])
    week = F.to_date("time").between(F.lit(RUN_DATE), F.lit(RUN_DATE + dt.timedelta(6)))
    for r in feed.where(week & F.col("action").isin("view", "like")).select("user_id", "post_id").distinct().collect():
        later[r["user_id"]].add(r["post_id"])
    offered = {r["post_id"]: r["author_id"] for r in posts.where(F.to_date("created_at") < F.lit(RUN_DATE)).collect()}
    assert set(found) == set(seen)
    hits = by_chance = 0
    for user, listed in found.items():
        candidates = {p for p, author in offered.items() if author != user} - seen[user]
        assert len(set(listed)) == len(listed) == min(10, len(candidates)) and set(listed) <= candidates
        hits += len(set(listed) & later[user])
        by_chance += len(listed) * len(candidates & later[user]) / max(1, len(candidates))
    assert hits >= 2 * by_chance and len({tuple(v) for v in found.values()}) > 10


def test_recommendations_list_all_candidates_if_there_are_few(spark):
    # Made-up posts and rows; user 1 wrote post 3 and has seen post 1.
    t = dt.datetime(2024, 2, 1)
    posts = spark.createDataFrame([(p, a, t, topic, "") for p, a, topic in [(1, 9, "x"), (2, 9, None), (3, 1, "x"), (4, 9, "y")]], "post_id long, author_id long, created_at timestamp_ntz, topic string, text string")
    feed = spark.createDataFrame([(1, 1, "view", t, t), (2, 7, "share", t, t)], "user_id long, post_id long, action string, time timestamp_ntz, received_at timestamp_ntz")
    rows = recommend.post_recommendations(feed, posts, RUN_DATE).collect()
    assert {(r["user_id"], r["post_id"]) for r in rows} == {(1, 2), (1, 4), (2, 1), (2, 2), (2, 3), (2, 4)}


def test_recommendations_keep_all_partitions(spark):
    # Made-up rows. Merged into one partition, what all users are offered would be sorted in one task.
    t = dt.datetime(2024, 2, 1)
    posts = spark.createDataFrame([(p, 99, t, "x", "") for p in range(20)], "post_id long, author_id long, created_at timestamp_ntz, topic string, text string")
    feed = spark.createDataFrame([(u, u % 20, "view", t, t) for u in range(50)], "user_id long, post_id long, action string, time timestamp_ntz, received_at timestamp_ntz")
    found = recommend.post_recommendations(feed, posts, RUN_DATE)
    assert found.count() == 500
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_erasing_twice_erases_nothing_more(spark, odd, tmp_path):
    first, second = (str(tmp_path / name) for name in ("first", "second"))
    report = {r["table_name"]: r for r in erasure.erase_users(spark, odd, [202, 303, 303, -5], first).collect()}
    assert report["users"]["rows_erased"] == 2 and report["message_actions"]["rows_erased"] > 0
    for name in erasure.USER_COLUMNS:
        before, after = (spark.read.parquet(table_path(folder, name)) for folder in (odd, first))
        assert before.columns == after.columns and before.exceptAll(after).count() == report[name]["rows_erased"]
    assert {r["rows_erased"] for r in erasure.erase_users(spark, first, [202, 303], second).collect()} == {0}


def test_scripts_are_told_from_people(spark):
    # Made-up accounts: 1 never sleeps, 2 acts every 40 seconds for an hour, 3 sleeps at night.
    start, rows = dt.datetime(2024, 2, 1), []
    for day in range(8):
        rows += [(1, start + dt.timedelta(days=day, hours=h, seconds=97 * h * day % 3600)) for h in range(24)]
        rows += [(3, start + dt.timedelta(days=day, hours=h, seconds=131 * h * day % 3600)) for h in range(8, 23)]
    rows += [(2, start + dt.timedelta(hours=9, seconds=40 * k)) for k in range(80)]
    feed = spark.createDataFrame([(u, 1, "view", t) for u, t in rows], "user_id long, post_id long, action string, time timestamp_ntz")
    accounts = automation.automated_accounts(feed, feed.limit(0))
    assert {(r["user_id"], r["restless"], r["periodic"]) for r in accounts.collect()} == {(1, True, False), (2, False, True)}
    first = automation.feed_kpis_without(feed, accounts).orderBy("day").first()
    assert (first["dau"], first["dau_people"], first["views"], first["views_people"]) == (3, 1, 119, 15)


def test_messages_get_their_receivers_attributes(spark, odd, duck_odd):
    feed, messages = (read(spark, table_path(odd, name)) for read, name in ((read_feed_actions, "feed_actions"), (read_message_actions, "message_actions")))
    found = history.receiver_attributes(messages, history.user_attribute_history(feed, messages))
    assert set(messages.columns) < set(found.columns)
    assert_same_rows(found.select("user_id", "receiver_id", "time", "receiver_gender", "receiver_os", "receiver_city"), duck_odd, history.RECEIVER_ATTRIBUTES_SQL)


def test_influence_solves_its_equations(spark, logs):
    messages = logs[1]
    found = {r["user_id"]: r["influence"] for r in influence.messenger_influence(messages).collect()}
    place = {user: k for k, user in enumerate(found)}
    weights = np.zeros((len(place), len(place)))
    for r in messages.where("user_id <> receiver_id").groupBy("user_id", "receiver_id").count().collect():
        weights[place[r["receiver_id"]], place[r["user_id"]]] = r["count"]
    sent = weights.sum(axis=0)
    passed = np.where(sent > 0, weights / np.maximum(sent, 1), 1 / len(place))
    exact = np.linalg.solve(np.eye(len(place)) - 0.85 * passed, np.full(len(place), 0.15 / len(place)))
    assert np.abs(np.array([*found.values()]) / exact - 1).max() < 0.01
    assert influence.messenger_influence(messages.limit(0)).count() == 0
