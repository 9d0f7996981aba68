"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row,
top-k is limited before the shuffle, and the report reads each log in one pass."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from feedpulse.operators import activity, automation, contacts, drivers, events, experiments, forecast, influence, kpis, messenger, posts, quality, sessions, sketches, slices, users
from feedpulse.sources.logs import read_feed_actions, read_message_actions, read_posts, read_users, table_path

RUN = dt.date(2024, 2, 15)


@pytest.fixture(scope="module")
def logs(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return read_feed_actions(spark, table_path(d, "feed_actions")), read_message_actions(
        spark, table_path(d, "message_actions")
    )


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_day_filter_reaches_both_scans(logs):
    feed, messages = logs
    text = formatted(slices.dimension_report(feed, messages, RUN))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and all("GreaterThanOrEqual(time,2024-02-14T00:00)" in p for p in pushed)
    assert all("LessThan(time,2024-02-15T00:00)" in p for p in pushed)


def test_scan_reads_only_needed_columns(logs):
    feed, _ = logs
    text = formatted(kpis.feed_kpis_trend(feed, RUN))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", text)
    assert schemas == ["struct<user_id:bigint,action:string,time:timestamp_ntz>"]


def test_experiment_scan_reads_four_columns_of_the_range(logs):
    feed, _ = logs
    text = formatted(experiments.ab_test_ctr(feed, "2024-02-01", "2024-02-14", [(0, 1)]))
    assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", text)) == {
        "struct<user_id:bigint,action:string,time:timestamp_ntz,exp_group:int>"
    }
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", text)
    assert pushed and all("GreaterThanOrEqual(time,2024-02-01T00:00)" in p for p in pushed)


@pytest.mark.parametrize(
    "build",
    [
        lambda f, m, p, u: forecast.dau_forecast(f, m),
        lambda f, m, p, u: users.retention_cohorts(f),
        lambda f, m, p, u: users.retention_by_source(f),
        lambda f, m, p, u: sketches.feed_users_sketch_rollup(f),
        lambda f, m, p, u: posts.author_daily_engagement(f, p),
        lambda f, m, p, u: posts.post_topic_engagement(f, p),
        lambda f, m, p, u: posts.engagement_by_post_age(f, p),
        lambda f, m, p, u: users.dormant_users(u, f, m),
        lambda f, m, p, u: activity.user_activity(f, m, RUN),
        lambda f, m, p, u: activity.user_activity_complete(f, m, "2024-02-01", "2024-02-29"),
        lambda f, m, p, u: quality.late_rows_report_impact(f, m),
        lambda f, m, p, u: drivers.ctr_change_drivers(f, RUN),
        lambda f, m, p, u: events.app_events_clean(u, f, m),
    ],
)
def test_jobs_read_each_table_at_most_once(spark, logs, build):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df = build(*logs, read_posts(spark, table_path(d, "posts")), read_users(spark, table_path(d, "users")))
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    for table in ("feed_actions", "message_actions", "posts", "users"):
        assert final.count(f"{table}.parquet") <= 1, table


@pytest.mark.parametrize(
    "build",
    [
        lambda f: experiments.ab_test_ctr(f, "2024-02-01", "2024-02-14", [(0, 1), (0, 2)]),
        lambda f: experiments.aa_test_ctr(f, "2024-02-01", "2024-02-14", 1, 2, replicates=10),
    ],
)
def test_experiments_scan_the_log_once(logs, build):
    df = build(logs[0])
    df.collect()
    final = plan(df).split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1


@pytest.mark.parametrize(
    "build",
    [
        lambda f, m: slices.dimension_report(f, m, RUN),
        lambda f, m: activity.user_activity(f, m, RUN),
        lambda f, m: kpis.app_kpis_trend(f, m, RUN),
        lambda f, m: sessions.feed_sessions(f),
        lambda f, m: messenger.message_reply_latency(m),
    ],
)
def test_no_python_in_plans(logs, build):
    text = plan(build(*logs))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_report_reads_each_log_once_with_one_grouping_sets_pass(logs):
    feed, messages = logs
    text = formatted(slices.dimension_report(feed, messages, RUN))
    scans = re.findall(r"^\(\d+\) Scan parquet", text, re.M)
    expands = re.findall(r"^\(\d+\) Expand", text, re.M)
    # Each log once: sent and received counts come from one read of the message log.
    assert len(scans) == 2
    assert len(expands) == 1


def test_top_posts_limits_each_day_before_the_shuffle(logs):
    feed, _ = logs
    text = plan(posts.top_posts_daily(feed))
    assert "WindowGroupLimit" in text


def test_landed_log_prunes_partitions_and_gives_same_report(spark, logs, tmp_path):
    from feedpulse.plans import jobs

    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    feed_target, msg_target = str(tmp_path / "feed"), str(tmp_path / "msg")
    jobs.feed_actions_ingest(spark, table_path(d, "feed_actions"), feed_target)
    jobs.message_actions_ingest(spark, table_path(d, "message_actions"), msg_target)
    landed_feed = read_feed_actions(spark, feed_target)
    landed_msgs = read_message_actions(spark, msg_target)
    assert "event_date" in landed_feed.columns
    report = slices.dimension_report(landed_feed, landed_msgs, RUN)
    text = formatted(report)
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", text)
    assert filters and all("event_date" in f for f in filters)
    expected = slices.dimension_report(*logs, RUN)
    assert sorted(map(tuple, report.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.fixture
def large_tables(spark):
    """Joins as for tables that are too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_clean_events_travel_once(spark, logs, large_tables):
    users_ = read_users(spark, table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "users"))
    assert plan(events.app_events_clean(users_, *logs)).count("Exchange hashpartitioning") == 2  # one for each log


def test_pairs_of_accounts_with_common_contacts_travel_once(spark, logs, large_tables):
    users_ = read_users(spark, table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "users"))
    text = plan(contacts.contact_suggestions(logs[1], users_))
    assert re.search(r"Exchange hashpartitioning\(a#\d+L, b#\d+L, \d+\), REPARTITION_BY_COL", text)
    assert not re.search(r"Exchange hashpartitioning\(a#\d+L, b#\d+L, a_", text)


def test_influence_stays_in_the_partition_of_its_account(spark, logs):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    found = influence.messenger_influence(logs[1])
    assert found._jdf.queryExecution().executedPlan().outputPartitioning().toString().startswith("hashpartitioning(user_id")
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive


# Merged into a few partitions, narrow rows would fill the memory of one task.
KEEP_ALL_PARTITIONS = {
    "user_activity_complete": lambda feed, messages, _: activity.user_activity_complete(feed, messages, "2024-02-01", "2024-02-14"),
    "duplicate_rows_report": lambda feed, messages, _: quality.duplicate_rows_report(feed, messages),
    "author_daily_engagement": lambda feed, _, published: posts.author_daily_engagement(feed, published),
    "late_rows_report_impact": lambda feed, messages, _: quality.late_rows_report_impact(feed, messages),
    "automated_accounts": lambda feed, messages, _: automation.automated_accounts(feed, messages),
    "user_attribute_conflicts": lambda feed, messages, _: users.user_attribute_conflicts(feed, messages),
}


@pytest.mark.parametrize("job", KEEP_ALL_PARTITIONS)
def test_rows_are_dealt_to_all_partitions(spark, logs, job):
    published = read_posts(spark, table_path(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "posts"))
    assert "REPARTITION_BY_NUM" in plan(KEEP_ALL_PARTITIONS[job](*logs, published))
