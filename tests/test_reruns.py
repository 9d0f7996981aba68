"""Jobs that run again after rows are gone, on logs of a few made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import messenger, sessions
from feedpulse.plans import jobs
from feedpulse.schemas import FEED_SCHEMA, message_schema
from feedpulse.sources.sql import read_options, sql_source
from feedpulse.streaming import catalog as streams

DAY = dt.date(2024, 2, 10)


def _feed(spark, path, days, hour=12):
    rows = [
        (user, 1, "view", dt.datetime.combine(day, dt.time(hour, 5 * user)), 0, 30, "A", "B", "iOS", "ads", 1, dt.datetime.combine(day, dt.time(hour + 1)))
        for day in days for user in (1, 2)
    ]
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(2).write.mode("overwrite").parquet(path)


def _messages(spark, path, rows=()):
    spark.createDataFrame(list(rows), message_schema("receiver_id")).write.mode("overwrite").parquet(path)


def test_a_day_without_events_loses_its_rows(spark, tmp_path):
    feed, messages, target = (str(tmp_path / n) for n in ("feed", "messages", "report"))
    before = DAY - dt.timedelta(days=1)
    _feed(spark, feed, [before, DAY])
    _messages(spark, messages)
    assert jobs.dimension_load_backfill(spark, feed, messages, before, DAY, target).count() > 0
    _feed(spark, feed, [before])
    assert jobs.daily_dimension_load(spark, feed, messages, DAY + dt.timedelta(days=1), target).count() == 0
    assert jobs.read_report_table(spark, target).select("event_date").distinct().collect() == [(before,)]


def test_a_mended_log_empties_the_quarantine(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    _feed(spark, feed, [DAY])
    bad = spark.read.parquet(feed).withColumn("user_id", F.lit(None).cast("long"))
    bad.write.parquet(str(tmp_path / "bad"))
    assert jobs.feed_actions_validate(spark, str(tmp_path / "bad"), out).count() == 2
    assert jobs.feed_actions_validate(spark, feed, out).count() == 0


def test_streams_read_tables_of_many_files(spark, tmp_path):
    _feed(spark, str(tmp_path / "feed_actions.parquet"), [DAY, DAY + dt.timedelta(days=1)])
    assert sorted(r["dau"] for r in streams.streaming_feed_kpis(spark, str(tmp_path)).collect()) == [2, 2]
    assert streams.streaming_dedup_ingest(spark, str(tmp_path)).count() == 4


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_the_session_zone(spark, tmp_path, zone):
    # 10 March 2024, 2:00 to 3:00, does not exist in New York.
    feed = str(tmp_path / "feed")
    _feed(spark, feed, [dt.date(2024, 3, 10)], hour=2)
    times = [dt.datetime(2024, 3, 10, 1, 59), dt.datetime(2024, 3, 10, 2, 20), dt.datetime(2024, 3, 10, 3, 20)]
    people = [(1, 2), (2, 1), (1, 2)]
    rows = [(a, b, t, 0, 30, "A", "B", "iOS", "ads", 1, t) for (a, b), t in zip(people, times)]
    messages = spark.createDataFrame(rows, message_schema("receiver_id"))

    def results():
        latency = messenger.message_reply_latency(messages).collect()
        return latency, sorted(sessions.feed_sessions(spark.read.parquet(feed)).drop("session_start", "session_end").collect())

    expected = results()
    assert expected[0][0]["mean_reply_seconds"] == (21 * 60 + 60 * 60) / 2
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert results() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_database_reads_can_be_split(spark):
    split = {"partitionColumn": "user_id", "lowerBound": "0", "upperBound": "9", "numPartitions": "3"}
    assert read_options("SELECT 1", "jdbc:x", split) == {"url": "jdbc:x", "dbtable": "(SELECT 1) AS source", **split}
    assert read_options("SELECT 1", "jdbc:x", {}) == {"url": "jdbc:x", "query": "SELECT 1"}
    with pytest.raises(ValueError):
        sql_source(spark, "SELECT :a", args={"a": 1}, jdbc_url="jdbc:x")
