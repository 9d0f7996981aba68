"""The report operators on the hand-written edge fixture, against hand-computed rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import activity, kpis, reports, slices
from fixtures import RUN_DATE, edge_logs, feed_row, message_row
from feedpulse.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

D = dt.date(2024, 1, 29)


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_user_activity_keeps_inner_message_match_and_device_split(spark):
    feed, messages = edge_logs(spark)
    got = rows(activity.user_activity(feed, messages, RUN_DATE), ["user_id", "os"])
    assert got == [
        (D, 1, 0, 20, "Android", 0, 0, 2, 1, 2, 1),
        (D, 1, 0, 20, "iOS", 2, 1, 2, 2, 2, 1),
        (D, 2, 1, 30, "Android", 1, 0, 0, 0, 0, 0),
        (D, 3, 1, 20, "Android", 0, 0, 0, 0, 0, 0),
        (D, 4, 1, 40, "iOS", 0, 0, 2, 2, 2, 2),
    ]


def test_dimension_report_edge_rows(spark):
    feed, messages = edge_logs(spark)
    got = rows(slices.dimension_report(feed, messages, RUN_DATE), ["dimension", "dimension_value"])
    assert got == [
        (D, "age", "20", 2, 1, 4, 3, 4, 2),
        (D, "age", "30", 1, 0, 0, 0, 0, 0),
        (D, "age", "40", 0, 0, 2, 2, 2, 2),
        (D, "gender", "0", 2, 1, 4, 3, 4, 2),
        (D, "gender", "1", 1, 0, 2, 2, 2, 2),
        (D, "os", "Android", 1, 0, 2, 1, 2, 1),
        (D, "os", "iOS", 2, 1, 4, 4, 4, 3),
    ]


def test_trend_window_includes_both_ends_and_null_ctr(spark):
    feed, messages = edge_logs(spark)
    got = rows(kpis.feed_kpis_trend(feed, RUN_DATE), ["day"])
    assert got == [
        (dt.date(2024, 1, 22), 1, 0, 1, 0.0),
        (dt.date(2024, 1, 25), 1, 1, 0, None),
        (D, 3, 1, 3, 1 / 3),
    ]
    m = rows(kpis.messenger_kpis_trend(messages, RUN_DATE), ["day"])
    assert [(r[0], r[1], r[2]) for r in m] == [(dt.date(2024, 1, 22), 1, 1), (D, 3, 6)]
    app = rows(kpis.app_kpis_trend(feed, messages, RUN_DATE), ["day"])
    assert [r[0] for r in app] == [dt.date(2024, 1, 22), D]


def test_yesterday_row_and_digests(spark):
    feed, messages = edge_logs(spark)
    y = kpis.feed_kpis_yesterday(feed, RUN_DATE)
    assert rows(y, ["day"]) == [(D, 3, 1, 3, 1 / 3)]
    text = reports.feed_digest(y).first()["text"]
    assert "2024-01-29" in text and "0.333333" in text
    assert text.index("2024-01-29") < text.index("0.333333")
    app = reports.app_digest(kpis.app_kpis_trend(feed, messages, RUN_DATE), RUN_DATE).first()
    assert (app["day"], app["feed_dau"], app["messenger_dau"], app["ctr"], app["messages"]) == (D, 3, 3, 0.33, 6)


def test_empty_yesterday(spark):
    feed, messages = edge_logs(spark)
    run = dt.date(2024, 1, 25)
    assert rows(kpis.feed_kpis_yesterday(feed, run), ["day"]) == [(dt.date(2024, 1, 24), 0, 0, 0, None)]
    assert slices.dimension_report(feed, messages, run).count() == 0
    assert reports.app_digest(kpis.app_kpis_trend(feed, messages, run), run).count() == 0
    text = reports.feed_digest(kpis.feed_kpis_yesterday(feed, run)).first()["text"]
    assert "n/a" in text


def test_null_os_is_its_own_value(spark):
    # Made-up rows: one user with no os in either log, who sends and receives.
    feed = spark.createDataFrame([feed_row(7, "2024-01-29 10:00:00", "view", 1, 33, None)], FEED_SCHEMA)
    messages = spark.createDataFrame(
        [message_row(7, 8, "2024-01-29 10:00:00", 1, 33, None),
         message_row(8, 7, "2024-01-29 11:00:00", 0, 44, "iOS")],
        MESSAGE_SCHEMA,
    )
    ua = rows(activity.user_activity(feed, messages, RUN_DATE).where(F.col("user_id") == 7), ["user_id"])
    assert ua == [(D, 7, 1, 33, None, 1, 0, 1, 1, 1, 1)]
    os_rows = rows(slices.slice_by_os(feed, messages, RUN_DATE), ["dimension_value"])
    assert os_rows[0][2] is None and os_rows[0][3] == 1


def test_ctr_rounds_half_to_even(spark):
    # 23 likes over 40 views is 0.575, which rounds to 0.57 on the double.
    day = "2024-01-29 12:00:00"
    feed = spark.createDataFrame(
        [feed_row(1, day, "like", 0, 20, "iOS")] * 23 + [feed_row(1, day, "view", 0, 20, "iOS")] * 40,
        FEED_SCHEMA,
    )
    messages = spark.createDataFrame([message_row(1, 2, day, 0, 20, "iOS")], MESSAGE_SCHEMA)
    row = reports.app_digest(kpis.app_kpis_trend(feed, messages, RUN_DATE), RUN_DATE).first()
    assert row["ctr"] == 0.57
    assert "0.57" in row["text"]


def test_chart_series_shapes(spark):
    feed, messages = edge_logs(spark)
    fs = reports.feed_chart_series(kpis.feed_kpis_trend(feed, RUN_DATE))
    assert fs.count() == 12
    assert {r["panel"] for r in fs.collect()} == {"dau", "ctr", "views", "likes"}
    aps = reports.app_chart_series(kpis.app_kpis_trend(feed, messages, RUN_DATE))
    assert aps.count() == 18
    panels = {(r["metric"], r["panel"]) for r in aps.collect()}
    assert ("sender_users", "dau") in panels and ("messages_per_user", "per_user") in panels


def test_yesterday_row_from_trend_equals_direct_row(spark):
    feed, _ = edge_logs(spark)
    for run in (RUN_DATE, dt.date(2024, 1, 25), dt.date(2024, 1, 26)):
        trend = kpis.feed_kpis_trend(feed, run)
        assert rows(kpis.yesterday_from_trend(trend, run), ["day"]) == rows(kpis.feed_kpis_yesterday(feed, run), ["day"])
