"""Small hand-written logs that expose the report's edge cases.

The rows are made up for the tests: one user on two devices, a user who only receives,
an action other than view or like, the first and last instants of a day, the ends of the
trailing window, a day with likes but no views, and a message to oneself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

RUN_DATE = dt.date(2024, 1, 30)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def feed_row(user, time, action, gender, age, os, post=1, received=None):
    t = ts(time)
    return (user, post, action, t, gender, age, None, None, os, "organic", 0, received or t)


def message_row(user, receiver, time, gender, age, os, received=None):
    t = ts(time)
    return (user, receiver, t, gender, age, None, None, os, "organic", 0, received or t)


EDGE_FEED = [
    feed_row(1, "2024-01-29 00:00:00", "view", 0, 20, "iOS"),
    feed_row(1, "2024-01-29 10:00:00", "view", 0, 20, "iOS"),
    feed_row(1, "2024-01-29 23:59:59", "like", 0, 20, "iOS"),
    feed_row(2, "2024-01-29 09:00:00", "view", 1, 30, "Android"),
    feed_row(3, "2024-01-29 09:00:00", "share", 1, 20, "Android"),
    feed_row(1, "2024-01-30 00:00:00", "view", 0, 20, "iOS"),
    feed_row(2, "2024-01-22 00:00:00", "view", 1, 30, "Android"),
    feed_row(2, "2024-01-21 23:59:59", "view", 1, 30, "Android"),
    feed_row(2, "2024-01-25 12:00:00", "like", 1, 30, "Android"),
]

EDGE_MESSAGES = [
    message_row(1, 2, "2024-01-29 08:00:00", 0, 20, "iOS"),
    message_row(1, 2, "2024-01-29 08:05:00", 0, 20, "iOS"),
    message_row(1, 4, "2024-01-29 08:10:00", 0, 20, "Android"),
    message_row(4, 1, "2024-01-29 09:00:00", 1, 40, "iOS"),
    message_row(4, 4, "2024-01-29 09:10:00", 1, 40, "iOS"),
    message_row(5, 1, "2024-01-29 09:30:00", 0, 50, "Android"),
    message_row(2, 1, "2024-01-22 12:00:00", 1, 30, "Android"),
]


def edge_logs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    return (
        spark.createDataFrame(EDGE_FEED, FEED_SCHEMA),
        spark.createDataFrame(EDGE_MESSAGES, MESSAGE_SCHEMA),
    )
