"""Declared schemas of the inputs and of the report table, and the shared column lists."""

from __future__ import annotations

from pyspark.sql import types as T

# Per-user key of the nightly report: the day, the user and the attribute tuple seen on the rows.
KEYS = ("event_date", "user_id", "gender", "age", "os")

# Report measures, in the column order of the report table.
MEASURES = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

# Attributes repeated on every log row, in table order.
ATTRIBUTES = ("gender", "age", "country", "city", "os", "source", "exp_group")

# The three dimensions of the nightly report.
REPORT_DIMENSIONS = ("gender", "age", "os")

_ATTRIBUTE_FIELDS = [
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        *_ATTRIBUTE_FIELDS,
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)


def message_schema(receiver_column: str = "receiver_id") -> T.StructType:
    """Schema of the message log; the source spells the receiver column ``reciever_id``."""
    return T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField(receiver_column, T.LongType()),
            T.StructField("time", T.TimestampNTZType()),
            *_ATTRIBUTE_FIELDS,
            T.StructField("received_at", T.TimestampNTZType()),
        ]
    )


MESSAGE_SCHEMA = message_schema("receiver_id")

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        *_ATTRIBUTE_FIELDS,
        T.StructField("registered_at", T.TimestampNTZType()),
    ]
)

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("topic", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# The nightly report table: one row per (day, dimension, value), partitioned by event_date.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        *[T.StructField(m, T.LongType()) for m in MEASURES],
    ]
)

REPORT_COLUMNS = tuple(f.name for f in REPORT_SCHEMA.fields)
