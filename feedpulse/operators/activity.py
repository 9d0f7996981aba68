"""Per-user daily activity: feed counters, messages sent and received, and their merge.

The functions with a ``run_date`` select the report day D = run_date - 1. The ``*_by_day``
forms take rows of any set of days and key everything by ``event_date``, so several days
can be computed in one pass without mixing: senders and receivers are matched within a day.

Semantics kept on purpose, because they decide the report's numbers:

- attribute tuples are compared as logged (NULL equals NULL, 'iOS' differs from 'IOS '),
  so a user on two devices has two rows;
- the messenger counters come from an inner match of a user's sent and received counts,
  so a user who only sent or only received carries zero message counters; received counts
  are keyed by user alone and repeat on each of the user's sent tuples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.functions.columns import (
    DateLike,
    days_of,
    event_day,
    flag,
    is_like,
    is_view,
    likes,
    views,
    yesterday,
)
from feedpulse.operators.joins import deal
from feedpulse.schemas import MEASURES, REPORT_DIMENSIONS

BASE_ATTRIBUTES: tuple[str, ...] = REPORT_DIMENSIONS


def _keys(attributes: Sequence[str]) -> list[str]:
    return ["event_date", "user_id", *attributes]


def with_event_date(df: DataFrame) -> DataFrame:
    """``df`` with its event day as ``event_date`` (kept when already present, as in a
    landed log, where it is the date part of ``time`` by construction)."""
    return df if "event_date" in df.columns else df.withColumn("event_date", event_day("time"))


def _count(weight: str | None):
    """Row count, or the sum of a count column for pre-aggregated rows."""
    return F.count(F.lit(1)) if weight is None else F.sum(weight).cast("long")


def feed_activity_by_day(feed: DataFrame, attributes: Sequence[str] = BASE_ATTRIBUTES) -> DataFrame:
    """Likes and views per (event_date, user_id, attributes); a tuple with only other
    actions still gets a row of zeros."""
    return (
        with_event_date(feed)
        .groupBy(*_keys(attributes))
        .agg(likes().alias("likes"), views().alias("views"))
    )


def messages_sent_by_day(
    messages: DataFrame, attributes: Sequence[str] = BASE_ATTRIBUTES, weight: str | None = None
) -> DataFrame:
    """Messages sent (every row, NULL receivers and self-messages included) and distinct
    non-NULL receivers per sender tuple and day. With ``weight``, each row stands for that
    many messages (rows already counted per sender tuple and receiver)."""
    return (
        with_event_date(messages)
        .groupBy(*_keys(attributes))
        .agg(
            _count(weight).alias("messages_sent"),
            F.count_distinct("receiver_id").alias("users_sent"),
        )
    )


def messages_received_by_day(messages: DataFrame, weight: str | None = None) -> DataFrame:
    """Messages received and distinct senders per receiver and day.

    A very popular receiver is a hot key, but Spark plans the distinct count as a first
    aggregation on (day, receiver, sender), which spreads it before the final one.
    """
    return (
        with_event_date(messages.where(F.col("receiver_id").isNotNull()))
        .groupBy("event_date", F.col("receiver_id").alias("user_id"))
        .agg(
            _count(weight).alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )


def message_activity_by_day(
    messages: DataFrame, attributes: Sequence[str] = BASE_ATTRIBUTES, weight: str | None = None
) -> DataFrame:
    """Sent counts matched with received counts of the same user and day (inner match).

    The same rows as joining ``messages_sent_by_day`` to ``messages_received_by_day`` on
    (event_date, user_id), from one read of the log: each message becomes a sent row,
    keyed by the sender and their attributes, and a received row keyed by the receiver.
    One aggregate counts both (its distinct counts spread a much-messaged account over
    its partners first); a window over each (day, user) - the user's few sender tuples
    and one received row - then puts the received counts beside every sender tuple and
    keeps users who did both.
    """
    m = with_event_date(messages)
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    no_attributes = [F.lit(None).cast(m.schema[a].dataType).alias(a) for a in attributes]
    roles = F.array(
        F.struct(
            F.lit(True).alias("_sent"), F.col("user_id").alias("_key"), *[F.col(a) for a in attributes],
            F.col("receiver_id").alias("_partner"), w.alias("_w"),
        ),
        F.struct(
            F.lit(False).alias("_sent"), F.col("receiver_id").alias("_key"), *no_attributes,
            F.col("user_id").alias("_partner"), w.alias("_w"),
        ),
    )
    rows = m.select("event_date", F.explode(roles).alias("_r")).select("event_date", "_r.*").where(F.col("_sent") | F.col("_key").isNotNull())
    counted = (
        deal(rows, "event_date", "_key", "_partner")
        .groupBy("event_date", "_key", "_sent", *attributes)
        .agg(F.sum("_w").cast("long").alias("_messages"), F.count_distinct("_partner").alias("_partners"))
    )
    per_user = Window.partitionBy("event_date", "_key")

    def received(c: str) -> Column:
        return F.max(F.when(~F.col("_sent"), F.col(c))).over(per_user)

    return (
        counted.select(
            "event_date", "_key", "_sent", *attributes, "_messages", "_partners",
            received("_messages").alias("messages_received"), received("_partners").alias("users_received"),
        )
        .where(F.col("_sent") & F.col("messages_received").isNotNull())
        .select(
            "event_date",
            F.col("_key").alias("user_id"),
            *attributes,
            "messages_received",
            F.col("_messages").alias("messages_sent"),
            "users_received",
            F.col("_partners").alias("users_sent"),
        )
    )


def activity_by_day(
    feed: DataFrame, messages: DataFrame, attributes: Sequence[str] = BASE_ATTRIBUTES
) -> DataFrame:
    """Feed and messenger counters side by side per user tuple and day.

    Equivalent to a full outer join of the two per-user tables on the key with NULL-safe
    matching and zeros for a missing side. Each side is unique on the key, so a union
    followed by one sum per key gives the same rows with one shuffle instead of two.
    """
    keys = _keys(attributes)
    zero = F.lit(0).cast("long")
    feed_side = feed_activity_by_day(feed, attributes).select(
        *keys,
        "views",
        "likes",
        *[zero.alias(m) for m in MEASURES[2:]],
    )
    message_side = message_activity_by_day(messages, attributes).select(
        *keys,
        zero.alias("views"),
        zero.alias("likes"),
        *MEASURES[2:],
    )
    return (
        feed_side.unionByName(message_side)
        .groupBy(*keys)
        .agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])
    )


def user_feed_activity(feed: DataFrame, run_date: DateLike) -> DataFrame:
    """Likes and views on D per user and attribute tuple."""
    day = yesterday(run_date)
    return feed_activity_by_day(days_of(feed, day)).select(
        *_keys(BASE_ATTRIBUTES), "likes", "views"
    )


def user_messages_sent(messages: DataFrame, run_date: DateLike) -> DataFrame:
    """Messages sent and distinct receivers on D per sender tuple."""
    day = yesterday(run_date)
    return messages_sent_by_day(days_of(messages, day))


def user_messages_received(messages: DataFrame, run_date: DateLike) -> DataFrame:
    """Messages received and distinct senders on D per receiver (known account or not)."""
    day = yesterday(run_date)
    return messages_received_by_day(days_of(messages, day))


def user_message_activity(messages: DataFrame, run_date: DateLike) -> DataFrame:
    """Messenger activity on D of users who both sent and received that day."""
    day = yesterday(run_date)
    return message_activity_by_day(days_of(messages, day))


def user_activity(feed: DataFrame, messages: DataFrame, run_date: DateLike) -> DataFrame:
    """One row per user tuple active on D, feed and messenger counters side by side."""
    day = yesterday(run_date)
    return activity_by_day(days_of(feed, day), days_of(messages, day))


def user_activity_complete(
    feed: DataFrame, messages: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Per (day, user) activity with complete messenger counts, attributes ignored.

    Unlike ``activity_by_day`` nobody is dropped: a user who only sent, only received or
    only used the feed still gets a row, with zeros for the rest.
    """
    f = days_of(feed, first_day, last_day)
    m = days_of(messages, first_day, last_day)
    day, one, zero = event_day("time").alias("day"), F.lit(1).cast("long"), F.lit(0).cast("long")
    columns = ("views", "likes", "messages_received", "messages_sent", "users_received", "users_sent")
    # Messages are counted per pair first, so a much-messaged account is spread over its partners.
    # Each pair then counts once for its sender and once for its (non-NULL) receiver.
    pairs = deal(m.select(day, "user_id", "receiver_id"), "day", "user_id", "receiver_id")
    pairs = pairs.groupBy("day", "user_id", "receiver_id").agg(F.count(one).alias("_n"))

    def role(user: str, partner: str, messages: str, users: str) -> Column:
        counted = {messages: F.col("_n"), users: F.col(partner).isNotNull().cast("long")}
        return F.struct(F.col(user).alias("user_id"), F.lit(user == "user_id").alias("_sent"), *[counted.get(c, zero).alias(c) for c in columns])

    roles = F.array(
        role("user_id", "receiver_id", "messages_sent", "users_sent"),
        role("receiver_id", "user_id", "messages_received", "users_received"),
    )
    message_side = pairs.select("day", F.explode(roles).alias("_r")).select("day", "_r.*").where(F.col("_sent") | F.col("user_id").isNotNull())
    feed_side = f.select(
        day, "user_id", flag(is_view()).cast("long").alias("views"), flag(is_like()).cast("long").alias("likes"), *[zero.alias(c) for c in columns[2:]]
    )
    return (
        feed_side.unionByName(message_side.drop("_sent"))
        .groupBy("day", "user_id")
        .agg(*[F.sum(c).cast("long").alias(c) for c in columns])
    )


# DuckDB statements over the raw tables (feed_actions, message_actions) that state what the
# operators above return; the tests compare both on the same data.


def activity_sql(where: str, attributes: Sequence[str] = BASE_ATTRIBUTES) -> dict[str, str]:
    """Per-user statements for the days selected by the SQL predicate ``where``."""
    attrs = ", ".join(attributes)
    feed = f"""
SELECT CAST(time AS DATE) AS event_date, user_id, {attrs},
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions WHERE {where}
GROUP BY ALL"""
    sent = f"""
SELECT CAST(time AS DATE) AS event_date, user_id, {attrs},
       count(*) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
FROM message_actions WHERE {where}
GROUP BY ALL"""
    received = f"""
SELECT CAST(time AS DATE) AS event_date, reciever_id AS user_id,
       count(*) AS messages_received, count(DISTINCT user_id) AS users_received
FROM message_actions WHERE {where} AND reciever_id IS NOT NULL
GROUP BY 1, 2"""
    s_attrs = ", ".join(f"s.{a}" for a in attributes)
    matched = f"""
WITH sent AS ({sent}), received AS ({received})
SELECT s.event_date, s.user_id, {s_attrs},
       r.messages_received, s.messages_sent, r.users_received, s.users_sent
FROM sent s JOIN received r ON s.event_date = r.event_date AND s.user_id = r.user_id"""
    key_cols = ", ".join(f"coalesce(f.{a}, m.{a}) AS {a}" for a in attributes)
    null_safe = " ".join(f"AND f.{a} IS NOT DISTINCT FROM m.{a}" for a in attributes)
    merged = f"""
WITH f AS ({feed}), m AS ({matched})
SELECT coalesce(f.event_date, m.event_date) AS event_date,
       coalesce(f.user_id, m.user_id) AS user_id, {key_cols},
       coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
       coalesce(m.messages_received, 0) AS messages_received,
       coalesce(m.messages_sent, 0) AS messages_sent,
       coalesce(m.users_received, 0) AS users_received,
       coalesce(m.users_sent, 0) AS users_sent
FROM f FULL OUTER JOIN m
  ON f.event_date = m.event_date AND f.user_id = m.user_id {null_safe}"""
    return {"feed": feed, "sent": sent, "received": received, "matched": matched, "merged": merged}


YESTERDAY_SQL = "CAST(time AS DATE) = ({run_date} - 1)"
RANGE_SQL = "CAST(time AS DATE) BETWEEN {first_day} AND {last_day}"

_YESTERDAY = activity_sql(YESTERDAY_SQL)

USER_FEED_ACTIVITY_SQL = _YESTERDAY["feed"]
USER_MESSAGES_SENT_SQL = _YESTERDAY["sent"]
USER_MESSAGES_RECEIVED_SQL = _YESTERDAY["received"]
USER_MESSAGE_ACTIVITY_SQL = _YESTERDAY["matched"]
USER_ACTIVITY_SQL = _YESTERDAY["merged"]

USER_ACTIVITY_COMPLETE_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS day, user_id,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN {first_day} AND {last_day}
  GROUP BY 1, 2),
s AS (
  SELECT CAST(time AS DATE) AS day, user_id, count(*) AS messages_sent,
         count(DISTINCT reciever_id) AS users_sent
  FROM message_actions WHERE CAST(time AS DATE) BETWEEN {first_day} AND {last_day}
  GROUP BY 1, 2),
r AS (
  SELECT CAST(time AS DATE) AS day, reciever_id AS user_id, count(*) AS messages_received,
         count(DISTINCT user_id) AS users_received
  FROM message_actions WHERE CAST(time AS DATE) BETWEEN {first_day} AND {last_day}
    AND reciever_id IS NOT NULL
  GROUP BY 1, 2),
k AS (SELECT day, user_id FROM f UNION SELECT day, user_id FROM s UNION SELECT day, user_id FROM r)
SELECT k.day, k.user_id,
       coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
       coalesce(r.messages_received, 0) AS messages_received,
       coalesce(s.messages_sent, 0) AS messages_sent,
       coalesce(r.users_received, 0) AS users_received,
       coalesce(s.users_sent, 0) AS users_sent
FROM k LEFT JOIN f USING (day, user_id) LEFT JOIN s USING (day, user_id)
LEFT JOIN r USING (day, user_id)
"""
