"""Messenger graph views: pairs, mutual conversations, top receivers, replies, orphans.

The support account receives a large share of all messages, and any single pair could be
hot. Counting is partially aggregated before each shuffle, and the reply search never
joins a pair's messages with each other: it orders them within bounded time buckets and
looks one bucket ahead through a per-bucket summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.functions.columns import event_day, hour_start, ratio, wall_micros

DEFAULT_REPLY_WINDOW_HOURS = 24


def messenger_pair_counts(messages: DataFrame) -> DataFrame:
    """Messages per (day, sender, receiver) with first and last time; NULL receivers are
    ignored and self-messages form a pair with equal ids."""
    return (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(event_day("time").alias("day"), F.col("user_id").alias("sender_id"), "receiver_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def reciprocal_pairs(messages: DataFrame) -> DataFrame:
    """Unordered pairs of different users who wrote to each other on the same day.

    Each message is keyed by its unordered pair and summed per direction, so no self-join
    is needed.
    """
    low = F.least("user_id", "receiver_id")
    high = F.greatest("user_id", "receiver_id")
    up = F.col("user_id") < F.col("receiver_id")
    return (
        messages.where(F.col("receiver_id").isNotNull() & (F.col("user_id") != F.col("receiver_id")))
        .groupBy(event_day("time").alias("day"), low.alias("user_low"), high.alias("user_high"))
        .agg(F.count_if(up).alias("low_to_high"), F.count_if(~up).alias("high_to_low"))
        .where((F.col("low_to_high") > 0) & (F.col("high_to_low") > 0))
    )


def top_receivers_daily(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k receivers with the most messages each day, ties to the smaller id, with their
    distinct senders. The rank filter becomes a partial per-day limit before the shuffle."""
    per_receiver = (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy(event_day("time").alias("day"), "receiver_id")
        .agg(
            F.count(F.lit(1)).alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("messages_received"), F.asc("receiver_id"))
    )
    return (
        per_receiver.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "receiver_id",
                "messages_received", "users_received")
    )


def orphan_receivers(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Receivers that are not accounts in ``users``, with their traffic.

    Messages are reduced to one row per receiver before the anti join.
    """
    per_receiver = (
        messages.where(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("user_id").alias("senders"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    known = users.select(F.col("user_id").alias("receiver_id"))
    return per_receiver.join(known, "receiver_id", "left_anti")


def message_reply_latency(
    messages: DataFrame, window_hours: int = DEFAULT_REPLY_WINDOW_HOURS
) -> DataFrame:
    """Per day: eligible messages, those answered within the window, the reply rate and
    the mean reply delay in seconds.

    A message a -> b at t is answered by the earliest b -> a message with time in
    (t, t + window]. Messages are grouped by unordered pair and hour bucket; inside a
    bucket a window over time finds the next message of the other direction, and a
    per-(pair, direction, bucket) summary gives the first such message in any later
    bucket. Neither step pairs messages with each other, and no task holds more than one
    pair-hour of rows.
    """
    window_micros = F.lit(int(window_hours) * 3_600_000_000)
    low = F.least("user_id", "receiver_id")
    high = F.greatest("user_id", "receiver_id")
    rows = messages.where(
        F.col("receiver_id").isNotNull() & (F.col("user_id") != F.col("receiver_id"))
    ).select(
        low.alias("_lo"),
        high.alias("_hi"),
        (F.col("user_id") < F.col("receiver_id")).alias("_up"),
        "time",
        hour_start("time").alias("_bucket"),
        wall_micros("time").alias("_t"),
    )
    # Next message of each direction strictly after this one, within the same bucket.
    # Latest first, so that each frame grows from the one before instead of being read anew.
    after = (
        Window.partitionBy("_lo", "_hi", "_bucket")
        .orderBy(F.desc("_t"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    nexts = rows.withColumn("_next_up", F.min(F.when(F.col("_up"), F.col("time"))).over(after)).withColumn(
        "_next_down", F.min(F.when(~F.col("_up"), F.col("time"))).over(after)
    )
    # First message of each direction in any later bucket of the pair.
    firsts = rows.groupBy("_lo", "_hi", "_bucket").agg(
        F.min(F.when(F.col("_up"), F.col("time"))).alias("_first_up"),
        F.min(F.when(~F.col("_up"), F.col("time"))).alias("_first_down"),
    )
    later = Window.partitionBy("_lo", "_hi").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = firsts.select(
        "_lo",
        "_hi",
        "_bucket",
        F.min("_first_up").over(later).alias("_later_up"),
        F.min("_first_down").over(later).alias("_later_down"),
    )
    judged = nexts.join(ahead, ["_lo", "_hi", "_bucket"], "left")
    in_bucket = F.when(F.col("_up"), F.col("_next_down")).otherwise(F.col("_next_up"))
    later_reply = F.when(F.col("_up"), F.col("_later_down")).otherwise(F.col("_later_up"))
    reply = F.coalesce(in_bucket, later_reply)
    delay = wall_micros(reply) - wall_micros("time")
    answered = reply.isNotNull() & (delay <= window_micros)
    return (
        judged.select(event_day("time").alias("day"), answered.alias("_ok"), delay.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("_ok").alias("replied"),
            F.avg(F.when(F.col("_ok"), F.col("_delay") / F.lit(1_000_000.0))).alias("mean_reply_seconds"),
        )
        .select("day", "messages", "replied", ratio("replied", "messages").alias("reply_rate"),
                "mean_reply_seconds")
    )


# DuckDB statements stating what the operators above return.

MESSENGER_PAIR_COUNTS_SQL = """
SELECT CAST(time AS DATE) AS day, user_id AS sender_id, reciever_id AS receiver_id,
       count(*) AS messages, min(time) AS first_time, max(time) AS last_time
FROM message_actions WHERE reciever_id IS NOT NULL GROUP BY 1, 2, 3
"""

RECIPROCAL_PAIRS_SQL = """
SELECT CAST(time AS DATE) AS day, least(user_id, reciever_id) AS user_low,
       greatest(user_id, reciever_id) AS user_high,
       count(*) FILTER (WHERE user_id < reciever_id) AS low_to_high,
       count(*) FILTER (WHERE user_id > reciever_id) AS high_to_low
FROM message_actions WHERE reciever_id IS NOT NULL AND user_id <> reciever_id
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE user_id < reciever_id) > 0
   AND count(*) FILTER (WHERE user_id > reciever_id) > 0
"""

TOP_RECEIVERS_DAILY_SQL = """
WITH r AS (SELECT CAST(time AS DATE) AS day, reciever_id AS receiver_id,
                  count(*) AS messages_received, count(DISTINCT user_id) AS users_received
           FROM message_actions WHERE reciever_id IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY messages_received DESC, receiver_id) AS rank
      FROM r)
SELECT day, CAST(rank AS INTEGER) AS rank, receiver_id, messages_received, users_received
FROM k WHERE rank <= {k}
"""

ORPHAN_RECEIVERS_SQL = """
SELECT reciever_id AS receiver_id, count(*) AS messages, count(DISTINCT user_id) AS senders,
       min(time) AS first_time, max(time) AS last_time
FROM message_actions
WHERE reciever_id IS NOT NULL AND reciever_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY 1
"""

MESSAGE_REPLY_LATENCY_SQL = """
WITH e AS (SELECT user_id AS a, reciever_id AS b, time AS t FROM message_actions
           WHERE reciever_id IS NOT NULL AND user_id <> reciever_id),
r AS (SELECT e.t, (SELECT min(x.time) FROM message_actions x
                   WHERE x.user_id = e.b AND x.reciever_id = e.a AND x.time > e.t
                     AND x.time <= e.t + INTERVAL ({window_hours}) HOUR) AS reply
      FROM e)
SELECT CAST(t AS DATE) AS day, count(*) AS messages, count(reply) AS replied,
       CAST(count(reply) AS DOUBLE) / count(*) AS reply_rate,
       avg(date_diff('microsecond', t, reply) / 1000000.0) AS mean_reply_seconds
FROM r GROUP BY 1
"""
