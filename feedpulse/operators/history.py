"""Every user's attributes over time, as logged, and what they were at any event.

Rows are looked at within one user and hour first. Only rows where something changed, and one row
per hour, take part in what spans a user's whole history, so a user with a large share of the log
never fills a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.schemas import ATTRIBUTES

#: Of rows with the same time, the last one in this order counts.
ORDER = ("received_at", "os", "city", "gender", "age", "country", "source", "exp_group")


def _hour(time: str) -> Column:
    return F.date_trunc("hour", F.col(time))


def _changes(rows: DataFrame, *key: str) -> DataFrame:
    """Rows whose ``state`` differs from the one before in the same group, or that are the first."""
    before = F.lag(F.struct("state")).over(Window.partitionBy(*key).orderBy("time"))
    return rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before.state").eqNullSafe(F.col("state"))).drop("_before")


def user_attribute_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user and unbroken stretch of the same attributes: user_id, valid_from, valid_to
    (exclusive, NULL for the last one) and the attributes. Feed rows and sent messages count."""
    rows = feed.select("user_id", "time", *ORDER).unionByName(messages.select("user_id", "time", *ORDER)).where("user_id IS NOT NULL AND time IS NOT NULL")
    last = rows.groupBy("user_id", "time").agg(F.max(F.struct(*ORDER)).alias("_last"))
    states = last.select("user_id", "time", F.struct(*[F.col(f"_last.{a}").alias(a) for a in ATTRIBUTES]).alias("state"))
    changes = _changes(_changes(states.withColumn("_hour", _hour("time")), "user_id", "_hour"), "user_id")
    until = F.lead("time").over(Window.partitionBy("user_id").orderBy("time"))
    return changes.select("user_id", F.col("time").alias("valid_from"), until.alias("valid_to"), "state.*")


def receiver_attributes(messages: DataFrame, history: DataFrame) -> DataFrame:
    """Every message with its receiver's attributes at its time as ``receiver_<attribute>``, NULL
    where nothing is known of the receiver by then."""
    sent = messages.select(F.col("receiver_id").alias("_user"), F.col("time").alias("_time"), F.struct(*messages.columns).alias("_message"))
    known = history.select(F.col("user_id").alias("_user"), F.col("valid_from").alias("_time"), F.struct(*ATTRIBUTES).alias("_state"))

    # What a user starts each hour with: the last change in any hour before.
    ends = known.groupBy("_user", _hour("_time").alias("_hour")).agg(F.max_by("_state", "_time").alias("_end"))
    hours = ends.unionByName(sent.select("_user", _hour("_time").alias("_hour")).distinct(), allowMissingColumns=True)
    hours = hours.groupBy("_user", "_hour").agg(F.first("_end", ignorenulls=True).alias("_end"))
    before = Window.partitionBy("_user").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    starts = hours.select("_user", F.col("_hour").alias("_time"), F.last("_end", ignorenulls=True).over(before).alias("_state"))

    events = starts.withColumn("_kind", F.lit(0)).unionByName(known.withColumn("_kind", F.lit(1)), allowMissingColumns=True)
    events = events.unionByName(sent.withColumn("_kind", F.lit(2)), allowMissingColumns=True)
    so_far = Window.partitionBy("_user", _hour("_time")).orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where("_kind = 2")
    return found.select("_message.*", *[F.col(f"_state.{a}").alias(f"receiver_{a}") for a in ATTRIBUTES])


# DuckDB statements stating what the operators above return.

USER_ATTRIBUTE_HISTORY_SQL = """
WITH e AS (SELECT user_id, time, received_at, gender, age, country, city, os, source, exp_group FROM feed_actions
           UNION ALL SELECT user_id, time, received_at, gender, age, country, city, os, source, exp_group FROM message_actions),
l AS (SELECT *, row_number() OVER (PARTITION BY user_id, time ORDER BY received_at DESC NULLS LAST, os DESC NULLS LAST, city DESC NULLS LAST,
        gender DESC NULLS LAST, age DESC NULLS LAST, country DESC NULLS LAST, source DESC NULLS LAST, exp_group DESC NULLS LAST) AS n
      FROM e WHERE user_id IS NOT NULL AND time IS NOT NULL),
s AS (SELECT *, concat_ws('|', coalesce(gender::VARCHAR, '-'), coalesce(age::VARCHAR, '-'), coalesce(country, '--'), coalesce(city, '--'),
        coalesce(os, '--'), coalesce(source, '--'), coalesce(exp_group::VARCHAR, '-')) AS state FROM l WHERE n = 1),
c AS (SELECT *, lag(state) OVER (PARTITION BY user_id ORDER BY time) AS before FROM s)
SELECT user_id, time AS valid_from, lead(time) OVER (PARTITION BY user_id ORDER BY time) AS valid_to, gender, age, country, city, os, source, exp_group
FROM c WHERE before IS DISTINCT FROM state
"""

RECEIVER_ATTRIBUTES_SQL = f"""
WITH h AS ({USER_ATTRIBUTE_HISTORY_SQL})
SELECT m.user_id, m.reciever_id AS receiver_id, m.time, h.gender AS receiver_gender, h.os AS receiver_os, h.city AS receiver_city
FROM message_actions m ASOF LEFT JOIN h ON m.reciever_id = h.user_id AND m.time >= h.valid_from
"""
