"""Feed sessions: a user's actions split wherever the gap to the previous one exceeds a
limit (30 minutes by default).

A plain ``lag`` over each user's rows would put all of a user's events in one task; the
scripted account alone holds 2% of the feed, and one account could hold a third of it.
Sessions are therefore built in two levels:

1. rows are split by (user, hour bucket) and sessionized inside each bucket, giving
   *fragments* (start, end and counts) - buckets are bounded in time, so no task holds
   more than one user-hour of events;
2. fragments of a user are ordered by start and chained again with the same rule. A
   fragment joins the previous one when it starts at most ``gap`` after that one ends.

Fragments of one bucket are already more than ``gap`` apart, and buckets do not overlap,
so step 2 only merges sessions that cross a bucket boundary - midnight included - and
returns exactly the sessions of the one-level definition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.functions.columns import event_day, flag, hour_start, is_like, is_view, wall_micros
from feedpulse.operators.joins import deal

DEFAULT_GAP_MINUTES = 30
BUCKET = "1 hour"


def feed_sessions(feed: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """One row per session: user_id, session_start, session_end, actions, views, likes."""
    gap = F.lit(int(gap_minutes) * 60_000_000)
    rows = feed.where(F.col("time").isNotNull()).select(
        "user_id",
        "time",
        hour_start("time").alias("_bucket"),
        wall_micros("time").alias("_t"),
        flag(is_view()).alias("_view"),
        flag(is_like()).alias("_like"),
    )
    # Tie-proof chaining: a row's break depends only on the latest strictly earlier time,
    # and the running count uses a range frame, so equal times always share a fragment.
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("_t")
    prev = F.max("_t").over(in_bucket.rangeBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.col("_t") - prev > gap).cast("int"), F.lit(1))
    fragments = (
        deal(rows, "user_id", "_bucket")
        .withColumn("_start", starts)
        .withColumn("_frag", F.sum("_start").over(in_bucket.rangeBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "_bucket", "_frag")
        .agg(
            F.min("time").alias("_s"),
            F.max("time").alias("_e"),
            F.count(F.lit(1)).alias("_n"),
            F.sum("_view").alias("_v"),
            F.sum("_like").alias("_l"),
        )
    )
    by_user = Window.partitionBy("user_id").orderBy("_s")
    prev_end = F.lag("_e").over(by_user)
    new_session = F.coalesce((wall_micros("_s") - wall_micros(prev_end) > gap).cast("int"), F.lit(1))
    return (
        deal(fragments, "user_id")
        .withColumn("_new", new_session)
        .withColumn("_session", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("user_id", "_session")
        .agg(
            F.min("_s").alias("session_start"),
            F.max("_e").alias("session_end"),
            F.sum("_n").cast("long").alias("actions"),
            F.sum("_v").cast("long").alias("views"),
            F.sum("_l").cast("long").alias("likes"),
        )
        .select("user_id", "session_start", "session_end", "actions", "views", "likes")
    )


def session_stats_daily(feed: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Per day of session start: sessions, users, mean actions and mean length in seconds."""
    sessions = feed_sessions(feed, gap_minutes)
    seconds = (wall_micros("session_end") - wall_micros("session_start")) / F.lit(1_000_000.0)
    return sessions.groupBy(event_day("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("actions").alias("mean_actions"),
        F.avg(seconds).alias("mean_seconds"),
    )


# DuckDB statements stating the one-level definition, which the two-level plan must match.

FEED_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT user_id, time FROM feed_actions WHERE time IS NOT NULL),
g AS (SELECT user_id, time,
             CASE WHEN lag(time) OVER w IS NULL
                    OR time - lag(time) OVER w > INTERVAL ({gap_minutes}) MINUTE
                  THEN 1 ELSE 0 END AS new_session
      FROM t WINDOW w AS (PARTITION BY user_id ORDER BY time)),
s AS (SELECT user_id, time,
             sum(new_session) OVER (PARTITION BY user_id ORDER BY time) AS session
      FROM g)
SELECT f.user_id, min(f.time) AS session_start, max(f.time) AS session_end, count(*) AS actions,
       count(*) FILTER (WHERE f.action = 'view') AS views,
       count(*) FILTER (WHERE f.action = 'like') AS likes
FROM feed_actions f JOIN s ON f.user_id = s.user_id AND f.time = s.time
GROUP BY f.user_id, s.session
"""

SESSION_STATS_DAILY_SQL = f"""
WITH x AS ({FEED_SESSIONS_SQL})
SELECT CAST(session_start AS DATE) AS day, count(*) AS sessions,
       count(DISTINCT user_id) AS users, avg(actions) AS mean_actions,
       avg(date_diff('microsecond', session_start, session_end) / 1000000.0) AS mean_seconds
FROM x GROUP BY 1
"""
