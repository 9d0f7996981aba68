"""Daily and hourly KPIs of the feed and the messenger.

Definitions used throughout:

- feed DAU counts distinct users with any feed row, whatever the action;
- likes and views count rows whose action is exactly 'like' or 'view', repeats included;
- CTR is total likes over total views (it can exceed 1), NULL when there are no views;
- messenger DAU counts distinct senders; receiving does not make a user active;
- a trailing window of ``days`` covers run_date - days .. run_date - 1, both included.

Days without events have no row unless a function says it fills a calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.functions.columns import (
    DateLike,
    as_date,
    days_of,
    event_day,
    hour_start,
    likes,
    ratio,
    views,
    yesterday,
)
from feedpulse.schemas import REPORT_DIMENSIONS

DEFAULT_DAYS = 8

# Order of the six headline metrics in the comparison and alerting reports.
HEADLINE_METRICS = ("feed_dau", "likes", "views", "ctr", "messenger_dau", "messages")


def trailing_window(run_date: DateLike, days: int = DEFAULT_DAYS) -> tuple[dt.date, dt.date]:
    """First and last day of the window that ends the day before run_date."""
    run = as_date(run_date)
    return run - dt.timedelta(days=days), run - dt.timedelta(days=1)


def _feed_aggs(users_name: str = "dau") -> list[Column]:
    return [
        F.count_distinct("user_id").alias(users_name),
        likes().alias("likes"),
        views().alias("views"),
    ]


def daily_feed_kpis(feed: DataFrame) -> DataFrame:
    """day, dau, likes, views, ctr for every day present in ``feed``."""
    return (
        feed.groupBy(event_day("time").alias("day"))
        .agg(*_feed_aggs())
        .withColumn("ctr", ratio("likes", "views"))
    )


def daily_messenger_kpis(messages: DataFrame) -> DataFrame:
    """day, sender_users, messages, messages_per_user for every day present."""
    return (
        messages.groupBy(event_day("time").alias("day"))
        .agg(F.count_distinct("user_id").alias("sender_users"), F.count(F.lit(1)).alias("messages"))
        .withColumn("messages_per_user", ratio("messages", "sender_users"))
    )


def feed_kpis_yesterday(feed: DataFrame, run_date: DateLike) -> DataFrame:
    """Exactly one row for D, zero counts and a NULL CTR when D has no feed rows."""
    day = yesterday(run_date)
    return (
        days_of(feed, day)
        .agg(*_feed_aggs())
        .select(
            F.lit(day).alias("day"),
            "dau",
            "likes",
            "views",
            ratio("likes", "views").alias("ctr"),
        )
    )


def yesterday_from_trend(trend: DataFrame, run_date: DateLike) -> DataFrame:
    """feed_kpis_yesterday's row taken from a trend that covers D: D's row, or zeros."""
    day = yesterday(run_date)
    return (
        calendar(trend.sparkSession, day, day)
        .join(trend.where(F.col("day") == F.lit(day)), "day", "left")
        .select(
            "day",
            F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
            F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
            F.coalesce("views", F.lit(0)).cast("long").alias("views"),
            "ctr",
        )
    )


def feed_kpis_trend(feed: DataFrame, run_date: DateLike, days: int = DEFAULT_DAYS) -> DataFrame:
    first, last = trailing_window(run_date, days)
    return daily_feed_kpis(days_of(feed, first, last)).select(
        "day", "dau", "likes", "views", "ctr"
    )


def feed_engagement_trend(
    feed: DataFrame, run_date: DateLike, days: int = DEFAULT_DAYS
) -> DataFrame:
    first, last = trailing_window(run_date, days)
    return (
        days_of(feed, first, last)
        .groupBy(event_day("time").alias("day"))
        .agg(*_feed_aggs("users"))
        .select(
            "day",
            "users",
            "likes",
            "views",
            ratio("likes", "users").alias("likes_per_user"),
            ratio("views", "users").alias("views_per_user"),
            ratio("likes", "views").alias("ctr"),
        )
    )


def messenger_kpis_trend(
    messages: DataFrame, run_date: DateLike, days: int = DEFAULT_DAYS
) -> DataFrame:
    first, last = trailing_window(run_date, days)
    return daily_messenger_kpis(days_of(messages, first, last))


def app_kpis_trend(
    feed: DataFrame, messages: DataFrame, run_date: DateLike, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Both daily series side by side; a day missing on either side is dropped."""
    return feed_engagement_trend(feed, run_date, days).join(
        messenger_kpis_trend(messages, run_date, days), "day", "inner"
    )


def kpi_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Every day present in either log, with zeros for the missing product.

    Both per-day tables are unique on day, so a union and one sum per day replace a full
    outer join.
    """
    zero = F.lit(0).cast("long")
    feed_side = (
        feed.groupBy(event_day("time").alias("day"))
        .agg(*_feed_aggs("users"))
        .select("day", "users", "likes", "views", zero.alias("sender_users"), zero.alias("messages"))
    )
    message_side = messages.groupBy(event_day("time").alias("day")).agg(
        zero.alias("users"),
        zero.alias("likes"),
        zero.alias("views"),
        F.count_distinct("user_id").alias("sender_users"),
        F.count(F.lit(1)).alias("messages"),
    )
    cols = ("users", "likes", "views", "sender_users", "messages")
    return (
        feed_side.unionByName(message_side)
        .groupBy("day")
        .agg(*[F.sum(c).cast("long").alias(c) for c in cols])
        .select(
            "day",
            "users",
            "likes",
            "views",
            ratio("likes", "users").alias("likes_per_user"),
            ratio("views", "users").alias("views_per_user"),
            ratio("likes", "views").alias("ctr"),
            "sender_users",
            "messages",
            ratio("messages", "sender_users").alias("messages_per_user"),
        )
    )


def hourly_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per hour (time truncated to the hour) with rows in either log."""
    zero = F.lit(0).cast("long")
    hour = hour_start("time").alias("hour")
    feed_side = (
        feed.groupBy(hour)
        .agg(*_feed_aggs("feed_users"))
        .select("hour", "feed_users", "likes", "views", zero.alias("sender_users"), zero.alias("messages"))
    )
    message_side = messages.groupBy(hour).agg(
        zero.alias("feed_users"),
        zero.alias("likes"),
        zero.alias("views"),
        F.count_distinct("user_id").alias("sender_users"),
        F.count(F.lit(1)).alias("messages"),
    )
    cols = ("feed_users", "likes", "views", "sender_users", "messages")
    return (
        feed_side.unionByName(message_side)
        .groupBy("hour")
        .agg(*[F.sum(c).cast("long").alias(c) for c in cols])
        .select(
            "hour",
            "feed_users",
            "likes",
            "views",
            ratio("likes", "views").alias("ctr"),
            "sender_users",
            "messages",
        )
    )


def _by_dimension(df: DataFrame, aggs: list[Column], dimensions) -> DataFrame:
    dims = list(dimensions)
    grouped = (
        df.withColumn("day", event_day("time"))
        .groupingSets([["day", d] for d in dims], "day", *dims)
        .agg(*aggs, *[F.grouping(d).alias(f"_g_{d}") for d in dims])
    )
    dimension = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.lit(d)) for d in dims])
    value = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.col(d).cast("string")) for d in dims])
    return grouped.withColumn("dimension", dimension).withColumn("dimension_value", value)


def feed_kpis_by_dimension(
    feed: DataFrame, run_date: DateLike, days: int = DEFAULT_DAYS, dimensions=REPORT_DIMENSIONS
) -> DataFrame:
    """Trailing-window feed KPIs per day and dimension value; a user on two devices counts
    under both values."""
    first, last = trailing_window(run_date, days)
    return _by_dimension(days_of(feed, first, last), _feed_aggs(), dimensions).select(
        "day", "dimension", "dimension_value", "dau", "likes", "views",
        ratio("likes", "views").alias("ctr"),
    )


def messenger_kpis_by_dimension(
    messages: DataFrame, run_date: DateLike, days: int = DEFAULT_DAYS, dimensions=REPORT_DIMENSIONS
) -> DataFrame:
    """Trailing-window messenger KPIs per day and sender dimension value."""
    first, last = trailing_window(run_date, days)
    aggs = [F.count_distinct("user_id").alias("sender_users"), F.count(F.lit(1)).alias("messages")]
    return _by_dimension(days_of(messages, first, last), aggs, dimensions).select(
        "day", "dimension", "dimension_value", "sender_users", "messages",
        ratio("messages", "sender_users").alias("messages_per_user"),
    )


ROUNDING = 1e-12  # relative error up to which a mean equals the values that it is of


def calendar(spark, first_day: DateLike, last_day: DateLike) -> DataFrame:
    """One row per calendar day in [first_day, last_day]."""
    first, last = as_date(first_day), as_date(last_day)
    n = (last - first).days + 1
    return spark.range(0, max(n, 0), numPartitions=1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )


def headline_metrics(
    feed: DataFrame, messages: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """The six headline metrics for every calendar day of a range, as (day, metric, value).

    Empty days have zero counts and a NULL CTR.
    """
    f = daily_feed_kpis(days_of(feed, first_day, last_day))
    m = daily_messenger_kpis(days_of(messages, first_day, last_day))
    days = calendar(feed.sparkSession, first_day, last_day)
    wide = days.join(f, "day", "left").join(m, "day", "left").select(
        "day",
        F.coalesce("dau", F.lit(0)).cast("double").alias("feed_dau"),
        F.coalesce("likes", F.lit(0)).cast("double").alias("likes"),
        F.coalesce("views", F.lit(0)).cast("double").alias("views"),
        ratio("likes", "views").alias("ctr"),
        F.coalesce("sender_users", F.lit(0)).cast("double").alias("messenger_dau"),
        F.coalesce("messages", F.lit(0)).cast("double").alias("messages"),
    )
    return wide.unpivot("day", list(HEADLINE_METRICS), "metric", "value")


def kpi_period_change(feed: DataFrame, messages: DataFrame, run_date: DateLike) -> DataFrame:
    """The six headline metrics on D against D-1 and D-7, with relative changes."""
    day = yesterday(run_date)
    prev_day, prev_week = day - dt.timedelta(days=1), day - dt.timedelta(days=7)
    long = headline_metrics(feed, messages, prev_week, day).where(
        F.col("day").isin(day, prev_day, prev_week)
    )

    def at(d: dt.date) -> Column:
        return F.max(F.when(F.col("day") == F.lit(d), F.col("value")))

    order = F.array_position(F.array(*[F.lit(m) for m in HEADLINE_METRICS]), F.col("metric"))
    return (
        long.groupBy("metric")
        .agg(at(day).alias("value"), at(prev_day).alias("value_prev_day"),
             at(prev_week).alias("value_prev_week"))
        .select(
            "metric",
            "value",
            "value_prev_day",
            "value_prev_week",
            F.try_divide(F.col("value") - F.col("value_prev_day"), F.col("value_prev_day")).alias("change_day"),
            F.try_divide(F.col("value") - F.col("value_prev_week"), F.col("value_prev_week")).alias("change_week"),
        )
        .orderBy(order)
    )


def kpi_anomaly_flags(
    feed: DataFrame,
    messages: DataFrame,
    first_day: DateLike,
    last_day: DateLike,
    k: float = 3.0,
) -> DataFrame:
    """Flag (day, metric) values more than k population standard deviations from the
    mean of the seven days before; the baseline needs three non-NULL values.

    A mean of equal values can differ from them by a rounding error, which is no departure."""
    first = as_date(first_day)
    long = headline_metrics(feed, messages, first - dt.timedelta(days=7), last_day)
    w = Window.partitionBy("metric").orderBy("day").rowsBetween(-7, -1)
    enough = F.count("value").over(w) >= 3
    mean = F.when(enough, F.avg("value").over(w))
    std = F.when(enough, F.stddev_pop("value").over(w))
    flagged = long.select("day", "metric", "value", mean.alias("baseline_mean"), std.alias("baseline_std"))
    departure = F.abs(F.col("value") - F.col("baseline_mean"))
    is_anomaly = (
        F.col("value").isNotNull()
        & F.col("baseline_mean").isNotNull()
        & (departure > F.lit(float(k)) * F.col("baseline_std"))
        & (departure > ROUNDING * F.abs("baseline_mean"))
    )
    return flagged.where(F.col("day") >= F.lit(first)).select(
        "day", "metric", "value", "baseline_mean", "baseline_std",
        F.coalesce(is_anomaly, F.lit(False)).alias("is_anomaly"),
    )


def weekly_kpis(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per ISO week (starting Monday) of either log: distinct feed users and senders over
    the week - not summed daily counts - with likes, views, CTR and messages."""
    week = F.to_date(F.date_trunc("week", F.col("time"))).alias("week_start")
    zero = F.lit(0).cast("long")
    feed_side = feed.groupBy(week).agg(*_feed_aggs("feed_users")).select(
        "week_start", "feed_users", "likes", "views", zero.alias("sender_users"), zero.alias("messages")
    )
    message_side = messages.groupBy(week).agg(
        zero.alias("feed_users"),
        zero.alias("likes"),
        zero.alias("views"),
        F.count_distinct("user_id").alias("sender_users"),
        F.count(F.lit(1)).alias("messages"),
    )
    cols = ("feed_users", "likes", "views", "sender_users", "messages")
    return (
        feed_side.unionByName(message_side)
        .groupBy("week_start")
        .agg(*[F.sum(c).cast("long").alias(c) for c in cols])
        .select(
            "week_start", "feed_users", "likes", "views", ratio("likes", "views").alias("ctr"),
            "sender_users", "messages",
        )
    )


def exp_group_feed_kpis(feed: DataFrame, run_date: DateLike, days: int = DEFAULT_DAYS) -> DataFrame:
    """Trailing-window feed KPIs per day and experiment bucket, with the mean and variance
    of per-user CTR over users who viewed - the inputs of an A/B comparison."""
    first, last = trailing_window(run_date, days)
    per_user = (
        days_of(feed, first, last)
        .groupBy(event_day("time").alias("day"), "exp_group", "user_id")
        .agg(likes().alias("likes"), views().alias("views"))
        .withColumn("_ctr", ratio("likes", "views"))
    )
    return per_user.groupBy("day", "exp_group").agg(
        F.count(F.lit(1)).alias("dau"),
        F.sum("likes").cast("long").alias("likes"),
        F.sum("views").cast("long").alias("views"),
        F.count("_ctr").alias("users_with_views"),
        F.avg("_ctr").alias("user_ctr_mean"),
        F.var_samp("_ctr").alias("user_ctr_var"),
    ).withColumn("ctr", ratio("likes", "views"))


# DuckDB statements stating what the operators above return.


def unpivot_sql(table: str, ids, columns, name: str, value: str) -> str:
    """A DuckDB UNION ALL that turns ``columns`` of ``table`` into (name, value) rows."""
    keep = ", ".join(ids)
    return "\nUNION ALL\n".join(
        f"SELECT {keep}, '{c}' AS {name}, {c} AS {value} FROM {table}" for c in columns
    )


_LIKES = "count(*) FILTER (WHERE action = 'like')"
_VIEWS = "count(*) FILTER (WHERE action = 'view')"
_WINDOW = "CAST(time AS DATE) BETWEEN {run_date} - {days} AND {run_date} - 1"

FEED_KPIS_YESTERDAY_SQL = f"""
SELECT {{run_date}} - 1 AS day, count(DISTINCT user_id) AS dau,
       {_LIKES} AS likes, {_VIEWS} AS views,
       CAST({_LIKES} AS DOUBLE) / nullif({_VIEWS}, 0) AS ctr
FROM feed_actions WHERE CAST(time AS DATE) = {{run_date}} - 1
"""

FEED_KPIS_TREND_SQL = f"""
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau,
       {_LIKES} AS likes, {_VIEWS} AS views,
       CAST({_LIKES} AS DOUBLE) / nullif({_VIEWS}, 0) AS ctr
FROM feed_actions WHERE {_WINDOW}
GROUP BY 1
"""

FEED_ENGAGEMENT_TREND_SQL = f"""
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS users,
       {_LIKES} AS likes, {_VIEWS} AS views,
       CAST({_LIKES} AS DOUBLE) / count(DISTINCT user_id) AS likes_per_user,
       CAST({_VIEWS} AS DOUBLE) / count(DISTINCT user_id) AS views_per_user,
       CAST({_LIKES} AS DOUBLE) / nullif({_VIEWS}, 0) AS ctr
FROM feed_actions WHERE {_WINDOW}
GROUP BY 1
"""

MESSENGER_KPIS_TREND_SQL = f"""
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS sender_users,
       count(*) AS messages,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS messages_per_user
FROM message_actions WHERE {_WINDOW}
GROUP BY 1
"""

APP_KPIS_TREND_SQL = f"""
SELECT f.*, m.sender_users, m.messages, m.messages_per_user
FROM ({FEED_ENGAGEMENT_TREND_SQL}) f JOIN ({MESSENGER_KPIS_TREND_SQL}) m USING (day)
"""

KPI_HISTORY_SQL = f"""
WITH f AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS users,
                  {_LIKES} AS likes, {_VIEWS} AS views
           FROM feed_actions GROUP BY 1),
m AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS sender_users,
             count(*) AS messages
      FROM message_actions GROUP BY 1)
SELECT coalesce(f.day, m.day) AS day,
       coalesce(users, 0) AS users, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
       CAST(likes AS DOUBLE) / nullif(users, 0) AS likes_per_user,
       CAST(views AS DOUBLE) / nullif(users, 0) AS views_per_user,
       CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr,
       coalesce(sender_users, 0) AS sender_users, coalesce(messages, 0) AS messages,
       CAST(messages AS DOUBLE) / nullif(sender_users, 0) AS messages_per_user
FROM f FULL OUTER JOIN m ON f.day = m.day
"""

HOURLY_KPIS_SQL = f"""
WITH f AS (SELECT date_trunc('hour', time) AS hour, count(DISTINCT user_id) AS feed_users,
                  {_LIKES} AS likes, {_VIEWS} AS views
           FROM feed_actions GROUP BY 1),
m AS (SELECT date_trunc('hour', time) AS hour, count(DISTINCT user_id) AS sender_users,
             count(*) AS messages
      FROM message_actions GROUP BY 1)
SELECT CAST(coalesce(f.hour, m.hour) AS TIMESTAMP) AS hour,
       coalesce(feed_users, 0) AS feed_users, coalesce(likes, 0) AS likes,
       coalesce(views, 0) AS views, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr,
       coalesce(sender_users, 0) AS sender_users, coalesce(messages, 0) AS messages
FROM f FULL OUTER JOIN m ON f.hour = m.hour
"""

FEED_KPIS_BY_DIMENSION_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST(time AS DATE) AS day, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value,
       count(DISTINCT user_id) AS dau, {_LIKES} AS likes, {_VIEWS} AS views,
       CAST({_LIKES} AS DOUBLE) / nullif({_VIEWS}, 0) AS ctr
FROM feed_actions WHERE {_WINDOW} GROUP BY 1, {d}"""
    for d in REPORT_DIMENSIONS
)

MESSENGER_KPIS_BY_DIMENSION_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST(time AS DATE) AS day, '{d}' AS dimension, CAST({d} AS VARCHAR) AS dimension_value,
       count(DISTINCT user_id) AS sender_users, count(*) AS messages,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS messages_per_user
FROM message_actions WHERE {_WINDOW} GROUP BY 1, {d}"""
    for d in REPORT_DIMENSIONS
)

_HEADLINE_WIDE = f"""
f AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau,
             {_LIKES} AS likes, {_VIEWS} AS views FROM feed_actions GROUP BY 1),
m AS (SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS senders, count(*) AS messages
      FROM message_actions GROUP BY 1),
w AS (SELECT d.day,
             CAST(coalesce(f.dau, 0) AS DOUBLE) AS feed_dau,
             CAST(coalesce(f.likes, 0) AS DOUBLE) AS likes,
             CAST(coalesce(f.views, 0) AS DOUBLE) AS views,
             CAST(f.likes AS DOUBLE) / nullif(f.views, 0) AS ctr,
             CAST(coalesce(m.senders, 0) AS DOUBLE) AS messenger_dau,
             CAST(coalesce(m.messages, 0) AS DOUBLE) AS messages
      FROM days d LEFT JOIN f ON f.day = d.day LEFT JOIN m ON m.day = d.day),
l AS ({unpivot_sql("w", ["day"], HEADLINE_METRICS, "metric", "value")})"""

KPI_PERIOD_CHANGE_SQL = f"""
WITH days AS (SELECT {{run_date}} - 1 AS day UNION ALL SELECT {{run_date}} - 2
              UNION ALL SELECT {{run_date}} - 8),
{_HEADLINE_WIDE},
p AS (SELECT metric,
             max(value) FILTER (WHERE day = {{run_date}} - 1) AS value,
             max(value) FILTER (WHERE day = {{run_date}} - 2) AS value_prev_day,
             max(value) FILTER (WHERE day = {{run_date}} - 8) AS value_prev_week
      FROM l GROUP BY metric)
SELECT metric, value, value_prev_day, value_prev_week,
       (value - value_prev_day) / nullif(value_prev_day, 0) AS change_day,
       (value - value_prev_week) / nullif(value_prev_week, 0) AS change_week
FROM p
"""

KPI_ANOMALY_FLAGS_SQL = f"""
WITH days AS (SELECT CAST(g AS DATE) AS day
              FROM generate_series(CAST({{first_day}} - 7 AS TIMESTAMP),
                                   CAST({{last_day}} AS TIMESTAMP), INTERVAL 1 DAY) t(g)),
{_HEADLINE_WIDE},
b AS (SELECT day, metric, value,
             count(value) OVER w AS n, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS std
      FROM l WINDOW w AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT day, metric, value,
       CASE WHEN n >= 3 THEN mean END AS baseline_mean,
       CASE WHEN n >= 3 THEN std END AS baseline_std,
       coalesce(value IS NOT NULL AND n >= 3 AND abs(value - mean) > {{sigmas}} * std
                AND abs(value - mean) > 1e-12 * abs(mean), false) AS is_anomaly
FROM b WHERE day >= {{first_day}}
"""

EXP_GROUP_FEED_KPIS_SQL = f"""
WITH u AS (SELECT CAST(time AS DATE) AS day, exp_group, user_id, {_LIKES} AS likes, {_VIEWS} AS views
           FROM feed_actions WHERE {_WINDOW} GROUP BY 1, 2, 3)
SELECT day, exp_group, count(*) AS dau, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(views) AS BIGINT) AS views, count(views) FILTER (WHERE views > 0) AS users_with_views,
       avg(CAST(likes AS DOUBLE) / nullif(views, 0)) AS user_ctr_mean,
       var_samp(CAST(likes AS DOUBLE) / nullif(views, 0)) AS user_ctr_var,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS ctr
FROM u GROUP BY 1, 2
"""

WEEKLY_KPIS_SQL = f"""
WITH f AS (SELECT CAST(date_trunc('week', time) AS DATE) AS week_start,
                  count(DISTINCT user_id) AS feed_users, {_LIKES} AS likes, {_VIEWS} AS views
           FROM feed_actions GROUP BY 1),
m AS (SELECT CAST(date_trunc('week', time) AS DATE) AS week_start,
             count(DISTINCT user_id) AS sender_users, count(*) AS messages
      FROM message_actions GROUP BY 1)
SELECT coalesce(f.week_start, m.week_start) AS week_start,
       coalesce(feed_users, 0) AS feed_users, coalesce(likes, 0) AS likes,
       coalesce(views, 0) AS views, CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr,
       coalesce(sender_users, 0) AS sender_users, coalesce(messages, 0) AS messages
FROM f FULL OUTER JOIN m ON f.week_start = m.week_start
"""
