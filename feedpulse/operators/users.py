"""User-level views: lifetime summaries, activity calendars, cohorts and the user table.

A user is *active* on a day when they have a feed row (any action) or sent a message
that day; receiving a message does not count. Every operator first reduces the logs to
distinct (user, day) pairs - a partially aggregated shuffle - so the heavy work runs on
one row per user and day, never on raw events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.functions.columns import DateLike, as_date, days_of, event_day, ratio
from feedpulse.operators.joins import deal
from feedpulse.operators.kpis import calendar
from feedpulse.schemas import ATTRIBUTES


def active_user_days(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct (user_id, day) pairs with a feed row or a sent message."""
    return (
        feed.select("user_id", event_day("time").alias("day"))
        .unionByName(messages.select("user_id", event_day("time").alias("day")))
        .distinct()
    )


def user_lifetime_stats(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """First and last activity, active days, feed actions and messages sent per user."""
    events = feed.select(
        "user_id", "time", F.lit(1).alias("_feed"), F.lit(0).alias("_sent")
    ).unionByName(messages.select("user_id", "time", F.lit(0).alias("_feed"), F.lit(1).alias("_sent")))
    return events.groupBy("user_id").agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count_distinct(event_day("time")).alias("active_days"),
        F.sum("_feed").cast("long").alias("feed_actions"),
        F.sum("_sent").cast("long").alias("messages_sent"),
    )


def dormant_users(users: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Registered accounts with no feed row and no sent message, with messages received.

    One read of each log: every feed row and sent message marks its user as acting, and
    every message also counts once for its receiver, in one partially aggregated count per
    account that is then matched to the user table.
    """
    one, zero = F.lit(1), F.lit(0)
    roles = F.array(
        F.struct(F.col("user_id").alias("_key"), one.alias("_acted"), zero.alias("_received")),
        F.struct(F.col("receiver_id").alias("_key"), zero.alias("_acted"), one.alias("_received")),
    )
    per_account = (
        feed.select(F.col("user_id").alias("_key"), one.alias("_acted"), zero.alias("_received"))
        .unionByName(messages.select(F.explode(roles).alias("_r")).select("_r.*"))
        .where(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(F.max("_acted").alias("_acted"), F.sum("_received").alias("_received"))
    )
    accounts = users.select("user_id", "registered_at", "source", "os")
    return (
        accounts.join(per_account, accounts["user_id"] == per_account["_key"], "left")
        .where(F.coalesce(F.col("_acted"), zero) == 0)
        .select(
            "user_id", "registered_at", "source", "os",
            F.coalesce("_received", zero).cast("long").alias("messages_received"),
        )
    )


def cross_product_usage(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day: distinct users only in the feed, only in the messenger, or in both."""
    flags = (
        feed.select("user_id", event_day("time").alias("day"), F.lit(True).alias("_feed"),
                    F.lit(False).alias("_msg"))
        .unionByName(messages.select("user_id", event_day("time").alias("day"),
                                     F.lit(False).alias("_feed"), F.lit(True).alias("_msg")))
        .groupBy("day", "user_id")
        .agg(F.bool_or("_feed").alias("f"), F.bool_or("_msg").alias("m"))
    )
    return flags.groupBy("day").agg(
        F.count_if(F.col("f") & ~F.col("m")).alias("feed_only"),
        F.count_if(~F.col("f") & F.col("m")).alias("messenger_only"),
        F.count_if(F.col("f") & F.col("m")).alias("both_products"),
        F.count(F.lit(1)).alias("total"),
    )


def new_users_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per day: active users, those active for the first time, and their share."""
    days = active_user_days(feed, messages)
    first = F.min("day").over(Window.partitionBy("user_id"))
    return (
        days.withColumn("_first", first)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.count_if(F.col("day") == F.col("_first")).alias("new_users"),
        )
        .withColumn("new_share", ratio("new_users", "active_users"))
    )


def rolling_active_users(
    feed: DataFrame, messages: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """DAU, WAU (7 days), MAU (30 days) and stickiness for every day of a range.

    A window count of distinct users is computed without exploding each activity over the
    days it covers: per user, consecutive active days a < a' turn into coverage intervals
    [a, min(a + w - 1, a' - 1)] that never overlap, so the users covering day d are the
    intervals containing d. Each interval adds +1 at its start and -1 after its end; a
    running sum over the (small) series of days gives the counts.
    """
    first, last = as_date(first_day), as_date(last_day)
    lo = first - dt.timedelta(days=29)
    days = active_user_days(
        days_of(feed, lo, last), days_of(messages, lo, last)
    )
    nxt = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))

    def stop_after(width: int) -> Column:
        end = F.date_add("day", width - 1)
        cut = F.col("_next").isNotNull() & (F.col("_next") <= end)
        return F.date_add(F.when(cut, F.date_sub("_next", 1)).otherwise(end), 1)

    # One pass over the spans: each active day starts a DAU count and a 7- and a 30-day
    # coverage interval, and ends each interval on the day after it stops.
    deltas = (
        days.withColumn("_next", nxt)
        .select(
            F.explode(
                F.array(
                    F.struct(F.col("day").alias("d"), F.lit(1).alias("a"), F.lit(1).alias("w"), F.lit(1).alias("m")),
                    F.struct(stop_after(7).alias("d"), F.lit(0).alias("a"), F.lit(-1).alias("w"), F.lit(0).alias("m")),
                    F.struct(stop_after(30).alias("d"), F.lit(0).alias("a"), F.lit(0).alias("w"), F.lit(-1).alias("m")),
                )
            ).alias("_e")
        )
        .groupBy(F.col("_e.d").alias("d"))
        .agg(
            F.sum("_e.a").cast("long").alias("dau"),
            F.sum("_e.w").cast("long").alias("_w"),
            F.sum("_e.m").cast("long").alias("_m"),
        )
    )
    cal = calendar(feed.sparkSession, lo, last).withColumnRenamed("day", "d")
    # A running sum over the calendar: one row per day, bounded by the range, not the data.
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = cal.join(deltas, "d", "left").select(
        "d",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.sum(F.coalesce("_w", F.lit(0))).over(running).cast("long").alias("wau"),
        F.sum(F.coalesce("_m", F.lit(0))).over(running).cast("long").alias("mau"),
    )
    return series.where(F.col("d") >= F.lit(first)).select(
        F.col("d").alias("day"), "dau", "wau", "mau", ratio("dau", "mau").alias("stickiness")
    )


def retention_cohorts(feed: DataFrame, max_n: int = 28, by: Sequence[str] = ()) -> DataFrame:
    """Of the users first active in the feed on a day, how many came back n days later.

    One row per cohort day (and value of each ``by`` column) and n in 0..max_n with
    cohort_day + n <= the last feed day; rows with retained = 0 are kept. A ``by`` column
    is a user attribute taken from the feed rows, such as ``source``; should one user's
    rows disagree, the smallest value is the user's. NULL is a value of its own.
    """
    by = list(by)
    user_days = feed.groupBy("user_id", event_day("time").alias("day"))
    days = user_days.agg(*[F.min(c).alias(c) for c in by]) if by else user_days.count().drop("count")
    per_user = Window.partitionBy("user_id")
    cohorted = days.withColumns(
        {"cohort_day": F.min("day").over(per_user), **{c: F.min(c).over(per_user) for c in by}}
    )
    counts = (
        cohorted.withColumn("day_n", F.datediff("day", "cohort_day"))
        .groupBy("cohort_day", *by, "day_n")
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    cohorts = counts.groupBy("cohort_day", *by).agg(
        F.max(F.when(F.col("day_n") == 0, F.col("retained"))).alias("cohort_size"),
        F.max(F.date_add("cohort_day", F.col("day_n"))).alias("_seen"),
    )
    # One row per cohort day and group: bounded by the calendar and the attribute values.
    last_day = F.max("_seen").over(Window.partitionBy(F.lit(0)))
    horizon = F.least(F.lit(max_n), F.datediff(F.col("_last"), F.col("cohort_day")))
    grid = cohorts.withColumn("_last", last_day).select(
        "cohort_day", *by, "cohort_size", F.explode(F.sequence(F.lit(0), horizon)).alias("day_n")
    )
    # No filter on day_n here: the grid already stops at max_n, and an unfiltered copy of
    # counts lets Spark reuse its shuffle instead of scanning the log a second time.
    kept = counts.select(*[F.col(c).alias(f"_r_{c}") for c in ("cohort_day", *by, "day_n")], "retained")
    same = [grid[c].eqNullSafe(kept[f"_r_{c}"]) for c in ("cohort_day", *by, "day_n")]
    return (
        grid.join(kept, same, "left")
        .select(
            "cohort_day",
            *by,
            F.col("day_n").cast("int").alias("day_n"),
            F.col("cohort_size").cast("long").alias("cohort_size"),
            F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        )
        .withColumn("retention", ratio("retained", "cohort_size"))
    )


def retention_by_source(feed: DataFrame, max_n: int = 28) -> DataFrame:
    """Feed retention cohorts split by how the users were acquired (``source``)."""
    return retention_cohorts(feed, max_n, by=("source",))


def user_attribute_conflicts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(day, user) pairs whose feed and sent-message rows disagree on gender, age or os;
    NULL counts as one value and values are compared as stored. All rows of a pair
    meet in one partition, which keeps a small set of values for each attribute."""
    columns = [event_day("time").alias("day"), "user_id", "gender", "age", "os"]
    rows = deal(feed.select(*columns).unionByName(messages.select(*columns)), "day", "user_id")

    def values(c: str):
        return (F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))).cast("long")

    return (
        rows.groupBy("day", "user_id")
        .agg(values("gender").alias("gender_values"), values("age").alias("age_values"),
             values("os").alias("os_values"))
        .where((F.col("gender_values") > 1) | (F.col("age_values") > 1) | (F.col("os_values") > 1))
    )


def user_dimension_merge(users: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The user table upserted with the attributes of each user's latest event row.

    The latest row is the last one sorted by (time, received_at, os, city) ascending with
    NULLs first - exactly the order of Spark's struct comparison - so one ``max`` of a
    struct per user finds it, partially aggregated before the shuffle even for the
    busiest account.
    """
    attrs = list(ATTRIBUTES)
    order_then_attrs = ["time", "received_at", "os", "city", *[a for a in attrs if a not in ("os", "city")]]
    events = feed.select("user_id", *order_then_attrs).unionByName(
        messages.select("user_id", *order_then_attrs)
    )
    latest = events.groupBy("user_id").agg(
        F.max(F.struct(*order_then_attrs)).alias("_latest")
    )
    merged = users.select("user_id", *attrs, "registered_at").join(latest, "user_id", "full_outer")
    seen = F.col("_latest").isNotNull()
    return merged.select(
        "user_id",
        *[F.when(seen, F.col(f"_latest.{a}")).otherwise(F.col(a)).alias(a) for a in attrs],
        "registered_at",
        F.col("_latest.time").alias("last_seen"),
    )


# DuckDB statements stating what the operators above return.

_ACTIVE_DAYS = """
SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM feed_actions
UNION SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM message_actions"""

USER_LIFETIME_STATS_SQL = """
WITH e AS (SELECT user_id, time, 1 AS f, 0 AS s FROM feed_actions
           UNION ALL SELECT user_id, time, 0, 1 FROM message_actions)
SELECT user_id, min(time) AS first_seen, max(time) AS last_seen,
       count(DISTINCT CAST(time AS DATE)) AS active_days,
       CAST(sum(f) AS BIGINT) AS feed_actions, CAST(sum(s) AS BIGINT) AS messages_sent
FROM e GROUP BY user_id
"""

DORMANT_USERS_SQL = """
SELECT u.user_id, u.registered_at, u.source, u.os,
       (SELECT count(*) FROM message_actions m WHERE m.reciever_id = u.user_id) AS messages_received
FROM users u
WHERE u.user_id NOT IN (SELECT user_id FROM feed_actions WHERE user_id IS NOT NULL)
  AND u.user_id NOT IN (SELECT user_id FROM message_actions WHERE user_id IS NOT NULL)
"""

CROSS_PRODUCT_USAGE_SQL = """
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM feed_actions),
m AS (SELECT DISTINCT CAST(time AS DATE) AS day, user_id FROM message_actions),
j AS (SELECT coalesce(f.day, m.day) AS day, f.user_id IS NOT NULL AS in_f, m.user_id IS NOT NULL AS in_m
      FROM f FULL OUTER JOIN m ON f.day = m.day AND f.user_id = m.user_id)
SELECT day, count(*) FILTER (WHERE in_f AND NOT in_m) AS feed_only,
       count(*) FILTER (WHERE in_m AND NOT in_f) AS messenger_only,
       count(*) FILTER (WHERE in_f AND in_m) AS both_products, count(*) AS total
FROM j GROUP BY day
"""

NEW_USERS_DAILY_SQL = f"""
WITH a AS ({_ACTIVE_DAYS}),
firsts AS (SELECT user_id, min(day) AS first_day FROM a GROUP BY 1)
SELECT a.day, count(*) AS active_users, count(*) FILTER (WHERE a.day = f.first_day) AS new_users,
       CAST(count(*) FILTER (WHERE a.day = f.first_day) AS DOUBLE) / count(*) AS new_share
FROM a JOIN firsts f USING (user_id) GROUP BY a.day
"""

ROLLING_ACTIVE_USERS_SQL = f"""
WITH a AS ({_ACTIVE_DAYS}),
days AS (SELECT CAST(g AS DATE) AS day
         FROM generate_series(CAST({{first_day}} AS TIMESTAMP), CAST({{last_day}} AS TIMESTAMP),
                              INTERVAL 1 DAY) t(g))
SELECT d.day,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day = d.day) AS dau,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day BETWEEN d.day - 6 AND d.day) AS wau,
       (SELECT count(DISTINCT user_id) FROM a WHERE a.day BETWEEN d.day - 29 AND d.day) AS mau,
       CAST((SELECT count(DISTINCT user_id) FROM a WHERE a.day = d.day) AS DOUBLE)
         / nullif((SELECT count(DISTINCT user_id) FROM a WHERE a.day BETWEEN d.day - 29 AND d.day), 0)
         AS stickiness
FROM days d
"""

RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(time AS DATE) AS day FROM feed_actions),
c AS (SELECT user_id, min(day) AS cohort_day FROM a GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM c GROUP BY 1),
grid AS (SELECT s.cohort_day, CAST(n AS INTEGER) AS day_n, s.cohort_size
         FROM sizes s, range(0, {max_n} + 1) t(n)
         WHERE s.cohort_day + CAST(n AS INTEGER) <= (SELECT max(day) FROM a)),
r AS (SELECT c.cohort_day, CAST(a.day - c.cohort_day AS INTEGER) AS day_n, count(*) AS retained
      FROM a JOIN c USING (user_id) GROUP BY 1, 2)
SELECT g.cohort_day, g.day_n, g.cohort_size, coalesce(r.retained, 0) AS retained,
       CAST(coalesce(r.retained, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN r ON g.cohort_day = r.cohort_day AND g.day_n = r.day_n
"""

RETENTION_BY_SOURCE_SQL = """
WITH a AS (SELECT user_id, CAST(time AS DATE) AS day, min(source) AS source FROM feed_actions GROUP BY 1, 2),
c AS (SELECT user_id, min(day) AS cohort_day, min(source) AS source FROM a GROUP BY 1),
sizes AS (SELECT cohort_day, source, count(*) AS cohort_size FROM c GROUP BY 1, 2),
grid AS (SELECT s.cohort_day, s.source, CAST(n AS INTEGER) AS day_n, s.cohort_size
         FROM sizes s, range(0, {max_n} + 1) t(n)
         WHERE s.cohort_day + CAST(n AS INTEGER) <= (SELECT max(day) FROM a)),
r AS (SELECT c.cohort_day, c.source, CAST(a.day - c.cohort_day AS INTEGER) AS day_n, count(*) AS retained
      FROM a JOIN c USING (user_id) GROUP BY 1, 2, 3)
SELECT g.cohort_day, g.source, g.day_n, g.cohort_size, coalesce(r.retained, 0) AS retained,
       CAST(coalesce(r.retained, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN r ON g.cohort_day = r.cohort_day AND g.source IS NOT DISTINCT FROM r.source
                       AND g.day_n = r.day_n
"""

USER_ATTRIBUTE_CONFLICTS_SQL = """
WITH r AS (SELECT user_id, time, gender, age, os FROM feed_actions
           UNION ALL SELECT user_id, time, gender, age, os FROM message_actions),
c AS (SELECT CAST(time AS DATE) AS day, user_id,
             count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS gender_values,
             count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS age_values,
             count(DISTINCT os) + max(CASE WHEN os IS NULL THEN 1 ELSE 0 END) AS os_values
      FROM r GROUP BY 1, 2)
SELECT day, user_id, CAST(gender_values AS BIGINT) AS gender_values,
       CAST(age_values AS BIGINT) AS age_values, CAST(os_values AS BIGINT) AS os_values
FROM c WHERE gender_values > 1 OR age_values > 1 OR os_values > 1
"""

USER_DIMENSION_MERGE_SQL = """
WITH e AS (SELECT user_id, time, received_at, os, city, gender, age, country, source, exp_group
           FROM feed_actions
           UNION ALL
           SELECT user_id, time, received_at, os, city, gender, age, country, source, exp_group
           FROM message_actions),
l AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id
                   ORDER BY time DESC NULLS LAST, received_at DESC NULLS LAST, os DESC NULLS LAST,
                            city DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST,
                            country DESC NULLS LAST, source DESC NULLS LAST,
                            exp_group DESC NULLS LAST) AS rn
        FROM e) WHERE rn = 1)
SELECT coalesce(u.user_id, l.user_id) AS user_id,
       CASE WHEN l.user_id IS NOT NULL THEN l.gender ELSE u.gender END AS gender,
       CASE WHEN l.user_id IS NOT NULL THEN l.age ELSE u.age END AS age,
       CASE WHEN l.user_id IS NOT NULL THEN l.country ELSE u.country END AS country,
       CASE WHEN l.user_id IS NOT NULL THEN l.city ELSE u.city END AS city,
       CASE WHEN l.user_id IS NOT NULL THEN l.os ELSE u.os END AS os,
       CASE WHEN l.user_id IS NOT NULL THEN l.source ELSE u.source END AS source,
       CASE WHEN l.user_id IS NOT NULL THEN l.exp_group ELSE u.exp_group END AS exp_group,
       u.registered_at, l.time AS last_seen
FROM users u FULL OUTER JOIN l ON u.user_id = l.user_id
"""
