"""Post-level engagement: per post and day, per author, per topic, by post age, top posts.

The viral post is a hot key: a tenth of all feed rows at the test scale and possibly far
more elsewhere. Counts are partially aggregated before any shuffle, and distinct counts
are planned by Spark as a first aggregation on (key, user), which spreads the hot post
over many tasks. Joins to the post table run on rows already reduced to one per
(day, post, user) where the result allows it, and otherwise go through
``join_hot_keys``, which gives every row one of a few salts and repeats the narrow post rows
for each, so that no task holds all rows of a post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.functions.columns import (
    event_day,
    is_like,
    is_view,
    likes,
    ratio,
    views,
    wall_micros,
)
from feedpulse.operators.joins import join_hot_keys


def post_daily_stats(feed: DataFrame) -> DataFrame:
    """Views, likes, distinct viewers and CTR per (day, post) with any feed row."""
    return (
        feed.groupBy(event_day("time").alias("day"), "post_id")
        .agg(
            views().alias("views"),
            likes().alias("likes"),
            F.count_distinct(F.when(is_view(), F.col("user_id"))).alias("viewers"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def top_posts_daily(feed: DataFrame, k: int = 10) -> DataFrame:
    """The k most viewed posts of each day, ties to the smaller post_id.

    The ``row_number() <= k`` filter lets Spark insert a partial per-day limit before the
    shuffle (a window group limit), so each task ships at most k rows per day.
    """
    per_post = (
        feed.groupBy(event_day("time").alias("day"), "post_id")
        .agg(views().alias("views"), likes().alias("likes"))
        .where(F.col("views") > 0)
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("views"), F.asc("post_id")))
    return (
        per_post.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "post_id", "views", "likes")
    )


def post_reach(feed: DataFrame) -> DataFrame:
    """Lifetime reach per acted-on post: distinct viewers and likers, views, likes and
    the first and last action time. Rows are reduced to one per (post, user) first, so the
    users of a viral post are counted in many tasks."""
    per_user = feed.groupBy("post_id", "user_id").agg(
        views().alias("views"), likes().alias("likes"), F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    known = F.col("user_id").isNotNull()
    return per_user.groupBy("post_id").agg(
        F.count_if(known & (F.col("views") > 0)).alias("reach"),
        F.count_if(known & (F.col("likes") > 0)).alias("likers"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _per_post_user_day(feed: DataFrame) -> DataFrame:
    """One row per (day, post, user): the input of every join to the post table."""
    return feed.groupBy(event_day("time").alias("day"), "post_id", "user_id").agg(
        views().alias("views"), likes().alias("likes")
    )


def author_daily_engagement(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Daily engagement received by each author over their posts (own actions included)."""
    rows = join_hot_keys(
        _per_post_user_day(feed), posts.select("post_id", "author_id"), "post_id", dealt=True
    )
    return (
        rows.groupBy("day", "author_id")
        .agg(
            F.count_distinct("post_id").alias("posts_acted"),
            F.sum("views").cast("long").alias("views"),
            F.sum("likes").cast("long").alias("likes"),
            F.count_distinct(F.when(F.col("views") > 0, F.col("user_id"))).alias("viewers"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def post_topic_engagement(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Daily engagement per post topic (NULL is a topic of its own)."""
    rows = join_hot_keys(
        _per_post_user_day(feed), posts.select("post_id", "topic"), "post_id", dealt=True
    )
    return (
        rows.groupBy("day", "topic")
        .agg(
            F.count_distinct("post_id").alias("posts_acted"),
            F.count_distinct(F.when(F.col("views") > 0, F.col("user_id"))).alias("viewers"),
            F.sum("views").cast("long").alias("views"),
            F.sum("likes").cast("long").alias("likes"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def engagement_by_post_age(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Views, likes and posts by whole hours between publication and action; negative
    ages (actions logged before publication) are kept."""
    rows = join_hot_keys(feed.select("post_id", "time", "action"), posts.select("post_id", "created_at"), "post_id", dealt=True)
    micros = wall_micros("time") - wall_micros("created_at")
    age_hours = F.floor(micros / F.lit(3_600_000_000)).cast("long")
    return (
        rows.groupBy(age_hours.alias("age_hours"))
        .agg(F.count_distinct("post_id").alias("posts"), views().alias("views"), likes().alias("likes"))
        .withColumn("ctr", ratio("likes", "views"))
    )


# DuckDB statements stating what the operators above return.

_V = "count(*) FILTER (WHERE action = 'view')"
_L = "count(*) FILTER (WHERE action = 'like')"

POST_DAILY_STATS_SQL = f"""
SELECT CAST(time AS DATE) AS day, post_id, {_V} AS views, {_L} AS likes,
       count(DISTINCT user_id) FILTER (WHERE action = 'view') AS viewers,
       CAST({_L} AS DOUBLE) / nullif({_V}, 0) AS ctr
FROM feed_actions GROUP BY 1, 2
"""

TOP_POSTS_DAILY_SQL = f"""
WITH p AS (SELECT CAST(time AS DATE) AS day, post_id, {_V} AS views, {_L} AS likes
           FROM feed_actions GROUP BY 1, 2 HAVING {_V} > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY views DESC, post_id) AS rank FROM p)
SELECT day, CAST(rank AS INTEGER) AS rank, post_id, views, likes FROM r WHERE rank <= {{k}}
"""

POST_REACH_SQL = f"""
SELECT post_id, count(DISTINCT user_id) FILTER (WHERE action = 'view') AS reach,
       count(DISTINCT user_id) FILTER (WHERE action = 'like') AS likers,
       {_V} AS views, {_L} AS likes, min(time) AS first_time, max(time) AS last_time
FROM feed_actions GROUP BY 1
"""

AUTHOR_DAILY_ENGAGEMENT_SQL = f"""
SELECT CAST(f.time AS DATE) AS day, p.author_id, count(DISTINCT f.post_id) AS posts_acted,
       {_V} AS views, {_L} AS likes,
       count(DISTINCT f.user_id) FILTER (WHERE action = 'view') AS viewers,
       CAST({_L} AS DOUBLE) / nullif({_V}, 0) AS ctr
FROM feed_actions f JOIN posts p ON f.post_id = p.post_id
GROUP BY 1, 2
"""

POST_TOPIC_ENGAGEMENT_SQL = f"""
SELECT CAST(f.time AS DATE) AS day, p.topic, count(DISTINCT f.post_id) AS posts_acted,
       count(DISTINCT f.user_id) FILTER (WHERE action = 'view') AS viewers,
       {_V} AS views, {_L} AS likes,
       CAST({_L} AS DOUBLE) / nullif({_V}, 0) AS ctr
FROM feed_actions f JOIN posts p ON f.post_id = p.post_id
GROUP BY 1, 2
"""

ENGAGEMENT_BY_POST_AGE_SQL = f"""
SELECT CAST(floor(date_diff('microsecond', p.created_at, f.time) / 3600000000.0) AS BIGINT) AS age_hours,
       count(DISTINCT f.post_id) AS posts, {_V} AS views, {_L} AS likes,
       CAST({_L} AS DOUBLE) / nullif({_V}, 0) AS ctr
FROM feed_actions f JOIN posts p ON f.post_id = p.post_id
GROUP BY 1
"""
