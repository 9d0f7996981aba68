"""Bounded-error counts and distributions for cheap monitoring over long histories.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``). With
``lg_config_k = 14`` the relative standard error is about 0.8%, so the 5% bound sits more
than six standard errors away; small sets stay in the sketch's exact list/set modes, so
counts up to a few hundred come back exact. Sketches are mergeable: partial sketches are
built before the shuffle, and daily sketches can be stored and unioned over any range
(``hll_union_agg``) without touching raw events again.

Quantiles use ``percentile_approx`` with accuracy 10,000, a rank error of 1/10,000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_day, is_view, likes, views

LG_CONFIG_K = 14
QUANTILE_ACCURACY = 10_000


def _estimate(column) -> F.Column:
    """The sketch's estimate, rounded to the nearest count."""
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(column, LG_CONFIG_K))).cast("long")


def feed_dau_approx(feed: DataFrame) -> DataFrame:
    """Per day: estimated distinct feed users, exact likes and views."""
    return feed.groupBy(event_day("time").alias("day")).agg(
        _estimate(F.col("user_id")).alias("dau_estimate"),
        likes().alias("likes"),
        views().alias("views"),
    )


def feed_dau_sketches(feed: DataFrame) -> DataFrame:
    """Per day: a serialized sketch of the feed's users, to store and union later."""
    return feed.groupBy(event_day("time").alias("day")).agg(
        F.hll_sketch_agg("user_id", LG_CONFIG_K).alias("users_sketch")
    )


def distinct_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated distinct users over all days of a table of daily sketches."""
    estimate = F.round(F.hll_sketch_estimate(F.hll_union_agg("users_sketch"))).cast("long")
    return sketches.agg(estimate.alias("users_estimate"))


def messenger_dau_approx(messages: DataFrame) -> DataFrame:
    """Per day: estimated distinct senders and non-NULL receivers, exact message count."""
    return messages.groupBy(event_day("time").alias("day")).agg(
        _estimate(F.col("user_id")).alias("senders_estimate"),
        F.coalesce(_estimate(F.col("receiver_id")), F.lit(0)).cast("long").alias("receivers_estimate"),
        F.count(F.lit(1)).alias("messages"),
    )


def post_reach_approx(feed: DataFrame) -> DataFrame:
    """Per post: estimated distinct viewers and exact views."""
    return feed.groupBy("post_id").agg(
        F.coalesce(_estimate(F.when(is_view(), F.col("user_id"))), F.lit(0)).cast("long").alias("reach_estimate"),
        views().alias("views"),
    )


def _actions_per_user_day(feed: DataFrame) -> DataFrame:
    return feed.groupBy(event_day("time").alias("day"), "user_id").agg(F.count(F.lit(1)).alias("n"))


def actions_per_user_quantiles(feed: DataFrame) -> DataFrame:
    """Per day: active users and the 50th, 90th and 99th percentile of feed rows per user."""
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _actions_per_user_day(feed)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
        .select(
            "day",
            "users",
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
        )
    )


def actions_per_user_histogram(feed: DataFrame) -> DataFrame:
    """Per day and n: how many users had exactly n feed rows that day."""
    return (
        _actions_per_user_day(feed)
        .groupBy("day", F.col("n").alias("actions"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


# DuckDB statement stating what the histogram returns (the estimates have no exact twin).

ACTIONS_PER_USER_HISTOGRAM_SQL = """
WITH n AS (SELECT CAST(time AS DATE) AS day, user_id, count(*) AS actions
           FROM feed_actions GROUP BY 1, 2)
SELECT day, actions, count(*) AS users FROM n GROUP BY 1, 2
"""


def feed_users_sketch_rollup(feed: DataFrame) -> DataFrame:
    """Distinct feed users per ISO week and per calendar month, estimated by unioning the
    daily sketches - the stored form a long history keeps instead of raw events."""
    daily = feed_dau_sketches(feed)
    # Each day's sketch joins its week and its month in one aggregate, so the daily
    # sketches - and the log under them - are computed once.
    week = F.to_date(F.date_trunc("week", F.col("day")))
    month = F.to_date(F.date_trunc("month", F.col("day")))
    periods = F.array(
        F.struct(F.lit("week").alias("period"), week.alias("period_start")),
        F.struct(F.lit("month").alias("period"), month.alias("period_start")),
    )
    return (
        daily.select("users_sketch", F.explode(periods).alias("p"))
        .groupBy("p.period", "p.period_start")
        .agg(
            F.round(F.hll_sketch_estimate(F.hll_union_agg("users_sketch"))).cast("long").alias("users_estimate"),
            F.count(F.lit(1)).alias("days"),
        )
        .select("period", "period_start", "users_estimate", "days")
    )
