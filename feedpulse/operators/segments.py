"""Behaviour segments of users for targeting and reporting.

Each user who acted in either product gets three labels from their whole history:

- ``product_mix``: 'feed_only', 'messenger_only' or 'both' (sending counts; receiving
  alone does not make a user a messenger user);
- ``intensity``: 'light', 'regular' or 'heavy' - at or below the median of actions per
  active day, up to the 90th percentile, or above it. Cut points come from one global
  ``percentile_approx``, a mergeable aggregate, so no task sees all users;
- ``liker``: true when the user has liked, and their likes per view are at or above the median
  of all who have; likes without any view count as above it.

``segment`` joins product mix and intensity, e.g. 'both_heavy'. The per-user table is
checkpointed to the shared checkpoint folder before the cut points are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_day, flag, is_like, is_view, ratio

QUANTILE_ACCURACY = 10_000


def user_activity_segments(feed: DataFrame, messages: DataFrame) -> DataFrame:
    events = feed.select(
        "user_id",
        event_day("time").alias("day"),
        F.lit(1).alias("_feed"),
        F.lit(0).alias("_sent"),
        flag(is_view()).alias("_view"),
        flag(is_like()).alias("_like"),
    ).unionByName(
        messages.select(
            "user_id",
            event_day("time").alias("day"),
            F.lit(0).alias("_feed"),
            F.lit(1).alias("_sent"),
            F.lit(0).alias("_view"),
            F.lit(0).alias("_like"),
        )
    )
    per_user = events.groupBy("user_id").agg(
        F.count_distinct("day").alias("active_days"),
        F.sum("_feed").cast("long").alias("feed_actions"),
        F.sum("_sent").cast("long").alias("messages_sent"),
        F.sum("_view").cast("long").alias("views"),
        F.sum("_like").cast("long").alias("likes"),
    ).withColumn(
        "actions_per_day",
        ratio(F.col("feed_actions") + F.col("messages_sent"), "active_days"),
    ).withColumn("like_rate", ratio("likes", "views"))
    # The per-user table feeds both the cut points and the labels; writing it once to the
    # checkpoint folder (one row per user) spares a second scan of both logs.
    per_user = per_user.checkpoint()
    # Three cut points from one global, partially aggregated quantile sketch.
    cuts = per_user.agg(
        F.percentile_approx("actions_per_day", [0.5, 0.9], QUANTILE_ACCURACY).alias("apd"),
        F.percentile_approx(F.when(F.col("likes") > 0, F.col("like_rate")), 0.5, QUANTILE_ACCURACY).alias("lr"),
    ).first()
    median_apd, p90_apd = (cuts["apd"] or [0.0, 0.0])
    median_lr = cuts["lr"] if cuts["lr"] is not None else 0.0
    labelled = per_user
    mix = (
        F.when((F.col("feed_actions") > 0) & (F.col("messages_sent") > 0), F.lit("both"))
        .when(F.col("feed_actions") > 0, F.lit("feed_only"))
        .otherwise(F.lit("messenger_only"))
    )
    intensity = (
        F.when(F.col("actions_per_day") <= F.lit(median_apd), F.lit("light"))
        .when(F.col("actions_per_day") <= F.lit(p90_apd), F.lit("regular"))
        .otherwise(F.lit("heavy"))
    )
    liker = (F.col("likes") > 0) & F.coalesce(F.col("like_rate") >= F.lit(median_lr), F.col("views") == 0)
    return labelled.select(
        "user_id",
        "active_days",
        "feed_actions",
        "messages_sent",
        "views",
        "likes",
        "actions_per_day",
        mix.alias("product_mix"),
        intensity.alias("intensity"),
        liker.alias("liker"),
        F.concat_ws("_", mix, intensity).alias("segment"),
    )
