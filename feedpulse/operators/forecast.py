"""Week-ahead forecast of daily active users of the feed and the messenger.

Model, per product, over the last ``history_days`` days: the daily trend is the mean
week-over-week change divided by seven, which no weekly pattern can bias; each weekday's
level is the mean of its detrended values; the forecast continues the trend from that
level, with a band of +/- 1.96 standard deviations of the detrended values around it.
Everything runs as Spark aggregates over the per-day series, which holds one row per
product and day whatever the size of the logs; the series is computed in one pass over
each log and checkpointed to the shared checkpoint folder before the model steps.

The history ends on the last day that the logs have closed: the latest event day among
rows whose device time is not after their arrival time, so a device clock set years
ahead cannot move the forecast into the future.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_day

DEFAULT_HORIZON = 7
# Two weeks: every weekday is seen twice, and the trend stays local - user growth slows as
# a product matures, and a longer fit overshoots it.
DEFAULT_HISTORY_DAYS = 14


def _daily_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    f = feed.select(F.lit("feed").alias("product"), "user_id", "time", "received_at")
    m = messages.select(F.lit("messenger").alias("product"), "user_id", "time", "received_at")
    return f.unionByName(m)


def dau_forecast(
    feed: DataFrame,
    messages: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    history_days: int = DEFAULT_HISTORY_DAYS,
) -> DataFrame:
    """product, day, dau_forecast, lower, upper for the ``horizon`` days after the history,
    plus the trend per day."""
    events = _daily_users(feed, messages)
    # One pass over each log: users per product and day, and whether the day has a row
    # whose device time is not after its arrival. The series - one row per product and
    # day - is checkpointed, so the many small steps below read it, not the logs.
    per_day = (
        events.groupBy("product", event_day("time").alias("day"))
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.max((F.col("time") <= F.col("received_at")).cast("int")).alias("_closed"),
        )
        .checkpoint()
    )
    closed = per_day.where(F.col("_closed") == 1).groupBy("product").agg(F.max("day").alias("_end"))
    daily = (
        per_day.select("product", "day", "dau")
        .join(closed, "product")
        .where((F.col("day") <= F.col("_end")) & (F.col("day") > F.date_sub("_end", history_days)))
        .withColumn("t", F.datediff("day", "_end"))
        .withColumn("wd", F.dayofweek("day"))
    )
    # Week-over-week differences cancel any weekly pattern, leaving 7 x the daily trend.
    week_ago = daily.select("product", (F.col("t") + 7).alias("t"), F.col("dau").alias("_prev"))
    trend = (
        daily.join(week_ago, ["product", "t"])
        .groupBy("product")
        .agg((F.avg(F.col("dau") - F.col("_prev")) / F.lit(7.0)).alias("slope"))
    )
    detrended = daily.join(trend, "product", "left").withColumn(
        "_level", F.col("dau") - F.coalesce("slope", F.lit(0.0)) * F.col("t")
    )
    weekday = detrended.groupBy("product", "wd").agg(F.avg("_level").alias("level"))
    overall = detrended.groupBy("product").agg(
        F.avg("_level").alias("_mean_level"), F.max("_end").alias("_end")
    )
    noise = (
        detrended.join(weekday, ["product", "wd"])
        .groupBy("product")
        .agg(F.coalesce(F.stddev_samp(F.col("_level") - F.col("level")), F.lit(0.0)).alias("sigma"))
    )
    future = (
        overall.select("product", "_mean_level", "_end", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
        .withColumn("day", F.date_add("_end", F.col("h")))
        .withColumn("wd", F.dayofweek("day"))
    )
    slope = F.coalesce("slope", F.lit(0.0))
    point = F.greatest(
        F.lit(0.0), F.coalesce("level", "_mean_level") + slope * F.col("h").cast("double")
    )
    return (
        future.join(weekday, ["product", "wd"], "left")
        .join(trend, "product", "left")
        .join(noise, "product", "left")
        .select(
            "product",
            "day",
            point.alias("dau_forecast"),
            F.greatest(F.lit(0.0), point - F.lit(1.96) * F.coalesce("sigma", F.lit(0.0))).alias("lower"),
            (point + F.lit(1.96) * F.coalesce("sigma", F.lit(0.0))).alias("upper"),
            slope.alias("trend_per_day"),
        )
    )
