"""Hourly feed KPIs from the feed stream, final once a lateness bound has passed.

Rows are bucketed into event-time hours. The watermark trails the newest event time by
``lateness``; an hour is emitted once, in append mode, when the watermark passes its end,
and rows older than the watermark are dropped. Distinct users per hour are exact: the
first row of each (hour, user) is kept by a deduplication bounded by the same watermark.

Rows whose device time is after their arrival time are left out first: a clock set years
ahead would otherwise drag the watermark into the future and drop every later row.
``feedpulse.streaming.set_aside`` keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import flag, is_like, is_view, ratio
from feedpulse.streaming.set_aside import trusted_clock
from feedpulse.streaming.sources import event_time, wall_clock

DEFAULT_LATENESS = "30 minutes"


def hourly_feed_kpis_stream(feed: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    events = (
        feed.where(trusted_clock())
        .withColumn("_ts", event_time("time"))
        .withWatermark("_ts", lateness)
        .withColumn("_hour", F.window("_ts", "1 hour"))
    )
    zero = F.lit(0).cast("long")
    raw = events.select(
        "_hour",
        "user_id",
        flag(is_like()).cast("long").alias("_like"),
        flag(is_view()).cast("long").alias("_view"),
        F.lit(1).cast("long").alias("_row"),
        zero.alias("_first"),
    )
    first = (
        events.dropDuplicates(["_hour", "user_id"])
        .select("_hour", "user_id", zero.alias("_like"), zero.alias("_view"), zero.alias("_row"),
                F.lit(1).cast("long").alias("_first"))
    )
    return (
        raw.unionByName(first)
        .groupBy("_hour")
        .agg(
            F.sum("_first").alias("feed_users"),
            F.sum("_like").alias("likes"),
            F.sum("_view").alias("views"),
            F.sum("_row").alias("actions"),
        )
        .select(
            wall_clock(F.col("_hour.start")).alias("hour"),
            "feed_users",
            "likes",
            "views",
            ratio("likes", "views").alias("ctr"),
            "actions",
        )
    )


def start_hourly_kpis(
    feed: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        hourly_feed_kpis_stream(feed, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
