"""Continuously maintained daily KPIs of the feed and the messenger.

Distinct users are exact: the stream is split into the raw rows, which carry the counts,
and the first row of each (day, user), kept by a ``dropDuplicates`` whose state holds
one key per active user and day. Both branches feed one aggregation per day in update
mode. No watermark is set, because late rows - even days late, or from a skewed device
clock - must still update their own day; the state therefore grows with the number of
active user-days, which a RocksDB state store keeps off the heap.

Each micro-batch's changed days replace their partitions of the sink (dynamic partition
overwrite), so replaying a batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import event_day, flag, is_like, is_view, ratio
from feedpulse.sources.report_table import write_partitions


def _with_first_sightings(events: DataFrame, measures: list[F.Column], zeros: list[F.Column]) -> DataFrame:
    day = event_day("time").alias("day")
    raw = events.select(day, "user_id", *measures, F.lit(0).cast("long").alias("_first"))
    first = (
        events.select(day, "user_id")
        .dropDuplicates(["day", "user_id"])
        .select("day", "user_id", *zeros, F.lit(1).cast("long").alias("_first"))
    )
    return raw.unionByName(first)


def feed_kpis_stream(feed: DataFrame) -> DataFrame:
    """day, dau, likes, views, ctr - updated per micro-batch."""
    rows = _with_first_sightings(
        feed,
        [flag(is_like()).cast("long").alias("_like"), flag(is_view()).cast("long").alias("_view")],
        [F.lit(0).cast("long").alias("_like"), F.lit(0).cast("long").alias("_view")],
    )
    return rows.groupBy("day").agg(
        F.sum("_first").alias("dau"), F.sum("_like").alias("likes"), F.sum("_view").alias("views")
    ).withColumn("ctr", ratio("likes", "views"))


def messenger_kpis_stream(messages: DataFrame) -> DataFrame:
    """day, sender_users, messages, messages_per_user - updated per micro-batch."""
    rows = _with_first_sightings(
        messages,
        [F.lit(1).cast("long").alias("_msg")],
        [F.lit(0).cast("long").alias("_msg")],
    )
    return rows.groupBy("day").agg(
        F.sum("_first").alias("sender_users"), F.sum("_msg").alias("messages")
    ).withColumn("messages_per_user", ratio("messages", "sender_users"))


def start_daily_sink(
    kpis: DataFrame, sink: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Run a per-day KPI stream into a Parquet table partitioned by day."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch, sink, "overwrite", "day")

    writer = kpis.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# DuckDB statements stating the final sinks once every row has been consumed.

STREAMING_FEED_KPIS_SQL = """
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'view') AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions GROUP BY 1
"""

STREAMING_MESSENGER_KPIS_SQL = """
SELECT CAST(time AS DATE) AS day, count(DISTINCT user_id) AS sender_users, count(*) AS messages,
       CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS messages_per_user
FROM message_actions GROUP BY 1
"""
