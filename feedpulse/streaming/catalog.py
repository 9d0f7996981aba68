"""Streaming jobs run to completion over the tables of one data folder.

Each function reads ``<data_dir>/<table>.parquet`` as a file stream, runs its query with
an available-now trigger into fresh sink and checkpoint folders under the shared
checkpoint folder, waits for it, and returns the sink read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedpulse.schemas import FEED_SCHEMA, REPORT_COLUMNS, REPORT_SCHEMA
from feedpulse.sources.logs import table_path
from feedpulse.sources.report_table import scratch_dir
from feedpulse.streaming import hourly, ingest, kpis, report, sessions, set_aside
from feedpulse.streaming.sources import stream_feed_actions, stream_message_actions, table_stream


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feed_actions(spark, table_stream(table_path(data_dir, "feed_actions")))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "message_actions")
    return stream_message_actions(spark, table_stream(path), sample_file=path)


def _with_set_aside(start: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str, root: str) -> None:
    """Run a stream with a lateness bound, and beside it the one that keeps what it leaves out."""
    running = [
        start(_feed(spark, data_dir), f"{root}/sink", f"{root}/checkpoint"),
        set_aside.start_set_aside(_feed(spark, data_dir), f"{root}/set_aside", f"{root}/set_aside_checkpoint"),
    ]
    for query in running:
        query.awaitTermination()


def streaming_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "streaming_feed_kpis")
    kpis.start_daily_sink(kpis.feed_kpis_stream(_feed(spark, data_dir)), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    schema = "dau BIGINT, likes BIGINT, views BIGINT, ctr DOUBLE, day DATE"
    return spark.read.schema(schema).parquet(f"{root}/sink").select("day", "dau", "likes", "views", "ctr")


def streaming_messenger_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "streaming_messenger_kpis")
    kpis.start_daily_sink(
        kpis.messenger_kpis_stream(_messages(spark, data_dir)), f"{root}/sink", f"{root}/checkpoint"
    ).awaitTermination()
    schema = "sender_users BIGINT, messages BIGINT, messages_per_user DOUBLE, day DATE"
    return spark.read.schema(schema).parquet(f"{root}/sink").select(
        "day", "sender_users", "messages", "messages_per_user"
    )


def streaming_dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "streaming_dimension_report")
    report.start_dimension_report(
        _feed(spark, data_dir), _messages(spark, data_dir), f"{root}/landing", f"{root}/sink", f"{root}/checkpoint"
    ).awaitTermination()
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/sink").select(*REPORT_COLUMNS)


def streaming_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "streaming_dedup_ingest")
    ingest.start_dedup_ingest(_feed(spark, data_dir), f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    landed = FEED_SCHEMA.fieldNames()
    return spark.read.parquet(f"{root}/sink").select(*landed, "event_date")


def streaming_hourly_kpis_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "streaming_hourly_kpis")
    _with_set_aside(hourly.start_hourly_kpis, spark, data_dir, root)
    schema = "hour TIMESTAMP_NTZ, feed_users BIGINT, likes BIGINT, views BIGINT, ctr DOUBLE, actions BIGINT"
    return spark.read.schema(schema).parquet(f"{root}/sink")


def streaming_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_dir(spark, "streaming_feed_sessions")
    _with_set_aside(sessions.start_feed_sessions, spark, data_dir, root)
    schema = (
        "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, "
        "actions BIGINT, views BIGINT, likes BIGINT"
    )
    return spark.read.schema(schema).parquet(f"{root}/sink")
