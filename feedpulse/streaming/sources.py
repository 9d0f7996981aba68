"""Streaming readers of the two logs, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import wall_micros
from feedpulse.schemas import FEED_SCHEMA, message_schema
from feedpulse.sources.logs import receiver_column


DEFAULT_FILES_PER_TRIGGER = 200


def table_stream(path: str) -> str:
    """A stream's location for a table that is either one file or a folder of files.

    A streaming source takes a single file only when it is named by a pattern.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def _reader(spark: SparkSession, file_glob: str, files_per_trigger: int | None):
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader


def stream_feed_actions(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
) -> DataFrame:
    """New Parquet files of the feed log landing in ``folder``, oldest first."""
    return _reader(spark, file_glob, files_per_trigger).schema(FEED_SCHEMA).parquet(folder)


def stream_message_actions(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER,
    sample_file: str | None = None,
) -> DataFrame:
    """New Parquet files of the message log; the receiver column is returned as
    ``receiver_id`` whichever spelling the files use (read from ``sample_file``)."""
    spelling = receiver_column(spark, sample_file) if sample_file else "reciever_id"
    df = _reader(spark, file_glob, files_per_trigger).schema(message_schema(spelling)).parquet(folder)
    return df if spelling == "receiver_id" else df.withColumnRenamed(spelling, "receiver_id")


def event_time(column: str = "time") -> F.Column:
    """The event time as TIMESTAMP, the type watermarks need with the wall clock read as UTC,
    so that windows and gaps don't depend on the session's time zone."""
    return F.timestamp_micros(wall_micros(column))


def wall_clock(instant: Column) -> Column:
    """A whole-second instant of ``event_time`` as wall-clock time again."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(instant))
