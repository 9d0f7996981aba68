"""Jobs that read the logs from storage, compute, and write their results.

Each job takes the locations of its inputs and outputs as arguments. Writes replace only
what the job computed - one report day, a range of days, the days present in a landed
log - so a rerun, or a retry after a lost executor or a failed write, converges to the
same table. Plain ``append`` is available where a job documents it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.columns import DateLike, as_date, day_after, event_day, yesterday
from feedpulse.operators.events import DEFAULT_MAX_DELAY_DAYS, app_events_clean
from feedpulse.operators.kpis import DEFAULT_DAYS, app_kpis_trend, feed_kpis_trend, yesterday_from_trend
from feedpulse.operators.quality import tag_feed_rows, tag_message_rows
from feedpulse.operators.reports import app_chart_series, app_digest, feed_chart_series, feed_digest
from feedpulse.operators.slices import dimension_report, dimension_report_range
from feedpulse.operators.users import user_dimension_merge
from feedpulse.schemas import FEED_SCHEMA, message_schema
from feedpulse.sources.logs import (
    read_feed_actions,
    read_message_actions,
    read_users,
    receiver_column,
)
from feedpulse.sources.report_table import (
    ensure_report_table,
    is_table_name,
    read_report_table,
    write_partitions,
)
from feedpulse.sources.versions import current_version, publish


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]


def daily_dimension_load(
    spark: SparkSession,
    feed_path: str,
    messages_path: str,
    run_date: DateLike,
    target: str,
    mode: str = "overwrite",
) -> DataFrame:
    """The nightly ETL: D's dimension report written into the report table.

    ``target`` is a storage path or a catalog table name. Creates the table if absent,
    replaces only D's partition (or appends with ``mode="append"``), and returns the
    table's rows for D after the run.
    """
    day = yesterday(run_date)
    feed = read_feed_actions(spark, feed_path)
    messages = read_message_actions(spark, messages_path)
    # A catalog table must exist before an insert; a path is created by the write itself,
    # and created empty afterwards when the day has no rows.
    table = is_table_name(target)
    if table:
        ensure_report_table(spark, target)
    # A day's report is a few hundred rows: one file per day.
    write_partitions(dimension_report(feed, messages, run_date).repartition("event_date"), target, mode, replaced=[day])
    if not table:
        ensure_report_table(spark, target)
    return read_report_table(spark, target).where(F.col("event_date") == F.lit(day))


def last_loaded_day(spark: SparkSession, target: str) -> dt.date | None:
    """The latest event_date in the report table, None when it is empty."""
    row = read_report_table(spark, target).agg(F.max("event_date").alias("last")).first()
    return row["last"] if row is not None else None


def dimension_load_resume(
    spark: SparkSession,
    feed_path: str,
    messages_path: str,
    run_date: DateLike,
    start_date: DateLike,
    target: str,
) -> DataFrame:
    """Load, in one run, every day after the last loaded one up to D; loaded days are
    never touched, so a second run adds nothing. Returns the whole table."""
    ensure_report_table(spark, target)
    day = yesterday(run_date)
    last = last_loaded_day(spark, target)
    first = day_after(last) if last is not None else as_date(start_date)
    if first <= day:
        feed = read_feed_actions(spark, feed_path)
        messages = read_message_actions(spark, messages_path)
        report = dimension_report_range(feed, messages, first, day).persist()
        # In order, so that a run that stops half-way never leaves a gap before a loaded day.
        for loaded in _days(first, day):
            write_partitions(report.where(F.col("event_date") == F.lit(loaded)).coalesce(1), target, "overwrite")
        report.unpersist()
    return read_report_table(spark, target)


def dimension_load_backfill(
    spark: SparkSession,
    feed_path: str,
    messages_path: str,
    first_day: DateLike,
    last_day: DateLike,
    target: str,
) -> DataFrame:
    """Recompute the report for [first_day, last_day] from all rows of those days, late
    arrivals included, replacing exactly those days' partitions.

    A day of the range that has no events any more ends up without rows.
    """
    ensure_report_table(spark, target)
    feed = read_feed_actions(spark, feed_path)
    messages = read_message_actions(spark, messages_path)
    report = dimension_report_range(feed, messages, first_day, last_day)
    days = _days(as_date(first_day), as_date(last_day))
    write_partitions(report.repartition("event_date"), target, "overwrite", replaced=days)
    return read_report_table(spark, target).where(
        F.col("event_date").between(F.lit(as_date(first_day)), F.lit(as_date(last_day)))
    )


def feed_daily_report(
    spark: SparkSession,
    feed_path: str,
    run_date: DateLike,
    out_dir: str,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Morning feed report: D's digest row and the trailing chart series, written under
    ``out_dir`` (``feed_digest`` by day, ``feed_chart_series`` by report day)."""
    feed = read_feed_actions(spark, feed_path)
    day = yesterday(run_date)
    # The trend covers D, so one scan of the log serves both outputs.
    trend = feed_kpis_trend(feed, run_date, max(days, 1)).cache()
    digest = feed_digest(yesterday_from_trend(trend, run_date))
    write_partitions(digest, f"{out_dir}/feed_digest", "overwrite", "day", [day])
    series = feed_chart_series(trend).withColumn("report_date", F.lit(day))
    write_partitions(series, f"{out_dir}/feed_chart_series", "overwrite", "report_date", [day])
    trend.unpersist()
    return spark.read.parquet(f"{out_dir}/feed_digest").where(F.col("day") == F.lit(day)).select(
        "day", "dau", "likes", "views", "ctr", "text"
    )


def app_daily_report(
    spark: SparkSession,
    feed_path: str,
    messages_path: str,
    run_date: DateLike,
    out_dir: str,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Morning app report: D's digest (absent when D lacks either product) and the
    trailing chart series of both products, written under ``out_dir``."""
    feed = read_feed_actions(spark, feed_path)
    messages = read_message_actions(spark, messages_path)
    day = yesterday(run_date)
    trend = app_kpis_trend(feed, messages, run_date, days).cache()
    digest = app_digest(trend, run_date)
    write_partitions(digest, f"{out_dir}/app_digest", "overwrite", "day", [day])
    series = app_chart_series(trend).withColumn("report_date", F.lit(day))
    write_partitions(series, f"{out_dir}/app_chart_series", "overwrite", "report_date", [day])
    trend.unpersist()
    written = spark.read.schema(
        "feed_dau BIGINT, messenger_dau BIGINT, ctr DOUBLE, likes BIGINT, views BIGINT, "
        "messages BIGINT, text STRING, day DATE"
    ).parquet(f"{out_dir}/app_digest")
    return written.where(F.col("day") == F.lit(day)).select(
        "day", "feed_dau", "messenger_dau", "ctr", "likes", "views", "messages", "text"
    )


def _with_event_date(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("event_date", T.DateType())])


def _by_day(landed: DataFrame) -> DataFrame:
    """Bring a day's rows together before they are written, so that each day gets a few files;
    adaptive execution splits days that are large."""
    return landed.hint("rebalance", "event_date")


def feed_actions_ingest(spark: SparkSession, feed_path: str, target: str) -> DataFrame:
    """Land the feed log unchanged, partitioned by event day; rows without a time are not
    written. A rerun replaces the days it lands, leaving one copy."""
    feed = read_feed_actions(spark, feed_path)
    landed = feed.where(F.col("time").isNotNull()).withColumn("event_date", event_day("time"))
    write_partitions(_by_day(landed), target, "overwrite")
    return spark.read.schema(_with_event_date(FEED_SCHEMA)).parquet(target)


def message_actions_ingest(spark: SparkSession, messages_path: str, target: str) -> DataFrame:
    """Land the message log partitioned by event day, receiver column named receiver_id."""
    messages = read_message_actions(spark, messages_path)
    landed = messages.where(F.col("time").isNotNull()).withColumn("event_date", event_day("time"))
    write_partitions(_by_day(landed), target, "overwrite")
    return spark.read.schema(_with_event_date(message_schema("receiver_id"))).parquet(target)


def app_events_clean_job(
    spark: SparkSession, users_path: str, feed_path: str, messages_path: str, target: str, max_delay_days: float = DEFAULT_MAX_DELAY_DAYS
) -> DataFrame:
    """Write the clean table of all events, partitioned by event_date. A rerun replaces the days
    it writes, leaving one copy."""
    events = app_events_clean(read_users(spark, users_path), read_feed_actions(spark, feed_path), read_message_actions(spark, messages_path), max_delay_days)
    write_partitions(events, target, "overwrite")
    return spark.read.schema(events.schema).parquet(target)


def _validate(tagged: DataFrame, out_dir: str) -> DataFrame:
    """Two passes over the input: rows are written under ``status=valid`` or
    ``status=quarantined`` of ``out_dir``; returns the quarantined rows read back."""
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    columns = tagged.columns
    # Replaces both parts, also one that has become empty, so a rerun leaves one copy. Each is
    # written apart: the rows are tagged twice, but never held in memory.
    rows = tagged.withColumn("status", status)
    for part in ("valid", "quarantined"):
        rows.where(F.col("status") == part).drop("status").write.mode("overwrite").parquet(f"{out_dir}/status={part}")
    spark = tagged.sparkSession
    schema = T.StructType([*tagged.schema.fields, T.StructField("status", T.StringType())])
    return (
        spark.read.schema(schema)
        .parquet(out_dir)
        .where(F.col("status") == "quarantined")
        .select(*columns)
    )


def feed_actions_validate(spark: SparkSession, feed_path: str, out_dir: str) -> DataFrame:
    """Split the feed log into validated and quarantined rows (with the failing check)."""
    return _validate(tag_feed_rows(read_feed_actions(spark, feed_path)), out_dir)


def message_actions_validate(spark: SparkSession, messages_path: str, out_dir: str) -> DataFrame:
    """Split the message log into validated and quarantined rows, keeping the source's
    receiver column spelling."""
    spelling = receiver_column(spark, messages_path)
    raw = read_message_actions(spark, messages_path, raw=True)
    return _validate(tag_message_rows(raw, spelling), out_dir)


def user_dimension_merge_job(
    spark: SparkSession,
    users_path: str,
    feed_path: str,
    messages_path: str,
    target: str,
) -> DataFrame:
    """Upsert the user table with the latest attributes seen in the logs and write the
    merged table to ``target``. Merging is a pure function of the user table and the logs,
    so rerunning it writes the same table, and merging the result again changes nothing.
    ``target`` must be a new location (for example the next version folder of the user
    table): Spark cannot overwrite a table it is reading, and existing data is never
    replaced."""
    merged = user_dimension_merge(
        read_users(spark, users_path),
        read_feed_actions(spark, feed_path),
        read_message_actions(spark, messages_path),
    )
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.schema(merged.schema).parquet(target)


def user_table_update(spark: SparkSession, users_path: str, feed_path: str, messages_path: str, table: str) -> DataFrame:
    """Merge the logs into the current version of the user table kept under ``table`` and publish
    the next one; the first run starts from ``users_path``. A run that broke off changes nothing
    and can be repeated."""
    current = current_version(spark, table)
    users = read_users(spark, current[1] if current else users_path)
    merged = user_dimension_merge(users, read_feed_actions(spark, feed_path), read_message_actions(spark, messages_path))
    return spark.read.schema(merged.schema).parquet(publish(merged, table))


# DuckDB statements stating what the jobs return (for a fresh target table).

FEED_ACTIONS_INGEST_SQL = """
SELECT *, CAST(time AS DATE) AS event_date FROM feed_actions WHERE time IS NOT NULL
"""

MESSAGE_ACTIONS_INGEST_SQL = """
SELECT user_id, reciever_id AS receiver_id, time, gender, age, country, city, os, source,
       exp_group, received_at, CAST(time AS DATE) AS event_date
FROM message_actions WHERE time IS NOT NULL
"""
