"""Job parameters that a scheduler would pass: the run date and the report range.

``run_date`` is resolved once per job: an explicit argument wins, then the session
setting ``feedpulse.run_date`` (ISO date). Without either, the job runs for the last day
the feed log has closed: run_date is the day after the latest event day among rows whose
device time is not after their arrival time. That keeps a device clock set years ahead
from selecting an empty future day, and lets a rerun on the same log pick the same day.
Range jobs cover the calendar month of the report day up to that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.columns import DateLike, as_date, event_day, yesterday

RUN_DATE_SETTING = "feedpulse.run_date"
RECENT_DAYS = 31


def closed_run_date(feed: DataFrame) -> dt.date:
    """The day after the latest closed event day of a feed log.

    The last weeks are tried first: their filter reaches the scan, so of a log that is still
    written only the newest part is read."""
    closed = feed.where(F.col("time") <= F.col("received_at"))
    recent = F.lit(dt.datetime.now() - dt.timedelta(days=RECENT_DAYS)).cast("timestamp_ntz")
    for rows in (closed.where(F.col("time") >= recent), closed):
        last = rows.agg(F.max(event_day("time")).alias("last")).first()["last"]
        if last is not None:
            return last + dt.timedelta(days=1)
    return dt.date.today()


def resolve_run_date(spark: SparkSession, feed: DataFrame, run_date: DateLike | None = None) -> dt.date:
    if run_date is not None:
        return as_date(run_date)
    configured = spark.conf.get(RUN_DATE_SETTING, None)
    if configured:
        return as_date(configured)
    return closed_run_date(feed)


def month_to_date(run_date: DateLike) -> tuple[dt.date, dt.date]:
    """First day of the report day's month, and the report day."""
    day = yesterday(run_date)
    return day.replace(day=1), day


# DuckDB expression of the closed run date, the twin of ``closed_run_date``.
CLOSED_RUN_DATE_SQL = (
    "(SELECT max(CAST(time AS DATE)) + 1 FROM feed_actions WHERE time <= received_at)"
)


def sql_params(run_date: DateLike | None = None, **overrides) -> dict[str, str]:
    """Values for the placeholders of the operators' DuckDB statements.

    Dates are SQL expressions: a literal when ``run_date`` is given, otherwise the closed
    run date computed from the feed log itself.
    """
    run = f"DATE '{as_date(run_date).isoformat()}'" if run_date is not None else CLOSED_RUN_DATE_SQL
    params = {
        "run_date": run,
        "first_day": f"CAST(date_trunc('month', {run} - 1) AS DATE)",
        "last_day": f"({run} - 1)",
        "days": "8",
        "k": "10",
        "sigmas": "3",
        "gap_minutes": "30",
        "window_hours": "24",
        "max_n": "28",
    }
    params.update({key: str(value) for key, value in overrides.items()})
    return params
