"""Column expressions: event days, action predicates, conditional counts, ratios, text.

Day filters are written as half-open timestamp ranges on the raw ``time`` column, so they
reach the Parquet scan as ``PushedFilters`` and skip row groups, instead of a ``to_date``
call that Spark would have to evaluate on every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def yesterday(run_date: DateLike) -> dt.date:
    """The report day of a run: run_date minus one day."""
    return as_date(run_date) - dt.timedelta(days=1)


def day_after(day: DateLike, n: int = 1) -> dt.date:
    return as_date(day) + dt.timedelta(days=n)


def day_range(first_day: DateLike, last_day: DateLike) -> list[dt.date]:
    first, last = as_date(first_day), as_date(last_day)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _ts(day: dt.date) -> Column:
    return F.lit(day).cast("timestamp_ntz")


def hour_start(column: str) -> Column:
    """The hour a wall-clock time lies in, whatever the session's time zone."""
    time = F.col(column)
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def wall_micros(column: str | Column) -> Column:
    """Microseconds from 1970 to a wall-clock time; differences of two don't depend on the
    session's time zone, nor on hours that a zone skips or repeats."""
    time = F.col(column) if isinstance(column, str) else column
    days = F.datediff(time.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = days * 1440 + F.hour(time) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("long")


def event_day(column: str | Column = "time") -> Column:
    """Calendar day of an event time (no zone conversion for TIMESTAMP_NTZ)."""
    return F.to_date(F.col(column) if isinstance(column, str) else column)


def within_days(first_day: DateLike, last_day: DateLike, column: str = "time") -> Column:
    """Events whose day lies in [first_day, last_day], both ends included."""
    first, last = as_date(first_day), as_date(last_day)
    c = F.col(column)
    return (c >= _ts(first)) & (c < _ts(last + dt.timedelta(days=1)))


def days_of(df: DataFrame, first_day: DateLike, last_day: DateLike | None = None) -> DataFrame:
    """Rows of ``df`` whose event day lies in [first_day, last_day] (one day by default).

    The predicate on ``time`` reaches the Parquet scan; when ``df`` is a landed log
    partitioned by ``event_date``, the same range on that column prunes partitions too,
    which Spark cannot derive from the ``time`` predicate by itself.
    """
    last = first_day if last_day is None else last_day
    selected = df.where(within_days(first_day, last))
    if "event_date" in df.columns:
        selected = selected.where(F.col("event_date").between(F.lit(as_date(first_day)), F.lit(as_date(last))))
    return selected


def on_day(day: DateLike, column: str = "time") -> Column:
    """Events of one calendar day."""
    return within_days(day, day, column)


def is_like() -> Column:
    """Exact, case-sensitive match: 'Like' and ' like' are other actions."""
    return F.col("action") == F.lit("like")


def is_view() -> Column:
    return F.col("action") == F.lit("view")


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 otherwise (a NULL condition counts as 0)."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def likes() -> Column:
    return F.count_if(is_like())


def views() -> Column:
    return F.count_if(is_view())


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """True division as a double; NULL when the divisor is 0 or NULL."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_half_even(column: str | Column, digits: int = 2) -> Column:
    """Scale, round half to even on the double, unscale: 0.575 -> 0.57, 0.125 -> 0.12."""
    c = F.col(column) if isinstance(column, str) else column
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def format_ratio(column: str | Column, digits: int) -> Column:
    """Fixed-point text with ``digits`` decimals, 'n/a' for NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c.isNull(), F.lit("n/a")).otherwise(F.format_string(f"%.{digits}f", c))
