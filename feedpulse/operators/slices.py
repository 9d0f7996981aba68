"""Dimension slices of daily activity: the nightly report and its variants.

A slice sums per-user counters over all users sharing a dimension value. Sums are linear,
so the feed side never needs its per-user rows: raw feed rows are first reduced to one row
per (day, attribute tuple) - a map-side partial aggregation with a tiny shuffle - and the
messenger side contributes its per-user rows, which carry the inner sent/received match.
One ``GROUPING SETS`` aggregation over that union then yields every dimension at once,
reading the input once. Rows are labelled with ``grouping()``, not ``isNull``, so a NULL
attribute stays a value of its own and is never mistaken for a rolled-up one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import (
    DateLike,
    days_of,
    is_like,
    is_view,
    yesterday,
)
from feedpulse.operators.activity import (
    RANGE_SQL,
    USER_ACTIVITY_SQL,
    YESTERDAY_SQL,
    activity_sql,
    message_activity_by_day,
    with_event_date,
)
from feedpulse.schemas import ATTRIBUTES, MEASURES, REPORT_COLUMNS, REPORT_DIMENSIONS


def _sums() -> list:
    return [F.sum(m).cast("long").alias(m) for m in MEASURES]


def activity_rows(
    feed: DataFrame, messages: DataFrame, attributes: Sequence[str] = REPORT_DIMENSIONS
) -> DataFrame:
    """Rows whose per-key sums equal the per-user activity table's sums.

    Feed rows are summed per (event_date, attributes); messenger rows are the per-user
    inner match of sent and received counts. Any grouping over (event_date, subset of
    attributes) gives the same totals and the same set of values as grouping the per-user
    activity table would.
    """
    attrs = list(attributes)
    return rows_from_parts(feed_counts(feed, attrs), message_activity_by_day(messages, attrs), attrs)


def feed_counts(feed: DataFrame, attributes: Sequence[str] = REPORT_DIMENSIONS) -> DataFrame:
    """Views and likes per (event_date, attributes): sums that can be added up again."""
    return (
        with_event_date(feed)
        .groupBy("event_date", *attributes)
        .agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes"))
    )


def rows_from_parts(
    feed_part: DataFrame, message_activity: DataFrame, attributes: Sequence[str] = REPORT_DIMENSIONS
) -> DataFrame:
    """Union of feed counts per attribute tuple and per-user messenger activity, with
    zeros for the other side's measures."""
    attrs = list(attributes)
    zero = F.lit(0).cast("long")
    feed_side = feed_part.select(
        "event_date", *attrs, "views", "likes", *[zero.alias(m) for m in MEASURES[2:]]
    )
    message_side = message_activity.select(
        "event_date", *attrs, zero.alias("views"), zero.alias("likes"), *MEASURES[2:]
    )
    return feed_side.unionByName(message_side)


def slice_report(rows: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Stack one slice per dimension: (event_date, dimension, dimension_value, measures)."""
    dims = list(dimensions)
    grouped = rows.groupingSets([["event_date", d] for d in dims], "event_date", *dims).agg(
        *_sums(), *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    dimension = F.coalesce(*[F.when(F.col(f"_g_{d}") == 0, F.lit(d)) for d in dims])
    value = F.coalesce(
        *[F.when(F.col(f"_g_{d}") == 0, F.col(d).cast("string")) for d in dims]
    )
    return grouped.select(
        "event_date",
        dimension.alias("dimension"),
        value.alias("dimension_value"),
        *MEASURES,
    )


def dimension_report_by_day(
    feed: DataFrame,
    messages: DataFrame,
    dimensions: Sequence[str] = REPORT_DIMENSIONS,
    attributes: Sequence[str] = REPORT_DIMENSIONS,
) -> DataFrame:
    """The dimension report for every day present in the (already filtered) logs."""
    return slice_report(activity_rows(feed, messages, attributes), dimensions).select(
        *REPORT_COLUMNS
    )


def slice_by(feed: DataFrame, messages: DataFrame, run_date: DateLike, dimension: str) -> DataFrame:
    """One dimension of the report for D."""
    day = yesterday(run_date)
    return dimension_report_by_day(days_of(feed, day), days_of(messages, day), [dimension])


def slice_by_gender(feed: DataFrame, messages: DataFrame, run_date: DateLike) -> DataFrame:
    return slice_by(feed, messages, run_date, "gender")


def slice_by_age(feed: DataFrame, messages: DataFrame, run_date: DateLike) -> DataFrame:
    return slice_by(feed, messages, run_date, "age")


def slice_by_os(feed: DataFrame, messages: DataFrame, run_date: DateLike) -> DataFrame:
    return slice_by(feed, messages, run_date, "os")


def dimension_report(
    feed: DataFrame,
    messages: DataFrame,
    run_date: DateLike,
    dimensions: Sequence[str] = REPORT_DIMENSIONS,
) -> DataFrame:
    """The nightly report for D: gender, age and os slices stacked, no totals."""
    day = yesterday(run_date)
    return dimension_report_by_day(
        days_of(feed, day), days_of(messages, day), dimensions
    )


def dimension_report_range(
    feed: DataFrame, messages: DataFrame, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """The nightly report of every day in [first_day, last_day] in one pass; days never mix
    because event_date is part of every key, the sent/received match included."""
    return dimension_report_by_day(
        days_of(feed, first_day, last_day),
        days_of(messages, first_day, last_day),
    )


def dimension_report_extended(
    feed: DataFrame,
    messages: DataFrame,
    run_date: DateLike,
    dimensions: Sequence[str] = ATTRIBUTES,
) -> DataFrame:
    """The report over all seven attributes: the per-user tuple holds all of them."""
    day = yesterday(run_date)
    return dimension_report_by_day(
        days_of(feed, day), days_of(messages, day), dimensions, ATTRIBUTES
    )


def crossed_dimension_cube(feed: DataFrame, messages: DataFrame, run_date: DateLike) -> DataFrame:
    """Measures for every subset of (gender, age, os), subtotals and grand total included.

    ``level`` names the grouped attributes ('' for the grand total), which tells a NULL
    attribute value apart from a rolled-up one.
    """
    day = yesterday(run_date)
    dims = list(REPORT_DIMENSIONS)
    rows = activity_rows(days_of(feed, day), days_of(messages, day))
    sets = [["event_date", *s] for n in range(len(dims) + 1) for s in combinations(dims, n)]
    grouped = rows.groupingSets(sets, "event_date", *dims).agg(
        *_sums(), *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    level = F.concat_ws(",", *[F.when(F.col(f"_g_{d}") == 0, F.lit(d)) for d in dims])
    return grouped.select("event_date", level.alias("level"), *dims, *MEASURES)


_MEASURE_SUMS = ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in MEASURES)


def _slice_sql(activity_sql: str, dimension: str) -> str:
    return (
        f"SELECT event_date, '{dimension}' AS dimension, CAST({dimension} AS VARCHAR) AS dimension_value, "
        f"{_MEASURE_SUMS} FROM ({activity_sql}) GROUP BY event_date, {dimension}"
    )


def _report_sql(activity_sql: str, dimensions: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(_slice_sql(activity_sql, d) for d in dimensions)


# DuckDB statements stating what the operators above return.

SLICE_BY_GENDER_SQL = _report_sql(USER_ACTIVITY_SQL, ["gender"])
SLICE_BY_AGE_SQL = _report_sql(USER_ACTIVITY_SQL, ["age"])
SLICE_BY_OS_SQL = _report_sql(USER_ACTIVITY_SQL, ["os"])
DIMENSION_REPORT_SQL = _report_sql(USER_ACTIVITY_SQL, REPORT_DIMENSIONS)
DIMENSION_REPORT_RANGE_SQL = _report_sql(activity_sql(RANGE_SQL)["merged"], REPORT_DIMENSIONS)
DIMENSION_REPORT_EXTENDED_SQL = _report_sql(
    activity_sql(YESTERDAY_SQL, ATTRIBUTES)["merged"], ATTRIBUTES
)

_SETS = ", ".join(
    "(" + ", ".join(["event_date", *s]) + ")"
    for n in range(len(REPORT_DIMENSIONS) + 1)
    for s in combinations(REPORT_DIMENSIONS, n)
)
_LEVEL = ", ".join(
    f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in REPORT_DIMENSIONS
)
CROSSED_DIMENSION_CUBE_SQL = f"""
SELECT event_date, concat_ws(',', {_LEVEL}) AS level, gender, age, os, {_MEASURE_SUMS}
FROM ({USER_ACTIVITY_SQL})
GROUP BY GROUPING SETS ({_SETS})
"""
