"""Digests and chart series: the morning reports' content as tables.

A digest is a one-row DataFrame holding the KPI values and a ``text`` column; a chart
series is a long (day, panel, metric, value) table that any plotting tool can draw. Both
are tiny and computed from the KPI operators, so the caller decides where they go: a
table, a file, or a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import DateLike, format_ratio, round_half_even, yesterday

# Digest wording: a printf template with the fields in order (ISO date, DAU, CTR text,
# likes, views); override it with the ``template`` argument.
FEED_DIGEST_TEMPLATE = (
    "News feed, %s: %d people took part.\n"
    "Likes per view came to %s,\n"
    "from %d likes and %d views."
)

# Fields in order: ISO date, feed DAU, messenger DAU, CTR text, likes, views, messages.
APP_DIGEST_TEMPLATE = (
    "Whole app, %s: %d people in the feed, %d writing messages.\n"
    "Likes per view came to %s, from %d likes and %d views.\n"
    "The messenger carried %d messages."
)

FEED_CHART_METRICS = ("dau", "ctr", "views", "likes")

# Panel of each line of the app chart, in drawing order.
APP_CHART_PANELS = (
    ("users", "dau"),
    ("sender_users", "dau"),
    ("ctr", "ctr"),
    ("likes", "events"),
    ("views", "events"),
    ("messages", "events"),
    ("likes_per_user", "per_user"),
    ("views_per_user", "per_user"),
    ("messages_per_user", "per_user"),
)


def _iso(column: str) -> F.Column:
    return F.date_format(F.col(column), "yyyy-MM-dd")


def feed_digest(kpis: DataFrame, template: str = FEED_DIGEST_TEMPLATE) -> DataFrame:
    """Add ``text`` to feed_kpis_yesterday's row; CTR shown to six decimals, 'n/a' if NULL.

    The printed CTR is rounded half to even first, so the text does not depend on how a
    formatter breaks decimal ties.
    """
    ctr_text = format_ratio(round_half_even("ctr", 6), 6)
    return kpis.select(
        "day", "dau", "likes", "views", "ctr",
        F.format_string(template, _iso("day"), "dau", ctr_text, "likes", "views").alias("text"),
    )


def app_digest(
    app_trend: DataFrame, run_date: DateLike, template: str = APP_DIGEST_TEMPLATE
) -> DataFrame:
    """The app trend's row for D as a digest; no row when D is missing from the trend."""
    day = yesterday(run_date)
    row = app_trend.where(F.col("day") == F.lit(day)).select(
        "day",
        F.col("users").alias("feed_dau"),
        F.col("sender_users").alias("messenger_dau"),
        round_half_even("ctr", 2).alias("ctr"),
        "likes",
        "views",
        "messages",
    )
    text = F.format_string(
        template, _iso("day"), "feed_dau", "messenger_dau", format_ratio("ctr", 2),
        "likes", "views", "messages",
    )
    return row.withColumn("text", text)


def feed_chart_series(trend: DataFrame) -> DataFrame:
    """Four one-line panels per trend day: dau, ctr, views, likes."""
    wide = trend.select("day", *[F.col(m).cast("double").alias(m) for m in FEED_CHART_METRICS])
    return wide.unpivot("day", list(FEED_CHART_METRICS), "metric", "value").select(
        "day", F.col("metric").alias("panel"), "metric", "value"
    )


def app_chart_series(app_trend: DataFrame) -> DataFrame:
    """Nine lines in four panels per app-trend day."""
    metrics = [m for m, _ in APP_CHART_PANELS]
    wide = app_trend.select("day", *[F.col(m).cast("double").alias(m) for m in metrics])
    panel = F.coalesce(
        *[F.when(F.col("metric") == F.lit(m), F.lit(p)) for m, p in APP_CHART_PANELS]
    )
    return wide.unpivot("day", metrics, "metric", "value").select(
        "day", panel.alias("panel"), "metric", "value"
    )


def _printf_sql(template: str) -> str:
    return "'" + template.replace("'", "''") + "'"


def _feed_digest_sql() -> str:
    from feedpulse.operators.kpis import FEED_KPIS_YESTERDAY_SQL

    ctr = "coalesce(printf('%.6f', round_even(ctr * 1000000, 0) / 1000000), 'n/a')"
    return f"""
SELECT day, dau, likes, views, ctr,
       printf({_printf_sql(FEED_DIGEST_TEMPLATE)}, strftime(day, '%Y-%m-%d'), dau, {ctr}, likes, views) AS text
FROM ({FEED_KPIS_YESTERDAY_SQL})
"""


def _app_digest_sql() -> str:
    from feedpulse.operators.kpis import APP_KPIS_TREND_SQL

    return f"""
WITH r AS (SELECT day, users AS feed_dau, sender_users AS messenger_dau,
                  round_even(ctr * 100, 0) / 100 AS ctr, likes, views, messages
           FROM ({APP_KPIS_TREND_SQL}) WHERE day = {{run_date}} - 1)
SELECT *, printf({_printf_sql(APP_DIGEST_TEMPLATE)}, strftime(day, '%Y-%m-%d'), feed_dau,
                 messenger_dau, coalesce(printf('%.2f', ctr), 'n/a'), likes, views, messages) AS text
FROM r
"""


def _feed_chart_sql() -> str:
    from feedpulse.operators.kpis import FEED_KPIS_TREND_SQL, unpivot_sql

    cols = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in FEED_CHART_METRICS)
    return f"""
WITH w AS (SELECT day, {cols} FROM ({FEED_KPIS_TREND_SQL})),
l AS ({unpivot_sql("w", ["day"], FEED_CHART_METRICS, "metric", "value")})
SELECT day, metric AS panel, metric, value FROM l
"""


def _app_chart_sql() -> str:
    from feedpulse.operators.kpis import APP_KPIS_TREND_SQL, unpivot_sql

    metrics = [m for m, _ in APP_CHART_PANELS]
    cols = ", ".join(f"CAST({m} AS DOUBLE) AS {m}" for m in metrics)
    panel = " ".join(f"WHEN '{m}' THEN '{p}'" for m, p in APP_CHART_PANELS)
    return f"""
WITH w AS (SELECT day, {cols} FROM ({APP_KPIS_TREND_SQL})),
l AS ({unpivot_sql("w", ["day"], metrics, "metric", "value")})
SELECT day, CASE metric {panel} END AS panel, metric, value FROM l
"""


# DuckDB statements stating what the operators above return.
FEED_DIGEST_SQL = _feed_digest_sql()
APP_DIGEST_SQL = _app_digest_sql()
FEED_CHART_SERIES_SQL = _feed_chart_sql()
APP_CHART_SERIES_SQL = _app_chart_sql()
