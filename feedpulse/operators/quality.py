"""Data-quality checks and audits of the raw logs: validation, duplicates, late arrivals.

The nightly load of day d runs at 23:00 on d + 1; rows received after that moment are
missing from the report table until the day is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_day, is_like, is_view, ratio
from feedpulse.operators.joins import deal

# Hour of the nightly load on the day after the report day.
NIGHTLY_LOAD_HOUR = 23


def feed_checks() -> tuple:
    """Feed checks in order; the first failing one names the reason."""
    return (
        ("null_user", F.col("user_id").isNull()),
        ("null_post", F.col("post_id").isNull()),
        ("null_time", F.col("time").isNull()),
        ("null_action", F.col("action").isNull()),
        ("future_time", F.col("time") > F.col("received_at")),
    )


def message_checks(receiver: str = "receiver_id") -> tuple:
    """Message checks in order; the first failing one names the reason."""
    return (
        ("null_sender", F.col("user_id").isNull()),
        ("null_receiver", F.col(receiver).isNull()),
        ("null_time", F.col("time").isNull()),
        ("future_time", F.col("time") > F.col("received_at")),
    )


def first_failure(checks) -> Column:
    """The name of the first failing check, NULL when every check passes."""
    expr = None
    for name, failed in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def tag_feed_rows(feed: DataFrame) -> DataFrame:
    """All feed rows with ``reason`` (NULL for good rows)."""
    return feed.withColumn("reason", first_failure(feed_checks()))


def tag_message_rows(messages: DataFrame, receiver: str = "receiver_id") -> DataFrame:
    """All message rows with ``reason`` (NULL for good rows)."""
    return messages.withColumn("reason", first_failure(message_checks(receiver)))


def nightly_load_time(day: Column) -> Column:
    """23:00 on the day after ``day``, as TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.lit(NIGHTLY_LOAD_HOUR), F.lit(0), F.lit(0)
    ) + F.expr("INTERVAL 1 DAY")


def arrived_by_nightly_load() -> Column:
    """True when a row was stored before the nightly load of its event day."""
    return F.col("received_at") <= nightly_load_time(event_day("time"))


def duplicate_rows_report(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per log and day: rows, distinct rows (NULL equal to NULL) and extra copies.

    Grouping on every column treats NULLs as equal. Hardly any rows are copies, so they are dealt
    to their partitions first: collecting whole rows before that would only take memory.
    """

    def audit(df: DataFrame, name: str) -> DataFrame:
        copies = deal(df, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return (
            copies.groupBy(event_day("time").alias("day"))
            .agg(F.sum("_n").cast("long").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(
                F.lit(name).alias("table_name"),
                "day",
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )

    return audit(feed, "feed_actions").unionByName(audit(messages, "message_actions"))


def late_events_report(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per log and day: rows, rows received after the nightly load, their share, and the
    latest arrival."""

    def audit(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy(event_day("time").alias("day"))
            .agg(
                F.count(F.lit(1)).alias("total_rows"),
                F.count_if(~arrived_by_nightly_load()).alias("late_rows"),
                F.max("received_at").alias("last_received_at"),
            )
            .select(
                F.lit(name).alias("table_name"),
                "day",
                "total_rows",
                "late_rows",
                ratio("late_rows", "total_rows").alias("late_share"),
                "last_received_at",
            )
        )

    return audit(feed, "feed_actions").unionByName(audit(messages, "message_actions"))


def likes_without_views(feed: DataFrame) -> DataFrame:
    """Per day of the like: likes, and likes with no earlier-or-same-time view of the same
    post by the same user.

    Only the first view time per (user, post) matters, so views are reduced to it before
    the join; the join key (user, post) spreads even the most popular post.
    """
    first_view = (
        feed.where(is_view())
        .groupBy("user_id", "post_id")
        .agg(F.min("time").alias("_first_view"))
    )
    like_rows = feed.where(is_like()).select("user_id", "post_id", "time")
    judged = like_rows.join(first_view, ["user_id", "post_id"], "left")
    unviewed = F.col("_first_view").isNull() | (F.col("_first_view") > F.col("time"))
    return (
        judged.groupBy(event_day("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("likes"), F.count_if(unviewed).alias("unviewed_likes"))
        .withColumn("unviewed_share", ratio("unviewed_likes", "likes"))
    )


# DuckDB statements stating what the operators above return.

FEED_ACTIONS_VALIDATE_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'null_user'
               WHEN post_id IS NULL THEN 'null_post'
               WHEN time IS NULL THEN 'null_time'
               WHEN action IS NULL THEN 'null_action'
               WHEN time > received_at THEN 'future_time' END AS reason
FROM feed_actions
WHERE user_id IS NULL OR post_id IS NULL OR time IS NULL OR action IS NULL
   OR time > received_at
"""

MESSAGE_ACTIONS_VALIDATE_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN 'null_sender'
               WHEN reciever_id IS NULL THEN 'null_receiver'
               WHEN time IS NULL THEN 'null_time'
               WHEN time > received_at THEN 'future_time' END AS reason
FROM message_actions
WHERE user_id IS NULL OR reciever_id IS NULL OR time IS NULL OR time > received_at
"""

DUPLICATE_ROWS_REPORT_SQL = """
WITH f AS (SELECT CAST(time AS DATE) AS day, count(*) AS n FROM feed_actions GROUP BY ALL),
ff AS (SELECT CAST(time AS DATE) AS day, count(*) AS n
       FROM (SELECT DISTINCT * FROM feed_actions) GROUP BY 1),
m AS (SELECT CAST(time AS DATE) AS day, count(*) AS n FROM message_actions GROUP BY ALL),
mm AS (SELECT CAST(time AS DATE) AS day, count(*) AS n
       FROM (SELECT DISTINCT * FROM message_actions) GROUP BY 1)
SELECT 'feed_actions' AS table_name, f.day, f.n AS total_rows, ff.n AS distinct_rows,
       f.n - ff.n AS extra_copies FROM f JOIN ff ON f.day IS NOT DISTINCT FROM ff.day
UNION ALL
SELECT 'message_actions', m.day, m.n, mm.n, m.n - mm.n
FROM m JOIN mm ON m.day IS NOT DISTINCT FROM mm.day
"""

_LATE = "received_at > CAST(CAST(time AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY + INTERVAL 23 HOUR"

LATE_EVENTS_REPORT_SQL = f"""
SELECT 'feed_actions' AS table_name, CAST(time AS DATE) AS day, count(*) AS total_rows,
       count(*) FILTER (WHERE {_LATE}) AS late_rows,
       CAST(count(*) FILTER (WHERE {_LATE}) AS DOUBLE) / count(*) AS late_share,
       max(received_at) AS last_received_at
FROM feed_actions GROUP BY 2
UNION ALL
SELECT 'message_actions', CAST(time AS DATE), count(*), count(*) FILTER (WHERE {_LATE}),
       CAST(count(*) FILTER (WHERE {_LATE}) AS DOUBLE) / count(*), max(received_at)
FROM message_actions GROUP BY 2
"""

LIKES_WITHOUT_VIEWS_SQL = """
WITH v AS (SELECT user_id, post_id, min(time) AS first_view FROM feed_actions
           WHERE action = 'view' GROUP BY 1, 2),
l AS (SELECT f.time, v.first_view FROM feed_actions f
      LEFT JOIN v ON f.user_id = v.user_id AND f.post_id = v.post_id
      WHERE f.action = 'like')
SELECT CAST(time AS DATE) AS day, count(*) AS likes,
       count(*) FILTER (WHERE first_view IS NULL OR first_view > time) AS unviewed_likes,
       CAST(count(*) FILTER (WHERE first_view IS NULL OR first_view > time) AS DOUBLE)
         / count(*) AS unviewed_share
FROM l GROUP BY 1
"""


def late_rows_report_impact(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Report values that the nightly load got wrong because rows arrived after it ran.

    ``loaded`` is what the report had from the rows received by 23:00 the next day, ``complete``
    what it has from all rows. Each log is read once: a row that was in time counts for two
    reports of its day, a late one only for the complete report. The two are then unpivoted to
    one value per (day, dimension, value, measure) and summed per side: a key missing on one
    side counts as 0 there, and no join is needed.
    """
    from feedpulse.operators.slices import dimension_report_by_day
    from feedpulse.schemas import MEASURES

    def both_reports(log: DataFrame) -> DataFrame:
        reports = F.when(arrived_by_nightly_load(), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
        return log.withColumn("_loaded", F.explode(reports)).withColumn("event_date", F.struct(event_day("time").alias("day"), "_loaded"))

    keys = ["event_date", "dimension", "dimension_value"]
    report = dimension_report_by_day(both_reports(feed), both_reports(messages))
    long = report.withColumn("_loaded", F.col("event_date._loaded")).withColumn("event_date", F.col("event_date.day")).unpivot(
        [*keys, "_loaded"], list(MEASURES), "measure", "_value"
    )
    compared = long.groupBy(*keys, "measure").agg(
        F.sum(F.when(F.col("_loaded"), F.col("_value")).otherwise(0)).cast("long").alias("loaded"),
        F.sum(F.when(~F.col("_loaded"), F.col("_value")).otherwise(0)).cast("long").alias("complete"),
    )
    return compared.where(F.col("loaded") != F.col("complete"))


def _late_impact_sql() -> str:
    from feedpulse.operators.activity import activity_sql
    from feedpulse.operators.slices import _report_sql
    from feedpulse.schemas import MEASURES, REPORT_DIMENSIONS

    on_time = f"NOT ({_LATE})"
    loaded = _report_sql(activity_sql(on_time)["merged"], REPORT_DIMENSIONS)
    complete = _report_sql(activity_sql("TRUE")["merged"], REPORT_DIMENSIONS)
    measures = ", ".join(MEASURES)
    return f"""
WITH lo AS ({loaded}), co AS ({complete}),
l AS (UNPIVOT lo ON {measures} INTO NAME measure VALUE v),
c AS (UNPIVOT co ON {measures} INTO NAME measure VALUE v)
SELECT coalesce(l.event_date, c.event_date) AS event_date,
       coalesce(l.dimension, c.dimension) AS dimension,
       coalesce(l.dimension_value, c.dimension_value) AS dimension_value,
       coalesce(l.measure, c.measure) AS measure,
       coalesce(l.v, 0) AS loaded, coalesce(c.v, 0) AS complete
FROM l FULL OUTER JOIN c
  ON l.event_date = c.event_date AND l.dimension = c.dimension
 AND l.dimension_value IS NOT DISTINCT FROM c.dimension_value AND l.measure = c.measure
WHERE coalesce(l.v, 0) <> coalesce(c.v, 0)
"""


LATE_ROWS_REPORT_IMPACT_SQL = _late_impact_sql()
