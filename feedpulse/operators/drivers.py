"""Why the click-through rate moved: what each audience and post added to the change.

The change of the rate is a sum over the values of any one dimension. Each value's part is split
into a rate effect (its own rate changed) and a mix effect (its share of all views changed), by
averages of both days, so that neither day is the base.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import DateLike, day_after, is_like, is_view, on_day, within_days, yesterday
from feedpulse.schemas import ATTRIBUTES

DIMENSIONS = (*ATTRIBUTES, "post_id")
COUNTS = ("views", "likes", "prev_views", "prev_likes")


def _of(part: str, whole: str) -> Column:
    return F.col(part) / F.nullif(F.col(whole), F.lit(0))


def ctr_change_drivers(feed: DataFrame, run_date: DateLike) -> DataFrame:
    """Per dimension and value: views and likes on the day before ``run_date`` and on the day
    before that, and the value's rate_effect and mix_effect on the click-through rate.

    In each dimension the effects add up to the change of the rate. Without views on either day
    there is no rate to explain, and no row.
    """
    day = yesterday(run_date)
    before = day_after(day, -1)
    rows = feed.where(within_days(before, day) & F.col("action").isin("view", "like"))
    kinds = [is_view() & on_day(day), is_like() & on_day(day), is_view() & on_day(before), is_like() & on_day(before)]
    values = rows.select(*[kind.cast("long").alias(name) for kind, name in zip(kinds, COUNTS)], *[F.col(d).cast("string").alias(d) for d in DIMENSIONS])
    counts = values.unpivot(list(COUNTS), list(DIMENSIONS), "dimension", "dimension_value").groupBy("dimension", "dimension_value").agg(*[F.sum(c).alias(c) for c in COUNTS]).checkpoint()

    totals = counts.where(F.col("dimension") == DIMENSIONS[0]).agg(*[F.sum(c).alias(f"all_{c}") for c in COUNTS])
    shares = counts.join(F.broadcast(totals), (F.col("all_views") > 0) & (F.col("all_prev_views") > 0))  # one row

    share, prev_share = _of("views", "all_views"), _of("prev_views", "all_prev_views")
    rate_effect = (_of("likes", "views") - _of("prev_likes", "prev_views")) * (share + prev_share) / 2
    whole = _of("likes", "all_views") - _of("prev_likes", "all_prev_views")
    ctrs = _of("all_likes", "all_views") + _of("all_prev_likes", "all_prev_views")
    effects = shares.withColumn("rate_effect", F.coalesce(rate_effect, F.lit(0.0)))
    return effects.select("dimension", "dimension_value", *COUNTS, "rate_effect", (whole - F.col("rate_effect") - (share - prev_share) * ctrs / 2).alias("mix_effect"))


# DuckDB statement stating what is returned.
CTR_CHANGE_DRIVERS_SQL = """
WITH f AS (SELECT *, time::DATE = {run_date} - 1 AS now FROM feed_actions
           WHERE action IN ('view', 'like') AND time::DATE BETWEEN {run_date} - 2 AND {run_date} - 1),
d AS (""" + " UNION ALL ".join(f"SELECT '{d}' AS dimension, {d}::VARCHAR AS dimension_value, action, now FROM f" for d in DIMENSIONS) + """),
c AS (SELECT dimension, dimension_value, count(*) FILTER (now AND action = 'view') AS views, count(*) FILTER (now AND action = 'like') AS likes,
        count(*) FILTER (NOT now AND action = 'view') AS prev_views, count(*) FILTER (NOT now AND action = 'like') AS prev_likes FROM d GROUP BY ALL),
t AS (SELECT *, sum(views) OVER w AS v, sum(likes) OVER w AS l, sum(prev_views) OVER w AS v0, sum(prev_likes) OVER w AS l0
      FROM c WINDOW w AS (PARTITION BY dimension)),
r AS (SELECT *, CASE WHEN views = 0 OR prev_views = 0 THEN 0 ELSE (likes / views - prev_likes / prev_views) * (views / v + prev_views / v0) / 2 END AS rate_effect
      FROM t WHERE v > 0 AND v0 > 0)
SELECT dimension, dimension_value, views, likes, prev_views, prev_likes, rate_effect,
       likes / v - prev_likes / v0 - rate_effect - (views / v - prev_views / v0) * (l / v + l0 / v0) / 2 AS mix_effect FROM r
"""
