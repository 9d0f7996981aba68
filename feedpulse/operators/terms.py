"""Words and hashtags whose use in posts rises.

A post counts once for each of its terms. Posts are reduced to one count per term and day before
the week before is looked at, so a very common word is a short list of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_day

#: A run of letters, combining marks, digits and underscores, with a sign directly before it.
TERM = r"[#@]?[\p{L}\p{M}\p{Nd}_]+"


def trending_terms_daily(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k terms of each day whose posts exceed the daily mean of the seven days before most.

    The rise is 7 * posts - posts_prev_week; terms without one are left out. Ties go to the term
    with more posts, then to the smaller one.
    """
    terms = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)), F.lower))
    used = posts.select(event_day("created_at").alias("day"), F.explode(terms).alias("term")).where("day IS NOT NULL")
    daily = used.groupBy("day", "term").agg(F.count(F.lit(1)).alias("posts"))
    week = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    rising = daily.withColumn("posts_prev_week", F.coalesce(F.sum("posts").over(week), F.lit(0))).withColumn("_rise", 7 * F.col("posts") - F.col("posts_prev_week"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("_rise"), F.desc("posts"), "term"))
    return rising.where("_rise > 0").withColumn("rank", rank).where(F.col("rank") <= k).select("day", "rank", "term", "posts", "posts_prev_week")


# DuckDB statement stating what the operator above returns.
TRENDING_TERMS_DAILY_SQL = r"""
WITH t AS (SELECT DISTINCT post_id, CAST(created_at AS DATE) AS day, lower(unnest(regexp_extract_all(text, '[#@]?[\p{{L}}\p{{M}}\p{{Nd}}_]+'))) AS term FROM posts),
d AS (SELECT day, term, count(*) AS posts FROM t GROUP BY 1, 2),
r AS (SELECT d.day, d.term, d.posts, CAST(coalesce(sum(p.posts), 0) AS BIGINT) AS posts_prev_week
      FROM d LEFT JOIN d p ON p.term = d.term AND p.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY 1, 2, 3),
n AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY 7 * posts - posts_prev_week DESC, posts DESC, term) AS rank
      FROM r WHERE 7 * posts > posts_prev_week)
SELECT day, CAST(rank AS INTEGER) AS rank, term, posts, posts_prev_week FROM n WHERE rank <= {k}
"""
