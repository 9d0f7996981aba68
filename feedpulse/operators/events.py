"""One clean table of everything people do in the app."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_day
from feedpulse.operators.joins import join_short_list

DEFAULT_MAX_DELAY_DAYS = 7
SYSTEMS = ("Android", "iOS")


def _trimmed(column: str) -> Column:
    """Without leading and trailing white space of any kind."""
    return F.regexp_replace(column, r"(?U)^\s+|\s+$", "")


def _once(log: DataFrame, max_delay_days: float) -> DataFrame:
    """Each row once, with ``event_time`` and ``event_date``.

    Copies meet where the rest of their day is, so the result can be written by day as it is. A day
    is spread over a share of the shuffle partitions.
    """
    delay = F.make_dt_interval(secs=F.lit(max_delay_days * 86_400))
    wrong_clock = (F.col("time") > F.col("received_at")) | (F.col("time") < F.col("received_at") - delay)
    dated = log.withColumn("event_time", F.when(wrong_clock, F.col("received_at")).otherwise(F.col("time"))).withColumn("event_date", event_day("event_time"))
    parts = max(1, int(log.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 25)
    return dated.withColumn("_part", F.pmod(F.xxhash64(*log.columns), F.lit(parts))).repartition("event_date", "_part").distinct().drop("_part")


def app_events_clean(users: DataFrame, feed: DataFrame, messages: DataFrame, max_delay_days: float = DEFAULT_MAX_DELAY_DAYS) -> DataFrame:
    """Both logs as one table of events, each once however often its row was sent again.

    ``event_time`` is the device's time, or the time of arrival if the device's clock was ahead or
    more than ``max_delay_days`` behind it. Actions are in lower case, systems and cities spelled
    as in ``SYSTEMS`` and the user table (a city with two spellings there stays as logged).
    """
    feed_events = _once(feed, max_delay_days).withColumn("product", F.lit("feed")).withColumn("action", F.lower(_trimmed("action"))).withColumnRenamed("post_id", "target_id")
    sent = _once(messages, max_delay_days).withColumn("product", F.lit("messenger")).withColumn("action", F.lit("message")).withColumnRenamed("receiver_id", "target_id")
    events = feed_events.unionByName(sent)

    system = F.coalesce(*[F.when(F.lower("os") == s.lower(), s) for s in SYSTEMS], F.col("os"))
    events = events.withColumn("os", _trimmed("os")).withColumn("os", system)

    spellings = users.where("city IS NOT NULL").groupBy(F.lower("city").alias("_city")).agg(F.min("city").alias("_known"), F.max("city").alias("_other"))
    spellings = spellings.where("_known = _other").drop("_other")
    events = events.withColumn("city", _trimmed("city")).withColumn("_city", F.lower("city"))
    events = join_short_list(events, spellings, "_city", "left").withColumn("city", F.coalesce("_known", "city"))
    return events.select(
        "product", "user_id", "target_id", "action", "event_time", "gender", "age", "country", "city", "os", "source", "exp_group", "received_at", "event_date",
    )


# DuckDB statement stating what is returned.
APP_EVENTS_CLEAN_SQL = r"""
WITH e AS (
  SELECT 'feed' AS product, user_id, post_id AS target_id, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS action, time, gender, age, country,
         regexp_replace(city, '^\s+|\s+$', '', 'g') AS city, regexp_replace(os, '^\s+|\s+$', '', 'g') AS os, source, exp_group, received_at
  FROM (SELECT DISTINCT * FROM feed_actions)
  UNION ALL
  SELECT 'messenger', user_id, reciever_id, 'message', time, gender, age, country,
         regexp_replace(city, '^\s+|\s+$', '', 'g'), regexp_replace(os, '^\s+|\s+$', '', 'g'), source, exp_group, received_at
  FROM (SELECT DISTINCT * FROM message_actions)),
c AS (SELECT lower(city) AS low, min(city) AS spelling FROM users GROUP BY 1 HAVING count(DISTINCT city) = 1),
t AS (SELECT e.*, spelling, CASE WHEN time > received_at OR time < received_at - INTERVAL 7 DAY THEN received_at ELSE time END AS event_time
      FROM e LEFT JOIN c ON lower(e.city) = c.low)
SELECT product, user_id, target_id, action, event_time, gender, age, country, coalesce(spelling, city) AS city,
       CASE lower(os) WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE os END AS os, source, exp_group, received_at, event_time::DATE AS event_date FROM t
"""
