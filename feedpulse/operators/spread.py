"""How posts spread through the messenger.

Of all messages that a viewer got from one sender before seeing a post, only the last one matters:
if the sender hadn't seen the post by then, they hadn't before either. Views and messages meet by
receiver and stretch of time, so a message is held only against views of the next hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import is_view, ratio, wall_micros


def post_word_of_mouth(feed: DataFrame, messages: DataFrame, window_hours: float = 24) -> DataFrame:
    """Per viewed post: its viewers, those of them who within ``window_hours`` before their first
    view got a message from somebody who had seen the post by then, and their share."""
    width = max(1, int(window_hours * 3_600_000_000))
    first = feed.where(is_view() & F.col("user_id").isNotNull()).groupBy("user_id", "post_id").agg(F.min("time").alias("time"))
    views = first.select("user_id", "post_id", wall_micros("time").alias("seen")).checkpoint()

    sent = messages.where("user_id <> receiver_id").select("user_id", "receiver_id", wall_micros("time").alias("sent")).distinct()
    sent = sent.withColumn("stretch", F.floor(F.col("sent") / width))
    stretch = F.floor(F.col("seen") / width)
    viewed = views.select(F.col("user_id").alias("receiver_id"), "post_id", "seen", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    just_before = F.col("sent").between(F.col("seen") - int(window_hours * 3_600_000_000), F.col("seen"))
    heard = sent.join(viewed, ["receiver_id", "stretch"]).where(just_before).groupBy("receiver_id", "post_id", "user_id").agg(F.max("sent").alias("sent"))
    told = heard.join(views, ["user_id", "post_id"]).where("seen <= sent").select("post_id", F.col("receiver_id").alias("user_id")).distinct()

    marks = views.select("post_id", F.lit(1).alias("viewer"), F.lit(0).alias("told"))
    marks = marks.unionByName(told.select("post_id", F.lit(0).alias("viewer"), F.lit(1).alias("told")))
    counts = marks.groupBy("post_id").agg(F.sum("viewer").alias("viewers"), F.sum("told").alias("told_viewers"))
    return counts.withColumn("told_share", ratio("told_viewers", "viewers"))


# DuckDB statement stating what is returned.
POST_WORD_OF_MOUTH_SQL = """
WITH v AS (SELECT user_id, post_id, min(time) AS seen FROM feed_actions WHERE action = 'view' AND user_id IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT b.user_id, b.post_id FROM message_actions m
      JOIN v b ON m.reciever_id = b.user_id AND m.time BETWEEN b.seen - INTERVAL {window_hours} HOUR AND b.seen
      JOIN v a ON m.user_id = a.user_id AND a.post_id = b.post_id AND a.seen <= m.time
      WHERE m.user_id <> m.reciever_id)
SELECT v.post_id, count(*) AS viewers, count(t.user_id) AS told_viewers, count(t.user_id) / count(*) AS told_share
FROM v LEFT JOIN t ON v.user_id = t.user_id AND v.post_id IS NOT DISTINCT FROM t.post_id GROUP BY 1
"""
