"""How accounts come, get going, stay and leave.

``weekly_growth_accounting`` reduces both logs to one row per user and week before anything else,
so an account's weeks are a short list however active it is. ``activation_funnel`` reads views,
likes and messages once each; every step reduces to one time per account before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import is_like, is_view


def weekly_growth_accounting(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Active users of every week (from Monday), split into new, retained and returned ones, and
    those who were active the week before but no longer.

    Feed rows and sent messages count as activity. A week without activity has a row only if the
    week before had some and a later week has some again.
    """
    week = F.to_date(F.date_trunc("week", F.col("time"))).alias("week_start")
    weeks = feed.select("user_id", week).unionByName(messages.select("user_id", week)).where("user_id IS NOT NULL AND week_start IS NOT NULL").distinct()
    own = Window.partitionBy("user_id").orderBy("week_start")
    before, after = F.lag("week_start").over(own), F.lead("week_start").over(own)
    state = F.when(before.isNull(), "new").when(before == F.date_sub("week_start", 7), "retained").otherwise("returned")
    moves = weeks.select("week_start", state.alias("state"), F.coalesce(after != F.date_add("week_start", 7), F.lit(True)).alias("leaves"))
    counts = moves.groupBy("week_start").agg(
        *[F.count_if(F.col("state") == s).alias(f"{s}_users") for s in ("new", "retained", "returned")], F.count_if("leaves").alias("leaving")
    )
    none = F.lit(0).cast("long")
    states = ("new_users", "retained_users", "returned_users")
    gone = counts.select(F.date_add("week_start", 7).alias("week_start"), *[none.alias(s) for s in states], F.col("leaving").alias("churned_users"))
    table = counts.select("week_start", *states, none.alias("churned_users")).unionByName(gone).groupBy("week_start").agg(
        *[F.sum(c).alias(c) for c in (*states, "churned_users")]
    ).withColumn("active_users", sum((F.col(s) for s in states), start=F.lit(0)))
    last = F.max(F.when(F.col("active_users") > 0, F.col("week_start"))).over(Window.partitionBy())  # over one row a week
    kept = table.withColumn("_last", last).where("week_start <= _last")
    return kept.select("week_start", F.col("active_users").cast("long").alias("active_users"), *states, "churned_users")


def activation_funnel(users: DataFrame, feed: DataFrame, messages: DataFrame, days: int = 7) -> DataFrame:
    """How many accounts of every sign-up day and source got to their first view, then to a like
    and then to a message of their own, all within ``days`` after signing up."""
    accounts = users.select("user_id", "registered_at", "source")

    def first(log: DataFrame, reached: DataFrame, since: str, name: str) -> DataFrame:
        """The first row of each account from its last step to the end of its window."""
        rows = log.select("user_id", "time").join(reached, "user_id")
        end = F.col("registered_at") + F.expr(f"INTERVAL {int(days)} DAYS")
        return rows.where((F.col("time") >= F.col(since)) & (F.col("time") < end)).groupBy("user_id", "registered_at").agg(F.min("time").alias(name))

    viewed = first(feed.where(is_view()), accounts.select("user_id", "registered_at"), "registered_at", "first_view").checkpoint()
    liked = first(feed.where(is_like()), viewed, "first_view", "first_like").checkpoint()
    messaged = first(messages, liked, "first_like", "first_message")
    steps = accounts.join(viewed.select("user_id", "first_view"), "user_id", "left").join(liked.select("user_id", "first_like"), "user_id", "left")
    steps = steps.join(messaged.select("user_id", "first_message"), "user_id", "left")
    return steps.groupBy(F.to_date("registered_at").alias("signup_day"), "source").agg(
        F.count(F.lit(1)).alias("signups"), F.count("first_view").alias("viewed"), F.count("first_like").alias("liked"), F.count("first_message").alias("messaged")
    )


# DuckDB statements stating what the operators above return.

WEEKLY_GROWTH_ACCOUNTING_SQL = """
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', time) AS DATE) AS week_start FROM
             (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
           WHERE user_id IS NOT NULL AND time IS NOT NULL),
w AS (SELECT week_start FROM a UNION SELECT week_start + 7 FROM a WHERE week_start + 7 <= (SELECT max(week_start) FROM a)),
f AS (SELECT user_id, min(week_start) AS first_week FROM a GROUP BY 1)
SELECT w.week_start,
       (SELECT count(*) FROM a WHERE a.week_start = w.week_start) AS active_users,
       (SELECT count(*) FROM f WHERE f.first_week = w.week_start) AS new_users,
       (SELECT count(*) FROM a JOIN a p USING (user_id) WHERE a.week_start = w.week_start AND p.week_start = w.week_start - 7) AS retained_users,
       (SELECT count(*) FROM a JOIN f USING (user_id) WHERE a.week_start = w.week_start AND f.first_week < w.week_start
          AND NOT EXISTS (SELECT 1 FROM a p WHERE p.user_id = a.user_id AND p.week_start = w.week_start - 7)) AS returned_users,
       (SELECT count(*) FROM a WHERE a.week_start = w.week_start - 7
          AND NOT EXISTS (SELECT 1 FROM a n WHERE n.user_id = a.user_id AND n.week_start = w.week_start)) AS churned_users
FROM w
"""

ACTIVATION_FUNNEL_SQL = """
WITH v AS (SELECT u.user_id, u.registered_at, min(f.time) AS t FROM users u JOIN feed_actions f USING (user_id)
           WHERE f.action = 'view' AND f.time >= u.registered_at AND f.time < u.registered_at + INTERVAL 7 DAY GROUP BY 1, 2),
l AS (SELECT v.user_id, v.registered_at, min(f.time) AS t FROM v JOIN feed_actions f USING (user_id)
      WHERE f.action = 'like' AND f.time >= v.t AND f.time < v.registered_at + INTERVAL 7 DAY GROUP BY 1, 2),
m AS (SELECT DISTINCT l.user_id FROM l JOIN message_actions s USING (user_id)
      WHERE s.time >= l.t AND s.time < l.registered_at + INTERVAL 7 DAY)
SELECT CAST(u.registered_at AS DATE) AS signup_day, u.source, count(*) AS signups, count(v.t) AS viewed, count(l.t) AS liked, count(m.user_id) AS messaged
FROM users u LEFT JOIN v USING (user_id) LEFT JOIN l USING (user_id) LEFT JOIN m USING (user_id) GROUP BY 1, 2
"""
