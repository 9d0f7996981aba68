"""Accounts that act like scripts, and what the daily KPIs look like without them.

Three signs give a script away. People sleep, so a day's longest pause tells whether an account ever
does: ``restless`` ones have hardly a pause at all, day after day. And people don't act in step:
``periodic`` accounts have the same number of seconds between most of their actions. ``tireless``
ones do several times as much in a day as the busiest hundredth of all accounts.

Actions are reduced to one row per account and hour before pauses are looked for, and steps are
measured within an hour, so an account with a large share of a log is never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import event_day, is_like, is_view, ratio
from feedpulse.operators.joins import deal

LEAST_DAYS = 5  # days on which an account has to act for its pauses to count
LONGEST_PAUSE = 2  # hours without an action that a restless account has on half of its days at most
LEAST_STEPS = 30
TIRELESS = 3.0  # times the 99th percentile of actions per active day
SAME_STEP = 0.5  # share of the most frequent step of a periodic account


def automated_accounts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """user_id, active_days, actions_per_day, pause_hours (median over days of the longest pause between two hours
    with an action), same_step (share of the most frequent number of seconds between actions),
    restless, periodic and tireless, for each account with one of the three signs.

    Feed rows and sent messages are actions; copies of a row count once.
    """
    second = F.date_trunc("second", F.col("time"))
    log = feed.select("user_id", second.alias("time")).unionByName(messages.select("user_id", second.alias("time")))
    hour = (F.unix_date(event_day("time")) * 24 + F.hour("time")).alias("hour")
    known = log.where("user_id IS NOT NULL AND time IS NOT NULL").select("user_id", "time", hour)
    actions = deal(known, "user_id", "hour").distinct()

    hours = actions.groupBy("user_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    pause = F.col("hour") - F.lag("hour").over(Window.partitionBy("user_id").orderBy("hour")) - 1
    daily = deal(hours, "user_id").withColumn("pause", pause).groupBy("user_id", F.floor(F.col("hour") / 24).alias("day")).agg(F.max("pause").alias("pause"), F.sum("n").alias("n"))
    pauses = daily.groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days"), F.percentile_approx("pause", 0.5).alias("pause_hours"), F.avg("n").alias("actions_per_day"))
    pauses = pauses.checkpoint()
    busiest = pauses.agg(F.percentile_approx("actions_per_day", 0.99).alias("busiest"))  # one row

    in_hour = Window.partitionBy("user_id", "hour").orderBy("time")
    step = F.minute("time") * 60 + F.second("time")
    steps = actions.withColumn("step", step - F.lag(step).over(in_hour)).where("step IS NOT NULL").groupBy("user_id", "step").count()
    regular = steps.groupBy("user_id").agg(F.sum("count").alias("steps"), (F.max("count") / F.sum("count")).alias("same_step"))

    restless = (F.col("active_days") >= LEAST_DAYS) & (F.col("pause_hours") <= LONGEST_PAUSE)
    periodic = (F.col("steps") >= LEAST_STEPS) & (F.col("same_step") >= SAME_STEP)
    tireless = (F.col("active_days") >= LEAST_DAYS) & (F.col("actions_per_day") >= TIRELESS * F.col("busiest"))
    signs = pauses.join(regular, "user_id", "left").join(F.broadcast(busiest)).withColumns(
        {"restless": restless, "periodic": F.coalesce(periodic, F.lit(False)), "tireless": tireless}
    )
    return signs.where("restless OR periodic OR tireless").select(
        "user_id", "active_days", "actions_per_day", "pause_hours", "same_step", "restless", "periodic", "tireless"
    )


def feed_kpis_without(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Daily feed KPIs over all users and, with the suffix ``_people``, without some accounts."""
    day = event_day("time").alias("day")
    per_user = feed.groupBy(day, "user_id").agg(F.count_if(is_view()).alias("views"), F.count_if(is_like()).alias("likes")).where("day IS NOT NULL")
    marked = per_user.join(accounts.select("user_id", F.lit(True).alias("_left_out")), "user_id", "left")
    people = F.col("_left_out").isNull()
    sums = marked.groupBy("day").agg(
        F.count("user_id").alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.count(F.when(people, F.col("user_id"))).alias("dau_people"),
        *[F.coalesce(F.sum(F.when(people, F.col(c))), F.lit(0)).alias(f"{c}_people") for c in ("views", "likes")],
    )
    return sums.withColumn("ctr", ratio("likes", "views")).withColumn("ctr_people", ratio("likes_people", "views_people"))
