"""Posts for each user to see next.

Posts are listed by how many users saw or liked them lately: all together, and by topic. A user gets
the first posts new to them from the common list and from those of the topics they like best, and
of these the ones with the highest product of popularity and interest. Which places of a list are
new to a user follows from the gaps between the places that they know, so users never meet posts
that they don't end up with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import DateLike, as_date, is_like, is_view
from feedpulse.operators.joins import deal, join_hot_keys

RECENT_DAYS = 7  # of popularity
FAVOURITES = 3  # topics per user
INTEREST = 4.0  # how much more a post counts if its topic is all that a user looks at
COMMON = ""  # name of the list of all posts


def known_rows(log: DataFrame, run_date: DateLike) -> DataFrame:
    """What was logged and had arrived before the run date."""
    start = F.lit(dt.datetime.combine(as_date(run_date), dt.time())).cast("timestamp_ntz")
    return log.where((F.col("time") < start) & (F.col("received_at") < start))


def _placed(listed: DataFrame) -> DataFrame:
    """Add each post's ``place`` in its list: most popular first, then the latest.

    Posts are counted by popularity and day first, so that no task sorts a whole list."""
    step = ["list", "popularity", F.to_date("created_at").alias("_day")]
    in_order = Window.partitionBy("list").orderBy(F.desc("popularity"), F.desc("_day"))
    sizes = listed.groupBy(*step).agg(F.count(F.lit(1)).alias("_n")).withColumn("_before", F.sum("_n").over(in_order) - F.col("_n")).drop("_n")
    own = Window.partitionBy("list", "popularity", "_day").orderBy(F.desc("created_at"), "post_id")
    dated = listed.withColumn("_day", F.to_date("created_at")).join(sizes, ["list", "popularity", "_day"])
    return dated.withColumn("place", F.col("_before") + F.row_number().over(own)).drop("_before", "_day")


def _new_places(users: DataFrame, lists: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """user_id, list and place of the first k places of each of a user's lists that aren't known.

    ``users`` has a user's lists, ``lists`` their lengths and ``known`` the places known to users.
    """
    end = users.join(F.broadcast(lists), "list").select("user_id", "list", (F.col("length") + 1).alias("place"))
    marks = deal(known.join(users, ["user_id", "list"], "left_semi").select("user_id", "list", "place").unionByName(end), "user_id", "list")
    in_order = Window.partitionBy("user_id", "list").orderBy("place")
    before = F.coalesce(F.lag("place").over(in_order), F.lit(0))
    # As many places before a mark are new as aren't marks themselves.
    gaps = marks.select("user_id", "list", before.alias("before"), "place", (before - F.row_number().over(in_order) + 1).alias("free_before"))
    left = F.least(F.col("place") - F.col("before") - 1, F.lit(k) - F.col("free_before"))
    return gaps.where(left > 0).select("user_id", "list", F.explode(F.sequence(F.col("before") + 1, F.col("before") + left)).alias("place"))


def post_recommendations(feed: DataFrame, posts: DataFrame, run_date: DateLike, k: int = 10) -> DataFrame:
    """user_id, rank and post_id: k posts for each user of the feed, or all there are if fewer.

    Candidates were created before the run date; the user neither wrote them nor has a row on them.
    """
    start = F.lit(dt.datetime.combine(as_date(run_date), dt.time())).cast("timestamp_ntz")
    rows = known_rows(feed, run_date)
    seen = rows.groupBy("user_id", "post_id").agg(
        F.max("time").alias("time"), F.max(F.when(is_like(), 2).when(is_view(), 1).otherwise(0)).alias("weight")
    ).where("user_id IS NOT NULL").checkpoint()

    recent = F.col("time") >= start - F.expr(f"INTERVAL {RECENT_DAYS} DAYS")
    popularity = seen.groupBy("post_id").agg(F.sum(F.when(recent, F.col("weight")).otherwise(0)).alias("popularity"))
    offered = posts.where(F.col("created_at") < start).join(popularity, "post_id", "left").select(
        "post_id", "author_id", F.coalesce("topic", F.lit("other")).alias("topic"), "created_at", (F.coalesce("popularity", F.lit(0)) + 1).alias("popularity")
    )
    listed = _placed(offered.withColumn("list", F.explode(F.array(F.lit(COMMON), "topic")))).checkpoint()
    lengths = listed.groupBy("list").agg(F.max("place").alias("length"))  # one row a topic

    topics = seen.join(offered.select("post_id", "topic"), "post_id").groupBy("user_id", "topic").agg(F.sum("weight").alias("weight"))
    by_weight = Window.partitionBy("user_id").orderBy(F.desc("weight"), "topic")
    share = F.try_divide(F.col("weight"), F.sum("weight").over(Window.partitionBy("user_id")))
    favourites = topics.withColumn("interest", F.coalesce(share, F.lit(0.0))).withColumn("_n", F.row_number().over(by_weight)).where(F.col("_n") <= FAVOURITES).drop("_n", "weight").checkpoint()
    readers = seen.select("user_id").distinct()
    users = favourites.select("user_id", F.col("topic").alias("list")).unionByName(readers.withColumn("list", F.lit(COMMON)))

    own = offered.join(readers, offered["author_id"] == readers["user_id"], "left_semi").select(F.col("author_id").alias("user_id"), "post_id")
    excluded = seen.select("user_id", "post_id").unionByName(own).distinct()
    known = excluded.join(listed.select("post_id", "list", "place"), "post_id")
    # Nearly all users get the first places of the lists. What a user is offered then meets in one partition.
    places = listed.select("list", "place", "post_id", "topic", "popularity")
    new = join_hot_keys(_new_places(users, lengths, known, k), places, ["list", "place"], dealt=True)
    interests = favourites.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("topic", "interest"))).alias("interests"))
    scored = deal(new.select("user_id", "post_id", "topic", "popularity"), "user_id").distinct().join(interests, "user_id", "left")
    score = F.col("popularity") * (1 + INTEREST * F.coalesce(F.try_element_at("interests", "topic"), F.lit(0.0)))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc(score), "post_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", "post_id")
