"""People who probably know each other: they share contacts, but have never written to each other.

Two accounts that share at least n contacts still share one if each leaves out its n - 1 most
popular contacts. So candidates are looked for without those, which keeps an account that everybody
writes to from pairing everybody with everybody; what was left out is counted by looking it up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.operators.graph import contact_edges


def contact_suggestions(messages: DataFrame, users: DataFrame, k: int = 10, min_shared: int = 2) -> DataFrame:
    """Per user the k accounts with the most contacts in common, at least ``min_shared``, that
    aren't contacts yet: user_id, rank, suggested_id and shared_contacts.

    Both must be known accounts; the contacts in common need not be. Ties go to the smaller id.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    known = users.select(F.col("user_id").alias("u"))
    links = contact_edges(messages).join(known, "u", "left_semi").checkpoint()

    popularity = links.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    by_popularity = Window.partitionBy("u").orderBy(F.desc("n"), F.desc("v"))
    popular = links.join(popularity, "v").withColumn("place", F.row_number().over(by_popularity)).where(F.col("place") < min_shared)
    # A column for each contact left out, since pairs with arrays take several times the room.
    places = range(1, min_shared)
    left_out = popular.groupBy("u").agg(F.count(F.lit(1)), *[F.max(F.when(F.col("place") == i, F.col("v"))).alias(f"out_{i}") for i in places])
    searched = links.join(popular, ["u", "v"], "left_anti").join(left_out, "u", "left")

    def side(x: str) -> DataFrame:
        return searched.select("v", F.col("u").alias(x), *[F.col(f"out_{i}").alias(f"{x}_{i}") for i in places])

    def out(x: str) -> Column:
        return F.array_compact(F.array(*[F.col(f"{x}_{i}") for i in places]).cast("array<bigint>"))

    # Pairs are many, so they travel once: all that follows is matched to them where they are.
    pairs = side("a").join(side("b"), "v").where("a < b").repartition("a", "b")
    pairs = pairs.groupBy("a", "b", *[f"{x}_{i}" for x in "ab" for i in places]).agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.join(links.select(F.col("u").alias("a"), F.col("v").alias("b")), ["a", "b"], "left_anti")

    # A contact that only one of the two has left out is shared if the other one has it at all.
    lookups = F.concat(
        F.transform(F.array_except(out("a"), out("b")), lambda c: F.struct(F.col("b").alias("u"), c.alias("v"), F.col("a").alias("other"))),
        F.transform(F.array_except(out("b"), out("a")), lambda c: F.struct(F.col("a").alias("u"), c.alias("v"), F.col("b").alias("other"))),
    )
    had = pairs.select(F.inline(lookups)).join(links, ["u", "v"], "left_semi")
    more = had.groupBy(F.least("u", "other").alias("a"), F.greatest("u", "other").alias("b")).agg(F.count(F.lit(1)).alias("more"))
    count = F.col("n") + F.size(F.array_intersect(out("a"), out("b"))) + F.coalesce("more", F.lit(0))
    shared = pairs.join(more, ["a", "b"], "left").select("a", "b", count.alias("shared_contacts")).where(F.col("shared_contacts") >= min_shared)

    both_ways = F.inline(F.array(*[F.struct(F.col(x).alias("user_id"), F.col(y).alias("suggested_id")) for x, y in ("ab", "ba")]))
    best = Window.partitionBy("user_id").orderBy(F.desc("shared_contacts"), "suggested_id")
    ranked = shared.select("shared_contacts", both_ways).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "suggested_id", "shared_contacts")


# DuckDB statement stating what is returned.
CONTACT_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, reciever_id AS v FROM message_actions WHERE user_id <> reciever_id
           UNION SELECT DISTINCT reciever_id, user_id FROM message_actions WHERE user_id <> reciever_id),
k AS (SELECT * FROM e WHERE u IN (SELECT user_id FROM users)),
s AS (SELECT x.u AS user_id, y.u AS suggested_id, count(*) AS shared_contacts
      FROM k x JOIN k y ON x.v = y.v AND x.u <> y.u GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT s.*, row_number() OVER (PARTITION BY s.user_id ORDER BY shared_contacts DESC, suggested_id) AS rank
      FROM s ANTI JOIN e ON s.user_id = e.u AND s.suggested_id = e.v)
SELECT user_id, rank, suggested_id, shared_contacts FROM r WHERE rank <= {k}
"""
