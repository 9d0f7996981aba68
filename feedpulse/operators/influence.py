"""Which accounts hold the messenger together: PageRank weighted by messages.

Messages are reduced to one row per pair of accounts before the first round. Pairs and accounts are
dealt to partitions by account once and stay there, so all that travels in a round is what accounts
pass on, partially summed; only two numbers of it reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOLERANCE = 0.005  # relative error of each value at the end
MAX_ROUNDS = 200
ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"


@contextmanager
def fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Without adaptive plans, which forget how a checkpoint is partitioned."""
    before = spark.conf.get(ADAPTIVE_SETTING)
    spark.conf.set(ADAPTIVE_SETTING, "false")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE_SETTING, before)


def messenger_influence(messages: DataFrame, damping: float = 0.85) -> DataFrame:
    """user_id and influence of every account that sent or received a message.

    An account passes ``damping`` of its influence on to those that it wrote to, in proportion to its
    messages, and all accounts share the rest and what silent accounts have. Messages to oneself or
    to nobody don't count. All values add up to 1.
    """
    with fixed_partitions(messages.sparkSession):
        return _influence(messages, damping)


def _influence(messages: DataFrame, damping: float) -> DataFrame:
    by_account = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id"
    pairs = messages.where("user_id <> receiver_id").groupBy("user_id", "receiver_id").agg(F.count(F.lit(1)).alias("n"))
    sent = pairs.groupBy("user_id").agg(F.sum("n").alias("sent"))
    shares = pairs.join(sent, "user_id").select("user_id", "receiver_id", (F.col("n") / F.col("sent")).alias("share")).repartition(*by_account).checkpoint()
    everyone = messages.select("user_id").union(messages.select("receiver_id")).where("user_id IS NOT NULL").distinct()
    accounts = everyone.join(sent.select("user_id", F.lit(False).alias("silent")), "user_id", "left").fillna(True, "silent").repartition(*by_account).checkpoint()
    count, silent = accounts.agg(F.count(F.lit(1)), F.count_if("silent")).first()
    held = accounts.withColumn("influence", F.lit(1 / max(count, 1)))
    unheard = silent / max(count, 1)
    for _ in range(MAX_ROUNDS if count else 0):
        heard = shares.join(held.select("user_id", "influence"), "user_id").groupBy(F.col("receiver_id").alias("user_id")).agg(
            F.sum(F.col("share") * F.col("influence")).alias("_heard")
        )
        own = (1 - damping) / count + damping * (unheard / count + F.coalesce("_heard", F.lit(0.0)))
        new = held.withColumnRenamed("influence", "_before").join(heard, "user_id", "left").withColumn("influence", own).drop("_heard").checkpoint()
        change, unheard = new.agg(F.max(F.abs(F.col("influence") - F.col("_before")) / F.col("influence")), F.sum(F.when(F.col("silent"), F.col("influence")).otherwise(0.0))).first()
        held = new.drop("_before")
        # What is still to come shrinks by the damping in every round.
        if change * damping <= TOLERANCE * (1 - damping):
            break
    return held.select("user_id", "influence")
