"""Mixing sources to target weights by Sainte-Lague apportionment.

Every source has a target number of words. The mix is dealt out in blocks of equal length:
blocks go to sources by highest quotients (target / 1, 3, 5, ...), then each source's blocks
go to its shards in the same way. Within a shard the documents lie in a seeded random order
and the shard's blocks are taken from the start of that order, going round again where more
words are wanted than it has. Blocks are counted, never stored.

A source is split into about sqrt(words / 1000) shards, so neither the list of a source's
shards nor any shard grows with all of a hot source. Tables of one row per source pass
through one task; documents never do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.text import first_words, n_words, text_of

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
BLOCK_WORDS = 16


def targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, NULL last, take the weights in turn and share the sum of
    all sizes by weight. A target stops at ``max_repeats`` times the source's size; what is
    left over is shared by the others, again by weight.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn(
        "_w", F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.row_number().over(in_order) - 1) % len(weights)) + 1)
    ).withColumn("_most", F.col("source_size") * max_repeats)
    # Sources fill up in the order of _most / _w. The level at which the rest settle is the
    # highest among the levels found by taking the first k sources as full.
    fill = Window.orderBy(F.col("_most") / F.col("_w"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0))) / F.sum("_w").over(after)
    return (
        weighed.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.least(F.col("_most").cast("double"), F.col("_w") * F.col("_level")))
        .drop("_w", "_most", "_level")
    )


def apportion(parties: DataFrame, votes: str, seats: str, key: Sequence[str], within: Sequence[str] = ()) -> DataFrame:
    """Add ``quota``: how many of the ``seats`` each party wins by Sainte-Lague's rule.

    ``votes`` and ``seats`` are columns, ``seats`` the same for all parties of a contest;
    ``within`` names the contest. Rounding votes / divisor gives a party's seats up to a few,
    so only the quotients near that many are compared: about four rows per party in all.
    """
    contest = Window.partitionBy(*within)
    n, total = F.count(F.lit(1)).over(contest), F.sum(votes).over(contest)
    share = F.when(total > 0, F.col(votes) / total).otherwise(F.lit(0.0))
    near = (
        parties.withColumns({"_share": share, "_n": n})
        .withColumn("_near", F.round(F.col("_share") * F.col(seats)).cast("long"))
        .withColumn("_reach", (F.ceil(F.col("_share") * F.col("_n") * 1.5) + 1).cast("long"))
        .withColumn("_sure", F.greatest(F.lit(0).cast("long"), F.col("_near") - F.col("_reach")))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(contest))
    )
    asked = near.withColumn("_seat", F.explode(F.sequence("_sure", F.col("_near") + F.col("_reach"))))
    ranked = asked.withColumn(
        "_rank",
        F.row_number().over(contest.orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc(), *key)),
    )
    won = F.sum(F.when((F.col("_rank") <= F.col("_open")) & (F.col(votes) > 0), 1).otherwise(0))
    return ranked.groupBy(*parties.columns).agg((F.first("_sure") + won).alias("quota"))


def mix(
    docs: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Add source_size, target and ``taken``, the words the mix takes of each document.

    Needs doc_id, source and ``size`` (words, not NULL); other columns are carried along.
    ``taken`` counts repeats and is at most ``max_repeats`` times the size. The same rows
    and seed give the same mix. Documents without words are kept with nothing taken.
    """
    sources = targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    everything = Window.partitionBy()
    seats = F.round(F.sum("source_size").over(everything) / block_words).cast("long")
    quotas = (
        apportion(sources.withColumn("_blocks", seats), "target", "_blocks", ["source"])
        .select("source", "source_size", "target", F.col("quota").alias("_source_blocks"))
        .withColumn("_shards", F.ceil(F.sqrt(F.greatest(F.col("source_size"), F.lit(1)) / 1000)).cast("long"))
    ).checkpoint()

    dealt = (
        docs.join(quotas.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), F.col("_shards")))
    )
    shards = dealt.groupBy("_source", "_shard", "_source_blocks").agg(F.sum("size").alias("_shard_size"))
    shard_quotas = apportion(shards, "_shard_size", "_source_blocks", ["_shard"], ["_source"]).select(
        F.col("_source").alias("_s"), F.col("_shard").alias("_h"), "_shard_size", "quota"
    )
    shard = Window.partitionBy("_source", "_shard").orderBy("_order", "doc_id", "size")
    placed = dealt.withColumn(
        "_before", F.coalesce(F.sum("size").over(shard.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).join(shard_quotas, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_shard") == F.col("_h")))
    wanted = F.least(F.col("quota") * block_words, F.col("_shard_size") * max_repeats)
    taken = F.expr(
        "CASE WHEN _shard_size = 0 THEN 0L ELSE (_wanted DIV _shard_size) * size"
        " + greatest(0L, least(size, _wanted % _shard_size - _before)) END"
    )
    return placed.withColumn("_wanted", wanted).withColumn("taken", taken.cast("long")).select(
        *docs.columns, "source_size", "target", "taken"
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, with the documents' own columns: each document as often as it is taken
    whole, then the part of it at which its shard's last block ends, cut after a word."""
    body = text_of()
    mixed = mix(docs.select("doc_id", "source", n_words(body).alias("size"), F.struct(*docs.columns).alias("_row")), **settings)
    whole, rest = F.expr("CAST(taken DIV size AS INT)"), F.expr("taken % size")
    copies = F.concat(
        F.array_repeat(F.lit(0).cast("long"), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>"))
    )
    part = F.when(F.col("_cut") > 0, first_words(F.col("_row.text"), F.col("_cut"))).otherwise(F.col("_row.text"))
    return (
        mixed.where("taken > 0")
        .withColumn("_cut", F.explode(copies))
        .select(F.col("_row").withField("text", part).alias("_row"))
        .select("_row.*")
    )
