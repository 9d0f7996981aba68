"""Documents with the same text, found through an extendible-hash index on shared files.

The index has one entry for each key, a 64-bit hash of the text, with the number of its rows.
Entries live in buckets, each of which owns a range of keys. A directory tells the bucket of every
key: it starts with a single bucket and doubles while a bucket is overfull, which splits that bucket
in half. Every bucket is written by the task that owns it, sorted by key.

Only texts whose key has several rows are looked at again. They are compared byte by byte;
different texts with the same key form a chain. Copies of one text are counted where they are read,
so each task sends only one row for each distinct text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.small_tables import BROADCAST_ROWS
from feedpulse.llm.text import text_of
from feedpulse.sources.report_table import scratch_dir

BUCKET_KEYS = 20_000
DOUBLINGS = 16  # a directory of 65,536 places is never doubled again; its buckets then grow evenly
HOT_SHARE = 1000  # a text is hot if more than one in so many rows has it, so fewer texts are


def directory(entries: np.ndarray, bucket_keys: int = BUCKET_KEYS) -> np.ndarray:
    """The bucket of each place, named by the first place that it owns.

    ``entries`` counts what every place of a fully doubled directory holds."""
    places = np.arange(len(entries))
    buckets = np.zeros(len(entries), np.int64)
    width = len(entries)
    while width > 1:
        overfull = entries.reshape(-1, width).sum(axis=1) > bucket_keys
        width //= 2
        buckets = np.where(np.repeat(overfull, 2 * width), places // width * width, buckets)
    return buckets


def write_index(keyed: DataFrame, folder: str, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Write the index of the rows' ``key`` to a new folder; returns bucket, key and n_rows."""
    spark = keyed.sparkSession
    place = F.shiftright("key", 64 - DOUBLINGS) + 2 ** (DOUBLINGS - 1)
    entries = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("place", place).checkpoint()
    held = np.zeros(2**DOUBLINGS, np.int64)
    for row in entries.groupBy("place").agg(F.count(F.lit(1)).alias("n")).collect():
        held[row["place"]] = row["n"]
    buckets = directory(held, bucket_keys)
    owners = spark.createDataFrame(pd.DataFrame({"place": np.arange(len(buckets)), "bucket": buckets}))
    owned = entries.join(F.broadcast(owners), "place").repartition(len(np.unique(buckets)), "bucket")
    owned.select("bucket", "key", "n_rows").sortWithinPartitions("bucket", "key").write.parquet(folder)
    return spark.read.parquet(folder)


def copies(docs: DataFrame, key: Column | None = None) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every document.

    Texts are equal when all their bytes are; a NULL text equals an empty one. The row with the
    largest doc_id of each group is kept, which is NULL only if no row has one. Of repeated rows
    with that doc_id one is kept. ``key`` is a hash of ``text`` as a long.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("text") if key is None else key)
    index = write_index(keyed, scratch_dir(docs.sparkSession, "text-index"))
    total = index.agg(F.coalesce(F.sum("n_rows"), F.lit(0))).first()[0]

    repeated = index.where("n_rows > 1").select("key")
    compared = keyed
    if repeated.count() <= BROADCAST_ROWS:
        compared = keyed.join(F.broadcast(repeated), "key", "left_semi")
    digest = F.sha2("text", 256).alias("text_sha256")
    groups = (
        compared.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1").select("key", digest, "keep_id", "group_size").checkpoint()
    )
    hot = F.col("group_size") * HOT_SHARE > total

    # A hot text's rows meet its group where they are; the key that they get spreads them.
    rows = keyed.select("doc_id", "key", digest).groupBy("doc_id", "key", "text_sha256").agg(F.count(F.lit(1)).alias("times"))
    rows = rows.join(F.broadcast(groups.where(hot).toDF("key", "text_sha256", "hot_id", "hot_size")), ["key", "text_sha256"], "left")
    rows = rows.withColumn("key", F.when(F.col("hot_size").isNull(), F.col("key")).otherwise(F.xxhash64("doc_id", "key")))
    found = rows.join(groups.where(~hot), ["key", "text_sha256"], "left")
    keep_id = F.when(F.col("hot_size").isNotNull(), F.col("hot_id")).when(F.col("group_size").isNotNull(), F.col("keep_id")).otherwise(F.col("doc_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("hot_size", "group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256",
        F.explode(F.sequence(F.lit(1), F.col("times"))).alias("_copy"),
    ).select("doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row for each text, that with the largest doc_id."""
    row = F.struct(*docs.columns)
    best = F.max_by(row, F.struct(F.col("doc_id").isNotNull(), "doc_id"))
    return docs.groupBy(text_of().alias("_text")).agg(best.alias("_row")).select("_row.*")
