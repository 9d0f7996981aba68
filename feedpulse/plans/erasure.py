"""Erasure of accounts' data on request."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.sources.logs import table_path

#: The columns of each table that hold a user's id; the receiver has two spellings.
USER_COLUMNS = {
    "users": ("user_id",),
    "posts": ("author_id",),
    "feed_actions": ("user_id",),
    "message_actions": ("user_id", "reciever_id", "receiver_id"),
}


def erase_users(spark: SparkSession, data_dir: str, user_ids: Iterable[int], target: str) -> DataFrame:
    """Write all four tables to a new folder without the rows that name one of the accounts.

    Returns table_name, rows_erased and rows_kept. All other rows stay as they are, repeated ones
    too. The folder is laid out like the source, so that jobs can go on from there once the result
    is there; the source isn't touched, and a stopped run leaves it in force. ``target`` must not
    exist yet.
    """
    erased = spark.createDataFrame([(int(i),) for i in sorted(set(user_ids))], "_erased long")
    counts = []
    for name, columns in USER_COLUMNS.items():
        table = spark.read.parquet(table_path(data_dir, name))
        kept = table
        for column in (c for c in columns if c in table.columns):
            kept = kept.join(F.broadcast(erased), F.col(column) == F.col("_erased"), "left_anti")
        kept.write.parquet(table_path(target, name))
        n_kept = spark.read.parquet(table_path(target, name)).count()
        counts.append((name, table.count() - n_kept, n_kept))
    return spark.createDataFrame(counts, "table_name string, rows_erased long, rows_kept long")


# DuckDB statement stating what is returned for the accounts 202 and 303.
USER_DATA_ERASURE_SQL = """
WITH r AS (
  SELECT 'users' AS table_name, user_id IN (202, 303) AS erased FROM users
  UNION ALL SELECT 'posts', author_id IN (202, 303) FROM posts
  UNION ALL SELECT 'feed_actions', user_id IN (202, 303) FROM feed_actions
  UNION ALL SELECT 'message_actions', coalesce(user_id IN (202, 303), false) OR coalesce(reciever_id IN (202, 303), false) FROM message_actions)
SELECT table_name, count(*) FILTER (WHERE erased) AS rows_erased, count(*) FILTER (WHERE erased IS NOT TRUE) AS rows_kept FROM r GROUP BY 1
"""
