"""Scans of the two event logs and of the user and post tables.

Every reader applies the declared schema, so a missing or retyped column fails loudly at the
boundary instead of turning into NULLs deep in a report. Column pruning and filters are left
to Catalyst: the readers select nothing themselves, and each operator names only the columns
it needs, which is what reaches the Parquet ``ReadSchema``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedpulse.schemas import FEED_SCHEMA, POSTS_SCHEMA, USERS_SCHEMA, message_schema

RECEIVER_SPELLINGS = ("reciever_id", "receiver_id")


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def _check_columns(found: list[str], expected: list[str], path: str) -> None:
    missing = [c for c in expected if c not in found]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}; found {found}")


def stored_columns(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names stored at ``path``, read from a Parquet footer."""
    return tuple(spark.read.parquet(path).columns)


def read_feed_actions(spark: SparkSession, path: str) -> DataFrame:
    """The feed log: one row per view, like or other action on a post."""
    _check_columns(list(stored_columns(spark, path)), FEED_SCHEMA.fieldNames(), path)
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def receiver_column(spark: SparkSession, path: str) -> str:
    """Which spelling of the receiver column a message log uses."""
    found = stored_columns(spark, path)
    for name in RECEIVER_SPELLINGS:
        if name in found:
            return name
    raise ValueError(f"{path}: no receiver column ({' or '.join(RECEIVER_SPELLINGS)})")


def read_message_actions(spark: SparkSession, path: str, *, raw: bool = False) -> DataFrame:
    """The message log: one row per message, a directed edge from user_id to its receiver.

    Either spelling of the receiver column is accepted. Unless ``raw`` is set, it is
    returned as ``receiver_id``, the name every operator uses.
    """
    spelling = receiver_column(spark, path)
    schema = message_schema(spelling)
    _check_columns(list(stored_columns(spark, path)), schema.fieldNames(), path)
    df = spark.read.schema(schema).parquet(path)
    if raw or spelling == "receiver_id":
        return df
    return df.withColumnRenamed(spelling, "receiver_id")


def read_users(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USERS_SCHEMA).parquet(path)


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POSTS_SCHEMA).parquet(path)
