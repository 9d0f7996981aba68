"""Joins and shuffles that stay balanced whatever the keys hold.

``join_hot_keys`` joins a large table to a narrow one with at most one row per key (posts by
post_id, for instance). Every row of the large side gets one of a few salts from a hash of the
whole row, and every row of the narrow side is repeated once per salt, so any key is spread over
that many tasks. Nothing is counted first: the plan is the same whatever the keys hold.

Salts are deterministic, so a task rerun after a lost executor salts alike. Rows identical in
every column share a salt. Adaptive execution can still split a partition that remains skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 8
BROADCAST_ROWS = 500_000


def deal(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by key to as many partitions as ``spark.sql.shuffle.partitions`` says.

    Adaptive execution merges partitions up to a compressed size. Narrow rows compress so well that
    sorting a merged partition can take twenty times that in memory; it leaves a set number alone.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_hot_keys(
    big: DataFrame, small: DataFrame, key: str | list[str], how: str = "inner", salts: int = DEFAULT_SALTS, dealt: bool = False
) -> DataFrame:
    """``big.join(small, key, how)`` for a ``small`` unique on ``key``, with each key spread
    over ``salts`` tasks. ``how`` is 'inner' or 'left'; ``dealt`` sends ``big`` through ``deal``."""
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts)).cast("int")
    repeated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    keys, salted = [*([key] if isinstance(key, str) else key), "_salt"], big.withColumn("_salt", salt)
    return (deal(salted, *keys) if dealt else salted).join(repeated, keys, how).drop("_salt")


def join_short_list(big: DataFrame, small: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``join_hot_keys`` for a ``small`` of a few short columns that seldom has many rows.

    Up to ``BROADCAST_ROWS`` rows are sent to every task, so the large side doesn't travel. They are
    counted in the checkpoint folder, as sizes estimated from the table behind them can be far off.
    """
    small = small.checkpoint()
    if small.count() <= BROADCAST_ROWS:
        return big.join(F.broadcast(small), key, how)
    return join_hot_keys(big, small, key, how)
