"""Joins with tables that are often small but have no bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(keys: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A table of a few numbers per row, marked for broadcast if it has at most ``most_rows``.

    Larger ones are left to a shuffle join. The rows are written to the checkpoint folder,
    so counting them doesn't compute them twice.
    """
    keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= most_rows else keys
