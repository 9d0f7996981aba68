"""Tables that are rewritten as a whole, one version after another.

Every attempt writes to a folder of its own, and a version counts only once its row in the list of
versions is written. So a write that broke off leaves the last version in force and can simply be
tried again, and readers never see half a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSIONS_SCHEMA = "number long, folder string"


def current_version(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """Number and location of the newest complete version under ``table``; None before the first."""
    try:
        newest = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{table}/versions").agg(F.max(F.struct("number", "folder")).alias("v")).first()["v"]
    except AnalysisException:  # nothing was ever published
        return None
    return newest and (newest["number"], f"{table}/{newest['folder']}")


def publish(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and return its location."""
    spark = df.sparkSession
    folder = f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{table}/{folder}")
    last = current_version(spark, table)
    row = spark.createDataFrame([(last[0] + 1 if last else 1, folder)], VERSIONS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{table}/versions")
    return f"{table}/{folder}"
