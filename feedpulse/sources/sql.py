"""SELECT statements as a source: over Spark's catalog, or pushed to a JDBC database.

A report query written as SQL runs where its data lives. Against tables known to Spark it
is ``spark.sql`` with named parameters (``IDENTIFIER(:db)`` fills a schema name safely);
against an external database it is a JDBC read whose ``query`` option makes the database
aggregate before any row crosses the network, optionally split into parallel reads.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_options(query: str, jdbc_url: str, more: Mapping[str, str]) -> dict[str, str]:
    """Options of a database read. Spark splits a read by ``partitionColumn`` only if the query
    is given as a table, so it then becomes a named subquery."""
    source = {"dbtable": f"({query}) AS source"} if "partitionColumn" in more else {"query": query}
    return {"url": jdbc_url, **source, **more}


def sql_source(
    spark: SparkSession,
    query: str,
    args: Mapping[str, object] | None = None,
    jdbc_url: str | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The result of ``query``; a JDBC read when ``jdbc_url`` is given."""
    if jdbc_url is None:
        return spark.sql(query, args=dict(args or {}))
    if args:
        raise ValueError("a database query takes no args; write the values into the query")
    return spark.read.format("jdbc").options(**read_options(query, jdbc_url, jdbc_options or {})).load()


def append_jdbc(df: DataFrame, jdbc_url: str, table: str, jdbc_options: Mapping[str, str] | None = None) -> None:
    """Append rows to a database table (JDBC targets are append-only)."""
    writer = df.write.format("jdbc").mode("append").option("url", jdbc_url).option("dbtable", table)
    for key, value in (jdbc_options or {}).items():
        writer = writer.option(key, value)
    writer.save()
