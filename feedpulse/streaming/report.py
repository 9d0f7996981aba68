"""The dimension report kept current from both logs read as one stream.

Each micro-batch is reduced before it is landed: feed rows to view and like counts per
(day, attribute tuple), messages to counts per (day, sender tuple, receiver). Those parts
are written partitioned by (event_date, batch_id). Then every day the batch touched is
recomputed from all parts of that day - counts are summed again, distinct receivers and
senders are counted over the day's edges, and senders are matched with receivers as in
the nightly job - and written over the day's partition of the sink.

Both writes replace exactly what a replay of the batch would write, so restarts neither
lose nor double-count rows. Late rows, even days late, land in their own day and trigger
its recomputation. A day's recomputation reads that day's distinct sender-receiver pairs
and attribute tuples, not its raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import event_day
from feedpulse.operators.activity import message_activity_by_day
from feedpulse.operators.slices import feed_counts, rows_from_parts, slice_report
from feedpulse.schemas import ATTRIBUTES, REPORT_COLUMNS, REPORT_DIMENSIONS
from feedpulse.sources.report_table import write_partitions

COMMON_COLUMNS = (
    "kind", "user_id", "post_id", "action", "receiver_id", "time", *ATTRIBUTES, "received_at",
)


def unify(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs as one stream of common rows tagged with ``kind``."""
    f = feed.select(
        F.lit("feed").alias("kind"), "user_id", "post_id", "action",
        F.lit(None).cast(T.LongType()).alias("receiver_id"), "time", *ATTRIBUTES, "received_at",
    )
    m = messages.select(
        F.lit("message").alias("kind"), "user_id", F.lit(None).cast(T.LongType()).alias("post_id"),
        F.lit(None).cast(T.StringType()).alias("action"), "receiver_id", "time", *ATTRIBUTES, "received_at",
    )
    return f.unionByName(m)


def _land(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "event_date", "batch_id"
    ).parquet(path)


def start_dimension_report(
    feed: DataFrame,
    messages: DataFrame,
    landing: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    events = unify(feed, messages).where(F.col("time").isNotNull())
    attrs = list(REPORT_DIMENSIONS)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = batch.withColumn("event_date", event_day("time")).persist()
        tag = F.lit(batch_id).alias("batch_id")
        _land(feed_counts(staged.where(F.col("kind") == "feed"), attrs).select("*", tag), f"{landing}/feed")
        edges = (
            staged.where(F.col("kind") == "message")
            .groupBy("event_date", "user_id", *attrs, "receiver_id")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        _land(edges.select("*", tag), f"{landing}/messages")
        # The days a micro-batch touches: a handful of dates, however large the batch.
        days = [r["event_date"] for r in staged.select("event_date").distinct().collect()]
        staged.unpersist()
        if not days:
            return
        in_days = F.col("event_date").isin(days)
        feed_part = (
            _read_landed(spark, f"{landing}/feed", FEED_PART_SCHEMA)
            .where(in_days)
            .groupBy("event_date", *attrs)
            .agg(F.sum("views").cast("long").alias("views"), F.sum("likes").cast("long").alias("likes"))
        )
        day_edges = _read_landed(spark, f"{landing}/messages", EDGE_SCHEMA).where(in_days)
        activity = message_activity_by_day(day_edges, attrs, weight="n")
        report = slice_report(rows_from_parts(feed_part, activity, attrs), attrs).select(*REPORT_COLUMNS)
        write_partitions(report.repartition("event_date"), sink, "overwrite")

    writer = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


FEED_PART_SCHEMA = T.StructType(
    [
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _read_landed(spark, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _final_report_sql() -> str:
    from feedpulse.operators.activity import activity_sql
    from feedpulse.operators.slices import _report_sql
    from feedpulse.schemas import REPORT_DIMENSIONS

    return _report_sql(activity_sql("time IS NOT NULL")["merged"], REPORT_DIMENSIONS)


# DuckDB statement of the final sink: every day's report from all of that day's rows.
STREAMING_DIMENSION_REPORT_SQL = _final_report_sql()
