"""Streaming landing of the feed log without exact repeats, partitioned by event day.

Each micro-batch drops its own repeats and then the rows that the sink already holds. Copies
agree in every column, so also in their event day and time of arrival: only landed rows of the
same days and the same span of arrival are read, and Parquet's statistics skip the files of other
batches. A batch's cost so depends on its own size, not on how much its days already hold. A batch
that is run again after a stop finds what it had written before, so every distinct row is landed
once and none is lost as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import event_day
from feedpulse.operators.joins import deal


def land_new_rows(batch: DataFrame, sink: str) -> None:
    """Append the rows of a batch that ``sink`` doesn't hold yet; NULL equals NULL."""
    rows = deal(batch.withColumn("event_date", event_day("time")), *batch.columns).distinct().persist()
    days = [r["event_date"] for r in rows.select("event_date").distinct().collect()]
    schema = T.StructType([*batch.schema.fields, T.StructField("event_date", T.DateType())])
    # An empty append creates the sink, so that the first batch can read it too.
    rows.limit(0).write.mode("append").partitionBy("event_date").parquet(sink)
    same_days = F.col("event_date").isin([d for d in days if d is not None])
    if None in days:
        same_days = same_days | F.col("event_date").isNull()
    span = rows.agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count_if(F.col("received_at").isNull()).alias("unknown")).first()
    same_arrival = F.col("received_at").between(*[F.lit(span[end] and str(span[end])).cast("timestamp_ntz") for end in ("first", "last")])
    if span["unknown"]:
        same_arrival = same_arrival | F.col("received_at").isNull()
    landed = batch.sparkSession.read.schema(schema).parquet(sink).where(same_days & same_arrival)
    new = rows.exceptAll(landed.select(*rows.columns))
    new.repartition("event_date", F.pmod(F.xxhash64("user_id", "post_id"), F.lit(8))).write.mode("append").partitionBy("event_date").parquet(sink)
    rows.unpersist()


def start_dedup_ingest(feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(lambda batch, _: land_new_rows(batch, sink)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# DuckDB statement of the final sink: each distinct row once.
STREAMING_DEDUP_INGEST_SQL = """
SELECT DISTINCT *, CAST(time AS DATE) AS event_date FROM feed_actions
"""
