"""Feed rows that the time-bounded streams leave out because their clock can't be trusted.

A device clock that is ahead would push a watermark into the future and make all later rows late.
These rows are kept in a table of their own, by day of arrival, so that they can be counted,
mended and reported on instead of being lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import event_day


def trusted_clock() -> Column:
    """The device's time isn't after the arrival; false if either is unknown."""
    return F.coalesce(F.col("time") <= F.col("received_at"), F.lit(False))


def start_set_aside(feed: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the rows without a trusted clock to ``sink``, partitioned by ``received_date``."""
    rows = feed.where(~trusted_clock()).withColumn("received_date", event_day("received_at"))
    writer = rows.writeStream.format("parquet").outputMode("append").partitionBy("received_date").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
