"""Feed sessions from the feed log read as a stream, written once they are final.

Sessions follow the batch rule of ``feedpulse.operators.sessions``: a user's next row
starts a new session when it comes more than ``gap`` after the previous row. Structured
Streaming's own session window implements it - a session absorbs every row at most
``gap`` after its last row - so no custom state is needed. The watermark trails the
newest event time by ``lateness``; a session is written once, in append mode, when the
watermark has passed its last row plus the gap, and rows older than the watermark are
dropped. State holds only the sessions still open.

Rows whose device time is after their arrival time are left out first: a clock set years
ahead would otherwise drag the watermark into the future and drop every later row.

Session start and end are the first and last event times as logged; the window itself
runs on the event time read in the session time zone (UTC keeps the two identical).
A micro-batch holds a user's rows of that batch in one task, so ``maxFilesPerTrigger``
on the source bounds it; ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``
merges sessions before the shuffle when one user is very active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import flag, is_like, is_view
from feedpulse.operators.sessions import DEFAULT_GAP_MINUTES
from feedpulse.streaming.set_aside import trusted_clock
from feedpulse.streaming.sources import event_time

DEFAULT_LATENESS = "1 hour"
SESSION_COLUMNS = ("user_id", "session_start", "session_end", "actions", "views", "likes")


def feed_sessions_stream(
    feed: DataFrame, gap_minutes: int = DEFAULT_GAP_MINUTES, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """user_id, session_start, session_end, actions, views, likes per finished session."""
    events = (
        feed.where(trusted_clock())
        .withColumn("_ts", event_time("time"))
        .withWatermark("_ts", lateness)
    )
    return (
        events.groupBy("user_id", F.session_window("_ts", f"{int(gap_minutes)} minutes").alias("_session"))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count(F.lit(1)).alias("actions"),
            F.sum(flag(is_view())).cast("long").alias("views"),
            F.sum(flag(is_like())).cast("long").alias("likes"),
        )
        .select(*SESSION_COLUMNS)
    )


def start_feed_sessions(
    feed: DataFrame,
    sink: str,
    checkpoint: str,
    gap_minutes: int = DEFAULT_GAP_MINUTES,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Append finished sessions to a Parquet sink; the checkpoint makes restarts exact."""
    writer = (
        feed_sessions_stream(feed, gap_minutes, lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
