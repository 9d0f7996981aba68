"""Streaming jobs: a stop and restart part-way gives the same final sink as batch jobs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedpulse.operators import joins, kpis, slices
from feedpulse.operators import sessions as batch_sessions
from feedpulse.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from feedpulse.sources.logs import read_feed_actions, read_message_actions, table_path
from feedpulse.streaming import hourly, ingest, sessions
from feedpulse.streaming import kpis as stream_kpis
from feedpulse.streaming import report, set_aside
from feedpulse.streaming.sources import stream_feed_actions, stream_message_actions

PARTS = 4


def split_by_arrival(source: str, out_dir: str, parts: int = PARTS) -> list[str]:
    """Write the table as ``parts`` files in arrival order, into a staging folder."""
    table = pq.read_table(source).sort_by("received_at")
    os.makedirs(out_dir)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def run_in_two_goes(tmp_path, files, start):
    """Deliver half of the files, run, deliver the rest, restart from the checkpoint."""
    src = tmp_path / "landing"
    src.mkdir()
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, src)
    start(str(src)).awaitTermination()
    for f in files[half:]:
        shutil.copy(f, src)
    start(str(src)).awaitTermination()


def test_feed_kpis_stream_survives_restart(spark, small, tmp_path):
    files = split_by_arrival(table_path(small, "feed_actions"), str(tmp_path / "staged"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def start(src):
        stream = stream_feed_actions(spark, src, files_per_trigger=1)
        return stream_kpis.start_daily_sink(stream_kpis.feed_kpis_stream(stream), sink, ckpt)

    run_in_two_goes(tmp_path, files, start)
    got = spark.read.schema("dau BIGINT, likes BIGINT, views BIGINT, ctr DOUBLE, day DATE").parquet(sink)
    expected = kpis.daily_feed_kpis(read_feed_actions(spark, table_path(small, "feed_actions")))
    assert sorted_rows(got.select("day", "dau", "likes", "views", "ctr")) == sorted_rows(
        expected.select("day", "dau", "likes", "views", "ctr")
    )


def test_messenger_kpis_stream_survives_restart(spark, small, tmp_path):
    path = table_path(small, "message_actions")
    files = split_by_arrival(path, str(tmp_path / "staged"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def start(src):
        stream = stream_message_actions(spark, src, files_per_trigger=1, sample_file=path)
        return stream_kpis.start_daily_sink(stream_kpis.messenger_kpis_stream(stream), sink, ckpt)

    run_in_two_goes(tmp_path, files, start)
    got = spark.read.schema("sender_users BIGINT, messages BIGINT, messages_per_user DOUBLE, day DATE").parquet(sink)
    expected = kpis.daily_messenger_kpis(read_message_actions(spark, path))
    cols = ["day", "sender_users", "messages", "messages_per_user"]
    assert sorted_rows(got.select(*cols)) == sorted_rows(expected.select(*cols))


def test_dimension_report_stream_survives_restart(spark, small, tmp_path):
    feed_path, msg_path = table_path(small, "feed_actions"), table_path(small, "message_actions")
    feed_files = split_by_arrival(feed_path, str(tmp_path / "staged_feed"))
    msg_files = split_by_arrival(msg_path, str(tmp_path / "staged_msg"))
    feed_src, msg_src = tmp_path / "feed_in", tmp_path / "msg_in"
    feed_src.mkdir()
    msg_src.mkdir()
    sink, ckpt, landing = str(tmp_path / "sink"), str(tmp_path / "ckpt"), str(tmp_path / "landing")

    def start():
        f = stream_feed_actions(spark, str(feed_src), files_per_trigger=1)
        m = stream_message_actions(spark, str(msg_src), files_per_trigger=1, sample_file=msg_path)
        return report.start_dimension_report(f, m, landing, sink, ckpt)

    for f in feed_files[:2] + msg_files[:1]:
        shutil.copy(f, feed_src if f in feed_files else msg_src)
    start().awaitTermination()
    for f in feed_files[2:] + msg_files[1:]:
        shutil.copy(f, feed_src if f in feed_files else msg_src)
    start().awaitTermination()
    got = spark.read.schema(REPORT_SCHEMA).parquet(sink).select(*REPORT_COLUMNS)
    expected = slices.dimension_report_by_day(read_feed_actions(spark, feed_path), read_message_actions(spark, msg_path))
    assert sorted_rows(got) == sorted_rows(expected)


def test_dedup_ingest_writes_each_distinct_row_once(spark, small, tmp_path):
    path = table_path(small, "feed_actions")
    files = split_by_arrival(path, str(tmp_path / "staged"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def start(src):
        return ingest.start_dedup_ingest(stream_feed_actions(spark, src, files_per_trigger=1), sink, ckpt)

    run_in_two_goes(tmp_path, files, start)
    got = spark.read.parquet(sink)
    source = read_feed_actions(spark, path)
    assert got.count() == source.distinct().count()
    assert got.drop("event_date").distinct().count() == got.count()


def _hour_rows(rows):
    schema = pa.schema(
        [("user_id", pa.int64()), ("post_id", pa.int64()), ("action", pa.string()), ("time", pa.timestamp("us")),
         ("gender", pa.int32()), ("age", pa.int32()), ("country", pa.string()), ("city", pa.string()),
         ("os", pa.string()), ("source", pa.string()), ("exp_group", pa.int32()), ("received_at", pa.timestamp("us"))]
    )
    cols = {name: [] for name in schema.names}
    for user, action, time, received in rows:
        for name, value in zip(
            schema.names, (user, 1, action, time, 0, 20, None, None, "iOS", "ads", 1, received)
        ):
            cols[name].append(value)
    return pa.table(cols, schema=schema)


def test_hourly_stream_finalises_hours_and_drops_rows_past_the_bound(spark, tmp_path):
    # Made-up rows: two batches; the second holds a row for 10:xx that arrives after the
    # watermark has passed 11:00, so it is dropped, and a row from a clock set a year ahead.
    t = dt.datetime(2024, 2, 1)
    first = [
        (1, "view", t.replace(hour=10, minute=5), t.replace(hour=10, minute=5)),
        (2, "like", t.replace(hour=10, minute=50), t.replace(hour=10, minute=50)),
        (1, "view", t.replace(hour=11, minute=10), t.replace(hour=11, minute=10)),
        (1, "view", t.replace(hour=12, minute=45), t.replace(hour=12, minute=45)),
    ]
    second = [
        (3, "view", t.replace(hour=10, minute=30), t.replace(hour=12, minute=50)),
        (4, "view", t.replace(year=2025, hour=13), t.replace(hour=12, minute=55)),
        (1, "view", t.replace(hour=14, minute=0), t.replace(hour=14, minute=0)),
    ]
    src = tmp_path / "in"
    src.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    pq.write_table(_hour_rows(first), str(src / "a.parquet"))
    hourly.start_hourly_kpis(stream_feed_actions(spark, str(src)), sink, ckpt).awaitTermination()
    pq.write_table(_hour_rows(second), str(src / "b.parquet"))
    hourly.start_hourly_kpis(stream_feed_actions(spark, str(src)), sink, ckpt).awaitTermination()
    got = {r["hour"]: r for r in spark.read.parquet(sink).collect()}
    h10, h11 = t.replace(hour=10), t.replace(hour=11)
    assert (got[h10]["feed_users"], got[h10]["likes"], got[h10]["views"], got[h10]["actions"]) == (2, 1, 1, 2)
    assert (got[h11]["feed_users"], got[h11]["actions"]) == (1, 1)
    assert all(h.year == 2024 for h in got)
    aside = str(tmp_path / "aside")
    set_aside.start_set_aside(stream_feed_actions(spark, str(src)), aside, str(tmp_path / "aside_ckpt")).awaitTermination()
    assert [(r["user_id"], r["received_date"]) for r in spark.read.parquet(aside).collect()] == [(4, t.date())]


def test_stream_sessions_equal_batch_sessions_once_final(spark, tmp_path):
    # Made-up rows in two files, run as two restarts of one query. User 1: gaps of 20 and
    # exactly 30 minutes (one session), then 30 minutes and 1 microsecond (a new one);
    # repeats count. The second file moves the watermark past them, drops a row for
    # 10:15 that arrives after it, skips a clock set a year ahead, and opens a session of
    # user 3 that is not final yet.
    t = dt.datetime(2024, 2, 1)
    first = [
        (1, "view", t.replace(hour=10), t.replace(hour=10)),
        (1, "like", t.replace(hour=10, minute=20), t.replace(hour=10, minute=20)),
        (1, "like", t.replace(hour=10, minute=20), t.replace(hour=10, minute=20)),
        (1, "view", t.replace(hour=10, minute=50), t.replace(hour=10, minute=50)),
        (1, None, t.replace(hour=11, minute=20, microsecond=1), t.replace(hour=11, minute=21)),
        (2, "view", t.replace(hour=10, minute=10), t.replace(hour=10, minute=12)),
        (2, "share", t.replace(hour=12), t.replace(hour=12)),
    ]
    second = [
        (2, "view", t.replace(hour=10, minute=15), t.replace(hour=15)),
        (4, "view", t.replace(year=2025, hour=9), t.replace(hour=15)),
        (3, "view", t.replace(hour=15, minute=30), t.replace(hour=15, minute=30)),
    ]
    src = tmp_path / "in"
    src.mkdir()
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    pq.write_table(_hour_rows(first), str(src / "a.parquet"))
    sessions.start_feed_sessions(stream_feed_actions(spark, str(src)), sink, ckpt).awaitTermination()
    pq.write_table(_hour_rows(second), str(src / "b.parquet"))
    sessions.start_feed_sessions(stream_feed_actions(spark, str(src)), sink, ckpt).awaitTermination()
    got = sorted_rows(spark.read.parquet(sink).select(*sessions.SESSION_COLUMNS))
    expected = sorted_rows(batch_sessions.feed_sessions(read_feed_actions(spark, str(src / "a.parquet"))))
    assert got == expected
    assert [r[3] for r in sorted(got)] == [4, 1, 1, 1]


def test_a_copy_that_arrives_in_a_later_batch_is_not_landed(spark, tmp_path):
    # Made-up rows: the second batch repeats a row of the first one, also one without an arrival time.
    t = dt.datetime(2024, 2, 1, 10)
    hour = dt.timedelta(hours=1)
    batches = [[(1, "view", t, t), (2, "view", t, None)], [(3, "view", t, t + hour)], [(1, "view", t, t), (2, "view", t, None), (1, "view", t, t + 2 * hour)]]
    sink = str(tmp_path / "sink")
    for k, rows in enumerate(batches):
        pq.write_table(_hour_rows(rows), str(tmp_path / f"{k}.parquet"))
        ingest.land_new_rows(read_feed_actions(spark, str(tmp_path / f"{k}.parquet")), sink)
    assert sorted(r["user_id"] for r in spark.read.parquet(sink).collect()) == [1, 1, 2, 3]


def test_landing_deals_whole_rows_to_all_partitions(spark, tmp_path, monkeypatch):
    # Made-up rows: one row and its copy.
    dealt, t = [], dt.datetime(2024, 2, 1, 10)
    monkeypatch.setattr(ingest, "deal", lambda df, *keys: dealt.append(keys) or joins.deal(df, *keys))
    pq.write_table(_hour_rows([(1, "view", t, t)] * 2), str(tmp_path / "rows.parquet"))
    ingest.land_new_rows(read_feed_actions(spark, str(tmp_path / "rows.parquet")), str(tmp_path / "sink"))
    assert [len(keys) for keys in dealt] == [12]
    assert spark.read.parquet(str(tmp_path / "sink")).count() == 1
