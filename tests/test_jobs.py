"""Jobs that write: safe reruns, append mode, resume, backfill, landing and validation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedpulse.operators import slices
from feedpulse.plans import jobs
from feedpulse.sources.logs import read_feed_actions, read_message_actions, read_users, table_path
from feedpulse.sources.report_table import read_report_table
from feedpulse.sources.versions import current_version

RUN = dt.date(2024, 2, 15)


@pytest.fixture(scope="module")
def small(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def paths(data_dir):
    return table_path(data_dir, "feed_actions"), table_path(data_dir, "message_actions")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_daily_load_rerun_keeps_one_copy_and_append_adds_one(spark, small, tmp_path):
    feed_path, msg_path = paths(small)
    target = str(tmp_path / "report")
    first = sorted_rows(jobs.daily_dimension_load(spark, feed_path, msg_path, RUN, target))
    other_day = dt.date(2024, 2, 10)
    jobs.daily_dimension_load(spark, feed_path, msg_path, other_day + dt.timedelta(days=1), target)
    other = sorted_rows(read_report_table(spark, target).where(F.col("event_date") == other_day))
    again = sorted_rows(jobs.daily_dimension_load(spark, feed_path, msg_path, RUN, target))
    assert again == first and len(first) > 0
    assert sorted_rows(read_report_table(spark, target).where(F.col("event_date") == other_day)) == other
    doubled = jobs.daily_dimension_load(spark, feed_path, msg_path, RUN, target, mode="append")
    assert doubled.count() == 2 * len(first)


def test_daily_load_equals_dimension_report(spark, small, tmp_path):
    feed_path, msg_path = paths(small)
    loaded = jobs.daily_dimension_load(spark, feed_path, msg_path, RUN, str(tmp_path / "r"))
    expected = slices.dimension_report(read_feed_actions(spark, feed_path), read_message_actions(spark, msg_path), RUN)
    assert sorted_rows(loaded) == sorted_rows(expected)


def test_resume_loads_missing_days_once(spark, small, tmp_path):
    feed_path, msg_path = paths(small)
    target = str(tmp_path / "report")
    jobs.daily_dimension_load(spark, feed_path, msg_path, dt.date(2024, 2, 6), target)
    before = sorted_rows(read_report_table(spark, target))
    after = jobs.dimension_load_resume(spark, feed_path, msg_path, RUN, dt.date(2024, 2, 1), target)
    days = sorted({r["event_date"] for r in after.collect()})
    assert days[0] == dt.date(2024, 2, 5) and days[-1] == dt.date(2024, 2, 14)
    kept = sorted_rows(after.where(F.col("event_date") == dt.date(2024, 2, 5)))
    assert kept == before
    expected = slices.dimension_report_range(
        read_feed_actions(spark, feed_path), read_message_actions(spark, msg_path),
        dt.date(2024, 2, 6), dt.date(2024, 2, 14),
    )
    assert sorted_rows(after.where(F.col("event_date") > dt.date(2024, 2, 5))) == sorted_rows(expected)
    twice = jobs.dimension_load_resume(spark, feed_path, msg_path, RUN, dt.date(2024, 2, 1), target)
    assert sorted_rows(twice) == sorted_rows(after)


def test_resume_on_empty_target_starts_at_start_date(spark, small, tmp_path):
    feed_path, msg_path = paths(small)
    out = jobs.dimension_load_resume(spark, feed_path, msg_path, RUN, dt.date(2024, 2, 10), str(tmp_path / "t"))
    days = {r["event_date"] for r in out.collect()}
    assert min(days) == dt.date(2024, 2, 10) and max(days) == dt.date(2024, 2, 14)


def test_backfill_replaces_range_only(spark, small, tmp_path):
    feed_path, msg_path = paths(small)
    target = str(tmp_path / "report")
    jobs.daily_dimension_load(spark, feed_path, msg_path, dt.date(2024, 2, 3), target, mode="append")
    jobs.daily_dimension_load(spark, feed_path, msg_path, dt.date(2024, 2, 3), target, mode="append")
    outside = sorted_rows(read_report_table(spark, target).where(F.col("event_date") == dt.date(2024, 2, 2)))
    first, last = dt.date(2024, 2, 5), dt.date(2024, 2, 9)
    out = sorted_rows(jobs.dimension_load_backfill(spark, feed_path, msg_path, first, last, target))
    again = sorted_rows(jobs.dimension_load_backfill(spark, feed_path, msg_path, first, last, target))
    expected = slices.dimension_report_range(
        read_feed_actions(spark, feed_path), read_message_actions(spark, msg_path), first, last
    )
    assert out == sorted_rows(expected) == again
    assert sorted_rows(read_report_table(spark, target).where(F.col("event_date") == dt.date(2024, 2, 2))) == outside


def test_ingest_rerun_keeps_one_copy(spark, small, tmp_path):
    feed_path, msg_path = paths(small)
    target = str(tmp_path / "feed")
    n = read_feed_actions(spark, feed_path).where(F.col("time").isNotNull()).count()
    assert jobs.feed_actions_ingest(spark, feed_path, target).count() == n
    assert jobs.feed_actions_ingest(spark, feed_path, target).count() == n
    landed = jobs.message_actions_ingest(spark, msg_path, str(tmp_path / "msg"))
    assert "receiver_id" in landed.columns and "reciever_id" not in landed.columns


def test_validation_splits_every_row_once(spark, tmp_path):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed_path, msg_path = paths(odd)
    out = str(tmp_path / "checked")
    bad = jobs.feed_actions_validate(spark, feed_path, out)
    good = spark.read.parquet(out).where(F.col("status") == "valid")
    total = read_feed_actions(spark, feed_path).count()
    assert bad.count() + good.count() == total
    assert good.where(F.col("reason").isNotNull()).count() == 0
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_user", "null_post", "null_time", "null_action", "future_time"}
    mbad = jobs.message_actions_validate(spark, msg_path, str(tmp_path / "mchecked"))
    assert "reciever_id" in mbad.columns


def test_user_merge_rerun_is_idempotent(spark, small, tmp_path):
    feed_path, msg_path = paths(small)
    users_path = table_path(small, "users")
    first = jobs.user_dimension_merge_job(spark, users_path, feed_path, msg_path, str(tmp_path / "u1"))
    second = jobs.user_dimension_merge_job(spark, str(tmp_path / "u1"), feed_path, msg_path, str(tmp_path / "u2"))
    assert sorted_rows(first) == sorted_rows(second)
    assert first.select("user_id").distinct().count() == first.count()
    assert first.count() >= read_users(spark, users_path).count()


def test_validation_rerun_keeps_one_copy(spark, small, tmp_path):
    feed_path, _ = paths(small)
    out = str(tmp_path / "checked")
    first = jobs.feed_actions_validate(spark, feed_path, out).count()
    jobs.feed_actions_validate(spark, feed_path, out)
    assert spark.read.parquet(out).count() == read_feed_actions(spark, feed_path).count()
    assert spark.read.parquet(out).where(F.col("status") == "quarantined").count() == first


def test_user_merge_never_writes_over_existing_data(spark, small, tmp_path):
    feed_path, msg_path = paths(small)
    target = str(tmp_path / "u")
    jobs.user_dimension_merge_job(spark, table_path(small, "users"), feed_path, msg_path, target)
    with pytest.raises(Exception):
        jobs.user_dimension_merge_job(spark, table_path(small, "users"), feed_path, msg_path, target)


def test_user_table_goes_on_after_a_write_that_broke_off(spark, small, tmp_path):
    feed_path, msg_path = paths(small)
    table = str(tmp_path / "users")
    # Made up: what a lost attempt leaves behind, a folder that no version names.
    read_users(spark, table_path(small, "users")).limit(1).write.parquet(f"{table}/data-lost")
    assert current_version(spark, table) is None
    first = sorted_rows(jobs.user_table_update(spark, table_path(small, "users"), feed_path, msg_path, table))
    assert first == sorted_rows(jobs.user_table_update(spark, "not needed any more", feed_path, msg_path, table))
    number, folder = current_version(spark, table)
    assert number == 2 and sorted_rows(spark.read.parquet(folder)) == first


def test_daily_load_into_a_catalog_table(spark, small):
    feed_path, msg_path = paths(small)
    name = "feedpulse_report_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    first = sorted_rows(jobs.daily_dimension_load(spark, feed_path, msg_path, RUN, name))
    jobs.daily_dimension_load(spark, feed_path, msg_path, dt.date(2024, 2, 11), name)
    again = sorted_rows(jobs.daily_dimension_load(spark, feed_path, msg_path, RUN, name))
    assert first == again and len(first) > 0
    assert spark.table(name).select("event_date").distinct().count() == 2
    expected = slices.dimension_report(read_feed_actions(spark, feed_path), read_message_actions(spark, msg_path), RUN)
    assert first == sorted_rows(expected)
    doubled = jobs.daily_dimension_load(spark, feed_path, msg_path, RUN, name, mode="append")
    assert doubled.count() == 2 * len(first)
    spark.sql(f"DROP TABLE {name}")
