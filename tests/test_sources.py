"""Readers: declared schemas, either receiver spelling, and SQL over Spark's catalog."""

from __future__ import annotations

import os

import pytest

from feedpulse.sources import sql_source
from feedpulse.sources.logs import read_feed_actions, read_message_actions, table_path


def test_receiver_spelling_is_normalised(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = read_message_actions(spark, table_path(d, "message_actions"), raw=True)
    assert "reciever_id" in raw.columns
    renamed = str(tmp_path / "renamed.parquet")
    raw.withColumnRenamed("reciever_id", "receiver_id").write.parquet(renamed)
    a = read_message_actions(spark, table_path(d, "message_actions"))
    b = read_message_actions(spark, renamed)
    assert a.columns == b.columns and "receiver_id" in a.columns
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_missing_column_fails_at_the_boundary(spark, tmp_path):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    broken = str(tmp_path / "broken.parquet")
    read_feed_actions(spark, table_path(d, "feed_actions")).drop("action").write.parquet(broken)
    with pytest.raises(ValueError, match="action"):
        read_feed_actions(spark, broken)


def test_sql_source_over_catalog_views(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    read_feed_actions(spark, table_path(d, "feed_actions")).createOrReplaceTempView("feed_actions_view")
    df = sql_source(
        spark,
        "SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE action = :a",
        args={"t": "feed_actions_view", "a": "like"},
    )
    expected = read_feed_actions(spark, table_path(d, "feed_actions")).where("action = 'like'").count()
    assert df.first()["n"] == expected
