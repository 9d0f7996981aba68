"""Retention cohorts split by a user attribute, on a few built rows."""

from __future__ import annotations

import datetime as dt

from feedpulse.operators import users


def _feed(spark, rows):
    schema = "user_id BIGINT, time TIMESTAMP_NTZ, action STRING, source STRING"
    return spark.createDataFrame(
        [(u, dt.datetime.fromisoformat(t), a, s) for u, t, a, s in rows], schema
    )


def test_cohorts_split_by_source(spark):
    feed = _feed(
        spark,
        [
            (1, "2024-02-01 10:00:00", "view", "ads"),
            (1, "2024-02-01 11:00:00", "view", "ads"),  # repeated day counts once
            (1, "2024-02-03 09:00:00", "like", "ads"),
            (2, "2024-02-01 12:00:00", "view", "organic"),
            (2, "2024-02-02 12:00:00", "view", "organic"),
            # user 3's rows disagree on the source: the smallest value is theirs
            (3, "2024-02-02 08:00:00", "view", "organic"),
            (3, "2024-02-03 08:00:00", "view", "ads"),
            (4, "2024-02-02 23:59:59", None, None),
        ],
    )
    got = {
        (r.cohort_day.isoformat(), r.source, r.day_n): (r.cohort_size, r.retained, r.retention)
        for r in users.retention_by_source(feed, max_n=2).collect()
    }
    assert got == {
        ("2024-02-01", "ads", 0): (1, 1, 1.0),
        ("2024-02-01", "ads", 1): (1, 0, 0.0),
        ("2024-02-01", "ads", 2): (1, 1, 1.0),
        ("2024-02-01", "organic", 0): (1, 1, 1.0),
        ("2024-02-01", "organic", 1): (1, 1, 1.0),
        ("2024-02-01", "organic", 2): (1, 0, 0.0),
        ("2024-02-02", "ads", 0): (1, 1, 1.0),
        ("2024-02-02", "ads", 1): (1, 1, 1.0),
        ("2024-02-02", None, 0): (1, 1, 1.0),
        ("2024-02-02", None, 1): (1, 0, 0.0),
    }


def test_split_cohorts_add_up_to_the_whole(spark):
    feed = _feed(
        spark,
        [(u, f"2024-02-0{1 + (u * d) % 5} 10:00:00", "view", "ads" if u % 3 else "organic") for u in range(1, 30) for d in range(3)],
    )
    whole = {(r.cohort_day, r.day_n): (r.cohort_size, r.retained) for r in users.retention_cohorts(feed, 4).collect()}
    split: dict = {}
    for r in users.retention_by_source(feed, 4).collect():
        size, kept = split.get((r.cohort_day, r.day_n), (0, 0))
        split[(r.cohort_day, r.day_n)] = (size + r.cohort_size, kept + r.retained)
    assert split == whole
