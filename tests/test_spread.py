"""Contact suggestions, word of mouth, rate changes and clean events on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from fixtures import RUN_DATE, feed_row, message_row

from feedpulse.operators import contacts, drivers, events, spread
from feedpulse.schemas import FEED_SCHEMA, MESSAGE_SCHEMA, USERS_SCHEMA


def _users(spark, ids, city=None):
    return spark.createDataFrame([(u, None, None, None, city, None, "ads", 0, dt.datetime(2024, 1, 1)) for u in ids], USERS_SCHEMA)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_suggestions_equal_a_count_over_all_pairs(spark, min_shared):
    # Accounts 0 and 1 write to nearly everybody; 30 to 33 aren't known accounts.
    chance = random.Random(min_shared)
    links = {(hub, u) for hub in (0, 1) for u in range(2, 34) if chance.random() < 0.9}
    links |= {tuple(chance.sample(range(34), 2)) for _ in range(60)}
    messages = spark.createDataFrame([message_row(a, b, "2024-01-29 08:00:00", 0, 20, "iOS") for a, b in [*links, *links, (5, 5), (5, None)]], MESSAGE_SCHEMA)
    of = {u: {b for a, b in links if a == u} | {a for a, b in links if b == u} for u in range(34)}
    expected = set()
    for u in range(30):
        counts = [(-len(of[u] & of[o]), o) for o in range(30) if o != u and o not in of[u] and len(of[u] & of[o]) >= min_shared]
        expected |= {(u, rank, o, -n) for rank, (n, o) in enumerate(sorted(counts)[:4], 1)}
    found = contacts.contact_suggestions(messages, _users(spark, range(30)), k=4, min_shared=min_shared)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_a_viewer_is_told_by_somebody_who_has_seen_the_post(spark):
    feed = [feed_row(1, "2024-01-28 10:00:00", "view", 0, 20, "iOS")]
    feed += [feed_row(u, "2024-01-29 10:00:00", "view", 0, 20, "iOS") for u in (2, 3, 4, 5, 6)]
    sent = [
        (1, 2, "2024-01-28 10:00:00"),  # both limits at once: as the sender saw it, a whole day before
        (1, 3, "2024-01-28 09:59:59"),  # before the sender had seen it
        (1, 4, "2024-01-29 10:00:01"),  # after the receiver had
        (6, 5, "2024-01-29 10:00:00"),  # all at the same time
        (6, 6, "2024-01-29 10:00:00"),
        (1, None, "2024-01-29 09:00:00"),
    ]
    messages = spark.createDataFrame([message_row(a, b, t, 0, 20, "iOS") for a, b, t in sent * 2], MESSAGE_SCHEMA)
    logs = spark.createDataFrame(feed * 2, FEED_SCHEMA), messages
    assert [tuple(r) for r in spread.post_word_of_mouth(*logs).collect()] == [(1, 6, 2, 2 / 6)]
    assert spread.post_word_of_mouth(*logs, window_hours=23).first()["told_viewers"] == 1


def test_effects_add_up_to_the_change_of_the_rate(spark):
    def day(date, rows):
        return [feed_row(1, f"{date} 10:00:00", action, gender, 20, os) for gender, os, action, n in rows for _ in range(n)]

    now = day("2024-01-29", [(0, "iOS", "view", 8), (0, "iOS", "like", 4), (None, None, "view", 2), (1, "iOS", "like", 1)])
    before = day("2024-01-28", [(0, "Android", "view", 5), (0, "iOS", "like", 1), (None, "iOS", "view", 5)])
    found = drivers.ctr_change_drivers(spark.createDataFrame(now + before, FEED_SCHEMA), RUN_DATE).collect()
    for dimension in drivers.DIMENSIONS:
        effects = [r["rate_effect"] + r["mix_effect"] for r in found if r["dimension"] == dimension]
        assert sum(effects) == pytest.approx(5 / 10 - 1 / 10)
    assert {r["dimension_value"] for r in found if r["dimension"] == "gender"} == {"0", "1", None}
    assert drivers.ctr_change_drivers(spark.createDataFrame(now, FEED_SCHEMA), RUN_DATE).count() == 0


def test_clean_events_mend_clocks_and_spellings(spark):
    def row(time, received, action="view", os="iOS", city=None):
        moment, arrival = (dt.datetime.fromisoformat(t) for t in (time, received))
        return (1, 2, action, moment, None, None, None, city, os, "ads", 0, arrival)

    rows = [
        row("2024-01-29 10:00:00", "2024-01-29 10:00:01", " View\t", " IOS ", " ZÜRICH"),
        row("2026-01-29 10:00:00", "2024-01-30 10:00:00", os="Windows"),
        row("2024-01-01 10:00:00", "2024-01-08 10:00:00", os=None),
        row("2024-01-01 10:00:00", "2024-01-08 10:00:01", action=None),
    ]
    feed, messages = spark.createDataFrame(rows * 2, FEED_SCHEMA), spark.createDataFrame([], MESSAGE_SCHEMA)
    clean = events.app_events_clean(_users(spark, [1], "Zürich"), feed, messages).orderBy("received_at").collect()
    assert [(r["action"], r["os"], r["city"], str(r["event_date"])) for r in clean] == [
        ("view", None, None, "2024-01-01"), (None, "iOS", None, "2024-01-08"), ("view", "iOS", "Zürich", "2024-01-29"), ("view", "Windows", None, "2024-01-30"),
    ]
