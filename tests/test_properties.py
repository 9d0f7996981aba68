"""Properties on random small logs, and the custom algorithms against brute force.

The rows are generated for the tests: a few users with odd action spellings, NULL
attributes, repeated rows, self-messages and NULL receivers, over three days and across
midnight.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedpulse.operators import activity, graph, kpis, messenger, sessions, slices, users
from feedpulse.schemas import FEED_SCHEMA, MEASURES, MESSAGE_SCHEMA

BASE = dt.datetime(2024, 2, 13)
RUN = dt.date(2024, 2, 15)
D = dt.date(2024, 2, 14)

times = st.integers(min_value=0, max_value=3 * 24 * 60 - 1).map(lambda m: BASE + dt.timedelta(minutes=m))
feed_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.integers(1, 4),
        st.sampled_from(["view", "like", "view", "like", "share", "Like", " view", None]),
        times,
        st.sampled_from([0, 1, None]),
        st.sampled_from([0, 20, 33, None]),
        st.sampled_from(["iOS", "Android", "IOS ", None]),
    ),
    min_size=1,
    max_size=40,
)
message_rows = st.lists(
    st.tuples(
        st.integers(1, 6),
        st.one_of(st.integers(1, 7), st.none()),
        times,
        st.sampled_from([0, 1, None]),
        st.sampled_from([0, 20, None]),
        st.sampled_from(["iOS", "Android", None]),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def make_logs(spark, feed, messages):
    f = [(u, p, a, t, g, age, None, None, os, "organic", 0, t) for u, p, a, t, g, age, os in feed]
    m = [(u, r, t, g, age, None, None, os, "organic", 0, t) for u, r, t, g, age, os in messages]
    return spark.createDataFrame(f, FEED_SCHEMA), spark.createDataFrame(m, MESSAGE_SCHEMA)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@SETTINGS
@given(feed_rows, message_rows)
def test_report_totals_agree_across_dimensions(spark, feed, messages):
    f, m = make_logs(spark, feed, messages)
    report = slices.dimension_report(f, m, RUN)
    totals = {
        r["dimension"]: tuple(r[x] for x in MEASURES)
        for r in report.groupBy("dimension").agg(*[F.sum(x).alias(x) for x in MEASURES]).collect()
    }
    ua = activity.user_activity(f, m, RUN).agg(*[F.sum(x).alias(x) for x in MEASURES]).first()
    if totals:
        assert len(set(totals.values())) == 1
        assert next(iter(totals.values())) == tuple(ua[x] for x in MEASURES)
    stacked = slices.slice_by_gender(f, m, RUN).unionByName(slices.slice_by_age(f, m, RUN)).unionByName(
        slices.slice_by_os(f, m, RUN)
    )
    assert as_set(stacked) == as_set(report)
    assert report.where(
        (F.col("users_sent") > F.col("messages_sent")) | (F.col("users_received") > F.col("messages_received"))
    ).count() == 0
    assert as_set(slices.dimension_report(f.repartition(3), m.repartition(2), RUN)) == as_set(report)


@SETTINGS
@given(feed_rows)
def test_yesterday_equals_trend_row(spark, feed):
    f, _ = make_logs(spark, feed, [(1, 2, BASE, 0, 0, "iOS")])
    trend = {r["day"]: tuple(r) for r in kpis.feed_kpis_trend(f, RUN).collect()}
    y = tuple(kpis.feed_kpis_yesterday(f, RUN).first())
    if D in trend:
        assert y == trend[D]
    else:
        assert y == (D, 0, 0, 0, None)


def brute_sessions(feed, gap_minutes=30):
    per_user = defaultdict(list)
    for u, _, a, t, *_ in feed:
        per_user[u].append((t, a))
    out = set()
    for u, rows in per_user.items():
        rows.sort(key=lambda r: r[0])
        current = [rows[0]]
        for row in rows[1:]:
            if (row[0] - current[-1][0]) > dt.timedelta(minutes=gap_minutes):
                out.add(summary(u, current))
                current = [row]
            else:
                current.append(row)
        out.add(summary(u, current))
    return sorted(out, key=str)


def summary(u, rows):
    return (u, rows[0][0], rows[-1][0], len(rows), sum(a == "view" for _, a in rows), sum(a == "like" for _, a in rows))


@SETTINGS
@given(feed_rows)
def test_two_level_sessions_equal_one_level(spark, feed):
    f, _ = make_logs(spark, feed, [(1, 2, BASE, 0, 0, "iOS")])
    assert as_set(sessions.feed_sessions(f)) == brute_sessions(feed)


@SETTINGS
@given(feed_rows, message_rows)
def test_rolling_active_users_brute_force(spark, feed, messages):
    f, m = make_logs(spark, feed, messages)
    active = defaultdict(set)
    for u, _, _, t, *_ in feed:
        active[t.date()].add(u)
    for u, _, t, *_ in messages:
        active[t.date()].add(u)
    first, last = dt.date(2024, 2, 13), dt.date(2024, 2, 20)
    got = {r["day"]: (r["dau"], r["wau"], r["mau"]) for r in users.rolling_active_users(f, m, first, last).collect()}
    assert sorted(got) == [first + dt.timedelta(days=i) for i in range(8)]
    for day, (dau, wau, mau) in got.items():
        def window(n):
            return len(set().union(*[active.get(day - dt.timedelta(days=i), set()) for i in range(n)]))
        assert (dau, wau, mau) == (len(active.get(day, set())), window(7), window(30))


@SETTINGS
@given(message_rows)
def test_reply_latency_brute_force(spark, messages):
    _, m = make_logs(spark, [(1, 1, "view", BASE, 0, 0, "iOS")], messages)
    per_day = defaultdict(lambda: [0, 0, 0.0])
    for a, b, t, *_ in messages:
        if b is None or a == b:
            continue
        replies = [t2 for a2, b2, t2, *_ in messages if a2 == b and b2 == a and t < t2 <= t + dt.timedelta(hours=24)]
        stats = per_day[t.date()]
        stats[0] += 1
        if replies:
            stats[1] += 1
            stats[2] += (min(replies) - t).total_seconds()
    got = {r["day"]: r for r in messenger.message_reply_latency(m).collect()}
    assert set(got) == set(per_day)
    for day, (n, replied, total) in per_day.items():
        assert (got[day]["messages"], got[day]["replied"]) == (n, replied)
        if replied:
            assert abs(got[day]["mean_reply_seconds"] - total / replied) < 1e-6


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 30), st.one_of(st.integers(1, 30), st.none())), min_size=1, max_size=40))
def test_components_brute_force(spark, pairs):
    messages = [(a, b, BASE, 0, 0, "iOS") for a, b in pairs]
    _, m = make_logs(spark, [(1, 1, "view", BASE, 0, 0, "iOS")], messages)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        find(a)
        if b is not None:
            find(b)
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in parent:
        groups[find(node)].append(node)
    expected = sorted(((n, min(g), len(g)) for g in groups.values() for n in g), key=str)
    assert as_set(graph.messenger_contact_components(m)) == expected
