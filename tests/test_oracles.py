"""Each job run over the test tables equals its DuckDB statement on the same tables.

Both sides derive the run date from the feed log (the last closed day), so the daily
jobs are checked on a real report day; the ``odd`` tables add NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from feedpulse.operators import activity, contacts, drivers, events, graph, growth, history, kpis, messenger, posts, quality, reports, sessions, sketches, slices, spread, terms, users
from feedpulse.plans import catalog, erasure, jobs
from feedpulse.plans.settings import sql_params

from conftest import assert_same_rows

CASES = {
    "user_feed_activity": activity.USER_FEED_ACTIVITY_SQL,
    "user_messages_sent": activity.USER_MESSAGES_SENT_SQL,
    "user_messages_received": activity.USER_MESSAGES_RECEIVED_SQL,
    "user_message_activity": activity.USER_MESSAGE_ACTIVITY_SQL,
    "user_activity": activity.USER_ACTIVITY_SQL,
    "user_activity_complete": activity.USER_ACTIVITY_COMPLETE_SQL,
    "slice_by_gender": slices.SLICE_BY_GENDER_SQL,
    "slice_by_age": slices.SLICE_BY_AGE_SQL,
    "slice_by_os": slices.SLICE_BY_OS_SQL,
    "dimension_report": slices.DIMENSION_REPORT_SQL,
    "dimension_report_range": slices.DIMENSION_REPORT_RANGE_SQL,
    "dimension_report_extended": slices.DIMENSION_REPORT_EXTENDED_SQL,
    "crossed_dimension_cube": slices.CROSSED_DIMENSION_CUBE_SQL,
    "daily_dimension_load": slices.DIMENSION_REPORT_SQL,
    "dimension_load_resume": slices.DIMENSION_REPORT_RANGE_SQL,
    "dimension_load_backfill": slices.DIMENSION_REPORT_RANGE_SQL,
    "feed_kpis_yesterday": kpis.FEED_KPIS_YESTERDAY_SQL,
    "feed_kpis_trend": kpis.FEED_KPIS_TREND_SQL,
    "feed_engagement_trend": kpis.FEED_ENGAGEMENT_TREND_SQL,
    "messenger_kpis_trend": kpis.MESSENGER_KPIS_TREND_SQL,
    "app_kpis_trend": kpis.APP_KPIS_TREND_SQL,
    "kpi_history": kpis.KPI_HISTORY_SQL,
    "hourly_kpis": kpis.HOURLY_KPIS_SQL,
    "feed_kpis_by_dimension": kpis.FEED_KPIS_BY_DIMENSION_SQL,
    "messenger_kpis_by_dimension": kpis.MESSENGER_KPIS_BY_DIMENSION_SQL,
    "kpi_period_change": kpis.KPI_PERIOD_CHANGE_SQL,
    "kpi_anomaly_flags": kpis.KPI_ANOMALY_FLAGS_SQL,
    "exp_group_feed_kpis": kpis.EXP_GROUP_FEED_KPIS_SQL,
    "weekly_kpis": kpis.WEEKLY_KPIS_SQL,
    "feed_digest": reports.FEED_DIGEST_SQL,
    "app_digest": reports.APP_DIGEST_SQL,
    "feed_chart_series": reports.FEED_CHART_SERIES_SQL,
    "app_chart_series": reports.APP_CHART_SERIES_SQL,
    "feed_daily_report": reports.FEED_DIGEST_SQL,
    "app_daily_report": reports.APP_DIGEST_SQL,
    "feed_actions_ingest": jobs.FEED_ACTIONS_INGEST_SQL,
    "message_actions_ingest": jobs.MESSAGE_ACTIONS_INGEST_SQL,
    "feed_actions_validate": quality.FEED_ACTIONS_VALIDATE_SQL,
    "message_actions_validate": quality.MESSAGE_ACTIONS_VALIDATE_SQL,
    "duplicate_rows_report": quality.DUPLICATE_ROWS_REPORT_SQL,
    "late_events_report": quality.LATE_EVENTS_REPORT_SQL,
    "late_rows_report_impact": quality.LATE_ROWS_REPORT_IMPACT_SQL,
    "likes_without_views": quality.LIKES_WITHOUT_VIEWS_SQL,
    "user_lifetime_stats": users.USER_LIFETIME_STATS_SQL,
    "dormant_users": users.DORMANT_USERS_SQL,
    "cross_product_usage": users.CROSS_PRODUCT_USAGE_SQL,
    "new_users_daily": users.NEW_USERS_DAILY_SQL,
    "rolling_active_users": users.ROLLING_ACTIVE_USERS_SQL,
    "retention_cohorts": users.RETENTION_COHORTS_SQL,
    "retention_by_source": users.RETENTION_BY_SOURCE_SQL,
    "user_attribute_conflicts": users.USER_ATTRIBUTE_CONFLICTS_SQL,
    "user_dimension_merge": users.USER_DIMENSION_MERGE_SQL,
    "orphan_receivers": messenger.ORPHAN_RECEIVERS_SQL,
    "messenger_pair_counts": messenger.MESSENGER_PAIR_COUNTS_SQL,
    "reciprocal_pairs": messenger.RECIPROCAL_PAIRS_SQL,
    "top_receivers_daily": messenger.TOP_RECEIVERS_DAILY_SQL,
    "message_reply_latency": messenger.MESSAGE_REPLY_LATENCY_SQL,
    "messenger_contact_components": graph.MESSENGER_CONTACT_COMPONENTS_SQL,
    "post_daily_stats": posts.POST_DAILY_STATS_SQL,
    "top_posts_daily": posts.TOP_POSTS_DAILY_SQL,
    "post_reach": posts.POST_REACH_SQL,
    "author_daily_engagement": posts.AUTHOR_DAILY_ENGAGEMENT_SQL,
    "post_topic_engagement": posts.POST_TOPIC_ENGAGEMENT_SQL,
    "engagement_by_post_age": posts.ENGAGEMENT_BY_POST_AGE_SQL,
    "feed_sessions": sessions.FEED_SESSIONS_SQL,
    "session_stats_daily": sessions.SESSION_STATS_DAILY_SQL,
    "weekly_growth_accounting": growth.WEEKLY_GROWTH_ACCOUNTING_SQL,
    "activation_funnel": growth.ACTIVATION_FUNNEL_SQL,
    "trending_terms_daily": terms.TRENDING_TERMS_DAILY_SQL,
    "user_attribute_history": history.USER_ATTRIBUTE_HISTORY_SQL,
    "app_events_clean": events.APP_EVENTS_CLEAN_SQL,
    "ctr_change_drivers": drivers.CTR_CHANGE_DRIVERS_SQL,
    "post_word_of_mouth": spread.POST_WORD_OF_MOUTH_SQL,
    "contact_suggestions": contacts.CONTACT_SUGGESTIONS_SQL,
    "user_data_erasure": erasure.USER_DATA_ERASURE_SQL,
    "actions_per_user_histogram": sketches.ACTIONS_PER_USER_HISTOGRAM_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_sf001(spark, sf001, duck001, name):
    df = getattr(catalog, name)(spark, sf001)
    assert_same_rows(df, duck001, CASES[name].format(**sql_params()))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    df = getattr(catalog, name)(spark, odd)
    assert_same_rows(df, duck_odd, CASES[name].format(**sql_params()))


STREAM_CASES = {
    "streaming_feed_kpis": "STREAMING_FEED_KPIS_SQL",
    "streaming_messenger_kpis": "STREAMING_MESSENGER_KPIS_SQL",
    "streaming_dimension_report": "STREAMING_DIMENSION_REPORT_SQL",
    "streaming_dedup_ingest": "STREAMING_DEDUP_INGEST_SQL",
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_streams_end_equal_sql(spark, sf001, duck001, name):
    from feedpulse.streaming import catalog as streams
    from feedpulse.streaming import ingest, kpis as stream_kpis, report

    module = {"streaming_dedup_ingest": ingest, "streaming_dimension_report": report}.get(name, stream_kpis)
    sql = getattr(module, STREAM_CASES[name])
    assert_same_rows(getattr(streams, name)(spark, sf001), duck001, sql.format(**sql_params()))
