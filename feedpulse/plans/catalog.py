"""Entry points that run each job over the tables of one data folder.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet`` (``feed_actions``, ``message_actions``, ``users``, ``posts``), and
returns a DataFrame. Daily jobs run for the run date of ``feedpulse.plans.settings``;
range jobs cover the month to date of that day. Jobs that write - the report table,
landed logs, validation output, streaming sinks - write under a fresh folder of the
shared checkpoint folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import (
    activity,
    automation,
    churn,
    contacts,
    drivers,
    experiments,
    forecast,
    graph,
    growth,
    history,
    influence,
    kpis,
    messenger,
    posts,
    quality,
    recommend,
    reports,
    segments,
    sessions,
    sketches,
    slices,
    spread,
    terms,
    users,
)
from feedpulse.plans import erasure, jobs
from feedpulse.plans.settings import month_to_date, resolve_run_date
from feedpulse.sources.logs import (
    read_feed_actions,
    read_message_actions,
    read_posts,
    read_users,
    table_path,
)
from feedpulse.sources.report_table import scratch_dir


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_actions(spark, table_path(data_dir, "feed_actions"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_actions(spark, table_path(data_dir, "message_actions"))


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_users(spark, table_path(data_dir, "users"))


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_posts(spark, table_path(data_dir, "posts"))


def run_date(spark: SparkSession, data_dir: str) -> dt.date:
    """The run date of daily jobs on ``data_dir``, resolved anew for each job."""
    return resolve_run_date(spark, _feed(spark, data_dir))


def report_range(spark: SparkSession, data_dir: str) -> tuple[dt.date, dt.date]:
    return month_to_date(run_date(spark, data_dir))


# Per-user daily activity


def user_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_feed_activity(_feed(spark, data_dir), run_date(spark, data_dir))


def user_messages_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_messages_sent(_messages(spark, data_dir), run_date(spark, data_dir))


def user_messages_received(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_messages_received(_messages(spark, data_dir), run_date(spark, data_dir))


def user_message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_message_activity(_messages(spark, data_dir), run_date(spark, data_dir))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_activity(
        _feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir)
    )


def user_activity_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    first, last = report_range(spark, data_dir)
    return activity.user_activity_complete(_feed(spark, data_dir), _messages(spark, data_dir), first, last)


# The dimension report and its variants


def slice_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices.slice_by_gender(_feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir))


def slice_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices.slice_by_age(_feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir))


def slice_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices.slice_by_os(_feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir))


def dimension_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices.dimension_report(_feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir))


def dimension_report_range(spark: SparkSession, data_dir: str) -> DataFrame:
    first, last = report_range(spark, data_dir)
    return slices.dimension_report_range(_feed(spark, data_dir), _messages(spark, data_dir), first, last)


def dimension_report_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices.dimension_report_extended(
        _feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir)
    )


def crossed_dimension_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices.crossed_dimension_cube(
        _feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir)
    )


# Loading the report table


def daily_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.daily_dimension_load(
        spark,
        table_path(data_dir, "feed_actions"),
        table_path(data_dir, "message_actions"),
        run_date(spark, data_dir),
        scratch_dir(spark, "dimension_report"),
    )


def dimension_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    first, _ = report_range(spark, data_dir)
    return jobs.dimension_load_resume(
        spark,
        table_path(data_dir, "feed_actions"),
        table_path(data_dir, "message_actions"),
        run_date(spark, data_dir),
        first,
        scratch_dir(spark, "dimension_report"),
    )


def dimension_load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    first, last = report_range(spark, data_dir)
    return jobs.dimension_load_backfill(
        spark,
        table_path(data_dir, "feed_actions"),
        table_path(data_dir, "message_actions"),
        first,
        last,
        scratch_dir(spark, "dimension_report"),
    )


# Morning reports


def feed_kpis_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.feed_kpis_yesterday(_feed(spark, data_dir), run_date(spark, data_dir))


def feed_kpis_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.feed_kpis_trend(_feed(spark, data_dir), run_date(spark, data_dir))


def feed_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.feed_engagement_trend(_feed(spark, data_dir), run_date(spark, data_dir))


def messenger_kpis_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.messenger_kpis_trend(_messages(spark, data_dir), run_date(spark, data_dir))


def app_kpis_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.app_kpis_trend(_feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir))


def feed_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_digest(kpis.feed_kpis_yesterday(_feed(spark, data_dir), run_date(spark, data_dir)))


def app_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    day = run_date(spark, data_dir)
    trend = kpis.app_kpis_trend(_feed(spark, data_dir), _messages(spark, data_dir), day)
    return reports.app_digest(trend, day)


def feed_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_chart_series(kpis.feed_kpis_trend(_feed(spark, data_dir), run_date(spark, data_dir)))


def app_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    trend = kpis.app_kpis_trend(_feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir))
    return reports.app_chart_series(trend)


def feed_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feed_daily_report(
        spark, table_path(data_dir, "feed_actions"), run_date(spark, data_dir), scratch_dir(spark, "feed_report")
    )


def app_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.app_daily_report(
        spark,
        table_path(data_dir, "feed_actions"),
        table_path(data_dir, "message_actions"),
        run_date(spark, data_dir),
        scratch_dir(spark, "app_report"),
    )


# KPI history, comparisons and alerts


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_history(_feed(spark, data_dir), _messages(spark, data_dir))


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.hourly_kpis(_feed(spark, data_dir), _messages(spark, data_dir))


def feed_kpis_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.feed_kpis_by_dimension(_feed(spark, data_dir), run_date(spark, data_dir))


def messenger_kpis_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.messenger_kpis_by_dimension(_messages(spark, data_dir), run_date(spark, data_dir))


def kpi_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.kpi_period_change(_feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir))


def kpi_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    first, last = report_range(spark, data_dir)
    return kpis.kpi_anomaly_flags(_feed(spark, data_dir), _messages(spark, data_dir), first, last)


def weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.weekly_kpis(_feed(spark, data_dir), _messages(spark, data_dir))


def exp_group_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.exp_group_feed_kpis(_feed(spark, data_dir), run_date(spark, data_dir))


def ab_test_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket 0 as control against each of buckets 1-4, month to date."""
    first, last = report_range(spark, data_dir)
    return experiments.ab_test_ctr(_feed(spark, data_dir), first, last, [(0, b) for b in range(1, 5)])


def aa_test_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 A/A comparisons of buckets 1 and 2 on random halves of their users, month to date."""
    first, last = report_range(spark, data_dir)
    return experiments.aa_test_ctr(_feed(spark, data_dir), first, last, 1, 2)


def dau_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.dau_forecast(_feed(spark, data_dir), _messages(spark, data_dir))


# Landing and checking the raw logs


def feed_actions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feed_actions_ingest(spark, table_path(data_dir, "feed_actions"), scratch_dir(spark, "feed_actions"))


def app_events_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = (table_path(data_dir, name) for name in ("users", "feed_actions", "message_actions"))
    return jobs.app_events_clean_job(spark, *paths, scratch_dir(spark, "events"))


def message_actions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.message_actions_ingest(
        spark, table_path(data_dir, "message_actions"), scratch_dir(spark, "message_actions")
    )


def feed_actions_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.feed_actions_validate(
        spark, table_path(data_dir, "feed_actions"), scratch_dir(spark, "feed_actions_checked")
    )


def message_actions_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.message_actions_validate(
        spark, table_path(data_dir, "message_actions"), scratch_dir(spark, "message_actions_checked")
    )


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows_report(_feed(spark, data_dir), _messages(spark, data_dir))


def late_events_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_events_report(_feed(spark, data_dir), _messages(spark, data_dir))


def late_rows_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_rows_report_impact(_feed(spark, data_dir), _messages(spark, data_dir))


def likes_without_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.likes_without_views(_feed(spark, data_dir))


def user_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_attribute_conflicts(_feed(spark, data_dir), _messages(spark, data_dir))


def orphan_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return messenger.orphan_receivers(_messages(spark, data_dir), _users(spark, data_dir))


# Users


def user_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = (table_path(data_dir, name) for name in ("users", "feed_actions", "message_actions"))
    return jobs.user_table_update(spark, *paths, scratch_dir(spark, "users"))


def user_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_lifetime_stats(_feed(spark, data_dir), _messages(spark, data_dir))


def dormant_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.dormant_users(_users(spark, data_dir), _feed(spark, data_dir), _messages(spark, data_dir))


def cross_product_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.cross_product_usage(_feed(spark, data_dir), _messages(spark, data_dir))


def new_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.new_users_daily(_feed(spark, data_dir), _messages(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    first, last = report_range(spark, data_dir)
    return users.rolling_active_users(_feed(spark, data_dir), _messages(spark, data_dir), first, last)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.retention_cohorts(_feed(spark, data_dir))


def retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.retention_by_source(_feed(spark, data_dir))


def user_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.user_activity_segments(_feed(spark, data_dir), _messages(spark, data_dir))


# Sketches and distributions


def feed_dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.feed_dau_approx(_feed(spark, data_dir))


def messenger_dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.messenger_dau_approx(_messages(spark, data_dir))


def post_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.post_reach_approx(_feed(spark, data_dir))


def feed_users_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.feed_users_sketch_rollup(_feed(spark, data_dir))


def actions_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.actions_per_user_quantiles(_feed(spark, data_dir))


def actions_per_user_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.actions_per_user_histogram(_feed(spark, data_dir))


# Posts


def post_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.post_daily_stats(_feed(spark, data_dir))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.top_posts_daily(_feed(spark, data_dir))


def post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.post_reach(_feed(spark, data_dir))


def author_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.author_daily_engagement(_feed(spark, data_dir), _posts(spark, data_dir))


def post_topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.post_topic_engagement(_feed(spark, data_dir), _posts(spark, data_dir))


def engagement_by_post_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.engagement_by_post_age(_feed(spark, data_dir), _posts(spark, data_dir))


def trending_terms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.trending_terms_daily(_posts(spark, data_dir))


def post_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.post_recommendations(_feed(spark, data_dir), _posts(spark, data_dir), run_date(spark, data_dir))


def ctr_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.ctr_change_drivers(_feed(spark, data_dir), run_date(spark, data_dir))


def post_word_of_mouth(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread.post_word_of_mouth(_feed(spark, data_dir), _messages(spark, data_dir))


# Sessions


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.feed_sessions(_feed(spark, data_dir))


def session_stats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_stats_daily(_feed(spark, data_dir))


# Messenger


def messenger_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return messenger.messenger_pair_counts(_messages(spark, data_dir))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return messenger.reciprocal_pairs(_messages(spark, data_dir))


def top_receivers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return messenger.top_receivers_daily(_messages(spark, data_dir))


def message_reply_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return messenger.message_reply_latency(_messages(spark, data_dir))


def messenger_contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.messenger_contact_components(_messages(spark, data_dir))


def contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    return contacts.contact_suggestions(_messages(spark, data_dir), _users(spark, data_dir))


# Growth and accounts


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.weekly_growth_accounting(_feed(spark, data_dir), _messages(spark, data_dir))


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth.activation_funnel(_users(spark, data_dir), _feed(spark, data_dir), _messages(spark, data_dir))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scores, written beside a table with the model's quality on held-out users."""
    scores, quality_of_model = churn.churn_scores(_feed(spark, data_dir), _messages(spark, data_dir), run_date(spark, data_dir))
    target = scratch_dir(spark, "churn")
    quality_of_model.write.parquet(f"{target}/quality")
    scores.write.parquet(f"{target}/scores")
    return spark.read.parquet(f"{target}/scores")


def user_data_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the two service accounts into a fresh folder and report what went."""
    return erasure.erase_users(spark, data_dir, (202, 303), scratch_dir(spark, "erasure"))


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return automation.automated_accounts(_feed(spark, data_dir), _messages(spark, data_dir))


def feed_kpis_without_automation(spark: SparkSession, data_dir: str) -> DataFrame:
    return automation.feed_kpis_without(_feed(spark, data_dir), automated_accounts(spark, data_dir))


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history, written beside the messages with their receivers' attributes."""
    messages, target = _messages(spark, data_dir), scratch_dir(spark, "attributes")
    history.user_attribute_history(_feed(spark, data_dir), messages).write.parquet(f"{target}/history")
    stretches = spark.read.parquet(f"{target}/history")
    history.receiver_attributes(messages, stretches).write.parquet(f"{target}/messages")
    return stretches


def messenger_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    return influence.messenger_influence(_messages(spark, data_dir))
