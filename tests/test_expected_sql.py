"""Every job that has expected SQL returns the same rows as DuckDB over the same tables.

``odd`` is a small copy of the tables with NULLs, repeated rows and repeated keys.
"""

import os

import pytest

from colophon.plans import (
    engagement,
    exports,
    history,
    ingest,
    publishing,
    quality,
    expected_sql,
    expected_sql_names,
    readership,
    roi,
    traffic,
    trends,
)
from colophon.streaming import jobs as streaming
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows

JOBS = {
    "content_roi": roi.content_roi_job,
    "content_roi_keep_unmatched": roi.content_roi_keep_unmatched_job,
    "categorize_posts": roi.categorize_posts_job,
    "distinct_posts": roi.distinct_posts_job,
    "site_daily_revenue": roi.site_daily_revenue_job,
    "roi_by_category_day": roi.roi_by_category_day_job,
    "roi_by_author": roi.roi_by_author_job,
    "post_lifetime_roi": roi.post_lifetime_roi_job,
    "article_age_revenue": roi.article_age_revenue_job,
    "roi_by_length_sentiment": roi.roi_by_length_sentiment_job,
    "top_posts_by_revenue": roi.top_posts_by_revenue_job,
    "unmatched_post_events": roi.unmatched_post_events_job,
    "upsert_roi_window": history.upsert_roi_window_job,
    "roi_backfill": history.roi_backfill_job,
    "stream_content_roi": streaming.stream_content_roi_job,
    "daily_traffic": traffic.daily_traffic_job,
    "traffic_by_hour": traffic.traffic_by_hour_job,
    "bot_share_daily": traffic.bot_share_daily_job,
    "session_depth": traffic.session_depth_job,
    "user_activity_daily": traffic.user_activity_daily_job,
    "returning_users_weekly": traffic.returning_users_weekly_job,
    "cross_source_reconciliation": traffic.cross_source_reconciliation_job,
    "post_first_seen": traffic.post_first_seen_job,
    "top_posts_by_pageviews": traffic.top_posts_by_pageviews_job,
    "author_leaderboard_week": traffic.author_leaderboard_week_job,
    "category_mix_weekly": traffic.category_mix_weekly_job,
    "ad_fill_rate": traffic.ad_fill_rate_job,
    "page_rpm_daily": traffic.page_rpm_daily_job,
    "revenue_arrival_lag": traffic.revenue_arrival_lag_job,
    "sessions_crossing_midnight": traffic.sessions_crossing_midnight_job,
    "stream_daily_traffic": streaming.stream_daily_traffic_job,
    "engagement_summary": engagement.engagement_summary_job,
    "engagement_by_day": engagement.engagement_by_day_job,
    "engagement_by_week": engagement.engagement_by_week_job,
    "engagement_trend": engagement.engagement_trend_job,
    "flatten_engagement_events": engagement.flatten_engagement_events_job,
    "repeated_param_keys": engagement.repeated_param_keys_job,
    "engaged_sessions_by_device": engagement.engaged_sessions_by_device_job,
    "ingest_engagement_shards": engagement.ingest_engagement_shards_job,
    "stream_engagement_daily": streaming.stream_engagement_daily_job,
    "weekly_trend_history": trends.weekly_trend_history_job,
    "weekday_trend_history": trends.weekday_trend_history_job,
    "revenue_trend_weekly": trends.revenue_trend_weekly_job,
    "weekly_summary": trends.weekly_summary_job,
    "daily_summary": trends.daily_summary_job,
    "roi_quality_report": exports.roi_quality_report_job,
    "publish_roi_snapshot": exports.publish_roi_snapshot_job,
    "check_no_nulls": exports.check_no_nulls_job,
    "duplicate_events": quality.duplicate_events_job,
    "duplicate_metadata_keys": quality.duplicate_metadata_keys_job,
    "late_arrivals": quality.late_arrivals_job,
    "negative_revenue_adjustments": quality.negative_revenue_adjustments_job,
    "nonstandard_site_names": quality.nonstandard_site_names_job,
    "freshness_by_site": quality.freshness_by_site_job,
    "ingest_client_events": ingest.ingest_client_events_job,
    "merge_post_metadata": ingest.merge_post_metadata_job,
    "post_metadata_history": ingest.post_metadata_history_job,
    "related_posts": readership.related_posts_job,
    "campaign_revenue": readership.campaign_revenue_job,
    "roi_by_metadata_version": roi.roi_by_metadata_version_job,
    "next_page_flows": readership.next_page_flows_job,
    "nightly_roi_run": publishing.nightly_roi_run_job,
    "replay_quarantined_events": publishing.replay_quarantined_events_job,
    "roi_restatements": publishing.roi_restatements_job,
    "stream_ingest_events": streaming.stream_ingest_events_job,
}

ORDERED = {"content_roi", "content_roi_keep_unmatched", "daily_traffic", "publish_roi_snapshot", "nightly_roi_run"}


def test_every_expected_sql_has_a_job():
    assert set(expected_sql_names()) <= set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, name, scale):
    folder = tables_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(JOBS[name](spark, folder), expected_sql(name), folder, ordered=name in ORDERED)
