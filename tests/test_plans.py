"""Physical plan shape of the main jobs: pushdown, single scans, no Python in the plan."""

import pytest

from colophon.plans import engagement, exports, quality, roi, traffic, trends
from tests.conftest import tables_dir


def plan_text(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df = df.select("*")
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def scans_of(plan: str, table: str) -> int:
    return plan.count(f"{table}.parquet")


def test_roi_filters_reach_the_scan_and_events_are_scanned_once(spark):
    plan = plan_text(roi.content_roi_job(spark, tables_dir("sf0.01")))
    assert scans_of(plan, "client_events") == 1
    pushed = plan[plan.index("client_events.parquet"):].split("PushedFilters: ")[1].split("ReadSchema")[0]
    for fragment in ("In(property_name", "GreaterThanOrEqual(timestamp", "EqualTo(is_bot", "EqualTo(wp_post_id,0)", "EqualTo(url,)"):
        assert fragment in pushed
    read_schema = plan[plan.index("client_events.parquet"):].split("ReadSchema: ")[1].split("\n")[0]
    assert "received_at" not in read_schema and "session_start" not in read_schema


def test_engagement_summary_reads_the_shards_once_with_range_pushed(spark):
    plan = plan_text(engagement.engagement_summary_job(spark, tables_dir("sf0.01")))
    assert scans_of(plan, "engagement_events") == 1
    assert "GreaterThanOrEqual(event_date,20261228)" in plan and "LessThanOrEqual(event_date,20270103)" in plan


def test_daily_traffic_prunes_to_its_range(spark):
    plan = plan_text(traffic.daily_traffic_job(spark, tables_dir("sf0.01")))
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan


def test_top_k_limits_groups_before_the_shuffle(spark):
    plan = plan_text(traffic.top_posts_by_pageviews_job(spark, tables_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("job", [
    roi.content_roi_job, roi.site_daily_revenue_job, traffic.daily_traffic_job, traffic.category_mix_weekly_job,
    engagement.engagement_by_day_job, engagement.repeated_param_keys_job, trends.weekly_summary_job,
    quality.duplicate_events_job, exports.roi_quality_report_job, roi.approx_post_day_audience_job,
])
def test_no_python_in_the_plan(spark, job):
    plan = plan_text(job(spark, tables_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
