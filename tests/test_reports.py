import glob
import os

from pyspark.sql import functions as F

from colophon.plans import reports, trends
from colophon.sources import tables
from tests.conftest import tables_dir


def _summaries(spark):
    folder = tables_dir("sf0.01")
    events, hits = tables.read_client_events(spark, folder), tables.read_engagement_events(spark, folder)
    return folder, trends.weekly_summary(events, hits), trends.daily_summary(events, hits)


def test_reports_hold_the_summary_fields_escaped(spark, out_dir):
    folder, weekly, daily = _summaries(spark)
    rendered = reports.render_reports(weekly, daily)
    assert rendered.count() == weekly.count() + daily.count()
    rows = rendered.join(weekly.withColumn("report_kind", F.lit("weekly")), ["property_name", "report_kind", "report_date"]).collect()
    assert rows
    for r in rows:
        html = r["html"]
        assert html.startswith("<!DOCTYPE html>") and html.rstrip().endswith("</html>")
        for value in (r["site_label"], r["report_date"], str(r["latest_pageviews"]), f"{r['pv_percent_change']:.1f}%",
                      r["pv_trend"].capitalize(), "High"):
            assert value in html
        if r["total_engaged_minutes"] is not None:
            assert str(r["total_engaged_minutes"]) in html and r["avg_engagement_time"] in html
        assert r["subject"] == f"Weekly analytics report for {r['property_name']} ({r['report_date']})"
    reports.write_reports(rendered, f"{out_dir}/html")
    files = glob.glob(f"{out_dir}/html/report_kind=*/property_name=*/part-*")
    assert len(files) == rendered.count()
    text = open(files[0], encoding="utf-8").read()
    assert "<!DOCTYPE html>" in text


def test_report_text_is_escaped(spark):
    # A made-up summary row whose site name carries markup.
    summary = spark.createDataFrame(
        [("<b>&x", "June 1 - June 7, 2026", 10, 5, 2.0, 3, "1:00", 12.5, "high", "high")],
        "property_name string, report_date string, latest_pageviews long, latest_sessions long, latest_pps double, "
        "total_engaged_minutes long, avg_engagement_time string, pv_percent_change double, pv_trend string, "
        "engaged_minutes_trend string",
    )
    html = reports.reports_from_summary(summary, "weekly").first()["html"]
    assert "&lt;b&gt;&amp;x" in html and "<b>&x" not in html


def test_outbox_splits_recipients_exactly_and_skips_inactive(spark):
    folder, weekly, daily = _summaries(spark)
    rendered = reports.render_reports(weekly, daily)
    subs = tables.read_subscriptions(spark, folder)
    outbox = reports.report_outbox(rendered, subs)
    by_id = {r["subscription_id"]: r for r in outbox.collect()}
    source = {r["subscription_id"]: r for r in subs.collect()}
    for sid, row in by_id.items():
        assert source[sid]["active"] and source[sid]["recipients"] is not None
        assert row["recipients"] == source[sid]["recipients"].split(",")
    keys = {(r["property_name"], r["report_kind"]) for r in rendered.collect()}
    expected = {s for s, r in source.items() if r["active"] and r["recipients"] is not None and (r["property_name"], r["report_kind"]) in keys}
    assert set(by_id) == expected


def test_weekly_run_writes_checks_reports_and_outbox(spark, out_dir):
    folder = tables_dir("sf0.01")
    outbox = reports.weekly_report_run_job(spark, folder, out_dir=out_dir)
    assert set(os.listdir(out_dir)) >= {"period_check", "reports", "outbox"}
    assert outbox.where(F.col("report_kind") != "weekly").count() == 0
    checks = spark.read.parquet(f"{out_dir}/period_check")
    assert checks.count() == 8
    assert all("December 28 - January 03, 2027" in r["subject"] for r in outbox.collect())


def test_daily_run_reports_yesterday(spark, out_dir):
    outbox = reports.daily_report_run_job(spark, tables_dir("sf0.01"), out_dir=out_dir)
    assert outbox.where(F.col("report_kind") != "daily").count() == 0
    assert spark.read.parquet(f"{out_dir}/period_check").count() == 8
