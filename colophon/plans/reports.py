"""HTML reports, the outbox of messages, and the weekly and daily report runs.

Reports are built for every site and period in one job: each summary row
becomes an HTML document with string functions (every interpolated value
HTML-escaped), the documents are written one file per site and period, and
the outbox joins them to the active subscriptions.  Nothing is sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.calendar import as_utc, last_complete_week, local_day_of
from colophon.functions.text import capitalize_first, html_escape
from colophon.plans.trends import daily_summary, period_check, weekly_summary
from colophon.session import scratch_location, stored
from colophon.settings import DEFAULT_AS_OF, DEFAULT_REPORT_DAY, DEFAULT_WEEK_END, KNOWN_SITES, REPORT_ZONE
from colophon.sinks.text import write_text_files
from colophon.sources import tables

REPORT_COLUMNS = ("property_name", "report_kind", "report_date", "site_label", "subject", "html")
OUTBOX_COLUMNS = ("subscription_id", "property_name", "report_kind", "sender", "recipients", "subject", "html")

_KIND_TITLE = {"weekly": "Weekly analytics report for ", "daily": "Daily analytics report for "}
_BASELINE = {"weekly": "earlier weeks", "daily": "the same weekday in earlier weeks"}


def _shown(value: F.Column) -> F.Column:
    """A value as escaped text; a dash when it is missing."""
    return html_escape(F.coalesce(value.cast("string"), F.lit("–")))


def report_facts(kind: str) -> list[tuple[str, F.Column]]:
    """What a report states about its period, as (measure, value)."""
    return [
        ("Pageviews", F.col("latest_pageviews")),
        (f"Pageviews against {_BASELINE[kind]}", F.format_string("%.1f%%", "pv_percent_change")),
        ("Pageview level", capitalize_first(F.col("pv_trend"))),
        ("Minutes readers were engaged", F.col("total_engaged_minutes")),
        ("Engaged minutes level", capitalize_first(F.col("engaged_minutes_trend"))),
        ("Engaged time per session", F.col("avg_engagement_time")),
    ]


def render_html(kind: str) -> F.Column:
    """HTML document of one summary row of ``kind`` (weekly or daily): a captioned table of facts."""
    lines = [
        F.lit('<!DOCTYPE html>\n<html lang="en"><meta charset="utf-8">'),
        F.concat(F.lit("<title>"), html_escape(F.col("subject")), F.lit("</title>")),
        F.lit('<table border="1" cellpadding="6" style="border-collapse: collapse">'),
        F.concat(F.lit("<caption>"), html_escape(capitalize_first(F.col("property_name"))), F.lit(", "), _shown(F.col("report_date")), F.lit("</caption>")),
        *(
            F.concat(F.lit(f'<tr><th scope="row" align="left">{measure}</th><td align="right">'), _shown(value), F.lit("</td></tr>"))
            for measure, value in report_facts(kind)
        ),
        F.lit("</table>\n</html>\n"),
    ]
    return F.concat_ws("\n", *lines)


def reports_from_summary(summary: DataFrame, kind: str) -> DataFrame:
    """One report row per summary row."""
    subject = F.concat(F.lit(_KIND_TITLE[kind]), F.col("property_name"), F.lit(" ("), F.col("report_date"), F.lit(")"))
    with_subject = summary.withColumn("subject", subject)
    return with_subject.select(
        "property_name",
        F.lit(kind).alias("report_kind"),
        "report_date",
        capitalize_first(F.col("property_name")).alias("site_label"),
        "subject",
        render_html(kind).alias("html"),
    )


def render_reports(weekly: DataFrame | None, daily: DataFrame | None) -> DataFrame:
    parts = []
    if weekly is not None:
        parts.append(reports_from_summary(weekly, "weekly"))
    if daily is not None:
        parts.append(reports_from_summary(daily, "daily"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_reports(reports: DataFrame, path: str) -> str:
    """Save each report as a UTF-8 HTML text file under ``path/report_kind=…/property_name=…``."""
    return write_text_files(reports, path, "html", ["report_kind", "property_name"])


def report_outbox(reports: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Messages per active subscription whose site and kind match a rendered report.

    Recipients are the subscription's text split on ',' with every entry kept
    as written (spaces and empty entries included), in order.
    """
    subs = subscriptions.where((F.col("active") == F.lit(True)) & F.col("recipients").isNotNull())
    joined = subs.join(reports.select("property_name", "report_kind", "subject", "html"), ["property_name", "report_kind"], "inner")
    return joined.select(
        "subscription_id", "property_name", "report_kind", "sender",
        F.split(F.col("recipients"), ",", -1).alias("recipients"),
        "subject", "html",
    )


def weekly_report_run(
    spark: SparkSession,
    events: DataFrame,
    engagement: DataFrame,
    subscriptions: DataFrame,
    out_dir: str,
    as_of=DEFAULT_AS_OF,
    zone: str = REPORT_ZONE,
    sites=KNOWN_SITES,
) -> DataFrame:
    """From the run time, report the last complete week for every site in one job.

    Writes ``period_check`` (one row per expected site; a site whose week has
    no traffic fails), ``reports`` (HTML files) and ``outbox``; returns the outbox.
    """
    _, sunday = last_complete_week(as_utc(as_of), zone)
    return _run(spark, "weekly", weekly_summary(events, engagement, sunday, zone=zone, sites=sites), sites, subscriptions, out_dir)


def daily_report_run(
    spark: SparkSession,
    events: DataFrame,
    engagement: DataFrame,
    subscriptions: DataFrame,
    out_dir: str,
    as_of=DEFAULT_AS_OF,
    zone: str = REPORT_ZONE,
    sites=KNOWN_SITES,
) -> DataFrame:
    """Report yesterday (in the report zone) against the last four same weekdays."""
    day = local_day_of(as_utc(as_of), zone) - dt.timedelta(days=1)
    return _run(spark, "daily", daily_summary(events, engagement, day, zone=zone, sites=sites), sites, subscriptions, out_dir)


def _run(spark, kind, summary, sites, subscriptions, out_dir) -> DataFrame:
    summary = stored(summary, f"{kind}-summary")
    period_check(summary, sites).write.mode("overwrite").parquet(f"{out_dir}/period_check")
    reports = stored(reports_from_summary(summary, kind), f"{kind}-reports")
    write_reports(reports, f"{out_dir}/reports")
    outbox = report_outbox(reports, subscriptions)
    outbox.write.mode("overwrite").parquet(f"{out_dir}/outbox")
    return spark.read.parquet(f"{out_dir}/outbox").select(*OUTBOX_COLUMNS)


# Jobs over a table folder ------------------------------------------------------

def render_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    events = tables.read_client_events(spark, tables_dir)
    engagement = tables.read_engagement_events(spark, tables_dir)
    reports = stored(render_reports(
        weekly_summary(events, engagement, DEFAULT_WEEK_END), daily_summary(events, engagement, DEFAULT_REPORT_DAY)
    ), "rendered-reports")
    out_dir = out_dir or scratch_location(spark, "reports")
    write_reports(reports, out_dir)
    return reports


def report_outbox_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = tables.read_client_events(spark, tables_dir)
    engagement = tables.read_engagement_events(spark, tables_dir)
    reports = render_reports(
        weekly_summary(events, engagement, DEFAULT_WEEK_END), daily_summary(events, engagement, DEFAULT_REPORT_DAY)
    )
    return report_outbox(reports, tables.read_subscriptions(spark, tables_dir))


def weekly_report_run_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return weekly_report_run(
        spark, tables.read_client_events(spark, tables_dir), tables.read_engagement_events(spark, tables_dir),
        tables.read_subscriptions(spark, tables_dir), out_dir or scratch_location(spark, "weekly-report"), as_of,
    )


def daily_report_run_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    return daily_report_run(
        spark, tables.read_client_events(spark, tables_dir), tables.read_engagement_events(spark, tables_dir),
        tables.read_subscriptions(spark, tables_dir), out_dir or scratch_location(spark, "daily-report"), as_of,
    )
