"""Trends and report summaries: a period against the mean of earlier periods.

Everything here starts from small aggregates (one row per site and day or
week), so windows partitioned by site stay bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.calendar import as_date, day_label, local_midnight, shard_name, utc_date, week_label, week_start
from colophon.functions.numbers import (
    exact_ratio,
    format_duration,
    percent_change,
    percent_change_decimal,
    round_half_even,
    trend_label,
)
from colophon.operators import measures as M
from colophon.operators.baselines import with_trailing_baseline
from colophon.operators.enrich import POST_KEY
from colophon.operators.filters import article_events, session_range
from colophon.plans.engagement import engagement_summary
from colophon.plans.roi import dictionary_for_roi
from colophon.plans.traffic import daily_rows, human_events
from colophon.operators.enrich import assert_unique_keys
from colophon.settings import (
    DEFAULT_REPORT_DAY,
    DEFAULT_WEEK_END,
    EXCLUDED_POST_TYPES,
    HISTORY_DAYS,
    KNOWN_SITES,
    LOOKBACK,
    REPORT_ZONE,
    ROI_SITES,
)
from colophon.sources import tables


def _trend_select(df: DataFrame, value: str, base_sum: F.Column, base_n: F.Column, decimal: bool = False):
    change = (percent_change_decimal if decimal else percent_change)(F.col(value), base_sum, base_n)
    return change, round_half_even(change, 1), trend_label(change)


def all_daily_rows(events: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES) -> DataFrame:
    """Daily traffic rows over the whole table (no range bounds)."""
    df = human_events(events, sites).where(F.col("session_start").isNotNull() & F.col("timestamp").isNotNull())
    return daily_rows(df, zone)


def weekly_trend_history(events: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES, lookback: int = LOOKBACK) -> DataFrame:
    """Every site-week's page views against the mean of up to ``lookback`` earlier weeks with rows."""
    weekly = all_daily_rows(events, zone, sites).groupBy("property_name", week_start(F.col("day")).alias("week_start")).agg(
        F.sum("page_views").cast("long").alias("page_views"),
        F.sum("sessions").cast("long").alias("sessions"),
    )
    weekly = with_trailing_baseline(weekly, ["property_name"], "week_start", "page_views", 7, lookback)
    has = F.col("baseline_count") > 0
    base_sum = F.when(has, F.col("baseline_sum")).otherwise(F.col("page_views"))
    base_n = F.when(has, F.col("baseline_count")).otherwise(F.lit(1))
    change, rounded, trend = _trend_select(weekly, "page_views", base_sum, base_n)
    pps = F.coalesce(round_half_even(exact_ratio(F.col("page_views"), F.col("sessions")), 2), F.lit(0.0))
    return weekly.select(
        "property_name", "week_start", "page_views", "sessions", pps.alias("pps"),
        (base_sum / base_n).cast("double").alias("baseline_pageviews"),
        F.col("baseline_count").cast("long").alias("baseline_weeks"),
        rounded.alias("pv_percent_change"), trend.alias("pv_trend"),
    )


def weekday_trend_history(events: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES, lookback: int = LOOKBACK) -> DataFrame:
    """Each site-day's page views against the same weekday of up to ``lookback`` earlier weeks."""
    daily = all_daily_rows(events, zone, sites).withColumn("_weekday", F.weekday(F.col("day")))
    daily = with_trailing_baseline(daily, ["property_name", "_weekday"], "day", "page_views", 7, lookback)
    has = F.col("baseline_count") > 0
    base_sum = F.when(has, F.col("baseline_sum")).otherwise(F.col("page_views"))
    base_n = F.when(has, F.col("baseline_count")).otherwise(F.lit(1))
    change, rounded, trend = _trend_select(daily, "page_views", base_sum, base_n)
    return daily.select(
        "property_name", "day", "page_views",
        (base_sum / base_n).cast("double").alias("baseline_pageviews"),
        F.col("baseline_count").cast("long").alias("baseline_days"),
        rounded.alias("pv_percent_change"), trend.alias("pv_trend"),
    )


def revenue_trend_weekly(
    events: DataFrame, metadata: DataFrame, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES, lookback: int = LOOKBACK
) -> DataFrame:
    """Weekly ad revenue (UTC weeks) against the mean of up to ``lookback`` earlier weeks.

    Revenue is summed per (site, week, article) first, so only one row per
    article-week meets the dictionary join.
    """
    assert_unique_keys(metadata)
    ev = article_events(events, sites=sites, as_of=None, window_days=None).select(
        "property_name", "wp_post_id", "type", "revenue", week_start(utc_date(F.col("timestamp"))).alias("week_start")
    )
    per_post = ev.groupBy("property_name", "wp_post_id", "week_start").agg(
        M.paid_impressions().alias("paid"),
        F.sum(F.when(F.col("type").isin(list(M.AD_REVENUE_TYPES)), F.col("revenue").cast(M.REVENUE_DECIMAL))).alias("rev"),
    )
    allowed = dictionary_for_roi(metadata, excluded).select(*POST_KEY)
    weekly = per_post.join(allowed, POST_KEY, "inner").groupBy("property_name", "week_start").agg(
        F.sum("paid").cast("long").alias("paid_impressions"),
        F.coalesce(F.sum("rev"), F.lit(0).cast(M.REVENUE_DECIMAL)).alias("_rev"),
    )
    weekly = with_trailing_baseline(weekly, ["property_name"], "week_start", "_rev", 7, lookback)
    has = F.col("baseline_count") > 0
    base_sum = F.when(has, F.col("baseline_sum")).otherwise(F.col("_rev"))
    base_n = F.when(has, F.col("baseline_count")).otherwise(F.lit(1))
    change, rounded, trend = _trend_select(weekly, "_rev", base_sum, base_n, decimal=True)
    return weekly.select(
        "property_name", "week_start", "paid_impressions", F.col("_rev").cast("double").alias("total_revenue"),
        (base_sum.cast("double") / base_n).alias("baseline_revenue"),
        F.col("baseline_count").cast("long").alias("baseline_weeks"),
        rounded.alias("percent_change"), trend.alias("trend"),
    )


def _engagement_fields(engagement: DataFrame, first_shard: str, last_shard: str) -> DataFrame:
    summary = engagement_summary(engagement, first_shard, last_shard)
    return summary.select(
        "property_name",
        F.bround(F.col("total_engaged_minutes"), 0).cast("long").alias("total_engaged_minutes"),
        format_duration(F.col("avg_engagement_time_per_session_sec")).alias("avg_engagement_time"),
    )


def weekly_summary(
    events: DataFrame,
    engagement: DataFrame,
    week_end=DEFAULT_WEEK_END,
    lookback: int = LOOKBACK,
    history_days: int = HISTORY_DAYS,
    zone: str = REPORT_ZONE,
    sites=KNOWN_SITES,
    engaged_minutes_trend: str = "constant",
) -> DataFrame:
    """The weekly report's summary fields per site with traffic in the week ending ``week_end`` (a Sunday).

    Daily rows come from ``[week_end - (history_days - 1), week_end + 1)``, so
    with the default 28 days at most three earlier weeks form the baseline.
    ``engaged_minutes_trend='constant'`` always reports ``high`` (the report's
    fixed label); ``'baseline'`` labels engaged minutes against up to ``lookback``
    earlier weeks, like page views (``normal`` for a site without engagement).
    """
    end = as_date(week_end)
    start = end - dt.timedelta(days=6)
    lo = local_midnight(end - dt.timedelta(days=history_days - 1), zone)
    hi = local_midnight(end + dt.timedelta(days=1), zone)
    daily = daily_rows(session_range(human_events(events, sites), lo, hi), zone)
    block = F.floor(F.datediff(F.lit(end), F.col("day")) / F.lit(7)).cast("int")
    in_week = block == 0
    earlier = (block >= 1) & (block <= lookback)
    per_site = daily.groupBy("property_name").agg(
        F.count_if(in_week).alias("_week_days"),
        F.sum(F.when(in_week, F.col("page_views"))).cast("long").alias("latest_pageviews"),
        F.sum(F.when(in_week, F.col("sessions"))).cast("long").alias("latest_sessions"),
        F.sum(F.when(earlier, F.col("page_views"))).cast("long").alias("_base_sum"),
        F.count_distinct(F.when(earlier, block)).alias("_base_n"),
    ).where(F.col("_week_days") > 0)
    has = F.col("_base_n") > 0
    base_sum = F.when(has, F.col("_base_sum")).otherwise(F.col("latest_pageviews"))
    base_n = F.when(has, F.col("_base_n")).otherwise(F.lit(1))
    change, rounded, trend = _trend_select(per_site, "latest_pageviews", base_sum, base_n)
    summary = per_site.select(
        "property_name",
        week_label(F.lit(start), F.lit(end)).alias("report_date"),
        "latest_pageviews", "latest_sessions",
        F.coalesce(round_half_even(exact_ratio(F.col("latest_pageviews"), F.col("latest_sessions")), 2), F.lit(0.0)).alias("latest_pps"),
        rounded.alias("pv_percent_change"), trend.alias("pv_trend"),
        F.col("_base_n").cast("long").alias("baseline_weeks"),
    )
    eng = _engagement_fields(engagement, shard_name(start), shard_name(end))
    out = summary.join(eng, "property_name", "left")
    if engaged_minutes_trend == "baseline":
        from colophon.plans.engagement import engagement_trend

        trend_rows = engagement_trend(engagement, start, lookback).select("property_name", F.col("trend").alias("_em_trend"))
        out = out.join(trend_rows, "property_name", "left")
        em_trend = F.coalesce(F.col("_em_trend"), F.lit("normal"))
    elif engaged_minutes_trend == "constant":
        em_trend = F.lit("high")
    else:
        raise ValueError("engaged_minutes_trend must be 'constant' or 'baseline'")
    return out.select(
        "property_name", "report_date", "latest_pageviews", "latest_sessions", "latest_pps",
        "total_engaged_minutes", "avg_engagement_time", "pv_percent_change", "pv_trend",
        em_trend.alias("engaged_minutes_trend"), "baseline_weeks",
    )


def daily_summary(
    events: DataFrame,
    engagement: DataFrame,
    day=DEFAULT_REPORT_DAY,
    lookback: int = LOOKBACK,
    zone: str = REPORT_ZONE,
    sites=KNOWN_SITES,
) -> DataFrame:
    """The daily report's fields per site: one day against the same weekday of earlier weeks."""
    d = as_date(day)
    lo = local_midnight(d - dt.timedelta(days=7 * lookback), zone)
    hi = local_midnight(d + dt.timedelta(days=1), zone)
    daily = daily_rows(session_range(human_events(events, sites), lo, hi), zone)
    offset = F.datediff(F.lit(d), F.col("day"))
    today = offset == 0
    earlier = (offset > 0) & (F.pmod(offset, F.lit(7)) == 0) & (offset <= 7 * lookback)
    per_site = daily.groupBy("property_name").agg(
        F.count_if(today).alias("_today"),
        F.sum(F.when(today, F.col("page_views"))).cast("long").alias("latest_pageviews"),
        F.sum(F.when(today, F.col("sessions"))).cast("long").alias("latest_sessions"),
        F.sum(F.when(earlier, F.col("page_views"))).cast("long").alias("_base_sum"),
        F.count_if(earlier).alias("_base_n"),
    ).where(F.col("_today") > 0)
    has = F.col("_base_n") > 0
    base_sum = F.when(has, F.col("_base_sum")).otherwise(F.col("latest_pageviews"))
    base_n = F.when(has, F.col("_base_n")).otherwise(F.lit(1))
    change, rounded, trend = _trend_select(per_site, "latest_pageviews", base_sum, base_n)
    summary = per_site.select(
        "property_name",
        day_label(F.lit(d)).alias("report_date"),
        "latest_pageviews", "latest_sessions",
        F.coalesce(round_half_even(exact_ratio(F.col("latest_pageviews"), F.col("latest_sessions")), 2), F.lit(0.0)).alias("latest_pps"),
        rounded.alias("pv_percent_change"), trend.alias("pv_trend"),
        F.col("_base_n").cast("long").alias("baseline_days"),
    )
    eng = _engagement_fields(engagement, shard_name(d), shard_name(d))
    out = summary.join(eng, "property_name", "left")
    return out.select(
        "property_name", "report_date", "latest_pageviews", "latest_sessions", "latest_pps",
        "total_engaged_minutes", "avg_engagement_time", "pv_percent_change", "pv_trend",
        F.lit("high").alias("engaged_minutes_trend"), "baseline_days",
    )


def period_check(summary: DataFrame, sites=KNOWN_SITES) -> DataFrame:
    """One row per expected site: does a weekly or daily ``summary`` have traffic of it?

    Rows are ``(check, subject, observed, passed)`` with check ``period_present``; ``observed`` is the
    number of sessions.  A summary has a row for exactly the sites with traffic, so events aren't read again.
    """
    expected = summary.sparkSession.createDataFrame([(s,) for s in sites], "property_name string")
    joined = expected.join(summary.select("property_name", "latest_sessions"), "property_name", "left")
    return joined.select(
        F.lit("period_present").alias("check"),
        F.col("property_name").alias("subject"),
        F.coalesce("latest_sessions", F.lit(0)).cast("string").alias("observed"),
        F.col("latest_sessions").isNotNull().alias("passed"),
    )


# Jobs over a table folder ------------------------------------------------------

def weekly_trend_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_trend_history(tables.read_client_events(spark, tables_dir))


def weekday_trend_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_trend_history(tables.read_client_events(spark, tables_dir))


def revenue_trend_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_trend_weekly(tables.read_client_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir))


def weekly_summary_job(spark: SparkSession, tables_dir: str, week_end=DEFAULT_WEEK_END) -> DataFrame:
    return weekly_summary(
        tables.read_client_events(spark, tables_dir), tables.read_engagement_events(spark, tables_dir), week_end
    )


def daily_summary_job(spark: SparkSession, tables_dir: str, day=DEFAULT_REPORT_DAY) -> DataFrame:
    return daily_summary(tables.read_client_events(spark, tables_dir), tables.read_engagement_events(spark, tables_dir), day)
