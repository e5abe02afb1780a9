"""Traffic: pageviews, sessions and visitors per site and day, hour or week.

Three pageview definitions exist and are kept apart: the ROI table counts
distinct page-view ids over all event types, traffic counts
``page_impression`` events, and the analytics export counts ``page_view`` hits.
All traffic jobs keep human rows only (``is_bot = false``) of exactly named sites.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon.functions.calendar import (
    as_date,
    local_date,
    local_hour,
    local_midnight,
    shard_date,
    utc_date,
    week_start,
)
from colophon.functions.numbers import safe_ratio
from colophon.operators import measures as M
from colophon.operators.enrich import JOIN_PARTS, POST_KEY, article_attributes, with_site_rate
from colophon.operators.filters import is_human, session_range, site_in, with_event_date_bounds
from colophon.operators.topk import top_k
from colophon.settings import (
    DEFAULT_TRAFFIC_END,
    DEFAULT_TRAFFIC_START,
    DEFAULT_WEEK_START,
    KNOWN_SITES,
    REPORT_ZONE,
    TOP_K,
)
from colophon.sources import tables


def human_events(events: DataFrame, sites=KNOWN_SITES) -> DataFrame:
    return events.where(is_human() & site_in(sites))


def daily_rows(events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Page impressions, distinct sessions and their ratio per site and local day of session start."""
    df = events.select("property_name", "type", "session_id", local_date(F.col("session_start"), zone).alias("day"))
    agg = df.groupBy("property_name", "day").agg(
        M.page_impressions().alias("page_views"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return agg.withColumn("pps", safe_ratio(F.col("page_views"), F.col("sessions")))


def daily_traffic(
    events: DataFrame,
    start: dt.date | str = DEFAULT_TRAFFIC_START,
    end: dt.date | str = DEFAULT_TRAFFIC_END,
    zone: str = REPORT_ZONE,
    bounds_zone: str | None = None,
    sites=KNOWN_SITES,
    sort: bool = True,
) -> DataFrame:
    """Human traffic per site and day of session start over ``[start, end)``.

    Bounds are midnights in ``bounds_zone`` (default: the report zone), and both
    the event time and the session start must lie inside them, so a session
    that began before ``start`` is left out.  The timestamp bounds reach the scan.
    """
    bz = bounds_zone or zone
    lo, hi = local_midnight(start, bz), local_midnight(end, bz)
    out = daily_rows(session_range(human_events(events, sites), lo, hi), zone)
    return out.orderBy("property_name", "day") if sort else out


def traffic_by_hour(events: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES) -> DataFrame:
    """Events, page impressions and distinct sessions per site, local date and local hour."""
    df = human_events(events, sites).select(
        "property_name", "type", "session_id",
        local_date(F.col("timestamp"), zone).alias("local_date"),
        local_hour(F.col("timestamp"), zone).alias("local_hour"),
    )
    return df.groupBy("property_name", "local_date", "local_hour").agg(
        F.count(F.lit(1)).alias("events"),
        M.page_impressions().alias("page_views"),
        F.count_distinct("session_id").alias("sessions"),
    )


def bot_share_daily(events: DataFrame) -> DataFrame:
    """Share of bot-flagged rows per stored site name and UTC day (all rows)."""
    df = events.select("property_name", "is_bot", utc_date(F.col("timestamp")).alias("day"))
    agg = df.groupBy("property_name", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_bot") == F.lit(True)).alias("bot_events"),
        F.count_if(F.col("is_bot").isNull()).alias("unflagged_events"),
    )
    return agg.withColumn("bot_share", safe_ratio(F.col("bot_events"), F.col("events")))


def session_depth(events: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES) -> DataFrame:
    """Number of human sessions per page-impression depth, per site and local day of session start.

    Sessions are first reduced to one row each (an aggregate on site and
    session id, combined map-side), then counted per depth.
    """
    df = human_events(events, sites).where(F.col("session_id").isNotNull())
    per_session = df.groupBy("property_name", "session_id").agg(
        F.min("session_start").alias("first_start"),
        M.page_impressions().alias("depth"),
    ).where(F.col("first_start").isNotNull())
    per_session = per_session.withColumn("day", local_date(F.col("first_start"), zone))
    return per_session.groupBy("property_name", "day", "depth").agg(F.count(F.lit(1)).alias("sessions"))


def user_activity_daily(events: DataFrame, sites=KNOWN_SITES) -> DataFrame:
    """Distinct human visitors and sessions, page impressions and views per visitor per UTC day."""
    df = human_events(events, sites).select(
        "property_name", "type", "user_id", "session_id", utc_date(F.col("timestamp")).alias("day")
    )
    agg = df.groupBy("property_name", "day").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        M.page_impressions().alias("page_views"),
    )
    return agg.withColumn("views_per_user", safe_ratio(F.col("page_views"), F.col("users")))


def returning_users_weekly(events: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES) -> DataFrame:
    """New and returning human visitors per site and local Monday-to-Sunday week.

    Visitors are reduced to one row per (site, week, visitor); a window over
    (site, visitor) -- one row per week the visitor was seen, so bounded by the
    calendar -- gives each visitor's first week.
    """
    df = human_events(events, sites).where(F.col("user_id").isNotNull())
    weekly = df.select(
        "property_name", "user_id", week_start(local_date(F.col("timestamp"), zone)).alias("week_start")
    ).distinct()
    first = F.min("week_start").over(Window.partitionBy("property_name", "user_id"))
    weekly = weekly.withColumn("returning", F.col("week_start") > first)
    agg = weekly.groupBy("property_name", "week_start").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("returning")).alias("returning_users"),
    )
    return agg.withColumn("new_users", F.col("users") - F.col("returning_users"))


def cross_source_reconciliation(
    events: DataFrame, engagement: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES
) -> DataFrame:
    """Daily page impressions from the ad server against page-view hits of the analytics export."""
    client = (
        human_events(events, sites)
        .where(M.is_page_impression())
        .select("property_name", local_date(F.col("timestamp"), zone).alias("day"))
        .groupBy("property_name", "day")
        .agg(F.count(F.lit(1)).alias("client_page_views"))
    )
    analytics = (
        engagement.where(site_in(sites) & (F.col("event_name") == F.lit("page_view")))
        .select("property_name", shard_date(F.col("event_date")).alias("day"))
        .groupBy("property_name", "day")
        .agg(F.count(F.lit(1)).alias("analytics_page_views"))
    )
    joined = client.join(analytics, ["property_name", "day"], "full_outer")
    c = F.coalesce(F.col("client_page_views"), F.lit(0)).cast("long")
    a = F.coalesce(F.col("analytics_page_views"), F.lit(0)).cast("long")
    return joined.select(
        "property_name", "day", c.alias("client_page_views"), a.alias("analytics_page_views"),
        (c - a).alias("difference"), safe_ratio(c, a).alias("ratio"),
    )


def post_first_seen(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """First human event of each dictionary article against its publication time.

    Every article's events are spread over ``JOIN_PARTS`` parts, each with its own copy of the
    (narrow) dictionary row, so a hot article is joined by several tasks; their results are combined.
    The copies are merged with the events, not sent whole to every task, so a task's memory doesn't grow with the dictionary.
    """
    part = F.pmod(F.xxhash64("timestamp", "user_id"), F.lit(JOIN_PARTS)).cast("int")
    ev = events.where(is_human()).select("property_name", "wp_post_id", "timestamp", part.alias("part"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))).alias("part")
    meta = metadata.select("property_name", "wp_post_id", "published_at", parts)
    joined = ev.join(meta.hint("merge"), [*POST_KEY, "part"], "inner")
    agg = joined.groupBy("property_name", "wp_post_id", "published_at").agg(
        F.min("timestamp").alias("first_event_at"),
        F.count_if(F.col("timestamp") < F.col("published_at")).alias("events_before_publish"),
    )
    hours = (F.unix_micros(F.col("first_event_at")) - F.unix_micros(F.col("published_at"))) / F.lit(3_600_000_000)
    return agg.select(
        "property_name", "wp_post_id", "published_at", "first_event_at",
        hours.cast("double").alias("hours_to_first_event"), "events_before_publish",
    )


def week_page_impressions(events: DataFrame, week_start_day, zone: str, sites) -> DataFrame:
    """Human article page impressions whose local date lies in the seven days from ``week_start_day``."""
    ws = as_date(week_start_day)
    lo, hi = local_midnight(ws, zone), local_midnight(ws + dt.timedelta(days=7), zone)
    df = human_events(events, sites).where(
        M.is_page_impression()
        & (F.col("wp_post_id") != F.lit(0))
        & (F.col("timestamp") >= F.lit(lo))
        & (F.col("timestamp") < F.lit(hi))
    )
    return with_event_date_bounds(df, lo, hi)


def top_posts_by_pageviews(
    events: DataFrame, metadata: DataFrame, week_start_day=DEFAULT_WEEK_START, k: int = TOP_K,
    zone: str = REPORT_ZONE, sites=KNOWN_SITES,
) -> DataFrame:
    """The ``k`` most-viewed articles per site in a week; titles are looked up for the ranked rows only."""
    counts = (
        week_page_impressions(events, week_start_day, zone, sites)
        .groupBy("property_name", "wp_post_id")
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    ranked = top_k(counts, ["property_name"], [F.col("page_views").desc(), F.col("wp_post_id").asc()], k)
    titles = metadata.select("property_name", "wp_post_id", "title")
    out = ranked.join(titles, POST_KEY, "left")
    return out.select("property_name", F.col("rank").cast("int"), "wp_post_id", "page_views", "title")


def author_leaderboard_week(
    events: DataFrame, metadata: DataFrame, week_start_day=DEFAULT_WEEK_START, k: int = TOP_K,
    zone: str = REPORT_ZONE, sites=KNOWN_SITES,
) -> DataFrame:
    """Bylines ranked by human page impressions per site in a week.

    Events are counted per article first, so only one row per article meets
    the dictionary join.
    """
    counts = (
        week_page_impressions(events, week_start_day, zone, sites)
        .groupBy("property_name", "wp_post_id")
        .agg(F.count(F.lit(1)).alias("page_views"))
    )
    authors = metadata.select("property_name", "wp_post_id", "author_display_name").where(
        F.col("author_display_name").isNotNull()
    )
    per_author = counts.join(authors, POST_KEY, "inner").groupBy("property_name", "author_display_name").agg(
        F.sum("page_views").cast("long").alias("page_views"),
        F.count_distinct("wp_post_id").alias("posts"),
    )
    ranked = top_k(
        per_author, ["property_name"], [F.col("page_views").desc(), F.col("author_display_name").asc()], k
    )
    return ranked.select("property_name", F.col("rank").cast("int"), "author_display_name", "page_views", "posts")


def category_mix_weekly(events: DataFrame, metadata: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES) -> DataFrame:
    """Share of each website category in a site's weekly human page impressions.

    Page impressions are counted per (site, week, article) before the
    dictionary join; site-week totals are a separate small aggregate.
    """
    df = human_events(events, sites).where(M.is_page_impression()).select(
        "property_name", "wp_post_id", week_start(local_date(F.col("timestamp"), zone)).alias("week_start")
    )
    per_post = df.groupBy("property_name", "week_start", "wp_post_id").agg(F.count(F.lit(1)).alias("pv"))
    categories = article_attributes(metadata).select("property_name", "wp_post_id", "website_category")
    joined = per_post.join(categories, POST_KEY, "left")
    category = F.when(
        F.col("wp_post_id").isNull() | (F.col("wp_post_id") == F.lit(0)), F.lit("homepage")
    ).otherwise(F.coalesce(F.col("website_category"), F.lit("homepage")))
    mix = joined.withColumn("category", category).groupBy("property_name", "week_start", "category").agg(
        F.sum("pv").cast("long").alias("page_views")
    )
    totals = mix.groupBy("property_name", "week_start").agg(F.sum("page_views").alias("_total"))
    out = mix.join(totals, ["property_name", "week_start"], "inner")
    return out.select(
        "property_name", "week_start", "category", "page_views",
        safe_ratio(F.col("page_views"), F.col("_total")).alias("share"),
    )


def ad_fill_rate(events: DataFrame, rates: DataFrame, sites=KNOWN_SITES) -> DataFrame:
    """Paid share of ad impressions and realised eCPM per site and UTC day."""
    df = human_events(events, sites).select("property_name", "type", "revenue", utc_date(F.col("timestamp")).alias("day"))
    imp_revenue = F.sum(F.when(M.is_ad_impression(), F.coalesce(F.col("revenue"), F.lit(0.0)).cast(M.REVENUE_DECIMAL)))
    agg = df.groupBy("property_name", "day").agg(
        M.ad_impressions().alias("ad_impressions"),
        M.paid_impressions().alias("paid_impressions"),
        imp_revenue.cast("double").alias("_imp_revenue"),
    ).where(F.col("ad_impressions") > 0)
    out = with_site_rate(agg, rates, "blended_ecpm")
    return out.select(
        "property_name", "day", "ad_impressions", "paid_impressions",
        safe_ratio(F.col("paid_impressions"), F.col("ad_impressions")).alias("fill_rate"),
        (F.col("_imp_revenue") / F.col("ad_impressions") * F.lit(1000)).alias("realized_ecpm"),
        "blended_ecpm",
    )


def approx_daily_users(events: DataFrame, sites=KNOWN_SITES, lg_k: int = 14) -> DataFrame:
    """Sketched distinct human visitors per site and UTC day; page impressions exact.

    One hash aggregate with mergeable HLL sketches replaces the exact
    distinct's expand-and-shuffle; the sketch is exact for small groups.
    """
    df = human_events(events, sites).select("property_name", "type", "user_id", utc_date(F.col("timestamp")).alias("day"))
    return df.groupBy("property_name", "day").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)), F.lit(0)).alias("users_approx"),
        M.page_impressions().alias("page_views"),
    )


def approx_top_posts(events: DataFrame, sites=KNOWN_SITES, min_share: float = 0.01) -> DataFrame:
    """Articles holding at least ``min_share`` of a site's human article page impressions.

    Counting per (site, article) combines map-side, so a hot article costs one
    row per task in the shuffle; the counts are exact, which meets any error
    bound.  Site totals are summed from the article counts, so the events are read once.
    """
    df = human_events(events, sites).where(M.is_page_impression() & (F.col("wp_post_id") != F.lit(0)))
    counts = df.groupBy("property_name", "wp_post_id").agg(F.count(F.lit(1)).alias("page_views_approx"))
    totals = counts.groupBy("property_name").agg(F.sum("page_views_approx").alias("site_page_views"))
    out = counts.join(totals, "property_name").where(F.col("page_views_approx") >= F.col("site_page_views") * F.lit(min_share))
    return out.select(
        "property_name", "wp_post_id", "page_views_approx",
        safe_ratio(F.col("page_views_approx"), F.col("site_page_views")).alias("share"),
        "site_page_views",
    )


# Jobs over a table folder ------------------------------------------------------

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_client_events(spark, tables_dir)


def daily_traffic_job(spark: SparkSession, tables_dir: str, start=DEFAULT_TRAFFIC_START, end=DEFAULT_TRAFFIC_END) -> DataFrame:
    return daily_traffic(_events(spark, tables_dir), start, end)


def traffic_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_by_hour(_events(spark, tables_dir))


def bot_share_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot_share_daily(_events(spark, tables_dir))


def session_depth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_depth(_events(spark, tables_dir))


def user_activity_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_daily(_events(spark, tables_dir))


def returning_users_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returning_users_weekly(_events(spark, tables_dir))


def cross_source_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cross_source_reconciliation(_events(spark, tables_dir), tables.read_engagement_events(spark, tables_dir))


def post_first_seen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_first_seen(_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir))


def top_posts_by_pageviews_job(spark: SparkSession, tables_dir: str, week_start_day=DEFAULT_WEEK_START) -> DataFrame:
    return top_posts_by_pageviews(_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir), week_start_day)


def author_leaderboard_week_job(spark: SparkSession, tables_dir: str, week_start_day=DEFAULT_WEEK_START) -> DataFrame:
    return author_leaderboard_week(_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir), week_start_day)


def category_mix_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_mix_weekly(_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir))


def ad_fill_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ad_fill_rate(_events(spark, tables_dir), tables.read_rate_card(spark, tables_dir))


def approx_daily_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_users(_events(spark, tables_dir))


def approx_top_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_posts(_events(spark, tables_dir))


def page_rpm_daily(events: DataFrame, sites=KNOWN_SITES) -> DataFrame:
    """Ad revenue per thousand human page impressions (page RPM), per site and UTC day.

    Revenue is that of ad impressions and clicks (any sign); days without page
    impressions get a NULL RPM.  One aggregate over the scan.
    """
    df = human_events(events, sites).select("property_name", "type", "revenue", utc_date(F.col("timestamp")).alias("day"))
    agg = df.groupBy("property_name", "day").agg(
        M.page_impressions().alias("page_views"),
        M.ad_revenue().alias("ad_revenue"),
    )
    rpm = F.try_divide(F.col("ad_revenue") * F.lit(1000), F.col("page_views").cast("double"))
    return agg.select("property_name", "day", "page_views", "ad_revenue", rpm.alias("page_rpm"))


def revenue_arrival_lag(events: DataFrame, sites=KNOWN_SITES) -> DataFrame:
    """Events and ad revenue by how many UTC days after the event date they arrived.

    ``lag_days`` is the UTC date of ``received_at`` minus that of ``timestamp``,
    negative where the client's clock was days ahead.  ``revenue_share_by_lag`` is the cumulative share
    of the site's revenue that had arrived by that lag: the evidence for how
    many trailing days a daily recomputation must cover.
    """
    lag = F.datediff(utc_date(F.col("received_at")), utc_date(F.col("timestamp")))
    df = human_events(events, sites).select("property_name", "type", "revenue", lag.alias("lag_days"))
    agg = df.groupBy("property_name", "lag_days").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("type").isin(list(M.AD_REVENUE_TYPES)), F.col("revenue").cast(M.REVENUE_DECIMAL))).alias("_rev"),
    )
    # One row per site and lag day, so this window is bounded by the calendar.
    w = Window.partitionBy("property_name").orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("property_name")
    rev = F.coalesce(F.col("_rev"), F.lit(0).cast(M.REVENUE_DECIMAL))
    return agg.select(
        "property_name", "lag_days", "events", rev.cast("double").alias("ad_revenue"),
        F.try_divide(F.sum(rev).over(w).cast("double"), F.sum(rev).over(total).cast("double")).alias("revenue_share_by_lag"),
    )


def page_rpm_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_rpm_daily(_events(spark, tables_dir))


def revenue_arrival_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_arrival_lag(_events(spark, tables_dir))


def sessions_crossing_midnight(events: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES) -> DataFrame:
    """Human sessions whose events run past midnight after their start, per site and local start day.

    Daily traffic reports a session's page impressions on the local day the
    session started; ``moved_page_views`` counts those that happened on a
    later local date.  Rows are first reduced per (site, session, local event
    day), combined map-side; the window over a session then holds one row per
    day the session touched, so it is small.
    """
    df = human_events(events, sites).where(F.col("session_id").isNotNull())
    per_day = df.groupBy(
        "property_name", "session_id", local_date(F.col("timestamp"), zone).alias("event_day")
    ).agg(F.min("session_start").alias("_start"), M.page_impressions().alias("_pv"))
    session = Window.partitionBy("property_name", "session_id")
    per_day = per_day.withColumn("day", local_date(F.min("_start").over(session), zone))
    later = F.col("event_day") > F.col("day")
    per_session = per_day.where(F.col("day").isNotNull()).groupBy("property_name", "session_id", "day").agg(
        F.max(later).alias("_crosses"),
        F.sum(F.when(later, F.col("_pv")).otherwise(F.lit(0))).alias("_moved"),
    )
    return per_session.groupBy("property_name", "day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_crosses")).alias("crossing_sessions"),
        F.sum("_moved").cast("long").alias("moved_page_views"),
    )


def sessions_crossing_midnight_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions_crossing_midnight(_events(spark, tables_dir))
