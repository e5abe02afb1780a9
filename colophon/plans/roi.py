"""Content ROI: ad revenue, paid impressions and audience per site, article and day.

Plan shape (``content_roi``): the event scan carries the site, bot, article,
URL and window predicates down to Parquet; events are aggregated to one row
per site, article and UTC day *before* meeting the dictionary, so article text
never enters the shuffle and a hot article collapses map-side; the aggregate
is then joined to the allowed articles (an inner join, so dictionary misses
and non-article post types drop out) and to the broadcast rate card.  The
three exact distinct counts are planned by Spark as one ``Expand`` with partial
aggregation on (group, value), which spreads a hot group across tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon import schemas
from colophon.functions.calendar import utc_date
from colophon.functions.numbers import safe_ratio
from colophon.functions.urls import clean_url, url_category
from colophon.operators import measures as M
from colophon.operators.enrich import (
    JOIN_PARTS,
    POST_KEY,
    allowed_post_type,
    article_attributes,
    assert_unique_keys,
    with_site_rate,
)
from colophon.operators.filters import article_events, with_dt_event
from colophon.operators.topk import top_k
from colophon.plans.ingest import post_metadata_history
from colophon.settings import DEFAULT_AS_OF, EXCLUDED_POST_TYPES, ROI_SITES, ROI_WINDOW_DAYS, TOP_K
from colophon.sources import tables

ROI_GROUP = ["property_name", "wp_post_id", "dt_event"]
_EVENT_COLUMNS = ["property_name", "wp_post_id", "timestamp", "type", "revenue", "user_id", "page_view_id", "session_id"]


def roi_aggregates(events: DataFrame, group=ROI_GROUP) -> DataFrame:
    """Ad and audience measures of (already filtered) events per group."""
    return events.groupBy(*group).agg(
        M.ad_impressions().alias("total_ad_impressions"),
        M.paid_impressions().alias("ad_impressions_with_revenue"),
        M.ad_revenue().alias("total_revenue"),
        M.distinct_count("user_id").alias("total_users"),
        M.distinct_count("page_view_id").alias("total_pageviews"),
        M.distinct_count("session_id").alias("total_sessions"),
    )


def finish_roi(rows: DataFrame, rates: DataFrame, sort: bool = True, keep=()) -> DataFrame:
    """Rate card, blended revenue and ratios; the 21 columns in order (plus ``keep``)."""
    out = with_site_rate(rows, rates)
    out = out.withColumn(
        "total_revenue_blended_ecpm", M.blended_revenue(F.col("ad_impressions_with_revenue"), F.col("blended_eCPM"))
    ).withColumn(
        "monetizable_imp_per_pv", safe_ratio(F.col("ad_impressions_with_revenue"), F.col("total_pageviews"))
    ).withColumn(
        "pageviews_per_visit", safe_ratio(F.col("total_pageviews"), F.col("total_sessions"))
    )
    out = out.select(*schemas.CONTENT_ROI_COLUMNS, *keep)
    return sort_roi(out) if sort else out


def sort_roi(rows: DataFrame) -> DataFrame:
    """Latest day first, then by site and article."""
    return rows.orderBy(F.col("dt_event").desc(), F.col("property_name"), F.col("wp_post_id"))


def dictionary_for_roi(metadata: DataFrame, excluded=EXCLUDED_POST_TYPES, keep_unmatched: bool = False) -> DataFrame:
    """Articles the ROI table may report on, with a marker for dictionary matches."""
    attrs = article_attributes(metadata).withColumn("_in_dictionary", F.lit(True))
    if not keep_unmatched:
        attrs = attrs.where(allowed_post_type(excluded))
    return attrs


def content_roi(
    events: DataFrame,
    metadata: DataFrame,
    rates: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    window_days: int | None = ROI_WINDOW_DAYS,
    sites=ROI_SITES,
    excluded=EXCLUDED_POST_TYPES,
    keep_unmatched: bool = False,
    sort: bool = True,
    check_keys: bool = True,
) -> DataFrame:
    """The 21-column ROI table per site, article and UTC day.

    ``window_days=None`` drops the time window (whole history).  With
    ``keep_unmatched`` an article missing from the dictionary is kept, with
    NULL attributes and category ``homepage``; dictionary rows with an excluded
    or NULL post type are still dropped.  A dictionary that repeats a key is an
    error, since the join would multiply every measure.
    """
    if check_keys:
        assert_unique_keys(metadata)
    ev = article_events(events, sites=sites, as_of=as_of, window_days=window_days)
    ev = with_dt_event(ev.select(*_EVENT_COLUMNS))
    agg = roi_aggregates(ev)
    dictionary = dictionary_for_roi(metadata, excluded, keep_unmatched)
    if keep_unmatched:
        joined = agg.join(dictionary, POST_KEY, "left").where(
            F.col("_in_dictionary").isNull() | allowed_post_type(excluded)
        ).withColumn("website_category", F.coalesce(F.col("website_category"), F.lit("homepage")))
    else:
        joined = agg.join(dictionary, POST_KEY, "inner")
    return finish_roi(joined, rates, sort=sort)


AUDIENCE_GRAIN = ["property_name", "wp_post_id", "dt_event", "user_id", "page_view_id", "session_id"]


def audience_grain(events: DataFrame) -> DataFrame:
    """Filtered ROI events reduced to one row per article, day, visitor, page view and session.

    Carries the additive ad measures (``_ads``, ``_paid``, ``_rev``), so every
    ROI measure can be rebuilt from it: counts and revenue are sums, audiences
    are distinct counts of the grain columns.  The reduction combines map-side
    and is keyed by visitor too, so a hot article is spread over many tasks.
    """
    return events.groupBy(*AUDIENCE_GRAIN).agg(
        M.ad_impressions().alias("_ads"),
        M.paid_impressions().alias("_paid"),
        F.sum(F.when(F.col("type").isin(list(M.AD_REVENUE_TYPES)), F.col("revenue").cast(M.REVENUE_DECIMAL))).alias("_rev"),
    )


def grain_ad_impressions():
    return F.sum("_ads").cast("long")


def grain_paid_impressions():
    return F.sum("_paid").cast("long")


def grain_revenue():
    return F.coalesce(F.sum("_rev"), F.lit(0).cast(M.REVENUE_DECIMAL)).cast("double")


def roi_enriched_events(
    events: DataFrame,
    metadata: DataFrame,
    attributes,
    as_of: dt.datetime | str | None = DEFAULT_AS_OF,
    window_days: int | None = ROI_WINDOW_DAYS,
    sites=ROI_SITES,
    excluded=EXCLUDED_POST_TYPES,
    check_keys: bool = True,
) -> DataFrame:
    """ROI-filtered events of allowed articles, at the audience grain, with dictionary attributes.

    Used where a measure counts distinct visitors across articles (per site,
    category, byline ...), so events cannot be reduced per article first;
    they are reduced to the audience grain instead, which keeps the exact
    distinct counts and shrinks what crosses the dictionary join.  Only the key
    and the requested attributes come from the dictionary; adaptive execution
    broadcasts it when it is small at runtime and splits skewed partitions otherwise.
    """
    if check_keys:
        assert_unique_keys(metadata)
    ev = article_events(events, sites=sites, as_of=as_of, window_days=window_days)
    grain = audience_grain(with_dt_event(ev.select(*_EVENT_COLUMNS)))
    dictionary = dictionary_for_roi(metadata, excluded).select(*POST_KEY, *attributes)
    return grain.join(dictionary, POST_KEY, "inner")


def categorize_posts(metadata: DataFrame) -> DataFrame:
    """Cleaned permalink and website category of every dictionary row."""
    attrs = article_attributes(metadata)
    return attrs.select("property_name", "wp_post_id", "cleaned_url", "website_category")


def distinct_posts(events: DataFrame, sites=ROI_SITES) -> DataFrame:
    """Every allow-listed (site, article) that appears in the events, whole history."""
    cond = F.col("property_name").isin(list(sites)) & (F.col("wp_post_id") != F.lit(0))
    return events.where(cond).select("property_name", "wp_post_id").distinct()


def site_daily_revenue(events, metadata, rates, as_of=DEFAULT_AS_OF, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES) -> DataFrame:
    """Daily ad revenue and audience per site over exactly the events content_roi keeps."""
    ev = roi_enriched_events(events, metadata, [], as_of=as_of, sites=sites, excluded=excluded)
    agg = ev.groupBy("property_name", "dt_event").agg(
        grain_ad_impressions().alias("ad_impressions"),
        grain_paid_impressions().alias("paid_impressions"),
        grain_revenue().alias("total_revenue"),
        M.distinct_count("user_id").alias("users"),
        M.distinct_count("page_view_id").alias("pageviews"),
        M.distinct_count("session_id").alias("sessions"),
    )
    out = with_site_rate(agg, rates, "_rate").withColumn(
        "blended_revenue", M.blended_revenue(F.col("paid_impressions"), F.col("_rate"))
    )
    return out.select(
        "property_name", "dt_event", "ad_impressions", "paid_impressions", "total_revenue",
        "blended_revenue", "users", "pageviews", "sessions",
    )


def roi_by_category_day(events, metadata, rates, as_of=DEFAULT_AS_OF, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES) -> DataFrame:
    """Revenue and audience per site, website category and UTC day."""
    ev = roi_enriched_events(events, metadata, ["website_category"], as_of=as_of, sites=sites, excluded=excluded)
    agg = ev.groupBy("property_name", "website_category", "dt_event").agg(
        F.count_distinct("wp_post_id").alias("posts"),
        grain_ad_impressions().alias("ad_impressions"),
        grain_paid_impressions().alias("paid_impressions"),
        grain_revenue().alias("total_revenue"),
        M.distinct_count("page_view_id").alias("pageviews"),
        M.distinct_count("user_id").alias("users"),
    )
    out = with_site_rate(agg, rates, "_rate").withColumn(
        "blended_revenue", M.blended_revenue(F.col("paid_impressions"), F.col("_rate"))
    )
    return out.select(
        "property_name", "website_category", "dt_event", "posts", "ad_impressions", "paid_impressions",
        "total_revenue", "blended_revenue", "pageviews", "users",
    )


def roi_by_author(events, metadata, rates, as_of=DEFAULT_AS_OF, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES) -> DataFrame:
    """Revenue and reach per site and byline over the ROI window (bylines compared exactly)."""
    ev = roi_enriched_events(events, metadata, ["author_display_name"], as_of=as_of, sites=sites, excluded=excluded)
    agg = ev.groupBy("property_name", "author_display_name").agg(
        F.count_distinct("wp_post_id").alias("posts"),
        grain_ad_impressions().alias("ad_impressions"),
        grain_paid_impressions().alias("paid_impressions"),
        grain_revenue().alias("total_revenue"),
        M.distinct_count("page_view_id").alias("pageviews"),
    )
    out = with_site_rate(agg, rates, "_rate").withColumn(
        "blended_revenue", M.blended_revenue(F.col("paid_impressions"), F.col("_rate"))
    )
    return out.select(
        "property_name", "author_display_name", "posts", "ad_impressions", "paid_impressions",
        "total_revenue", "blended_revenue", "pageviews",
    )


def post_lifetime_roi(events, metadata, rates, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES) -> DataFrame:
    """Whole-history ROI measures per article, with first, last and active days."""
    assert_unique_keys(metadata)
    ev = article_events(events, sites=sites, as_of=None, window_days=None)
    ev = ev.select(*_EVENT_COLUMNS).withColumn("_day", utc_date(F.col("timestamp")))
    agg = ev.groupBy("property_name", "wp_post_id").agg(
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.count_distinct("_day").alias("active_days"),
        M.ad_impressions().alias("ad_impressions"),
        M.paid_impressions().alias("paid_impressions"),
        M.ad_revenue().alias("total_revenue"),
        M.distinct_count("user_id").alias("users"),
        M.distinct_count("page_view_id").alias("pageviews"),
        M.distinct_count("session_id").alias("sessions"),
    )
    allowed = dictionary_for_roi(metadata, excluded).select(*POST_KEY)
    out = agg.join(allowed, POST_KEY, "inner")
    out = with_site_rate(out, rates, "_rate").withColumn(
        "blended_revenue", M.blended_revenue(F.col("paid_impressions"), F.col("_rate"))
    )
    return out.select(
        "property_name", "wp_post_id", "first_day", "last_day", "active_days", "ad_impressions",
        "paid_impressions", "total_revenue", "blended_revenue", "users", "pageviews", "sessions",
    )


def article_age_revenue(events, metadata, as_of=DEFAULT_AS_OF, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES) -> DataFrame:
    """Revenue and pageviews per site and article age in whole UTC days (NULL age is a group)."""
    ev = roi_enriched_events(events, metadata, ["wp_publish_date"], as_of=as_of, sites=sites, excluded=excluded)
    ev = ev.withColumn(
        "age_days", F.datediff(F.to_date(F.col("dt_event")), utc_date(F.col("wp_publish_date"))).cast("int")
    )
    agg = ev.groupBy("property_name", "age_days").agg(
        F.count_distinct("wp_post_id").alias("posts"),
        grain_paid_impressions().alias("paid_impressions"),
        grain_revenue().alias("total_revenue"),
        M.distinct_count("page_view_id").alias("pageviews"),
    )
    return agg.select("property_name", "age_days", "posts", "paid_impressions", "total_revenue", "pageviews")


def roi_by_length_sentiment(events, metadata, as_of=DEFAULT_AS_OF, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES) -> DataFrame:
    """Revenue per 500-word length band and sentiment sign."""
    ev = roi_enriched_events(events, metadata, ["lexeme_count", "sentiment"], as_of=as_of, sites=sites, excluded=excluded)
    band = (F.floor(F.col("lexeme_count") / F.lit(500)) * F.lit(500)).cast("long")
    tone = (
        F.when(F.col("sentiment") < 0, F.lit("negative"))
        .when(F.col("sentiment") == 0, F.lit("neutral"))
        .when(F.col("sentiment") > 0, F.lit("positive"))
    )
    ev = ev.withColumn("length_band", band).withColumn("tone", tone)
    agg = ev.groupBy("property_name", "length_band", "tone").agg(
        F.count_distinct("wp_post_id").alias("posts"),
        grain_paid_impressions().alias("paid_impressions"),
        grain_revenue().alias("total_revenue"),
        M.distinct_count("page_view_id").alias("pageviews"),
    )
    return agg.select("property_name", "length_band", "tone", "posts", "paid_impressions", "total_revenue", "pageviews")


def top_posts_by_revenue(roi: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest-earning articles per site and day of a content_roi table."""
    ranked = top_k(
        roi,
        ["property_name", "dt_event"],
        [F.col("total_revenue").desc(), F.col("wp_post_id").asc()],
        k,
    )
    return ranked.select(
        "property_name", "dt_event", F.col("rank").cast("int"), "wp_post_id", "article_title",
        "total_revenue", "total_pageviews",
    )


def unmatched_post_events(events, metadata, as_of=DEFAULT_AS_OF, sites=ROI_SITES) -> DataFrame:
    """Events and revenue the ROI table loses because the article is missing from the dictionary."""
    ev = article_events(events, sites=sites, as_of=as_of, window_days=ROI_WINDOW_DAYS)
    agg = ev.groupBy(*POST_KEY).agg(
        F.count(F.lit(1)).alias("events"),
        M.paid_impressions().alias("paid_impressions"),
        M.ad_revenue().alias("total_revenue"),
    )
    keys = metadata.select(*POST_KEY)
    return agg.join(keys, POST_KEY, "left_anti")


def approx_post_day_audience(
    events, metadata, rates, as_of=DEFAULT_AS_OF, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES, lg_k: int = 14
) -> DataFrame:
    """content_roi with sketched audience counts: one hash aggregate, no ``Expand``.

    Each distinct count is an HLL sketch (``hll_sketch_agg``), merged map-side
    and across tasks.  The sketch is exact while a group holds few values, and
    its relative error at ``lg_k = 14`` is about 0.8%.
    """
    assert_unique_keys(metadata)
    ev = article_events(events, sites=sites, as_of=as_of, window_days=ROI_WINDOW_DAYS)
    ev = with_dt_event(ev.select(*_EVENT_COLUMNS))
    agg = ev.groupBy(*ROI_GROUP).agg(
        M.ad_impressions().alias("total_ad_impressions"),
        M.paid_impressions().alias("ad_impressions_with_revenue"),
        M.ad_revenue().alias("total_revenue"),
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)), F.lit(0)).alias(name)
            for c, name in (("user_id", "total_users"), ("page_view_id", "total_pageviews"), ("session_id", "total_sessions"))
        ],
    )
    allowed = dictionary_for_roi(metadata, excluded).select(*POST_KEY)
    out = agg.join(allowed, POST_KEY, "inner")
    out = out.withColumn(
        "monetizable_imp_per_pv", safe_ratio(F.col("ad_impressions_with_revenue"), F.col("total_pageviews"))
    ).withColumn("pageviews_per_visit", safe_ratio(F.col("total_pageviews"), F.col("total_sessions")))
    return out.select(
        "property_name", "wp_post_id", "dt_event", "total_ad_impressions", "ad_impressions_with_revenue",
        "total_revenue", "total_users", "total_pageviews", "total_sessions", "monetizable_imp_per_pv",
        "pageviews_per_visit",
    )


def roi_by_metadata_version(events, versions, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES) -> DataFrame:
    """Whole-history revenue and audience of each version of an article while it was in force.

    ``versions`` comes from ``post_metadata_history``.  Events before an article's first version count for
    that one; events while the article was deleted count for none.  Events and versions stand on one
    timeline, where an event takes the last version before it, so its cost doesn't grow with the number of
    versions.  ``JOIN_PARTS`` timelines, each with all versions, share the events of an article.
    """
    part = F.pmod(F.xxhash64(F.coalesce("session_id", "page_view_id")), F.lit(JOIN_PARTS)).cast("int")
    ev = article_events(events, sites=sites, as_of=None, window_days=None).select(*_EVENT_COLUMNS, part.alias("part")).drop("user_id")
    is_first = F.row_number().over(Window.partitionBy(*POST_KEY).orderBy("valid_from")) == 1
    starts = versions.select(
        *POST_KEY, F.struct("valid_from", "valid_to").alias("start"), F.when(~is_first, F.col("valid_from")).alias("timestamp"),  # NULL: before all events
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(JOIN_PARTS - 1))))
    in_force = F.last("start", ignorenulls=True).over(Window.partitionBy(*POST_KEY, "part").orderBy("timestamp"))
    timeline = ev.unionByName(starts, allowMissingColumns=True).withColumn("in_force", in_force).where(F.col("start").isNull())
    valid_to = F.col("in_force.valid_to")
    earned = timeline.where(F.col("in_force").isNotNull() & (valid_to.isNull() | (F.col("timestamp") < valid_to)))
    earned = earned.groupBy(*POST_KEY, F.col("in_force.valid_from").alias("valid_from")).agg(
        M.paid_impressions().alias("paid_impressions"), M.ad_revenue().alias("total_revenue"),
        M.distinct_count("page_view_id").alias("pageviews"), M.distinct_count("session_id").alias("sessions"),
    )
    described = versions.where(allowed_post_type(excluded)).select(
        *POST_KEY, "valid_from", "valid_to", F.col("title").alias("article_title"), "author_display_name",
        url_category(clean_url(F.col("permalink"))).alias("website_category"),
    )
    return described.join(earned, [*POST_KEY, "valid_from"])


# Jobs over a table folder ------------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str):
    return (
        tables.read_client_events(spark, tables_dir),
        tables.read_post_metadata(spark, tables_dir),
        tables.read_rate_card(spark, tables_dir),
    )


def content_roi_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, **options) -> DataFrame:
    return content_roi(*_inputs(spark, tables_dir), as_of=as_of, **options)


def content_roi_keep_unmatched_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return content_roi(*_inputs(spark, tables_dir), as_of=as_of, keep_unmatched=True)


def categorize_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categorize_posts(tables.read_post_metadata(spark, tables_dir))


def distinct_posts_job(spark: SparkSession, tables_dir: str, sites=ROI_SITES) -> DataFrame:
    return distinct_posts(tables.read_client_events(spark, tables_dir), sites)


def site_daily_revenue_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return site_daily_revenue(*_inputs(spark, tables_dir), as_of=as_of)


def roi_by_category_day_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return roi_by_category_day(*_inputs(spark, tables_dir), as_of=as_of)


def roi_by_author_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return roi_by_author(*_inputs(spark, tables_dir), as_of=as_of)


def post_lifetime_roi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_lifetime_roi(*_inputs(spark, tables_dir))


def article_age_revenue_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    events, metadata, _ = _inputs(spark, tables_dir)
    return article_age_revenue(events, metadata, as_of=as_of)


def roi_by_length_sentiment_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    events, metadata, _ = _inputs(spark, tables_dir)
    return roi_by_length_sentiment(events, metadata, as_of=as_of)


def top_posts_by_revenue_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, k: int = TOP_K) -> DataFrame:
    roi = content_roi(*_inputs(spark, tables_dir), as_of=as_of, sort=False)
    return top_posts_by_revenue(roi, k)


def unmatched_post_events_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    events, metadata, _ = _inputs(spark, tables_dir)
    return unmatched_post_events(events, metadata, as_of=as_of)


def approx_post_day_audience_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return approx_post_day_audience(*_inputs(spark, tables_dir), as_of=as_of)


def roi_by_metadata_version_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    versions = post_metadata_history(tables.read_post_metadata(spark, tables_dir), tables.read_post_updates(spark, tables_dir))
    return roi_by_metadata_version(tables.read_client_events(spark, tables_dir), versions)
