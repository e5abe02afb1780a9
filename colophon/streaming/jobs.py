"""Streaming landing, daily traffic, per-article ROI, daily engagement and hourly traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colophon import schemas
from colophon.functions.calendar import local_date, shard_date
from colophon.functions.numbers import exact_ratio, round_half_up, safe_ratio
from colophon.operators import measures as M
from colophon.operators.enrich import POST_KEY, assert_unique_keys
from colophon.operators.filters import article_events, is_human, site_in, with_dt_event
from colophon.plans.engagement import session_key, with_session_params
from colophon.plans.ingest import EVENT_COLUMNS, split_events
from colophon.plans.roi import (
    audience_grain,
    dictionary_for_roi,
    finish_roi,
    grain_ad_impressions,
    grain_paid_impressions,
    grain_revenue,
)
from colophon.session import STATE_ON_DISK, scratch_location, session_settings
from colophon.settings import EXCLUDED_POST_TYPES, KNOWN_SITES, REPORT_ZONE, ROI_SITES
from colophon.sources import tables
from colophon.streaming.common import read_stream, run_available, write_partial_log


# Landing ------------------------------------------------------------------------

def stream_ingest_events(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, sites=KNOWN_SITES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Land events continuously: quarantine bad rows, drop repeated deliveries across batches.

    Good rows pass a streaming ``dropDuplicates`` on ``event_id`` whose state
    (one entry per id, spread over the state-store partitions) remembers every
    id, so however late a repeat arrives it is dropped.  The state is kept on
    disk, also in a session that keeps it in memory otherwise.  Both outputs are file
    sinks, which commit each batch exactly once through their metadata log.
    """
    events = read_stream(spark, source, "client_events", max_files_per_trigger)
    good, bad = split_events(events.select(*EVENT_COLUMNS), sites)
    landed = good.dropDuplicates(["event_id"])
    with session_settings(spark, STATE_ON_DISK):
        run_available(
            landed, f"{checkpoint_dir}/landed",
            sink=lambda w: w.format("parquet").option("path", f"{out_dir}/client_events").partitionBy("event_date"),
        )
    run_available(
        bad, f"{checkpoint_dir}/quarantine",
        sink=lambda w: w.format("parquet").option("path", f"{out_dir}/quarantine"),
    )
    landed_schema = T.StructType([*schemas.CLIENT_EVENTS.fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(landed_schema).parquet(f"{out_dir}/client_events").select(*EVENT_COLUMNS, "event_date")


# Daily traffic ------------------------------------------------------------------

def _traffic_partials(batch: DataFrame, zone: str, sites) -> DataFrame:
    df = batch.where(is_human() & site_in(sites) & F.col("session_start").isNotNull())
    df = df.select("property_name", "session_id", "type", local_date(F.col("session_start"), zone).alias("day"))
    return df.groupBy("property_name", "day", "session_id").agg(M.page_impressions().alias("page_views"))


def traffic_from_partials(partials: DataFrame) -> DataFrame:
    agg = partials.groupBy("property_name", "day").agg(
        F.sum("page_views").cast("long").alias("page_views"),
        F.count_distinct("session_id").alias("sessions"),
    )
    return agg.withColumn("pps", safe_ratio(F.col("page_views"), F.col("sessions")))


def stream_daily_traffic(
    spark: SparkSession, source: str, state_dir: str, zone: str = REPORT_ZONE, sites=KNOWN_SITES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily human page views, sessions and ratio per site, kept current from the stream."""
    events = read_stream(spark, source, "client_events", max_files_per_trigger)
    partials = f"{state_dir}/partials"
    run_available(events, f"{state_dir}/checkpoint", write_partial_log(partials, lambda b: _traffic_partials(b, zone, sites)))
    return traffic_from_partials(spark.read.parquet(partials))


# Per-article ROI ----------------------------------------------------------------

def _roi_partials(batch: DataFrame, sites) -> DataFrame:
    return audience_grain(with_dt_event(article_events(batch, sites=sites, as_of=None, window_days=None)))


def roi_from_partials(partials: DataFrame, metadata: DataFrame, rates: DataFrame, excluded=EXCLUDED_POST_TYPES) -> DataFrame:
    agg = partials.groupBy("property_name", "wp_post_id", "dt_event").agg(
        grain_ad_impressions().alias("total_ad_impressions"),
        grain_paid_impressions().alias("ad_impressions_with_revenue"),
        grain_revenue().alias("total_revenue"),
        F.count_distinct("user_id").alias("total_users"),
        F.count_distinct("page_view_id").alias("total_pageviews"),
        F.count_distinct("session_id").alias("total_sessions"),
    )
    joined = agg.join(dictionary_for_roi(metadata, excluded), POST_KEY, "inner")
    return finish_roi(joined, rates, sort=False)


def stream_content_roi(
    spark: SparkSession, source: str, metadata: DataFrame, rates: DataFrame, state_dir: str,
    sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per-article daily ROI from the stream; late rows count in their own day.

    Micro-batches are reduced to (article, day, visitor, page view, session)
    rows with their additive ad measures; the dictionary and rate card are
    applied when the result is read.
    """
    assert_unique_keys(metadata)
    events = read_stream(spark, source, "client_events", max_files_per_trigger)
    partials = f"{state_dir}/partials"
    run_available(events, f"{state_dir}/checkpoint", write_partial_log(partials, lambda b: _roi_partials(b, sites)))
    return roi_from_partials(spark.read.parquet(partials), metadata, rates, excluded)


# Daily engagement ---------------------------------------------------------------

def _engagement_partials(batch: DataFrame) -> DataFrame:
    hits = with_session_params(batch).withColumn("day", shard_date(F.col("event_date")))
    is_ue = F.col("event_name") == F.lit("user_engagement")
    return hits.groupBy("property_name", "day", "user_pseudo_id", "ga_session_id").agg(
        F.count_if(F.col("event_name") == F.lit("page_view")).alias("pv"),
        F.count_if(F.col("event_name") == F.lit("session_start")).alias("ss"),
        F.count_if(is_ue).alias("ue"),
        F.sum(F.when(is_ue, F.col("engagement_time_msec"))).alias("ms"),
    )


def engagement_from_partials(partials: DataFrame) -> DataFrame:
    has_ue = F.col("ue") > 0
    agg = partials.groupBy("property_name", "day").agg(
        F.sum("pv").cast("long").alias("pageviews"),
        F.count_distinct(F.when(F.col("ss") > 0, session_key())).alias("total_sessions"),
        F.sum("ms").alias("_ms"),
        F.count_distinct(F.when(has_ue, F.col("ga_session_id"))).alias("_sessions"),
        F.count_distinct(F.when(has_ue, F.col("user_pseudo_id"))).alias("_users"),
    )
    ms = F.col("_ms")
    return agg.select(
        "property_name", "day", "pageviews", "total_sessions",
        round_half_up(exact_ratio(F.col("pageviews"), F.col("total_sessions")), 2).alias("pageviews_per_session"),
        round_half_up(exact_ratio(ms, F.lit(60000)), 2).alias("total_engaged_minutes"),
        round_half_up(exact_ratio(ms, F.col("_sessions") * F.lit(1000)), 2).alias("avg_engagement_time_per_session_sec"),
        round_half_up(exact_ratio(ms, F.col("_users") * F.lit(1000)), 2).alias("avg_engagement_time_per_user_sec"),
    )


def stream_engagement_daily(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily engagement measures per site and shard, kept current as hits stream in."""
    hits = read_stream(spark, source, "engagement_events", max_files_per_trigger)
    partials = f"{state_dir}/partials"
    run_available(hits, f"{state_dir}/checkpoint", write_partial_log(partials, _engagement_partials))
    return engagement_from_partials(spark.read.parquet(partials))


# Hourly traffic with a watermark ------------------------------------------------

def stream_hourly_traffic_watermarked(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    lateness: str = "2 hours", sites=KNOWN_SITES, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly human page impressions per site, each hour emitted once the watermark passes it.

    Event time is the client timestamp capped at arrival time, so a client
    clock days ahead cannot drag the watermark forward and expire everyone
    else's hours.  Events later than ``lateness`` behind the watermark are
    ignored; state for closed hours is dropped, so the state stays bounded.
    """
    events = read_stream(spark, source, "client_events", max_files_per_trigger)
    human = events.where(is_human() & site_in(sites) & M.is_page_impression())
    timed = human.withColumn("event_time", F.least(F.col("timestamp"), F.col("received_at")))
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy("property_name", F.window("event_time", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("page_views"))
        .select("property_name", F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "page_views")
    )
    run_available(
        hourly, checkpoint_dir,
        sink=lambda w: w.outputMode("append").format("parquet").option("path", out_dir),
    )
    return spark.read.parquet(out_dir)


# Jobs over a table folder ------------------------------------------------------

def stream_ingest_events_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or scratch_location(spark, "stream-landing")
    return stream_ingest_events(spark, tables.stream_path(tables_dir, "client_events"), base, f"{base}/_checkpoints")


def stream_daily_traffic_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or scratch_location(spark, "stream-traffic")
    return stream_daily_traffic(spark, tables.stream_path(tables_dir, "client_events"), state)


def stream_content_roi_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or scratch_location(spark, "stream-roi")
    return stream_content_roi(
        spark, tables.stream_path(tables_dir, "client_events"),
        tables.read_post_metadata(spark, tables_dir), tables.read_rate_card(spark, tables_dir), state,
    )


def stream_engagement_daily_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state = state_dir or scratch_location(spark, "stream-engagement")
    return stream_engagement_daily(spark, tables.stream_path(tables_dir, "engagement_events"), state)


def stream_hourly_traffic_watermarked_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    base = out_dir or scratch_location(spark, "stream-hourly")
    return stream_hourly_traffic_watermarked(
        spark, tables.stream_path(tables_dir, "client_events"), f"{base}/hourly", f"{base}/_checkpoint"
    )
