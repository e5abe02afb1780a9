"""Engagement from the analytics export: pageviews, sessions and engaged time.

Parameters are read from the repeated key/value list with higher-order array
functions (no explode, no join), and every grouping computes all measures in
one conditional aggregate over a single scan.

Two session definitions exist and are kept apart: the session total counts
distinct ``user_pseudo_id + '_' + ga_session_id`` among ``session_start``
hits, while the per-session average divides by the distinct bare
``ga_session_id`` among ``user_engagement`` hits, so users sharing an id merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.calendar import as_date, shard_date, shard_name, week_start
from colophon.functions.numbers import exact_ratio, percent_change, round_half_even, round_half_up, trend_label
from colophon.functions.params import event_param
from colophon.operators.baselines import with_trailing_baseline
from colophon.session import scratch_location
from colophon.settings import DEFAULT_FIRST_SHARD, DEFAULT_LAST_SHARD, DEFAULT_WEEK_START, LOOKBACK
from colophon.sources import tables

MEASURE_COLUMNS = (
    "pageviews", "total_sessions", "pageviews_per_session", "total_engaged_minutes",
    "avg_engagement_time_per_session_sec", "avg_engagement_time_per_user_sec",
)


def with_session_params(engagement: DataFrame, on_repeat: str = "error") -> DataFrame:
    """Add ``ga_session_id`` and ``engagement_time_msec`` taken from the parameter list."""
    return engagement.withColumn(
        "ga_session_id", event_param(F.col("event_params"), "ga_session_id", "int_value", on_repeat)
    ).withColumn(
        "engagement_time_msec", event_param(F.col("event_params"), "engagement_time_msec", "int_value", on_repeat)
    )


def session_key() -> F.Column:
    """``user_session`` text; NULL when either part is missing."""
    return F.concat(F.col("user_pseudo_id"), F.lit("_"), F.col("ga_session_id").cast("string"))


def engagement_measures(hits: DataFrame, group, per_session_key: str = "bare") -> DataFrame:
    """The six engagement measures per group of hits carrying the session parameters.

    ``per_session_key='bare'`` divides engaged time by distinct bare session
    ids (users sharing an id merge); ``'composite'`` by distinct user/session pairs.
    """
    if per_session_key not in ("bare", "composite"):
        raise ValueError("per_session_key must be 'bare' or 'composite'")
    engaged_session = F.col("ga_session_id") if per_session_key == "bare" else session_key()
    is_pv = F.col("event_name") == F.lit("page_view")
    is_ss = F.col("event_name") == F.lit("session_start")
    is_ue = F.col("event_name") == F.lit("user_engagement")
    agg = hits.groupBy(*group).agg(
        F.count_if(is_pv).alias("pageviews"),
        F.count_distinct(F.when(is_ss, session_key())).alias("total_sessions"),
        F.sum(F.when(is_ue, F.col("engagement_time_msec"))).alias("_ms"),
        F.count_distinct(F.when(is_ue, engaged_session)).alias("_sessions"),
        F.count_distinct(F.when(is_ue, F.col("user_pseudo_id"))).alias("_users"),
    )
    ms = F.col("_ms")
    return agg.select(
        *group,
        "pageviews",
        "total_sessions",
        round_half_up(exact_ratio(F.col("pageviews"), F.col("total_sessions")), 2).alias("pageviews_per_session"),
        round_half_up(exact_ratio(ms, F.lit(60000)), 2).alias("total_engaged_minutes"),
        round_half_up(exact_ratio(ms, F.col("_sessions") * F.lit(1000)), 2).alias("avg_engagement_time_per_session_sec"),
        round_half_up(exact_ratio(ms, F.col("_users") * F.lit(1000)), 2).alias("avg_engagement_time_per_user_sec"),
    )


def engagement_summary(
    engagement: DataFrame, first_shard: str = DEFAULT_FIRST_SHARD, last_shard: str = DEFAULT_LAST_SHARD,
    per_session_key: str = "bare", on_repeat: str = "error",
) -> DataFrame:
    """Engagement measures per site over the shards ``[first, last]`` (compared as text)."""
    hits = engagement.where(
        (F.col("event_date") >= F.lit(first_shard)) & (F.col("event_date") <= F.lit(last_shard))
    )
    return engagement_measures(with_session_params(hits, on_repeat), ["property_name"], per_session_key)


def engagement_by_day(engagement: DataFrame) -> DataFrame:
    hits = with_session_params(engagement).withColumn("day", shard_date(F.col("event_date")))
    return engagement_measures(hits, ["property_name", "day"])


def engagement_by_week(engagement: DataFrame) -> DataFrame:
    hits = with_session_params(engagement).withColumn("week_start", week_start(shard_date(F.col("event_date"))))
    return engagement_measures(hits, ["property_name", "week_start"])


def weekly_engaged_ms(engagement: DataFrame) -> DataFrame:
    """Engaged milliseconds per site and shard week (0 for a week with hits but no time)."""
    hits = with_session_params(engagement).withColumn("week_start", week_start(shard_date(F.col("event_date"))))
    is_ue = F.col("event_name") == F.lit("user_engagement")
    return hits.groupBy("property_name", "week_start").agg(
        F.coalesce(F.sum(F.when(is_ue, F.col("engagement_time_msec"))), F.lit(0)).cast("long").alias("ms")
    )


def engagement_trend(
    engagement: DataFrame, week_start_day=DEFAULT_WEEK_START, lookback: int = LOOKBACK
) -> DataFrame:
    """Engaged minutes of a week against the mean of up to ``lookback`` earlier weeks with hits."""
    ws = as_date(week_start_day)
    first = shard_name(ws - dt.timedelta(days=7 * lookback))
    last = shard_name(ws + dt.timedelta(days=6))
    scoped = engagement.where((F.col("event_date") >= F.lit(first)) & (F.col("event_date") <= F.lit(last)))
    weekly = with_trailing_baseline(weekly_engaged_ms(scoped), ["property_name"], "week_start", "ms", 7, lookback)
    week = weekly.where(F.col("week_start") == F.lit(ws))
    has = F.col("baseline_count") > 0
    base_sum = F.when(has, F.col("baseline_sum")).otherwise(F.col("ms"))
    base_n = F.when(has, F.col("baseline_count")).otherwise(F.lit(1))
    change = percent_change(F.col("ms"), base_sum, base_n)
    return week.select(
        "property_name",
        round_half_up(exact_ratio(F.col("ms"), F.lit(60000)), 2).alias("engaged_minutes"),
        (base_sum / (base_n * F.lit(60000))).cast("double").alias("baseline_minutes"),
        F.col("baseline_count").cast("long").alias("baseline_weeks"),
        round_half_even(change, 1).alias("percent_change"),
        trend_label(change).alias("trend"),
    )


def flatten_engagement_events(engagement: DataFrame, on_repeat: str = "error") -> DataFrame:
    """One flat row per hit with session id, engagement time and page location pulled out."""
    params = F.col("event_params")
    return engagement.select(
        "property_name",
        shard_date(F.col("event_date")).alias("event_day"),
        F.timestamp_micros(F.col("event_timestamp")).alias("event_time"),
        "event_name",
        "user_pseudo_id",
        event_param(params, "ga_session_id", "int_value", on_repeat).alias("ga_session_id"),
        event_param(params, "engagement_time_msec", "int_value", on_repeat).alias("engagement_time_msec"),
        event_param(params, "page_location", "string_value", on_repeat).alias("page_location"),
        F.col("device.category").alias("device_category"),
    )


def repeated_param_keys(engagement: DataFrame) -> DataFrame:
    """Hits whose parameter list holds a key more than once, per site, shard and key.

    Occurrences are counted inside each hit with array functions; only the
    repeated keys of the (rare) affected hits are exploded.
    """
    keys = F.transform(F.col("event_params"), lambda p: p["key"])
    counts = F.transform(
        F.array_distinct(keys),
        lambda k: F.struct(k.alias("key"), F.size(F.filter(keys, lambda x: x.eqNullSafe(k))).alias("n")),
    )
    hits = engagement.where(F.size(F.array_distinct(keys)) < F.size(keys))
    repeated = hits.select(
        "property_name", "event_date", F.explode(F.filter(counts, lambda c: c["n"] >= 2)).alias("r")
    )
    return repeated.groupBy("property_name", "event_date", F.col("r.key").alias("key")).agg(
        F.count(F.lit(1)).alias("hits"),
        F.max(F.col("r.n")).cast("long").alias("max_occurrences"),
    )


def engagement_time_quantiles(engagement: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of engagement time per hit, per site and week.

    ``percentile_approx`` keeps a mergeable summary per group, so no group is
    sorted in one task; its rank error is at most ``n / accuracy``.
    """
    hits = with_session_params(engagement).where(
        (F.col("event_name") == F.lit("user_engagement")) & F.col("engagement_time_msec").isNotNull()
    ).withColumn("week_start", week_start(shard_date(F.col("event_date"))))
    return hits.groupBy("property_name", "week_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("engagement_time_msec", 0.5, accuracy).cast("long").alias("p50_msec"),
        F.percentile_approx("engagement_time_msec", 0.9, accuracy).cast("long").alias("p90_msec"),
    )


def engaged_sessions_by_device(engagement: DataFrame) -> DataFrame:
    """Sessions, page views and engaged minutes per site, week and device category."""
    hits = with_session_params(engagement).withColumn(
        "week_start", week_start(shard_date(F.col("event_date")))
    ).withColumn("device_category", F.col("device.category"))
    is_ue = F.col("event_name") == F.lit("user_engagement")
    agg = hits.groupBy("property_name", "week_start", "device_category").agg(
        F.count_distinct(session_key()).alias("sessions"),
        F.count_if(F.col("event_name") == F.lit("page_view")).alias("pageviews"),
        F.sum(F.when(is_ue, F.col("engagement_time_msec"))).alias("_ms"),
    )
    return agg.select(
        "property_name", "week_start", "device_category", "sessions", "pageviews",
        round_half_up(exact_ratio(F.col("_ms"), F.lit(60000)), 2).alias("engaged_minutes"),
    )


def split_shards(engagement: DataFrame, first_shard: str, last_shard: str):
    """Hits of the shards in range (with ``event_day``), and all hits whose shard date is malformed.

    A malformed date has no place in any range, so those rows are taken from the whole export.
    """
    dated = engagement.withColumn("event_day", shard_date(F.col("event_date")))
    good = dated.where(F.col("event_date").between(first_shard, last_shard) & F.col("event_day").isNotNull())
    bad = dated.where(F.col("event_day").isNull()).drop("event_day")
    return good, bad.withColumn("reason", F.lit("malformed shard date"))


def ingest_engagement_shards(
    spark: SparkSession,
    engagement: DataFrame,
    out_dir: str,
    first_shard: str = DEFAULT_FIRST_SHARD,
    last_shard: str = DEFAULT_LAST_SHARD,
) -> DataFrame:
    """Land a shard range as one table partitioned by ``event_day``; quarantine malformed shards.

    Writes ``{out_dir}/engagement_events`` (dynamic partition overwrite, so a
    rerun replaces the same days) and ``{out_dir}/quarantine/<first>-<last>``, which
    only a rerun of the same range replaces.  Returns the days in range read back.
    """
    good, bad = split_shards(engagement, first_shard, last_shard)
    table = f"{out_dir}/engagement_events"
    good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(table)
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/{first_shard}-{last_shard}")
    columns = [*engagement.columns, "event_day"]
    landed = spark.read.schema(good.schema).parquet(table)
    days = [F.to_date(F.lit(shard), "yyyyMMdd") for shard in (first_shard, last_shard)]
    return landed.where(F.col("event_day").between(*days)).select(*columns)


# Jobs over a table folder ------------------------------------------------------

def _engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_engagement_events(spark, tables_dir)


def engagement_summary_job(spark, tables_dir, first_shard=DEFAULT_FIRST_SHARD, last_shard=DEFAULT_LAST_SHARD):
    return engagement_summary(tables.read_engagement_events(spark, tables_dir, first_shard, last_shard), first_shard, last_shard)


def engagement_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_by_day(_engagement(spark, tables_dir))


def engagement_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_by_week(_engagement(spark, tables_dir))


def engagement_trend_job(spark: SparkSession, tables_dir: str, week_start_day=DEFAULT_WEEK_START) -> DataFrame:
    return engagement_trend(_engagement(spark, tables_dir), week_start_day)


def flatten_engagement_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_engagement_events(_engagement(spark, tables_dir))


def repeated_param_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_param_keys(_engagement(spark, tables_dir))


def engagement_time_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement_time_quantiles(_engagement(spark, tables_dir))


def engaged_sessions_by_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engaged_sessions_by_device(_engagement(spark, tables_dir))


def ingest_engagement_shards_job(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None,
    first_shard: str = DEFAULT_FIRST_SHARD, last_shard: str = DEFAULT_LAST_SHARD,
) -> DataFrame:
    out_dir = out_dir or scratch_location(spark, "engagement-shards")
    return ingest_engagement_shards(spark, _engagement(spark, tables_dir), out_dir, first_shard, last_shard)
