"""Data-quality reports on the raw inputs.

Each is one or two aggregates.  Row-level comparisons (copies of an event or
dictionary key) group by key and row fingerprint first, so identical copies
collapse map-side before any shuffle, and then by the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.calendar import utc_date
from colophon.operators import measures as M
from colophon.operators.enrich import POST_KEY
from colophon.settings import KNOWN_SITES
from colophon.sources import tables


def copies_and_versions(df: DataFrame, key) -> DataFrame:
    """Per key: rows (copies) and distinct rows over all columns (NULL equal to NULL).

    Rows are told apart by a 128-bit fingerprint that also holds which columns are NULL, so long
    text never enters the shuffle.
    """
    key = list(key)
    values = [F.col(c) for c in df.columns]
    marks = [c.isNull() for c in values]
    prints = [F.xxhash64(*marks, *values).alias("_first"), F.xxhash64(F.lit(1), *values, *marks).alias("_second")]
    versions = df.select(*key, *prints).groupBy(*key, "_first", "_second").agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(*key).agg(
        F.sum("_n").cast("long").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with copies and distinct versions."""
    out = copies_and_versions(events, ["event_id"]).where(F.col("copies") > 1)
    return out.select("event_id", "copies", "versions")


def duplicate_metadata_keys(metadata: DataFrame) -> DataFrame:
    """Dictionary keys with more than one row; empty means the dictionary is safe to join."""
    out = copies_and_versions(metadata, POST_KEY).where(F.col("copies") > 1)
    return out.select(*POST_KEY, F.col("copies").alias("rows"), "versions")


def late_arrivals(events: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Late and clock-ahead events and the worst delay per stored site name and UTC day."""
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("timestamp"))
    df = events.select("property_name", utc_date(F.col("timestamp")).alias("day"), delay_us.alias("_delay"))
    limit_us = int(lateness.total_seconds() * 1_000_000)
    agg = df.groupBy("property_name", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_delay") > F.lit(limit_us)).alias("late_events"),
        F.count_if(F.col("_delay") < F.lit(0)).alias("future_events"),
        F.max("_delay").alias("_max_delay"),
    )
    # Whole seconds, truncated toward zero (a negative delay stays negative).
    seconds = (F.col("_max_delay") / F.lit(1_000_000)).cast("long")
    return agg.select("property_name", "day", "events", "late_events", "future_events", seconds.alias("max_delay_seconds"))


def negative_revenue_adjustments(events: DataFrame) -> DataFrame:
    """Negative-revenue ad events per stored site name and UTC day, bots included."""
    ads = events.where(F.col("type").isin(list(M.AD_REVENUE_TYPES))).select(
        "property_name", "revenue", utc_date(F.col("timestamp")).alias("day")
    )
    negative = F.col("revenue") < F.lit(0)
    agg = ads.groupBy("property_name", "day").agg(
        F.count_if(negative).alias("events"),
        F.sum(F.when(negative, F.col("revenue").cast(M.REVENUE_DECIMAL))).cast("double").alias("total_adjustment"),
        F.sum(F.coalesce(F.col("revenue"), F.lit(0.0)).cast(M.REVENUE_DECIMAL)).cast("double").alias("ad_revenue"),
    )
    return agg.where(F.col("events") > 0)


def canonical_site(name: F.Column) -> F.Column:
    """Site name trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def nonstandard_site_names(events: DataFrame, sites=KNOWN_SITES) -> DataFrame:
    """Stored site names that match a known site only after trimming and lower-casing."""
    counts = events.groupBy("property_name").agg(F.count(F.lit(1)).alias("rows"))
    known = list(sites)
    canonical = canonical_site(F.col("property_name"))
    out = counts.where(~F.col("property_name").isin(known) & canonical.isin(known))
    return out.select("property_name", canonical.alias("canonical"), "rows")


def freshness_by_site(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Latest event, arrival and publication times per stored site name."""
    ev = events.groupBy("property_name").agg(
        F.max("timestamp").alias("latest_event_at"),
        F.max("received_at").alias("latest_received_at"),
        F.count_if(F.col("timestamp") > F.col("received_at")).alias("_future"),
    )
    meta = metadata.groupBy("property_name").agg(F.max("published_at").alias("latest_published_at"))
    joined = ev.join(meta, "property_name", "full_outer")
    return joined.select(
        "property_name", "latest_event_at", "latest_received_at", "latest_published_at",
        F.coalesce(F.col("_future"), F.lit(0)).cast("long").alias("future_events"),
    )


# Jobs over a table folder ------------------------------------------------------

def duplicate_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_events(tables.read_client_events(spark, tables_dir))


def duplicate_metadata_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_metadata_keys(tables.read_post_metadata(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(tables.read_client_events(spark, tables_dir))


def negative_revenue_adjustments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return negative_revenue_adjustments(tables.read_client_events(spark, tables_dir))


def nonstandard_site_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nonstandard_site_names(tables.read_client_events(spark, tables_dir))


def freshness_by_site_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return freshness_by_site(tables.read_client_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir))
