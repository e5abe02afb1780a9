"""Joins of events to the article dictionary and the rate card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colophon.functions.urls import clean_url, url_category
from colophon.settings import EXCLUDED_POST_TYPES

POST_KEY = ["property_name", "wp_post_id"]
#: Tasks that share the events of one article when they meet the dictionary.
JOIN_PARTS = 16

class DuplicateKeyError(ValueError):
    """A dimension table repeats a key, which would multiply joined measures."""


def duplicate_keys(df: DataFrame, keys=POST_KEY) -> DataFrame:
    """Keys occurring more than once, with their row count (an aggregate over the keys only)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique_keys(df: DataFrame, keys=POST_KEY, name: str = "post_metadata") -> None:
    """Fail if ``df`` repeats a key; reads only the key columns."""
    sample = duplicate_keys(df.select(*keys), keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise DuplicateKeyError(f"{name} repeats key(s) {shown}; joining it would multiply measures")


def article_attributes(metadata: DataFrame) -> DataFrame:
    """Dictionary columns as the ROI table names them, plus URL and category."""
    return metadata.select(
        "property_name",
        "wp_post_id",
        "post_type",
        clean_url(F.col("permalink")).alias("cleaned_url"),
        url_category(clean_url(F.col("permalink"))).alias("website_category"),
        F.col("published_at").alias("wp_publish_date"),
        "author_display_name",
        F.col("title").alias("article_title"),
        "lexeme_count",
        "sentiment",
        F.col("permalink").alias("raw_permalink"),
    )


def allowed_post_type(excluded=EXCLUDED_POST_TYPES):
    """Post type present and not one of the excluded, non-article types."""
    return F.col("post_type").isNotNull() & ~F.col("post_type").isin(list(excluded))


def with_site_rate(df: DataFrame, rates: DataFrame, out_col: str = "blended_eCPM") -> DataFrame:
    """Attach each site's blended eCPM (0 when the site has no rate).

    No hint: the planner broadcasts the rate card when its size estimate is
    under ``spark.sql.autoBroadcastJoinThreshold`` (one row per site, so it
    always is), and plans a shuffle join otherwise.
    """
    small = rates.select("property_name", F.col("blended_ecpm").cast("double").alias("_site_rate"))
    return df.join(small, "property_name", "left").withColumn(
        out_col, F.coalesce(F.col("_site_rate"), F.lit(0.0))
    ).drop("_site_rate")
