"""Declared schemas of the input tables.

Reading with a declared schema keeps types stable across files, skips schema
inference and lets a missing column fail loudly instead of shifting meaning.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLIENT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("wp_post_id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("page_view_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("url", T.StringType()),
])

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

EVENT_PARAMS = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
]))

DEVICE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("operating_system", T.StringType()),
    T.StructField("language", T.StringType()),
])

ENGAGEMENT_EVENTS = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", EVENT_PARAMS),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("device", DEVICE),
])

_POST_ATTRIBUTES = [
    T.StructField("post_type", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("author_display_name", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("lexeme_count", T.LongType()),
    T.StructField("sentiment", T.FloatType()),
    T.StructField("permalink", T.StringType()),
]

POST_METADATA = T.StructType([
    T.StructField("property_name", T.StringType()),
    T.StructField("wp_post_id", T.LongType()),
    *_POST_ATTRIBUTES,
    T.StructField("modified_at", T.TimestampType()),
])

POST_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("wp_post_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    *_POST_ATTRIBUTES,
])

RATE_CARD = T.StructType([
    T.StructField("property_name", T.StringType()),
    T.StructField("blended_ecpm", T.DoubleType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.LongType()),
    T.StructField("property_name", T.StringType()),
    T.StructField("report_kind", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("recipients", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

TABLES = {
    "client_events": CLIENT_EVENTS,
    "audit_events": CLIENT_EVENTS,
    "engagement_events": ENGAGEMENT_EVENTS,
    "post_metadata": POST_METADATA,
    "post_updates": POST_UPDATES,
    "rate_card": RATE_CARD,
    "subscriptions": SUBSCRIPTIONS,
}

# Output columns of the content ROI table, in order.
CONTENT_ROI_COLUMNS = (
    "property_name", "wp_post_id", "dt_event", "cleaned_url", "website_category",
    "wp_publish_date", "author_display_name", "article_title", "lexeme_count", "sentiment",
    "raw_permalink", "blended_eCPM", "total_revenue_blended_ecpm", "total_ad_impressions",
    "ad_impressions_with_revenue", "total_revenue", "total_users", "total_pageviews",
    "total_sessions", "monetizable_imp_per_pv", "pageviews_per_visit",
)
