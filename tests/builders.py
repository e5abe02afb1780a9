"""Small hand-built input tables for unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from colophon import schemas

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def event(**kw):
    """A human page impression on site_a article 1 unless overridden."""
    row = {
        "event_id": 1, "timestamp": ts(2027, 1, 3, 12), "received_at": None, "property_name": "site_a",
        "wp_post_id": 1, "type": "page_impression", "revenue": None, "user_id": "u1", "page_view_id": "pv1",
        "session_id": "s1", "session_start": None, "is_bot": False, "url": "https://h/x",
    }
    row.update(kw)
    if row["received_at"] is None:
        row["received_at"] = row["timestamp"]
    if row["session_start"] is None:
        row["session_start"] = row["timestamp"]
    return tuple(row[f.name] for f in schemas.CLIENT_EVENTS.fields)


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.CLIENT_EVENTS)


def post(**kw):
    row = {
        "property_name": "site_a", "wp_post_id": 1, "post_type": "post", "published_at": ts(2027, 1, 1),
        "author_display_name": "A. Writer", "title": "Title", "lexeme_count": 800, "sentiment": 0.5,
        "permalink": "https://h/food/x", "modified_at": ts(2027, 1, 1),
    }
    row.update(kw)
    return tuple(row[f.name] for f in schemas.POST_METADATA.fields)


def posts_df(spark, rows):
    return spark.createDataFrame(rows, schemas.POST_METADATA)


def rates_df(spark, rows=(("site_a", 5.0),)):
    return spark.createDataFrame(list(rows), schemas.RATE_CARD)


def hit(event_name="page_view", params=(), user="u1", shard="20270103", site="site_a", micros=1_800_000_000_000_000, device="mobile"):
    """An analytics hit; ``params`` are (key, int_value) or (key, string_value) pairs."""
    plist = []
    for key, value in params:
        if isinstance(value, str):
            plist.append((key, (value, None, None, None)))
        else:
            plist.append((key, (None, value, None, None)))
    return (shard, micros, event_name, plist, user, site, (device, None, None))


def hits_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ENGAGEMENT_EVENTS)
