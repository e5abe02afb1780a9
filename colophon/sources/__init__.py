"""Readers for the input tables and for SQL sources."""

from colophon.sources.tables import (
    read_client_events,
    read_engagement_events,
    read_post_metadata,
    read_post_updates,
    read_rate_card,
    read_subscriptions,
    read_table,
)
