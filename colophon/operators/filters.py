"""Row filters on the event tables.

Each filter is a plain predicate, so Catalyst pushes it into the Parquet scan
(``PushedFilters``) and, for tables partitioned by event date, prunes folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colophon.functions.calendar import as_utc, utc_date
from colophon.settings import ROI_SITES, ROI_WINDOW_DAYS


def is_human(is_bot: Column = None) -> Column:
    """``is_bot = false``; a NULL flag is not human traffic."""
    flag = F.col("is_bot") if is_bot is None else is_bot
    return flag == F.lit(False)


def site_in(sites, column: str = "property_name") -> Column:
    """Exact site match: case and surrounding spaces matter."""
    return F.col(column).isin(list(sites))


def with_event_date_bounds(df: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Add ``event_date`` bounds beside timestamp bounds when the table is partitioned by it.

    A timestamp predicate alone does not prune date folders; the matching date
    predicate does.  Tables without an ``event_date`` column are returned as is.
    """
    if "event_date" not in df.columns:
        return df
    if start is not None:
        df = df.where(F.col("event_date") >= F.lit(as_utc(start).date()))
    if end is not None:
        df = df.where(F.col("event_date") <= F.lit(as_utc(end).date()))
    return df


def article_events(
    events: DataFrame,
    sites=ROI_SITES,
    as_of: dt.datetime | str | None = None,
    window_days: int | None = ROI_WINDOW_DAYS,
) -> DataFrame:
    """Human article events of the ROI jobs.

    Keeps exact allow-listed sites, ``is_bot = false``, ``wp_post_id <> 0``,
    ``url <> ''`` (all non-NULL) and, when ``as_of`` is given, the trailing
    ``window_days`` x 24 hours with no upper bound, so late and future-dated
    events of the window are counted.
    """
    cond = (
        site_in(sites)
        & is_human()
        & (F.col("wp_post_id") != F.lit(0))
        & (F.col("url") != F.lit(""))
        & F.col("timestamp").isNotNull()
    )
    out = events.where(cond)
    if as_of is not None and window_days is not None:
        start = as_utc(as_of) - dt.timedelta(days=window_days)
        out = with_event_date_bounds(out.where(F.col("timestamp") >= F.lit(start)), start, None)
    return out


def with_dt_event(df: DataFrame) -> DataFrame:
    """``dt_event``: UTC date of the event timestamp as ``yyyy-MM-dd`` text."""
    return df.withColumn("dt_event", F.date_format(utc_date(F.col("timestamp")), "yyyy-MM-dd"))


def session_range(df: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Events whose timestamp **and** session start both lie in ``[start, end)``."""
    start, end = as_utc(start), as_utc(end)
    cond = (
        (F.col("timestamp") >= F.lit(start))
        & (F.col("timestamp") < F.lit(end))
        & (F.col("session_start") >= F.lit(start))
        & (F.col("session_start") < F.lit(end))
    )
    return with_event_date_bounds(df.where(cond), start, end)
