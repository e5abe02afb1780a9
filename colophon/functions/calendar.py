"""Dates, local times, weeks and report labels.

Column helpers work on instants (``TimestampType``) and do not depend on the
session time zone: a UTC date is taken from the epoch microseconds, and a
local date from the wall clock that ``from_utc_timestamp`` gives for a zone.
Python helpers turn parameters (dates in a zone) into instants on the driver.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _days_since_epoch(micros: Column) -> Column:
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_days_since_epoch(F.unix_micros(ts)))


def wall_clock(ts: Column, zone: str) -> Column:
    """The instant shifted so that its UTC reading is the wall clock in ``zone``."""
    return F.from_utc_timestamp(ts, zone)


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in ``zone`` (daylight saving included)."""
    return utc_date(wall_clock(ts, zone))


def local_hour(ts: Column, zone: str) -> Column:
    """Wall-clock hour (0-23) of an instant in ``zone``.

    On the autumn change the repeated hour gives the same number twice, so both
    clock hours fall in one group.
    """
    micros = F.unix_micros(wall_clock(ts, zone))
    within_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    return ((within_day - F.pmod(within_day, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("int")


def week_start(day: Column) -> Column:
    """Monday of the Monday-to-Sunday week holding ``day``."""
    return F.date_sub(day, F.weekday(day))


def shard_date(event_date: Column) -> Column:
    """Date written in a ``yyyyMMdd`` shard name; NULL when it is not eight digits of a valid date."""
    valid = event_date.rlike(r"^[0-9]{8}$")
    return F.when(valid, F.try_to_date(event_date, "yyyyMMdd"))


def week_label(start: Column, end: Column) -> Column:
    """``December 28 - January 03, 2027``: start without a year, end with it."""
    return F.concat(F.date_format(start, "MMMM dd"), F.lit(" - "), F.date_format(end, "MMMM dd, yyyy"))


def day_label(day: Column) -> Column:
    """``Sunday, January 03, 2027``."""
    return F.date_format(day, "EEEE, MMMM dd, yyyy")


# Driver-side parameter helpers -------------------------------------------------

def as_utc(instant: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime from a datetime or ISO text (``2027-01-05T00:00Z``)."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def local_midnight(day: dt.date | str, zone: str) -> dt.datetime:
    """The UTC instant of midnight starting ``day`` in ``zone``."""
    day = as_date(day)
    return dt.datetime(day.year, day.month, day.day, tzinfo=ZoneInfo(zone)).astimezone(dt.timezone.utc)


def local_day_of(instant: dt.datetime | str, zone: str) -> dt.date:
    """Calendar date of an instant in ``zone``."""
    return as_utc(instant).astimezone(ZoneInfo(zone)).date()


def last_complete_week(instant: dt.datetime | str, zone: str) -> tuple[dt.date, dt.date]:
    """Monday and Sunday of the week before the one holding the local date of ``instant``.

    Even on a Sunday the week containing that day is not yet reported.
    """
    day = local_day_of(instant, zone)
    monday = day - dt.timedelta(days=day.weekday() + 7)
    return monday, monday + dt.timedelta(days=6)


def shard_name(day: dt.date) -> str:
    return day.strftime("%Y%m%d")
