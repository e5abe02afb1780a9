"""Permalink cleaning and website categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A doubled scheme some permalinks carry, and its repair.
DOUBLED_SCHEME = "https://https://"
SCHEME = "https://"


def clean_url(permalink: Column) -> Column:
    """Replace each ``https://https://`` with ``https://`` in one left-to-right pass.

    ``replace`` is non-overlapping, so ``https://https://https://h`` becomes
    ``https://https://h``.  NULL stays NULL.
    """
    return F.replace(permalink, F.lit(DOUBLED_SCHEME), F.lit(SCHEME))


def url_category(url: Column) -> Column:
    """Fourth '/'-separated field of a URL (1-based), else ``homepage``.

    ``https://host/section/slug`` gives ``section``; a bare host, a host with
    a trailing slash, an empty field and NULL give ``homepage``.  Query strings,
    case and Unicode are kept as written.  ``split_part`` returns '' past the end.
    """
    part = F.split_part(F.coalesce(url, F.lit("")), F.lit("/"), F.lit(4))
    return F.when(part == F.lit(""), F.lit("homepage")).otherwise(part)
