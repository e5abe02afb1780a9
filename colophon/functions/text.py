"""Display text for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters escaped in HTML text and attributes, '&' first so that the
# entities written by later replacements are not escaped again.
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"))


def capitalize_first(text: Column) -> Column:
    """First character upper case, the rest lower case (``ab CD`` gives ``Ab cd``)."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substring(text, 2, 1 << 30)))


def html_escape(text: Column) -> Column:
    """Escape ``& < > " '`` for HTML."""
    out = text
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
