"""Default configuration of the jobs.

Every value here is a default of a function argument; callers override them.
"""

from __future__ import annotations

import datetime as dt

# Sites known to the reports, in order.
KNOWN_SITES = ("site_a", "site_b", "site_c", "site_d", "site_e", "site_f", "site_g", "site_h")

# Sites included in the content ROI export.
ROI_SITES = ("site_a", "site_b", "site_c", "site_d", "site_e", "site_f")

# Post types that are not articles and are left out of the content ROI export.
EXCLUDED_POST_TYPES = ("page", "hub-page", "contest", "content_module", "grid")

# Event types of the client event table.
EVENT_TYPES = ("page_impression", "ad_impression", "ad_click", "other")

# Zone in which report days, weeks and local hours are taken.
REPORT_ZONE = "America/Toronto"

UTC = dt.timezone.utc

# Default run time of the daily jobs.
DEFAULT_AS_OF = dt.datetime(2027, 1, 5, tzinfo=UTC)

# Trailing window of the content ROI job, in days.
ROI_WINDOW_DAYS = 14

# Reported week of the weekly jobs (Monday) and its Sunday.
DEFAULT_WEEK_START = dt.date(2026, 12, 28)
DEFAULT_WEEK_END = dt.date(2027, 1, 3)

# Default day of the daily report.
DEFAULT_REPORT_DAY = dt.date(2027, 1, 3)

# Default traffic range, [start, end) in report-zone midnights.
DEFAULT_TRAFFIC_START = dt.date(2026, 12, 7)
DEFAULT_TRAFFIC_END = dt.date(2027, 1, 4)

# Default shard range of the engagement summary, inclusive.
DEFAULT_FIRST_SHARD = "20261228"
DEFAULT_LAST_SHARD = "20270103"

# Earlier periods compared with the reported one.
LOOKBACK = 4

# Days of traffic fetched for the weekly summary, reported week included.
HISTORY_DAYS = 28

# Minimum ROI rows per site for the export gate.
ROWS_PER_SITE_THRESHOLD = 1000

# Percent change beyond which a trend is 'high' or 'low'.
TREND_THRESHOLD_PCT = 10

# Rows in a preview.
PREVIEW_ROWS = 100

# Ranks kept by the top-k reports.
TOP_K = 10
