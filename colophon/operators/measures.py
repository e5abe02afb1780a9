"""Aggregate expressions of the ad and audience measures.

Revenue is summed as a decimal so the total does not depend on partitioning
or row order, and returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_DECIMAL = "decimal(28,12)"
AD_REVENUE_TYPES = ("ad_impression", "ad_click")


def is_ad_impression() -> Column:
    return F.col("type") == F.lit("ad_impression")


def is_paid_impression() -> Column:
    return is_ad_impression() & (F.col("revenue") > F.lit(0))


def is_page_impression() -> Column:
    return F.col("type") == F.lit("page_impression")


def ad_impressions() -> Column:
    return F.count_if(is_ad_impression())


def paid_impressions() -> Column:
    return F.count_if(is_paid_impression())


def ad_revenue() -> Column:
    """Revenue of ad impressions and clicks, any sign; 0 when there is none."""
    picked = F.when(F.col("type").isin(list(AD_REVENUE_TYPES)), F.col("revenue").cast(REVENUE_DECIMAL))
    return F.coalesce(F.sum(picked), F.lit(0).cast(REVENUE_DECIMAL)).cast("double")


def page_impressions() -> Column:
    return F.count_if(is_page_impression())


def distinct_count(column: str) -> Column:
    """Exact distinct non-NULL values."""
    return F.count_distinct(F.col(column))


def blended_revenue(paid: Column, rate: Column) -> Column:
    """Paid impressions valued at the site's blended eCPM (per thousand)."""
    return paid * rate / F.lit(1000)
