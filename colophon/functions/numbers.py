"""Ratios, exact rounding, percent changes, trend labels and durations.

Ratios that are rounded for display are computed as decimals, so a value that
is exactly half way rounds the same way on every engine and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from colophon.settings import TREND_THRESHOLD_PCT


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Decimal ratio of two integer columns, 18 fractional digits; NULL on a zero divisor."""
    return F.try_divide(numerator.cast("decimal(20,0)"), denominator.cast("decimal(20,0)"))


def round_half_up(value: Column, places: int) -> Column:
    """Round a decimal with halves away from zero, returned as a double."""
    return F.round(value, places).cast("double")


def round_half_even(value: Column, places: int) -> Column:
    """Round a decimal with halves to even, returned as a double."""
    return F.bround(value, places).cast("double")


def percent_change(current: Column, baseline_sum: Column, baseline_count: Column) -> Column:
    """Exact ``(current - baseline) / baseline * 100`` with ``baseline = sum / count``; 0 when it is 0.

    Written as ``100 * (current * count - sum) / sum`` over integers so that
    the threshold test and the rounding see the exact value.
    """
    numerator = (current.cast("decimal(20,0)") * baseline_count - baseline_sum) * F.lit(100)
    ratio = F.try_divide(numerator.cast("decimal(30,0)"), baseline_sum.cast("decimal(20,0)"))
    return F.when(baseline_sum == 0, F.lit(0).cast("decimal(38,18)")).otherwise(ratio)


def percent_change_decimal(current: Column, baseline_sum: Column, baseline_count: Column) -> Column:
    """``percent_change`` for decimal amounts such as revenue (12 fractional digits kept).

    Division keeps 12 digits only if its operands leave room for them in Spark's 38: hence the
    narrow types, which hold amounts below ten billion.
    """
    amount = lambda value: value.cast("decimal(22,12)")
    numerator = (amount(current) * baseline_count.cast("decimal(5,0)") - amount(baseline_sum)) * F.lit(100)
    ratio = F.try_divide(numerator.cast("decimal(26,12)"), amount(baseline_sum))
    return F.when(baseline_sum == 0, F.lit(0).cast("decimal(38,12)")).otherwise(ratio)


def trend_label(change: Column, threshold: float = TREND_THRESHOLD_PCT) -> Column:
    """``high`` above ``+threshold``, ``low`` below ``-threshold`` (strict), else ``normal``."""
    return (
        F.when(change > F.lit(threshold), F.lit("high"))
        .when(change < F.lit(-threshold), F.lit("low"))
        .otherwise(F.lit("normal"))
    )


def format_duration(seconds: Column) -> Column:
    """Seconds as ``m:ss``, truncated; minutes may pass 59 (3725 s is ``62:05``)."""
    minutes = F.floor(seconds / F.lit(60)).cast("long")
    rest = F.floor(F.pmod(seconds, F.lit(60))).cast("long")
    return F.when(seconds.isNotNull(), F.format_string("%d:%02d", minutes, rest))
