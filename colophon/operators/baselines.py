"""Trailing baselines: a period against the mean of earlier periods.

The periods are already aggregated (one row per site and week or day), so the
window is partitioned by site and holds one row per calendar period: its size
is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colophon.settings import LOOKBACK


def with_trailing_baseline(
    df: DataFrame,
    partition_cols,
    period_col: str,
    value_col: str,
    step_days: int = 7,
    lookback: int = LOOKBACK,
    prefix: str = "baseline",
) -> DataFrame:
    """Add ``{prefix}_sum``, ``{prefix}_count`` over earlier periods ``period - step*i``, i = 1..lookback.

    Periods are dates.  A range frame over the day number picks the earlier
    periods that exist, so missing periods are skipped rather than read as 0.
    For a weekday comparison over daily rows, partition by weekday as well, so
    the frame holds only days ``7, 14, ...`` before.
    """
    day_number = F.unix_date(F.col(period_col))
    w = (
        Window.partitionBy(*partition_cols)
        .orderBy(day_number)
        .rangeBetween(-step_days * lookback, -1)
    )
    return df.withColumn(f"{prefix}_sum", F.sum(F.col(value_col)).over(w)).withColumn(
        f"{prefix}_count", F.count(F.col(value_col)).over(w)
    )
