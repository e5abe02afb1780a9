"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark insert a partial per-group
limit before the shuffle (``WindowGroupLimit``), so each map task sends at
most ``k`` rows per group however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_cols, order_cols, k: int, rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))
