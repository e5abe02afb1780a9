"""Data-quality checks returned as rows ``(check, subject, observed, passed)``.

Each check is an aggregate over the result; nothing but the check rows (a
handful per site or column) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colophon.functions.calendar import as_date, utc_date

CHECK_SCHEMA = "check string, subject string, observed string, passed boolean"


class QualityGateError(RuntimeError):
    """At least one quality check failed; nothing was written."""


def _rows(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def check_not_empty(df: DataFrame) -> DataFrame:
    n = df.agg(F.count(F.lit(1)).alias("n"))
    return n.select(
        F.lit("not_empty").alias("check"), F.lit("").alias("subject"),
        F.col("n").cast("string").alias("observed"), (F.col("n") > 0).alias("passed"),
    )


def check_columns(df: DataFrame, required) -> DataFrame:
    """One row per required column: present or missing (extra columns and order are free)."""
    present = set(df.columns)
    rows = [("columns", c, "present" if c in present else "missing", c in present) for c in required]
    return _rows(df.sparkSession, rows)


def check_rows_per_key(df: DataFrame, threshold: int, key: str = "property_name", expected=None) -> DataFrame:
    """Rows per key value at least ``threshold``; expected keys with no rows fail with 0."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    if expected:
        wanted = df.sparkSession.createDataFrame([(k,) for k in expected], T.StructType([T.StructField(key, T.StringType())]))
        counts = wanted.join(counts, key, "full_outer")
    n = F.coalesce(F.col("n"), F.lit(0))
    return counts.select(
        F.lit("rows_per_site").alias("check"), F.col(key).cast("string").alias("subject"),
        n.cast("string").alias("observed"), (n >= F.lit(threshold)).alias("passed"),
    )


def check_freshness(df: DataFrame, column: str, run_date) -> DataFrame:
    """The latest UTC date of ``column`` equals ``run_date`` (a later date fails too)."""
    latest = df.agg(F.max(utc_date(F.col(column))).alias("d"))
    return latest.select(
        F.lit("freshness").alias("check"), F.lit("").alias("subject"),
        F.date_format(F.col("d"), "yyyy-MM-dd").alias("observed"),
        F.coalesce(F.col("d") == F.lit(as_date(run_date)), F.lit(False)).alias("passed"),
    )


def check_no_nulls(df: DataFrame) -> DataFrame:
    """Cells that are NULL (or NaN in floating columns), per column, in one aggregate."""
    exprs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        bad = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            bad = bad | F.isnan(c)
        exprs.append(F.count_if(bad).alias(field.name))
    counts = df.agg(*exprs)
    stacked = counts.select(
        F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("bad_cells")) for f in df.schema.fields])).alias("r")
    )
    return stacked.select("r.column_name", F.col("r.bad_cells").cast("long").alias("bad_cells"), (F.col("r.bad_cells") == 0).alias("passed"))


def failed_checks(checks: DataFrame) -> list[tuple[str, str, str]]:
    """The failed check rows (few by construction), collected for an error message."""
    return [(r["check"], r["subject"], r["observed"]) for r in checks.where(~F.col("passed")).collect()]


def gate(checks: DataFrame) -> None:
    """Raise naming every failed check; return quietly when all passed."""
    failed = failed_checks(checks)
    if failed:
        shown = "; ".join(f"{c}[{s}]={o}" if s else f"{c}={o}" for c, s, o in failed)
        raise QualityGateError(f"quality checks failed: {shown}")
