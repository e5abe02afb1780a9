"""Quick looks at the raw tables: a preview, a per-site sample and SQL over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from colophon.settings import PREVIEW_ROWS
from colophon.sources import tables
from colophon.sources.sql import read_sql_source


def preview_events(events: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Any ``n`` rows with all columns (the limit is pushed into the scan's tasks)."""
    return events.limit(n)


def stratified_event_sample(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (so each site is sampled at that rate).

    A row is kept by a hash of the seed, its file's name and its place in the
    file, so the same seed selects the same rows however the files are split,
    and repeated rows are kept or dropped independently.  ``events`` must come
    from a Parquet scan.  Nothing is shuffled.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return events.where(F.pmod(place, F.lit(1 << 32)) < int(fraction * (1 << 32)))


# Warehouse query over the table folder: page impressions per site and UTC day.
DAILY_IMPRESSIONS_SQL = """
SELECT property_name, to_date(`timestamp`) AS day, count(*) AS page_impressions
FROM {client_events}
WHERE type = 'page_impression'
GROUP BY property_name, to_date(`timestamp`)
"""


def preview_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_events(tables.read_client_events(spark, tables_dir))


def stratified_event_sample_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return stratified_event_sample(tables.read_client_events(spark, tables_dir), fraction, seed)


def read_sql_source_job(spark: SparkSession, tables_dir: str, query: str = DAILY_IMPRESSIONS_SQL) -> DataFrame:
    return read_sql_source(spark, query, tables_dir=tables_dir)
