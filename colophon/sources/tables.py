"""Declared-schema readers for the tables of a table folder.

A table folder holds one Parquet dataset per table (``<folder>/<name>.parquet``,
a file or a folder of part files).  Filters and column selections applied to
the returned DataFrames reach the Parquet scan (pushed filters, pruned columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """Path of a table for a file stream source.

    A file stream needs a folder or a glob; the one-character class ``[t]``
    makes a glob that matches exactly ``<name>.parquet``, whether that is a
    single file or a folder of part files.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_client_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_events")


def read_audit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the visitors whose bot flags an audit has set, in the columns of ``client_events``."""
    return read_table(spark, tables_dir, "audit_events")


def read_post_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_metadata")


def read_post_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_updates")


def read_rate_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rate_card")


def read_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "subscriptions")


def read_engagement_events(
    spark: SparkSession,
    tables_dir: str,
    first_shard: str | None = None,
    last_shard: str | None = None,
) -> DataFrame:
    """Read the analytics export, optionally only the daily shards in ``[first, last]``.

    Shards are compared as ``yyyyMMdd`` text on ``event_date``; the predicate
    is pushed to the scan, so a folder partitioned by ``event_date`` reads only
    the shards in range and a single file skips row groups outside it.
    """
    df = read_table(spark, tables_dir, "engagement_events")
    if first_shard is not None:
        df = df.where(F.col("event_date") >= F.lit(first_shard))
    if last_shard is not None:
        df = df.where(F.col("event_date") <= F.lit(last_shard))
    return df


def read_suffix_shards(
    spark: SparkSession,
    prefix: str,
    first_shard: str,
    last_shard: str,
) -> DataFrame:
    """Read daily shards stored as ``<prefix><yyyyMMdd>`` folders, only those in ``[first, last]``.

    The driver builds the list of folders for the dates in range (a calendar
    loop over parameters, not over data) and keeps those that exist, so no
    folder outside the range is listed or opened.  ``event_date`` is taken
    from the folder name, like a wildcard table's suffix.
    """
    import datetime as dt

    start = dt.datetime.strptime(first_shard, "%Y%m%d").date()
    end = dt.datetime.strptime(last_shard, "%Y%m%d").date()
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = []
    for i in range((end - start).days + 1):
        path = f"{prefix}{(start + dt.timedelta(days=i)).strftime('%Y%m%d')}"
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        if hadoop_path.getFileSystem(conf).exists(hadoop_path):
            paths.append(path)
    shard_schema = schemas.ENGAGEMENT_EVENTS
    if not paths:
        return spark.createDataFrame([], shard_schema)
    body = [f for f in shard_schema.fields if f.name != "event_date"]
    from pyspark.sql import types as T

    df = spark.read.schema(T.StructType(body)).parquet(*paths)
    suffix = F.regexp_extract(F.col("_metadata.file_path"), r"(\d{8})/[^/]*$", 1)
    return df.withColumn("event_date", suffix).select(*[f.name for f in shard_schema.fields])
