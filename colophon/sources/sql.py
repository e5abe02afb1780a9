"""A warehouse query's result set as a DataFrame with its column names.

Two kinds of warehouse are supported:

* a JDBC database (``url`` given): the query is sent as a subquery, so
  filters and limits run in the database, and the read is split into
  ``num_partitions`` range scans on ``partition_column`` when one is given;
* a folder of Parquet tables (``tables_dir`` given): the SQL runs on Spark and
  names the folder's tables in braces, as in ``SELECT ... FROM {client_events}``.
  No view is left in the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colophon import schemas
from colophon.sources.tables import read_table


def read_sql_source(
    spark: SparkSession,
    query: str,
    tables_dir: str | None = None,
    url: str | None = None,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    if url:
        reader = spark.read.format("jdbc").option("url", url)
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        if partition_column:
            reader = (
                reader.option("dbtable", f"({query}) AS source_query")
                .option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 1))
            )
        else:
            reader = reader.option("query", query)
        return reader.load()
    if tables_dir is None:
        raise ValueError("read_sql_source needs a JDBC url or a table folder")
    named = {name: read_table(spark, tables_dir, name) for name in schemas.TABLES if f"{{{name}}}" in query}
    return spark.sql(query, **named)
