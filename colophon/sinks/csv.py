"""Headed CSV that reads back to the same rows.

All fields are quoted, so outer spaces survive any reader, and inner quotes doubled;
NULL and '' are both written as an empty field (and read back as NULL);
leading and trailing spaces are kept; timestamps are ISO text in UTC; text is
UTF-8.  Spark writes a folder of part files, one per task, so the export
scales with the cluster instead of funnelling through one writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "quoteAll": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as a headed CSV folder at ``path`` (replacing what is there)."""
    writer = df.write.mode(mode).options(**WRITE_OPTIONS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)
    return path


def write_csv_gzip(df: DataFrame, path: str) -> str:
    """Gzip-compressed headed CSV under a fixed name, replacing the previous copy."""
    return write_csv(df, path, compression="gzip")


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a headed CSV written by :func:`write_csv` with every column as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header of a CSV folder (reads one line per file, no data)."""
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def recompress_csv(spark: SparkSession, source: str, target: str) -> str:
    """Re-encode a plain CSV export as gzip CSV, every field unchanged (all columns as text)."""
    columns = csv_header(spark, source)
    write_csv_gzip(read_csv_text(spark, source, columns), target)
    return target


def as_text(df: DataFrame) -> DataFrame:
    """Every column as the text the CSV writer produces for it.

    Timestamps are rendered as ISO text in UTC; the session zone must be UTC
    (as :func:`colophon.session.build_session` sets it) for the two to agree.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampType):
            c = F.date_format(c, TIMESTAMP_FORMAT)
        cols.append(c.cast("string").alias(field.name))
    return df.select(*cols)
