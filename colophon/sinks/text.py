"""One UTF-8 text file per row group, partitioned into folders by key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_files(df: DataFrame, path: str, text_col: str, partition_cols) -> str:
    """Write ``text_col`` of each row into ``path/<k1>=<v1>/<k2>=<v2>/part-*.txt``.

    Rows are clustered by the partition columns first, so each folder gets a
    single file; the text is written as UTF-8 exactly as it is (newlines kept).
    """
    parts = list(partition_cols)
    (
        df.select(*parts, text_col)
        .repartition(*parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy(*parts)
        .text(path)
    )
    return path
