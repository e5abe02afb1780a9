"""Stream sources and the idempotent micro-batch log.

Jobs that need exact distinct counts without a time bound (no late row is
ever dropped) keep a *partial-aggregate log*: each micro-batch is reduced to
rows at the grain the final counts need and written to its own partition
``batch_id=<n>``.  A replayed batch after a restart overwrites the same
partition, so the log holds each batch exactly once; the current result is a
batch aggregate over the log, which is far smaller than the raw events.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon import schemas


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_partial_log(partials_path: str, reduce: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``reduce(batch)`` to ``partials_path/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            reduce(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(partials_path)
        )

    return write


def run_available(stream: DataFrame, checkpoint: str, foreach_batch=None, sink=None) -> None:
    """Process everything that has arrived, then stop (restartable from ``checkpoint``)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif sink is not None:
        writer = sink(writer)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
