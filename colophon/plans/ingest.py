"""Landing raw events and merging the article change feed.

Both write tables that a rerun over the same input leaves identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon import schemas
from colophon.functions.calendar import utc_date
from colophon.operators.merge import apply_change_feed, validity_periods
from colophon.session import scratch_location, stored
from colophon.settings import EVENT_TYPES, KNOWN_SITES
from colophon.sources import tables

EVENT_COLUMNS = [f.name for f in schemas.CLIENT_EVENTS.fields]
POST_VALUE_COLUMNS = ["post_type", "published_at", "author_display_name", "title", "lexeme_count", "sentiment", "permalink"]
# Day number of events without a date, before all others.
_NO_DATE = -(2**31)


def rejection_reason(sites=KNOWN_SITES, event_types=EVENT_TYPES) -> F.Column:
    """Why an event row is rejected, or NULL for a good row."""
    return (
        F.when(F.col("property_name").isNull() | ~F.col("property_name").isin(list(sites)), F.lit("unknown site"))
        .when(F.col("type").isNull(), F.lit("missing type"))
        .when(~F.col("type").isin(list(event_types)), F.lit("unknown type"))
    )


def split_events(events: DataFrame, sites=KNOWN_SITES, event_types=EVENT_TYPES):
    """Good rows (with ``event_date``, the UTC date) and rejected rows (with ``reason``)."""
    tagged = events.withColumn("reason", rejection_reason(sites, event_types))
    good = tagged.where(F.col("reason").isNull()).drop("reason").withColumn("event_date", utc_date(F.col("timestamp")))
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def one_row_per_event(good: DataFrame) -> DataFrame:
    """Collapse repeated deliveries to one row per ``event_id``, clustered for a partitioned write.

    Ranges of date and id bring the copies of an event together and each date into few tasks, both in one
    shuffle, and follow the volume of the dates.  Copies that disagree on the date would stay apart, so
    their ids are found first, from ids and dates alone, and keep their first date.
    """
    day = F.coalesce(F.unix_date("event_date"), F.lit(_NO_DATE))
    days = good.groupBy(F.col("event_id").alias("moved_id")).agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    moved = stored(days.where(F.col("first_day") < F.col("last_day")).drop("last_day"), "events-of-several-dates")
    on_one_date = good.join(moved, F.col("event_id").eqNullSafe(F.col("moved_id")), "left").where(F.col("first_day").isNull() | (day == F.col("first_day")))
    return on_one_date.select(*good.columns).repartitionByRange("event_date", "event_id").dropDuplicates(["event_date", "event_id"])


def ingest_client_events(
    spark: SparkSession, events: DataFrame, out_dir: str, sites=KNOWN_SITES
) -> DataFrame:
    """Land events into ``{out_dir}/client_events`` partitioned by UTC ``event_date``.

    Rejected rows go unchanged, with a reason, to ``{out_dir}/quarantine``.
    Both are overwritten, so a rerun over the same input gives the same tables.
    Returns the landed table read back.
    """
    good, bad = split_events(events.select(*EVENT_COLUMNS), sites)
    table = f"{out_dir}/client_events"
    (
        one_row_per_event(good)
        .write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("event_date").parquet(table)
    )
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(table).select(*EVENT_COLUMNS, "event_date")


def merge_post_metadata(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """The current dictionary: the snapshot with the change feed applied, latest change winning."""
    merged = apply_change_feed(snapshot, updates, ["property_name", "wp_post_id"], POST_VALUE_COLUMNS)
    return merged.select(*[f.name for f in schemas.POST_METADATA.fields])


def write_merged_post_metadata(spark: SparkSession, snapshot: DataFrame, updates: DataFrame, target: str) -> DataFrame:
    """Write the merged dictionary to ``target`` (a new table replacing the snapshot) and read it back."""
    merge_post_metadata(snapshot, updates).write.mode("overwrite").parquet(target)
    return spark.read.schema(schemas.POST_METADATA).parquet(target)


def post_metadata_history(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each article's metadata with the time it was in force.

    Its current rows are those of ``merge_post_metadata``.
    """
    return validity_periods(snapshot, updates, ["property_name", "wp_post_id"], POST_VALUE_COLUMNS)


# Jobs over a table folder ------------------------------------------------------

def ingest_client_events_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or scratch_location(spark, "landing")
    return ingest_client_events(spark, tables.read_client_events(spark, tables_dir), out_dir)


def merge_post_metadata_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    target = target or f"{scratch_location(spark, 'dictionary')}/post_metadata.parquet"
    return write_merged_post_metadata(
        spark, tables.read_post_metadata(spark, tables_dir), tables.read_post_updates(spark, tables_dir), target
    )


def post_metadata_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_metadata_history(tables.read_post_metadata(spark, tables_dir), tables.read_post_updates(spark, tables_dir))
