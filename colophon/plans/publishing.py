"""The nightly ROI publish as a whole, what changed between two publishes, and repairs of rejected events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.calendar import as_utc
from colophon.operators import measures as M
from colophon.operators.enrich import POST_KEY
from colophon.operators.filters import article_events, with_dt_event
from colophon.plans.exports import publish_roi_snapshot
from colophon.plans.ingest import EVENT_COLUMNS, ingest_client_events, one_row_per_event, split_events, write_merged_post_metadata
from colophon.plans.quality import canonical_site
from colophon.plans.roi import ROI_GROUP, content_roi, dictionary_for_roi
from colophon.session import scratch_location, stored
from colophon.settings import DEFAULT_AS_OF, EXCLUDED_POST_TYPES, ROI_SITES, ROI_WINDOW_DAYS
from colophon.sources import tables

#: The publish that readers may still hold, compared with the one at ``DEFAULT_AS_OF``.
DEFAULT_EARLIER = dt.datetime(2026, 12, 29, tzinfo=dt.timezone.utc)
#: Revenue that differs by less is the same.
REVENUE_TOLERANCE = 1e-7


def nightly_roi_run(
    spark: SparkSession, events: DataFrame, snapshot: DataFrame, updates: DataFrame, rates: DataFrame, store: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Land the events, apply the article changes, compute content ROI from both and publish it.

    Under ``store``: ``landing/client_events`` by event date and ``landing/quarantine``; the merged
    dictionary ``dictionary/post_metadata.parquet``; ``archive`` with the dated and the latest copy;
    ``consumer`` with the consumers' copy.  Each step reads what the step before has written, never
    the raw tables, and replaces its own output, so a run that died is simply started again and a
    second run over the same input leaves the same rows everywhere.  ``snapshot`` must not be the
    dictionary that the run writes.
    """
    landed = ingest_client_events(spark, events, f"{store}/landing")
    dictionary = write_merged_post_metadata(spark, snapshot, updates, f"{store}/dictionary/post_metadata.parquet")
    return publish_roi_snapshot(spark, landed, dictionary, rates, f"{store}/archive", f"{store}/consumer", as_of)


def _measures(seen: F.Column) -> dict[str, F.Column]:
    """The ROI measures of the events that a publish had ``seen``."""
    own = lambda column: F.when(seen, F.col(column))
    revenue = F.sum(F.when(seen & F.col("type").isin(list(M.AD_REVENUE_TYPES)), F.col("revenue").cast(M.REVENUE_DECIMAL)))
    return {
        "rows": F.count_if(seen),
        "impressions": F.count_if(seen & M.is_ad_impression()),
        "paid_impressions": F.count_if(seen & M.is_paid_impression()),
        "revenue": F.coalesce(revenue.cast("double"), F.lit(0.0)),
        "users": F.count_distinct(own("user_id")),
        "pageviews": F.count_distinct(own("page_view_id")),
        "sessions": F.count_distinct(own("session_id")),
    }


def roi_restatements(
    events: DataFrame, metadata: DataFrame, earlier=DEFAULT_EARLIER, later=DEFAULT_AS_OF,
    window_days: int = ROI_WINDOW_DAYS, sites=ROI_SITES, excluded=EXCLUDED_POST_TYPES,
) -> DataFrame:
    """ROI rows that a publish at ``later`` states differently from the one at ``earlier``, or anew.

    Both times are UTC midnights.  Each publish knows the events received before it.  Compared are the
    days that both cover whole.  One scan and one aggregate give both states; an event once received
    stays, so no row can vanish between two publishes.
    """
    earlier, later = as_utc(earlier), as_utc(later)
    if earlier >= later:
        raise ValueError(f"the earlier publish {earlier} is not before the later one {later}")
    window = article_events(events, sites=sites, as_of=later, window_days=window_days)
    window = with_dt_event(window.where((F.col("timestamp") < F.lit(earlier)) & (F.col("received_at") < F.lit(later))))
    states = {"earlier": F.col("received_at") < F.lit(earlier), "later": F.lit(True)}
    both = window.groupBy(*ROI_GROUP).agg(*(m.alias(f"{state}_{name}") for state, seen in states.items() for name, m in _measures(seen).items()))
    counts = ["impressions", "paid_impressions", "users", "pageviews", "sessions"]
    differs = F.abs(F.col("later_revenue") - F.col("earlier_revenue")) >= REVENUE_TOLERANCE
    for name in counts:
        differs |= F.col(f"earlier_{name}") != F.col(f"later_{name}")
    held = F.col("earlier_rows") > 0
    published = both.where(~held | differs).join(dictionary_for_roi(metadata, excluded).select(*POST_KEY), POST_KEY, "left_semi")
    figures = (f"{state}_{name}" for name in ("revenue", "paid_impressions", "pageviews") for state in states)
    return published.select(
        *ROI_GROUP, F.when(held, "changed").otherwise("added").alias("change"),
        *(F.when(held, F.col(c)).alias(c) if c.startswith("earlier") else F.col(c) for c in figures),
    )


def repair_quarantine(spark: SparkSession, landing: str) -> DataFrame:
    """Land the quarantined events whose site name is only misspelt in case or white space; returns them.

    ``landing`` holds ``client_events`` and ``quarantine`` as ``ingest_client_events`` writes them.  Repaired
    events are added to the dates they belong to, once per ``event_id``; the others stay in quarantine with
    their reason.  Events that have landed already are not added again, so a run that died between the two
    writes is simply started again.
    """
    table, quarantine = f"{landing}/client_events", f"{landing}/quarantine"
    rejected = spark.read.parquet(quarantine)
    renamed = rejected.withColumn("stored_name", F.col("property_name")).withColumn("property_name", canonical_site(F.col("property_name")))
    good, bad = split_events(renamed.drop("reason"))
    repaired = stored(one_row_per_event(good).select(*EVENT_COLUMNS, "event_date"), "repaired-events")
    back = bad.drop("reason").withColumn("property_name", F.col("stored_name")).select(*EVENT_COLUMNS)
    left = stored(split_events(back)[1], "still-quarantined")

    # Only the dates of repaired events can hold them.
    dates = spark.read.parquet(table).join(repaired.select("event_date").distinct(), "event_date", "left_semi")
    repaired.join(dates.select("event_id"), "event_id", "left_anti").write.mode("append").partitionBy("event_date").parquet(table)
    left.write.mode("overwrite").parquet(quarantine)
    return repaired


def replay_quarantined_events(spark: SparkSession, events: DataFrame, metadata: DataFrame, rates: DataFrame, store: str) -> DataFrame:
    """Land the events, publish their ROI, then repair rejected events and correct the ROI rows they were missing from.

    Under ``store``: ``landing`` with the events and the quarantine, and ``roi``, content ROI of all days by
    ``dt_event``.  Only days with repaired events are computed again and replace what was published.  Returns
    the corrected rows with their revenue, paid impressions and page views before and after; a row that is
    new has none before.  Every run starts from ``events``, so a second one leaves the same rows everywhere.
    """
    def publish(landed: DataFrame, mode: str) -> None:
        rows = content_roi(landed, metadata, rates, window_days=None, sort=False).hint("rebalance", "dt_event")
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy("dt_event").parquet(published)

    published = f"{store}/roi"
    publish(ingest_client_events(spark, events, f"{store}/landing"), "static")
    repaired = repair_quarantine(spark, f"{store}/landing")
    touched = with_dt_event(article_events(repaired, as_of=None)).select(*ROI_GROUP).distinct()

    def figures(state: str) -> DataFrame:
        names = {"total_revenue": "revenue", "ad_impressions_with_revenue": "paid_impressions", "total_pageviews": "pageviews"}
        rows = spark.read.schema(published_schema).parquet(published).join(touched, ROI_GROUP, "left_semi")
        return stored(rows.select(*ROI_GROUP, *(F.col(c).alias(f"{state}_{name}") for c, name in names.items())), f"{state}-roi-rows")

    published_schema = content_roi(repaired, metadata, rates, window_days=None, sort=False, check_keys=False).schema
    old = figures("old")
    landed = spark.read.parquet(f"{store}/landing/client_events")
    publish(landed.join(repaired.select("event_date").distinct(), "event_date", "left_semi"), "dynamic")
    both = figures("new").join(old, ROI_GROUP, "left")
    return both.select(*ROI_GROUP, *(f"{state}_{name}" for name in ("revenue", "paid_impressions", "pageviews") for state in ("old", "new")))


# Jobs over a table folder ------------------------------------------------------

def nightly_roi_run_job(spark: SparkSession, tables_dir: str, store: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    return nightly_roi_run(
        spark, tables.read_client_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir),
        tables.read_post_updates(spark, tables_dir), tables.read_rate_card(spark, tables_dir), store or scratch_location(spark, "nightly-roi"), as_of,
    )


def roi_restatements_job(spark: SparkSession, tables_dir: str, earlier=DEFAULT_EARLIER, later=DEFAULT_AS_OF) -> DataFrame:
    return roi_restatements(tables.read_client_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir), earlier, later)


def replay_quarantined_events_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    return replay_quarantined_events(
        spark, tables.read_client_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir),
        tables.read_rate_card(spark, tables_dir), store or scratch_location(spark, "replay"),
    )
