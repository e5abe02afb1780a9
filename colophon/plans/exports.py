"""ROI exports: the checked export, the scheduled publish, and CSV round trips.

The ROI table is computed once and persisted for the checks and every write.
All checks run before any write, so a failed gate leaves no output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colophon import schemas
from colophon.functions.calendar import as_utc, local_day_of
from colophon.operators.checks import (
    check_columns,
    check_freshness,
    check_no_nulls,
    check_not_empty,
    check_rows_per_key,
    gate,
)
from colophon.plans.roi import content_roi, sort_roi
from colophon.session import scratch_location, stored
from colophon.settings import DEFAULT_AS_OF, REPORT_ZONE, ROI_SITES, ROWS_PER_SITE_THRESHOLD
from colophon.sinks.csv import read_csv_text, recompress_csv, write_csv, write_csv_gzip
from colophon.sources import tables

LATEST_NAME = "content_roi_latest.csv.gz"
CONSUMER_NAME = "content_roi.csv.gz"


def archive_name(as_of, zone: str = REPORT_ZONE) -> str:
    return f"content_roi_p14d_{local_day_of(as_utc(as_of), zone).isoformat()}"


def roi_checks(
    roi: DataFrame,
    run_date,
    threshold: int = ROWS_PER_SITE_THRESHOLD,
    expected_sites=None,
) -> DataFrame:
    """The ROI gate's checks as rows: not empty, columns, rows per site, freshness."""
    checks = [
        check_not_empty(roi),
        check_columns(roi, schemas.CONTENT_ROI_COLUMNS),
        check_rows_per_key(roi, threshold, "property_name", expected_sites),
        check_freshness(roi, "wp_publish_date", run_date),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def roi_quality_report(
    events, metadata, rates, as_of=DEFAULT_AS_OF, threshold: int = ROWS_PER_SITE_THRESHOLD,
    expected_sites=ROI_SITES, zone: str = REPORT_ZONE,
) -> DataFrame:
    roi = content_roi(events, metadata, rates, as_of=as_of, sort=False)
    return roi_checks(roi, local_day_of(as_utc(as_of), zone), threshold, expected_sites)


def validated_export(
    spark: SparkSession,
    events: DataFrame,
    metadata: DataFrame,
    rates: DataFrame,
    out_dir: str,
    as_of=DEFAULT_AS_OF,
    threshold: int = ROWS_PER_SITE_THRESHOLD,
    expected_sites=None,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Build content_roi, run the gate, then write the dated CSV and its gzip copy.

    Raises :class:`~colophon.operators.checks.QualityGateError` naming the
    failed checks, before writing any export, when any check fails.  The table
    is computed once, into the shared folder; checks, exports and the returned
    rows all read it from there.
    """
    rows = stored(content_roi(events, metadata, rates, as_of=as_of, sort=False), "roi-checked")
    gate(roi_checks(rows, local_day_of(as_utc(as_of), zone), threshold, expected_sites))
    roi = sort_roi(rows)
    write_csv(roi, f"{out_dir}/{archive_name(as_of, zone)}")
    write_csv_gzip(roi, f"{out_dir}/{LATEST_NAME}")
    return roi


def publish_roi_snapshot(
    spark: SparkSession,
    events: DataFrame,
    metadata: DataFrame,
    rates: DataFrame,
    archive_dir: str,
    consumer_dir: str,
    as_of=DEFAULT_AS_OF,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """The scheduled publish: a dated archive, a latest gzip copy and a consumer gzip copy.

    The table is computed once, into the shared folder, where the archive and
    the returned rows come from; both gzip copies are re-encoded from the
    archive's text, so they match it field for field.  A rerun for the same day replaces its archive.
    """
    roi = sort_roi(stored(content_roi(events, metadata, rates, as_of=as_of, sort=False), "roi-snapshot"))
    archive = write_csv(roi, f"{archive_dir}/{archive_name(as_of, zone)}")
    recompress_csv(spark, archive, f"{archive_dir}/{LATEST_NAME}")
    recompress_csv(spark, archive, f"{consumer_dir}/{CONSUMER_NAME}")
    return roi


# Jobs over a table folder ------------------------------------------------------

def _inputs(spark, tables_dir):
    return (
        tables.read_client_events(spark, tables_dir),
        tables.read_post_metadata(spark, tables_dir),
        tables.read_rate_card(spark, tables_dir),
    )


def validated_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None, as_of=DEFAULT_AS_OF,
                         threshold: int = ROWS_PER_SITE_THRESHOLD, expected_sites=None) -> DataFrame:
    out_dir = out_dir or scratch_location(spark, "roi-export")
    return validated_export(spark, *_inputs(spark, tables_dir), out_dir, as_of, threshold, expected_sites)


def publish_roi_snapshot_job(spark: SparkSession, tables_dir: str, archive_dir: str | None = None,
                             consumer_dir: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    archive_dir = archive_dir or scratch_location(spark, "roi-archive")
    consumer_dir = consumer_dir or scratch_location(spark, "roi-consumer")
    return publish_roi_snapshot(spark, *_inputs(spark, tables_dir), archive_dir, consumer_dir, as_of)


def roi_quality_report_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return roi_quality_report(*_inputs(spark, tables_dir), as_of=as_of)


def check_no_nulls_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return check_no_nulls(content_roi(*_inputs(spark, tables_dir), as_of=as_of, sort=False))


def write_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the article dictionary as headed CSV and return it read back as text."""
    metadata = tables.read_post_metadata(spark, tables_dir)
    path = write_csv(metadata, out_dir or scratch_location(spark, "post-metadata-csv"))
    return read_csv_text(spark, path, metadata.columns)


def write_csv_gzip_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the article dictionary as gzip CSV (replacing the previous copy) and read it back."""
    metadata = tables.read_post_metadata(spark, tables_dir)
    path = write_csv_gzip(metadata, out_dir or scratch_location(spark, "post-metadata-csv-gz"))
    return read_csv_text(spark, path, metadata.columns)


def recompress_csv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dictionary as plain CSV, re-encode it as gzip CSV and read the copy back."""
    base = out_dir or scratch_location(spark, "recompress")
    metadata = tables.read_post_metadata(spark, tables_dir)
    plain = write_csv(metadata, f"{base}/plain")
    target = recompress_csv(spark, plain, f"{base}/gzip")
    return read_csv_text(spark, target, metadata.columns)
