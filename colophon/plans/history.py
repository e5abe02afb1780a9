"""ROI history: daily 14-day recomputations merged by date into one table.

Storage is plain Parquet, append-and-resolve:

* ``{store}/rows`` holds each run's rows in partitions ``run_as_of=<run time>/day=<date>``;
  a rerun of the same run overwrites only its own partitions.
* ``{store}/runs`` is the run log, one row per completed run, appended after
  the run's rows are committed.  A run that died before logging is ignored
  and redone on restart.

Reading resolves the current history: a row of date D is current when its
run is the latest logged run whose window starts on or before D.  The run log
gives that run for every date, and the scan opens only those partitions: rows
that a later run has replaced are never read, replacing a date never rewrites
older dates, and no file is ever deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon import schemas
from colophon.functions.calendar import as_utc, utc_date
from colophon.operators.enrich import POST_KEY, assert_unique_keys
from colophon.operators.filters import article_events, with_dt_event, with_event_date_bounds
from colophon.plans.roi import content_roi, dictionary_for_roi, finish_roi, roi_aggregates
from colophon.session import scratch_location
from colophon.settings import EXCLUDED_POST_TYPES, ROI_SITES, ROI_WINDOW_DAYS
from colophon.sources import tables

RUN_FORMAT = "%Y-%m-%dT%H%M%S"

DEFAULT_UPSERT_RUNS = (
    dt.datetime(2026, 12, 29, tzinfo=dt.timezone.utc),
    dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2027, 1, 5, tzinfo=dt.timezone.utc),
)
BACKFILL_FIRST = dt.datetime(2026, 10, 20, tzinfo=dt.timezone.utc)
BACKFILL_LAST = dt.datetime(2027, 1, 5, tzinfo=dt.timezone.utc)

BACKFILL_COLUMNS = (
    "property_name", "wp_post_id", "dt_event", "blended_eCPM", "total_revenue_blended_ecpm",
    "total_ad_impressions", "ad_impressions_with_revenue", "total_revenue", "total_users",
    "total_pageviews", "total_sessions", "monetizable_imp_per_pv", "pageviews_per_visit",
    "website_category", "article_title",
)


def run_key(as_of: dt.datetime) -> str:
    return as_utc(as_of).strftime(RUN_FORMAT)


def window_start_date(as_of: dt.datetime, window_days: int = ROI_WINDOW_DAYS) -> dt.date:
    """First ``dt_event`` a run replaces: the UTC date of ``as_of - window_days``."""
    return (as_utc(as_of) - dt.timedelta(days=window_days)).date()


class RoiHistory:
    """An ROI history table under ``store`` (see the module notes)."""

    def __init__(self, spark: SparkSession, store: str, window_days: int = ROI_WINDOW_DAYS):
        self.spark = spark
        self.store = store.rstrip("/")
        self.window_days = window_days

    @property
    def rows_path(self) -> str:
        return f"{self.store}/rows"

    @property
    def runs_path(self) -> str:
        return f"{self.store}/runs"

    def write_rows(self, rows: DataFrame) -> None:
        """Write rows carrying a ``run_as_of`` column; only the partitions of their runs and dates are replaced."""
        (
            rows.withColumn("day", F.col("dt_event")).hint("rebalance", "run_as_of", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_as_of", "day").parquet(self.rows_path)
        )

    def log_runs(self, runs) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        entries = [(run_key(r), as_utc(r), window_start_date(r, self.window_days), now) for r in runs]
        self.spark.createDataFrame(
            entries, "run_as_of string, as_of timestamp, window_start date, completed_at timestamp"
        ).coalesce(1).write.mode("append").parquet(self.runs_path)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)

    def completed_runs(self) -> DataFrame:
        if not self._exists(self.runs_path):
            return self.spark.createDataFrame([], "run_as_of string, as_of timestamp, window_start date")
        return self.spark.read.parquet(self.runs_path).select("run_as_of", "as_of", "window_start").distinct()

    def last_completed(self) -> dt.datetime | None:
        row = self.completed_runs().agg(F.max("as_of").alias("m")).collect()[0]
        return as_utc(row["m"]) if row["m"] is not None else None

    def current(self) -> DataFrame:
        """The resolved history: for every date, the rows of the latest run covering it."""
        runs = self.completed_runs().orderBy("as_of").collect()  # one row per run
        current = [
            f"{run.run_as_of}/{run.window_start + dt.timedelta(days=i)}"
            for run, later in zip(runs, runs[1:]) for i in range((later.window_start - run.window_start).days)
        ]
        rows = self.spark.read.parquet(self.rows_path)
        partition = F.concat_ws("/", F.col("run_as_of").cast("string"), F.col("day").cast("string"))
        return rows.where(partition.isin(current) | (F.col("run_as_of") == runs[-1].run_as_of)).drop("run_as_of", "day")


def upsert_roi_window(
    spark: SparkSession,
    events: DataFrame,
    metadata: DataFrame,
    rates: DataFrame,
    store: str,
    runs=DEFAULT_UPSERT_RUNS,
    window_days: int = ROI_WINDOW_DAYS,
) -> DataFrame:
    """Apply each run in order: compute content_roi at ``as_of`` and replace its window's dates."""
    history = RoiHistory(spark, store, window_days)
    for as_of in runs:
        roi = content_roi(events, metadata, rates, as_of=as_of, window_days=window_days, sort=False)
        history.write_rows(roi.withColumn("run_as_of", F.lit(run_key(as_of))))
        history.log_runs([as_of])
    return history.current().select(*schemas.CONTENT_ROI_COLUMNS)


def backfill_runs(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Every UTC midnight from ``first`` to ``last``, inclusive."""
    first, last = as_utc(first), as_utc(last)
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def roi_backfill(
    spark: SparkSession,
    events: DataFrame,
    metadata: DataFrame,
    rates: DataFrame,
    store: str,
    first: dt.datetime = BACKFILL_FIRST,
    last: dt.datetime = BACKFILL_LAST,
    runs_per_job: int = 14,
    sites=ROI_SITES,
    excluded=EXCLUDED_POST_TYPES,
    window_days: int = ROI_WINDOW_DAYS,
) -> DataFrame:
    """Replay the daily publish from ``first`` to ``last`` as each morning would have seen it.

    A run at ``as_of`` sees events with ``received_at < as_of``.  The final
    history keeps, for each date D, the rows of the last run covering D: the
    run at ``D + window_days`` (or the last run).  So each run contributes
    only the dates it finalises, and ``runs_per_job`` consecutive runs are
    computed in one Spark job: every event is tagged with the run that
    finalises its date and kept if it had arrived by then.  Runs are logged
    after their rows are committed; a restart continues after the last
    logged run with the same final result.
    """
    assert_unique_keys(metadata)
    history = RoiHistory(spark, store, window_days)
    all_runs = backfill_runs(first, last)
    done = history.last_completed()
    pending = [r for r in all_runs if done is None or r > done]
    last = as_utc(last)
    window = dt.timedelta(days=window_days)
    dictionary = dictionary_for_roi(metadata, excluded)
    for i in range(0, len(pending), runs_per_job):
        chunk = pending[i:i + runs_per_job]
        history.write_rows(_finalised_rows(events, dictionary, rates, chunk, last, sites, window_days))
        history.log_runs(chunk)
    return history.current().select(*BACKFILL_COLUMNS)


def _finalised_rows(events, dictionary, rates, chunk, last, sites, window_days) -> DataFrame:
    """ROI rows of the dates finalised by the runs in ``chunk``, tagged with their run.

    Date D is finalised by the run at ``min(D + window_days, last)``; the
    chunk's runs finalise ``[chunk[0] - window, chunk[-1] - window]`` (and,
    when the chunk ends with the last run, every later date too).
    """
    window = dt.timedelta(days=window_days)
    first_day = window_start_date(chunk[0], window_days)
    ev = article_events(events, sites=sites, as_of=None, window_days=None)
    start = as_utc(chunk[0]) - window
    end = None if chunk[-1] == last else as_utc(chunk[-1]) - window + dt.timedelta(days=1)
    ev = with_event_date_bounds(ev.where(F.col("timestamp") >= F.lit(start)), start, end)
    if end is not None:
        ev = ev.where(F.col("timestamp") < F.lit(end))
    day = utc_date(F.col("timestamp"))
    last_day = as_utc(last).date()
    run_day = F.least(F.date_add(day, window_days), F.lit(last_day))
    run_at = F.timestamp_micros(F.unix_date(run_day).cast("long") * F.lit(86_400_000_000))
    ev = ev.withColumn("_run_day", run_day).where(
        (F.col("received_at") < run_at) & (day >= F.lit(first_day))
    )
    ev = with_dt_event(ev.select(
        "property_name", "wp_post_id", "timestamp", "type", "revenue", "user_id", "page_view_id",
        "session_id", "_run_day",
    ))
    agg = roi_aggregates(ev, ["property_name", "wp_post_id", "dt_event", "_run_day"])
    joined = agg.join(dictionary, POST_KEY, "inner").withColumn(
        "run_as_of", F.concat(F.date_format(F.col("_run_day"), "yyyy-MM-dd"), F.lit("T000000"))
    )
    return finish_roi(joined, rates, sort=False, keep=["run_as_of"])


# Jobs over a table folder ------------------------------------------------------

def _inputs(spark, tables_dir):
    return (
        tables.read_client_events(spark, tables_dir),
        tables.read_post_metadata(spark, tables_dir),
        tables.read_rate_card(spark, tables_dir),
    )


def upsert_roi_window_job(spark: SparkSession, tables_dir: str, store: str | None = None, runs=DEFAULT_UPSERT_RUNS) -> DataFrame:
    store = store or scratch_location(spark, "roi-history")
    return upsert_roi_window(spark, *_inputs(spark, tables_dir), store, runs)


def roi_backfill_job(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    store = store or scratch_location(spark, "roi-backfill")
    return roi_backfill(spark, *_inputs(spark, tables_dir), store)
