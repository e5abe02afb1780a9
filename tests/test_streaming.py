"""Streaming jobs: split input into several files, stop part way, restart, compare with batch."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from colophon.plans import engagement, ingest, roi, traffic
from colophon.sources import tables
from colophon.streaming import jobs as streaming
from tests.builders import event, events_df, ts
from tests.conftest import tables_dir


def _split_table(spark, name, out_dir, parts=4):
    """Write a copy of a table as ``parts`` files in arrival order, one per future micro-batch."""
    folder = tables_dir("sf0.001")
    df = tables.read_table(spark, folder, name)
    for i in range(parts):
        df.where(F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts)) == i).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/src/part{i}")
    return f"{out_dir}/src/part*", folder


def _restart(run, source_glob, out_dir, **kw):
    """Run once over the first two files, then again over all (restart from the checkpoint)."""
    first = source_glob.replace("part*", "part[01]")
    run(first, **kw)
    return run(source_glob, **kw)


def test_stream_ingest_survives_restart_and_late_repeats(spark, out_dir):
    src, folder = _split_table(spark, "client_events", out_dir)
    # The same rows delivered again in a later file: repeats must not land twice.
    tables.read_client_events(spark, folder).limit(50).write.parquet(f"{out_dir}/src/part9")
    landed = f"{out_dir}/landed"
    ck = f"{out_dir}/ck"
    streaming.stream_ingest_events(spark, src.replace("part*", "part[01]"), landed, ck, max_files_per_trigger=1)
    result = streaming.stream_ingest_events(spark, src, landed, ck, max_files_per_trigger=1)
    batch = ingest.ingest_client_events(spark, tables.read_client_events(spark, folder), f"{out_dir}/batch")
    assert "RocksDB" in next(Path(ck, "landed/offsets").glob("[0-9]*")).read_text()
    assert result.count() == batch.count()
    assert result.exceptAll(batch).count() == 0


def test_stream_daily_traffic_equals_batch_after_restart(spark, out_dir):
    src, folder = _split_table(spark, "client_events", out_dir)
    state = f"{out_dir}/state"
    streaming.stream_daily_traffic(spark, src.replace("part*", "part[01]"), state, max_files_per_trigger=1)
    result = streaming.stream_daily_traffic(spark, src, state, max_files_per_trigger=1)
    events = tables.read_client_events(spark, folder)
    batch = traffic.daily_rows(traffic.human_events(events).where(F.col("session_start").isNotNull()))
    assert sorted(result.collect()) == sorted(batch.select(*result.columns).collect())


def test_stream_content_roi_equals_unwindowed_batch(spark, out_dir):
    src, folder = _split_table(spark, "client_events", out_dir)
    meta, rates = tables.read_post_metadata(spark, folder), tables.read_rate_card(spark, folder)
    state = f"{out_dir}/state"
    streaming.stream_content_roi(spark, src.replace("part*", "part[01]"), meta, rates, state, max_files_per_trigger=1)
    result = streaming.stream_content_roi(spark, src, meta, rates, state, max_files_per_trigger=1)
    batch = roi.content_roi(tables.read_client_events(spark, folder), meta, rates, window_days=None, sort=False)
    assert result.count() == batch.count()
    assert result.exceptAll(batch).count() == 0


def test_stream_engagement_equals_batch_by_day(spark, out_dir):
    src, folder = _split_table(spark, "engagement_events", out_dir)
    state = f"{out_dir}/state"
    streaming.stream_engagement_daily(spark, src.replace("part*", "part[01]"), state, max_files_per_trigger=1)
    result = streaming.stream_engagement_daily(spark, src, state, max_files_per_trigger=1)
    batch = engagement.engagement_by_day(tables.read_engagement_events(spark, folder))
    assert sorted(result.collect()) == sorted(batch.collect())


def test_hourly_watermarked_counts_closed_hours(spark, out_dir):
    src, folder = _split_table(spark, "client_events", out_dir, parts=2)
    out = streaming.stream_hourly_traffic_watermarked(spark, src, f"{out_dir}/hourly", f"{out_dir}/ck", max_files_per_trigger=1)
    assert out.count() > 0
    keys = out.select("property_name", "hour_start")
    assert keys.distinct().count() == keys.count()
    assert os.path.isdir(f"{out_dir}/ck")


def test_hourly_watermarked_drops_only_events_behind_the_watermark(spark, out_dir):
    """Made-up events, one file per micro-batch; the second batch holds one event ten hours late."""
    batches = [
        [event(event_id=1, timestamp=ts(2027, 1, 3, 10, 5)), event(event_id=2, timestamp=ts(2027, 1, 3, 20))],
        [event(event_id=3, timestamp=ts(2027, 1, 3, 10, 30)), event(event_id=4, timestamp=ts(2027, 1, 3, 19))],
        [event(event_id=5, timestamp=ts(2027, 1, 4, 12))],
    ]
    for i, rows in enumerate(batches):
        events_df(spark, rows).coalesce(1).write.parquet(f"{out_dir}/src/part{i}")
        source = f"{out_dir}/src/part*"
        out = streaming.stream_hourly_traffic_watermarked(spark, source, f"{out_dir}/hourly", f"{out_dir}/ck")
    found = {r.hour: r.page_views for r in out.select(F.date_format("hour_start", "dd HH").alias("hour"), "page_views").collect()}
    assert found == {"03 10": 1, "03 19": 1, "03 20": 1}
