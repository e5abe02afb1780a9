import datetime as dt
from pathlib import Path

from colophon.plans import history, ingest, roi
from colophon.sources import tables
from tests.conftest import tables_dir

UTC = dt.timezone.utc


def test_upsert_rerun_of_last_run_changes_nothing(spark, out_dir):
    folder = tables_dir("sf0.001")
    ev, meta, rates = tables.read_client_events(spark, folder), tables.read_post_metadata(spark, folder), tables.read_rate_card(spark, folder)
    store = f"{out_dir}/store"
    first = history.upsert_roi_window(spark, ev, meta, rates, store).collect()
    again = history.upsert_roi_window(spark, ev, meta, rates, store, runs=history.DEFAULT_UPSERT_RUNS[-1:]).collect()
    assert sorted(first) == sorted(again)


def test_superseded_rows_are_not_read(spark, out_dir):
    folder = tables_dir("sf0.001")
    ev, meta, rates = tables.read_client_events(spark, folder), tables.read_post_metadata(spark, folder), tables.read_rate_card(spark, folder)
    before = history.upsert_roi_window(spark, ev, meta, rates, f"{out_dir}/store").collect()
    # The last run has replaced every date from 2026-12-22 on; what earlier runs say of them is made unreadable here.
    replaced = [p for p in Path(out_dir, "store/rows").glob("run_as_of=*/day=*/*.parquet") if "2027-01-05" not in str(p) and p.parent.name >= "day=2026-12-22"]
    for path in replaced:
        path.write_bytes(b"not a table")
    after = history.RoiHistory(spark, f"{out_dir}/store").current().select(*before[0].__fields__)
    assert replaced and sorted(after.collect()) == sorted(before)


def test_backfill_restart_gives_the_same_history(spark, out_dir):
    folder = tables_dir("sf0.001")
    ev, meta, rates = tables.read_client_events(spark, folder), tables.read_post_metadata(spark, folder), tables.read_rate_card(spark, folder)
    full = history.roi_backfill(spark, ev, meta, rates, f"{out_dir}/full", runs_per_job=30).collect()
    store = f"{out_dir}/restarted"
    history.roi_backfill(spark, ev, meta, rates, store, last=dt.datetime(2026, 11, 20, tzinfo=UTC), runs_per_job=7)
    assert history.RoiHistory(spark, store).last_completed() == dt.datetime(2026, 11, 20, tzinfo=UTC)
    resumed = history.roi_backfill(spark, ev, meta, rates, store, runs_per_job=9).collect()
    assert sorted(full) == sorted(resumed)


def test_backfill_rows_match_a_single_run(spark, out_dir):
    folder = tables_dir("sf0.001")
    ev, meta, rates = tables.read_client_events(spark, folder), tables.read_post_metadata(spark, folder), tables.read_rate_card(spark, folder)
    out = history.roi_backfill(spark, ev, meta, rates, f"{out_dir}/b")
    run = dt.datetime(2026, 12, 1, tzinfo=UTC)
    day = "2026-11-17"
    seen = ev.where(ev.received_at < run)
    direct = roi.content_roi(seen, meta, rates, as_of=run, sort=False).where(f"dt_event = '{day}'")
    assert sorted(out.where(f"dt_event = '{day}'").collect()) == sorted(direct.select(*out.columns).collect())


def test_merge_is_idempotent_and_ingest_law_holds(spark, out_dir):
    folder = tables_dir("sf0.01")
    snapshot, updates = tables.read_post_metadata(spark, folder), tables.read_post_updates(spark, folder)
    once = ingest.merge_post_metadata(snapshot, updates)
    twice = ingest.merge_post_metadata(once, updates)
    assert sorted(once.collect()) == sorted(twice.collect())
    shuffled = ingest.merge_post_metadata(snapshot, updates.orderBy("update_id", ascending=False).repartition(5))
    assert sorted(once.collect()) == sorted(shuffled.collect())

    events = tables.read_client_events(spark, folder)
    landed = ingest.ingest_client_events(spark, events, f"{out_dir}/land")
    quarantined = spark.read.parquet(f"{out_dir}/land/quarantine")
    assert landed.select("event_id").distinct().count() == landed.count()
    assert landed.count() + quarantined.select("event_id").distinct().count() == events.select("event_id").distinct().count()
    first_rows = sorted(landed.collect())
    rerun = ingest.ingest_client_events(spark, events, f"{out_dir}/land")
    assert sorted(rerun.collect()) == first_rows
