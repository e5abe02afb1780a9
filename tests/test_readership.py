"""Readerships, campaigns and the publishing jobs on small hand-built tables (all values made up)."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from colophon.plans import exports, ingest, publishing, readership
from colophon.sinks.csv import read_csv_text
from colophon.sources import tables
from tests.builders import event, events_df, post, posts_df, rates_df, ts
from tests.conftest import tables_dir


def test_a_reader_of_many_articles_is_cut_into_blocks(spark):
    rng = random.Random(2)
    read = {f"u{u}": set(rng.sample(range(1, 60), rng.choice([1, 4, 50]))) for u in range(12)}
    rows = [("site_a", p, u) for u, posts in read.items() for p in posts]
    readers = spark.createDataFrame(rows, "property_name string, wp_post_id long, user_id string")
    expected = {}
    for posts in read.values():
        for pair in itertools.combinations(sorted(posts), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for block in (7, 1000):
        got = {(r.post_a, r.post_b): r.shared_readers for r in readership.shared_readers(readers, block).collect()}
        assert got == expected


def test_similarity_is_the_same_in_both_directions(spark):
    found = readership.related_posts_job(spark, tables_dir("sf0.001"), k=1000)
    pairs = {(r.property_name, r.wp_post_id, r.related_post_id): (r.similarity, r.shared_readers) for r in found.collect()}
    assert pairs and all(pairs[site, b, a] == value for (site, a, b), value in pairs.items())


@pytest.mark.parametrize("url, expected", [
    ("https://h/a?utm_source=News&utm_medium=mail&utm_campaign=x%20y#utm_source=no", ("News", "mail", "x%20y")),
    ("https://h/a?b=1&utm_source=&utm_source=second&xutm_medium=m", (None, None, None)),
    ("https://h/a#?utm_source=a", (None, None, None)),
    ("https://h/?q=?&utm_source=a=b?c", ("a=b?c", None, None)),
    ("https://h/a", (None, None, None)),
])
def test_campaign_of_a_landing_page(spark, url, expected):
    rows = [
        event(event_id=2, url=url, timestamp=ts(2027, 1, 3, 1)),
        event(event_id=3, url="https://h/b?utm_source=later", timestamp=ts(2027, 1, 3, 1), type="ad_click", revenue=0.25),
        event(event_id=1, url="", timestamp=ts(2027, 1, 3, 0)),
    ]
    (found,) = readership.campaign_revenue(events_df(spark, rows)).collect()
    assert tuple(found) == ("site_a", *expected, 1, 2, 0.25)


def test_sessions_of_campaigns_add_up_to_visits(spark):
    folder = tables_dir("sf0.01")
    found = readership.campaign_revenue_job(spark, folder).groupBy("property_name").agg(F.sum("sessions").alias("n"))
    human = tables.read_client_events(spark, folder).where("not is_bot and property_name rlike '^site_[a-h]$'")
    visits = human.groupBy("property_name").agg(F.count_distinct("session_id").alias("n"))
    assert sorted(found.collect()) == sorted(visits.collect())


def test_reloads_lead_to_themselves_and_visits_end(spark):
    at = lambda minute: ts(2027, 1, 3, 12, minute)
    rows = [event(event_id=i, wp_post_id=p, timestamp=at(m)) for i, p, m in ((1, 0, 0), (2, 5, 1), (3, 5, 2), (5, 7, 3), (4, 6, 3))]
    found = {(r.from_post_id, r.to_post_id): (r.moves, r.share) for r in readership.next_page_flows(events_df(spark, rows + rows[1:3])).collect()}
    assert found == {(0, 5): (1, 1.0), (5, 5): (1, 0.5), (5, 6): (1, 0.5), (6, 7): (1, 1.0), (7, None): (1, 1.0)}
    plan = readership.next_page_flows(events_df(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(property_name") == 3  # by visit, by flow, by page left


def test_current_versions_are_the_merged_dictionary_and_periods_meet(spark):
    folder = tables_dir("sf0.01")
    snapshot, updates = tables.read_post_metadata(spark, folder), tables.read_post_updates(spark, folder)
    versions = ingest.post_metadata_history(snapshot, updates.union(updates).orderBy(F.rand(1)))
    merged = ingest.merge_post_metadata(snapshot, updates)
    current = versions.where("is_current").withColumnRenamed("valid_from", "modified_at").select(*merged.columns)
    assert sorted(current.collect(), key=str) == sorted(merged.collect(), key=str)
    by_key = {}
    for r in versions.select("property_name", "wp_post_id", "valid_from", "valid_to").collect():
        by_key.setdefault(r[:2], []).append(r[2:])
    for periods in by_key.values():
        periods.sort()
        assert all(start < end <= following for (start, end), (following, _) in zip(periods, periods[1:]))


def test_nightly_run_again_leaves_the_same_tables(spark, out_dir):
    good = [event(event_id=i, user_id=f"u{i}", wp_post_id=1 + i % 3, timestamp=ts(2027, 1, 1 + i % 3), type="ad_impression", revenue=0.5) for i in range(12)]
    bad = [event(event_id=90, property_name="Site_A"), event(event_id=91, type="scroll")]
    events = events_df(spark, good + bad + good[:5])
    snapshot = posts_df(spark, [post(wp_post_id=1), post(wp_post_id=2)])
    change = lambda uid, op, wid: (uid, "site_a", wid, op, ts(2027, 1, 2), *([None] * 7 if op == "delete" else post()[2:9]))
    names = ["update_id", "property_name", "wp_post_id", "op", "modified_at", *ingest.POST_VALUE_COLUMNS]
    types = dict(snapshot.dtypes) | {"update_id": "bigint", "op": "string"}
    updates = spark.createDataFrame([change(1, "delete", 2), change(2, "upsert", 3)], ", ".join(f"{n} {types[n]}" for n in names))

    def run(rows):
        returned = publishing.nightly_roi_run(spark, rows, snapshot, updates, rates_df(spark), out_dir)
        written = [spark.read.parquet(f"{out_dir}/{t}") for t in ("landing/client_events", "landing/quarantine", "dictionary/post_metadata.parquet")]
        names = [f"archive/{exports.archive_name(exports.DEFAULT_AS_OF)}", f"archive/{exports.LATEST_NAME}", f"consumer/{exports.CONSUMER_NAME}"]
        copies = [read_csv_text(spark, f"{out_dir}/{n}", returned.columns) for n in names]
        return returned.collect(), [sorted(map(str, t.collect())) for t in written + copies]

    rows, tables_written = run(events)
    assert {r.wp_post_id for r in rows} == {1, 3} and sum(r.total_ad_impressions for r in rows) == 8
    assert len(tables_written[0]) == 12 and len(tables_written[1]) == 2
    assert tables_written[3] == tables_written[4] == tables_written[5] and len(tables_written[3]) == len(rows)
    assert run(events.orderBy(F.desc("event_id"))) == (rows, tables_written)


def test_repaired_events_land_and_correct_their_rows(spark, out_dir):
    ad = lambda i, **kw: event(event_id=i, user_id=f"u{i}", page_view_id=f"p{i}", type="ad_impression", revenue=0.5, **kw)
    rows = [
        ad(1), ad(2, property_name=" Site_A "), ad(3, property_name="SITE_A", wp_post_id=2), ad(4, wp_post_id=3), ad(5, timestamp=ts(2026, 1, 1)),
        event(event_id=6, property_name="Site_A", type="scroll"), ad(7, property_name="elsewhere"), ad(8, property_name="Site_A", is_bot=True, wp_post_id=3),
    ]
    metadata = posts_df(spark, [post(wp_post_id=i) for i in (1, 2, 3)])

    def run(given):
        found = publishing.replay_quarantined_events(spark, events_df(spark, given), metadata, rates_df(spark), out_dir)
        written = [spark.read.parquet(f"{out_dir}/{t}") for t in ("landing/client_events", "landing/quarantine", "roi")]
        return sorted(map(tuple, found.collect())), [sorted(map(str, t.collect())) for t in written], [t.toPandas() for t in written]

    found, written, (landed, quarantined, roi) = run(rows)
    day = "2027-01-03"
    assert found == [("site_a", 1, day, 0.5, 1.0, 1, 2, 1, 2), ("site_a", 2, day, None, 0.5, None, 1, None, 1)]
    assert sorted(landed.event_id) == [1, 2, 3, 4, 5, 8] and set(landed.property_name) == {"site_a"}
    assert sorted(zip(quarantined.event_id, quarantined.property_name, quarantined.reason)) == [(6, "Site_A", "unknown site"), (7, "elsewhere", "unknown site")]
    assert sorted(roi.total_revenue) == [0.5, 0.5, 0.5, 1.0]
    assert run(rows[::-1] + rows[:3])[:2] == (found, written)
    publishing.repair_quarantine(spark, f"{out_dir}/landing")
    assert spark.read.parquet(f"{out_dir}/landing/client_events").count() == 6


def test_landing_moves_the_events_once_and_keeps_one_row_of_disagreeing_copies(spark, out_dir):
    days = [ts(2027, 1, 1 + i % 3, 12) for i in range(30)]
    events = events_df(spark, [event(event_id=i // 2, timestamp=days[i]) for i in range(30)] + [event(event_id=99)] * 3)
    landed = ingest.ingest_client_events(spark, events, out_dir)
    assert sorted((r.event_id, r.timestamp.day) for r in landed.collect()) == [(i, min(days[2 * i:2 * i + 2]).day) for i in range(15)] + [(99, 3)]
    plan = ingest.one_row_per_event(ingest.split_events(events)[0])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Exchange ") == 1


def test_restatements_name_late_events_only(spark):
    late, seen = ts(2026, 12, 30), ts(2026, 12, 25)
    rows = [
        event(event_id=1, wp_post_id=1, timestamp=seen), event(event_id=2, wp_post_id=2, timestamp=seen),
        event(event_id=3, wp_post_id=2, timestamp=seen, received_at=late, type="ad_impression", revenue=0.5),
        event(event_id=4, wp_post_id=3, timestamp=seen, received_at=late),
        event(event_id=5, wp_post_id=1, timestamp=ts(2026, 12, 29), received_at=late),
        event(event_id=6, wp_post_id=1, timestamp=seen, received_at=ts(2027, 1, 6)),
    ]
    metadata = posts_df(spark, [post(wp_post_id=i) for i in (1, 2, 3)])
    found = {r.wp_post_id: tuple(r)[2:] for r in publishing.roi_restatements(events_df(spark, rows), metadata).collect()}
    assert found == {
        2: ("2026-12-25", "changed", 0.0, 0.5, 0, 1, 1, 1),
        3: ("2026-12-25", "added", None, 0.0, None, 0, None, 1),
    }
    with pytest.raises(ValueError):
        publishing.roi_restatements(events_df(spark, rows), metadata, earlier=publishing.DEFAULT_AS_OF)
    plan = publishing.roi_restatements_job(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [event_id") == 1
