import datetime as dt

from colophon import schemas
from colophon.plans import engagement, trends
from tests.builders import event, events_df, hit, hits_df, ts


def test_page_views_without_engagement_keep_counts_and_null_times(spark):
    hits = hits_df(spark, [hit("page_view", [("ga_session_id", 1)]), hit("session_start", [("ga_session_id", 1)])])
    row = engagement.engagement_summary(hits, "20270103", "20270103").first()
    assert (row["pageviews"], row["total_sessions"], row["pageviews_per_session"]) == (1, 1, 1.0)
    assert row["total_engaged_minutes"] is None and row["avg_engagement_time_per_session_sec"] is None


def test_two_session_definitions(spark):
    hits = hits_df(spark, [
        hit("user_engagement", [("ga_session_id", 7), ("engagement_time_msec", 60000)], user="u1"),
        hit("user_engagement", [("ga_session_id", 7), ("engagement_time_msec", 60000)], user="u2"),
        hit("session_start", [], user="u3"),
        hit("session_start", [("ga_session_id", 7)], user="u1"),
    ])
    row = engagement.engagement_summary(hits, "20270103", "20270103").first()
    assert row["avg_engagement_time_per_session_sec"] == 120.0
    assert row["avg_engagement_time_per_user_sec"] == 60.0
    assert row["total_sessions"] == 1
    assert row["total_engaged_minutes"] == 2.0


def test_summary_rounds_engaged_minutes_half_to_even(spark):
    def summary(ms):
        events = events_df(spark, [event(timestamp=ts(2027, 1, 1, 15))])
        hits = hits_df(spark, [hit("user_engagement", [("ga_session_id", 1), ("engagement_time_msec", ms)], shard="20270101")])
        return trends.weekly_summary(events, hits, dt.date(2027, 1, 3)).first()["total_engaged_minutes"]

    assert summary(150000) == 2
    assert summary(210000) == 4


def test_only_shards_in_range_are_read(spark):
    hits = hits_df(spark, [hit("page_view", shard="20270102"), hit("page_view", shard="20270104")])
    assert engagement.engagement_summary(hits, "20270101", "20270103").first()["pageviews"] == 1
    plan = engagement.engagement_summary(hits, "20270101", "20270103")._jdf.queryExecution().optimizedPlan().toString()
    assert "20270101" in plan and "20270103" in plan


def test_repeated_keys_report_and_flatten(spark):
    hits = hits_df(spark, [
        hit("page_view", [("debug_mode", 1), ("debug_mode", 1), ("debug_mode", 1), ("page_location", "https://h/x")]),
        hit("page_view", [("debug_mode", 1), ("debug_mode", 1)]),
        hit("page_view", [("debug_mode", 1)]),
    ])
    row = engagement.repeated_param_keys(hits).first()
    assert (row["key"], row["hits"], row["max_occurrences"]) == ("debug_mode", 2, 3)
    flat = engagement.flatten_engagement_events(hits).collect()
    assert flat[0]["page_location"] == "https://h/x" and flat[1]["page_location"] is None


def test_quantiles_are_values_of_the_group_within_rank_tolerance(spark):
    import math

    values = list(range(0, 5000, 7)) + [0] * 50
    hits = hits_df(spark, [hit("user_engagement", [("engagement_time_msec", v)]) for v in values])
    row = engagement.engagement_time_quantiles(hits).first()
    ordered = sorted(values)
    n = len(ordered)
    assert row["n"] == n
    for q, col in ((0.5, "p50_msec"), (0.9, "p90_msec")):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row[col]]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
    assert row["p50_msec"] <= row["p90_msec"]


def test_composite_session_key_option(spark):
    hits = hits_df(spark, [
        hit("user_engagement", [("ga_session_id", 7), ("engagement_time_msec", 60000)], user="u1"),
        hit("user_engagement", [("ga_session_id", 7), ("engagement_time_msec", 60000)], user="u2"),
    ])
    row = engagement.engagement_summary(hits, "20270103", "20270103", per_session_key="composite").first()
    assert row["avg_engagement_time_per_session_sec"] == 60.0


def test_suffix_shard_folders_in_range_only(spark, out_dir):
    for shard in ("20270101", "20270102", "20270105"):
        hits_df(spark, [hit("page_view", shard=shard)]).drop("event_date").write.parquet(f"{out_dir}/events_{shard}")
    from colophon.sources.tables import read_suffix_shards

    df = read_suffix_shards(spark, f"{out_dir}/events_", "20270101", "20270103")
    assert sorted(r["event_date"] for r in df.collect()) == ["20270101", "20270102"]
    assert df.columns == [f.name for f in hits_df(spark, []).schema.fields]


def test_weekly_summary_can_label_engaged_minutes_from_history(spark):
    events = events_df(spark, [event(timestamp=ts(2027, 1, 1, 15))])
    hits = hits_df(spark, [
        hit("user_engagement", [("ga_session_id", 1), ("engagement_time_msec", 60000)], shard="20261221"),
        hit("user_engagement", [("ga_session_id", 1), ("engagement_time_msec", 90000)], shard="20270101"),
    ])
    constant = trends.weekly_summary(events, hits, dt.date(2027, 1, 3)).first()
    learned = trends.weekly_summary(events, hits, dt.date(2027, 1, 3), engaged_minutes_trend="baseline").first()
    assert constant["engaged_minutes_trend"] == "high" and learned["engaged_minutes_trend"] == "high"
    lower = hits_df(spark, [
        hit("user_engagement", [("ga_session_id", 1), ("engagement_time_msec", 90000)], shard="20261221"),
        hit("user_engagement", [("ga_session_id", 1), ("engagement_time_msec", 60000)], shard="20270101"),
    ])
    assert trends.weekly_summary(events, lower, dt.date(2027, 1, 3), engaged_minutes_trend="baseline").first()["engaged_minutes_trend"] == "low"


def _made_up_hits(spark, dates):
    # Made-up hits that differ in their shard date only.
    rows = [(d, i, "page_view", [], "1.2", "site_a", ("desktop", None, None)) for i, d in enumerate(dates)]
    return spark.createDataFrame(rows, schemas.ENGAGEMENT_EVENTS)


def test_shard_landing_quarantines_every_malformed_date_and_keeps_runs_apart(spark, out_dir):
    hits = _made_up_hits(spark, ["20261228", "20261229", "2026-12-30", "bad", "", "20261341", None])
    first = engagement.ingest_engagement_shards(spark, hits, out_dir, "20261228", "20261228")
    second = engagement.ingest_engagement_shards(spark, hits, out_dir, "20261229", "20261229")
    assert [r.event_date for r in first.collect()] == ["20261228"]
    assert [r.event_date for r in second.collect()] == ["20261229"]
    for run in ("20261228-20261228", "20261229-20261229"):
        assert spark.read.parquet(f"{out_dir}/quarantine/{run}").count() == 5
