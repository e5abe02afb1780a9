import datetime as dt

from colophon.plans import traffic, trends
from tests.builders import event, events_df, hits_df, post, posts_df, ts


def test_session_range_needs_both_event_and_session_inside(spark):
    start, end = dt.date(2024, 1, 10), dt.date(2024, 1, 12)
    rows = [
        event(event_id=1, timestamp=ts(2024, 1, 10, 12), session_start=ts(2024, 1, 10, 11)),
        event(event_id=2, timestamp=ts(2024, 1, 10, 12), session_start=ts(2024, 1, 9, 23), session_id="s2"),
        event(event_id=3, timestamp=ts(2024, 1, 12, 5), session_start=ts(2024, 1, 11, 23), session_id="s3"),
    ]
    out = traffic.daily_traffic(events_df(spark, rows), start, end).collect()
    assert [(r["day"], r["page_views"], r["sessions"]) for r in out] == [(dt.date(2024, 1, 10), 1, 1)]


def test_days_are_toronto_days_of_session_start(spark):
    rows = [
        event(event_id=1, timestamp=ts(2024, 1, 8, 5), session_start=ts(2024, 1, 8, 4, 30)),
        event(event_id=2, timestamp=ts(2024, 7, 8, 5), session_start=ts(2024, 7, 8, 4, 30), session_id="s2"),
    ]
    out = traffic.daily_traffic(events_df(spark, rows), dt.date(2024, 1, 1), dt.date(2024, 8, 1)).collect()
    assert [r["day"] for r in out] == [dt.date(2024, 1, 7), dt.date(2024, 7, 8)]


def test_no_sessions_gives_null_daily_ratio_and_zero_weekly_ratio(spark):
    rows = [event(event_id=1, timestamp=ts(2027, 1, 1, 12), session_id=None)]
    events = events_df(spark, rows)
    daily = traffic.daily_traffic(events, dt.date(2026, 12, 20), dt.date(2027, 1, 4)).first()
    assert daily["pps"] is None
    weekly = trends.weekly_summary(events, events.sparkSession.createDataFrame([], "event_date string, event_timestamp long, event_name string, event_params array<struct<key:string,value:struct<string_value:string,int_value:bigint,float_value:double,double_value:double>>>, user_pseudo_id string, property_name string, device struct<category:string,operating_system:string,language:string>"), dt.date(2027, 1, 3)).first()
    assert weekly["latest_pps"] == 0.0 and weekly["total_engaged_minutes"] is None


def test_weekly_baseline_skips_empty_weeks_and_missing_week_fails_period_check(spark):
    def day_rows(day, n, first_id):
        return [event(event_id=first_id + i, timestamp=ts(day.year, day.month, day.day, 15), session_id=f"s{first_id}",
                      page_view_id=f"p{first_id + i}") for i in range(n)]

    week_end = dt.date(2027, 1, 3)
    rows = day_rows(week_end - dt.timedelta(days=21), 100, 0) + day_rows(week_end - dt.timedelta(days=7), 200, 1000) + day_rows(week_end, 180, 5000)
    events = events_df(spark, rows)
    hist = {r["week_start"]: r for r in trends.weekly_trend_history(events).collect()}
    latest = hist[dt.date(2026, 12, 28)]
    assert (latest["baseline_pageviews"], latest["baseline_weeks"], latest["pv_percent_change"], latest["pv_trend"]) == (150.0, 2, 20.0, "high")
    first = hist[dt.date(2026, 12, 7)]
    assert (first["pv_percent_change"], first["pv_trend"], first["baseline_weeks"]) == (0.0, "normal", 0)
    checks = {r["subject"]: r["passed"] for r in trends.period_check(trends.weekly_summary(events, hits_df(spark, []), week_end)).collect()}
    assert checks["site_a"] is True and checks["site_b"] is False


def test_repeated_autumn_hour_is_one_group(spark):
    rows = [event(event_id=1, timestamp=ts(2026, 11, 1, 5, 30)), event(event_id=2, timestamp=ts(2026, 11, 1, 6, 30))]
    out = traffic.traffic_by_hour(events_df(spark, rows)).collect()
    assert [(r["local_date"], r["local_hour"], r["events"]) for r in out] == [(dt.date(2026, 11, 1), 1, 2)]


def test_top_posts_keep_k_per_site_with_ties_by_id(spark):
    rows = []
    for post_id in range(1, 15):
        for i in range(3 if post_id in (5, 9) else 1):
            rows.append(event(event_id=post_id * 10 + i, wp_post_id=post_id, timestamp=ts(2026, 12, 29, 15)))
    meta = spark.createDataFrame([], "property_name string, wp_post_id long, post_type string, published_at timestamp, author_display_name string, title string, lexeme_count long, sentiment float, permalink string, modified_at timestamp")
    out = traffic.top_posts_by_pageviews(events_df(spark, rows), meta, dt.date(2026, 12, 28)).orderBy("rank").collect()
    assert [r["wp_post_id"] for r in out] == [5, 9, 1, 2, 3, 4, 6, 7, 8, 10]


def test_first_seen_merges_the_dictionary_copies_with_the_events(spark):
    rows = [event(event_id=i, user_id=f"u{i}", timestamp=ts(2026, 12, 31, i)) for i in range(20)] + [event(event_id=20, timestamp=ts(2027, 1, 2))]
    found = traffic.post_first_seen(events_df(spark, rows), posts_df(spark, [post(), post(wp_post_id=2)]))
    assert [tuple(r)[4:] for r in found.collect()] == [(-24.0, 20)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
