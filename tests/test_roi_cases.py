import datetime as dt

import pytest

from colophon.operators.enrich import DuplicateKeyError
from colophon.plans import roi, traffic
from tests.builders import event, events_df, post, posts_df, rates_df, ts

AS_OF = ts(2027, 1, 5)


def test_dictionary_miss_is_dropped_or_kept_as_homepage(spark):
    events = events_df(spark, [event(wp_post_id=1), event(event_id=2, wp_post_id=2)])
    meta = posts_df(spark, [post(wp_post_id=1)])
    plain = roi.content_roi(events, meta, rates_df(spark), as_of=AS_OF).collect()
    assert [r["wp_post_id"] for r in plain] == [1]
    kept = {r["wp_post_id"]: r for r in roi.content_roi(events, meta, rates_df(spark), as_of=AS_OF, keep_unmatched=True).collect()}
    assert set(kept) == {1, 2}
    assert kept[2]["website_category"] == "homepage" and kept[2]["article_title"] is None
    assert kept[1]["website_category"] == "food"


def test_excluded_and_null_post_types_are_dropped_even_when_keeping_unmatched(spark):
    events = events_df(spark, [event(wp_post_id=1), event(event_id=2, wp_post_id=2)])
    meta = posts_df(spark, [post(wp_post_id=1, post_type="hub-page"), post(wp_post_id=2, post_type=None)])
    assert roi.content_roi(events, meta, rates_df(spark), as_of=AS_OF, keep_unmatched=True).count() == 0


def test_repeated_dictionary_key_is_an_error(spark):
    events = events_df(spark, [event()])
    meta = posts_df(spark, [post(), post(title="Other")])
    with pytest.raises(DuplicateKeyError):
        roi.content_roi(events, meta, rates_df(spark), as_of=AS_OF)


def test_pageview_definitions_stay_apart(spark):
    rows = [
        event(event_id=1, type="ad_impression", page_view_id="pv9", revenue=0.0),
        event(event_id=2, type="ad_impression", page_view_id="pv9", revenue=0.0),
    ]
    events = events_df(spark, rows)
    out = roi.content_roi(events, posts_df(spark, [post()]), rates_df(spark), as_of=AS_OF).first()
    assert out["total_pageviews"] == 1
    daily = traffic.daily_traffic(events, dt.date(2027, 1, 1), dt.date(2027, 1, 5)).first()
    assert daily["page_views"] == 0


def test_revenue_of_any_sign_and_blended_revenue(spark):
    rows = [
        event(event_id=1, type="ad_impression", revenue=2.0),
        event(event_id=2, type="ad_impression", revenue=0.0),
        event(event_id=3, type="ad_impression", revenue=-1.0),
        event(event_id=4, type="ad_click", revenue=3.0),
    ]
    out = roi.content_roi(events_df(spark, rows), posts_df(spark, [post()]), rates_df(spark), as_of=AS_OF).first()
    assert (out["total_ad_impressions"], out["ad_impressions_with_revenue"], out["total_revenue"]) == (3, 1, 4.0)
    assert out["total_revenue_blended_ecpm"] == pytest.approx(0.005)


def test_only_page_impressions_give_zero_revenue_and_sites_without_rate_zero_ecpm(spark):
    events = events_df(spark, [event(property_name="site_f")])
    out = roi.content_roi(events, posts_df(spark, [post(property_name="site_f")]), rates_df(spark), as_of=AS_OF).first()
    assert out["total_revenue"] == 0.0 and out["blended_eCPM"] == 0.0


def test_window_is_rolling_with_no_upper_bound(spark):
    start = AS_OF - dt.timedelta(days=14)
    rows = [
        event(event_id=1, timestamp=start, page_view_id="a"),
        event(event_id=2, timestamp=start - dt.timedelta(microseconds=1), page_view_id="b"),
        event(event_id=3, timestamp=AS_OF + dt.timedelta(days=2), page_view_id="c"),
    ]
    out = roi.content_roi(events_df(spark, rows), posts_df(spark, [post()]), rates_df(spark), as_of=AS_OF).collect()
    assert sorted(r["dt_event"] for r in out) == ["2026-12-22", "2027-01-07"]


def test_ratios_are_null_on_zero_divisors(spark):
    events = events_df(spark, [event(session_id=None, page_view_id=None, type="ad_impression", revenue=1.0)])
    out = roi.content_roi(events, posts_df(spark, [post()]), rates_df(spark), as_of=AS_OF).first()
    assert out["monetizable_imp_per_pv"] is None and out["pageviews_per_visit"] is None


def test_events_count_for_the_version_in_force_without_lists_of_versions(spark):
    hour = lambda h: ts(2027, 1, 3, h)
    periods = [(1, hour(4), hour(8)), (1, hour(8), hour(12)), (1, hour(16), None), (2, hour(4), hour(8))]  # article 1 was deleted from 12 to 16
    metadata = posts_df(spark, [post(wp_post_id=p, title=f"from {start.hour}", modified_at=start) for p, start, _ in periods])
    ends = spark.createDataFrame(periods, "wp_post_id long, valid_from timestamp, valid_to timestamp")
    versions = metadata.withColumnRenamed("modified_at", "valid_from").join(ends, ["wp_post_id", "valid_from"])
    events = [event(event_id=h, wp_post_id=p, timestamp=hour(h), page_view_id=f"p{h}", session_id=f"s{h}") for p in (1, 2) for h in range(24)]
    found = roi.roi_by_metadata_version(events_df(spark, events), versions)
    assert {(r.wp_post_id, r.article_title): (r.pageviews, r.sessions) for r in found.collect()} == {
        (1, "from 4"): (8, 8), (1, "from 8"): (4, 4), (1, "from 16"): (8, 8), (2, "from 4"): (8, 8),
    }
    assert "collect_list" not in found._jdf.queryExecution().executedPlan().toString()


def test_result_does_not_depend_on_partitioning(spark):
    from tests.conftest import tables_dir
    from colophon.sources import tables

    folder = tables_dir("sf0.001")
    ev = tables.read_client_events(spark, folder)
    meta, rates = tables.read_post_metadata(spark, folder), tables.read_rate_card(spark, folder)
    a = roi.content_roi(ev, meta, rates).collect()
    b = roi.content_roi(ev.repartition(13), meta.repartition(3), rates).collect()
    assert a == b


def test_enrichment_adds_no_rows_and_paid_never_exceeds_impressions(spark):
    from tests.conftest import tables_dir
    from colophon.sources import tables
    from pyspark.sql import functions as F

    folder = tables_dir("sf0.01")
    out = roi.content_roi_job(spark, folder)
    assert out.where(F.col("ad_impressions_with_revenue") > F.col("total_ad_impressions")).count() == 0
    keys = out.select("property_name", "wp_post_id", "dt_event")
    assert keys.distinct().count() == keys.count()
    kept = roi.content_roi_keep_unmatched_job(spark, folder)
    assert out.exceptAll(kept).count() == 0
    extra = kept.exceptAll(out)
    assert extra.count() > 0
    assert extra.join(tables.read_post_metadata(spark, folder), ["property_name", "wp_post_id"], "left_semi").count() == 0
