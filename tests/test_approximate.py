from pyspark.sql import functions as F

from colophon.plans import exploration, roi, traffic
from colophon.sources import tables
from tests.conftest import tables_dir


def _within(approx, exact):
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


def test_sketched_daily_users_within_bounds(spark):
    events = tables.read_client_events(spark, tables_dir("sf0.1"))
    approx = traffic.approx_daily_users(events)
    exact = traffic.user_activity_daily(events).select("property_name", "day", "users", F.col("page_views").alias("pv"))
    rows = approx.join(exact, ["property_name", "day"]).collect()
    assert rows and all(_within(r["users_approx"], r["users"]) and r["page_views"] == r["pv"] for r in rows)


def test_sketched_roi_audience_within_bounds(spark):
    folder = tables_dir("sf0.1")
    args = (tables.read_client_events(spark, folder), tables.read_post_metadata(spark, folder), tables.read_rate_card(spark, folder))
    approx = roi.approx_post_day_audience(*args)
    exact = roi.content_roi(*args, sort=False).select(
        "property_name", "wp_post_id", "dt_event",
        *[F.col(c).alias(f"x_{c}") for c in ("total_users", "total_pageviews", "total_sessions", "total_revenue")],
    )
    rows = approx.join(exact, ["property_name", "wp_post_id", "dt_event"]).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        for c in ("total_users", "total_pageviews", "total_sessions"):
            assert _within(r[c], r[f"x_{c}"])
        assert r["total_revenue"] == r["x_total_revenue"]


def test_heavy_hitters_cover_one_percent_and_exclude_half_percent(spark):
    events = tables.read_client_events(spark, tables_dir("sf0.01"))
    out = traffic.approx_top_posts(events).collect()
    human = traffic.human_events(events).where((F.col("type") == "page_impression") & (F.col("wp_post_id") != 0))
    counts = human.groupBy("property_name", "wp_post_id").count()
    totals = {r["property_name"]: r["count"] for r in human.groupBy("property_name").count().collect()}
    found = {(r["property_name"], r["wp_post_id"]) for r in out}
    for r in counts.collect():
        n = totals[r["property_name"]]
        if r["count"] >= 0.01 * n:
            assert (r["property_name"], r["wp_post_id"]) in found
        if r["count"] < 0.005 * n:
            assert (r["property_name"], r["wp_post_id"]) not in found


def test_sample_size_bounds_and_reproducibility(spark):
    events = tables.read_client_events(spark, tables_dir("sf0.1"))
    a = exploration.stratified_event_sample(events, 0.01, seed=7)
    b = exploration.stratified_event_sample(events, 0.01, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r["property_name"]: r["count"] for r in a.groupBy("property_name").count().collect()}
    for r in events.groupBy("property_name").count().collect():
        expected = 0.01 * r["count"]
        assert abs(sizes.get(r["property_name"], 0) - expected) <= 4 * expected ** 0.5 + 5


def test_preview_rows_come_from_the_table(spark):
    events = tables.read_client_events(spark, tables_dir("sf0.001"))
    preview = exploration.preview_events(events)
    assert preview.count() == 100
    assert preview.exceptAll(events).count() == 0


def test_event_sample_does_not_depend_on_how_files_are_split(spark):
    events = lambda: tables.read_client_events(spark, tables_dir("sf0.01"))
    ids = lambda: sorted(r.event_id for r in exploration.stratified_event_sample(events(), 0.01, seed=7).select("event_id").collect())
    whole = ids()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert ids() == whole and whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
