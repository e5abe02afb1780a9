"""Model jobs on made-up visitors whose behaviour does separate bots from people."""

import datetime as dt
import random

from pyspark.sql import functions as F

from colophon.models import bots, revenue, traffic
from colophon.sources import tables
from tests.builders import event, events_df, post, posts_df, ts
from tests.conftest import tables_dir


def _made_up_traffic(spark, visitors=400, seed=3):
    rng = random.Random(seed)
    rows, eid = [], 0
    for v in range(visitors):
        bot = v % 5 == 0
        flag = None if v % 17 == 0 else bot
        n = rng.randint(40, 80) if bot else rng.randint(2, 12)
        for i in range(n):
            eid += 1
            hour = rng.randint(0, 5) if bot else rng.randint(8, 22)
            kind = "page_impression" if bot or i % 3 == 0 else rng.choice(["ad_impression", "ad_click", "ad_impression"])
            rows.append(event(event_id=eid, user_id=f"v{v}", session_id=f"v{v}s{i % (1 if bot else 3)}",
                              page_view_id=f"p{eid}", type=kind, is_bot=flag,
                              timestamp=ts(2026, 12, 1 + rng.randint(0, 20), hour, rng.randint(0, 59)),
                              url="" if bot and i % 4 == 0 else "https://h/x"))
    return events_df(spark, rows)


def test_bot_classifier_separates_held_out_visitors(spark):
    audit = _made_up_traffic(spark)
    unseen = _made_up_traffic(spark, visitors=50, seed=4).withColumn("user_id", F.concat(F.lit("new-"), "user_id"))
    scored = bots.bot_traffic_classifier(audit, unseen)
    found = {r["user_id"]: r for r in scored.collect()}
    assert len(found) == 450 and bots.held_out_auc(scored) > 0.95
    assert all(r["known_bot"] is None and not r["held_out"] for user, r in found.items() if user.startswith("new-"))
    assert all(r["held_out"] == (r["known_bot"] is not None and user[-1] in "0123") for user, r in found.items())
    # Nobody has flagged these visitors, but they behave like bots.
    hidden = {f"v{v}" for v in range(400) if v % 17 == 0 and v % 5 == 0} | {f"new-v{v}" for v in range(0, 50, 5)}
    assert hidden <= {user for user, r in found.items() if r["predicted_bot"]}


def test_flags_of_held_out_visitors_and_of_events_change_no_score(spark):
    audit, events = _made_up_traffic(spark, visitors=120), _made_up_traffic(spark, visitors=20, seed=9).withColumn("user_id", F.concat(F.lit("e"), "user_id"))
    scores = lambda a, e: {r["user_id"]: round(r["bot_score"], 9) for r in bots.bot_traffic_classifier(a, e).collect()}
    held_out = F.right("user_id", F.lit(1)).isin("0", "1", "2", "3")
    turned = audit.withColumn("is_bot", F.when(held_out, ~F.col("is_bot")).otherwise(F.col("is_bot")))
    assert scores(audit, events) == scores(turned, events.withColumn("is_bot", F.lit(True)))


def test_traffic_model_flags_a_spike(spark):
    rows, eid = [], 0
    start = dt.date(2026, 10, 5)
    for d in range(70):
        day = start + dt.timedelta(days=d)
        n = 20 + (6 if day.weekday() >= 5 else 0) + (80 if d == 60 else 0)
        for i in range(n):
            eid += 1
            rows.append(event(event_id=eid, session_id=f"s{eid}", timestamp=ts(day.year, day.month, day.day, 17)))
    out = {r["day"]: r for r in traffic.traffic_anomaly_model(events_df(spark, rows)).collect()}
    assert out[start + dt.timedelta(days=60)]["trend"] == "high"
    normal = sum(1 for r in out.values() if r["trend"] == "normal")
    assert normal >= 60
    assert all(r["lower_page_views"] <= r["expected_page_views"] <= r["upper_page_views"] for r in out.values())


def test_forecast_beats_recent_revenue_and_sees_no_future(spark):
    folder, as_of = tables_dir("sf0.01"), revenue.DEFAULT_FORECAST_AS_OF
    events, metadata = tables.read_client_events(spark, folder), tables.read_post_metadata(spark, folder)
    found = revenue.article_revenue_forecast(events, metadata).toPandas()
    error = lambda guess: (guess - found.actual_revenue).abs().sum()
    assert len(found) >= 200 and error(found.forecast_revenue) <= 0.8 * error(found.recent_revenue)
    known = events.where((F.col("timestamp") < F.lit(as_of)) & (F.col("received_at") < F.lit(as_of)))
    past = revenue.article_revenue_forecast(known, metadata).toPandas()
    columns = ["property_name", "wp_post_id", "recent_revenue", "forecast_revenue"]
    in_order = lambda df: df[columns].sort_values(columns).reset_index(drop=True)
    assert in_order(found).equals(in_order(past)) and not past.actual_revenue.any()


def test_forecast_without_a_past_is_the_recent_revenue(spark):
    metadata = posts_df(spark, [post(), post(wp_post_id=2)])
    ad = lambda day, **kw: event(timestamp=day, type="ad_impression", revenue=0.5, **kw)
    rows = [ad(ts(2026, 12, 1)), ad(ts(2026, 12, 1)), ad(ts(2026, 12, 9)), ad(ts(2026, 12, 7), received_at=ts(2026, 12, 9)), ad(ts(2026, 12, 9), wp_post_id=2)]
    found = revenue.article_revenue_forecast(events_df(spark, rows), metadata).collect()
    assert [tuple(r) for r in found] == [("site_a", 1, 1.0, 1.0, 0.5)]
    assert revenue.article_revenue_forecast(events_df(spark, []), metadata).count() == 0
