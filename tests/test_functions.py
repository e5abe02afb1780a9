import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from colophon.functions.calendar import last_complete_week, local_date, local_hour, utc_date, week_label, week_start
from colophon.functions.numbers import format_duration, percent_change, percent_change_decimal, round_half_even, trend_label
from colophon.functions.params import event_param
from colophon.functions.text import capitalize_first, html_escape
from colophon.functions.urls import clean_url, url_category
from tests.builders import hit, hits_df, ts


def test_url_cleaning_and_category(spark):
    cases = [
        ("https://https://h/food/x", "https://h/food/x", "food"),
        ("https://h", "https://h", "homepage"),
        ("https://h/", "https://h/", "homepage"),
        (None, None, "homepage"),
        ("https://h/x?p=1", "https://h/x?p=1", "x?p=1"),
        ("h/a/b/c", "h/a/b/c", "c"),
        ("https://https://https://h", "https://https://h", "homepage"),
        ("https://h/Été/x", "https://h/Été/x", "Été"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "u string")
    got = df.select(clean_url(F.col("u")).alias("c"), url_category(clean_url(F.col("u"))).alias("k")).collect()
    assert [(r["c"], r["k"]) for r in got] == [(c[1], c[2]) for c in cases]


def test_local_day_follows_daylight_saving(spark):
    df = spark.createDataFrame([(ts(2024, 1, 8, 4, 30),), (ts(2024, 7, 8, 4, 30),)], "t timestamp")
    got = df.select(local_date(F.col("t"), "America/Toronto").alias("d"), utc_date(F.col("t")).alias("u")).collect()
    assert [r["d"] for r in got] == [dt.date(2024, 1, 7), dt.date(2024, 7, 8)]
    assert [r["u"] for r in got] == [dt.date(2024, 1, 8), dt.date(2024, 7, 8)]


def test_helpers_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([(ts(2026, 11, 1, 5, 30),), (ts(2026, 11, 1, 6, 30),)], "t timestamp")
    cols = [local_date(F.col("t"), "America/Toronto").alias("d"), local_hour(F.col("t"), "America/Toronto").alias("h"), utc_date(F.col("t")).alias("u")]
    before = df.select(*cols).collect()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(*cols).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
    # 05:30 and 06:30 UTC on the autumn change are both 01:30 local: one repeated hour.
    assert [r["h"] for r in before] == [1, 1]


def test_week_start_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 3),), (dt.date(2025, 7, 28),)], "d date")
    assert [r[0] for r in df.select(week_start(F.col("d"))).collect()] == [dt.date(2025, 7, 28)] * 2
    label = spark.range(1).select(week_label(F.lit(dt.date(2025, 7, 28)), F.lit(dt.date(2025, 8, 3)))).first()[0]
    assert label == "July 28 - August 03, 2025"


@pytest.mark.parametrize("now", [ts(2025, 8, 4, 16), ts(2025, 8, 10, 16)])
def test_last_complete_week(now):
    assert last_complete_week(now, "America/Toronto") == (dt.date(2025, 7, 28), dt.date(2025, 8, 3))


def test_trend_thresholds_are_strict_and_before_rounding(spark):
    df = spark.createDataFrame([(11000,), (11004,), (9000,), (8999,)], "cur long")
    change = percent_change(F.col("cur"), F.lit(10000), F.lit(1))
    got = df.select(trend_label(change).alias("t"), round_half_even(change, 1).alias("p")).collect()
    assert [r["t"] for r in got] == ["normal", "high", "normal", "low"]
    assert got[1]["p"] == 10.0


def test_baseline_of_two_weeks(spark):
    # Weeks -3 and -1 have 100 and 200 page views; the reported week 180.
    change = percent_change(F.lit(180), F.lit(300), F.lit(2))
    row = spark.range(1).select(round_half_even(change, 1).alias("p"), trend_label(change).alias("t")).first()
    assert (row["p"], row["t"]) == (20.0, "high")


def test_half_even_rounding_of_exact_ties(spark):
    df = spark.createDataFrame([(25,), (35,)], "tenths long")
    got = df.select(round_half_even(F.col("tenths").cast("decimal(20,0)") / F.lit(10), 0).alias("r")).collect()
    assert [r["r"] for r in got] == [2.0, 4.0]


def test_format_duration(spark):
    df = spark.createDataFrame([(95.9,), (5.0,), (3725.0,), (None,)], "s double")
    assert [r[0] for r in df.select(format_duration(F.col("s"))).collect()] == ["1:35", "0:05", "62:05", None]


def test_display_text(spark):
    df = spark.createDataFrame([("ab CD", "<a&b>")], "a string, b string")
    row = df.select(capitalize_first(F.col("a")), html_escape(F.col("b"))).first()
    assert tuple(row) == ("Ab cd", "&lt;a&amp;b&gt;")


def test_event_param_absent_repeated_and_other_repeats(spark):
    df = hits_df(spark, [
        hit(params=[("ga_session_number", 1)]),
        hit(params=[("ga_session_id", 7), ("debug_mode", 1), ("debug_mode", 1)]),
    ])
    got = df.select(event_param(F.col("event_params"), "ga_session_id").alias("s")).collect()
    assert [r["s"] for r in got] == [None, 7]
    repeated = hits_df(spark, [hit(params=[("ga_session_id", 7), ("ga_session_id", 8)])])
    with pytest.raises(PySparkException):
        repeated.select(event_param(F.col("event_params"), "ga_session_id")).collect()
    first = repeated.select(event_param(F.col("event_params"), "ga_session_id", on_repeat="first")).first()[0]
    assert first == 7


def test_decimal_change_keeps_twelve_digits(spark):
    """A revenue a hair above the threshold counts as high."""
    amounts = spark.createDataFrame([("11.000000001", "20"), ("11", "20"), ("5", "0")], "now string, total string")
    change = percent_change_decimal(F.col("now").cast("decimal(20,9)"), F.col("total").cast("decimal(20,9)"), F.lit(2))
    got = amounts.select(change.cast("string").alias("c"), trend_label(change).alias("label")).collect()
    assert [tuple(r) for r in got] == [("10.000000010000", "high"), ("10.000000000000", "normal"), ("0.000000000000", "normal")]
