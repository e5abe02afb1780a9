import glob
import os

import pytest
from pyspark.sql import functions as F

from colophon.operators.checks import QualityGateError
from colophon.plans import exports
from colophon.sinks.csv import as_text, read_csv_text, recompress_csv, write_csv, write_csv_gzip
from tests.builders import event, events_df, post, posts_df, rates_df, ts


def tricky_posts(spark):
    # Made-up titles and bylines exercising CSV quoting.
    return posts_df(spark, [
        post(wp_post_id=1, title='He said "hi", then\nleft  ', author_display_name="  Ann, B  "),
        post(wp_post_id=2, title="", author_display_name=None, permalink="https://h/Été/ünï"),
        post(wp_post_id=3, title="<b>&amp;</b>", published_at=None),
    ])


def test_csv_round_trip_keeps_quotes_commas_newlines_and_spaces(spark, out_dir):
    df = tricky_posts(spark)
    path = write_csv(df, f"{out_dir}/plain")
    back = read_csv_text(spark, path, df.columns)
    expected = as_text(df).withColumn("title", F.when(F.col("title") == "", None).otherwise(F.col("title")))
    assert sorted(back.collect()) == sorted(expected.collect())
    assert not any(c.startswith("_c") for c in back.columns)


def test_gzip_copy_replaces_previous_and_recompress_keeps_fields(spark, out_dir):
    df = tricky_posts(spark)
    target = f"{out_dir}/latest.csv.gz"
    write_csv_gzip(df, target)
    write_csv_gzip(df.where("wp_post_id = 1"), target)
    assert read_csv_text(spark, target, df.columns).count() == 1
    assert all(p.endswith(".csv.gz") for p in glob.glob(f"{target}/part-*"))
    plain = write_csv(df, f"{out_dir}/plain")
    again = recompress_csv(spark, plain, f"{out_dir}/again")
    assert sorted(read_csv_text(spark, again, df.columns).collect()) == sorted(read_csv_text(spark, plain, df.columns).collect())


def _small_inputs(spark, n_rows, published):
    rows = [event(event_id=i, wp_post_id=i, page_view_id=f"p{i}", timestamp=ts(2027, 1, 3, 12)) for i in range(1, n_rows + 1)]
    meta = [post(wp_post_id=i, published_at=published) for i in range(1, n_rows + 1)]
    return events_df(spark, rows), posts_df(spark, meta), rates_df(spark)


def test_failed_gate_writes_nothing_and_names_checks(spark, out_dir):
    events, meta, rates = _small_inputs(spark, 9, ts(2027, 1, 5, 12))
    with pytest.raises(QualityGateError) as err:
        exports.validated_export(spark, events, meta, rates, out_dir, threshold=10, expected_sites=["site_a", "site_b"])
    message = str(err.value)
    assert "rows_per_site[site_a]=9" in message and "rows_per_site[site_b]=0" in message and "freshness" in message
    assert os.listdir(out_dir) == []


def test_passing_gate_writes_dated_csv_and_gzip_copy(spark, out_dir):
    events, meta, rates = _small_inputs(spark, 3, ts(2027, 1, 4, 12))
    rows = exports.validated_export(spark, events, meta, rates, out_dir, threshold=3)
    assert sorted(os.listdir(out_dir)) == [exports.LATEST_NAME, "content_roi_p14d_2027-01-04"]
    back = read_csv_text(spark, f"{out_dir}/content_roi_p14d_2027-01-04", rows.columns)
    assert back.count() == rows.count() == 3
    assert sorted(back.collect()) == sorted(as_text(rows).collect())


def test_publish_rerun_replaces_the_days_archive(spark, out_dir):
    events, meta, rates = _small_inputs(spark, 3, ts(2027, 1, 4, 12))
    for _ in range(2):
        exports.publish_roi_snapshot(spark, events, meta, rates, f"{out_dir}/archive", f"{out_dir}/consumer")
    archive = f"{out_dir}/archive/content_roi_p14d_2027-01-04"
    cols = list(exports.schemas.CONTENT_ROI_COLUMNS)
    assert read_csv_text(spark, archive, cols).count() == 3
    latest = read_csv_text(spark, f"{out_dir}/archive/{exports.LATEST_NAME}", cols)
    consumer = read_csv_text(spark, f"{out_dir}/consumer/{exports.CONSUMER_NAME}", cols)
    assert sorted(latest.collect()) == sorted(consumer.collect()) == sorted(read_csv_text(spark, archive, cols).collect())


def test_quality_report_rows(spark):
    events, meta, rates = _small_inputs(spark, 2, ts(2027, 1, 4, 12))
    rows = {(r["check"], r["subject"]): r for r in exports.roi_quality_report(events, meta, rates, threshold=2).collect()}
    assert rows[("not_empty", "")]["passed"] and rows[("freshness", "")]["observed"] == "2027-01-04"
    assert rows[("rows_per_site", "site_a")]["passed"] and not rows[("rows_per_site", "site_b")]["passed"]
    assert rows[("columns", "total_revenue")]["observed"] == "present"


def test_outer_spaces_are_quoted_in_the_written_text(spark, out_dir):
    df = spark.createDataFrame([(" a ", None), ("b", "")], "x string, y string")
    write_csv(df.coalesce(1), f"{out_dir}/spaces")
    lines = [r.value for r in spark.read.text(f"{out_dir}/spaces").collect()]
    assert '" a ",""' in lines
    assert {tuple(r) for r in read_csv_text(spark, f"{out_dir}/spaces", df.columns).collect()} == {(" a ", None), ("b", None)}
