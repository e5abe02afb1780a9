"""Table and query sources."""

import pytest
from pyspark.sql import functions as F

from colophon.plans import exploration
from colophon.sources import tables
from colophon.sources.sql import read_sql_source
from tests.conftest import tables_dir


def test_queries_name_tables_of_the_folder_and_leave_no_view(spark):
    folder = tables_dir("sf0.001")
    events = tables.read_client_events(spark, folder)
    spark.range(3).createOrReplaceTempView("client_events")
    found = exploration.read_sql_source_job(spark, folder)
    assert found.columns == ["property_name", "day", "page_impressions"]
    assert found.agg(F.sum("page_impressions")).first()[0] == events.where("type = 'page_impression'").count()
    assert spark.table("client_events").count() == 3
    assert [t.name for t in spark.catalog.listTables() if t.isTemporary] == ["client_events"]
    spark.catalog.dropTempView("client_events")

    joined = "SELECT p.title FROM {post_metadata} p JOIN {rate_card} r USING (property_name) WHERE p.title IS NOT NULL"
    assert read_sql_source(spark, joined, tables_dir=folder).count() > 0
    with pytest.raises(ValueError):
        read_sql_source(spark, joined)


def test_a_landed_date_may_span_several_files(spark, out_dir):
    events = tables.read_client_events(spark, tables_dir("sf0.001"))
    events.withColumn("event_date", F.to_date("timestamp")).repartition(4).write.partitionBy("event_date").parquet(f"{out_dir}/client_events.parquet")
    assert sorted(map(str, tables.read_client_events(spark, out_dir).select(*events.columns).collect())) == sorted(map(str, events.collect()))
