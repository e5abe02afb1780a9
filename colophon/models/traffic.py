"""Learned expected daily page views, replacing the fixed +/-10% trend rule.

Daily human page views per site (Toronto day of session start) are modelled
with a linear regression on log page views: a level per site and weekday and
a trend per site.  Each day is labelled ``high`` or ``low`` when it lies
outside ``z`` residual standard deviations of its site, else ``normal``.
The training set is one row per site and day, so it is small at any event
volume; fitting and scoring run in Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.plans.trends import all_daily_rows
from colophon.settings import KNOWN_SITES, REPORT_ZONE
from colophon.sources import tables


def daily_design(events: DataFrame, zone: str = REPORT_ZONE, sites=KNOWN_SITES) -> DataFrame:
    daily = all_daily_rows(events, zone, sites).select("property_name", "day", "page_views")
    return daily.select(
        "property_name", "day", "page_views",
        F.concat_ws("|", F.col("property_name"), F.weekday(F.col("day")).cast("string")).alias("site_weekday"),
        (F.unix_date(F.col("day")) / F.lit(365.0)).alias("years"),
        F.log1p(F.col("page_views").cast("double")).alias("log_pv"),
    )


def fit_traffic_model(design: DataFrame):
    stages = [
        StringIndexer(inputCol="site_weekday", outputCol="sw_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["sw_idx"], outputCols=["sw_vec"], dropLast=False),
        StringIndexer(inputCol="property_name", outputCol="site_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["site_idx"], outputCols=["site_vec"], dropLast=False),
    ]
    # A trend per site: the site indicator scaled by time.
    return Pipeline(stages=stages).fit(design), LinearRegression(
        featuresCol="features", labelCol="log_pv", regParam=0.01, elasticNetParam=0.0, fitIntercept=False
    )


def _features(encoded: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector, vector_to_array

    site_trend = F.transform(vector_to_array(F.col("site_vec")), lambda x: x * F.col("years"))
    with_trend = encoded.withColumn("site_trend", array_to_vector(site_trend))
    return VectorAssembler(inputCols=["sw_vec", "site_trend"], outputCol="features").transform(with_trend)


def traffic_anomaly_model(events: DataFrame, z: float = 2.0) -> DataFrame:
    """Per site and day: page views, learned expectation, band and label."""
    design = daily_design(events).persist()
    encoders, regression = fit_traffic_model(design)
    data = _features(encoders.transform(design))
    model = regression.fit(data)
    # The cache served the fitting passes; the scores below are computed when read.
    design.unpersist()
    scored = model.transform(data).withColumn("residual", F.col("log_pv") - F.col("prediction"))
    spread = scored.groupBy("property_name").agg(F.stddev_samp("residual").alias("_sigma"))
    out = scored.join(spread, "property_name", "inner")
    sigma = F.coalesce(F.col("_sigma"), F.lit(0.0))
    expected = F.expm1(F.col("prediction"))
    lower = F.expm1(F.col("prediction") - F.lit(z) * sigma)
    upper = F.expm1(F.col("prediction") + F.lit(z) * sigma)
    label = (
        F.when(F.col("page_views") > upper, F.lit("high"))
        .when(F.col("page_views") < lower, F.lit("low"))
        .otherwise(F.lit("normal"))
    )
    return out.select(
        "property_name", "day", "page_views",
        expected.alias("expected_page_views"), lower.alias("lower_page_views"), upper.alias("upper_page_views"),
        label.alias("trend"),
    )


def traffic_anomaly_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_anomaly_model(tables.read_client_events(spark, tables_dir))
