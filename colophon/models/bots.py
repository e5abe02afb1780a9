"""Bot visitor classifier trained on audited visitors.

An audit has flagged some visitors as bots or people.  Visitors of the audit and of the event table
are summarised by behaviour -- event rate, depth, active hours, night share, ad interaction, empty
URLs -- in one aggregate (map-side combined, so a very active visitor costs one row per task).  A
standardised logistic regression (distributed training in Spark ML) learns from the audited visitors
that are not held out, and scores everyone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.calendar import local_hour, utc_date
from colophon.operators import measures as M
from colophon.session import stored
from colophon.settings import REPORT_ZONE
from colophon.sources import tables

FEATURES = (
    "log_events", "events_per_session", "pageviews_per_session", "active_hours", "active_days",
    "events_per_day", "night_share", "ad_share", "click_rate", "empty_url_share",
)
_COLUMNS = ["user_id", "timestamp", "type", "session_id", "url"]


def visitor_features(audit: DataFrame, events: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """One row per ``user_id`` of both tables: behaviour features and ``known_bot``.

    ``known_bot`` comes from ``audit`` alone: true if any of the visitor's rows is flagged as a bot, false
    if flags are there but none is true, NULL without flags.  Flags in ``events`` are not read.
    """
    both = audit.select(*_COLUMNS, F.col("is_bot").cast("int").alias("flag")).union(events.select(*_COLUMNS, F.lit(None).cast("int")))
    df = both.where(F.col("user_id").isNotNull()).select(
        "user_id", "type", "session_id", "flag", "url",
        local_hour(F.col("timestamp"), zone).alias("_hour"), utc_date(F.col("timestamp")).alias("_day"),
    )
    agg = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        M.page_impressions().alias("page_impressions"),
        F.count_if(F.col("type") == F.lit("ad_impression")).alias("ad_impressions"),
        F.count_if(F.col("type") == F.lit("ad_click")).alias("ad_clicks"),
        F.count_distinct("_hour").alias("active_hours"),
        F.count_distinct("_day").alias("active_days"),
        F.count_if(F.col("_hour") < 6).alias("night_events"),
        F.count_if(F.coalesce(F.col("url"), F.lit("")) == F.lit("")).alias("empty_urls"),
        F.max("flag").alias("_any_bot"),
    )
    n = F.col("events").cast("double")
    sessions = F.greatest(F.col("sessions"), F.lit(1)).cast("double")
    return agg.select(
        "user_id",
        F.log1p(n).alias("log_events"),
        (n / sessions).alias("events_per_session"),
        (F.col("page_impressions") / sessions).alias("pageviews_per_session"),
        F.col("active_hours").cast("double").alias("active_hours"),
        F.col("active_days").cast("double").alias("active_days"),
        (n / F.greatest(F.col("active_days"), F.lit(1))).alias("events_per_day"),
        (F.col("night_events") / n).alias("night_share"),
        (F.col("ad_impressions") / n).alias("ad_share"),
        F.coalesce(F.try_divide(F.col("ad_clicks").cast("double"), F.col("ad_impressions")), F.lit(0.0)).alias("click_rate"),
        (F.col("empty_urls") / n).alias("empty_url_share"),
        (F.col("_any_bot") == 1).alias("known_bot"),
    )


def is_held_out() -> F.Column:
    """Audited visitors whose flags the model never sees: those whose id ends in 0, 1, 2 or 3."""
    return F.col("known_bot").isNotNull() & F.right("user_id", F.lit(1)).isin("0", "1", "2", "3")


def train_bot_classifier(visitors: DataFrame):
    """Fit on visitors with ``known_bot``."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, model]).fit(visitors.withColumn("label", F.col("known_bot").cast("double")))


def held_out_auc(scored: DataFrame) -> float:
    """How often a random held-out bot scores higher than a random held-out person."""
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="bot_score", metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.where("held_out").withColumn("label", F.col("known_bot").cast("double")))


def bot_traffic_classifier(audit: DataFrame, events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every visitor of both tables with ``bot_score``, how much the visitor behaves like a bot, from 0 to 1."""
    visitors = stored(visitor_features(audit, events).withColumn("held_out", is_held_out()), "visitor-features")
    model = train_bot_classifier(visitors.where(F.col("known_bot").isNotNull() & ~F.col("held_out")))
    scored = model.transform(visitors).withColumn("bot_score", vector_to_array(F.col("probability"))[1])
    return scored.select("user_id", "known_bot", "held_out", "bot_score", (F.col("bot_score") >= threshold).alias("predicted_bot"))


def bot_traffic_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bot_traffic_classifier(tables.read_audit_events(spark, tables_dir), tables.read_client_events(spark, tables_dir))
