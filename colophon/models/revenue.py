"""Learned ad revenue of each article in the four weeks to come, for choosing what to promote or update.

What an article earned lately is mostly chance, as few of its readers see a paid ad.  How often it is read is
steadier, so the model learns what a reading is worth: it stands at an earlier day, sees what was known then,
and takes the usual later revenue per daily event among articles that were read about as much.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.functions.calendar import as_utc
from colophon.operators import measures as M
from colophon.operators.enrich import POST_KEY
from colophon.operators.filters import article_events
from colophon.plans.roi import dictionary_for_roi
from colophon.session import stored
from colophon.settings import ROI_SITES
from colophon.sources import tables

#: The four weeks after this day are complete in the reports' default period.
DEFAULT_FORECAST_AS_OF = dt.datetime(2026, 12, 8, tzinfo=dt.timezone.utc)
HORIZON_DAYS = 28
#: Articles that a usual value needs; groups of fewer are taken together.
LEAST_ARTICLES = 20


def _known(before: dt.datetime) -> F.Column:
    return (F.col("timestamp") < F.lit(before)) & (F.col("received_at") < F.lit(before))


def article_figures(events: DataFrame, as_of: dt.datetime, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row per article with an event known at ``as_of``: its events and revenue before and after, then and a horizon earlier."""
    horizon = dt.timedelta(days=horizon_days)
    since = lambda start: F.col("timestamp") >= F.lit(start)
    amount = F.when(F.col("type").isin(list(M.AD_REVENUE_TYPES)), F.col("revenue").cast(M.REVENUE_DECIMAL))
    revenue = lambda which: F.coalesce(F.sum(F.when(which, amount)).cast("double"), F.lit(0.0))
    return events.groupBy(*POST_KEY).agg(
        F.min(F.when(_known(as_of), F.col("timestamp"))).alias("first_at"),
        F.count_if(_known(as_of)).alias("n_events"),
        F.count_if(_known(as_of - horizon)).alias("n_events_then"),
        revenue(_known(as_of) & since(as_of - horizon)).alias("recent_revenue"),
        revenue(since(as_of) & (F.col("timestamp") < F.lit(as_of + horizon))).alias("actual_revenue"),
    ).where("n_events > 0")


def usual_worth(articles: DataFrame, days: float, least: int = LEAST_ARTICLES) -> tuple[dict[int, float], float] | None:
    """The median of later revenue per daily event, by how often articles were read; and what holds for all other groups.

    Groups are powers of two of ``n_events_then``, collected over ``days``, so there are 64 at most.
    """
    daily = F.col("n_events_then") / F.lit(days)
    groups = articles.where("n_events_then > 0").groupBy(F.floor(F.log2(daily)).alias("group")).agg(
        F.count("*").alias("n"), F.percentile_approx(F.col("recent_revenue") / daily, 0.5).alias("median"),
        F.sum("recent_revenue").alias("revenue"), F.sum(daily).alias("daily"),
    ).collect()
    if not groups:
        return None
    small = [g for g in groups if g.n < least] or groups
    return {g.group: g.median for g in groups if g.n >= least}, sum(g.revenue for g in small) / sum(g.daily for g in small)


def article_revenue_forecast(
    events: DataFrame, metadata: DataFrame, as_of: dt.datetime | str = DEFAULT_FORECAST_AS_OF, horizon_days: int = HORIZON_DAYS, sites=ROI_SITES,
) -> DataFrame:
    """Recent, forecast and actual ad revenue of every article with an event known at ``as_of``.

    Events that happened or arrived later influence no forecast.  Where no event is a horizon old, there is
    nothing to learn from and the forecast is the recent revenue.
    """
    as_of = as_utc(as_of)
    figures = article_figures(article_events(events, sites=sites, as_of=None), as_of, horizon_days)
    articles = stored(figures.join(dictionary_for_roi(metadata).select(*POST_KEY), POST_KEY, "left_semi"), "article-figures")
    first_at = articles.agg(F.min(F.unix_timestamp("first_at"))).first()[0]
    days = (as_of.timestamp() - first_at) / 86400 if first_at is not None else 0
    learned = usual_worth(articles, days - horizon_days) if days > horizon_days else None
    forecast = F.col("recent_revenue")
    if learned:
        medians, other = learned
        daily = F.col("n_events") / F.lit(days)
        group, worth = F.floor(F.log2(daily)), F.lit(other)
        for known, median in medians.items():
            worth = F.when(group == known, median).otherwise(worth)
        forecast = worth * daily
    return articles.select(*POST_KEY, "recent_revenue", forecast.alias("forecast_revenue"), "actual_revenue")


def article_revenue_forecast_job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_FORECAST_AS_OF) -> DataFrame:
    return article_revenue_forecast(tables.read_client_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir), as_of)
