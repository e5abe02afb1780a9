"""What readers' visits say about articles and campaigns.

``related_posts`` compares the readerships of articles; ``campaign_revenue`` credits whole visits
to the campaign that brought the reader; ``next_page_flows`` follows readers from page to page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colophon.operators import measures as M
from colophon.operators.enrich import POST_KEY, allowed_post_type
from colophon.operators.filters import is_human, site_in
from colophon.operators.topk import top_k
from colophon.settings import EXCLUDED_POST_TYPES, KNOWN_SITES, TOP_K
from colophon.sources import tables

#: Articles of one reader that are paired in one task at most; longer lists are cut into blocks of this size.
READER_BLOCK = 200

CAMPAIGN_PARAMETERS = {"source": "utm_source", "medium": "utm_medium", "campaign": "utm_campaign"}


def article_readers(events: DataFrame, metadata: DataFrame, sites=KNOWN_SITES, excluded=EXCLUDED_POST_TYPES) -> DataFrame:
    """One row per article and human reader, over all page impressions of allowed articles."""
    views = events.where(site_in(sites) & is_human() & (F.col("type") == "page_impression") & F.col("user_id").isNotNull())
    articles = metadata.where(allowed_post_type(excluded)).select(*POST_KEY)
    return views.select(*POST_KEY, "user_id").distinct().join(articles, POST_KEY, "left_semi")


def shared_readers(readers: DataFrame, block: int = READER_BLOCK) -> DataFrame:
    """For each pair of articles of a site that share readers: ``post_a`` < ``post_b`` and ``shared_readers``.

    A reader of very many articles is cut into blocks of articles, and every pair of blocks is a
    join key of its own, so no task pairs more than ``block`` with ``block`` articles of one reader.
    """
    blocks = readers.groupBy("property_name", "user_id").agg(F.count("*").alias("n")).where("n > 1")
    blocks = blocks.select("property_name", "user_id", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    rows = readers.join(blocks, ["property_name", "user_id"])
    own = F.pmod(F.xxhash64("wp_post_id"), F.col("blocks")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = rows.select("property_name", "user_id", F.col("wp_post_id").alias("post_a"), own.alias("x"), each.alias("y"))
    right = rows.select("property_name", "user_id", F.col("wp_post_id").alias("post_b"), each.alias("x"), own.alias("y"))
    pairs = left.join(right, ["property_name", "user_id", "x", "y"]).where("post_a < post_b")
    return pairs.groupBy("property_name", "post_a", "post_b").agg(F.count("*").alias("shared_readers"))


def related_posts(
    events: DataFrame, metadata: DataFrame, k: int = TOP_K, min_shared: int = 2, sites=KNOWN_SITES, excluded=EXCLUDED_POST_TYPES
) -> DataFrame:
    """The ``k`` articles whose readership overlaps most with each article's, best first.

    Similarity is the share of readers of either article who read both; articles with fewer
    than ``min_shared`` common readers are not related.  Ties go to more common readers, then to the smaller id.
    """
    readers = article_readers(events, metadata, sites, excluded)
    sizes = readers.groupBy(*POST_KEY).agg(F.count("*").alias("readers"))
    pairs = shared_readers(readers).where(F.col("shared_readers") >= min_shared)
    size_of = lambda post: sizes.select("property_name", F.col("wp_post_id").alias(post), F.col("readers").alias(f"readers_{post}"))
    sized = pairs.join(size_of("post_a"), ["property_name", "post_a"]).join(size_of("post_b"), ["property_name", "post_b"])
    either = F.col("readers_post_a") + F.col("readers_post_b") - F.col("shared_readers")
    sized = sized.withColumn("similarity", F.col("shared_readers") / either)
    both_ways = F.inline(F.array(*(F.struct(F.col(a).alias("wp_post_id"), F.col(b).alias("related_post_id")) for a, b in (("post_a", "post_b"), ("post_b", "post_a")))))
    links = sized.select("property_name", both_ways, "shared_readers", "similarity")
    best = top_k(links, POST_KEY, [F.desc("similarity"), F.desc("shared_readers"), F.asc("related_post_id")], k)
    titles = metadata.select("property_name", F.col("wp_post_id").alias("related_post_id"), F.col("title").alias("related_title"))
    return best.join(titles, ["property_name", "related_post_id"]).select(
        *POST_KEY, "rank", "related_post_id", "related_title", "shared_readers", "similarity"
    )


def query_parameter(url: Column, name: str) -> Column:
    """The first value of a query parameter as written; NULL if it is absent or empty."""
    page = F.substring_index(url, "#", 1)
    query = F.when(page.contains("?"), F.substring(page, F.instr(page, "?") + 1, F.length(page)))
    return F.nullif(F.regexp_extract(F.concat(F.lit("&"), query), f"&{name}=([^&]*)", 1), F.lit(""))


def campaign_revenue(events: DataFrame, sites=KNOWN_SITES) -> DataFrame:
    """Visits, page views and ad revenue per site and campaign of the page on which the visit began.

    A visit is a site's session; it begins with its earliest row that has a URL.  The campaign is read
    from each URL before rows are gathered by visit, so long URLs are never shuffled.
    """
    rows = events.where(site_in(sites) & is_human() & F.col("session_id").isNotNull())
    campaign = F.struct(*(query_parameter(F.col("url"), name).alias(c) for c, name in CAMPAIGN_PARAMETERS.items()))
    has_url = F.col("url") != ""
    visits = rows.groupBy("property_name", "session_id").agg(
        F.min_by(campaign, F.when(has_url, F.struct("timestamp", "event_id"))).alias("landing"),
        M.page_impressions().alias("page_views"),
        F.sum(F.when(F.col("type").isin(list(M.AD_REVENUE_TYPES)), F.col("revenue").cast(M.REVENUE_DECIMAL))).alias("revenue"),
    )
    by_campaign = visits.groupBy("property_name", *(F.col(f"landing.{c}").alias(c) for c in CAMPAIGN_PARAMETERS))
    return by_campaign.agg(
        F.count("*").alias("sessions"),
        F.sum("page_views").alias("page_views"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("total_revenue"),
    )


def next_page_flows(events: DataFrame, sites=KNOWN_SITES) -> DataFrame:
    """How often readers go from each page of a site to each other one, or away (``to_post_id`` NULL).

    Pages of a visit follow each other by time, then by event id; 0 stands for home and section pages.
    Rows are gathered by visit once: repeated deliveries lie in the same visit, so they are dropped there.
    """
    views = events.where(site_in(sites) & is_human() & M.is_page_impression() & F.col("session_id").isNotNull() & F.col("wp_post_id").isNotNull())
    visit = ["property_name", "session_id"]
    pages = views.select(*visit, "event_id", "timestamp", "wp_post_id").repartition(*visit).dropDuplicates([*visit, "event_id"])
    following = F.lead("wp_post_id").over(Window.partitionBy(*visit).orderBy("timestamp", "event_id"))
    steps = pages.select("property_name", F.col("wp_post_id").alias("from_post_id"), following.alias("to_post_id"))
    flows = steps.groupBy("property_name", "from_post_id", "to_post_id").agg(F.count("*").alias("moves"))
    leaving = Window.partitionBy("property_name", "from_post_id")
    return flows.withColumn("share", F.col("moves") / F.sum("moves").over(leaving))


# Jobs over a table folder ------------------------------------------------------

def related_posts_job(spark: SparkSession, tables_dir: str, k: int = TOP_K, min_shared: int = 2) -> DataFrame:
    events, metadata = tables.read_client_events(spark, tables_dir), tables.read_post_metadata(spark, tables_dir)
    return related_posts(events, metadata, k, min_shared)


def campaign_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_revenue(tables.read_client_events(spark, tables_dir))


def next_page_flows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_page_flows(tables.read_client_events(spark, tables_dir))
