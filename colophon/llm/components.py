"""Connected components of a link table, by Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from colophon.llm.frames import sized, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id that it can reach: columns ``id`` and ``component``.

    ``links`` has ids ``a`` and ``b``; order, repeats and links to itself don't matter.  In each round
    every id connects all its neighbours to the smallest of them, until only stars are left.
    The roots of the stars are not in the result.
    """
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    before = None
    while True:
        edges = stored(edges, "component-links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component"))
        before = state
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        moved = both.join(low, "a").select("low", F.col("b").alias("id")).union(low.select("low", F.col("a").alias("id")))
        edges = moved.where("low < id").distinct().toDF("a", "b")


def extend_components(known: DataFrame, links: DataFrame) -> DataFrame:
    """The result of ``connected_components`` after more ``links``, working only on those between components.

    ``known`` is the stored result for the links so far.
    """
    of = lambda end: known.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component"))
    between = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    merged = connected_components(between.select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b")))
    if merged.isEmpty():
        return known
    target = sized(merged.toDF("component", "target"))
    moved = known.join(target, "component", "left").select("id", F.coalesce("target", "component").alias("component"))
    return stored(moved.union(merged), "components")
