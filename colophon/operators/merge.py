"""Latest-change-wins merge of a change feed into a dimension snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Smallest update id, standing in for "no update" so any update outranks the snapshot row.
_SNAPSHOT_UPDATE_ID = -(2**63)


def change_candidates(snapshot: DataFrame, updates: DataFrame, key, values) -> DataFrame:
    """Snapshot rows and updates as one table; ``_is_update`` and ``_uid`` order changes of the same time."""
    snap = snapshot.select(
        *key, *values, "modified_at",
        F.lit("upsert").alias("op"), F.lit(0).alias("_is_update"), F.lit(_SNAPSHOT_UPDATE_ID).cast("long").alias("_uid"),
    )
    upd = updates.select(
        *key, *values, "modified_at", "op", F.lit(1).alias("_is_update"), F.col("update_id").cast("long").alias("_uid"),
    )
    return snap.unionByName(upd)


def validity_periods(snapshot: DataFrame, updates: DataFrame, key, value_columns) -> DataFrame:
    """Every version of each key with the time it was in force, ``[valid_from, valid_to)``.

    Of several changes at the same time only the last counts (see ``apply_change_feed``).  A delete ends
    the version before it.  The last version has no ``valid_to``.  Repeated rows of the feed change nothing.
    """
    key, values = list(key), list(value_columns)
    row = F.struct("op", *values)
    last = change_candidates(snapshot, updates, key, values).groupBy(*key, "modified_at").agg(
        F.max_by(row, F.struct("_is_update", "_uid")).alias("w")
    )
    until = F.lead("modified_at").over(Window.partitionBy(*key).orderBy("modified_at"))
    versions = last.withColumn("valid_to", until).where(F.col("w.op") != F.lit("delete"))
    return versions.select(
        *key, F.col("modified_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"), *(F.col(f"w.{c}").alias(c) for c in values)
    )


def apply_change_feed(snapshot: DataFrame, updates: DataFrame, key, value_columns) -> DataFrame:
    """Current rows after applying ``updates`` (``op`` upsert/delete) to ``snapshot``.

    Candidates per key are the snapshot row and the updates; the
    winner has the greatest ``modified_at``, then updates beat the snapshot,
    then the greater ``update_id``.  A winning delete removes the key.  The
    winner is chosen with ``max_by`` (a partial aggregate), so a key with
    many changes is reduced map-side rather than sorted in one task.
    """
    key, values = list(key), list(value_columns)
    candidates = change_candidates(snapshot, updates, key, values)
    rank = F.struct(F.col("modified_at"), F.col("_is_update"), F.col("_uid"))
    row = F.struct(*[F.col(c) for c in [*values, "modified_at", "op"]])
    winners = candidates.groupBy(*key).agg(F.max_by(row, rank).alias("w"))
    return winners.where(F.col("w.op") != F.lit("delete")).select(
        *key, *[F.col(f"w.{c}").alias(c) for c in values], F.col("w.modified_at").alias("modified_at")
    )
