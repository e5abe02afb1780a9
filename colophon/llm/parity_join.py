"""Similarity join on word runs through parity sketches.

XOR-ing the hashes of a set leaves a trace of every element that two sets don't share.  It is used twice:

* Bit sketches: every shingle flips one bit.  The bits in which two sketches differ are never more than the
  shingles in which the sets differ, so a pair with too many such bits is given up unread.
* Segments: the hashes are dealt to slightly more segments than similar sets can have differences, and XOR-ed
  within each.  Similar sets then agree in at least one segment that isn't empty, and meet there.  The number
  of segments depends on the size of the sets, so each set meets its own size band and the next.

What is left is verified on the full sets.  No linked pair is lost: shingles that very many documents share
are left out of the segments of all sets alike, which never adds a difference, and a set with too few
segments left also meets others by finer ones, and in the end by all its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from colophon.llm.components import connected_components, extend_components
from colophon.llm.frames import sized, stored
from colophon.llm.near_duplicates import shingles, verified_pairs
from colophon.llm.words import mix

#: Shingles are counted in blocks of so many; those in at least ``SEEN`` documents of a block are added up.
COUNTED, SEEN = 2_000_000, 3
#: A shingle is common from so many documents on, and from a millionth of all shingles on: at most a million are.
COMMON, COMMON_SHARE = 100, 1e-6
#: For each stage: whether common shingles are left out, and how many times finer the segments are (0: one for each hash).
STAGES = ((True, 1), (True, 4), (False, 1), (False, 4), (False, 0))
#: Rounds in which sets outside a bucket's largest component are compared with one of its members.
PIVOTS = 3
#: Buckets up to this size are compared by a join, larger ones in blocks.
SMALL_BUCKET, BLOCK = 40, 1024


def parity_sketch(hashes: np.ndarray) -> bytes:
    """One bit for each low part of a hash, set if an odd number of hashes has it; two to four bits for each hash."""
    width = max(64, 2 << (len(hashes) - 1).bit_length()) if len(hashes) else 64
    odd = np.bincount((hashes & np.uint64(width - 1)).astype("i8"), minlength=width) & 1
    return np.packbits(odd.astype("u1"), bitorder="little").tobytes()


def folded(sketch: bytes, size: int) -> np.ndarray:
    """The sketch that the same set has with only ``size`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, "u1").reshape(-1, size), axis=0)


@lru_cache(maxsize=100_000)
def size_band(size: int, percent: int) -> tuple[int, int]:
    """The number of a set's size band and its largest size; similar sets are in one band or in neighbouring ones."""
    band, last = 0, 100 // percent
    while last < size:
        band, last = band + 1, (last + 1) * 100 // percent
    return band, last


def most_differences(total: int, percent: int) -> int:
    """In how many shingles two similar sets can differ that have ``total`` shingles together."""
    return total * (100 - percent) // (100 + percent)


def segment_keys(hashes: np.ndarray, rare: np.ndarray, percent: int) -> np.ndarray:
    """One number for each segment of a set (sorted hashes) in which similar sets may agree."""
    keys = []
    band, last = size_band(len(hashes), percent)
    for band, last in ((band, last), (band + 1, (last + 1) * 100 // percent)):
        differences = most_differences(2 * last, percent)
        segments = differences + 1 + differences // 6
        for stage, (without_common, finer) in enumerate(STAGES):
            own = rare if without_common else hashes
            if not len(own):
                continue
            of = (own >> np.uint64(32)) * np.uint64(segments * finer) >> np.uint64(32) if finer else own
            starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            place = mix(of[starts] + np.uint64(band * len(STAGES) + stage << 40))
            keys.append(mix(np.bitwise_xor.reduceat(mix(own), starts) ^ place))
            if len(starts) > differences:
                break
    return np.concatenate(keys) if keys else np.empty(0, "u8")


def sketch_sets(docs: DataFrame, size: int) -> DataFrame:
    """For each document ``doc_id``, ``n_shingles``, ``set_hash`` and ``sketch``.

    Rows without ``set_hash`` carry in ``common`` the shingles that several documents of a block share.
    """
    names = ["doc_id", "n_shingles", "set_hash", "sketch", "common"]
    counted = pa.struct([("shingle", pa.int64()), ("n", pa.int32())])

    def common_row(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n >= SEEN
        found = pa.StructArray.from_arrays([pa.array(shingle[often].view("i8")), pa.array(n[often].astype("i4"))], ["shingle", "n"])
        columns = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary())]
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                sets = shingles(part.column(1).to_pylist(), size)
                held += sets
                total += sum(map(len, sets))
                columns = [
                    pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([parity_sketch(s) for s in sets], pa.binary()), pa.nulls(len(sets), pa.list_(counted)),
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)
                if total > COUNTED:
                    yield common_row(held)
                    held, total = [], 0
        if total:
            yield common_row(held)

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_hash binary, sketch binary, common array<struct<shingle:long,n:int>>")


def common_shingles(sketches: DataFrame) -> np.ndarray:
    """The hashes of common shingles, sorted.  They only steer the search and never change what is found."""
    total = sketches.agg(F.sum("n_shingles")).first()[0] or 0
    counts = sketches.where("common is not null").select(F.inline("common")).groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= max(COMMON, total * COMMON_SHARE)).select("shingle").toPandas()
    return np.sort(found["shingle"].to_numpy("i8").view("u8"))


def shared_segments(docs: DataFrame, common: np.ndarray, size: int, percent: int) -> DataFrame:
    """``bucket``, ``rep`` (the document) and ``low`` (the first one in the bucket), where documents share a segment."""
    known = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = known.value
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                keys = []
                for own in shingles(part.column(1).to_pylist(), size):
                    at = np.searchsorted(common, own)
                    rare = own[common[np.minimum(at, len(common) - 1)] != own] if len(common) else own
                    keys.append(segment_keys(own, rare, percent))
                reps = np.repeat(part.column(0).to_numpy(), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view("i8")), pa.array(reps)], ["bucket", "rep"])

    in_bucket = Window.partitionBy("bucket").orderBy("rep")
    members = docs.mapInArrow(run, "bucket long, rep long")
    members = members.select("bucket", "rep", F.first("rep").over(in_bucket).alias("low"), F.lead("rep").over(in_bucket).alias("next"))
    return members.where((F.col("low") < F.col("rep")) | (F.col("low") < F.col("next"))).drop("next")


def close_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and sketches allow them to be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, left, right in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4, 5))):
                near = 100 * min(n, m) >= percent * max(n, m)
                if near:
                    size = min(len(left), len(right))
                    near = int(np.bitwise_count(folded(left, size) ^ folded(right, size)).sum()) <= most_differences(n + m, percent)
                keep.append(near)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda end: classes.select(F.col("rep").alias(end), F.col("n_shingles").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(run, "a long, b long").distinct()


def open_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of buckets that still hold several components, with their ``component``, the bucket's ``size``
    and ``asks``: whether the member is outside the bucket's largest component."""
    grouped = members.select("bucket", "rep").join(components.select(F.col("id").alias("rep"), "component"), "rep", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "rep"))
    parts = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.sum("n").alias("size"), F.max_by("component", F.struct("n", "component")).alias("main"))
    asks = F.col("component") != F.col("main")
    return stored(grouped.join(sizes.where("parts > 1"), "bucket").select("bucket", "rep", "component", "size", asks.alias("asks")), "open-members")


def _ordered(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def pairs_in_blocks(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components in large buckets that sketches don't rule out, found without a row for each pair."""

    def compare(table: pa.Table) -> pa.Table:
        rep, component, n, asks = (table.column(c).to_numpy() for c in ("rep", "component", "n_shingles", "role"))
        sketches = table.column("sketch").to_pylist()
        size = min(map(len, sketches))
        bits = np.stack([folded(s, size) for s in sketches])
        asked, found = np.flatnonzero(~asks), []
        for i in np.flatnonzero(asks):
            differences = np.bitwise_count(bits[asked] ^ bits[i]).sum(axis=1, dtype="i8")
            near = differences <= (n[asked] + n[i]) * (100 - percent) // (100 + percent)
            near &= (100 * np.minimum(n[asked], n[i]) >= percent * np.maximum(n[asked], n[i])) & (component[asked] != component[i])
            found += ((min(rep[i], other), max(rep[i], other)) for other in rep[asked[near]])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    counts = members.groupBy("bucket").agg(F.ceil(F.count_if("asks") / BLOCK).alias("asking"), F.ceil(F.count("*") / BLOCK).alias("blocks"))
    rows = members.join(counts, "bucket").join(classes, "rep")
    block = lambda n: F.pmod(F.xxhash64("rep"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    columns = ["bucket", "rep", "component", "n_shingles", "sketch"]
    asking = rows.where("asks").select(*columns, F.lit(True).alias("role"), block("asking").alias("x"), every("blocks").alias("y"))
    asked = rows.select(*columns, F.lit(False).alias("role"), every("asking").alias("x"), block("blocks").alias("y"))
    return asking.union(asked).groupBy("bucket", "x", "y").applyInArrow(compare, "a long, b long").distinct()


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Documents are linked if their sets of ``shingle_words``-word runs (A-Z lower-cased) have a Jaccard similarity
    of at least ``similarity``; every such link counts.  A text with fewer words is one run.  Null texts and
    texts without words have no set and no links; rows with a null id get no component and link nothing.
    Rows that share an id belong together.  An empty table gives no rows; other columns are ignored.
    """
    percent = round(100 * similarity)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(sketch_sets(rows, shingle_words), "parity-sketches")

    # Equal sets are one class; its smallest id stands for all.
    has_set = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = stored(has_set.groupBy("set_hash").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")), "set-classes")
    reps = sized(classes.select(F.col("rep").alias("doc_id")).distinct())
    met = stored(shared_segments(rows.where("text is not null").join(reps, "doc_id"), common_shingles(sketches), shingle_words, percent), "shared-segments")
    texts = stored(rows.join(sized(met.select(F.col("rep").alias("doc_id")).distinct()), "doc_id").distinct(), "candidate-texts")
    confirm = lambda pairs: verified_pairs(close_pairs(pairs, classes, percent), texts, shingle_words, similarity)

    # First each document with the first of its buckets, then with members of their largest components.
    same_id = has_set.join(classes.select("set_hash", "rep"), "set_hash").select("doc_id", "rep", F.min("rep").over(Window.partitionBy("doc_id")).alias("low"))
    first = met.where("low < rep").select(F.col("low").alias("a"), F.col("rep").alias("b")).distinct()
    done = connected_components(confirm(first).union(same_id.where("low < rep").select("low", "rep")))
    for turn in range(PIVOTS):
        still_open = open_members(met, done)
        if still_open.isEmpty():
            break
        pivot = still_open.where("not asks").groupBy("bucket").agg(F.min_by("rep", F.xxhash64("rep", F.lit(turn))).alias("pivot"))
        done = extend_components(done, confirm(still_open.where("asks").join(pivot, "bucket").select(_ordered("rep", "pivot")).distinct()))

    # Then whatever shares a bucket but no component.
    still_open = open_members(met, done)
    small = still_open.where(F.col("size") <= SMALL_BUCKET)
    other = small.select("bucket", F.col("rep").alias("other"), F.col("component").alias("other_component"))
    pairs = small.join(other, "bucket").where("component < other_component").select(_ordered("rep", "other")).distinct()
    large = pairs_in_blocks(still_open.where(F.col("size") > SMALL_BUCKET), classes.select("rep", "n_shingles", "sketch"), percent)
    done = extend_components(done, confirm(pairs).union(verified_pairs(large, texts, shingle_words, similarity)))

    found = classes.join(done, F.col("rep") == F.col("id"), "left").select(F.col("set_hash").alias("h"), F.coalesce("component", "rep").alias("of_class"))
    component = F.when(F.col("n_shingles") > 0, F.col("of_class")).otherwise(F.col("doc_id"))
    documents = sketches.where("set_hash is not null").select("doc_id", "n_shingles", "set_hash")
    return documents.join(found, F.col("set_hash") == F.col("h"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")
    )
