"""MinHash near-dedup with sequential Bayesian verification.

Documents whose signatures agree in a whole band become candidates.  Their signatures are compared
batch by batch, and a pair is given up as soon as it is nearly sure to be less similar than asked;
what is left is verified on the full shingle sets.  Links between documents that are already
connected are not looked for, so that large groups of copies cost little more than one link each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from colophon.llm.components import connected_components, extend_components
from colophon.llm.frames import sized, stored, worker_state
from colophon.llm.words import hash_words, mix

#: A pair at similarity 0.8 shares no band with a probability of 1 in 1,900, at 0.85 of 1 in 240,000.
BANDS, BAND_ROWS = 32, 7
HASHES = BANDS * BAND_ROWS
#: Signature positions that are compared before a pair may be given up, again and again.
BATCH = 32
#: A pair is given up when the posterior probability of being similar enough is below this.
MISS_PROBABILITY = 1e-6
#: Hashes that are sketched together: few enough for the processor's cache.
BLOCK = 1 << 15

#: Buckets up to this size are compared pair by pair, larger ones in blocks of members that ask and members
#: that are asked.
SMALL_BUCKET, ASKED_BLOCK, BLOCK_MEMBERS = 30, 256, 1024

_RANDOM = np.random.default_rng(20)
FACTORS = _RANDOM.integers(1, 1 << 63, HASHES, dtype="u8") * np.uint64(2) + np.uint64(1)
BAND_FACTORS = _RANDOM.integers(1, 1 << 63, BAND_ROWS, dtype="u8") * np.uint64(2) + np.uint64(1)


def shingles(texts: list[str | None], size: int) -> list[np.ndarray]:
    """For each text, sorted distinct hashes of all runs of ``size`` words; a shorter text is one run."""
    words = hash_words(texts)
    found = []
    for start, end in zip(np.append(0, words.ends[:-1] + 1), words.ends):
        n, own = min(size, end - start), words.hashes[start:end]
        total = np.full(max(0, len(own) - n + 1) if n else 0, n, "u8")
        for i in range(n):
            total = mix(total + own[i : i + len(total)])
        found.append(np.unique(total))
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over each set, none of them empty."""
    out = np.empty((HASHES, len(sets)), "u8")
    sizes = np.cumsum([0, *map(len, sets)])
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(sizes, sizes[first] + BLOCK, "right")) - 1)
        block, starts = np.concatenate(sets[first:last]), sizes[first:last] - sizes[first]
        for i, factor in enumerate(FACTORS):
            out[i, first:last] = np.minimum.reduceat(block * factor, starts)
        first = last
    return out.T


@lru_cache
def least_matches(similarity: float, miss: float) -> tuple[int, ...]:
    """For each number of compared batches, the fewest matches with which a pair stays in play.

    Every similarity is taken as equally likely beforehand.  One byte of each hash is kept, so
    different hashes agree once in 256.
    """
    grid = np.linspace(0.0005, 0.9995, 1000)
    match = grid + (1 - grid) / 256
    least = []
    for n in range(BATCH, HASHES + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(match) + (n - m) * np.log(1 - match)
        weight = np.exp(log - log.max(axis=1, keepdims=True))
        posterior = weight[:, grid >= similarity].sum(axis=1) / weight.sum(axis=1)
        least.append(int(np.argmax(posterior >= miss)))
    return tuple(least)


def _bytes_column(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "u1").reshape(len(column), HASHES)


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_hash``, ``signature`` (one byte for each hash) and ``bands``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_state("sketch", lambda: None)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sets = shingles(part.column(1).to_pylist(), size)
                full = [s if len(s) else np.zeros(1, "u8") for s in sets]
                values = mix(signatures(full))
                bands = mix((values.reshape(-1, BANDS, BAND_ROWS) * BAND_FACTORS).sum(axis=2, dtype="u8") + np.arange(BANDS, dtype="u8"))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0), pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                        pa.array([v.tobytes() for v in (values >> np.uint64(56)).astype("u1")], pa.binary()),
                        pa.array(list(bands.view("i8")), pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "set_hash", "signature", "bands"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_hash long, signature binary, bands array<long>")


def likely_pairs(pairs: DataFrame, classes: DataFrame, similarity: float, miss: float) -> DataFrame:
    """The pairs (``a``, ``b``) that the sequential comparison of their signatures doesn't give up."""
    least = least_matches(similarity, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = _bytes_column(batch.column(2)), _bytes_column(batch.column(3))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, "i4")
            for k, needed in enumerate(least):
                span = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (left[alive, span] == right[alive, span]).sum(axis=1)
                stays = matches >= needed
                alive, matches = alive[stays], matches[stays]
            yield batch.select([0, 1]).take(pa.array(alive))

    side = lambda id_name, name: classes.select(F.col("rep").alias(id_name), F.col("signature").alias(name))
    return pairs.join(side("a", "sig_a"), "a").join(side("b", "sig_b"), "b").select("a", "b", "sig_a", "sig_b").mapInArrow(run, "a long, b long")


def verified_pairs(pairs: DataFrame, texts: DataFrame, size: int, similarity: float) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity (compared in hundredths, exactly)."""
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_text, last_set = None, None
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                if (text := a.as_py()) != last_text or last_set is None:
                    last_text, (last_set,) = text, shingles([text], size)
                (other,) = shingles([b.as_py()], size)
                shared = len(np.intersect1d(last_set, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(last_set) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    side = lambda id_name, name: texts.select(F.col("doc_id").alias(id_name), F.col("text").alias(name))
    return pairs.join(side("b", "text_b"), "b").join(side("a", "text_a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def open_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of all buckets that hold several components, with ``component``, the bucket's ``size``,
    and ``asked``: whether the member is outside the bucket's largest component."""
    roots = components.select(F.col("id").alias("rep"), "component")
    grouped = members.join(roots, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    parts = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.sum("n").alias("size"), F.max_by("component", F.struct("n", "component")).alias("main"))
    still_open = grouped.join(sizes.where("parts > 1"), "bucket")
    asked = F.col("component") != F.col("main")
    return stored(still_open.select("bucket", "rep", "n_shingles", "component", "size", asked.alias("asked")), "open-buckets")


def links_in_blocks(members: DataFrame, classes: DataFrame, texts: DataFrame, size: int, similarity: float, miss: float) -> DataFrame:
    """Links between components inside large buckets, found without a row for each pair.

    Every member outside the largest component is compared with all members, block by block.  A pair that
    shares several buckets is compared in the first of them only.
    """
    least, percent = least_matches(similarity, miss), round(100 * similarity)

    def compare(table: pa.Table) -> pa.Table:
        rep, component, n = (table.column(c).to_numpy() for c in ("rep", "component", "n_shingles"))
        component, asks, asked = component.copy(), table.column("asks").to_numpy(), table.column("asked").to_numpy()
        signature = _bytes_column(table.column("signature"))
        bands = np.array(table.column("bands").to_pylist(), "i8")
        here = bands == table.column("bucket")[0].as_py()
        sets = [set(s.tolist()) for s in shingles(table.column("text").to_pylist(), size)]
        found = []
        for i in np.flatnonzero(asks):
            rest = ~asks & (component != component[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i])) & ~(asked & (rep < rep[i]))
            alive = np.flatnonzero(rest)
            same = bands[alive] == bands[i]
            alive = alive[here[alive, same.argmax(axis=1)]]
            matches = np.zeros(len(alive), "i4")
            for k, needed in enumerate(least):
                span = slice(k * BATCH, (k + 1) * BATCH)
                matches = matches + (signature[alive, span] == signature[i, span]).sum(axis=1)
                alive, matches = alive[matches >= needed], matches[matches >= needed]
            for j in alive.tolist():
                if component[i] != component[j]:
                    shared = len(sets[i] & sets[j])
                    if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                        found.append((min(rep[i], rep[j]), max(rep[i], rep[j])))
                        component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    counts = members.groupBy("bucket").agg(
        F.ceil(F.count_if("asked") / ASKED_BLOCK).alias("asked_blocks"), F.ceil(F.count("*") / BLOCK_MEMBERS).alias("blocks")
    )
    rows = members.join(counts, "bucket")
    block = lambda n: F.pmod(F.xxhash64("rep"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    asking = rows.where("asked").select("*", F.lit(True).alias("asks"), block("asked_blocks").alias("x"), every("blocks").alias("y"))
    all_rows = rows.select("*", F.lit(False).alias("asks"), every("asked_blocks").alias("x"), block("blocks").alias("y"))
    full = texts.select(F.col("doc_id").alias("rep"), "text").join(classes.select("rep", "signature", "bands"), "rep")
    units = asking.union(all_rows).join(full, "rep").drop("size", "asked_blocks", "blocks")
    return units.groupBy("bucket", "x", "y").applyInArrow(compare, "a long, b long")


def find_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8,
    miss: float = MISS_PROBABILITY,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words``-word runs (A-Z
    lower-cased) reaches ``similarity``; ``component_id`` is the smallest id that links lead to, and
    that document is kept.  Shorter texts are one run; null texts and texts without words have no
    set and are kept, as are rows with a null id (``component_id`` is null).  Rows that share an id get
    the same component.  An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(sketch(rows, shingle_words), "sketches")

    # Equal sets are one class, compared once; its smallest id stands for all.
    has_set = sketches.where("n_shingles > 0 and doc_id is not null")
    of_class = (F.first(c).alias(c) for c in ("signature", "bands"))
    classes = stored(has_set.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("rep"), *of_class), "set-classes")
    buckets = classes.select("rep", "n_shingles", F.explode("bands").alias("bucket"))
    shared = stored(buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min("rep").alias("low")).where("n > 1").drop("n"), "shared-buckets")
    met = stored(buckets.join(sized(shared), "bucket"), "bucket-members")
    reps = met.select(F.col("rep").alias("doc_id")).distinct()
    texts = stored(rows.join(sized(reps), "doc_id").distinct(), "candidate-texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        return verified_pairs(likely_pairs(pairs, classes, similarity, miss), texts, shingle_words, similarity)

    # First each document with the smallest one of each of its buckets: this connects most groups.
    first = met.where("low < rep").select(F.col("low").alias("a"), F.col("rep").alias("b")).distinct()
    done = connected_components(confirm(first))

    # Then all that share a bucket but no component: small buckets by pairs, large ones in blocks.
    grouped = open_buckets(met, done)
    small = grouped.where(F.col("size") <= SMALL_BUCKET)
    other = small.select("bucket", *(F.col(c).alias(f"{c}_b") for c in ("rep", "n_shingles", "component")))
    close = 100 * F.least("n_shingles", "n_shingles_b") >= round(100 * similarity) * F.greatest("n_shingles", "n_shingles_b")
    pairs = small.join(other, "bucket").where((F.col("component") < F.col("component_b")) & close)
    pairs = pairs.select(F.least("rep", "rep_b").alias("a"), F.greatest("rep", "rep_b").alias("b")).distinct()
    pairs = pairs.join(first, ["a", "b"], "left_anti")
    large = grouped.where(F.col("size") > SMALL_BUCKET)
    done = extend_components(done, confirm(pairs).union(links_in_blocks(large, classes, texts, shingle_words, similarity, miss)))

    found = classes.join(done, F.col("rep") == F.col("id"), "left").select(
        F.col("set_hash").alias("h"), F.col("n_shingles").alias("n"), F.coalesce("component", "rep").alias("class_component")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("class_component")).otherwise(F.col("doc_id"))
    all_rows = sketches.select("doc_id", "n_shingles", "set_hash")
    return all_rows.join(found, (F.col("set_hash") == F.col("h")) & (F.col("n_shingles") == F.col("n")), "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
