"""Suffix-array dedup: remove every byte that lies in a 200-byte string found elsewhere too.

Sorting all suffixes of a corpus moves every byte many times over.  Here each 200-byte string is
represented by the 96-byte gram inside it whose hash is smallest, so equal strings have equal grams.
Strings whose gram occurs once are unique.  A stretch of strings that share a gram, the same in two
places, is repeated as a whole.  What is left, mostly the borders of repeated passages, goes through
suffix sorting: multikey quicksort to a shallow depth, then blind tries for the suffixes that still agree.
Equal strings have their gram at the same offset, so the strings of a frequent gram are split by ranges of
offsets and by the bytes that all equal strings of a range share, until each task has few enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from colophon.llm.frames import sized, stored
from colophon.llm.words import BASE, VALUES, mix

#: Length of the strings that must not occur twice, and of the grams that represent them.
LENGTH, GRAM = 200, 96
#: Bytes up to which suffixes are sorted by multikey quicksort, and bytes that one pass takes.
SHALLOW, PASS = 32, 8
#: Stretches that are sorted together, on average; a gram with more of them is split.
SORTED_TOGETHER = 4000

_WEIGHTS = mix(np.arange(1, 6, dtype="u8"))


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut the 200-byte strings of a text into stretches that share a representative gram.

    Returns for each stretch the hash of the gram, a hash of all bytes in the stretch, the first and last
    start of its strings, and how far behind the last start the gram begins.
    """
    if len(data) < LENGTH:
        return (np.empty(0, "u8"),) * 2 + (np.empty(0, "i8"),) * 3
    grams, power, size, half = VALUES[np.frombuffer(data, "u1")], BASE, 1, None
    while size < 64:  # the hash of 2n bytes from two hashes of n bytes
        grams = grams[:-size] * np.uint64(power) + grams[size:]
        power, size = power * power % (1 << 64), 2 * size
        half = grams if size == 32 else half
    grams = mix(grams[: len(data) - GRAM + 1] * np.uint64(pow(BASE, 32, 1 << 64)) + half[64:])

    # The smallest hash in each window, and below it the place, so that the leftmost wins a tie.
    low, width, window = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype="u8"), 1, LENGTH - GRAM + 1
    while 2 * width <= window:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if window > width:
        low = np.minimum(low[: len(data) - LENGTH + 1], low[window - width :])
    place = (low & np.uint64(0xFFFFFFFF)).astype("i8")
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    end = last + LENGTH - GRAM
    third = (end - first) // 3
    parts = (grams[first], grams[first + third], grams[end - third], grams[end], (end - first).astype("u8"))
    return grams[place[first]], mix(sum(p * w for p, w in zip(parts, _WEIGHTS))), first, last, place[first] - last


def blind_trie(strings: list[bytes]) -> list[list[int]]:
    """Sort strings of one length; equal ones are listed together.

    A node knows only the depth at which its branches differ.  A new string follows the branches
    without comparing what lies between, is compared once with the string that it ends at, and joins it
    or branches off where the two differ.
    """
    leaf = lambda i: (None, [i])
    root = leaf(0)
    for i in range(1, len(strings)):
        new, node = strings[i], root
        while node[0] is not None:
            node = node[1].get(new[node[0]]) or next(iter(node[1].values()))
        old = strings[node[1][0]]
        if new == old:
            node[1].append(i)
            continue
        differs = int.from_bytes(new) ^ int.from_bytes(old)
        depth = len(new) - (differs.bit_length() + 7) // 8
        above, node = None, root
        while node[0] is not None and node[0] < depth:
            above, node = node, node[1][new[node[0]]]
        if node[0] == depth:
            node[1][new[depth]] = leaf(i)
            continue
        branch = (depth, {old[depth]: node, new[depth]: leaf(i)})
        if above is None:
            root = branch
        else:
            above[1][new[above[0]]] = branch
    found, open_nodes = [], [root]
    while open_nodes:
        depth, below = open_nodes.pop()
        if depth is None:
            found.append(below)
        else:
            open_nodes += [below[c] for c in sorted(below, reverse=True)]
    return found


def multikey_quicksort(text: bytes, starts: np.ndarray, groups: np.ndarray) -> list[np.ndarray]:
    """Sort the suffixes at ``starts`` within their groups by their first bytes; return those that still agree, together.

    Each step splits every open group in three, by whether the next eight bytes are less than, equal to or more
    than those of its middle suffix.  Only the equal ones go on to the bytes after.
    """
    # Eight bytes of text as one big-endian number, from any place on.
    words = np.ndarray((len(text) - PASS + 1,), ">u8", text, strides=(1,))
    order = np.argsort(groups, kind="stable")
    groups, depth, agreeing = groups[order], np.zeros(len(order), "i8"), []
    while len(order):
        edges = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
        sizes, done = np.diff(edges), depth[edges[:-1]] >= SHALLOW
        agreeing += [order[edges[k] : edges[k + 1]] for k in np.flatnonzero(done & (sizes > 1))]
        is_open = ~done & (sizes > 1)
        kept, sizes = np.repeat(is_open, sizes), sizes[is_open]
        order, depth = order[kept], depth[kept]
        following = words[starts[order] + depth].astype("u8")
        pivot = np.repeat(following[np.cumsum(sizes) - sizes // 2 - 1], sizes)
        depth += PASS * (following == pivot)
        groups = 3 * np.repeat(np.arange(len(sizes)), sizes) + (following >= pivot) + (following > pivot)
        by_group = np.argsort(groups, kind="stable")
        order, depth, groups = order[by_group], depth[by_group], groups[by_group]
    return agreeing


def repeated_suffixes(text: bytes, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first 200 bytes with another one of their group."""
    repeated = np.zeros(len(starts), bool)
    for agreeing in multikey_quicksort(text, starts, groups):
        for equal in blind_trie([text[s : s + LENGTH] for s in starts[agreeing].tolist()]):
            if len(equal) > 1:
                repeated[agreeing[equal]] = True
    return repeated


def halve(pieces: DataFrame) -> DataFrame:
    """Cut each stretch in two by the offset of the gram in its strings, and name the groups anew.

    The strings of a group have their gram ``low`` to ``high`` bytes after their start.  Equal ones agree in all
    bytes that every string of such a range has, so these bytes are part of the new name.
    """
    gram_at, middle = F.col("last") + F.col("lead"), F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct((middle + 1).alias("low"), "high"))
    cut = pieces.select("*", gram_at.alias("gram_at"), F.explode(halves).alias("h"))
    cut = cut.withColumn("from", F.greatest("first", F.col("gram_at") - F.col("h.high"))).withColumn("to", F.least("last", F.col("gram_at") - F.col("h.low")))
    part = lambda start, n: F.substring("bytes", start - F.col("first") + 1, n)
    common = part(F.col("gram_at") - F.col("h.low"), F.col("h.low") + LENGTH - F.col("h.high"))
    return cut.where(F.col("from") <= F.col("to")).select(
        F.xxhash64("gram", "h.low", common).alias("gram"), "key", F.col("from").alias("first"), F.col("to").alias("last"),
        (F.col("gram_at") - F.col("to")).alias("lead"), "asked", part(F.col("from"), F.col("to") - F.col("from") + LENGTH).alias("bytes"), "h.low", "h.high",
    )


def split_frequent(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups of few stretches to sort, and the stretches that are known to be repeated.

    Groups of too many are halved until they are small, or until all their strings are equal by their hash.
    """
    pieces, small = pieces.select("*", F.lit(0).alias("low"), F.lit(LENGTH - GRAM).alias("high")), []
    while True:
        frequent = stored(pieces.groupBy("gram").count().where(F.col("count") > SORTED_TOGETHER).select("gram"), "frequent-grams")
        if frequent.isEmpty():
            break
        small.append(pieces.join(sized(frequent), "gram", "left_anti"))
        left = pieces.join(sized(frequent), "gram", "left_semi")
        if len(small) > (LENGTH - GRAM).bit_length():  # every range is down to one offset
            return reduce(DataFrame.union, small), left.where("asked")
        pieces = stored(halve(left), "split-stretches")
    return reduce(DataFrame.union, small, pieces), pieces.limit(0)


def find_repeated_spans(docs: DataFrame) -> DataFrame:
    """For rows (``key``, ``text``): which starts of 200-byte strings are repeated, as ``key``, ``first``, ``last``."""

    names = ["key", "gram", "whole", "first", "last", "lead"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = [stretches((text.as_py() or "").encode()) for text in part.column(1)]
                column = lambda k, kind: pa.array([f[k].view("i8").astype(kind) for f in found], pa.list_(pa.from_numpy_dtype(kind)))
                yield pa.RecordBatch.from_arrays([part.column(0), column(0, "i8"), column(1, "i8"), column(2, "i4"), column(3, "i4"), column(4, "i1")], names)

    cut_texts = stored(docs.mapInArrow(cut, "key long, gram array<long>, whole array<long>, first array<int>, last array<int>, lead array<tinyint>"), "text-stretches")
    repeated = cut_texts.select(F.explode("gram").alias("gram")).groupBy("gram").count().where("count > 1").select("gram")
    every = cut_texts.select("key", F.inline(F.arrays_zip(*names[1:])))
    shared = stored(every.join(stored(repeated, "repeated-grams"), "gram"), "shared-stretches")

    # Equal stretches are repeated as a whole; one of them stands for all in the comparison with others.
    place = F.struct("key", "first", "last", "lead")
    kinds = stored(shared.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(place).alias("p")), "stretch-kinds")
    # Those with very many copies are few, and are looked up without a shuffle that brings the copies together.
    same, frequent = ["gram", "whole"], F.col("n") > SORTED_TOGETHER
    common, others = (kinds.where((F.col("n") > 1) & which).select(same) for which in (frequent, ~frequent))
    common = sized(common)
    known = shared.join(common, same, "left_semi").union(shared.join(common, same, "left_anti").join(others, same, "left_semi")).select("key", "first", "last")
    mixed = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1").select("gram")
    open_ones = kinds.join(mixed, "gram").select("p.key", F.struct("gram", "p.first", "p.last", "p.lead", (F.col("n") == 1).alias("asked")).alias("s"))
    wanted = stored(open_ones.groupBy("key").agg(F.collect_set("s").alias("wanted")), "open-stretches")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, found in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data, found = text.as_py().encode(), found.as_py()
                rows = [f | {"key": key, "bytes": data[f["first"] : f["last"] + LENGTH]} for f in found]
                yield pa.RecordBatch.from_pylist(rows, pieces)

    pieces = pa.schema([("gram", pa.int64()), ("key", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("lead", pa.int32()), ("asked", pa.bool_()), ("bytes", pa.binary())])
    # Only the keys may be broadcast: the stretches of a document can be many.
    texts = docs.join(sized(wanted.select("key")), "key", "left_semi").join(wanted, "key").dropDuplicates(["key"]).select("key", "text", "wanted")
    contexts = stored(texts.mapInArrow(fetch, "gram long, key long, first int, last int, lead int, asked boolean, bytes binary"), "stretch-texts")

    def compare(table: pa.Table) -> pa.Table:
        columns = table.to_pydict()
        firsts, lasts = np.array(columns["first"], "i8"), np.array(columns["last"], "i8")
        sizes = np.array([len(x) for x in columns["bytes"]])
        base, n = np.cumsum(sizes) - sizes, lasts - firsts + 1
        owner = np.repeat(np.arange(len(n)), n)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        # Equal strings have their gram at the same offset.
        gram, ahead = np.unique(columns["gram"], return_inverse=True)[1], lasts + np.array(columns["lead"]) - firsts
        again = repeated_suffixes(b"".join(columns["bytes"]), base[owner] + offset, gram[owner] * LENGTH + ahead[owner] - offset)
        again &= np.array(columns["asked"])[owner]
        start = np.flatnonzero(again & ~(np.append(False, again[:-1]) & (offset > 0)))
        end = np.flatnonzero(again & ~(np.append(again[1:], False) & np.append(offset[1:] > 0, False)))
        keys, at = np.array(columns["key"], "i8"), firsts[owner] + offset
        return pa.table({"key": keys[owner[start]], "first": at[start].astype("i4"), "last": at[end].astype("i4")})

    few, equal = split_frequent(contexts)
    groups = max(1, few.count() // SORTED_TOGETHER)
    borders = few.groupBy(F.pmod(F.xxhash64("gram"), F.lit(groups))).applyInArrow(compare, "key long, first int, last int")
    return known.union(borders).union(equal.select("key", "first", "last"))


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes, joined.

    A byte goes if any 200-byte string over it also starts at another place, in the same document or
    another; overlapping ones count, and no occurrence is spared.  Texts are taken as UTF-8 bytes, null
    as none.  A repeated row is another place, so its text goes in all copies; other columns are ignored.
    An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    spans = find_repeated_spans(rows.select("key", "text"))
    spans = stored(spans.groupBy(F.col("key").alias("k")).agg(F.collect_set(F.struct("first", "last")).alias("spans")), "repeated-spans")
    kind = rows.schema["doc_id"].dataType.simpleString()

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part, removed, n_spans, sizes, kept = batch.slice(i, 500), [], [], [], []
                for text, spans in zip(part.column(1), part.column(2)):
                    data = text.as_py().encode()
                    sizes.append(len(data))
                    if spans.is_valid:
                        found = spans.values
                        change = np.zeros(len(data) + 1, "i4")
                        np.add.at(change, found.field("first").to_numpy(), 1)
                        np.add.at(change, found.field("last").to_numpy() + LENGTH, -1)
                        gone = np.cumsum(change[:-1]) > 0
                        n_spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                        data = np.frombuffer(data, "u1")[~gone].tobytes()
                    else:
                        n_spans.append(0)
                    removed.append(sizes[-1] - len(data))
                    kept.append(data)
                counts = [pa.array(x, pa.int64()) for x in (sizes, removed, n_spans)]
                yield pa.RecordBatch.from_arrays([part.column(0), *counts, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(spans, F.col("key") == F.col("k"), "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(drop, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
