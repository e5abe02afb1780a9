"""Alignment of two tokenizers on the same texts.

Both token lists of a text cover the same bytes.  Where a token of one and a token of the other end
at the same byte, the text can be cut; between two such cuts stands a group of tokens of each.  The
common ends are found by galloping: each end of the shorter list is looked up in the longer one by
steps that double, then by halving.

Neither tokenizer has tokens that cross a single space between other characters, so a text is aligned
word by word, and words that come back are aligned once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from colophon.llm.byte_bpe import shipped
from colophon.llm.frames import BROADCAST_ROWS, stored, worker_state

#: Bytes of aligned words that a Python worker remembers, about; frequent words stay longer.
MEMORY = 80_000_000
#: Documents that are aligned together.
ROWS = 100

split_words = re.compile(r"(?<=\S) (?=\S)").split


def common_ends(a: np.ndarray, b: np.ndarray, from_a: np.ndarray | int = 0, from_b: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of all numbers that stand in both ascending lists.

    ``from_b`` says for each number of ``a`` from where on it may stand in ``b``, and ``from_a`` the reverse.
    """
    if len(a) > len(b):
        return common_ends(b, a, from_b, from_a)[::-1]
    low, high = np.zeros(len(a), "i8") + from_b, np.full(len(a), len(b))
    left, step = np.arange(len(a)), 1
    while len(left):
        reach = np.minimum(low[left] + step - 1, len(b) - 1)
        behind = (b[reach] < a[left]) & (reach + 1 < len(b))
        high[left[~behind]] = reach[~behind] + (b[reach[~behind]] < a[left[~behind]])
        left = left[behind]
        low[left] = reach[behind] + 1
        step *= 2
    while (low < high).any():
        middle = (low + high) // 2
        behind = (low < high) & (b[np.minimum(middle, len(b) - 1)] < a)
        low, high = np.where(behind, middle + 1, low), np.where(behind, high, middle)
    found = np.flatnonzero((low < len(b)) & (b[np.minimum(low, len(b) - 1)] == a))
    return found, low[found]


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, the
    others for characters from 256 on, in order."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Word(NamedTuple):
    groups: str  # ids by group, each group with a semicolon behind it
    counts: bytes  # tokens of A and of B, groups and links, as 64-bit numbers
    links: bytes  # each pair of linked ids as a 64-bit number


class Aligner:
    """Aligns a byte-level tokenizer (``a``) with one of pieces and single bytes (``b``), word by word."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.a = Tokenizer.from_file(byte_path)
        self.a.encode_special_tokens = True  # their strings in a text are ordinary text
        self.b = SentencePieceProcessor(model_file=piece_path)
        alphabet = byte_alphabet()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = bytes(alphabet.get(c, 63) for c in token)
        pieces = map(self.b.id_to_piece, range(self.b.vocab_size()))
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_length, self.b_length = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        #: Every id as text: of A inside a group and last in it, then of B likewise.
        self.shown = [f"{i}{mark}" for n, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for mark in marks for i in range(n)]
        self.recent: dict[str, Word | None] = {}
        self.older: dict[str, Word | None] = {}
        self.held = 0

    def align_words(self, words: list[str], a: list[list[int]], b: list[list[int]]) -> list[Word | None]:
        """Align each word with its tokens; None where a tokenizer doesn't spell the word."""
        spell = lambda table, tokens: b"".join(map(table.__getitem__, tokens))
        spelled = [spell(self.a_bytes, own) == spell(self.b_bytes, other) == word.encode() for word, own, other in zip(words, a, b)]
        if not all(spelled):
            found = iter(self.align_words(*([x for x, good in zip(side, spelled) if good] for side in (words, a, b))))
            return [next(found) if good else None for good in spelled]
        if not words:
            return []
        n_a, n_b = (np.fromiter(map(len, side), "i8", len(side)) for side in (a, b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), "i8") for side in (a, b))
        first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        last_a, last_b = common_ends(
            np.cumsum(self.a_length[ids_a]), np.cumsum(self.b_length[ids_b]), np.repeat(first_a, n_b), np.repeat(first_b, n_a)
        )

        # The places of common ends cut both lists into groups; their differences are the groups' sizes.
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        group_a, group_b = (np.repeat(np.arange(len(size)), size) for size in (size_a, size_b))
        start_b = last_b + 1 - size_b
        per_token = size_b[group_a]
        links_end = np.cumsum(per_token)
        beside = np.arange(links_end[-1]) + np.repeat(start_b[group_a] - links_end + per_token, per_token)
        links = np.repeat(ids_a, per_token) << 32 | ids_b[beside]

        order = np.empty(len(ids_a) + len(ids_b), "i8")
        place_a, place_b = np.arange(len(ids_a)), np.arange(len(ids_b))
        order[place_a + start_b[group_a]] = ids_a + len(self.a_bytes) * (place_a == last_a[group_a])
        order[place_b + last_a[group_b] + 1] = ids_b + 2 * len(self.a_bytes) + len(self.b_bytes) * (place_b == last_b[group_b])
        texts = list(map(self.shown.__getitem__, order.tolist()))

        to_a = first_a + n_a - 1
        n_links = np.diff(links_end[to_a], prepend=0)
        counts = np.stack([n_a, n_b, np.diff(group_a[to_a], prepend=-1), n_links], axis=1)
        flat, numbers = links.tobytes(), counts.tobytes()
        ends, link_ends = np.cumsum(n_a + n_b).tolist(), (8 * links_end[to_a]).tolist()
        return [
            Word("".join(texts[i:j]), numbers[32 * k : 32 * k + 32], flat[m:n])
            for k, (i, j, m, n) in enumerate(zip([0, *ends], ends, [0, *link_ends], link_ends))
        ]

    def words(self, wanted: set[str]) -> dict[str, Word | None]:
        """The alignment of all ``wanted`` words, new or remembered."""
        if self.held > MEMORY:
            self.recent, self.older, self.held = {}, self.recent, 0
        new = []
        for word in wanted.difference(self.recent):
            if word in self.older:
                self._remember(word, self.older[word])
            else:
                new.append(word)
        spaced = [f" {word}" for word in new]
        a = [found.ids for found in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        for word, aligned in zip(new, self.align_words(spaced, a, self.b.encode(new, num_threads=1))):
            self._remember(word, aligned)
        return self.recent

    def _remember(self, word: str, aligned: Word | None) -> None:
        self.recent[word] = aligned
        self.held += 400 + len(word) + (len(aligned.groups) + len(aligned.links) if aligned else 0)


def _aligner(byte_path: str, piece_path: str) -> Aligner:
    return worker_state((byte_path, piece_path), lambda: Aligner(byte_path, piece_path))


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level tokenizer A with a piece tokenizer B on every whole text with a space before it.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` (pairs of an A and a B
    token that share a group), ``groups`` (``a1,a2|b1;a3|b2,b3``: ids by group) and ``pairs`` (``a``, ``b``, ``links``
    for each pair of ids).  Null and empty texts have no tokens, nor have texts that one of the tokenizers doesn't
    spell byte by byte.  Repeated rows are aligned one by one, an empty table gives no rows, other columns are ignored.
    """
    names = [shipped(docs, path) for path in (byte_path, piece_path)]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*map(SparkFiles.get, names))
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                texts = [split_words(text) if text else [] for text in part.column(1).to_pylist()]
                words = aligner.words(set().union(*texts))
                counts, groups, pairs = [], [], []
                for text in texts:
                    found = [words[word] for word in text]
                    if None in found:
                        found = []
                    counts.append(np.frombuffer(b"".join([w.counts for w in found]), "i8").reshape(-1, 4).sum(axis=0))
                    groups.append("".join([w.groups for w in found])[:-1])
                    pairs.append(np.unique(np.frombuffer(b"".join([w.links for w in found]), "i8"), return_counts=True))
                ids, links = (np.concatenate(side) for side in zip(*pairs))
                flat = pa.StructArray.from_arrays([pa.array((ids >> 32).astype("i4")), pa.array(ids.astype("i4")), pa.array(links)], ["a", "b", "links"])
                offsets = pa.array(np.cumsum([0, *(len(i) for i, _ in pairs)]), pa.int32())
                numbers = (pa.array(column, pa.int64()) for column in np.stack(counts).T)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *numbers, pa.array(groups, pa.string()), pa.ListArray.from_arrays(offsets, flat)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs"],
                )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<struct<a:int,b:int,links:long>>"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of ids ``a`` and ``b``: ``docs``, how many documents link them, and ``best``, whether no other
    ``b`` is linked with ``a`` in more documents."""
    counts = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("docs"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def with_corpus_counts(aligned: DataFrame) -> DataFrame:
    """Add to a stored ``align_documents`` table ``n_best``, the links of best pairs, and ``count_sum``, the sum of
    ``docs`` over all links, and drop ``pairs``.

    Pairs that stand in many documents are few, since all their counts add up to the table's; they are sent to
    every task.  Only the others are shuffled.
    """
    aligned = aligned.withColumn("row", F.monotonically_increasing_id())
    counts = stored(pair_counts(aligned), "pair-counts")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") > total // BROADCAST_ROWS
    frequent = F.broadcast(counts.where(often))
    linked = aligned.select("row", F.inline("pairs"))
    rest = linked.join(frequent, ["a", "b"], "left_anti").join(counts.where(~often), ["a", "b"])
    sums = [F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("docs")).alias("count_sum")]
    known = linked.join(frequent, ["a", "b"]).groupBy("row").agg(*sums)
    both = known.union(rest.groupBy("row").agg(*sums)).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("n_best", "count_sum")))
    return aligned.drop("pairs").join(both, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])
