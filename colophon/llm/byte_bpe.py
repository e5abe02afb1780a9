"""Byte-level BPE encoding and decoding in linear time.

Every piece of text is matched against the vocabulary with an Aho-Corasick automaton.  Encoding
takes the longest match at each place and steps back to a shorter one when two neighbours could not
stand side by side after all merges; which neighbours can is remembered.  The ids are exactly those
that merging pairs by rank gives.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from colophon.llm.frames import worker_state

#: Splits a text into the pieces that are encoded one by one.  White space is the Unicode property,
#: which unlike Python's ``\s`` leaves out the control characters 1C to 1F.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
split_words = re.compile(r"(?<=\S) (?=\S)").split
#: Bytes of encoded words that a Python worker remembers, about; beyond half of it, words that have not come
#: back are forgotten.  Executors keep their Python workers, so this memory stays taken during later jobs.
MEMORY = 120_000_000
#: Token pairs that a Python worker remembers at most, before it starts anew.
PAIRS = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token per line, in base64, with its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encoder and decoder for one table of ranks that holds all 256 single bytes."""

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES):
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.digits = {rank: str(rank) for rank in self.token}
        self.find_pieces = regex.compile(pieces).findall
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.shorter: dict[int, int | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.held = 0
        self.matcher = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            parts = self._merge(token, rank)
            if len(token) > 1 and len(parts) != 2:
                continue  # no sequence of merges ends in this token, so it only stands for a whole piece
            if len(token) > 1:
                self.halves[rank] = parts
                self.merged[parts] = rank
            self.matcher.add_word(token.decode("latin-1"), (len(token), rank))
        self.matcher.make_automaton()
        for _, rank in self.matcher.values():
            token = self.token[rank]
            prefixes = (ranks.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((r for r in prefixes if r is not None and (r in self.halves or len(self.token[r]) == 1)), None)

    def _merge(self, token: bytes, below: int) -> tuple[int, ...]:
        """The tokens that ``token`` consists of before the merge with rank ``below``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(self.ranks[p] for p in parts)

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens apart: undo their merges, latest first, and see
        whether a pair across the border would have been merged before."""
        latest = len(self.token) + 1
        while True:
            if self.merged.get((left, right), latest) < latest:
                return False
            a, b = self.halves.get(left), self.halves.get(right)
            if a is None and b is None:
                return True
            if b is None or a is not None and left > right:
                latest, left = left, a[1]
            else:
                latest, right = right + 1, b[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        longest = {}
        for end, (length, rank) in self.matcher.iter(piece.decode("latin-1")):
            longest.setdefault(end - length + 1, []).append(rank)
        ids: list[int] = []
        at, size, dead, fits = 0, len(piece), set(), self.fits
        rank = longest[0][-1]
        while at < size:
            end = at + len(self.token[rank])
            good = end not in dead
            if good and ids:
                pair = (ids[-1], rank)
                good = fits.get(pair)
                if good is None:
                    good = fits[pair] = self._fit(*pair)
            if good:
                ids.append(rank)
                at = end
                rank = longest[at][-1] if at < size else rank
            elif (shorter := self.shorter[rank]) is not None:
                rank = shorter
            else:
                dead.add(at)
                rank = ids.pop()
                at -= len(self.token[rank])
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.  A single space between other characters always starts a piece, so the
        words behind such spaces are encoded once and remembered."""
        if self.held > MEMORY // 2:
            self.known, self.older, self.held = {}, self.known, 0
        if len(self.fits) > PAIRS:
            self.fits.clear()
        first, *words = split_words(text)
        known, older = self.known, self.older
        for word in set(words).difference(known):
            known[word] = ids = older.pop(word, None) or self._encode_pieces(" " + word)
            self.held += 180 + len(word) + len(ids)
        return np.frombuffer(b"".join([self._encode_pieces(first), *map(known.__getitem__, words)]), "<u4")

    def _encode_pieces(self, text: str) -> bytes:
        ids = chain.from_iterable(self.encode_piece(piece.encode()) for piece in self.find_pieces(text))
        return array("I", ids).tobytes()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


def _coder(path: str) -> ByteBpe:
    return worker_state(path, lambda: ByteBpe(read_ranks(path)))


def shipped(docs: DataFrame, path: str) -> str:
    """Send a vocabulary file from the driver to all executors; returns the name to ask ``SparkFiles`` for."""
    docs.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id`` and ``ids`` (array of int) of every whole text; null encodes as empty.

    Each text is decoded again and compared; a difference raises ValueError.  Rows are encoded one by one: repeated rows and ids get one row each, an empty table none; other
    columns are ignored.
    """
    name = shipped(docs, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(SparkFiles.get(name))
        for batch in batches:
            for part in _slices(batch):
                texts = part.column(1).to_pylist()
                ids = [coder.encode(text or "").astype("i4") for text in texts]
                if any(coder.decode(own.tolist()) != (text or "").encode() for own, text in zip(ids, texts)):
                    raise ValueError("a text does not decode to itself")
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of what ``encode_documents`` gave."""
    name = shipped(encoded, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(SparkFiles.get(name))
        for batch in batches:
            for part in _slices(batch):
                texts = [coder.decode(ids or []) for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.binary())], ["doc_id", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again, keeping digests only.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, comma-joined) and
    ``decoded_sha256``; rows as in ``encode_documents``.
    """
    name = shipped(docs, ranks_path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(SparkFiles.get(name))
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = coder.encode(text.as_py() or "").tolist()
                counts.append(len(ids))
                of_ids.append(sha(",".join(map(coder.digits.__getitem__, ids)).encode()))
                of_text.append(sha(coder.decode(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _slices(batch: pa.RecordBatch, rows: int = 200) -> Iterator[pa.RecordBatch]:
    """A batch in parts, so that the ids of few texts are held at a time."""
    return (batch.slice(i, rows) for i in range(0, batch.num_rows, rows))
