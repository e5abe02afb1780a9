"""Token ids in length-delimited binary records, with an offset index for reads in any order.

A data file is a sequence of records::

    length of the body, u64 | masked crc32 of the length, u32 | body | masked crc32 of the body, u32

all little-endian.  A checksum is masked (rotated by 15 bits, plus a constant), so that checksums
stored inside other records cannot pass for one.  The body is compressed with zstd and holds the
document id and its token ids.  Beside each data file, an index file gives the byte offset, number
of tokens and document id of every record.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from colophon.llm.byte_bpe import shipped
from colophon.llm.frames import stored

MASK = 0xA282EAD8
HEAD = struct.Struct("<?qBI")  # has an id, document id, bytes per token id, number of token ids
INDEX = np.dtype([("has_id", "?"), ("doc_id", "<i8"), ("offset", "<u8"), ("n_tokens", "<u4")])
#: Words that a Python worker remembers at most, before it starts anew.
MEMORY = 1_500_000


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    length = struct.pack("<Q", len(body))
    return b"".join((length, struct.pack("<I", masked_crc(length)), body, struct.pack("<I", masked_crc(body))))


def read_frame(data: memoryview, at: int) -> bytes:
    """The body of the record at byte ``at``; damaged records raise ValueError."""
    length = bytes(data[at : at + 8])
    if len(length) < 8 or struct.unpack("<I", data[at + 8 : at + 12])[0] != masked_crc(length):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + struct.unpack("<Q", length)[0]
    body = bytes(data[at + 12 : end])
    if len(data) < end + 4 or struct.unpack("<I", data[end : end + 4])[0] != masked_crc(body):
        raise ValueError(f"damaged record at byte {at}")
    return body


def pack_body(doc_id: int | None, ids: np.ndarray) -> bytes:
    return HEAD.pack(doc_id is not None, doc_id or 0, ids.itemsize, len(ids)) + ids.tobytes()


def unpack_body(body: bytes) -> tuple[int | None, np.ndarray]:
    has_id, doc_id, width, n = HEAD.unpack_from(body)
    return doc_id if has_id else None, np.frombuffer(body, f"<u{width}", n, HEAD.size)


class WordEncoder:
    """Encodes texts word by word with a tokenizer whose tokens never cross white space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str], end_id: int) -> list[np.ndarray]:
        if len(self.known) > MEMORY:
            self.known.clear()
        words = [text.encode().split() for text in texts]
        new = list(set().union(*words).difference(self.known))
        kind, known = f"<u{self.width}", self.known
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)):
            known[word] = np.array(found.ids, kind).tobytes()
        end = np.array([end_id], kind).tobytes()
        return [np.frombuffer(b"".join([*map(known.__getitem__, own), end]), kind) for own in words]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that Spark knows by ``uri``."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize every whole text, append ``end_id`` and write the records in ascending order of id.

    Returns the manifest, one row per data file in that order: ``part``, ``file``, ``n_docs``,
    ``n_tokens`` and ``first_token`` (ids in all files before).  A task that is run again writes a new
    file and only finished tasks are listed, so readers go by the manifest, not by the folder.  Null
    texts are empty ones, null ids come first, repeated rows have a record each; an empty table gives an
    empty manifest; other columns are ignored.
    """
    name = shipped(docs, tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(SparkFiles.get(name)), TaskContext.get().partitionId()
        store, top = open_store(folder)
        path, entries, offset = f"{top}/part-{part:06d}-{uuid.uuid4().hex}", [], 0
        pack = zstandard.ZstdCompressor(level=1).compress
        out = None
        for batch in batches:
            for i in range(0, batch.num_rows, 200):
                rows = batch.slice(i, 200)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                if out is None:
                    store.create_dir(top, recursive=True)
                    out = store.open_output_stream(f"{path}.records", compression=None)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts, end_id)):
                    record = frame(pack(pack_body(doc_id, ids)))
                    out.write(record)
                    entries.append((doc_id is not None, doc_id or 0, offset, len(ids)))
                    offset += len(record)
        if out is None:
            return
        out.close()
        index = np.array(entries, INDEX)
        with store.open_output_stream(f"{path}.index", compression=None) as out:
            out.write(index.tobytes())
        row = {"part": part, "file": path, "n_docs": len(index), "n_tokens": int(index["n_tokens"].sum())}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(write, "part int, file string, n_docs long, n_tokens long"), "record-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_records(manifest: DataFrame, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (ids of all documents before), ``n_tokens`` and ``ids_crc32`` per record.

    The checksum is the unsigned crc32 of the ids as little-endian unsigned 32-bit integers.  Every
    record is found through the index and checked against its own checksums.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(f"{path}.index") as file:
                    index = np.frombuffer(file.read(), INDEX)
                starts = start + np.cumsum(index["n_tokens"], dtype="i8") - index["n_tokens"]
                with store.open_input_file(f"{path}.records") as file:
                    ends = [*index["offset"][1:].tolist(), file.size()]
                    for i in range(0, len(index), 500):
                        first = int(index["offset"][i])
                        file.seek(first)
                        data = memoryview(file.read(ends[min(i + 500, len(index)) - 1] - first))
                        ids, sizes, sums = [], [], []
                        for offset in index["offset"][i : i + 500].tolist():
                            doc_id, tokens = unpack_body(unpack(read_frame(data, offset - first)))
                            ids.append(doc_id)
                            sizes.append(len(tokens))
                            sums.append(zlib.crc32(tokens.astype("<u4")))
                        columns = [pa.array(x, pa.int64()) for x in (ids, starts[i : i + 500], sizes, sums)]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    files = manifest.select("file", "first_token")
    spread = files.repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
