"""Hashes of all words of many texts at once, in numpy.

A word is a run of bytes between ASCII white space, with A-Z lower-cased.  Its hash is a polynomial
over random values of its bytes, modulo 2**64; differences of running sums give it for every word.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

#: Stands behind each text as a word of its own; the byte never occurs in UTF-8.
END = b"\xff"
#: Bytes that are hashed together, unless one text is longer.
PIECE = 1 << 18

_RANDOM = np.random.default_rng(7)
VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
BLANK = np.zeros(256, bool)
BLANK[list(b" \t\n\x0b\x0c\r")] = True


class Words(NamedTuple):
    hashes: np.ndarray  # u8, one for each word and text end
    endings: np.ndarray  # the last two bytes of each word as a number; of a single byte, the byte
    ends: np.ndarray  # where each text's end stands in the arrays


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``BASE`` and of its inverse, modulo 2**64."""
    bases = np.full((2, size), [[BASE], [pow(BASE, -1, 1 << 64)]], "u8")
    bases[:, 0] = 1
    return tuple(np.multiply.accumulate(bases, axis=1))


def _hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``data`` starts and ends with white space."""
    codes = np.frombuffer(data, "u1")
    power, inverse = _powers(max(PIECE * 2, 1 << len(data).bit_length()))
    sums = np.cumsum(VALUES[codes] * power[: len(codes)])
    edges = np.flatnonzero(np.diff(BLANK[codes]))  # last byte before each word, last byte of it
    before, last = edges[::2], edges[1::2]
    hashes = mix((sums[last] - sums[before]) * inverse[before])
    return hashes, np.where(last - before > 1, codes[last - 1], 0).astype("i4") * 256 + codes[last]


def hash_words(texts: list[str | None]) -> Words:
    """The words of all texts in order, each text followed by its end; a null text is an empty one."""
    pieces, held, size = [], [b" "], 0
    for text in texts:
        data = (text or "").encode().lower()
        held += (data, b" ", END, b" ")
        size += len(data)
        if size > PIECE:
            pieces.append(_hash_words(b"".join(held)))
            held, size = [b" "], 0
    if len(held) > 1 or not pieces:
        pieces.append(_hash_words(b"".join(held)))
    hashes, endings = (np.concatenate(x) for x in zip(*pieces))
    return Words(hashes, endings, np.flatnonzero(endings == END[0]))
