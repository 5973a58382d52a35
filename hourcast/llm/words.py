"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A column of texts arrives in a task as one Arrow buffer. Splitting it into
words and hashing each word takes a few array operations for a whole block of
texts, with no Python object per word. Blocks are bounded in bytes (a longer
text is a block of its own), so memory doesn't follow the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LOWER_BYTES = LOWER.tobytes()

#: Bytes that belong to words: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes that belong to words: digits, lower-case letters and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class WordBlock:
    """The words of the texts ``first`` to ``first + rows``: word i is ``data[starts[i]:ends[i]]``, of text ``row[i]`` in the block."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every task and run."""
        return hash_spans(self.data, self.starts, self.ends)


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n + 1 powers of the hash's base and of its inverse, modulo 2^64; kept up to a few blocks' length."""
    global _powers
    if len(_powers[0]) > n:
        return _powers
    size = max(n + 1, BLOCK_BYTES + 1)
    steps = np.full((2, size), _BASE)
    steps[1] = _BASE_INVERSE
    steps[:, 0] = 1
    made = (np.cumprod(steps[0]), np.cumprod(steps[1]))
    if size <= 8 * BLOCK_BYTES:
        _powers = made
    return made


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, from one running polynomial over the block."""
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def blocks(texts: pa.Array | pa.ChunkedArray, is_word: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """The words of each text with A-Z lower-cased, block by block. Null texts have none.

    ``is_word`` says which bytes belong to words. If it holds several numbers
    above 0, a word ends where the number changes.
    """
    for first, rows, data, offsets in text_blocks(texts, block_bytes):
        data = LOWER[data]
        kind = np.zeros(len(data) + 2, np.uint8)
        kind[1:-1] = is_word[data]
        edge = kind[1:] != kind[:-1]
        edge[offsets] = True  # a text's end ends its last word
        starts = np.flatnonzero(edge & (kind[1:] > 0))
        ends = np.flatnonzero(edge & (kind[:-1] > 0))
        row = np.searchsorted(offsets, starts, side="right") - 1
        yield WordBlock(first, rows, data, offsets, starts, ends, row)


def text_blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, texts, their bytes, the offsets of each in them)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    _, where, buffer = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        last = min(last, n)
        yield first, last - first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def hash_word(word: str | bytes) -> int:
    """The hash that :meth:`WordBlock.hashes` gives this word."""
    data = np.frombuffer(word.encode() if isinstance(word, str) else word, np.uint8)
    return int(hash_spans(data, np.array([0]), np.array([len(data)]))[0])
