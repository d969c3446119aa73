"""Vectorised scanning of text batches: words, their hashes and word windows, without a Python
loop over words.

Texts arrive as Arrow string columns. They are cut into slices of half a megabyte, so working
arrays stay small whatever the batch size; one longer text makes a slice of its own. A word is a
maximal run of bytes outside a separator set. Separators are ASCII, so no UTF-8 character is
split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95


def byte_table(chars: bytes) -> np.ndarray:
    """A lookup table that is True for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(chars, dtype=np.uint8)] = True
    return table


#: Space and the control characters from tab to carriage return.
WHITESPACE = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash (modulo-2^64 arithmetic)."""
    h = (h ^ (h >> np.uint64(32))) * _ODD
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; faster than numpy's own way, which hashes them."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


@dataclass
class Slice:
    """Consecutive texts of a batch as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def running_hash(self, fold: bool = False) -> np.ndarray:
        """Prefix sums from which span_hash takes the hash of any span; fold lower-cases A-Z."""
        data = _FOLD[self.data] if fold else self.data
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[data] * _powers(_table_size(len(data)))[0][: len(data)], out=sums[1:])
        return sums

    def span_hash(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal spans have equal hashes wherever they stand."""
        return mix((sums[end] - sums[start]) * _powers(_table_size(len(self.data)))[1][start] + (end - start).astype(np.uint64))

    def words(self, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word."""
        n = len(self.data)
        inside = np.zeros(n + 2, dtype=bool)
        inside[1:-1] = ~separators[self.data]
        breaks = np.zeros(n + 1, dtype=bool)
        breaks[self.offsets] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
        return start, end, np.searchsorted(self.offsets, start, side="right") - 1


def _table_size(n: int) -> int:
    return max(SLICE_BYTES, 1 << max(n, 1).bit_length())


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of at most ``limit`` bytes or one text; NULL reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        to = min(to, len(texts))
        yield Slice(at, raw[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def windows(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside one text, with the index of its first word."""
    last = len(hashes) - width + 1
    if last <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(text[:last] == text[width - 1 :])
    total = np.zeros(len(at), dtype=np.uint64)
    for _ in range(width):
        total = total * np.uint64(_BASE) + hashes[at]
        at = at + 1
    return mix(total + np.uint64(width)), at - width


class WordCache:
    """Token ids by word: each distinct word is encoded once, and at most ``limit`` are remembered."""

    limit = 1_000_000

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the number of ids of each word."""
        raise NotImplementedError

    def look_up(self, part: Slice, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given spans in a row, and how many stand before each span and at the end."""
        hashes, first, inverse = np.unique(part.span_hash(part.running_hash(), start, end), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > self.limit:
            self.forget()
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[at] != hashes) if len(self.known) else np.arange(len(hashes))
        if len(new):
            data = part.data.tobytes()
            ids, sizes = self.encode([data[start[i] : end[i]] for i in first[new]])
            into = np.searchsorted(self.known, hashes[new])
            self.place = np.insert(self.place, into, len(self.ends) - 1 + np.arange(len(new)))
            self.known = np.insert(self.known, into, hashes[new])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.known, hashes)
        word = self.place[at][inverse] if len(hashes) else np.zeros(0, np.int64)
        lengths = self.ends[word + 1] - self.ends[word]
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self.ids[np.repeat(self.ends[word] - total[:-1], lengths) + np.arange(total[-1])], total
