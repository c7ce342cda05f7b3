"""Vectorised text primitives for Arrow batches: bytes, words and span hashes.

Tasks see texts as one byte array with row offsets. Words and fixed-length
strings are compared through 64-bit hashes of their bytes, computed for a whole
batch at once from prefix sums of a polynomial over the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; a single longer text is handled alone.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WHITE_SPACE = b"\t\n\x0b\x0c\r "


def slices(batches: Iterable[pa.RecordBatch], column: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batches`` with at most ``limit`` bytes in ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` (null: none) and the row offsets into them."""
    binary = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = binary.buffers()
    ends = np.frombuffer(offsets, np.int64)[binary.offset:binary.offset + len(binary) + 1]
    if data is None or not len(binary):
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _lower_case_map() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


#: A-Z to a-z, every other byte as it is.
LOWER = _lower_case_map()


def word_bytes(alphanumeric: bool = False) -> np.ndarray:
    """Which bytes belong to words: all but ASCII white space, or, if
    ``alphanumeric``, only ASCII letters, digits and all non-ASCII bytes."""
    if not alphanumeric:
        inside = np.ones(256, bool)
        inside[list(_WHITE_SPACE)] = False
        return inside
    return np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each row the number of its first word."""
    is_word = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], is_word[:-1])) if len(data) else is_word
    after = np.concatenate((is_word[1:], [False])) if len(data) else is_word
    starts = np.flatnonzero(is_word & (~before | edge[:-1]))
    ends = np.flatnonzero(is_word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = values ^ (values >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def _byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < count:
        known = np.ones(1, np.uint64)
        while len(known) < count:
            known = np.concatenate((known, known * np.uint64(pow(base, len(known), 1 << 64))))
        _POWERS[base] = known
    return known[:count]


class SpanHashes:
    """64-bit hashes of any spans of a byte array; equal strings hash alike."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * powers(_BASE, len(data)), out=self._sums[1:])
        self._shift_back = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._shift_back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Of each span of ``length`` bytes, by its start."""
        count = max(0, len(self._sums) - length)
        return mixed((self._sums[length:length + count] - self._sums[:count]) * self._shift_back[:count])


def joined_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` word hashes, by its first word."""
    count = max(0, len(words) - length + 1)
    total = np.zeros(count, np.uint64)
    for k in range(length):
        total = mixed(total + words[k:k + count] + np.uint64(k + 1))
    return total


def row_of(offsets: np.ndarray) -> np.ndarray:
    """The row that each element belongs to, from row offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
