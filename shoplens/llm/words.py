"""Vectorised words of text columns: positions and 64-bit hashes for whole Arrow batches.

A word is a run of bytes outside ASCII white space (``[^\\x20\\x09-\\x0D]+``).  Batches are
worked through in slices of about a megabyte, so memory stays flat for any batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1))


_FOLDED, _EXACT = _byte_values(True), _byte_values(False)
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse up to n, kept for the next slice."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES) * 5 // 4
        _POWERS[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, base)]))
                      for base in (_BASE, _BASE_INVERSE)]
    return _POWERS[0], _POWERS[1]


@dataclass
class TextSlice:
    """Consecutive rows of a column as one byte array; word arrays are in text order."""

    first_row: int
    row_bounds: np.ndarray  # byte offset of each row's start, and the end
    data: np.ndarray  # uint8
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    word_bounds: np.ndarray  # index of each row's first word, and the number of words

    @property
    def rows(self) -> int:
        return len(self.row_bounds) - 1

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """One 64-bit hash per word, with A-Z read as a-z if asked."""
        return span_hashes(self.data, self.starts, self.ends, fold_case)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.word_bounds))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they lie."""
    power, inverse = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The rows of a string column in slices of about ``slice_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        until = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        bounds = offsets[row:until + 1] - offsets[row]
        part = data[offsets[row]:offsets[until]]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~_SPACE[part]
        first = inside[1:] & ~inside[:-1]
        last = inside[:-1] & ~inside[1:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(part))]
        joined = edges[inside[edges] & inside[edges + 1]]  # a word ends where its row ends
        first[joined] = True
        last[joined] = True
        starts, ends = np.flatnonzero(first[:-1]), np.flatnonzero(last)
        yield TextSlice(row, bounds, part, starts, ends, np.searchsorted(starts, bounds))
        row = until
