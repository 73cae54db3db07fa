"""Vectorised scanning of text columns inside Spark tasks.

`mapInArrow` hands a task whole Arrow batches. The helpers here cut a batch
into slices of a few megabytes and find words and lines with numpy passes over
the UTF-8 bytes, so a text costs tens of nanoseconds per byte and memory stays
bounded whatever the batch size. A single text longer than a slice is scanned
whole.

Word and line hashes are 64-bit polynomial hashes over random byte values,
finished with an avalanche mix; equal strings always hash equally.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
WHITESPACE = np.zeros(256, bool)
WHITESPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20240229)
_BYTE_VALUE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """`base` to the powers 0..n-1 modulo 2**64, kept for the next slice."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        _powers[int(base)] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, row offsets) for runs of rows of about
    `limit` bytes. Null texts are empty."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, high, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


class Spans:
    """Runs of non-separator bytes in a slice: their byte range, row and hash."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separator: np.ndarray):
        inside = ~separator[data]
        n = len(data)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = offsets[:-1][offsets[:-1] < n]  # a run never crosses two rows
        first[edges] = inside[edges]
        edges = offsets[1:][offsets[1:] > 0] - 1
        last[edges] = inside[edges]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.first = np.searchsorted(self.start, offsets)  # index of each row's first run, then the total
        self.count = np.diff(self.first)
        self._data = data

    def hashes(self) -> np.ndarray:
        return range_hashes(self._data, self.start, self.end)


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end)."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * _power(_BASE_INVERSE, len(data) + 1)[start])


def words(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Words: runs of bytes other than ASCII white space."""
    return Spans(data, offsets, WHITESPACE)


_NEWLINE = np.zeros(256, bool)
_NEWLINE[0x0A] = True


def lines(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Non-empty lines between newline characters."""
    return Spans(data, offsets, _NEWLINE)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of `values` (one per byte or span) over each row's range."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def window_hashes(spans: Spans, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` successive words of one row, and the index
    of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(spans.row[:n] == spans.row[size - 1:])
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[first + k]
    return mix(total), first
