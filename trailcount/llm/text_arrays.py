"""Vectorised hashing of words and byte windows for Arrow batches of texts.

A text column is taken as one byte array with row offsets. Hashes are polynomial
(prefix sums, so any span costs two lookups), 64 bits wide and equal in every process.
Rows are taken in slices of about ``SLICE_BYTES``, so memory follows the longest single
text and not the size of a batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_RNG = np.random.default_rng(20240229)
_BYTE_VALUE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[str, np.ndarray] = {}

#: Bytes that belong to a word: everything but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes that belong to a word of letters and digits: 0-9, A-Z, a-z and all of non-ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, SLICE_BYTES + (SLICE_BYTES >> 1))
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def slices(column: pa.Array | pa.ChunkedArray, first: int = 0):
    """Yield (first row, bytes, row offsets) of consecutive row slices; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        for chunk in column.chunks:
            yield from slices(chunk, first)
            first += len(chunk)
        return
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        yield first + row, data[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row]
        row = stop


def prefix_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Polynomial prefix sums; ``span_hash`` turns them into hashes of spans."""
    up, _ = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` up to ``end``, independent of where they stand."""
    _, down = _powers(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = NOT_SPACE, lower: bool = True):
    """Words of every row: (hash, row number, first byte, end byte), in reading order."""
    inside = kind[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    full = offsets[1:] > offsets[:-1]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return span_hash(prefix_sums(data, lower), start, end), row, start, end


def windows(word: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of one row, and the index of each window's first word."""
    if len(word) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    n = len(word) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + word[i: i + n]
    first = np.flatnonzero(row[:n] == row[size - 1:])
    return mix(total[first]), first


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, with the length at the end."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    cut = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return np.concatenate(([0], cut, [len(sorted_values)]))
