"""Vectorized hashing of the words and shingles of many texts at once.

Texts arrive as Arrow columns; the functions here work on their raw UTF-8
bytes with numpy, in slices of a few megabytes, so a batch of long texts
needs no more memory than a small multiple of one slice or of its longest text.
A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_VALUES = _BYTE_VALUES.copy()
_WORD_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = []


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least `length` of each."""
    if not _powers or len(_powers[0]) < length:
        size = max(length, SLICE_BYTES * 2)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[:] = tables
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary Arrow column and the offset of each value; nulls are empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about `limit` bytes together, or one longer text."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), count)
        yield first, last
        first = last


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """The hash of each of some ranges of bytes, whose starts and ends both ascend.

    They are hashed in blocks that end where a range ends, so temporary arrays
    stay small however long the data is.
    """
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(int(np.searchsorted(ends, starts[first] + SLICE_BYTES, "right")), first + 1)
        a, b = int(starts[first]), int(ends[last - 1])
        powers, inverses = _power_tables(b - a + 1)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(values[data[a:b]] * powers[:b - a], out=sums[1:])
        s, e = starts[first:last] - a, ends[first:last] - a
        hashes[first:last] = mix((sums[e] - sums[s]) * inverses[s])
        first = last
    return hashes


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and start of every word of some texts, and the number of words before each text."""
    size = len(data)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][(offsets[:-1] < offsets[1:])]
    opens[heads] = inside[heads]
    starts = np.flatnonzero(opens)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[heads[1:] - 1] = inside[heads[1:] - 1]
    ends = np.flatnonzero(closes) + 1
    return range_hashes(data, starts, ends, _WORD_VALUES), starts, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: `width` consecutive words, or all words of a shorter text."""
    words, _, firsts = word_hashes(data, offsets)
    factors = [np.uint64(pow(_BASE, 2 * i + 3, 1 << 64)) for i in range(width)]
    if len(words) >= width:
        count = len(words) - width + 1
        rolled = words[:count] * factors[0]
        for i in range(1, width):
            rolled += words[i:count + i] * factors[i]
        rolled = mix(rolled)
    sets = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= width:
            found = np.sort(rolled[a:b - width + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            sets.append(found[keep])
        elif b > a:
            whole = b - a
            for word in words[a:b].tolist():
                whole = (whole * _BASE + word) & 0xFFFFFFFFFFFFFFFF
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets

