"""Suffix arrays by prefix doubling.

Suffixes are sorted by their first seven bytes.  Those that agree are then
sorted by the ranks of the suffixes that follow these bytes, which doubles the
compared length each time.  Suffixes that differ early are settled early, so
later steps sort only the repeated parts of a text.
"""

from __future__ import annotations

import numpy as np

_FIRST = 7


def _groups(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys, where the run of equal ones around each starts, and whether it has others."""
    opens = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    starts = np.maximum.accumulate(np.where(opens, np.arange(len(ranked)), 0))
    return starts, ~(opens & np.append(opens[1:], True))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The starts of the suffixes of some bytes, sorted by at least their first `depth` bytes.

    Suffixes that agree in all of those bytes are neighbours in any order.
    """
    size = len(data)
    padded = np.concatenate((data, np.zeros(_FIRST, np.uint8))).astype(np.uint64)
    # The lowest byte counts the real ones, so a text's end sorts before a zero byte.
    keys = np.minimum(np.arange(size, 0, -1), _FIRST).astype(np.uint64)
    for i in range(_FIRST):
        keys |= padded[i:size + i] << np.uint64(56 - 8 * i)
    suffixes = np.argsort(keys)
    starts, tied = _groups(keys[suffixes])
    ranks = np.full(size + 1, -1, np.int64)
    ranks[suffixes] = starts
    places, covered = np.flatnonzero(tied), _FIRST
    while covered < depth and len(places):
        found = suffixes[places]
        keys = ranks[found] * (size + 1) + ranks[np.minimum(found + covered, size)] + 1
        order = np.argsort(keys)
        found = suffixes[places] = found[order]
        starts, tied = _groups(keys[order])
        ranks[found] = places[starts]
        places, covered = places[tied], covered * 2
    return suffixes


def common_prefixes(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """For each position, in text order, whether `depth` bytes (8 at least) agree with the suffix sorted before it."""
    size = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    chunks = np.zeros(size, np.uint64)
    for i in range(8):
        chunks |= padded[i:size + i] << np.uint64(8 * i)
    before = np.full(size, -1, np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    alive = np.flatnonzero((before >= 0) & (np.arange(size) + depth <= size) & (before + depth <= size))
    for offset in [*range(0, depth - 8, 8), depth - 8]:
        alive = alive[chunks[alive + offset] == chunks[before[alive] + offset]]
    agrees = np.zeros(size, bool)
    agrees[alive] = True
    return agrees
