"""Document fingerprints that add up over paragraphs.

A paragraph (a line of the text) is hashed to a wide vector: 16 lanes of 64
bits, which are its SHAKE-128 digest of 1,024 bits, and 256 lanes of 32 bits
that count its 12-byte strings with random signs.  A document's fingerprint is the sum of its
paragraphs' vectors modulo 2^64 and 2^32.  It does not depend on their order,
and a paragraph is inserted or deleted by adding or subtracting its vector.
The first lanes decide equality, the counts measure likeness.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.words import mix, range_hashes, slices, utf8_column

EXACT, NEAR, GRAM = 16, 256, 12
SIZE = EXACT * 8 + NEAR * 4
#: Paragraphs whose digests are held at once.
DIGESTS = 1 << 14


def _digest_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """The sums of the paragraphs' digests per text, lane by lane."""
    sums, view = np.zeros((count, EXACT), np.uint64), memoryview(np.ascontiguousarray(data))
    for first in range(0, len(starts), DIGESTS):
        part = slice(first, first + DIGESTS)
        digests = b"".join(hashlib.shake_128(view[s:e]).digest(EXACT * 8)
                           for s, e in zip(starts[part].tolist(), ends[part].tolist()))
        heads = np.flatnonzero(np.diff(owner[part], prepend=-1))
        sums[owner[part][heads]] += np.add.reduceat(np.frombuffer(digests, np.uint64).reshape(-1, EXACT), heads)
    return sums


def _vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprints of some texts, one row of bytes each."""
    count = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((offsets[1:], breaks)), kind="stable")
    owner = np.repeat(np.arange(count), np.diff(np.searchsorted(breaks, offsets)) + 1)
    hashes = range_hashes(data, starts, ends)
    exact = _digest_sums(data, starts, ends, owner, count)
    near = np.zeros(count * NEAR, np.int64)

    def add(owners: np.ndarray, features: np.ndarray) -> None:
        places = owners * NEAR + (features & np.uint64(NEAR - 1)).astype(np.int64)
        plus = (features >> np.uint64(40) & np.uint64(1)).astype(bool)
        near[:] += np.bincount(places[plus], minlength=len(near)) - np.bincount(places[~plus], minlength=len(near))

    short = (ends - starts < GRAM) & (ends > starts)
    add(owner[short], hashes[short])
    long = ends - starts >= GRAM
    for first, last in slices(np.concatenate(([0], np.cumsum((ends - starts)[long])))):
        s, e, o = starts[long][first:last], ends[long][first:last], owner[long][first:last]
        a, b = int(s[0]), int(e[-1])
        inside = np.zeros(b - a + 1, np.int32)
        np.add.at(inside, s - a, 1)
        np.add.at(inside, e - a - GRAM + 1, -1)
        places = np.flatnonzero(np.cumsum(inside[:-1]) > 0)
        part = data[a:b]
        words = np.zeros(len(part) - 3, np.uint32)
        for i in range(4):
            words |= part[i:len(part) - 3 + i].astype(np.uint32) << np.uint32(8 * i)
        grams = (words[places].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                 + words[places + 4] * np.uint64(0xC2B2AE3D27D4EB4F) + words[places + 8] * np.uint64(0x165667B19E3779F9))
        add(np.repeat(o, e - s - GRAM + 1), mix(grams))
    return np.concatenate((exact.view(np.uint8).reshape(count, -1),
                           near.astype(np.uint32).view(np.uint8).reshape(count, -1)), 1)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in rows], pa.binary())


@F.arrow_udf(T.BinaryType())
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of each text.  NULL counts as empty, which is one empty paragraph."""
    data, offsets = utf8_column(text)
    parts = [_vectors(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in slices(offsets)]
    return _binary(np.concatenate(parts) if parts else np.zeros((0, SIZE), np.uint8))


def _lanes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The two kinds of lanes; a NULL fingerprint is that of no paragraphs."""
    rows = np.frombuffer(b"".join(x or bytes(SIZE) for x in column.to_pylist()), np.uint8).reshape(-1, SIZE)
    return rows[:, :EXACT * 8].copy().view(np.uint64), rows[:, EXACT * 8:].copy().view(np.int32)


@F.arrow_udf(T.BinaryType())
def inserted(whole: pa.Array, part: pa.Array) -> pa.Array:
    """The fingerprint after inserting the paragraphs of another one."""
    (a, b), (c, d) = _lanes(whole), _lanes(part)
    return _binary(np.concatenate(((a + c).view(np.uint8), (b + d).view(np.uint8)), 1))


@F.arrow_udf(T.BinaryType())
def deleted(whole: pa.Array, part: pa.Array) -> pa.Array:
    """The fingerprint after deleting the paragraphs of another one."""
    (a, b), (c, d) = _lanes(whole), _lanes(part)
    return _binary(np.concatenate(((a - c).view(np.uint8), (b - d).view(np.uint8)), 1))


@F.arrow_udf(T.DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """1 for equal fingerprints, else the cosine of their counts, at least 0: about the share of text in common."""
    (a, b), (c, d) = _lanes(left), _lanes(right)
    b, d = b.astype(float), d.astype(float)
    norms = np.sqrt((b * b).sum(1) * (d * d).sum(1))
    cosine = np.divide((b * d).sum(1), norms, out=np.zeros(len(b)), where=norms > 0)
    equal = (a == c).all(1) & (b == d).all(1)
    return pa.array(np.where(equal, 1.0, np.clip(cosine, 0, 1)))
