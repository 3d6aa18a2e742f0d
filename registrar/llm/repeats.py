"""Repeated passages: every byte that a long enough earlier string also covers.

1. Each text is cut into segments of consecutive windows of `length` bytes.  A
   segment's key is the smallest hash of the 32-byte strings inside its
   windows, so equal windows have equal keys wherever they stand.
2. Segments meet by key, as hashes.  Of equal segments the first stays and the
   rest are repeats as a whole.  Only different segments under one key can still
   share a window: their bytes are fetched and fill shards of about a megabyte.
3. A shard's suffix array and common prefixes show the windows that occur more
   than once; all but the earliest are repeats.  Where one key's segments fill
   more than a shard, each shard's remaining windows are cut again by the hashes
   of longer strings, at last of whole windows, and meet under these keys.
4. Repeated ranges return to their documents, which are cut once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from registrar.llm.suffixes import common_prefixes, suffix_array
from registrar.llm.words import mix, range_hashes, slices, utf8_column

GRAM, LONGER_GRAM = 32, 64
SHARD_BYTES = 1 << 20
_SPREAD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_PLACE_BITS = 22
#: Keys keep 48 bits: a chance match only brings segments together that then differ.
_KEY_SHIFT = np.uint64(16)
_NO_ID = -2**63


def _lowest(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the strings of `gram` bytes in some bytes (fewer than 2^22), and the place of each window's lowest."""
    size = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    chunks = padded[:size].copy()
    for i in range(1, 8):
        chunks |= padded[i:size + i] << np.uint64(8 * i)
    count = size - gram + 1
    grams = chunks[:count] * _SPREAD[0]
    for i, at in enumerate([*range(8, gram - 8, 8), gram - 8], 1):
        grams = (grams ^ (grams >> np.uint64(29))) + chunks[at:at + count] * _SPREAD[i % 4]
    grams = mix(grams)
    # The lowest hash in a window, and of equal ones the leftmost, names its segment.
    lowest = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(count, dtype=np.uint64)
    span, reach = length - gram + 1, 1
    while reach * 2 <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < span:
        lowest = np.minimum(lowest[:reach - span], lowest[span - reach:])
    return grams, (lowest & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)


def _segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys, hashes, first windows and window counts of the segments of some bytes (fewer than 2^22)."""
    grams, places = _lowest(data, length, GRAM)
    firsts = np.concatenate(([0], np.flatnonzero(places[1:] != places[:-1]) + 1))
    counts = np.diff(np.append(firsts, len(places)))
    hashes = range_hashes(data, firsts, firsts + counts + length - 1)
    return (grams[places[firsts]] >> _KEY_SHIFT).view(np.int64), hashes.view(np.int64), firsts, counts


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            for first, last in slices(offsets):
                rows, keys, hashes, places = [], [], [], []
                block = SHARD_BYTES
                for row in range(first, last):
                    a, b = int(offsets[row]), int(offsets[row + 1])
                    for start in range(a, b - length + 1, block):
                        key, own, at, windows = _segments(data[start:min(start + block + length - 1, b)], length)
                        rows.append(np.full(len(key), row))
                        keys.append(key)
                        hashes.append(own)
                        places.append((at + (start - a)) * 128 + windows)
                if rows:
                    taken = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys)), pa.array(np.concatenate(hashes)), batch.column("id").take(taken),
                         batch.column("version").take(taken), pa.array(np.concatenate(places))],
                        names=["key", "hash", "id", "version", "place"])
    return run


def _merged(starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """The maximal runs covered by some ranges."""
    if len(starts):
        order = np.argsort(starts, kind="stable")
        starts, reach = starts[order], np.maximum.accumulate(ends[order])
        gaps = np.flatnonzero(starts[1:] > reach[:-1])
        yield from zip(starts[np.append(0, gaps + 1)].tolist(), reach[np.append(gaps, len(reach) - 1)].tolist())


def _fetch(length: int):
    """The bytes of each text's listed segments, and the merged ranges of those without a key, which are repeats."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            lists = batch.column("segments")
            bounds, found = lists.offsets.to_numpy(), lists.values
            place = found.field("place").to_numpy()
            begins, stops = place >> 7, (place >> 7) + (place & 127) + length - 1
            open_ = found.field("key").is_valid().to_numpy(zero_copy_only=False)
            for first, last in slices(offsets):
                at = int(bounds[first]) + np.flatnonzero(open_[bounds[first]:bounds[last]])
                rows = np.searchsorted(bounds, at, "right") - 1
                sizes = stops[at] - begins[at]
                ends = np.concatenate(([0], np.cumsum(sizes)))
                picked = data[np.arange(ends[-1]) + np.repeat(begins[at] + offsets[rows] - ends[:-1], sizes)]
                segments = pa.Array.from_buffers(pa.binary(), len(at), [
                    None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(picked)])
                yield _rows(batch, rows, found.field("key").take(pa.array(at)), segments, begins[at], stops[at])
                runs = []
                for row in range(first, last):
                    own = slice(bounds[row], bounds[row + 1])
                    runs += [(row, *x) for x in _merged(begins[own][~open_[own]], stops[own][~open_[own]])]
                if runs:
                    rows, *ranges = np.array(runs).T
                    yield _rows(batch, rows, batch.column("id").take(pa.array(rows)), pa.nulls(len(runs), pa.binary()), *ranges)
    return run


def _rows(batch: pa.RecordBatch, rows: np.ndarray, keys: pa.Array, segments: pa.Array, begins: np.ndarray,
          stops: np.ndarray) -> pa.RecordBatch:
    taken = pa.array(rows)
    return pa.RecordBatch.from_arrays(
        [keys, segments, batch.column("id").take(taken), batch.column("version").take(taken), pa.array(begins), pa.array(stops)],
        names=["key", "segment", "id", "version", "from", "to"])


def repeated_windows(segments: list[bytes], owners: list[tuple], length: int, open_from: int,
                     gram: int | None) -> tuple[list[tuple], list[tuple]]:
    """The byte ranges of some segments that occur earlier among them, and what others may still repeat.

    Ranges are ``(id, version, from, to)``.  The other windows of the segments
    from number `open_from` on return as ``(key, segment, id, version, from,
    to)``, cut by the lowest hash of the strings of `gram` bytes in them.
    """
    order = sorted(range(len(segments)), key=owners.__getitem__)
    sizes = np.array([len(segments[i]) + 1 for i in order])
    heads = np.concatenate(([0], np.cumsum(sizes)))
    text = np.frombuffer(b"\xff".join(segments[i] for i in order) + b"\xff", np.uint8)
    suffixes = suffix_array(text, length)
    repeats = common_prefixes(text, suffixes, length)
    owner = np.repeat(np.arange(len(order)), sizes)
    whole = np.arange(len(text)) + length < heads[owner + 1]
    suffixes = suffixes[whole[suffixes]]
    groups = np.flatnonzero(~repeats[suffixes])
    earliest = np.repeat(np.minimum.reduceat(suffixes, groups), np.diff(np.append(groups, len(suffixes))))
    later = np.zeros(len(text), bool)
    later[suffixes[suffixes != earliest]] = True

    def placed(starts: np.ndarray, stops: np.ndarray) -> list[tuple]:
        own = [owners[order[i]] for i in owner[starts].tolist()]
        return [(number, version, begin + a, begin + b + length - 1) for (number, version, begin), a, b in
                zip(own, (starts - heads[owner[starts]]).tolist(), (stops - heads[owner[starts]]).tolist())]

    found = placed(*_runs(np.where(later, 0, -1)))
    if open_from == len(segments):
        return found, []
    grams, places = _lowest(text, length, gram)
    still = (whole & ~later & (np.array(order) >= open_from)[owner])[:len(places)]
    starts, stops = _runs(np.where(still, places, -1))
    keys = (grams[places[starts]] >> _KEY_SHIFT).view(np.int64).tolist()
    cuts = [text[a:b + length - 1].tobytes() for a, b in zip(starts.tolist(), stops.tolist())]
    return found, [(key, cut, *place) for key, cut, place in zip(keys, cuts, placed(starts, stops))]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal values that are not -1."""
    edges = np.concatenate(([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]))
    kept = values[edges[:-1]] >= 0
    return edges[:-1][kept], edges[1:][kept]


def _compare(length: int, gram: int | None, shard_bytes: int):
    """Ranges that repeat within a shard, without a segment, and segments that are to meet again.

    Rows arrive sorted by key, id, version and place.  A key that fills more
    than a shard is cut again by strings of `gram` bytes.  Without `gram`, keys
    stand for whole windows, so a key's segments are equal and only one is held.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: list[bytes] = []
        owners: list[tuple] = []
        size, key, head, head_size, divided = 0, None, 0, 0, False
        for batch in batches:
            open_ = batch.column("segment").is_valid()
            yield pa.RecordBatch.from_arrays(batch.filter(pc.invert(open_)).columns, names=batch.schema.names)
            batch = batch.filter(open_)
            columns = (batch.column(c).to_pylist() for c in ("key", "segment", "id", "version", "from", "to"))
            found: list[tuple] = []
            for own_key, segment, number, version, begin, stop in zip(*columns):
                changes = own_key != key
                owner = (number, version, begin)
                if not changes and owner == owners[-1]:
                    continue
                if not changes and segment == segments[-1]:
                    found.append((number, version, begin, stop))
                    continue
                full = size >= shard_bytes or divided if changes else gram and size - head_size >= shard_bytes
                if segments and full:
                    open_from = 0 if divided else len(segments) if changes else head
                    yield from _compared(*repeated_windows(segments, owners, length, open_from, gram))
                    segments, owners, size, head_size, divided = [], [], 0, 0, not changes
                if changes:
                    head, head_size = len(segments), size
                segments.append(segment)
                owners.append(owner)
                size += len(segment)
                key = own_key
            yield from _compared(found, [])
        if segments:
            yield from _compared(*repeated_windows(segments, owners, length, 0 if divided else len(segments), gram))
    return run


def _compared(found: list[tuple], still: list[tuple]) -> Iterator[pa.RecordBatch]:
    rows = [(None, None, *x) for x in found] + still
    if rows:
        kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                         names=["key", "segment", "id", "version", "from", "to"])


_CUT = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()),
                     T.StructField("n_spans", T.LongType())])


def _without(whole_characters: bool):
    @F.arrow_udf(_CUT)
    def cut(text: pa.Array, ranges: pa.Array) -> pa.Array:
        kept, removed, spans = [], [], []
        for own, listed in zip(text, ranges):
            data = own.as_buffer().to_pybytes() if own.is_valid else b""
            parts, at, count, gone = [], 0, 0, 0
            found = [x.to_numpy() for x in listed.values.flatten()] if listed.is_valid else [np.zeros(0, int)] * 2
            for a, b in _merged(*found):
                while whole_characters and a < b and data[a] & 0xC0 == 0x80:
                    a += 1
                while whole_characters and a < b < len(data) and data[b] & 0xC0 == 0x80:
                    b -= 1
                parts.append(data[at:a])
                at, count, gone = b, count + (a < b), gone + b - a
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(gone)
            spans.append(count)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                           pa.array(spans, pa.int64())], _CUT.names)
    return cut


def dealt_by_key(pieces: DataFrame) -> DataFrame:
    """Segments of one key in one task, in order; finished ranges, which have no key, are spread over all tasks."""
    return (pieces.withColumn("key", F.coalesce("key", F.xxhash64("id", "version", "from")))
            .repartition("key").sortWithinPartitions("key", "id", "version", "from"))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    length: int = 100, whole_characters: bool = False, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The documents with three more columns: ``kept`` (binary), ``n_removed`` and ``n_spans``.

    `kept` is the text's UTF-8 bytes without every byte that lies in a string
    of `length` bytes which also starts earlier: in a document with a smaller
    id, or before in the same one.  Matches never cross documents and are
    judged on the input.  `length` is between 40 and 128; a task compares about
    `shard_bytes` (a megabyte at most) at once.  With
    `whole_characters`, a character of which only some bytes repeat stays.

    NULL texts are empty; a NULL id comes before all others.  Rows equal in id
    and text are one document; different texts under one id are separate
    documents in a fixed order.  Existing columns named like the new ones are
    replaced, all others stay.
    """
    others = [c for c in docs.columns if c not in (id_column, text_column, "kept", "n_removed", "n_spans")]
    keyed = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID)).alias("id"),
                        F.hash(text_column).alias("version"), F.col(text_column).alias("text"),
                        *([F.struct(*[F.col(f"`{c}`") for c in others]).alias("others")] if others else []))
    texts = keyed.select("id", "version", "text")
    segments = texts.mapInArrow(_cut(length), "key long, hash long, id long, version int, place long")
    equal, related = Window.partitionBy("key", "hash"), Window.partitionBy("key")
    # Rows equal in id and text are one document: their equal segments share a rank.
    met = (segments.withColumn("rank", F.rank().over(equal.orderBy("id", "version", "place")))
           .withColumn("differ", F.min("hash").over(related) != F.max("hash").over(related)))
    shared = (met.where("rank > 1 OR differ").withColumn("key", F.when(F.col("rank") == 1, F.col("key")))
              .groupBy("id", "version").agg(F.collect_list(F.struct("key", "place")).alias("segments")))
    schema = "key long, segment binary, id long, version int, `from` long, `to` long"
    pieces = (texts.join(shared, ["id", "version"]).select("id", "version", "text", "segments")
              .mapInArrow(_fetch(length), schema))
    for gram in (*([LONGER_GRAM] if LONGER_GRAM < length else []), length, None):
        pieces = dealt_by_key(pieces).mapInArrow(_compare(length, gram, shard_bytes), schema)
    ranges = pieces.groupBy("id", "version").agg(F.collect_list(F.struct("from", "to")).alias("ranges"))
    cut = keyed.join(ranges, ["id", "version"], "left").withColumn("cut", _without(whole_characters)("text", "ranges"))
    restored: dict[str, Column] = {id_column: F.expr(f"nullif(id, {_NO_ID})"), text_column: F.col("text")}
    restored |= {c: F.col(f"others.`{c}`") for c in others}
    return cut.select(*[restored[c].alias(c) for c in docs.columns if c in restored],
                      "cut.kept", "cut.n_removed", "cut.n_spans")
