"""Collocations: phrases whose words occur together more often than apart, per language.

1. Tasks hash every n-gram and summarize them per range of hashes.  A Misra-Gries
   summary of a range holds more counters than the range's n-grams over the
   least count, so merged in any order it keeps every n-gram that is frequent.
2. The kept hashes set bits in a filter of fixed size.  A second pass counts
   exactly, by their words, the n-grams that pass it.
3. Each phrase is scored by its least favourable cut into two parts.

Hashes only decide what is counted in the second pass; a collision or a full filter
adds work and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registrar.llm.words import mix, range_hashes, slices, utf8_column
from registrar.runtime import materialize, run_folder

#: Counters of a summary, as a multiple of the fewest that keep all frequent n-grams; more leave fewer others.
SPARE = 4
#: Size of the filter between the passes.
FILTER_BITS = 1 << 27
#: N-grams that a task holds before it summarizes them, and bytes of text that it cuts into words at once.
HELD_GRAMS, TEXT_BYTES = 1 << 21, 1 << 20
KEY_BITS = 48

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD, _GAP, _BREAK = 0, 1, 2
_KIND = np.full(256, _WORD, np.uint8)
_KIND[[32, 9]] = _GAP
_KIND[[*b".,;:!?\n\v\f\r"]] = _BREAK
_FACTORS = np.random.default_rng(19820401).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of the texts with long ones cut where a piece ends, and the text of each part."""
    starts = []
    for text, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        starts.append((a, text))
        while b - a > TEXT_BYTES:
            end = a + TEXT_BYTES
            while end < b and _KIND[data[end - 1]] != _BREAK:
                ends = np.flatnonzero(_KIND[data[end:min(end + TEXT_BYTES, b)]] == _BREAK)
                end = end + int(ends[0]) + 1 if len(ends) else min(end + TEXT_BYTES, b)
            if end >= b:
                break
            a = end
            starts.append((a, text))
    return np.array([s for s, _ in starts] + [offsets[-1]], np.int64), np.array([t for _, t in starts], np.int64)


class _Grams:
    """The n-grams of some texts: hashes, and places to read their words from."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, most_words: int):
        data = _LOWER[data]
        kind = _KIND[data]
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = kind == _WORD
        begins = np.zeros(len(data) + 1, bool)
        begins[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | begins))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | begins))
        self.text = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(kind == _BREAK)[starts] + self.text
        hashes = range_hashes(data, starts, ends)
        seeds = languages[self.text]
        self.first, self.width, keys = [], [], []
        for width in range(1, most_words + 1):
            count = max(len(starts) - width + 1, 0)
            first = np.flatnonzero(piece[width - 1:] == piece[:count])
            rolled = seeds[first] + _FACTORS[-width]
            for i in range(width):
                rolled += hashes[first + i] * _FACTORS[i]
            keys.append(mix(rolled))
            self.first.append(first)
            self.width.append(np.full(len(first), width))
        self.keys = np.concatenate(keys)
        self.first, self.width = np.concatenate(self.first), np.concatenate(self.width)
        self._data, self._starts, self._ends = data, starts, ends

    def phrases(self, which: np.ndarray) -> list[bytes]:
        """The words of some n-grams, joined by single spaces."""
        data, starts, ends = self._data.tobytes(), self._starts.tolist(), self._ends.tolist()
        return [b" ".join([data[starts[i]:ends[i]] for i in range(first, first + width)])
                for first, width in zip(self.first[which].tolist(), self.width[which].tolist())]


def _grams(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[tuple[_Grams, list[str]]]:
    """The n-grams of the columns ``lang`` and ``text``, about `TEXT_BYTES` of text at a time, with each text's language."""
    for batch in batches:
        names = batch.column(0).to_pylist()
        seeds = {n: int.from_bytes(blake2b(n.encode(), digest_size=8).digest()) for n in set(names)}
        data, offsets = utf8_column(batch.column(1))
        offsets, texts = _parts(data, offsets)
        for a, b in slices(offsets, TEXT_BYTES):
            if offsets[a] < offsets[b]:
                own = [names[t] for t in texts[a:b]]
                yield _Grams(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a],
                             np.array([seeds[n] for n in own], np.uint64), most_words), own


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, a byte that tells how many, then all lowest bytes first."""
    width = max((int(values.max()).bit_length() + 7) // 8, 1)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    values = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1).T
    return values.view("<u8").ravel()


def _bounds(ranges: int) -> np.ndarray:
    """The first key of each range, and the end of the last."""
    return np.array([((r << KEY_BITS) + ranges - 1) // ranges for r in range(ranges + 1)], np.uint64)


def _summarize(ranges: int, most_words: int):
    """Exact counts of the n-gram hashes of a task, per range of hashes, after a row that only tells how many there are."""
    bounds = _bounds(ranges)

    def rows(keys: np.ndarray, mass: np.ndarray) -> pa.RecordBatch:
        keys, counts = np.unique(keys, return_counts=True)
        cuts = np.searchsorted(keys, bounds)
        mass += np.add.reduceat(np.append(counts, 0), np.minimum(cuts[:-1], len(counts))) * (cuts[:-1] < cuts[1:])
        full = np.flatnonzero(cuts[:-1] < cuts[1:])
        return pa.RecordBatch.from_arrays([
            pa.array(full, pa.int32()), pa.nulls(len(full), pa.int64()),
            pa.array([_packed(np.diff(keys[cuts[r]:cuts[r + 1]], prepend=bounds[r])) for r in full], pa.binary()),
            pa.array([_packed(counts[cuts[r]:cuts[r + 1]]) for r in full], pa.binary())], names=["part", "mass", "keys", "counts"])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass, held, size = np.zeros(ranges, np.int64), [], 0
        for grams, _ in _grams(batches, most_words):
            held.append(grams.keys >> np.uint64(64 - KEY_BITS))
            size += len(held[-1])
            if size >= HELD_GRAMS:
                yield rows(np.concatenate(held), mass)
                held, size = [], 0
        if size:
            yield rows(np.concatenate(held), mass)
        some = np.flatnonzero(mass)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(mass[some]), pa.nulls(len(some), pa.binary()),
                                          pa.nulls(len(some), pa.binary())], names=["part", "mass", "keys", "counts"])
    return summarize


class MisraGries:
    """Counters of the most frequent keys.  Each count is too low by `missed` at most, and keys without one occur no more often."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._waiting, self._size = [], 0

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of distinct keys; they wait until there are enough to be worth a pass over the summary."""
        self._waiting.append((keys, counts))
        self._size += len(keys)
        if self._size > max(self.capacity // 2, 1 << 16):
            self.settle()

    def settle(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self._waiting]])
        counts = np.concatenate([self.counts, *[c for _, c in self._waiting]])
        self._waiting, self._size = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        keys, counts = keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts
        over = len(keys) - self.capacity
        if over > 0:
            # Taking the largest count beyond the capacity from all counters removes it that often and once more.
            least = int(np.partition(counts, over - 1)[over - 1])
            self.missed += least
            keys, counts = keys[counts > least], counts[counts > least] - least
        self.keys, self.counts = keys, counts


def _frequent_bits(ranges: int, least_count: int, filter_bits: int):
    """Merge the summaries of each range and set the filter's bits of all keys that may occur `least_count` times.

    Rows come in the order of their ranges, those that tell a range's size first.
    """
    bounds = _bounds(ranges)

    def bits(summary: MisraGries) -> pa.RecordBatch:
        summary.settle()
        keys = summary.keys[summary.counts + summary.missed >= least_count]
        at = (keys >> np.uint64(KEY_BITS + 1 - filter_bits.bit_length())).astype(np.int64)
        first, last = (int(at[0]) // 8, int(at[-1]) // 8 + 1) if len(at) else (0, 0)
        flags = np.zeros((last - first) * 8, np.uint8)
        flags[at - first * 8] = 1
        return pa.RecordBatch.from_arrays([pa.array([first], pa.int64()), pa.array([np.packbits(flags).tobytes()], pa.binary())],
                                          names=["at", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None
        for batch in batches:
            for row in range(len(batch)):
                p, m, keys, counts = (c[row] for c in batch.columns)
                if p.as_py() != part:
                    if summary:
                        yield bits(summary)
                    part, mass, summary = p.as_py(), 0, None
                if m.is_valid:
                    mass += m.as_py()
                    continue
                summary = summary or MisraGries(SPARE * mass // least_count + 1)
                summary.merge(bounds[part] + np.cumsum(_unpacked(keys.as_py()), dtype=np.uint64), _unpacked(counts.as_py()).astype(np.int64))
        if summary:
            yield bits(summary)
    return merge


def _count(table, filter_bits: int, most_words: int):
    """Exact counts of the n-grams that pass the filter, and of all words as the phrase ''."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, languages in _grams(batches, most_words):
            at = (grams.keys >> np.uint64(65 - filter_bits.bit_length())).astype(np.int64)
            hits = np.flatnonzero((table.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1)
            _, one, counts = np.unique(grams.keys[hits], return_index=True, return_counts=True)
            one = hits[one]
            words = np.bincount(grams.text, minlength=len(languages))
            yield pa.RecordBatch.from_arrays([
                pa.array([languages[t] for t in grams.text[grams.first[one]]] + languages, pa.string()),
                pa.array(grams.phrases(one) + [b""] * len(languages), pa.binary()).cast(pa.string()),
                pa.array(np.concatenate((counts, words)))], names=["lang", "phrase", "n"])
    return count


def phrase_counts(docs: DataFrame, least_count: int, most_words: int = 3) -> DataFrame:
    """``lang, phrase, n`` for each phrase of up to `most_words` words that occurs `least_count` times in its language.

    The phrase ``''`` stands for all words of the language.  Phrases end at punctuation and line ends.  Texts of a NULL
    language count as ``und``; NULL and empty texts have no words; repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text != ''")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    summaries = texts.mapInArrow(_summarize(ranges, most_words), "part int, mass long, keys binary, counts binary")
    merged = (summaries.repartition(ranges, "part").sortWithinPartitions("part", F.col("mass").isNull())
              .mapInArrow(_frequent_bits(ranges, least_count, FILTER_BITS), "at long, bits binary"))
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in merged.toArrow().to_pylist():
        table[row["at"]:row["at"] + len(row["bits"])] |= np.frombuffer(row["bits"], np.uint8)
    counted = texts.mapInArrow(_count(spark.sparkContext.broadcast(table), FILTER_BITS, most_words),
                               "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least_count) | (F.col("phrase") == ""))


def _joined(words: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def collocations(docs: DataFrame, least_count: int = 10, most_words: int = 3, covered_percent: int = 50,
                 top: int = 2000) -> DataFrame:
    """The `top` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two words or more occurs ``a`` times among the language's ``n`` words.  Of all cuts into two parts, which
    occur ``l`` and ``r`` times, the one with the least ``score``, 1000000 * a * a / (l * r) rounded down, counts.  Phrases
    inside a longer one that occurs at least `covered_percent` as often are left out.  Equal scores rank by ``a``, then by
    phrase.  Nulls are treated as `phrase_counts` does.
    """
    counts = materialize(phrase_counts(docs, least_count, most_words), run_folder(docs.sparkSession, "phrases"), "counts")
    words = F.split("phrase", " ")
    found = counts.where("phrase LIKE '% %'").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    cuts = found.select("lang", "phrase", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.struct(
            k.alias("k"), _joined(F.col("words"), F.lit(1), k).alias("left"),
            _joined(F.col("words"), k + 1, F.size("words")).alias("right")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    exact = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r")}
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .withColumn("together", exact["a"] * exact["a"] * F.lit(1000000).cast("decimal(7,0)"))
              .withColumn("apart", exact["l"] * exact["r"]).withColumn("score", F.expr("together div apart"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    longer = found.where("size(words) > 2").select("lang", "a", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1), lambda count: F.transform(
            F.sequence(F.lit(1), F.size("words") - count + 1), lambda i: _joined(F.col("words"), i, count))))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("a"))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                              "n", F.col("cut.score").cast("long").alias("score"))
