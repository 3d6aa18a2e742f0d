"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation.

1. Every text becomes its set of word shingles, a MinHash signature and 40 band
   keys.  Texts with the same set collapse to the smallest id, so a group of
   exact copies costs one row per task.
2. Documents that share a band key are candidates.  A candidate can only reach
   the threshold if enough of its shingles occur in other candidates and the
   other set is about as large; both remove loose relatives of large groups
   before any pair is formed.
3. Each member of a bucket is first compared with the bucket's smallest one, which
   joins most near copies.  Buckets whose members are then still in different
   components are compared in blocks of bounded size.  Tasks compare the
   signatures of unconnected members in place and return only likely links, so no
   link between components is lost and pairs are never listed.
4. A candidate pair's signatures are compared in batches.  After each batch the
   pair is dropped if the probability that its similarity reaches the threshold
   is below `miss` given the matches so far.  Blocks also hold each member's
   smallest shingle hashes, which are the full set of most texts: pairs that
   stay just below the threshold end there instead of fetching both texts.
5. Pairs that survive are confirmed on their full shingle sets, and confirmed
   links are joined to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registrar.llm.urls import build_filter, possibly_listed
from registrar.llm.words import mix, shingle_sets, slices, utf8_column
from registrar.operators.graph import connected_components
from registrar.runtime import materialize, run_folder

BANDS, MOST_ROWS = 40, 8
HASHES = BANDS * MOST_ROWS
BATCH = 40
BLOCK = 2048
#: Shingle hashes that a block holds of each member.
SMALLEST = 1024
MEMBERS_PER_TASK_GROUP = 256

_random = np.random.default_rng(19970611)
_SHIFTS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
_FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def band_rows(percent: int, miss: float) -> int:
    """The most hashes per band that miss a pair at the threshold with a probability of at most `miss`."""
    fitting = [r for r in range(1, MOST_ROWS + 1) if (1 - (percent / 100)**r)**BANDS <= miss]
    return max(fitting, default=1)


def minimum_hashes(sets: list[np.ndarray], count: int) -> np.ndarray:
    """The first `count` minimum hashes of each non-empty set, one row each."""
    lengths = np.array([len(s) for s in sets])
    heads = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sets), count), np.uint32)
    for k in range(count):
        out[:, k] = np.minimum.reduceat((values ^ _SHIFTS[k]) * _FACTORS[k], heads)
    return out


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + signatures[:, i:BANDS * rows:rows])
    return keys.view(np.int64)


def _describe(width: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(1))
            for a, b in slices(offsets):
                sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], width)
                full = [i for i, s in enumerate(sets) if len(s)]
                low, high = np.zeros(b - a, np.int64), np.zeros(b - a, np.int64)
                signatures: list[bytes | None] = [None] * (b - a)
                bands: list[np.ndarray | None] = [None] * (b - a)
                if full:
                    found = minimum_hashes([sets[i] for i in full], HASHES)
                    keys = band_keys(found, rows)
                    for row, i in enumerate(full):
                        low[i] = np.add.reduce(mix(sets[i])).view(np.int64)
                        high[i] = np.bitwise_xor.reduce(mix(~sets[i])).view(np.int64)
                        signatures[i] = found[row].astype(np.uint8).tobytes()
                        bands[i] = keys[row]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(low), pa.array(high), pa.array(signatures, pa.binary()),
                     pa.array(bands, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "low", "high", "signature", "bands"])
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            for a, b in slices(offsets):
                sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], width)
                owners = np.repeat(np.arange(a, b), [len(s) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(owners)), pa.array(np.concatenate(sets).view(np.int64))],
                    names=["id", "shingle"])
    return run


def _smallest_hashes(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            for a, b in slices(offsets):
                sets = shingle_sets(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], width)
                smallest = [(s[:SMALLEST] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(a, b - a), pa.array(smallest, pa.binary())],
                                                 names=["id", "smallest"])
    return run


def possibly_similar(own: np.ndarray, others: list[np.ndarray], percent: int, miss: float) -> np.ndarray:
    """Which of the others' smallest shingle hashes allow the similarity with one's own.

    Sets of fewer than `SMALLEST` hashes are complete and decide exactly.  Of
    longer ones only the hashes up to the smaller last one are known on both
    sides; they are a random sample of the union, and a pair is dropped when
    its chance to reach the threshold is below `miss`.
    """
    unlimited, share = np.uint32(2**32 - 1), percent / 100
    lengths = np.array([len(o) for o in others])
    hashes, owners = np.concatenate(others), np.repeat(np.arange(len(others)), lengths)
    limits = np.where(lengths < SMALLEST, unlimited, [o[-1] for o in others])
    limits = np.minimum(limits, own[-1] if len(own) == SMALLEST else unlimited)
    known = hashes <= limits[owners]
    same = known & (own[np.minimum(np.searchsorted(own, hashes), len(own) - 1)] == hashes)
    shared = np.bincount(owners[same], minlength=len(others))
    union = np.bincount(owners[known], minlength=len(others)) + np.searchsorted(own, limits, "right") - shared
    doubt = -NormalDist().inv_cdf(miss) * np.sqrt(share * (1 - share) * union) + 1
    return 100 * (shared + np.where(limits < unlimited, doubt, 0)) >= percent * union


def needed_matches(percent: int, miss: float) -> list[int]:
    """For each batch of signature values, the fewest matches that keep a candidate.

    With a uniform prior, the similarity after m matches in n values follows a
    Beta(m + 1, n - m + 1) distribution; its mass above t equals the
    probability that a binomial of n + 1 trials with chance t is at most m.
    Signatures keep 8 bits of each hash; chance matches only keep more pairs.
    """
    t, needed = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        mass, m = 0.0, -1
        while mass < miss and m < n:
            m += 1
            mass += comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)
        needed.append(m)
    return needed


def _promising(needed: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES)
                           for c in ("left", "right"))
            alive, matches = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for step, least in enumerate(needed):
                part = slice(step * BATCH, (step + 1) * BATCH)
                matches[alive] += (left[alive, part] == right[alive, part]).sum(1)
                alive = alive[matches[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def matching_values(signatures: np.ndarray, own: np.ndarray) -> np.ndarray:
    """How many of a batch's signature values each row of `signatures` shares with one's own."""
    same = np.ascontiguousarray(signatures == own).view(np.uint64)
    # Each byte of a word counts its own column, then the product's highest byte adds them up.
    return (same.sum(1, dtype=np.uint64) * np.uint64(0x0101010101010101) >> np.uint64(56)).astype(np.int64)


class SmallestHashes:
    """The smallest shingle hashes of a block's members, numbered so that one member is compared with many at once."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.lengths = np.array([len(s) for s in sets])
        self.heads = np.concatenate(([0], np.cumsum(self.lengths)))
        distinct, self.numbers = np.unique(np.concatenate(sets), return_inverse=True)
        self.own = np.zeros(len(distinct), bool)

    def similar(self, i: int, others: np.ndarray, percent: int, miss: float) -> np.ndarray:
        """The members among `others` whose hashes allow the similarity with member `i`."""
        if 4 * len(others) < len(self.sets) or self.lengths.max() >= SMALLEST:
            return others[possibly_similar(self.sets[i], [self.sets[j] for j in others], percent, miss)]
        mine = self.numbers[self.heads[i]:self.heads[i + 1]]
        self.own[mine] = True
        shared = np.add.reduceat(self.own[self.numbers], self.heads[:-1], dtype=np.int64)[others]
        self.own[mine] = False
        return others[100 * shared >= percent * (self.lengths[i] + self.lengths[others] - shared)]


def _compare_blocks(percent: int, miss: float):
    """Likely links among the unconnected members of sorted groups, each one block or two blocks of a bucket."""
    needed = needed_matches(percent, miss)

    def likely(members: list[tuple[int, int, bytes, bytes]]) -> Iterator[tuple[int, int]]:
        if not members:
            return
        ids, components = (np.array([m[i] for m in members]) for i in (0, 1))
        values = np.frombuffer(b"".join(m[2] for m in members), np.uint8).reshape(-1, HASHES)
        batches = [np.ascontiguousarray(values[:, k:k + BATCH]) for k in range(0, HASHES, BATCH)]
        smallest = None
        # One member of each unconnected pair is outside the largest component, so only those look for others.
        _, numbers, counts = np.unique(components, return_inverse=True, return_counts=True)
        inside = numbers == counts.argmax()
        for i in np.flatnonzero(~inside).tolist():
            others = np.flatnonzero((numbers != numbers[i]) & (inside | (np.arange(len(members)) > i)))
            matches = np.zeros(len(others), np.int64)
            for step, least in enumerate(needed):
                matches += matching_values(batches[step][others], batches[step][i])
                others, matches = others[matches >= least], matches[matches >= least]
                if not len(others):
                    break
            if len(others):
                smallest = smallest or SmallestHashes([np.frombuffer(m[3], np.uint32) for m in members])
                others = smallest.similar(i, others, percent, miss)
            for j in others.tolist():
                yield max(ids[i], ids[j]), min(ids[i], ids[j])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, members = None, []
        for batch in batches:
            found: set[tuple[int, int]] = set()
            keys = zip(*(batch.column(c).to_pylist() for c in ("band", "low", "high")))
            rows = zip(*(batch.column(c).to_pylist() for c in ("id", "component", "signature", "smallest")))
            for key, row in zip(keys, rows):
                if key != group:
                    found.update(likely(members))
                    group, members = key, []
                members.append(row)
            yield _pairs(found)
        yield _pairs(set(likely(members)))
    return run


def _pairs(found: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["a", "b"])


def likely_links(buckets: DataFrame, components: DataFrame, described: DataFrame, percent: int, miss: float) -> DataFrame:
    """Candidate pairs ``a, b`` of different components inside the buckets, after pruning.

    `described` has the ``signature`` and the ``smallest`` hashes of each ``id``.
    """
    rows = buckets.join(components, buckets.id == components.node).select("band", "id", "rank", "component")
    open_ = (rows.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                      F.max("rank").alias("last")).where("least != most"))
    own, last = F.floor(F.col("rank") / BLOCK), F.floor(F.col("last") / BLOCK)
    dealt = (rows.join(open_, "band").select("band", "id", "component", own.alias("own"),
                                             F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other")))
    return (dealt.join(described.select("id", "signature", "smallest"), "id")
            .select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                    "id", "component", "signature", "smallest")
            .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
            .mapInArrow(_compare_blocks(percent, miss), "a long, b long").distinct())


def _confirm(width: int, percent: int):
    """Confirm the links of sorted groups, each a pivot's text followed by the texts to compare with it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, pivot = None, None
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            pivots, members = batch.column("b").to_pylist(), batch.column("a").to_pylist()
            groups = batch.column("part").to_pylist()
            found = []
            for first, last in slices(offsets):
                sets = shingle_sets(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], width)
                for i, own in zip(range(first, last), sets):
                    if members[i] is None:
                        group, pivot = (pivots[i], groups[i]), own
                    elif group == (pivots[i], groups[i]):
                        shared = len(np.intersect1d(own, pivot, assume_unique=True))
                        if 100 * shared >= percent * (len(own) + len(pivot) - shared):
                            found.append((members[i], pivots[i]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)],
                                             names=["a", "b"])
    return run


def pivot_links(pairs: DataFrame, described: DataFrame, percent: int, miss: float) -> DataFrame:
    """The pairs ``a, b`` that their signatures do not rule out."""
    left = described.select(F.col("id").alias("a"), F.col("signature").alias("left"))
    right = described.select(F.col("id").alias("b"), F.col("signature").alias("right"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(_promising(needed_matches(percent, miss)), "a long, b long"))


def confirmed_links(likely: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough.

    Each member's text travels once per pivot.  Pivots with many members are
    spread over several groups, each with its own copy of the pivot's text.
    """
    sizes = likely.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK_GROUP).alias("parts"))
    parted = likely.join(sizes, "b").select("a", "b", F.expr("pmod(xxhash64(a), parts)").alias("part"))
    wanted = parted.select("a", "b", "part", F.col("a").alias("id")).unionByName(
        sizes.select(F.lit(None).cast("long").alias("a"), "b",
                     F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                     F.col("b").alias("id")))
    return (wanted.join(texts, "id").select("b", "part", "a", "text")
            .repartition("b", "part").sortWithinPartitions("b", "part", F.col("a").asc_nulls_first())
            .mapInArrow(_confirm(width, percent), "a long, b long"))


def _buckets(members: DataFrame) -> DataFrame:
    """The band keys that several members share, with each member's rank and the first member.

    At least one member must be ``own``; buckets without any repeat another one.
    """
    band = Window.partitionBy("band")
    ranked = members.select("id", "band", F.count("*").over(band).alias("size"), F.min("id").over(band).alias("first"),
                            F.max("own").over(band).alias("own"), (F.row_number().over(band.orderBy("id")) - 1).alias("rank"))
    return ranked.where("size > 1 AND own").select("id", "band", "first", "rank")


def _with_repeated_ids(texts: DataFrame, described: DataFrame, folder: str, words: int, percent: int,
                       miss: float) -> DataFrame:
    """The result of `near_duplicates` where ids have several texts: rows are compared under numbers of their own,
    then the groups of rows that share an id are joined."""
    rows = materialize(texts.where("id IS NOT NULL").select(F.monotonically_increasing_id().alias("row"), "id", "text"),
                       folder, "numbered")
    found = near_duplicates(rows, "row", "text", words, percent, miss).join(rows.select("row", "id"), "row")
    found = materialize(found.select("id", "n_shingles", F.col("component_id").alias("group")), folder, "row-groups")
    first = found.groupBy("group").agg(F.min("id").alias("b"))
    components = connected_components(found.join(first, "group").select(F.col("id").alias("a"), "b"))
    return (found.join(components, found.id == components.node)
            .select("id", "n_shingles", F.col("component").alias("component_id"), (F.col("component") == F.col("id")).alias("kept"))
            .unionByName(described.where("id IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"),
                                                              F.lit(True).alias("kept"))))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when 100 times the shared shingles are at least
    `percent` times the shingles of both; a component's id is its smallest
    document id, and that document is kept.  A text with fewer than `words`
    words is one shingle.  NULL, empty and blank texts have no shingles, are
    linked with nothing and are kept.  Rows that repeat an id are one document
    with several texts, linked with whatever any of them resembles; rows with a
    NULL id are returned with a NULL component and kept.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = materialize(texts.mapInArrow(_describe(words, band_rows(percent, miss)), (
        "id long, n_shingles long, low long, high long, signature binary, bands array<long>")), folder, "described")
    filled = described.where("n_shingles > 0 AND id IS NOT NULL")
    texts_differ = "min(low) != max(low) OR min(high) != max(high)"
    if filled.groupBy("id").agg(F.expr(texts_differ).alias("several")).where("several").head(1):
        return _with_repeated_ids(texts, described, folder, words, percent, miss).withColumnRenamed("id", id_column)
    first = filled.groupBy("low", "high").agg(F.min("id").alias("b"))
    links = materialize(filled.select("low", "high", F.col("id").alias("a")).join(first, ["low", "high"]).select("a", "b"),
                        folder, "copies")
    members = (filled.join(links.select(F.col("b").alias("id")).distinct(), "id", "left_semi")
               .select("id", "bands").dropDuplicates(["id"]).select("id", F.explode("bands").alias("band"), F.lit(True).alias("own")))
    buckets = materialize(_buckets(members), folder, "related")
    related = buckets.select("id").distinct()
    # The filter's size is bounded; it keeps the texts of unrelated documents out of the shuffle.
    listed = possibly_listed(spark.sparkContext.broadcast(build_filter(related.select(F.xxhash64("id").alias("key")))))
    texts = materialize(texts.where("id IS NOT NULL").where(listed(F.xxhash64("id"))).join(related, "id", "left_semi"),
                        folder, "texts")
    shared = (texts.mapInArrow(_shingles(words), "id long, shingle long")
              .withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1")
              .groupBy("id").agg(F.count("*").alias("shared")))
    able = materialize(filled.join(shared, "id").where(F.col("shared") * 100 >= F.col("n_shingles") * percent)
                       .select("id", "n_shingles", "signature"), folder, "able").dropDuplicates(["id"])
    # Similar sets have similar sizes: each bucket is cut into overlapping classes of sizes within the threshold.
    # Sets of one class meet under its own number, so the next number only matters if sets of that class are there.
    size_class = F.floor(F.log("n_shingles") / F.lit(-log(percent / 100 - 1e-9))).cast("long")
    members = (buckets.join(able.select("id", "n_shingles"), "id")
               .withColumn("class", F.explode(F.array(size_class, size_class + 1)))
               .select("id", F.xxhash64("band", "class").alias("band"), (F.col("class") == size_class).alias("own")))
    buckets = materialize(_buckets(members), folder, "buckets")
    pairs = buckets.where("rank > 0").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct()
    likely = materialize(pivot_links(pairs, able, percent, miss), folder, "pivot-pairs")
    links = links.unionByName(confirmed_links(likely, texts, words, percent))
    components = materialize(connected_components(links), folder, "components")
    smallest = texts.mapInArrow(_smallest_hashes(words), "id long, smallest binary").dropDuplicates(["id"])
    likely = materialize(likely_links(buckets, components, able.join(smallest, "id"), percent, miss), folder, "block-pairs")
    found = materialize(confirmed_links(likely, texts, words, percent), folder, "block-links")
    if found.head(1):
        components = connected_components(components.toDF("a", "b").unionByName(found))
    return (described.join(components, described.id == components.node, "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.coalesce("component", "id").alias("component_id"),
                    (F.col("component").isNull() | (F.col("component") == F.col("id"))).alias("kept")))
