"""Benchmark items inside documents, found by latent semantic retrieval.

1. Document frequencies of hashed words are counted over all documents.
2. The benchmark's passages, of up to 64 words, become TF-IDF vectors.  A randomized SVD, whose
   products Spark computes from the passages and sums by word, gives the latent
   space in which they differ.  A space has as many dimensions as passages, at
   most `RANK`, so none of them fades; further passages get a space of their own.
3. Every text is read as overlapping passages of 16 words.  A passage whose
   known words are too small a part of it to reach the cosine threshold is
   dropped; the others are compared with the benchmark in the latent space.
4. A candidate is confirmed by the longest common subsequence of the item's
   words and the text around the passage, and by the item's answer.

Benchmarks of more than `BLOCK_WORDS` words are handled in blocks, so what
tasks hold of a benchmark is bounded and no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.words import slices, utf8_column, word_hashes

TERM_BITS = 20
RANK = 256
BLOCK_WORDS = 1 << 16
PASSAGE, STEP = 16, 8
ITEM_PASSAGE = 64
COSINE = 0.35
COMMON, VERBATIM, ANSWER = 0.6, 0.8, 0.5


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts that hold each hashed word, summed over a task's texts; term -1 counts the texts."""
    counts, texts = np.zeros(1 << TERM_BITS, np.int64), 0
    for batch in batches:
        data, offsets = utf8_column(batch.column(0))
        texts += batch.num_rows
        for a, b in slices(offsets):
            words, _, firsts = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
            pairs = np.sort(_terms(words) + (np.repeat(np.arange(b - a), np.diff(firsts)) << TERM_BITS))
            first = np.concatenate(([True], pairs[1:] != pairs[:-1])) if len(pairs) else np.zeros(0, bool)
            counts += np.bincount(pairs[first] & ((1 << TERM_BITS) - 1), minlength=len(counts))
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(counts[found], texts))],
                                     names=["term", "n"])


def inverse_document_frequencies(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """ln((N + 1) / (n + 1)) of each of the 2^20 hashed words, over all documents."""
    found = (docs.select(text_column).mapInArrow(_count_documents, "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    terms, counts = found["term"].to_numpy(), found["n"].to_numpy()
    frequencies = np.zeros(1 << TERM_BITS)
    frequencies[terms[terms >= 0]] = counts[terms >= 0]
    return np.log((counts[terms < 0].sum() + 1) / (frequencies + 1)).astype(np.float32)


@dataclass
class Items:
    """A block of benchmark items: their words, the share that is the answer, and their passages."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    owners: np.ndarray
    passages: list[np.ndarray]


def read_items(benchmark: DataFrame, id_column: str, text_column: str, answer_column: str | None) -> Iterator[Items]:
    """Blocks of items with up to `BLOCK_WORDS` words; the driver holds one at a time.

    Without an answer column, an item's answer is its last sentence, or the
    last third of its words if it has only one.
    """
    columns = [F.col(id_column).alias("id"), F.col(text_column).alias("text")]
    columns.append((F.col(answer_column) if answer_column else F.lit(None).cast("string")).alias("answer"))
    ids, words, answers, size = [], [], [], 0

    def block() -> Items:
        passages, owners = [], []
        for i, own in enumerate(words):
            for start in range(0, max(len(own) - PASSAGE, 1), ITEM_PASSAGE - PASSAGE):
                passages.append(own[start:start + ITEM_PASSAGE])
                owners.append(i)
        return Items(ids, words, answers, np.array(owners), passages)

    for row in benchmark.select(*columns).where("id IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        own = _hashed(row["text"])
        if not len(own):
            continue
        if row["answer"]:
            answer = _hashed(row["answer"])
        else:
            last = row["text"].rstrip(" \n.!?").replace("\n", " ").rpartition(". ")
            answer = _hashed(last[2]) if last[0] else own[-max(len(own) // 3, 1):]
        if ids and size + len(own) > BLOCK_WORDS:
            yield block()
            ids, words, answers, size = [], [], [], 0
        ids.append(row["id"])
        words.append(own)
        answers.append(answer)
        size += len(own)
    if ids:
        yield block()


@dataclass
class Space:
    """The latent space of up to `RANK` passages.

    `rows` has the basis row of each word of the block's vocabulary, -1 for
    words of other spaces, and ends in -1 for unknown words.
    """

    rows: np.ndarray
    basis: np.ndarray
    latent: np.ndarray
    owners: np.ndarray


def _hashed(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]))[0]


def latent_basis(passages: DataFrame, terms: int, rank: int) -> np.ndarray:
    """An orthonormal basis (terms by rank) of the main directions of sparse passages.

    `passages` has ``number, terms, weights``.  The first product is with
    random vectors drawn from the passages' numbers, the second sharpens the
    result.  Tasks return their products per term; Spark sums them.
    """
    basis = None
    for _ in range(2):
        def products(batches: Iterator[pa.RecordBatch], basis: np.ndarray | None = basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros((terms, rank), np.float32)
            for batch in batches:
                for number, own, weights in zip(*(batch.column(c).to_pylist() for c in ("number", "terms", "weights"))):
                    row = np.array(weights, np.float32)
                    right = np.random.default_rng(number).standard_normal(rank) if basis is None else row @ basis[own]
                    np.add.at(total, own, np.outer(row, right).astype(np.float32))
            found = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array([r.tobytes() for r in total[found]], pa.binary())],
                                             names=["term", "row"])

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for term, row in zip(batch.column("term").to_pylist(), batch.column("row").to_pylist()):
                    total[term] = total.get(term, 0) + np.frombuffer(row, np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()),
                                              pa.array([r.tobytes() for r in total.values()], pa.binary())], names=["term", "row"])

        schema = "term long, row binary"
        found = passages.mapInArrow(products, schema).repartition("term").mapInArrow(sums, schema).toArrow()
        product = np.zeros((terms, rank))
        product[found["term"].to_numpy()] = np.frombuffer(b"".join(found["row"].to_pylist()), np.float32).reshape(-1, rank)
        left, sizes, _ = np.linalg.svd(product, full_matrices=False)
        basis = (left * (sizes > sizes[0] * 1e-5)).astype(np.float32)
    return basis


def common_subsequence(left: np.ndarray, right: np.ndarray) -> int:
    """The length of the longest common subsequence, one row of the table at a time."""
    row = np.zeros(len(right) + 1, np.int64)
    for value in left:
        row[1:] = np.maximum(row[1:], row[:-1] + (right == value))
        np.maximum.accumulate(row, out=row)
    return int(row[-1])


def _near(space: Space, places: np.ndarray, factors: np.ndarray, weight: np.ndarray, start: np.ndarray, end: np.ndarray,
          norm: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Passages of some texts near an item in its latent space: the passage's number, the item's and the cosine."""
    rows = space.rows[places]
    inside = np.concatenate(([0], np.cumsum(np.where(rows >= 0, weight, 0))))
    # The cosine with any item is at most the known words' part of the passage.
    likely = np.flatnonzero(inside[end] - inside[start] >= COSINE**2 * np.maximum(norm, 1e-9))
    for first in range(0, len(likely), 512):
        part = likely[first:first + 512]
        at = start[part][:, None] + np.arange(PASSAGE)
        inner = np.minimum(at, len(rows) - 1)
        own = np.where(at < end[part][:, None], rows[inner], -1)
        vectors = np.einsum("ij,ijk->ik", np.where(own >= 0, factors[inner], 0).astype(np.float32), space.basis[own])
        cosines = vectors @ space.latent.T / np.sqrt(np.maximum(norm[part], 1e-9))[:, None]
        near, passage = np.nonzero(cosines >= COSINE)
        yield from zip(part[near].tolist(), space.owners[passage].tolist(), cosines[near, passage].tolist())


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, known, spaces, items = shared.value
        squares = idf.astype(np.float64) ** 2
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            rows, found = [], []
            for a, b in slices(offsets):
                words, _, firsts = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                if not len(words):
                    continue
                terms = _terms(words)
                places = known[terms]
                weight = squares[terms]
                whole = np.concatenate(([0], np.cumsum(weight)))
                counts = np.diff(firsts)
                passages = np.maximum(-(-(counts - STEP) // STEP), 1) * (counts > 0)
                owner = np.repeat(np.arange(b - a), passages)
                order = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
                start = firsts[owner] + order * STEP
                end = np.minimum(start + PASSAGE, firsts[owner + 1])
                norm = whole[end] - whole[start]
                pairs: dict[tuple[int, int], float] = {}
                for space in spaces:
                    for i, item, cosine in _near(space, places, idf[terms], weight, start, end, norm):
                        pairs[i, item] = max(pairs.get((i, item), 0.0), cosine)
                for (i, item), cosine in pairs.items():
                    own_words = items.words[item]
                    low = max(int(start[i]) - len(own_words), int(firsts[owner[i]]))
                    around = words[low:min(int(end[i]) + len(own_words), int(firsts[owner[i] + 1]))]
                    share = common_subsequence(own_words, around) / len(own_words)
                    if share < COMMON:
                        continue
                    answer = common_subsequence(items.answers[item], around) / max(len(items.answers[item]), 1)
                    if share >= VERBATIM or answer >= ANSWER:
                        rows.append(a + int(owner[i]))
                        found.append((items.ids[item], cosine, share, answer))
            columns = list(zip(*found)) or [(), (), (), ()]
            kinds = (pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["id", "item_id", "cosine", "common", "answer"])
    return run


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           item_column: str = "item_id", item_text: str = "text",
                           answer_column: str | None = None) -> DataFrame:
    """Pairs of a document id and the ``item_id`` it contains, with ``cosine``, ``common`` and ``answer``.

    `common` and `answer` are the shares of the item's and its answer's words
    found in order.  An item counts as contained if 80 % of its words are, or
    60 % with half of its answer.  NULL and empty texts contain nothing, empty
    items are contained nowhere, and documents with a NULL id are not reported.
    Repeated rows give one pair.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    idf, found = None, None
    for items in read_items(benchmark, item_column, item_text, answer_column):
        idf = inverse_document_frequencies(texts) if idf is None else idf
        vocabulary = np.unique(_terms(np.concatenate(items.words)))
        known = np.full(1 << TERM_BITS, -1, np.int32)
        known[vocabulary] = np.arange(len(vocabulary))
        spaces = [_space(spark, [_sparse(known, idf, p) for p in items.passages[i:i + RANK]], items.owners[i:i + RANK], len(vocabulary))
                  for i in range(0, len(items.passages), RANK)]
        shared = spark.sparkContext.broadcast((idf, known, spaces, items))
        block = texts.mapInArrow(_search(shared), "id long, item_id long, cosine double, common double, answer double")
        found = block if found is None else found.unionByName(block)
    if found is None:
        found = spark.createDataFrame([], "id long, item_id long, cosine double, common double, answer double")
    return (found.where("id IS NOT NULL").groupBy("id", "item_id")
            .agg(*[F.max(c).alias(c) for c in ("cosine", "common", "answer")]).withColumnRenamed("id", id_column))


def _space(spark: SparkSession, sparse: list[tuple[np.ndarray, np.ndarray]], owners: np.ndarray, vocabulary: int) -> Space:
    own = np.unique(np.concatenate([terms for terms, _ in sparse]))
    rows = np.full(vocabulary + 1, -1, np.int32)
    rows[own] = np.arange(len(own))
    terms, weights = [rows[t].astype(np.int64) for t, _ in sparse], [w for _, w in sparse]
    passages = spark.createDataFrame(
        pa.table({"number": np.arange(len(sparse)), "terms": pa.array(terms, pa.list_(pa.int64())),
                  "weights": pa.array(weights, pa.list_(pa.float32()))}))
    basis = latent_basis(passages, len(own), min(RANK, len(own)))
    return Space(rows, basis, np.stack([w @ basis[t] for t, w in zip(terms, weights)]), owners)


def _sparse(known: np.ndarray, idf: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in the vocabulary and the weights of a passage's words, as a vector of length 1."""
    terms, counts = np.unique(_terms(words), return_counts=True)
    weights = counts * idf[terms]
    return known[terms], (weights / max(np.linalg.norm(weights), 1e-9)).astype(np.float32)
