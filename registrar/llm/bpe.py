"""Byte-pair encoding and decoding of whole texts.

The pre-tokenizer's pattern runs inside Spark.  Python workers then see each
batch's distinct pieces once: a piece is split into its bytes' symbols, held as
a doubly linked list, and a priority queue of merge ranks joins neighbours from
the lowest rank up, skipping entries whose symbols have changed since.  Arrow
puts the pieces' ids back in text order.  Decoding concatenates the vocabulary's
byte strings.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.llm.words import slices

# The byte-level pre-tokenizer's pattern; (?U) gives \s its Unicode meaning.
PIECES = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_PIECES = 400_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class BytePairs:
    """A byte-level BPE vocabulary read from the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        symbols = byte_symbols()
        vocabulary = parsed["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        self.ranks = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)}
        self.byte_ids = [vocabulary[symbols[b]] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        back = {c: b for b, c in symbols.items()}
        self.strings = {i: bytes(back[c] for c in token) for token, i in vocabulary.items()}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.known: dict[str, list[int]] = {}

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of one piece."""
        if piece in self.special:
            return [self.special[piece]]
        ids: list[int] = [self.byte_ids[b] for b in piece.encode()]
        count = len(ids)
        following, previous = list(range(1, count + 1)), list(range(-1, count - 1))
        ranks, queue = self.ranks, []
        for i in range(count - 1):
            if merge := ranks.get((ids[i], ids[i + 1])):
                queue.append((merge[0], i, ids[i], ids[i + 1], merge[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = following[i]
            if ids[i] != left or j >= count or ids[j] != right:
                continue
            ids[i], ids[j] = merged, -1
            following[i] = k = following[j]
            if k < count:
                previous[k] = i
                if merge := ranks.get((merged, ids[k])):
                    heapq.heappush(queue, (merge[0], i, merged, ids[k], merge[1]))
            if (h := previous[i]) >= 0 and (merge := ranks.get((ids[h], merged))):
                heapq.heappush(queue, (merge[0], h, ids[h], merged, merge[1]))
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """The ids of distinct pieces; frequent ones are remembered up to a fixed number."""
        known, out = self.known, []
        for piece in pieces:
            ids = known.get(piece)
            if ids is None:
                ids = self.encode_piece(piece)
                if len(known) >= CACHED_PIECES:
                    known.clear()
                if len(piece) < 64:
                    known[piece] = ids
            out.append(ids)
        return out


def read_definition(path: str) -> str:
    """The text of a tokenizer file, read once where the job is submitted; its size is the vocabulary's."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pieces(text: Column, special: list[str]) -> Column:
    """The pieces of a text in order, with special strings cut out first as pieces of their own."""
    def plain(part: Column) -> Column:
        return F.regexp_extract_all(part, F.lit(PIECES), F.lit(0))

    if not special:
        return plain(text)
    edges = "|".join(f"(?<=\\Q{token}\\E)|(?=\\Q{token}\\E)" for token in special)
    parts = F.transform(F.split(text, edges, -1), lambda p: F.when(p.isin(special), F.array(p)).otherwise(plain(p)))
    holds = [F.contains(text, F.lit(token)) for token in special]
    return F.when(F.array_contains(F.array(*holds), True), F.flatten(parts)).otherwise(plain(text))


def _encode(definition: str):
    vocabulary: list[BytePairs] = []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not vocabulary:
            vocabulary.append(BytePairs(definition))
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            bounds = lists.offsets.to_numpy().astype(np.int64)
            values = lists.values
            for first, last in slices(bounds - bounds[0], 1 << 18):
                a, b = int(bounds[first]), int(bounds[last])
                coded = values.slice(a, b - a).dictionary_encode()
                distinct = vocabulary[0].encode_pieces(coded.dictionary.to_pylist())
                flat = pa.array(distinct, pa.list_(pa.int32())).take(coded.indices)
                ends = flat.offsets.to_numpy()[bounds[first:last + 1] - a] if len(flat) else np.zeros(last - first + 1, np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat.values)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(first, last - first) for i in range(batch.num_columns - 1)] + [ids],
                    names=batch.schema.names[:-1] + ["token_ids"])
    return run


def encode(docs: DataFrame, definition: str, text_column: str = "text") -> DataFrame:
    """Replace the text column by ``token_ids``, the text's ids in order.

    `definition` is the JSON text of a byte-level BPE tokenizer without
    normalization.  A special token's string inside a text becomes its id.
    NULL and empty texts have no ids.  Other columns stay as they are, except
    that an existing ``token_ids`` column is replaced.
    """
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    others = [c for c in docs.columns if c not in (text_column, "token_ids")]
    cut = docs.select(*[F.col(f"`{c}`") for c in others],
                      pieces(F.coalesce(F.col(text_column), F.lit("")), special).alias("token_ids"))
    schema = cut.select(*[F.col(f"`{c}`") for c in others], F.lit(None).cast("array<int>").alias("token_ids")).schema
    return cut.mapInArrow(_encode(definition), schema)


def decode(definition: str):
    """A column function from ids to text; bytes that are no UTF-8 become replacement characters."""
    vocabulary: list[list[bytes]] = []

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        if not vocabulary:
            strings = BytePairs(definition).strings
            vocabulary.append(pa.array([strings.get(i, b"") for i in range(max(strings) + 1)], pa.binary()))
        bounds = ids.offsets.to_numpy().astype(np.int64)
        out = []
        for first, last in slices(bounds - bounds[0], 1 << 18):
            part = vocabulary[0].take(ids.values.slice(bounds[first], bounds[last] - bounds[first]))
            ends = np.frombuffer(part.buffers()[1], np.int32)[bounds[first:last + 1] - bounds[first]] if len(part) else [0] * (last - first + 1)
            data = part.buffers()[2].to_pybytes() if len(part) else b""
            out += [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(out, pa.string())

    return text
