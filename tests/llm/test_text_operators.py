"""Operators on texts against brute force and public tokenizers, on small made-up rows and odd ones."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from registrar.llm import bpe, repeats
from registrar.llm.contamination import common_subsequence, contaminated_documents
from registrar.llm.neardup import (BATCH, SMALLEST, SmallestHashes, _buckets, matching_values, near_duplicates,
                                   possibly_similar)
from registrar.llm.repeats import without_repeats
from registrar.llm.suffixes import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, id string, kept string"


def made_up_texts() -> list[str | None]:
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = []
    for _ in range(12):
        base = [words[i] for i in rng.integers(0, 400, 120)]
        for copy in range(4):
            own = list(base)
            for place in rng.integers(0, 120, copy * 2):
                own[place] = "edited"
            texts.append(" ".join(own))
    return [*texts, texts[0], texts[0], None, "", " \n\t", "one", "ONE", "two words", "ab" * 300, "é" * 200, "x " * 30_000]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with copies, edits and odd texts, and columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(made_up_texts())], SCHEMA)


def test_near_duplicates_are_the_components_of_exact_links(docs):
    sets = []
    for text in made_up_texts():
        words = re.findall("[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()})
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    found = {r[0]: r[1:] for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert found == {i: (len(sets[i]), c, c == i) for i, c in enumerate(component)}


def test_an_id_with_several_texts_is_linked_through_each(spark):
    rng = np.random.default_rng(6)
    first, second, other = (" ".join(f"w{i}" for i in rng.integers(0, 900, 200)) for _ in range(3))
    rows = [(11, first), (11, second), (11, None), (12, first + " end"), (13, second + " end"), (14, other),
            (None, other), (None, first), (15, ""), (15, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == sorted(
        [(0, 0, True)] * 2 + [(11, 11, True)] * 3 + [(12, 11, False), (13, 11, False), (14, 14, True)] + [(15, 15, True)] * 2)


def test_repeated_passages_match_a_scan_of_all_windows(docs):
    seen, expected, length = set(), {}, 100
    for number, text in enumerate(made_up_texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(data[i:i + length])
        expected[number] = (bytes(c for c, g in zip(data, gone) if not g), sum(gone), len(re.findall(b"\1+", gone)))
    found = without_repeats(docs)
    assert found.columns == ["doc_id", "text", "id", "kept", "n_removed", "n_spans"]
    assert {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in found.collect()} == expected


def test_one_line_in_ever_new_surroundings_is_compared_in_bounded_shards(spark, monkeypatch):
    rng = np.random.default_rng(3)
    line = "a line of a little more than seventy bytes that stands in many documents"

    def letters(count: int) -> str:
        return "".join(chr(97 + c) for c in rng.integers(0, 26, count))

    ends = [letters(40) for _ in range(30)]
    texts = [letters(90) + line + ends[i % 30][:i % 41] + letters(90) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    whole = {r.doc_id: r[2:] for r in without_repeats(docs).collect()}
    assert sum(r[1] > 0 for r in whole.values()) > 50
    assert {r.doc_id: r[2:] for r in without_repeats(docs, shard_bytes=2000).collect()} == whole

    key = pa.array([7] * 400)
    rows = pa.RecordBatch.from_arrays(
        [key, pa.array([t[60:200].encode() for t in texts]), pa.array(range(400)), pa.array([0] * 400, pa.int32()),
         pa.array([60] * 400), pa.array([200] * 400)], names=["key", "segment", "id", "version", "from", "to"])
    held = []
    compared = repeats.repeated_windows
    monkeypatch.setattr(repeats, "repeated_windows", lambda s, *a: held.append(sum(map(len, s))) or compared(s, *a))
    assert sum(b.num_rows for b in repeats._compare(100, 64, 2000)(iter([rows]))) > 400
    assert max(held) < 2200 and sum(held) == 400 * 140


def test_finished_ranges_are_spread_over_the_tasks(spark):
    rows = spark.range(400).selectExpr("CAST(NULL AS long) AS key", "id", "0 AS version", "0L AS `from`")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        counts = repeats.dealt_by_key(rows).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(counts) == 8 and max(r["count"] for r in counts) < 100


def test_repeated_rows_and_whole_characters(spark):
    rows = [(1, "é" * 100), (1, "é" * 100), (None, "unique " * 3), (2, "a" + "é" * 100)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True).collect()
    first = [r for r in found if r.doc_id == 1]
    assert len(first) == 2 and first[0] == first[1]
    assert all(r.kept.decode() is not None for r in found)
    assert [bytes(r.kept) for r in found if r.doc_id == 2] == [b"a"]


def test_suffix_arrays_sort_all_suffixes():
    rng = np.random.default_rng(2)
    for _ in range(40):
        data = np.tile(rng.integers(97, 100, int(rng.integers(1, 60))).astype(np.uint8), 2)
        text = data.tobytes()
        order = suffix_array(data, len(text) * 2)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        agrees = common_prefixes(data, order, 8)
        for before, after in zip(order[:-1], order[1:]):
            assert agrees[after] == (len(text) - max(before, after) >= 8 and text[before:before + 8] == text[after:after + 8])


def test_suffix_arrays_tell_zero_bytes_from_the_end():
    for text in (b"", b"a", b"a\0\0", b"\0" * 20, b"ab\0ab\0\0ab"):
        order = suffix_array(np.frombuffer(text, np.uint8), 100)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_token_ids_equal_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [(900, "a <|endoftext|> b<|endoftext|>", "", ""), (901, "  it's WE'LL\n\n 12³½ \U0001f600 漢字\u0085 x\r\n", "", "")]
    texts = docs.unionByName(spark.createDataFrame(odd, SCHEMA))
    definition, public = bpe.read_definition(path), Tokenizer.from_file(path)
    found = bpe.encode(texts, definition).withColumn("back", bpe.decode(definition)("token_ids"))
    expected = {r.doc_id: public.encode(r.text or "", add_special_tokens=False).ids for r in texts.collect()}
    rows = found.collect()
    assert {r.doc_id: list(r.token_ids) for r in rows} == expected
    assert all(r.back == public.decode(expected[r.doc_id], skip_special_tokens=False) for r in rows)


def test_benchmark_items_are_found_and_clean_documents_left(spark):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(3000)]

    def text(count: int) -> str:
        return " ".join(words[i] for i in rng.integers(0, 3000, count))

    items = [text(n) for n in (12, 30, 60, 150)]
    rows = [(i, text(200)) for i in range(40)] + [(100 + i, f"{text(90)} {item} {text(40)}") for i, item in enumerate(items)]
    rows += [(200, None), (201, ""), (None, items[0]), (103, rows[43][1])]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()} == {(100 + i, i) for i in range(4)}
    assert contaminated_documents(docs, benchmark.limit(0)).count() == 0
    assert common_subsequence(np.array([1, 2, 3, 4]), np.array([2, 9, 4, 1])) == 2


def test_every_copied_item_of_a_large_benchmark_is_found(spark):
    rng = np.random.default_rng(9)
    items = [" ".join(f"w{i}" for i in rng.integers(0, 8000, 37)) for _ in range(1100)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = contaminated_documents(benchmark.withColumnRenamed("item_id", "doc_id"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(1100)}


def test_empty_tables(docs):
    none = docs.where(F.lit(False))
    assert near_duplicates(none).count() == 0
    assert without_repeats(none).count() == 0


def test_smallest_shingle_hashes_never_rule_out_a_similar_pair():
    rng = np.random.default_rng(11)
    for size in (3, 90, 900, 20_000):
        own = np.sort(rng.choice(2**32, size, replace=False).astype(np.uint32))
        others = [np.sort(np.concatenate((own[rng.random(size) < share], rng.integers(0, 2**32, size // 20, np.uint32))))
                  for share in np.linspace(0.5, 1, 30) if size * share > 2]
        similar = [100 * len(np.intersect1d(own, o)) >= 85 * len(np.union1d(own, o)) for o in others]
        possible = possibly_similar(own[:SMALLEST], [o[:SMALLEST] for o in others], 85, 1e-5)
        assert possible[similar].all()
        assert size >= SMALLEST or possible.tolist() == similar
        assert not possible[0]


def test_one_member_is_compared_with_many_as_with_each():
    rng = np.random.default_rng(3)
    signatures = rng.integers(0, 2, (50, BATCH)).astype(np.uint8)
    signatures[7] = signatures[0]
    assert matching_values(signatures, signatures[0]).tolist() == (signatures == signatures[0]).sum(1).tolist()
    base = np.sort(rng.choice(2**32, 90, replace=False).astype(np.uint32))
    sets = [base[rng.random(90) < share] for share in np.linspace(0.7, 1, 40)]
    for i in (0, 20, 39):
        others = np.delete(np.arange(40), i)
        expected = others[possibly_similar(sets[i], [sets[j] for j in others], 85, 1e-5)]
        assert SmallestHashes(sets).similar(i, others, 85, 1e-5).tolist() == expected.tolist()


def test_a_bucket_without_sets_of_its_own_size_class_is_left_out(spark):
    rows = [(1, 10, True), (2, 10, True), (1, 11, False), (2, 11, False), (3, 12, True), (2, 12, False)]
    found = _buckets(spark.createDataFrame(rows, "id long, band long, own boolean"))
    assert {r["band"] for r in found.collect()} == {10, 12}
