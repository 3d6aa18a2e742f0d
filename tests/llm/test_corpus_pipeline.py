"""All steps from documents to token ids, on made-up documents with NULLs, repeats and columns of clashing names."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from registrar.sources.tables import read_table

CLASHING = ("statistics", "copy", "kept", "key", "others", "id", "found")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(12)

    def text(count: int) -> str:
        return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(count))

    texts = {i: text(60) for i in range(120)}
    bad = {i: " ".join(w + "$#%" for w in text(60).split()) for i in range(200, 260)}
    item, other_item, passage = text(40), text(40), text(30)
    odd = {300: texts[3] + " end", 301: f"{text(50)} {item} {text(20)}", 302: f"{text(40)} {passage} {text(40)}",
           303: f"{text(40)} {passage} {text(40)}", 304: "", 305: None}
    rows = [*texts.items(), *bad.items(), *odd.items(), (7, texts[7]), (None, f"{text(31)} {other_item}"), (None, text(70)), (None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    names = ", ".join(f"{c} string" for c in CLASHING)
    docs = spark.createDataFrame([(i, t, len(t or ""), *CLASHING) for i, t in rows], f"doc_id long, text string, n_chars long, {names}")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1) for i in texts] + [(i, 0) for i in bad] + [(None, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, other_item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_step_takes_effect_and_keeps_clean_documents(spark, folder):
    source = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect() if r.doc_id is not None}
    public = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = corpus_pipeline.run(spark, folder).collect()
    texts = [public.decode(r.token_ids, skip_special_tokens=False) for r in found]
    kept = {r.doc_id: t for r, t in zip(found, texts) if r.doc_id is not None}
    assert len(kept) == sum(r.doc_id is not None for r in found)
    assert {i for i in kept if i < 200} == set(range(120))
    assert not [i for i in kept if 200 <= i < 302]
    assert all(kept[i] == source[i] for i in [*range(120), 302])
    assert 0 < len(source[303]) - len(kept[303]) < 190
    nulls = [len(t.split()) for r, t in zip(found, texts) if r.doc_id is None]
    assert nulls.count(70) == 1 and 71 not in nulls
    for row, text in zip(found, texts):
        assert list(row.token_ids) == public.encode(text, add_special_tokens=False).ids
        assert (row.n_tokens, row.n_chars) == (len(row.token_ids), len(text)) or not text
        assert all(row[c] == c for c in CLASHING)


def test_steps_take_empty_tables(spark, folder):
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
