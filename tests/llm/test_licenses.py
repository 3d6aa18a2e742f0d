"""License notices against a plain search, on made-up documents."""

from __future__ import annotations

import random
import re

from registrar.llm import licenses, plans

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PARAGRAPH = licenses.NOTICES[5][1]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_matches_plain_search(spark, tmp_path):
    rng = random.Random(5)
    parts = ["cc", "by", "BY-NC", "all", "rights", "reserved", "Reserved.", "general", "public", "license", "É", "İx", "a1", "\n"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randint(1, 60)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "cc"), (203, "..."), (None, "cc by"), (204, "cc by " * 5000), (204, "cc by " * 5000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in rows:
        found, w = [], words(text)
        for phrase, label in PHRASES.items():
            p = phrase.split()
            found += [(i, label) for i in range(len(w)) if w[i:i + len(p)] == p]
        starts = [i for i, _ in found]
        expected.append((doc_id, len(w), len(found), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in found}))))
    got = plans.licensed_documents(spark, str(tmp_path)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(expected, key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def spans(spark, text):
    templates = spark.createDataFrame(licenses.NOTICES, "label string, phrase string")
    docs = spark.createDataFrame([(1, text, "x", "y")], "doc_id long, text string, run string, template string")
    return licenses.license_spans(docs, templates).first().spans


def test_edited_paragraph_is_one_span(spark):
    edited = PARAGRAPH.replace("you can", "you surely can").replace("terms of", "terms")
    found = spans(spark, f"Some words before. {edited}. And after.")
    assert [(s.label, s.first_word) for s in found] == [("gpl", 3)]
    assert 0.9 <= found[0].share < 1


def test_similar_notices_stay_apart(spark):
    assert [s.label for s in spans(spark, "Licensed under CC BY-SA 4.0.")] == ["cc-by-sa"]
    assert spans(spark, "He was licensed under the old rules, not the MIT rules.") == []


def test_no_documents_and_no_templates(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    templates = spark.createDataFrame([], "label string, phrase string")
    assert licenses.license_spans(docs, templates).count() == 0
    assert licenses.license_spans(spark.createDataFrame([(1, "cc by")], docs.schema), templates).first().spans == []
