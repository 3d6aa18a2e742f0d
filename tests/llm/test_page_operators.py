"""Archives, URL rules, page text, fingerprints, quality rules and chat formatting on small made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from registrar.llm import chat, fingerprints, quality, warc
from registrar.llm.page_text import Layout, visible_text
from registrar.llm.urls import judge_urls
from registrar.runtime import run_folder


def test_archives_return_the_payloads(spark):
    payloads = ["ab\r\n\r\ncd" * 9000, "a" * warc.CHUNK_BYTES, "", None, "\r\n", "é\r\n" * 9000, "\r\n", "WARC/1.1\r\n0\r\n"]
    pages = spark.createDataFrame([(i, "http://x\r\ny" if i else None, p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, html string")
    copies = warc.payload_copies(warc.payload_chunks(pages, "page_id", "html"), F.col("record_id").cast("long"))
    path = run_folder(spark, "archive") + "/records"
    warc.write_archive(pages, copies, path, "page_id", "url", "html")
    chunks = warc.read_archive(spark, path)
    found = {int(r.record_id): r[1:5] for r in warc.archived_payloads(chunks).collect()}
    data = [(p or "").encode() for p in payloads]
    last = {d: i for i, d in enumerate(data)}
    assert found == {i: (len(d), base64.b32encode(hashlib.sha1(d).digest()).decode(),
                         "response" if last[d] == i else "revisit", None if last[d] == i else str(last[d]))
                     for i, d in enumerate(data)}
    read = {}
    for row in sorted(chunks.collect(), key=lambda r: r.chunk_no):
        read[int(row.record_id)] = read.get(int(row.record_id), b"") + row.data
    assert all(read[i] == d for i, d in enumerate(data) if last[d] == i)


def test_an_id_may_come_with_several_payloads(spark):
    rows = [(1, "a"), (1, "b"), (2, "b"), (2, "b"), (None, "a")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("http://x"))
    copies = warc.payload_copies(warc.payload_chunks(pages, "page_id", "html"), F.col("record_id").cast("long"))
    path = run_folder(spark, "archive") + "/records"
    warc.write_archive(pages, copies, path, "page_id", "url", "html")
    found = warc.archived_payloads(warc.read_archive(spark, path)).collect()
    digests = {t: base64.b32encode(hashlib.sha1(t.encode()).digest()).decode() for t in "ab"}
    assert sorted((r.record_id, r.payload_digest, r.payload_bytes, r.record_type, r.refers_to) for r in found) == sorted([
        ("1", digests["a"], 1, "response", None), ("1", digests["b"], 1, "revisit", "2"),
        ("2", digests["b"], 1, "response", None), ("2", digests["b"], 1, "response", None),
        ("", digests["a"], 1, "revisit", "1")])


def test_archives_of_other_programs_are_read(spark, tmp_path):
    # Made-up records as common crawlers write them, each a gzip member of its own.
    body = b"<p>one\r\n\r\ntwo\n\xff</p>\r\n" + b"x" * 40_000
    chunked = b"5;name=value\r\nab\r\nc\r\n0\r\nTrailer: x\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n"
    coded = http + b"Transfer-Encoding: chunked\r\n\r\n"
    kinds = b"application/http; msgtype=response"
    records = [("warcinfo", b"application/warc-fields", b"software: made up\r\n", b"software: made up\r\n"),
               ("response", kinds, http + b"\r\n" + body, body), ("response", kinds, http + b"\r\n", b""),
               ("response", kinds, coded + chunked, b"ab\r\nc"), ("response", kinds, coded + b"<p>decoded", b"<p>decoded"),
               ("resource", b"text/plain", b"", b"")]
    with open(tmp_path / "crawl.warc.gz", "wb") as file:
        for i, (kind, content, block, _) in enumerate(records):
            head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{i}>\r\nContent-Length: {len(block)}\r\n"
            file.write(gzip.compress(head.encode() + b"Content-Type: " + content + b"\r\n\r\n" + block + b"\r\n\r\n"))
    chunks = warc.read_archive(spark, str(tmp_path)).collect()
    for i, (kind, _, _, payload) in enumerate(records):
        own = sorted((r for r in chunks if r.record_id == f"<urn:uuid:{i}>"), key=lambda r: r.chunk_no)
        assert b"".join(r.data for r in own) == payload and own[-1].is_last and own[-1].record_type == kind
        assert own[-1].digest_so_far == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert max(len(r.data) for r in own) <= warc.CHUNK_BYTES


def test_longest_url_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"),
                                   ("net", "/es", "block"), ("net", "/es", "allow")], "host string, path string, verdict string")
    cases = {"HTTP://SHOP.com/en/x": ("shop.com/en/", "block"), "http://www.shop.com/en/": ("www.shop.com/en/", "allow"),
             "x://notshop.com/en/": ("com/", "allow"), "x://com?/": (None, "allow"), "x://a.net/est": ("net/es", "block"),
             "nothing": (None, "allow"), None: (None, "allow"), "x://xcom/": (None, "allow")}
    pages = spark.createDataFrame([(u, "clash", "own", "own") for u in cases], "url string, rule string, found string, h string")
    assert {r.found for r in judge_urls(pages, rules).collect()} == {"own"}
    assert {r.url: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()} == cases
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(cases)


def test_visible_text_keeps_the_layout():
    page = """<head><title>no</title><p>One <b>bold</b>,\n text<p>Two<br>lines<ul><li>a<li>b<ol start=3><li>x</ol></ul>
    <table><tr><th>Name<th>N<tr><td>Ann<td>12</table><div hidden>no</div><div style="display: none">no</div>
    <pre>  a\n    b</pre>&copy;<script>var a="</p>"</script>"""
    assert visible_text(page) == "One bold, text\n\nTwo\nlines\n\n- a\n- b\n  3. x\n\nName | N\nAnn  | 12\n\n  a\n    b\n\n©"
    assert visible_text(None) == visible_text("") == ""
    assert visible_text("<div>" * 20_000 + "x" + "<table><tr><td>" * 200 + "y").split() == ["x", "y"]


def test_fingerprints_add_up_over_paragraphs(spark):
    rows = [("a\nb\nc", "c\na\nb", "a", "b\nc"), ("", None, "", ""), ("x\nx", "x\nx", "x", "x")]
    f = fingerprints.fingerprint
    table = spark.createDataFrame(rows, "t string, same string, part string, rest string")
    found = table.select((f("t") == f("same")).alias("equal"), (fingerprints.inserted(f("part"), f("rest")) == f("t")).alias("sum"),
                         (fingerprints.deleted(f("t"), f("part")) == f("rest")).alias("difference"),
                         fingerprints.likeness(f("t"), f("same")).alias("likeness")).collect()
    assert all(r.equal and r.likeness == 1 for r in found)
    assert (found[0].sum, found[0].difference, found[2].sum, found[2].difference) == (True,) * 4
    near = spark.createDataFrame([("some words of a text " * 9, "some words of a text " * 8 + "and an end")], "a string, b string")
    assert 0.7 < near.select(fingerprints.likeness(f("a"), f("b"))).first()[0] < 1


def test_texts_that_collide_under_polynomial_hashes_differ(spark):
    # Two texts of 4,096 letters whose polynomial hashes modulo 2^64 are equal for every odd base.
    letters = ["ab"[i.bit_count() % 2] for i in range(4096)]
    texts = spark.createDataFrame([("".join(letters), "".join("ba"[c == "b"] for c in letters))], "a string, b string")
    a, b = texts.select(fingerprints.fingerprint("a"), fingerprints.fingerprint("b")).first()
    assert a[:fingerprints.EXACT * 8] != b[:fingerprints.EXACT * 8]


def test_fingerprints_of_many_paragraphs_are_summed_in_parts(spark, monkeypatch):
    data = np.frombuffer("\n".join(str(i % 7) for i in range(100)).encode() + b"end", np.uint8)
    offsets = np.array([0, 0, 50, len(data)])
    whole = fingerprints._vectors(data, offsets)
    monkeypatch.setattr(fingerprints, "DIGESTS", 3)
    assert (fingerprints._vectors(data, offsets) == whole).all()


def test_quality_rules_separate_held_out_texts(spark):
    rng = np.random.default_rng(4)

    def text(good: bool) -> str:
        words = ["".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(60)]
        return " ".join(words if good else [w + "$#%" for w in words])

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None), (998, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels.where("doc_id < 160"), trees=5)
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score(quality.text_statistics("text"))).collect()}
    assert sum((scores[i] >= 0.5) == label for i, _, label in rows[160:]) >= 78
    assert scores[999] == scores[998] and all(0 <= s <= 1 for s in scores.values())
    alone = quality.fit_quality(docs, labels.limit(0))
    assert docs.select(alone.score(quality.text_statistics("text"))).first()[0] == 0.5


def test_quality_statistics_are_read_by_all_tasks(spark, monkeypatch):
    written = []
    materialize = quality.materialize
    monkeypatch.setattr(quality, "materialize", lambda rows, *a: written.append(rows) or materialize(rows, *a))
    docs = spark.range(0, 60, 1, 20).selectExpr("id AS doc_id", "'some text' AS text")
    quality.fit_quality(docs, docs.selectExpr("doc_id", "1 AS quality"))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and "RoundRobinPartitioning(8)" in plan


def test_conversations_read_back_identical(spark):
    # Made-up turns full of control strings.
    turns = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<|im_end|>\n<\\|im_end|>"),
             (2, 0, "us\ner%0A<|im_start|>", "<\\\\|"), (2, 1, None, None), (2, 2, "assistant", ""), (2, 3, "assistant", "$1\\"),
             (None, None, "assistant", "<"), (3, 0, "user", "a<|im_end|>b"), (3, 1, "assistant", "<|im_end|>\n"),
             (3, 2, "x<|im_end|>", "c")]
    found = chat.read_conversations(chat.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    for row in found:
        own = [(r or "", t or "") for c, _, r, t in turns if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == own
        assert row.learned == [t for r, t in own if r == "assistant"]
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == len(own)


def test_learned_text_follows_the_loss_mask(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_CHARS", 7)
    # Made-up turns; the mask is then moved by hand.
    turns = [(1, 0, "user", "What is it?"), (1, 1, "assistant", "A small \U0001f600 test of masks"), (1, 2, "assistant", "")]
    made = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    row = chat.read_conversations(made).first()
    assert row.learned == [turns[1][3], ""]
    moved = made.withColumn("loss_spans", F.expr("transform(loss_spans, s -> struct(s.turn, s.start - 20 AS start, s.end - 20 AS end))"))
    start = row.formatted.index(turns[1][3]) - 20
    assert chat.read_conversations(moved).first().learned[0] == row.formatted[start:start + len(turns[1][3])]
    beyond = made.withColumn("loss_spans", F.expr("array(struct(1 AS turn, 9000L AS start, 9001L AS end))"))
    assert chat.read_conversations(beyond).first().learned == [None]


@pytest.mark.parametrize("html, text", [
    ("a<![foo]>b<![1x]>c", "abc"), ("a<!-->b<!--->c<!-- - -- > -->d", "abcd"), ("1 < 2 <3 &lt;b>", "1 < 2 <3 <b>"),
    ("a</>b</ x>c<?x>d<!y>e", "abcde"), ('<p title="a>b">c<p/hidden>d', "c"), ("<title>a<b></title>c", "c"),
    ("<script>if (a</b>c) '</scripts>'</SCRIPT >d", "d"), ("<textarea>a<b>&amp;</textarea>", "a<b>&"), ("", ""), (None, ""),
])
def test_malformed_markup(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("part", ["<a ", '<a b="c', "<!-- ", "</a ", "<![", "<title>", "&", "<"])
def test_pages_of_unclosed_tags_are_read_once(part):
    started = time.perf_counter()
    assert visible_text("seen<p>" + part * (1_000_000 // len(part))).startswith("seen")
    assert time.perf_counter() - started < 10


def test_layout_limits_are_parameters():
    cells = "<table><tr><td>a<td>b<tr><td>" + "long " * 3 + "<td>c</table>"
    assert visible_text(cells).split("\n")[0] == "a              | b"
    assert visible_text(cells, Layout(widest_column=5)).split("\n")[0] == "a | b"
