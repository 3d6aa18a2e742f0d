"""Collocations against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from registrar.llm import phrases


def expected(rows, least, most_words, top):
    n, f = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, most_words + 1):
                f[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            inside = (q for q in found if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))))
            if any(100 * found[q] >= 50 * a for q in inside):
                continue
            cuts = [(1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_matches_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HELD_GRAMS", 3000)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 700)
    monkeypatch.setattr(phrases, "SPARE", 1)
    rng = random.Random(6)
    words = ["the", "The", "of", "É", "été", "state-of", "a\xa0b", "x"] + [f"w{i}" for i in range(60)]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ; "]
    rows = [(rng.choice(["en", "fr", None]), "".join(w for _ in range(rng.randint(0, 60)) for w in (
        rng.choice(words[:rng.randint(3, len(words))]), rng.choice(gaps)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), (None, "..."), ("de", "one two " * 400), ("fr", "one"), ("fr", "two")]
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, phrase string")
    for most_words, top in ((3, 50), (4, 2000)):
        found = phrases.collocations(docs, most_words=most_words, top=top)
        assert sorted(tuple(r) for r in found.collect()) == expected(rows, 10, most_words, top)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(2)
    data = np.concatenate([np.repeat(np.arange(40), 10), rng.integers(1000, 9000, 4000)]).astype(np.uint64)
    rng.shuffle(data)
    summary = phrases.MisraGries(len(data) // 10 + 1)
    for part in np.array_split(data, 37):
        summary.merge(*np.unique(part, return_counts=True))
        summary.settle()
    kept = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(kept) <= summary.capacity and 0 < summary.missed < 10
    true = Counter(data.tolist())
    assert all(true[k] - summary.missed <= kept.get(k, 0) <= true[k] for k in true)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
