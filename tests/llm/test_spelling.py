"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from registrar.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words: list[str], letters: int, least: int) -> set[tuple]:
    n = {w: c for w, c in Counter(w for w in words if w is not None and len(w) >= letters).items() if c >= least}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v is not None and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_words(rng: random.Random, count: int) -> list[str]:
    """Words over few letters, so that many are one apart, each repeated a random number of times."""
    kinds = {"".join(rng.choices("abéÿ", k=rng.randint(4, 9))) for _ in range(count)}
    return [w for w in sorted(kinds) for _ in range(int(rng.paretovariate(0.7)) % 500 + 1)]


def test_matches_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_WORDS", 100)
    rng = random.Random(8)
    words = made_up_words(rng, 900) + [None, "", "aaaaa", "aaaaa", "aaaaa", "a" * 4000, "a" * 4001] + ["a" * 4000, "a" * 4001] * 2
    rng.shuffle(words)
    found = spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, near int"))
    assert {tuple(r) for r in found.collect()} == expected(words, 5, 3)


def test_short_words_and_chains(spark):
    words = ["a"] * 9 + ["ab"] * 4 + ["abc"] * 2 + ["b"] * 9 + ["abcd"] + ["xyzzy"]
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string"), 1, 1)
    assert {tuple(r) for r in found.collect()} == expected(words, 1, 1)


def test_letter_runs_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLAN o'Neil\nx1Y"), (2, None), (3, ""), (None, "łódź")], "doc_id long, text string")
    assert sorted((tuple(r) for r in spelling.letter_runs(docs).collect()), key=str) == sorted(
        [(1, "Élan"), (1, "Élan"), (1, "o"), (1, "neil"), (1, "x"), (1, "y"), (None, "ód")], key=str)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
