"""Spelling variants: words one letter apart, found with FM-indexes over shards of the vocabulary.

Two words that differ by one inserted, deleted or replaced letter agree on the
first or on the second half of either.  So each word is searched twice, with one
half exact and the single error in the other.  Words are dealt to shards by such
halves: a shard holds every word that can match the searches sent there, and grows
with the vocabulary over the number of shards.

A shard lists its words between delimiters and indexes the text by its sorted
suffixes.  A search reads a word from its exact half on and keeps the interval of
suffixes that begin with what it has read.  Words that share their first half are
indexed backwards, so both searches run in the same direction.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.runtime import materialize, run_folder

#: Vocabulary words per shard; each word is listed in four of them at most.
SHARD_WORDS = 20_000
#: Searches that one step of a shard works on together.
SEARCHES = 1 << 16


def letter_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, word`` for each run of Latin letters in the texts, A-Z lower-cased; NULL and empty texts have none."""
    lower = F.translate(F.col(f"`{text_column}`"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.explode(F.split(lower, "[^a-zÀ-ÿ]+")).alias("word"))
            .where("word != ''"))


class FMIndex:
    """Suffix intervals of a sorted list of distinct words (arrays of positive letters), each between delimiters (0)."""

    def __init__(self, letters: np.ndarray, lengths: np.ndarray):
        ends = np.cumsum(lengths + 1)
        text = np.zeros(int(ends[-1]) + 1, np.int64)
        inside = np.ones(len(text), bool)
        inside[0] = inside[ends] = False
        text[inside] = letters
        # Suffixes are ranked by their first 1, 2, 4, ... letters until all ranks differ.
        rank, width = np.unique(text, return_inverse=True)[1], 1
        while rank.max() < len(text) - 1:
            after = np.concatenate((rank[width:] + 1, np.zeros(min(width, len(text)), np.int64)))[:len(text)]
            rank = np.unique(rank * (len(text) + 1) + after, return_inverse=True)[1]
            width *= 2
        before = np.empty(len(text), np.int64)
        before[rank] = np.roll(text, 1)
        self.size = len(text)
        self.alphabet = np.unique(letters)
        # Each suffix by its preceding letter and its rank: the place of a pair here is the rank of the longer suffix.
        # The whole text has no preceding letter; the last delimiter precedes the empty suffix, whose rank is -1.
        places = before * self.size + np.arange(self.size)
        places[rank[0]] = -1
        self.places = np.sort(places)

    def extend(self, low: np.ndarray, high: np.ndarray, letter) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the suffixes that begin with a letter and then a suffix of the given intervals."""
        return (np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high))


def one_error_matches(index: FMIndex, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                      exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Searches and the listed words that differ from them by one letter before their last `exact` ones.

    A pair can occur more than once.
    """
    owner = np.arange(len(starts))
    low, high = index.extend(np.full(len(starts), -1), np.full(len(starts), index.size), 0)
    wrong = np.zeros(len(starts), bool)
    found, step = [], 0
    while len(owner):
        # So far the last `step` letters are read; `wrong` tells whether the error has been used.
        free = ~wrong & (step >= exact[owner])
        places = starts[owner] + lengths[owner] - 1 - step
        more = step < lengths[owner]
        own = np.where(more, letters[np.where(more, places, 0)], 0)
        ready, nexts = [(owner[wrong], low[wrong], high[wrong])], []
        if free.any():
            o, a, b, m, c = owner[free], low[free], high[free], more[free], own[free]
            nexts.append((o[m], a[m], b[m], True))  # the listed word lacks this letter
            for letter in index.alphabet:
                x, y = index.extend(a, b, letter)
                hit = x < y
                ready.append((o[hit], x[hit], y[hit]))  # it has one more letter here
                other = hit & m & (c != letter)
                nexts.append((o[other], x[other], y[other], True))  # it has another letter here
        right = ~wrong & more
        x, y = index.extend(low[right], high[right], own[right])
        nexts.append((owner[right], x, y, False))
        o, a, b = (np.concatenate(part) for part in zip(*ready))
        done = step == lengths[o]
        x, y = index.extend(a[done], b[done], 0)
        # A delimiter is less than all letters, so these suffixes are in the order of the words.
        found.append((o[done][x < y], x[x < y]))
        o, a, b = o[~done], a[~done], b[~done]
        x, y = index.extend(a, b, letters[starts[o] + lengths[o] - 1 - step])
        nexts.append((o, x, y, True))
        owner, low, high = (np.concatenate([n[i] for n in nexts]) for i in range(3))
        wrong = np.concatenate([np.full(len(n[0]), n[3]) for n in nexts])
        alive = low < high
        owner, low, high, wrong, step = owner[alive], low[alive], high[alive], wrong[alive], step + 1
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (owner, low)


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64),
            np.fromiter(map(len, words), np.int64, len(words)))


def _search(shard: pa.Table) -> pa.Table:
    """Pairs of words one letter apart, from the words to search (`exact` letters at the end) and those listed."""
    words, exact = np.array(shard["word"].to_pylist(), object), shard["exact"].to_numpy()
    listed = sorted(set(words[exact < 0]))
    asked, exact = words[exact >= 0], exact[exact >= 0]
    left, right = [], []
    if listed and len(asked):
        index = FMIndex(*_letters(listed))
        for first in range(0, len(asked), SEARCHES):
            part = list(asked[first:first + SEARCHES])
            letters, lengths = _letters(part)
            o, w = one_error_matches(index, letters, np.cumsum(lengths) - lengths, lengths, exact[first:first + SEARCHES])
            pairs = np.unique(o * len(listed) + w - 1)  # the last delimiter is the first suffix
            left += [part[i] for i in pairs // len(listed)]
            right += [listed[i] for i in pairs % len(listed)]
    backwards = bool(shard["backwards"][0].as_py()) if len(shard) else False
    if backwards:
        left, right = [w[::-1] for w in left], [w[::-1] for w in right]
    return pa.table({"word": pa.array(left, pa.string()), "near": pa.array(right, pa.string())})


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for all pairs of distinct words (column ``word``) that differ by one letter, in both directions."""
    words = words.where("word != ''").select("word").distinct()
    shards = max(ceil(words.count() / SHARD_WORDS), 1)
    size = F.length("word")

    def listed(text, backwards: bool):
        """Halves by which a search can look for a word: those of its length and of one letter less or more."""
        up = 0 if backwards else 1
        halves = F.array_distinct(F.transform(F.array(size - 1, size, size + 1), lambda n: F.floor((n + up) / 2).cast("int")))
        return F.transform(halves, lambda n: F.struct(F.lit(backwards).alias("backwards"), F.right(text, n).alias("half"),
                                                      text.alias("word"), F.lit(-1).alias("exact")))

    def asked(text, backwards: bool):
        half = F.floor((size + (0 if backwards else 1)) / 2).cast("int")
        return F.array(F.struct(F.lit(backwards).alias("backwards"), F.right(text, half).alias("half"),
                                text.alias("word"), half.alias("exact")))

    mirrored = F.reverse("word")
    rows = words.select(F.explode(F.concat(listed(F.col("word"), False), asked(F.col("word"), False),
                                           listed(mirrored, True), asked(mirrored, True))).alias("r")).select("r.*")
    dealt = rows.select(F.pmod(F.xxhash64("half"), F.lit(shards)).alias("shard"), "backwards", "word", "exact").distinct()
    return dealt.groupBy("shard", "backwards").applyInArrow(_search, "word string, near string").distinct()


def spelling_variants(occurrences: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of at least so many letters and occurrences.

    `occurrences` has a row per ``word`` that occurs; NULLs are ignored.  A word's form is the most frequent word one
    letter apart (of equally frequent ones the first in code-point order) if that occurs `ratio` times as often (2 at
    least); the root is where the chain of forms ends, or the word itself.
    """
    folder = run_folder(occurrences.sparkSession, "spelling")
    words = materialize(occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
                        .where(F.col("n") >= least_count), folder, "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    # The least of (-n, word) is the most frequent word, the first in order among equals.
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near")))
    near = (near_words(words).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")))
    is_form = -F.col("best.minus_n") >= ratio * F.col("n")
    joined = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.minus_n")).alias("form_n"))
    joined = materialize(joined, folder, "forms")

    # Forms at least double the count, so chains are short; each pass doubles the distance to what `root` points at.
    roots = joined.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    longest = log2(max(joined.agg(F.max("n")).first()[0] or 1, 2))
    for step in range(ceil(log2(longest + 1))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                            folder, f"roots-{step}")
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                     "form_n")
