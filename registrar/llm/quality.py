"""Quality scores from a sparse ensemble of rules.

A small forest is grown on statistics of labelled texts.  Every path from a root
to a node is a conjunction of comparisons; a logistic regression with an L1
penalty gives most of these rules the weight 0.  The remaining ones become one
Spark column expression over the statistics, so scoring needs no model object.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.words import slices, utf8_column, word_hashes
from registrar.runtime import materialize, run_folder

#: What the rules compare, each computed over the whole text; all are 0 for an empty text.
STATISTICS = (
    "log_words",        # natural logarithm of 1 + the number of words
    "word_length",      # bytes per word
    "distinct_words",   # distinct words per word
    "repeated_words",   # words equal to the one before, per word
    "commonest_word",   # share of the most frequent word
    "lines",            # line feeds per word
    "capitals",         # A-Z per byte
    "digits",           # 0-9 per byte
    "stops",            # . , ; : per byte
    "exclamations",     # ! and ? per byte
    "symbols",          # other ASCII punctuation per byte
    "other_letters",    # bytes outside ASCII per byte
)
#: Most labelled rows used for training, chosen by a hash of their id.
TRAINING_ROWS = 20_000

_CLASSES = np.zeros(256, np.int64)
_CLASSES[10] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3
_CLASSES[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~\"'()-"]] = 6
_CLASSES[[ord(c) for c in ".,;:"]] = 4
_CLASSES[[ord(c) for c in "!?"]] = 5
_CLASSES[128:] = 7


@F.arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS]))
def text_statistics(text: pa.Array) -> pa.Array:
    """The statistics of each text; NULL counts as empty."""
    data, offsets = utf8_column(text)
    table = np.zeros((len(text), len(STATISTICS)))
    for a, b in slices(offsets):
        part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        hashes, _, firsts = word_hashes(part, ends)
        sizes = np.diff(ends)
        kinds = np.bincount(np.repeat(np.arange(b - a), sizes) * 8 + _CLASSES[part], minlength=8 * (b - a)).reshape(-1, 8)
        counts = np.diff(firsts)
        words, size = np.maximum(counts, 1), np.maximum(sizes, 1)
        for row in np.flatnonzero(counts):
            own = hashes[firsts[row]:firsts[row + 1]]
            ranked = np.sort(own)
            edges = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1], [True])))
            table[a + row, 2:5] = len(edges) - 1, np.count_nonzero(own[1:] == own[:-1]), np.diff(edges).max()
        table[a:b, 0] = np.log1p(counts)
        table[a:b, 1] = sizes / words
        table[a:b, 2:5] /= words[:, None]
        table[a:b, 5] = kinds[:, 1] / words
        table[a:b, 6:] = kinds[:, 2:] / size[:, None]
    return pa.StructArray.from_arrays([pa.array(column) for column in table.T], list(STATISTICS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(statistic, above, threshold)`` and its weight."""

    terms: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def column(self, statistics: Column) -> Column:
        holds = F.lit(True)
        for statistic, above, threshold in self.terms:
            value = statistics[STATISTICS[statistic]]
            holds &= value > threshold if above else value <= threshold
        return holds


def tree_rules(description: str) -> list[Rule]:
    """The distinct paths of a forest, read from its printed form, where a line's indent is its depth."""
    path: list[tuple[int, tuple[int, bool, float]]] = []
    found: dict[frozenset, Rule] = {}
    for line in description.splitlines():
        indent = len(line) - len(line.lstrip())
        if match := re.match(r"\s*(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line):
            path = [step for step in path if step[0] < indent]
            path.append((indent, (int(match[1]), match[2] == ">", float(match[3]))))
            terms = tuple(step[1] for step in path)
            found.setdefault(frozenset(terms), Rule(terms))
        elif "Tree" in line:
            path = []
    return list(found.values())


@dataclass(frozen=True)
class QualityModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """The probability of label 1."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total += F.when(rule.column(statistics), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", trees: int = 30, depth: int = 3, penalty: float = 0.001) -> QualityModel:
    """Learn from the texts whose ids `labels` marks 0 or 1.

    At most `TRAINING_ROWS` labelled ids are used.  Rows with a NULL id or
    label are ignored, and of an id labelled both ways the lower label counts.
    With a single label present, every text gets that label's share, and
    without any label 1/2.
    """
    marked = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    marked = (marked.groupBy(F.col(id_column).alias("marked_id")).agg(F.min(label_column).cast("double").alias("label"))
              .orderBy(F.xxhash64("marked_id"), "marked_id").limit(TRAINING_ROWS))
    # Few enough rows to send to every task, so no text is shuffled.
    texts = docs.select(F.col(id_column).alias("marked_id"), F.col(text_column).alias("own_text")).join(F.broadcast(marked), "marked_id")
    folder = run_folder(docs.sparkSession, "quality")
    # A shuffle of the few statistics leaves the scan of all texts to as many tasks as it has.
    rows = materialize(texts.select("label", text_statistics("own_text").alias("s")).repartition(8), folder, "training").coalesce(2)
    count, share = rows.agg(F.count("*"), F.avg("label")).first()
    if not count or share in (0.0, 1.0):
        share = (count * (share or 0.0) + 1) / (count + 2)
        return QualityModel((), float(np.log(share / (1 - share))))
    data = rows.select("label", array_to_vector(F.array(*[F.col(f"s.{name}") for name in STATISTICS])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="sqrt", seed=7).fit(data)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return QualityModel((), float(np.log(share / (1 - share))))
    data = rows.select("label", F.array(*[r.column(F.col("s")).cast("double") for r in rules]).alias("holds"))
    data = materialize(data, folder, "rules").coalesce(2).select("label", array_to_vector("holds").alias("features"))
    weights = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(data)
    chosen = tuple(Rule(r.terms, float(w)) for r, w in zip(rules, weights.coefficients.toArray()) if w)
    return QualityModel(chosen, float(weights.intercept))
