"""URL rules: a blocked Bloom filter in front of an exact join.

A rule names a host and the start of a path; it fits the host, its subdomains
and every path that starts so.  A URL's possible rules are its host's suffixes
with its path's prefixes, as long as listed ones.  Most of them are listed
nowhere: a Bloom filter whose keys each touch one 64-byte block drops them in
the scan.  The join with the rules removes the filter's false positives, so its
size changes the work and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.words import mix

#: The largest filter that is sent to executors; longer lists only pass more false positives to the join.
FILTER_BYTES = 1 << 24
_LANES = np.arange(1, 9, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _blocks(keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's block and its bit in each of the block's eight words."""
    keys = mix(keys.view(np.uint64))
    bits = ((keys[:, None] | np.uint64(1)) * _LANES) >> np.uint64(58)
    return (keys % np.uint64(count)).astype(np.int64), np.uint64(1) << bits


def build_filter(keys: DataFrame) -> np.ndarray:
    """The filter of a column ``key`` of 64-bit hashes, about 16 bits a key, as an array of blocks.

    Tasks set the bits of their own keys; Spark joins them word by word, and
    the driver receives at most `FILTER_BYTES`.
    """
    count = min(max(keys.count() * 2 // 64, 1), FILTER_BYTES // 64)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, bits = _blocks(batch.column(0).to_numpy(), count)
            at = (blocks[:, None] * 8 + np.arange(8)).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(bits.ravel().view(np.int64))], names=["at", "bits"])

    found = keys.mapInArrow(words, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    table = np.zeros(count * 8, np.uint64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table.reshape(count, 8)


def _listed(table):
    @F.arrow_udf(T.ArrayType(T.BooleanType()))
    def test(keys: pa.Array) -> pa.Array:
        blocks, bits = _blocks(keys.flatten().to_numpy(zero_copy_only=False), len(table.value))
        hits = ((table.value[blocks] & bits) == bits).all(1)
        ends = np.concatenate(([0], np.cumsum(keys.value_lengths().fill_null(0).to_numpy())))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hits))
    return test


def possibly_listed(table):
    """A column function: whether a 64-bit key may be in a broadcast filter.  Keys that are listed always are."""
    @F.arrow_udf(T.BooleanType())
    def test(keys: pa.Array) -> pa.Array:
        blocks, bits = _blocks(keys.to_numpy(zero_copy_only=False), len(table.value))
        return pa.array(((table.value[blocks] & bits) == bits).all(1))
    return test


def judge_urls(pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    `rules` has ``host``, ``path`` and ``verdict``.  The longest fitting rule
    decides, of equally long ones that with the longer host; of rules repeated
    with other verdicts, "block" wins.  URLs that no rule fits get `default`
    and a NULL rule, and so do NULL URLs and those without ``://``.
    """
    spark = pages.sparkSession
    rules = (rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path")
             .agg(F.max("verdict").alias("verdict")))
    table = spark.sparkContext.broadcast(build_filter(rules.select(F.xxhash64("host", "path").alias("key"))))
    # Bounded by the longest listed path.
    lengths = [row[0] for row in rules.select(F.length("path")).distinct().collect()]
    others = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*[F.col(f"`{c}`") for c in others], url_host(F.col(f"`{url_column}`")).alias("host"),
                         url_path(F.col(f"`{url_column}`")).alias("path"))
    places = pages.select("host", "path").where("host != ''").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
                           lambda n: F.substring(F.col("path"), F.lit(1), n))
    possible = places.withColumn("pairs", F.flatten(F.transform(
        suffixes, lambda s: F.transform(prefixes, lambda p: F.struct(s.alias("host"), p.alias("path"))))))
    possible = possible.withColumn("hits", _listed(table)(F.transform("pairs", lambda x: F.xxhash64(x.host, x.path))))
    hits = (possible.select("host", "path", F.explode(F.arrays_zip("pairs", "hits")).alias("x")).where("x.hits")
            .select(F.col("host").alias("h"), F.col("path").alias("p"), F.col("x.pairs.host"), F.col("x.pairs.path")))
    size = F.struct(F.length("host") + F.length("path"), F.length("host"))
    decided = hits.join(rules, ["host", "path"]).groupBy("h", "p").agg(
        F.max_by(F.struct(F.concat("host", "path").alias("rule"), "verdict"), size).alias("found"))
    return (pages.join(decided, (pages.host == decided.h) & (pages.path == decided.p), "left")
            .select(*[pages[f"`{c}`"] for c in others], pages.host, pages.path, decided.found["rule"].alias("rule"),
                    F.coalesce(decided.found["verdict"], F.lit(default)).alias("verdict")))
