"""From raw documents to token ids: the steps of a training corpus, one table each.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.  All stages but
the last return the columns of ``documents``.  `folder` holds the tables
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from registrar.llm import bpe, plans, quality
from registrar.llm.contamination import contaminated_documents
from registrar.llm.neardup import near_duplicates
from registrar.llm.repeats import without_repeats
from registrar.runtime import materialize, run_folder
from registrar.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose quality score reaches the threshold.

    NULL and empty texts are scored like others; repeated rows get the same score.
    """
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select(F.struct("*").alias("doc"), quality.text_statistics("text").alias("statistics"))
    return scored.where(model.score(F.col("statistics")) >= plans.QUALITY_THRESHOLD).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the one with the smallest id.

    Of rows that repeat an id, the first by text stays.  Rows with a NULL id
    and documents without words all stay.
    """
    removed = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    # Rows with a NULL id are spread by their texts, as there may be many.
    copies = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy("text")
    kept = docs.join(removed, "doc_id", "left_anti")
    kept = kept.select(F.struct(*docs.columns).alias("doc"), F.row_number().over(copies).alias("copy"))
    return kept.where("copy = 1 OR doc.doc_id IS NULL").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the 100-byte strings that occur earlier, cut at whole characters.

    NULL and empty texts stay as they are, and so do documents of which nothing
    is left, as empty texts.  Rows that repeat id and text are cut alike.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = without_repeats(docs.select("doc_id", "text", F.struct(*others).alias("others")), whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*[columns.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item.

    Texts are told apart by their hashes, so rows with a NULL or repeated id are
    judged by their own text.  NULL and empty texts contain nothing and stay.
    """
    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    found = contaminated_documents(texts, read_table(spark, folder, "benchmark"), "key").select("key").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["key"], "left_anti")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of each document's text, beside its other columns; NULL and empty texts have none."""
    definition = bpe.read_definition(plans.tokenizer_file())
    return bpe.encode(docs, definition).withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_benchmark_documents),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's table is written to a run folder."""
    docs, target = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, folder), target, f"stage-{number}")
    return docs
