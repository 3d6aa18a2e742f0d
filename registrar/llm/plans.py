"""One job per operator over the tables of a folder.

Jobs take ``(spark, folder)``.  Those that report digests derive them from the
operators' real outputs (texts, archives, token ids), which the operator modules
return as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import bpe, chat, fingerprints, licenses, phrases, quality, warc
from registrar.llm.contamination import contaminated_documents
from registrar.llm.neardup import near_duplicates
from registrar.llm.page_text import page_text
from registrar.llm.repeats import without_repeats
from registrar.runtime import run_folder
from registrar.sources.tables import read_table

#: Documents scored lower are of low quality.
QUALITY_THRESHOLD = 0.3


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each page's payload and record."""
    pages = read_table(spark, folder, "pages")
    chunks = warc.payload_chunks(pages, "page_id", "html")
    copies = warc.payload_copies(chunks, F.col("record_id").cast("long"))
    path = run_folder(spark, "archive") + "/records"
    warc.write_archive(pages, copies, path, "page_id", "url", "html")
    found = warc.archived_payloads(warc.read_archive(spark, path))
    return found.select(F.expr("nullif(record_id, '')").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all ids, set aside to measure what a model has learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.text_statistics("text").alias("statistics"))
    return (scored.select("doc_id", "held_out", model.score(F.col("statistics")).alias("score"), "statistics")
            .select("doc_id", "held_out", "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
                    "statistics"))


def _one_line(column: str) -> Column:
    return F.translate(F.base64(column), "\r\n", "")


def edited_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and their likeness to each other and to ``next_text``, per ``doc_id``."""
    marked = texts.select("doc_id", F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                          F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
                          *[fingerprints.fingerprint(c).alias(f"_{c}") for c in ("text", "edited", "next_text")])
    return marked.select("doc_id", "n_chars", "edited_sha256", _one_line("_text").alias("fingerprint"),
                         _one_line("_edited").alias("edited_fingerprint"),
                         fingerprints.likeness("_text", "_edited").alias("near_edited"),
                         fingerprints.likeness("_text", "_next_text").alias("near_next"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", page_text("html").alias("text"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    definition = bpe.read_definition(tokenizer or tokenizer_file())
    coded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), definition)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2(bpe.decode(definition)("token_ids"), 256).alias("decoded_sha256"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest the turns and the text a model learns from."""
    read = chat.read_conversations(chat.format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    texts = read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(lines, "").alias("all"),
                        F.array_join("learned", "").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars"))
    return texts.select("conv_id", "n_turns", F.sha2("all", 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        "formatted_chars")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains benchmark items, with the items' ids."""
    found = contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"),
                                       F.max("common").alias("common_words"), F.max("cosine").alias("cosine"))


#: Phrases that always mark a license, with their labels.
LICENSE_PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document, and the places of the phrases that always mark a license.

    ``score`` is the best agreement of a span with its template, 0 without any.
    """
    templates = spark.createDataFrame([*LICENSE_PHRASES, *licenses.NOTICES], "label string, phrase string")
    found = licenses.license_spans(read_table(spark, folder, "documents").select("doc_id", "text"), templates)
    base = F.filter("spans", lambda s: s.phrase.isin([phrase for _, phrase in LICENSE_PHRASES]))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s.label))), ",")

    starts = F.transform(base, lambda s: s.first_word)
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s.share)), F.lit(0.0)).alias("score"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the documents."""
    return phrases.collocations(read_table(spark, folder, "documents"))
