"""The text operators applied to the tables ``documents``, ``labels``, ``pages`` and ``benchmark``.

Every job takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finloom.llm import decontaminate, exact_dedup, jaccard, language, licences, main_text, mixing, quality, sharding, toxicity, warc
from finloom.session import job_path

WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: str = "text") -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def fold(parts: int, id_col: str = "doc_id") -> F.Column:
    """Stable number from 0 to ``parts - 1`` of each id, to hold out rows."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def _judged(scores: DataFrame, held_out: F.Column) -> DataFrame:
    return scores.select(F.col("id").alias("doc_id"), "score").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    held_out = fold(3) == 1
    labels = table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    return _judged(quality.quality_scores(table(spark, folder, "documents"), labels), held_out)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = fold(5) == 0
    labels = table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("toxic").alias("label"))
    return _judged(toxicity.toxicity_scores(table(spark, folder, "documents"), labels), held_out)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the languages noted for four fifths of them."""
    docs, held_out = table(spark, folder, "documents"), fold(5) == 0
    found = language.label_languages(docs, language.train(docs.filter(~held_out)))
    return found.select(F.col("id").alias("doc_id"), F.col("lang").alias("lang_pred"), F.col("share").alias("score"), "spans").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id stays."""
    found = exact_dedup.exact_groups(table(spark, folder, "documents"), keep="largest")
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by sets of five-word shingles that agree to 80 percent or more."""
    found = jaccard.similar_groups(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.col("n_shingles").cast("long").alias("n_shingles"), F.col("group_id").alias("component_id"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture takes that holds half as many words again as the documents,
    with the sources weighing 3, 1 and 2 in turn."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count().alias("size"))
    plan = mixing.mix_sources(docs, F.col("size"), weights=[3, 1, 2], share=1.5, most=2.0)
    return plan.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")


def licence_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence, if any, that each document's whole text is."""
    found = licences.scan_licences(table(spark, folder, "documents"), licences.known_licences(spark))
    return found.select(F.col("id").alias("doc_id"), "licence", F.col("digest").alias("canonical_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and read the archives back."""
    archives = warc.write_archives(table(spark, folder, "pages"), job_path(spark, "archives", uuid.uuid4().hex))
    return warc.read_archives(archives, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    found = main_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as 16 shards of equal bytes, split by length and language, and return where each one lies.
    Equal texts share a shard unless a cut runs through them."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    assigned = sharding.assign_shards(table(spark, folder, "documents"), size, [size, sharding.number_of(F.col("lang"))], F.col("text"), shards=16)
    written = sharding.write_shards(assigned, job_path(spark, "shards", uuid.uuid4().hex)).select("doc.doc_id", "doc.text", "shard", "slot")
    return written.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or with up to a fifth of its words changed."""
    found = decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "similarity", "end_word")
