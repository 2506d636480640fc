"""Prepare a training corpus: from raw ``documents`` to a mixture of its sources.

Each stage takes the documents that the one before kept, written as Parquet and read again, and calls one of
the operators in ``finloom.llm``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finloom.llm import decontaminate, exact_dedup, jaccard, language, mixing
from finloom.llm.frames import saved, sized
from finloom.llm.jobs import table, word_count
from finloom.session import job_path


def marked(docs: DataFrame) -> DataFrame:
    """``docs`` as ``mark`` and ``text``. The mark tells documents apart by id and text, so a repeated id never decides
    about another text."""
    return docs.select(F.xxhash64("doc_id", "text").alias("mark"), "text")


def without(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``docs`` but those whose mark is an ``id`` in ``marks``."""
    gone = sized(saved(marks.select(F.col("id").alias("gone")).distinct()))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("mark"))
    return rows.join(gone, F.col("mark") == F.col("gone"), "left_anti").select("doc.*")


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Note the language found for each document; those without any language go."""
    found = language.label_languages(docs.select(F.struct("*").alias("doc"), "text"), language.train(docs), id_col="doc")
    kept = found.filter(F.col("lang") != language.UNKNOWN)
    return kept.select(*(F.col("lang") if name == "lang" else F.col(f"id.{name}").alias(name) for name in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return exact_dedup.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by similar shingles: that with the smallest hash of id and text."""
    groups = jaccard.similar_groups(marked(docs), id_col="mark")
    return without(docs, groups.filter("id <> group_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, decontaminate.find_passages(marked(docs), table(spark, folder, "benchmark"), id_col="mark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources, weighing 3, 1 and 2 in turn, to as many words as there are; each row is a copy with its
    ``shard`` and its ``position`` there, and rows are written in that order."""
    plan = mixing.mix_sources(docs, word_count(), weights=[3, 1, 2])
    mixed = mixing.mixed_rows(plan).select("doc.*", "shard", "position")
    return mixed.repartitionByRange("shard", "position").sortWithinPartitions("shard", "position")


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    out = job_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
