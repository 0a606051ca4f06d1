"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on what the stage before it kept. All but the
last return rows of ``docs`` with their columns unchanged. ``folder`` holds further tables, such as
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evaltables.llm import benchmark_overlap, exact_duplicates, language, near_duplicates, packing
from evaltables.llm.jobs import read, vocabulary
from evaltables.llm.texts import staged
from evaltables.session import configure


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    configure(spark)
    return language.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    configure(spark)
    return exact_duplicates.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares three quarters of its five-word shingles."""
    configure(spark)
    return near_duplicates.drop_near_duplicates(docs, 0.75, 5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    configure(spark)
    return benchmark_overlap.drop_contaminated(docs, read(spark, folder, "benchmark"), 10)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    configure(spark)
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), 2048)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; each result is written and read again."""
    docs = read(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
