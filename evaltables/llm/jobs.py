"""The corpus operators applied to the tables of a folder, each as a function of ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure
from . import (
    benchmark_overlap, exact_duplicates, importance, language, license_scan, line_duplicates, near_duplicates, packing,
    quality_rules, sharding, subword_likelihood, token_counts,
)


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """A tokenizer file; its folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark, folder):
    """Per document, its group of equal texts and whether it is the one that stays."""
    return exact_duplicates.duplicate_groups(read(spark, folder))


def repeated_lines(spark, folder):
    """Per document, how many of its lines occur in ten or more documents, and what is left."""
    return line_duplicates.drop_repeated_lines(read(spark, folder), min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def document_token_counts(spark, folder):
    """Per document, its tokens in the 32k vocabulary and whether they exceed 4096."""
    return token_counts.count_tokens(read(spark, folder), vocabulary("piece_bpe_32k.model"), 4096)


def packed_sequences(spark, folder):
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder), vocabulary("word_bpe_49k.json"), 2048)


def benchmark_contamination(spark, folder):
    """Per document, the words it shares with benchmark passages of ten words, and the items hit."""
    found = benchmark_overlap.find_overlap(read(spark, folder), read(spark, folder, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_labels(spark, folder):
    """Per document, the license phrases and notices found in its text."""
    return license_scan.scan_licenses(read(spark, folder))


def document_languages(spark, folder):
    """Per document, its language by byte statistics learned from three quarters of the labels."""
    docs = read(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    return language.identify(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def language_model_scores(spark, folder):
    """Per document, its log10 probability over all segmentations, beside a plain word model's."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return subword_likelihood.score_documents(
        read(spark, folder), ~held_out, vocabulary("piece_bpe_32k.model")
    )


def balanced_shards(spark, folder):
    """All documents in 16 shards of nearly equal bytes."""
    return sharding.shard_documents(read(spark, folder), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark, folder):
    """Per document, its group of near duplicates: five-word shingles, similarity 0.75 or more."""
    return near_duplicates.near_duplicates(read(spark, folder), 0.75, 5).drop("text_key")


def target_like_sample(spark, folder):
    """Per document, its likeness to the benchmark texts and its place among the tenth drawn by it."""
    return importance.resample(read(spark, folder), read(spark, folder, "benchmark"), percent=10)


def quality_verdicts(spark, folder):
    """Per document, simple counts of its text and whether it keeps the quality rules."""
    return quality_rules.judge(read(spark, folder))
