"""Draw the documents of a corpus that look most like a target text collection.

Word runs are hashed into buckets. A bucket's gain says how much more common it is in the target than
in the corpus, and a document's weight sums the gains of its word runs. Adding Gumbel noise to the
weights and taking the largest sums draws documents in proportion to their weight, without replacement.

Texts are read in batches: they are joined with separators, one pass of a pattern finds the words of
all, and the documents' offsets tell which word runs would reach from one document into the next.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import placed, staged, text_of

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # of lower-cased UTF-8
BLOCK = 1 << 18  # words held at once, however long a text is


def word_runs(texts: list[bytes], longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The runs of 1 to ``longest`` words of each text: their text's index, their bucket and their length.

    One pass over the joined texts, in blocks of words. A block keeps the last words of the one before
    it, so that every run is found once.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    found = WORD.finditer(b"\n".join(texts).lower())
    words, doc = [], np.zeros(0, np.int64)
    while block := list(islice(found, BLOCK)):
        kept = min(longest - 1, len(words))
        words = words[len(words) - kept :] + [m[0] for m in block]
        starts = np.fromiter((m.start() for m in block), np.int64, len(block))
        doc = np.concatenate([doc[len(doc) - kept :], np.searchsorted(ends, starts, "right")])
        for n in range(1, longest + 1):
            skip = max(0, kept - n + 1)  # runs that end before this block were found with the last one
            runs = map(b" ".join, zip(*(words[skip + k :] for k in range(n))))
            hashes = np.fromiter(map(zlib.crc32, runs), np.int64)
            first, last = doc[skip : skip + len(hashes)], doc[skip + n - 1 :]
            within = first == last
            yield first[within], hashes[within] % buckets, n


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """How many word runs of all texts fall into each ``bucket``, as ``n``; empty buckets have no row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, bucket, _ in word_runs(batch.column("text").to_pylist(), longest, buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    parts = docs.select(text_of().cast("binary").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares in target and corpus, rounded down."""
    counts = np.zeros((2, buckets))
    for side, table in enumerate((docs, target)):
        for bucket, n in bucket_counts(table, longest, buckets).collect():  # at most one row a bucket
            counts[side, bucket] = n
    (s, t), (all_s, all_t) = counts, counts.sum(axis=1) + buckets
    return np.floor(1000 * np.log((t + 1) * all_s / ((s + 1) * all_t))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_features`` (word runs) and ``weight`` (their gains' sum)."""
    buckets = len(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for doc, bucket, n in word_runs(batch.column("text").to_pylist(), longest, buckets):
                found = np.bincount(doc, minlength=batch.num_rows)
                features += found
                words += found if n == 1 else 0
                # Sums of integers below 2^53 are exact in doubles.
                weight += np.bincount(doc, gains[bucket], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weight))],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), text_of().cast("binary").alias("text")).mapInArrow(
        score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint"
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
    min_words: int = 20, seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents that have ``min_words`` words or more, by likeness to ``target``.

    Returns every row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` (weight plus noise
    that the seed and ``doc_id`` fix) and ``rank`` (1, 2, 3 and so on by falling score, ties to the
    smaller ``doc_id``; null if not drawn). Null and empty texts have no word runs and weight 0. Rows
    repeated in full each have a rank. Empty tables are allowed on both sides.
    """
    noise = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296)))
    scored = staged(
        weigh(docs, bucket_gains(docs, target, longest, buckets), longest).withColumn("score", F.col("weight") + gumbel),
        "weighed",
    )
    fit = placed(scored.filter(F.col("n_words") >= min_words), F.desc("score"), F.asc("doc_id"))
    drawn = percent * scored.filter(F.col("n_words") >= min_words).count() // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    rest = scored.filter(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("bigint"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return fit.withColumn("rank", rank).select(*columns).unionByName(rest.select(*columns))
