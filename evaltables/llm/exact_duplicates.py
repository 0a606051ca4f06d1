"""Exact de-duplication with counting quotient filters.

Every partition builds a counting quotient filter over the 64-bit fingerprints of its texts: the
high bits (quotient) name a run, the low bits (remainder) are kept sorted within it, each with a
count. Filters merge without loss by merging runs of the same quotient, so the merged filter knows
exactly which fingerprints occur more than once. Only texts with such a fingerprint are shuffled
and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .texts import ascii_lower, staged, text_of

RUN_SCHEMA = "quotient int, remainders binary, counts binary"


def _fingerprint():
    """Texts that are equal after lower-casing A-Z are also equal after full lower-casing."""
    return F.xxhash64(F.lower(text_of()))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(t.lower()).digest() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_id"), batch.column("doc_id"), batch.column("fingerprint"),
             pa.array(digests, pa.binary())],
            names=["row_id", "doc_id", "fingerprint", "digest"],
        )


def partition_filter(fingerprints: np.ndarray, quotient_bits: int) -> list[tuple[int, bytes, bytes]]:
    """The runs of one partition's filter: quotient, sorted remainders and their counts."""
    values, counts = np.unique(fingerprints.view(np.uint64), return_counts=True)
    quotients = (values >> np.uint64(64 - quotient_bits)).astype(np.int64)
    remainders = values & np.uint64((1 << (64 - quotient_bits)) - 1)
    starts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1]]) if len(values) else []
    return [
        (int(quotients[a]), remainders[a:b].tobytes(), counts[a:b].astype(np.int64).tobytes())
        for a, b in zip(starts, [*starts[1:], len(values)])
    ]


def merge_runs(remainders: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One run out of the runs that several filters hold for the same quotient."""
    merged, place = np.unique(np.frombuffer(b"".join(remainders), np.uint64), return_inverse=True)
    totals = np.zeros(len(merged), np.int64)
    np.add.at(totals, place, np.frombuffer(b"".join(counts), np.int64))
    return merged, totals


def repeated_fingerprints(rows: DataFrame, quotient_bits: int) -> DataFrame:
    """Fingerprints that occur in more than one row, from the merged filters of all partitions."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        if seen:
            runs = partition_filter(np.concatenate(seen), quotient_bits)
            columns = zip(*runs) if runs else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))],
                names=["quotient", "remainders", "counts"],
            )

    def merge(table: pa.Table) -> pa.Table:
        quotient = np.uint64(table.column("quotient")[0].as_py())
        remainders, totals = merge_runs(
            table.column("remainders").to_pylist(), table.column("counts").to_pylist()
        )
        again = remainders[totals > 1] | (quotient << np.uint64(64 - quotient_bits))
        return pa.table({"fingerprint": again.view(np.int64)})

    runs = rows.select("fingerprint").mapInArrow(build, RUN_SCHEMA)
    return runs.groupBy("quotient").applyInArrow(merge, "fingerprint bigint")


def _merge_bits(docs: DataFrame) -> int:
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(30, (8 * partitions).bit_length())


def _quoted(name: str):
    return F.col(f"`{name}`")


def duplicate_groups(docs: DataFrame, quotient_bits: int | None = None) -> DataFrame:
    """Per row of ``docs``, the group of equal texts it belongs to and whether it stays.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty. Of each
    group exactly one row stays: the one with the largest ``doc_id`` (null ids are smallest; among
    rows repeated in full, any one). Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the lower-cased text); an empty table gives no rows.

    ``quotient_bits`` sets how many merge groups there are; by default about eight for each shuffle
    partition, so that every merge stays small. It never changes the result.
    """
    quotient_bits = quotient_bits or _merge_bits(docs)
    rows = staged(
        docs.select(
            F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("bigint"),
            _fingerprint().alias("fingerprint"), text_of().cast("binary").alias("text"),
        ).mapInArrow(_digest, "row_id bigint, doc_id bigint, fingerprint bigint, digest binary"),
        "text-digests",
    )
    suspects = repeated_fingerprints(rows, quotient_bits)
    equal = (
        docs.select(_fingerprint().alias("fingerprint"), text_of().alias("text"))
        .join(suspects, "fingerprint", "left_semi")
        .groupBy(ascii_lower(F.col("text")).alias("text")).count().filter("count > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"))
    )
    # Counted before the join, so that a very common text sends one row from each partition.
    groups = (
        rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count("*").alias("group_size"))
        .filter("group_size > 1").join(equal, "digest", "left_semi")
    )
    alone = F.col("group_size").isNull()
    return rows.join(groups, "digest", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row_id") == F.col("keep.row_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, quotient_bits: int | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, one for each distinct text, with all their columns.

    Only rows with a repeated fingerprint are shuffled; of those a partition passes on at most one
    for each text.
    """
    fingerprints = docs.select(_fingerprint().alias("fingerprint"))
    suspects = staged(
        repeated_fingerprints(fingerprints, quotient_bits or _merge_bits(docs)), "repeated"
    )
    rows = docs.select(F.struct(*map(_quoted, docs.columns)).alias("row"), _fingerprint().alias("fingerprint"))
    alone = rows.join(suspects, "fingerprint", "left_anti").select("row.*")
    one = Window.partitionBy("equal").orderBy(F.desc_nulls_last("row.doc_id"))
    chosen = (
        rows.join(suspects, "fingerprint", "left_semi")
        .withColumn("equal", ascii_lower(F.coalesce("row.text", F.lit(""))))
        .withColumn("place", F.row_number().over(one)).filter("place = 1").select("row.*")
    )
    return alone.unionByName(chosen)
