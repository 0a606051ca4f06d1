"""Line de-duplication with two Bloom filters.

One filter holds the lines seen once, the other those seen again. Partitions build both over their
own lines and merge them block by block: what two partitions have seen once has been seen twice.
Only lines that the second filter reports travel through a shuffle, where digests are counted
exactly, so a false report costs a few bytes and never a line.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import staged, text_key, text_of

BLOCK_BITS = 1 << 15  # a line's bits all lie in one block, so blocks merge on their own


def line_key(line: bytes) -> bytes:
    """What makes two lines equal: surrounding white space and the case of A-Z don't count."""
    return line.strip().lower()


def _digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _places(digests: np.ndarray, bits: int) -> np.ndarray:
    """Two bit positions for each digest (two 64-bit words each), within one block."""
    first, second = digests[:, 0], digests[:, 1]
    block = (first >> np.uint64(15)) % np.uint64(bits // BLOCK_BITS) * np.uint64(BLOCK_BITS)
    inside = np.uint64(BLOCK_BITS - 1)
    return np.stack([block + (first & inside), block + (second & inside)], axis=1).astype(np.int64)


def _text_digests(text: bytes) -> list[bytes]:
    """Digests of the distinct keys of a text's lines, without empty keys."""
    return [_digest(k) for k in dict.fromkeys(map(line_key, text.split(b"\n"))) if k]


def _bitmap(places: np.ndarray, bits: int) -> np.ndarray:
    marks = np.zeros(bits, bool)
    marks[places.ravel()] = True
    return np.packbits(marks, bitorder="little").reshape(-1, BLOCK_BITS // 8)


def repeated_line_filter(docs: DataFrame, bits: int) -> bytes:
    """The filter of lines that occur in more than one document, as a bitmap of ``bits`` bits."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = b"".join(
            d for batch in batches for t in batch.column(0).to_pylist() for d in _text_digests(t)
        )
        values, counts = np.unique(np.frombuffer(found, "V16"), return_counts=True)
        places = _places(values.view(np.uint64).reshape(-1, 2), bits)
        once, twice = _bitmap(places, bits), _bitmap(places[counts > 1], bits)
        used = np.flatnonzero(once.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()),
             *(pa.array([zlib.compress(m[b], 1) for b in used], pa.binary()) for m in (once, twice))],
            names=["block", "once", "twice"],
        )

    def merge(table: pa.Table) -> pa.Table:
        once, twice = np.zeros(BLOCK_BITS // 8, np.uint8), np.zeros(BLOCK_BITS // 8, np.uint8)
        for a, b in zip(table.column("once"), table.column("twice")):
            seen = np.frombuffer(zlib.decompress(a.as_py()), np.uint8)
            twice |= (once & seen) | np.frombuffer(zlib.decompress(b.as_py()), np.uint8)
            once |= seen
        return pa.table({"block": table.column("block")[:1], "twice": [zlib.compress(twice, 1)]})

    blocks = (
        docs.select(text_of().cast("binary").alias("text"))
        .mapInArrow(build, "block int, once binary, twice binary")
        .groupBy("block").applyInArrow(merge, "block int, twice binary")
    )
    bitmap = np.zeros((bits // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for block, twice in blocks.toLocalIterator():  # at most ``bits`` bits in all
        bitmap[block] = np.frombuffer(zlib.decompress(twice), np.uint8)
    return bitmap.tobytes()


def _filter_bits(docs: DataFrame, most: int) -> int:
    """About 16 bits a line, as a power of two, between one block and ``most``."""
    text = text_of()
    ends = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = docs.agg(F.sum(ends + 1)).first()[0] or 1
    return max(BLOCK_BITS, min(most, 1 << (16 * lines - 1).bit_length()))


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, keep_first: bool = False, max_filter_bits: int = 1 << 28
) -> DataFrame:
    """Remove lines that occur in at least ``min_docs`` documents (2 or more).

    Lines end at ``\\n``. Two lines are equal when they match after stripping ASCII white space at
    both ends and lower-casing A-Z; lines that are empty then always stay. With ``keep_first`` the
    first such line of the document with the smallest ``doc_id`` stays. A null or empty text is one
    empty line; every row counts as a document, repeated ones too.

    Returns ``doc_id``, ``kept_text`` (the other lines joined by ``\\n``), ``n_lines`` and
    ``n_dropped``. ``max_filter_bits`` bounds the broadcast filter (2^28 bits are 32 MB). A corpus
    that fills it sends more line digests through the shuffle and gives the same result.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    bits = _filter_bits(docs, max_filter_bits)
    spark = docs.sparkSession
    repeated = spark.sparkContext.broadcast(repeated_line_filter(docs, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(repeated.value, np.uint8)
        for batch in batches:
            lines = [_text_digests(t) for t in batch.column("text").to_pylist()]
            rows = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
            digests = [d for x in lines for d in x]
            places = _places(np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2), bits)
            hit = (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).all(axis=1)
            found = np.flatnonzero(hit)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows[found])),
                 batch.column("key").take(pa.array(rows[found])),
                 pa.array([digests[i] for i in found], pa.binary())],
                names=["doc_id", "key", "line"],
            )

    key_type = "struct<a:bigint,b:bigint>"
    rows = docs.select(
        F.col("doc_id").cast("bigint"), text_of().cast("binary").alias("text"),
        text_key(F.col("doc_id").cast("bigint"), text_of()).alias("key"),
    )
    found = staged(rows.mapInArrow(suspects, f"doc_id bigint, key {key_type}, line binary"), "lines")
    common = (
        found.groupBy("line").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "key")).alias("first"))
        .filter(F.col("n") >= min_docs)
    )
    first = F.col("first.key") == F.col("key") if keep_first else F.lit(False)
    dropped = (
        found.join(common, "line")
        .groupBy("key").agg(F.collect_set(F.struct("line", first.alias("first"))).alias("common"))
    )

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_texts, totals, drops = [], [], []
            for text, common in zip(batch.column("text"), batch.column("common").to_pylist()):
                lines = text.as_py().split(b"\n")
                kept = lines
                if common:
                    stays = {c["line"]: c["first"] for c in common}
                    kept = []
                    for line in lines:
                        digest = _digest(line_key(line))
                        if digest not in stays:
                            kept.append(line)
                        elif stays[digest]:
                            kept.append(line)
                            stays[digest] = False
                kept_texts.append(b"\n".join(kept))
                totals.append(len(lines))
                drops.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept_texts, pa.binary()),
                 pa.array(totals, pa.int64()), pa.array(drops, pa.int64())],
                names=["doc_id", "kept_text", "n_lines", "n_dropped"],
            )

    return (
        rows.join(dropped, "key", "left").select("doc_id", "text", "common")
        .mapInArrow(rebuild, "doc_id bigint, kept_text binary, n_lines bigint, n_dropped bigint")
        .withColumn("kept_text", F.col("kept_text").cast("string"))
    )
