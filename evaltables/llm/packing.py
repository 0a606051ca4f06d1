"""Best-fit packing of tokenised documents into fixed-length sequences, with certified bin counts.

Pieces are packed by best-fit decreasing within many small partitions. For each partition a lower
bound from dual-feasible functions says how few sequences could ever hold its pieces. A partition
that meets its bound is certified and keeps its sequences; the pieces of the others, and of each
partition's emptiest sequence, are exchanged between partitions and packed again.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import staged, text_of

TRAILING = string.punctuation.encode()
MARKS = (b"\xcc", b"\xcd")  # first bytes of the marks that join ASCII letters
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordIds(dict):
    """Token ids by word, as the little-endian bytes of unsigned 32-bit numbers.

    White space never becomes part of a token, so a text's ids are those of its words in a row.
    ``cached_words`` bounds the memory, at about 0.4 KB a word; the cache is emptied when full.
    """

    def __init__(self, tokenizer: str, cached_words: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.cached_words = Tokenizer.from_str(tokenizer), cached_words
        self.unnormalized = Tokenizer.from_str(json.dumps(json.loads(tokenizer) | {"normalizer": None}))
        ends = [i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]
        self.ends = np.zeros(max(ends) + 3, bool)
        self.ends[ends] = True
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.null_id = self._encode(b"\0")[-1]

    def _encode(self, text: bytes, normal: bool = False) -> np.ndarray:
        tokenizer = self.unnormalized if normal else self.tokenizer
        [found] = tokenizer.encode_batch_fast([text.decode(errors="replace")], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def _keep(self, words: list[bytes], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        data = ids.tobytes()
        self.update((word, data[4 * a : 4 * b]) for word, a, b in zip(words, starts, ends))

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words together. Punctuation after letters shares no token with them and is encoded apart.

        Words of letters hold one word end each, by which their ids are split. Normalising would not
        change them, so that step is left out. Other words are split by null characters between them.
        """
        letters, others, ended = set(), set(), []
        for word in words:
            stem = word.rstrip(TRAILING)
            text = stem.decode(errors="replace")
            if text.isalpha() and (text.isascii() or text == text.lower() and is_normalized("NFC", text)):
                letters.add(stem)
                if len(stem) < len(word):
                    ended.append((word, stem, word[len(stem):]))
                    others.add(ended[-1][2])
            else:
                others.add(word)
        if letters := [w for w in letters if w not in self]:
            ids = self._encode(b" ".join(letters), normal=True)
            cuts = (np.flatnonzero(self.ends[ids]) + 1).tolist()
            if len(cuts) == len(letters):
                self._keep(letters, ids, [0, *cuts], cuts)
            else:
                others.update(letters)
        for word in [w for w in others if b"\0" in w]:
            self[word] = self._encode(word).tobytes()
        if others := [w for w in others if w not in self]:
            ids = self._encode(b" \0 ".join(others))
            cuts = np.flatnonzero(ids == self.null_id).tolist()
            self._keep(others, ids, [0, *(c + 1 for c in cuts)], [*cuts, len(ids)])
        self.update((word, self[stem] + self[tail]) for word, stem, tail in ended)

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text. A word is looked up once for all texts."""
        as_written, lowered = {}, []
        for i, text in enumerate(texts):
            low = text.lower()
            # A mark may join a small letter and not the capital one, so such texts are encoded as written.
            if any(m in text for m in MARKS) or any(s in low for s in self.special):
                as_written[i], low = self._encode(text).tobytes(), b""
            lowered.append(low)
        split = pc.ascii_split_whitespace(pa.array(lowered, pa.binary()).view(pa.string()))
        coded = split.values.dictionary_encode()
        words = coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self) > self.cached_words:
            self.clear()
        if new := [w for w in words if w not in self]:
            self._learn(new)
        by_word = [self[w] for w in words]
        ids = np.frombuffer(b"".join(by_word), "<u4")
        sizes = np.fromiter(map(len, by_word), np.int64, len(words)) // 4
        # The ids of every word in the texts are copied from where the word's ids stand in ``ids``.
        at = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        places = np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], sizes[at])
        places += np.arange(len(places))
        data = ids[places].tobytes()
        cuts = (4 * ends[split.offsets.to_numpy()]).tolist()
        return [as_written.get(i, data[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]

    def encode(self, text: bytes) -> bytes:
        return self.encode_all([text])[0]


def by_bytes(batch: pa.RecordBatch, limit: int = 8_000_000) -> Iterator[tuple[list[int], list[bytes]]]:
    """The ids and texts of a batch in runs that end when their texts reach ``limit`` bytes."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
        ids.append(doc_id)
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= limit:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


_IDS: WeakKeyDictionary[Broadcast, WordIds] = WeakKeyDictionary()


def word_ids(tokenizer: Broadcast) -> WordIds:
    """The worker's word ids. They go with the broadcast, which a worker drops at its first task without it."""
    if tokenizer not in _IDS:
        _IDS[tokenizer] = WordIds(tokenizer.value)
    return _IDS[tokenizer]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The documents' token ids, closed by ``end_id``, cut into pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut. A null or empty text is the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for doc_ids, texts in by_bytes(batch):
                for doc_id, ids in zip(doc_ids, encoder.encode_all(texts)):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), text_of().cast("binary").alias("text")
    ).mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: per piece its bin and offset, and the free space of every bin.

    A bit set of the free spaces in use finds the fullest bin that still takes a piece.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    used, free = 0, []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fitting := used >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                used ^= 1 << space
        else:
            space, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - space
        free[b] = left = space - size
        by_space[left].append(b)
        used |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins needed, as the best of two families of dual-feasible functions.

    A dual-feasible function maps sizes so that whatever fits one bin still sums to at most 1;
    the mapped total is therefore a bound. One family rounds sizes down to k-ths, the other counts
    pieces over ``capacity - e`` as full and drops those under ``e``.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    total = int(count @ size)
    best = -(-total // capacity)
    for k in range(1, 33):
        scaled = (k + 1) * size
        mapped = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(count @ mapped) // (k * capacity)))
    pieces, filled = np.cumsum(count), np.cumsum(count * size)
    e = np.arange(1, capacity // 2 + 1)
    large = pieces[-1] - pieces[capacity - e]
    middle = filled[capacity - e] - filled[e - 1]
    return max(best, int((large + -(-middle // capacity)).max()))


def pack(pieces: DataFrame, capacity: int = 2048, pieces_per_partition: int = 4096, rounds: int = 4) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of at most ``capacity``.

    Pieces in a sequence follow each other without gaps from offset 0. ``rounds`` limits how often
    pieces are exchanged; after the last one every packing stands as it is.
    """
    columns = pieces.columns

    def pack_partition(turn: int, last: bool):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            bins, offsets, free = best_fit(lengths, capacity)
            rows["offset"] = offsets
            rows["sequence_id"] = (turn << 56) | (int(rows["dealt"].iloc[0]) << 24) | bins
            certified = len(free) == fewest_bins(lengths, capacity)
            rows["stays"] = last or (certified & (bins != free.argmax()))
            return rows[[*columns, "sequence_id", "offset", "stays"]]

        return run

    spark, done, left = pieces.sparkSession, [], pieces
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    for turn in range(rounds):
        partitions = -(-left.count() // pieces_per_partition)
        last = turn == rounds - 1 or partitions <= 1
        dealt = left.withColumn(
            "dealt", F.pmod(F.xxhash64(F.lit(turn), *columns), F.lit(max(1, partitions)))
        )
        packed = staged(
            dealt.groupBy("dealt").applyInPandas(
                pack_partition(turn, last), f"{kinds}, sequence_id bigint, offset bigint, stays boolean"
            ),
            "packed",
        )
        done.append(packed.filter("stays").drop("stays"))
        left = packed.filter("not stays").select(*columns)
        if last:
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as it can.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and ``length`` in the
    document's ids, ``ids_crc32``, ``sequence_id`` and ``offset``. Null and empty texts count as
    one end token, repeated rows are packed each, an empty table gives no rows.
    """
    return pack(staged(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)
