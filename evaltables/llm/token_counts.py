"""Token counts by byte-pair merging with a heap and a linked list.

Nothing is encoded: the symbols of a word sit in a linked list, a heap hands out the adjacent pair
with the lowest rank, and the count is the number of initial symbols less the merges. Ranks come
from an existing SentencePiece BPE model. Its pieces never continue past the start of a word, so a
text's count is the sum over its words, and each word is merged once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import text_of

SPACE = "▁"  # how the model writes a space
RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def merged_count(word: str, ranks: dict[str, float]) -> int:
    """Tokens of a word: initial symbols minus merges, lowest rank first and leftmost among equals.

    A character that is no piece of the vocabulary counts as one symbol for each UTF-8 byte.
    """
    symbols = list(word)
    n = len(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = []
    for i in range(n - 1):
        if (rank := ranks.get(pair := symbols[i] + symbols[i + 1])) is not None:
            heap.append((rank, i, pair))
    heapify(heap)
    merges = 0
    while heap:
        _, left, pair = heappop(heap)
        right = after[left]
        if not symbols[left] or right >= n or symbols[left] + symbols[right] != pair:
            continue  # one of the two has been merged with another neighbour since
        merges += 1
        symbols[left], symbols[right] = pair, ""
        after[left] = nxt = after[right]
        if nxt < n:
            before[nxt] = left
            if (rank := ranks.get(new := pair + symbols[nxt])) is not None:
                heappush(heap, (rank, left, new))
        if (prev := before[left]) >= 0 and (rank := ranks.get(new := symbols[prev] + pair)) is not None:
            heappush(heap, (rank, prev, new))
    unknown = [s for s in symbols if s and s not in ranks]
    return n - merges + sum(len(s.encode()) - 1 for s in unknown)


class WordCounts(dict):
    """Token count by word, filled on first use; ``prefix`` goes before each word."""

    def __init__(self, ranks: dict[str, float], prefix: str, joined: set[str]):
        self.ranks, self.prefix, self.joined = ranks, prefix, joined

    def __missing__(self, word: str) -> int:
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.joined]
        if cuts:  # no piece spans these places, so the parts between them merge on their own
            parts = (word[a:b] for a, b in zip(cuts, [*cuts[1:], len(word)]))
            count = self[word[: cuts[0]]] + sum(merged_count(part, self.ranks) for part in parts)
        else:
            count = merged_count(self.prefix + word, self.ranks)
        if len(word) <= 64:
            self[word] = count
        return count


class TokenCounter:
    """Counts tokens of texts as the SentencePiece model at ``path`` would.

    ``cached_words`` bounds the memory of the word cache; it is emptied when full.
    """

    def __init__(self, model: bytes, cached_words: int = 1_000_000):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ranks = {
            sp.id_to_piece(i): -sp.get_score(i) for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))
        }
        if any(SPACE in p.lstrip(SPACE) for p in self.ranks) or any("\n" in p for p in self.ranks):
            raise ValueError("the vocabulary has pieces that cross word or line ends")
        self.cached_words = cached_words
        joined = {p[i : i + 2] for p in self.ranks for i in range(len(p) - 1)}
        self.spaced = WordCounts(self.ranks, SPACE, joined)
        self.bare = WordCounts(self.ranks, "", joined)

    def count(self, text: str) -> int:
        if not text:
            return 0
        total = text.count("\n")  # a line end is one byte token
        for i, line in enumerate(text.split("\n")):
            words = line.split(" ")
            if "" in words or SPACE in line:
                line = (SPACE if i == 0 else "") + line.replace(" ", SPACE)
                total += sum(map(self.bare.__getitem__, RUNS.findall(line)))
            else:
                first = (self.bare if i else self.spaced)[words[0]]
                total += first + sum(map(self.spaced.__getitem__, words[1:]))
        if len(self.spaced) + len(self.bare) > self.cached_words:
            self.spaced.clear()
            self.bare.clear()
        return total


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every whole text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` (no begin or end tokens) and
    ``over_limit`` (more than ``limit`` tokens). A null or empty text has 0 tokens; repeated rows
    are counted each. ``model_file`` is a SentencePiece BPE model that the driver can read; its
    bytes (under 1 MB for usual vocabularies) travel with the job.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _COUNTERS.get(key := hash(model.value))
        if counter is None:
            _COUNTERS.clear()
            counter = _COUNTERS[key] = TokenCounter(model.value)
        for batch in batches:
            texts = batch.column("text")
            tokens = [counter.count(t.as_py().decode(errors="replace")) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.as_buffer()) for t in texts], pa.int64()),
                 pa.array(tokens, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    return (
        docs.select(F.col("doc_id").cast("bigint"), text_of().cast("binary").alias("text"))
        .mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
