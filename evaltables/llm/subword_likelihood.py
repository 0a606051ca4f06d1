"""Document likelihood under a unigram model over all segmentations.

A word can be cut into pieces of an existing subword vocabulary in many ways. Its probability is the
sum over all of them, found by a forward recursion over the word's positions in log space. Words of
the training documents are pieces of their own with their counts, so frequent words cost no more
than a word model would charge, and unknown words still get the probability of their parts.

Documents are kept as bundles: a list of distinct words and, for each token, its place in the list.
Counting, training and scoring then handle each distinct word once, not each token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import staged, text_of

SPACE = "▁"
FLOOR = 1e-7  # least probability of a single byte, so that every word has a segmentation
LONG = 64  # bytes; longer words are cut into parts, and parts that are still longer are scored one by one
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BUNDLE = (
    "bundle bigint, doc_ids array<bigint>, held_out array<boolean>, lengths array<int>, "
    "tokens binary, words array<binary>, counts array<bigint>"
)


def read_vocabulary(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a SentencePiece vocabulary and their starting probabilities.

    The vocabulary orders its pieces by score; a piece starts with a probability in inverse
    proportion to its rank. All single bytes are pieces too.
    """
    import sentencepiece

    sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
    score: dict[bytes, float] = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(sp.get_piece_size()):
        if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i)):
            if piece := sp.id_to_piece(i).replace(SPACE, "").encode():
                score[piece] = max(score.get(piece, 0), 1 / (10 - min(sp.get_score(i), 0)))
    p = np.array(list(score.values()))
    return list(score), p / p.sum()


class Lattice:
    """Sums over the segmentations of words into pieces. ``stop`` ends a word after any piece."""

    def __init__(self, pieces: list[bytes], p: np.ndarray, stop: float):
        self.log_p = np.log(np.maximum(p, FLOOR)) + np.log1p(-stop)
        self.log_stop = np.log(stop)
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(np.frombuffer(x, np.uint8)[None])[0] for x in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        texts = [x.decode() for x in pieces if len(x) > 1]
        self.joined = np.unique([0, *(ord(a) << 21 | ord(b) for t in texts for a, b in zip(t, t[1:]))]).astype(np.int64)

    @staticmethod
    def _hash(data: np.ndarray) -> np.ndarray:
        h = np.zeros(len(data), np.uint64)
        for k in range(data.shape[1]):
            h = (h + data[:, k] + np.uint64(1)) * MULTIPLIER
            h ^= h >> np.uint64(29)
        return h

    def _arcs(self, data: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, rows and pieces of all pieces found in words of one length, by start."""
        for i in range(data.shape[1]):
            h = np.zeros(len(data), np.uint64)
            for j in range(i, min(data.shape[1], i + self.longest)):
                h = (h + data[:, j] + np.uint64(1)) * MULTIPLIER
                h ^= h >> np.uint64(29)
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                rows = np.flatnonzero(self.hashes[at] == h)
                if len(rows):
                    yield i, j + 1, rows, self.order[at[rows]]

    def forward(self, data: np.ndarray, arcs=None) -> np.ndarray:
        """Per word, the log probability of reaching each position."""
        reach = np.full((data.shape[1] + 1, len(data)), -np.inf)
        reach[0] = 0
        for i, j, rows, piece in self._arcs(data) if arcs is None else arcs:
            reach[j, rows] = np.logaddexp(reach[j, rows], reach[i, rows] + self.log_p[piece])
        return reach

    def cut(self, words: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The words in parts: distinct parts, and the word and part number of every occurrence.

        Two characters that no piece joins always fall into different pieces, so a word's sum is the
        product of its parts' sums. Text written without spaces falls into short parts that recur.
        """
        places, owners, found = {}, [], []
        for i, word in enumerate(words):
            text = word.decode(errors="surrogateescape")
            code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
            pairs = code[:-1] << 21 | code[1:]
            at = np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)
            cuts = np.flatnonzero(self.joined[at] != pairs) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(text)]):
                part = text[a:b].encode(errors="surrogateescape")
                owners.append(i)
                found.append(places.setdefault(part, len(places)))
        return list(places), np.array(owners, np.int64), np.array(found, np.int64)

    def _whole(self, words: list[bytes]) -> np.ndarray:
        """Log probability of the pieces of each word, without its stop."""
        out = np.zeros(len(words))
        for at, data in by_length(words):
            out[at] = self.forward(data)[-1]
        return out

    def log_probability(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word over all its segmentations."""
        long = [i for i, w in enumerate(words) if len(w) > LONG]
        if not long:
            return self._whole(words) + self.log_stop
        parts, word, part = self.cut([words[i] for i in long])
        out = self._whole([b"" if len(w) > LONG else w for w in words])
        out[long] = np.bincount(word, self._whole(parts)[part], len(long))
        return out + self.log_stop

    def expected(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words, over all segmentations."""
        long = [w for w in words if len(w) > LONG]
        if not long:
            return self._expected(words, np.ones(len(words)))
        parts, _, part = self.cut(long)
        short = [w for w in words if len(w) <= LONG]
        return self._expected(short, np.ones(len(short))) + self._expected(parts, np.bincount(part, minlength=len(parts)))

    def _expected(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.log_p))
        for at, data in by_length(words):
            arcs = list(self._arcs(data))
            reach = self.forward(data, arcs)
            rest = np.full_like(reach, -np.inf)
            rest[-1] = 0
            for i, j, rows, piece in reversed(arcs):
                through = self.log_p[piece] + rest[j, rows]
                rest[i, rows] = np.logaddexp(rest[i, rows], through)
                share = np.exp(reach[i, rows] + through - reach[-1, rows]) * times[at[rows]]
                out += np.bincount(piece, share, len(out))
        return out


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words of each length as a matrix of bytes, at most 20,000 or one long word at a time."""
    sizes = np.array([len(w) for w in words], np.int64)
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(sizes[order])) + 1
    for same in np.split(order, cuts):
        size = sizes[same[0]] if len(same) else 0
        step = 20_000 if size <= LONG else 1
        for a in range(0, len(same) if size else 0, step):
            at = same[a : a + step]
            yield at, np.frombuffer(b"".join(words[i] for i in at), np.uint8).reshape(len(at), size)


def bundle_documents(docs: DataFrame, learn_from: Column, bundle_bytes: int = 16 << 20) -> DataFrame:
    """Documents in bundles of about ``bundle_bytes`` of text, as in ``BUNDLE``.

    ``counts`` has how often each word occurs in the bundle's training documents.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: dict[bytes, int] = {}
        doc_ids, held, lengths, tokens, size = [], [], [], [], 0

        def finish() -> pa.RecordBatch:
            flat = np.concatenate(tokens)
            train = np.repeat(~np.array(held), lengths)
            counts = np.bincount(flat[train], minlength=len(places))
            columns = [doc_ids, held, lengths, flat.astype("<u4").tobytes(), list(places), counts]
            types = [pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays(
                [pa.array([c], t) for c, t in zip(columns, types)],
                names=["doc_ids", "held_out", "lengths", "tokens", "words", "counts"],
            )

        for batch in batches:
            for doc_id, learn, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.lower().split()
                at = np.fromiter((places.setdefault(w, len(places)) for w in words), np.int64, len(words))
                doc_ids.append(doc_id)
                held.append(not learn)
                lengths.append(len(words))
                tokens.append(at)
                size += len(text) + 64
                if size >= bundle_bytes:
                    yield finish()
                    places = {}
                    doc_ids, held, lengths, tokens, size = [], [], [], [], 0
        if doc_ids:
            yield finish()

    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce(learn_from, F.lit(False)).alias("learn"),
        text_of().cast("binary").alias("text"),
    )
    bundles = rows.mapInArrow(bundle, BUNDLE.removeprefix("bundle bigint, "))
    return staged(bundles.select(F.monotonically_increasing_id().alias("bundle"), "*"), "bundles")


def train_pieces(words: DataFrame, model_file: str, rounds: int = 4) -> Lattice:
    """Fit piece probabilities to the distinct training words by expectation-maximisation.

    The pieces have to spell words that training hasn't seen, which resemble the many rare words and
    not the few frequent ones; so every distinct word counts once, however often it occurs. Each round sends one number for each piece of the vocabulary and partition to its sum.
    """
    pieces, p = read_vocabulary(model_file)
    stop = 0.25
    for _ in range(rounds):
        lattice = words.sparkSession.sparkContext.broadcast(Lattice(pieces, p, stop))

        def expect(batches: Iterator[pa.RecordBatch], lattice=lattice) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros(len(lattice.value.log_p)), 0.0
            for batch in batches:
                total += lattice.value.expected(batch.column("word").to_pylist())
                n += batch.num_rows
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(used, -1), pa.int64()), pa.array(np.append(total[used], n))], names=["piece", "n"]
            )

        sums = (
            words.filter("n > 0").select("word").mapInArrow(expect, "piece bigint, n double")
            .groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        )
        counts, n_words = np.zeros(len(pieces)), sums.loc[sums["piece"] < 0, "n"].sum()
        sums = sums[sums["piece"] >= 0]
        counts[sums["piece"].to_numpy(int)] = sums["n"]
        if not counts.any():
            break
        p = np.maximum(counts / counts.sum(), FLOOR)
        p /= p.sum()
        stop = n_words / (counts.sum() + n_words)
    return Lattice(pieces, p, stop)


def score_documents(docs: DataFrame, learn_from: Column, model_file: str) -> DataFrame:
    """Log10 probability of every whole text, with a word model's as a base to compare.

    Tokens are words between ASCII white space, lower-cased in A-Z, and one end for each document.
    ``learn_from`` picks the training rows. ``model_file`` is a SentencePiece model whose pieces
    make up the lattice. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (word counts plus one) and ``score``. A null or empty
    text is its end alone; repeated rows are scored each.
    """
    bundles = bundle_documents(docs, learn_from)
    listed = bundles.select("bundle", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "bundle", "at", F.col("w.words").alias("word"), F.col("w.counts").alias("n")
    )
    words = staged(listed.groupBy("word").agg(F.sum("n").alias("n")), "words")
    seen, kinds, once, twice = words.filter("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    # Taken from every word's count and given to unseen words.
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    ends = bundles.select(F.sum(F.size(F.filter("held_out", lambda h: ~h)))).first()[0] or 0
    tokens, distinct = seen + ends, kinds + (ends > 0)
    lattice = words.sparkSession.sparkContext.broadcast(train_pieces(words, model_file))
    log_end = float(np.log10((ends + 1) / (tokens + 2)))
    log_word = float(np.log10(1 - (ends + 1) / (tokens + 2)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.column("n").to_numpy().astype(np.float64)
            score = lattice.value.log_probability(batch.column("word").to_pylist())
            if seen:
                whole = np.log(np.maximum(n - discount, 0), where=n > 0, out=np.full(len(n), -np.inf))
                score = np.logaddexp(whole - np.log(seen), score + np.log(discount * kinds / seen))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("n"), pa.array(score / np.log(10) + log_word)],
                names=["word", "n", "score"],
            )

    weighed = words.mapInArrow(weigh, "word binary, n bigint, score double")
    values = listed.select("bundle", "at", "word").join(weighed, "word").select(
        F.col("bundle").alias("of"), "at", "n", "score"
    )
    base = np.log10(tokens + distinct + 1) if tokens else 0.0

    def add_up(bundle: pa.Table, values: pa.Table) -> pa.Table:
        row = {name: bundle.column(name)[0] for name in bundle.column_names}
        lengths = np.array(row["lengths"].as_py(), np.int64)
        at = np.frombuffer(row["tokens"].as_buffer(), "<u4")
        ends_at = np.cumsum(lengths)
        by_word = np.zeros((3, values.num_rows))
        n = values.column("n").to_numpy()
        by_word[:, values.column("at").to_numpy()] = n > 0, np.log10(n + 1) - base, values.column("score").to_numpy()
        known, base_score, score = (
            np.diff(np.concatenate([[0], np.cumsum(v[at])])[np.concatenate([[0], ends_at])]) for v in by_word
        )
        return pa.table({
            "doc_id": row["doc_ids"].values, "held_out": row["held_out"].values,
            "n_tokens": lengths + 1, "n_known": np.rint(known).astype(np.int64) + (ends > 0),
            "train_tokens": np.full(len(lengths), tokens, np.int64),
            "base_score": base_score + np.log10(ends + 1) - base, "score": score + log_end,
        })

    return (
        bundles.select("bundle", "doc_ids", "held_out", "lengths", "tokens").groupBy("bundle")
        .cogroup(values.groupBy("of"))
        .applyInArrow(add_up, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                              "train_tokens bigint, base_score double, score double")
    )
