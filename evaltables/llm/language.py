"""Language identification by prediction by partial matching.

For each language a tree of byte contexts records which byte followed the last few ones. A byte's
probability comes from the longest known context; a byte that never followed it escapes to the next
shorter context, down to all 256 bytes being equally likely. With the statistics frozen, every byte
of every text has an exact code length, and the language that codes a text shortest is its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import text_of

ORDER = 3  # bytes of context
START = b"\n" * ORDER  # what stands before a text
LETTER = r"\p{L}"
WINDOW = 1 << 19  # bytes scored at a time, so memory doesn't follow the length of a text


class ContextModel:
    """Code lengths in bits of a byte after its context, for several languages at once.

    ``rows`` maps the classes of the last three bytes to the row of their longest known context;
    bytes that no training text had share class 0.
    """

    def __init__(self, grams: pd.DataFrame, max_contexts: int):
        """``grams``: ``lang``, ``gram`` (four bytes as a number, the last one lowest) and ``n``."""
        self.langs = sorted(grams["lang"].unique())
        if not self.langs:
            return
        gram = grams["gram"].to_numpy(np.int64)
        count = grams["n"].to_numpy(np.float64)
        lang = np.searchsorted(self.langs, grams["lang"].to_numpy(str))
        seen = np.zeros(256, bool)
        for shift in (0, 8, 16, 24):
            seen[gram >> shift & 255] = True
        self.classes = np.where(seen, np.cumsum(seen), 0).astype(np.int32)
        width = self.width = int(seen.sum()) + 1
        members = np.r_[256 - seen.sum(), np.ones(width - 1)][:, None]  # bytes in each class
        back = [self.classes[gram >> shift & 255].astype(np.int64) for shift in (8, 16, 24)]
        after = self.classes[gram & 255]

        uniform = np.full((1, width, len(self.langs)), 1 / 256)
        tables, self.rows = [uniform], np.zeros((width,) * ORDER, np.int32)
        shorter, first = np.zeros(len(gram), np.int64), 0  # row of each gram's next shorter context
        context = np.zeros(len(gram), np.int64)
        for order in range(ORDER + 1):
            if order:
                context = context * width + back[order - 1]
            known, place, total = np.unique(context, return_inverse=True, return_counts=True)
            if order == ORDER and len(known) > max_contexts:
                weight = np.bincount(place, count, len(known))
                keep = weight >= np.sort(weight)[-max_contexts]
                known, renumber = known[keep], np.cumsum(keep) - 1
                used = keep[place]
                place = renumber[place[used]]
            else:
                used = slice(None)
            n = np.zeros((len(known), width, len(self.langs)))
            np.add.at(n, (place, after[used], lang[used]), count[used])
            suffix = np.zeros(len(known), np.int64)
            suffix[place] = shorter[used]
            table = self._escape(n, np.concatenate(tables)[suffix], members)
            first = sum(map(len, tables))
            tables.append(table)
            if isinstance(used, slice):
                shorter = first + place
            rows = first + np.arange(len(known))
            b1, b2, b3 = (known // width ** (order - 1 - k) % width if k < order else None for k in range(3))
            if order == 0:
                self.rows[:] = rows[0] if len(rows) else 0
            elif order == 1:
                self.rows[:, :, b1] = rows
            elif order == 2:
                self.rows[:, b2, b1] = rows
            else:
                self.rows[b3, b2, b1] = rows
        self.bits = -np.log2(np.concatenate(tables)).astype(np.float32).reshape(-1, len(self.langs))

    @staticmethod
    def _escape(n: np.ndarray, shorter: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Probabilities of one order. The escape probability is kinds / (bytes + kinds), and bytes
        that the context knows are excluded from the shorter one."""
        kinds, total = (n > 0).sum(1, keepdims=True), n.sum(1, keepdims=True)
        rest = (np.where(n > 0, 0, shorter) * members).sum(1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            escaped = kinds / (total + kinds) * shorter / np.maximum(rest, 1e-9)
            return np.where(total == 0, shorter, np.where(n > 0, n / (total + kinds), escaped))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each whole text."""
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes + ORDER)
        starts = ends - sizes
        text = np.frombuffer(b"".join(START + t.lower() for t in texts), np.uint8)
        out = np.zeros((len(texts), len(self.langs)))
        for a in range(ORDER, len(text), WINDOW):
            b = min(a + WINDOW, len(text))
            data = self.classes[text[a - ORDER : b]]
            row = self.rows[data[:-3], data[1:-2], data[2:-1]]
            at = row.astype(np.int64) * self.width + data[ORDER:]
            low, high = np.searchsorted(ends, a, "right"), np.searchsorted(starts, b, "left")
            here = slice(low, high)
            if low < high:
                left, right = np.clip(starts[here], a, b) - a, np.clip(ends[here], a, b) - a
                for k in range(len(self.langs)):
                    sums = np.concatenate([[0], np.cumsum(self.bits[at, k], dtype=np.float64)])
                    out[here, k] += sums[right] - sums[left]
        return out


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs in the texts of each ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pd.DataFrame({"lang": batch.column("lang").to_pylist(), "text": batch.column("text").to_pylist()})
            for lang, texts in rows.groupby("lang")["text"]:
                data = np.frombuffer(b"".join(START + t.lower() for t in texts), np.uint8).astype(np.int64)
                gram = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
                ends = np.cumsum([len(t) + ORDER for t in texts])[:-1]
                gram = np.delete(gram, (ends[:, None] - [1, 2, 3]).ravel())  # what stands before the next text
                values, n = np.unique(gram, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(n, pa.int64())],
                    names=["lang", "gram", "n"],
                )

    found = labelled.select("lang", text_of().cast("binary").alias("text")).filter("octet_length(text) > 0")
    return found.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, max_docs: int = 2000, max_contexts: int = 1 << 15) -> ContextModel:
    """A model of the languages in ``lang`` from about ``max_docs`` whole texts of each.

    The texts are chosen by hash, so the same rows give the same model. ``max_contexts`` bounds the
    contexts of three bytes; rarer ones use their last two bytes.
    """
    labelled = labelled.filter("lang is not null")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return ContextModel(pd.DataFrame({"lang": [], "gram": [], "n": []}), max_contexts)
    shares = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, min(1.0, max_docs / n))))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000
    return ContextModel(count_grams(labelled.filter(chosen)).toPandas(), max_contexts)


def identify(docs: DataFrame, learn_from: Column, max_docs: int = 2000) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits`` to every row, learning from labelled rows that match ``learn_from``.

    ``lang_pred`` is one of the learned ``lang`` values, or ``und`` for a text that is null, has no
    letter, or when there was nothing to learn from. ``score`` is the share of the chosen language
    among all, taking each as equally likely before reading the text; 0 for ``und``. ``bits`` is how many
    bits that language needs for a byte of the text, null for ``und``. Only the text decides a prediction.
    Returns the columns of ``docs`` with the three columns in the end; columns of those names in ``docs``
    are replaced.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(train(docs.filter(learn_from), max_docs))
    docs = docs.drop("lang_pred", "score", "bits")

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = model.value
        for batch in texts:
            lang, score, needed = ["und"] * len(batch), np.zeros(len(batch)), [None] * len(batch)
            at = np.flatnonzero(batch.notna())
            if known.langs and len(at):
                bits = known.code_lengths([bytes(t) for t in batch.iloc[at]])
                best = bits.argmin(1)
                score[at] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
                for i, k, b in zip(at, best, bits.min(1)):
                    lang[i], needed[i] = known.langs[k], b / len(batch.iloc[i])
            yield pd.DataFrame({"lang_pred": lang, "score": score, "bits": pd.array(needed, "Float64")})

    predicted = F.pandas_udf(predict, "lang_pred string, score double, bits double")
    text = F.when(F.col("text").rlike(LETTER), F.col("text").cast("binary"))
    return docs.withColumn("_predicted", predicted(text)).select(*(F.col(f"`{c}`") for c in docs.columns), "_predicted.*")


def keep_identified(docs: DataFrame, max_docs: int = 2000, max_bits: float = 8.0) -> DataFrame:
    """The rows of ``docs`` written in a language that their labels teach, with all their columns.

    Learns from every labelled row. Texts that are null or have no letter go, and so do texts for which
    even the best language needs more than ``max_bits`` a byte: random bytes would take 8. Without any
    labelled row no text can be told from another by its language, so all texts with a letter stay.
    """
    rows = docs.select("doc_id", "text", "lang", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    found = identify(rows, F.lit(True), max_docs)
    return found.filter(F.col("text").rlike(LETTER) & (F.coalesce("bits", F.lit(0.0)) <= max_bits)).select("row.*")
