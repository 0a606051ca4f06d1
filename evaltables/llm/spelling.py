"""Group spelling variants: words one edit apart, each led to its most frequent neighbour.

Words are laid out in blocks of equal length and similar letters. For two blocks, one NumPy product of
their letter counts gives the squared distances of all pairs. One edit changes the counts by at most
two, so only pairs within that distance are compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import ascii_lower, placed, staged, text_of

WORD = "([a-zÀ-ÿ]+)"  # of a text with A-Z in lower case
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
CLASSES = 5  # the letters are dealt out to so many classes


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The distinct words of all texts, in lower case, with their number of occurrences ``n``.

    Words of fewer than ``min_length`` letters or ``min_count`` occurrences are left out. ``id`` numbers
    them by falling ``n``, equally frequent ones in code point order.
    """
    words = docs.select(F.explode(F.regexp_extract_all(ascii_lower(text_of()), F.lit(WORD), F.lit(1))).alias("word"))
    counts = words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return placed(counts.filter(F.col("n") >= min_count), F.desc("n"), F.asc("word")).withColumnRenamed("place", "id")


def _class_counts(word: Column) -> Column:
    """Letters of each class in a word; the last class takes every letter that no other has."""
    found = [F.length(word) - F.length(F.translate(word, LETTERS[k::CLASSES], "")) for k in range(CLASSES - 1)]
    return F.array(*found, F.length(word) - sum(found))


def letter_blocks(words: DataFrame, block_size: int = 2048) -> DataFrame:
    """Words with equal class counts, and so equal length, in blocks of about ``block_size``.

    ``letters`` joins the words of a block in the order of ``ids``.
    """
    keyed = words.select("id", "word", _class_counts(F.col("word")).alias("key"))
    parts = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block_size).alias("parts"))
    members = F.array_sort(F.collect_list(F.struct("id", "word")))
    return staged(
        keyed.join(parts, "key").groupBy("key", F.pmod(F.xxhash64("id"), "parts").alias("part"))
        .agg(members.alias("members"))
        .select(
            F.monotonically_increasing_id().alias("block"), "key", F.col("members.id").alias("ids"),
            F.array_join("members.word", "").alias("letters"),
        ),
        "letter-blocks",
    )


def _near_keys(key: Column) -> Column:
    """Class counts that one edit can lead to: none changed, a letter more, or a letter of another class.

    Each pair of keys is reached from one side only.
    """
    moved = lambda change: F.transform(key, lambda n, k: n + F.get(F.array(*map(F.lit, change)), k))
    unit = np.eye(CLASSES, dtype=int)
    changes = [0 * unit[0], *unit, *(unit[i] - unit[j] for i in range(CLASSES) for j in range(i))]
    return F.array(*(moved(c.tolist()) for c in changes))


def _letter_matrix(letters: str, rows: int) -> np.ndarray:
    return np.frombuffer(letters.encode("utf-32-le"), "<u4").reshape(rows, -1)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the words of ``a`` and ``b`` that differ by one inserted, deleted or replaced letter.

    Both hold one word a row; those of ``b`` are as long as those of ``a`` or one letter longer.
    """
    alphabet = np.unique(np.concatenate([a.ravel(), b.ravel()]))

    def counts(words: np.ndarray, left: bool) -> np.ndarray:
        """Letter counts with two further columns, so that a product is minus half the squared distance."""
        out = np.zeros((len(words), len(alphabet) + 2), np.float32)
        rows = np.arange(len(words))
        for column in np.searchsorted(alphabet, words).T:
            out[rows, column] += 1
        out[:, -1 if left else -2] = -(out**2).sum(axis=1) / 2
        out[:, -2 if left else -1] = 1
        return out

    i, j = np.nonzero(counts(a, True) @ counts(b, False).T >= -1)
    first, second = a[i], b[j]
    if a.shape[1] == b.shape[1]:
        edited = (first != second).sum(axis=1) == 1
    else:  # what both share at the start and at the end makes up the shorter word
        start = np.logical_and.accumulate(first == second[:, :-1], axis=1).sum(axis=1)
        end = np.logical_and.accumulate((first == second[:, 1:])[:, ::-1], axis=1).sum(axis=1)
        edited = start + end >= a.shape[1]
    return i[edited], j[edited]


def near_words(words: DataFrame, block_size: int = 2048) -> DataFrame:
    """All pairs of words one edit apart, in both directions, as ``id`` and ``near``."""
    blocks = letter_blocks(words, block_size)
    offers = blocks.select(F.col("block").alias("a"), F.explode(_near_keys(F.col("key"))).alias("key"))
    pairs = offers.join(blocks.select("key", F.col("block").alias("b")), "key").join(
        blocks.select(F.col("block").alias("a"), F.col("key").alias("own")), "a"
    ).filter((F.col("own") != F.col("key")) | (F.col("a") <= F.col("b"))).select("a", "b")
    side = lambda name: blocks.select(F.col("block").alias(name), F.struct("ids", "letters").alias(f"{name}_words"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = (batch.column("a").to_numpy() == batch.column("b").to_numpy()).tolist()
            for a, b, itself in zip(batch.column("a_words"), batch.column("b_words"), same):
                ids, letters = zip(*((x["ids"].values.to_numpy(), x["letters"].as_py()) for x in (a, b)))
                i, j = one_edit_apart(*(_letter_matrix(t, len(k)) for k, t in zip(ids, letters)))
                one, other = ids[0][i], ids[1][j]
                if not itself:  # within a block each pair is found from both sides
                    one, other = np.concatenate([one, other]), np.concatenate([other, one])
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other)], names=["id", "near"])

    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "id bigint, near bigint")


def _followed(forms: DataFrame, most: int) -> DataFrame:
    """For each word with a form, the last word that forms lead to, as ``root``.

    A form is at least twice as frequent as its word, so a chain has at most log2(``most``) steps; each
    turn doubles the steps taken.
    """
    reached = forms.select("id", F.col("form").alias("root"))
    for turn in range(math.ceil(math.log2(max(2, math.log2(max(2, most)))))):
        onward = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        reached = staged(
            reached.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots"
        )
    return reached


def group_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Per frequent word of the texts in ``docs``, the spelling that it most likely stands for.

    A word's ``form`` is its most frequent word one edit away, ties to the first in code point order, if
    that is at least ``ratio`` (2 or more) times as frequent; else null. ``root`` follows forms to their
    end and is the word itself without one. Also returns ``n`` (occurrences), ``n_near`` (words one edit
    away) and ``form_n``. Words are runs of Latin letters in lower case. Null and empty texts have none;
    an empty table gives no rows; rows repeated in full count each.
    """
    words = staged(word_counts(docs, min_length, min_count), "words")
    # Numbers follow frequency, so the smallest near one is the most frequent.
    near = near_words(words).groupBy("id").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("best"))
    named = lambda name: words.select(
        F.col("id").alias(name), F.col("word").alias(f"{name}_word"), F.col("n").alias(f"{name}_n")
    )
    known = staged(words.join(near, "id", "left").join(named("best"), "best", "left"), "near-words")
    has_form = F.col("best_n") >= ratio * F.col("n")
    most = words.agg(F.max("n")).first()[0] or 0
    roots = _followed(staged(known.filter(has_form).select("id", F.col("best").alias("form")), "forms"), most)
    return known.join(roots, "id", "left").join(named("root"), "root", "left").select(
        "word", F.when(has_form, F.col("best_word")).alias("form"),
        F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("best_n")).alias("form_n"),
    )
