"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_location

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Everything that separates words made of digits, letters and non-ASCII characters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: Column) -> Column:
    """The lower-cased words of a text as an array; empty for a text without words."""
    spaced = F.trim(F.regexp_replace(ascii_lower(text), NOT_WORD, " "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def bound(value: Column, use) -> Column:
    """``use(value)``, computing ``value`` once however often ``use`` refers to it.

    An expression used inside a lambda is otherwise evaluated again for every element.
    """
    return F.transform(F.array(value), use)[0]


def text_key(*columns: Column) -> Column:
    """A 128-bit key of the given values, for joining results back to whole rows."""
    return F.struct(
        F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("key"), *columns).alias("b")
    )


def word_blocks(docs: DataFrame, overlap: int, size: int = 32) -> DataFrame:
    """The words of each text in blocks of ``size``, each followed by the first ``overlap`` words after it.

    Runs of up to ``overlap`` + 1 words thus lie within a block, and rows made from a block carry a few
    words instead of the whole text. Returns ``doc_id``, ``key``, ``begin`` (the words before the block),
    ``n_words`` (those of the text, in its first block only) and ``w``. A text without words has one
    empty block.
    """
    doc_id = F.col("doc_id").cast("bigint")
    words = docs.select(
        doc_id.alias("doc_id"), text_key(doc_id, text_of()).alias("key"), F.explode(F.array(words_of(text_of()))).alias("w")
    )
    begins = F.sequence(F.lit(0), F.greatest(F.size("w") - 1, F.lit(0)), F.lit(size))
    blocks = F.transform(begins, lambda at: F.struct(
        at.alias("begin"), F.when(at == 0, F.size("w")).alias("n_words"), F.slice("w", at + 1, size + overlap).alias("w")
    ))
    return words.select("doc_id", "key", F.explode(blocks).alias("block")).select("doc_id", "key", "block.*")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs only
    the tasks it was running, and values such as generated row ids stay the same on every read.
    """
    path = fresh_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def placed(df: DataFrame, *order: Column) -> DataFrame:
    """Adds ``place``: 0, 1, 2 and so on in the given order over all rows.

    A distributed sort deals the rows out in order. A row's place is its place within its partition
    plus the rows of earlier partitions; only these sums, two numbers for each partition, are broadcast.
    """
    part, within = F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    rows = staged(df.orderBy(*order).withColumn("place", F.monotonically_increasing_id()), "ordered")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return rows.select("*", part).join(F.broadcast(before), "part").select(
        *(F.col(f"`{c}`") for c in df.columns), (within + F.col("before")).alias("place")
    )
