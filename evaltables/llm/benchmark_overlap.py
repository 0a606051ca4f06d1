"""Find and remove benchmark passages in a corpus.

Every run of ``size`` consecutive benchmark words is a window. The hashes of all windows are
broadcast, the documents' word runs are looked up in them, and the words of each hit are compared
before it counts. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import staged, text_key, text_of, word_blocks, words_of


def windows_of(words: Column, size: int) -> Column:
    """Start and hash of every run of ``size`` words; none if there are fewer."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.struct(
            i.alias("start"), F.lit(size).alias("length"),
            F.xxhash64(F.slice(words, i + 1, size)).alias("hash"),
        ),
    )


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """The distinct windows of all items, each with the ids of the items that contain it.

    An item of fewer than ``size`` words, but not none, is one window. An item without an id still
    marks words but is not listed.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item"), F.explode(F.array(words_of(text_of()))).alias("w")
    ).filter(F.size("w") > 0)
    length = F.least(F.lit(size), F.size("w"))
    return (
        items.select("item", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("w") - length + 1), lambda i: F.slice("w", i, length)
        )).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items"))
        .select(F.size("window").alias("length"), F.xxhash64("window").alias("hash"), "window", "items")
    )


def _covered(places: Column) -> Column:
    """How many words the sorted, possibly overlapping places cover."""
    def add(seen: Column, place: Column) -> Column:
        end = place["start"] + place["length"]
        return F.struct(
            F.greatest(seen["end"], end).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), end - F.greatest(seen["end"], place["start"]))).alias("n"),
        )

    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    return F.aggregate(places, zero, add)["n"].cast("bigint")


def find_overlap(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, broadcast_windows: int = 1_000_000
) -> DataFrame:
    """Per row of ``docs``, the words that lie in a window of the benchmark.

    Returns ``doc_id``, ``n_words``, ``places`` (sorted start and length of each hit), ``n_hit``
    (words covered) and ``items`` (ids of the items hit, sorted as strings). Null and empty texts
    have no words, an empty benchmark hits nothing, and rows repeated in full are returned each.

    At most ``broadcast_windows`` windows are broadcast at once; a larger benchmark is cut into
    parts by hash, with one pass over the documents for each.
    """
    windows = staged(benchmark_windows(benchmark, size), "benchmark-windows")
    total = windows.count()
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    # A run of length 0 stands for the document itself and carries its number of words.
    whole = F.when(F.col("begin") == 0, F.array(
        F.struct(F.col("n_words").alias("start"), F.lit(0).alias("length"), F.lit(0).cast("bigint").alias("hash"))
    )).otherwise(F.array())
    runs = word_blocks(docs, overlap=size - 1).select(
        "doc_id", "key", "begin", "w", F.explode(F.concat(whole, *(windows_of(F.col("w"), n) for n in lengths))).alias("run")
    ).select("doc_id", "key", "begin", "w", "run.*")
    itself = docs.sparkSession.range(1).select(
        F.lit(0).alias("length"), F.lit(0).cast("bigint").alias("hash"),
        F.array().cast("array<string>").alias("window"), F.array().cast("array<string>").alias("items"),
    )
    parts = max(1, -(-total // broadcast_windows))
    found = None
    for part in range(parts):
        some = windows.filter(F.pmod("hash", F.lit(parts)) == part)
        some = some.unionByName(itself) if part == 0 else some
        hits = runs.join(F.broadcast(some), ["length", "hash"]).filter(
            F.slice("w", F.col("start") + 1, F.greatest("length", F.lit(1))).eqNullSafe(F.col("window"))
            | (F.col("length") == 0)
        ).select("doc_id", "key", (F.col("begin") + F.col("start")).alias("start"), "length", "items")
        found = hits if found is None else found.unionByName(hits)
    itself = F.col("length") == 0
    return (
        found.groupBy("key").agg(
            F.first("doc_id").alias("doc_id"), F.count_if(itself).alias("rows"),
            F.max(F.when(itself, F.col("start"))).cast("bigint").alias("n_words"),
            F.array_sort(F.collect_set(F.when(~itself, F.struct("start", "length")))).alias("places"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .withColumn("n_hit", _covered(F.col("places")))
        .select(F.explode(F.array_repeat(F.struct("doc_id", "n_words", "places", "n_hit", "items"), F.col("rows").cast("int"))).alias("r"), "key")
        .select("r.*", "key")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    key = text_key(F.col("doc_id").cast("bigint"), text_of())
    hit = find_overlap(docs, benchmark, size).filter("n_hit > 0").select("key").distinct()
    tagged = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key"))
    return tagged.join(hit, "key", "left_anti").select("row.*")
