"""License notices found by diagonal voting.

Each pair of consecutive words in a document is joined to the places where a template has the same
pair. Pairs of one copied passage share the same distance between document and template position,
their diagonal. Votes are gathered by diagonal, neighbouring diagonals are merged so that an
inserted or missing word doesn't split a passage, and the share of the template found decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import word_blocks

# Short phrases that must stand word for word: phrase, label.
PHRASES = (
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
)

# Notices that count when most of their word pairs are found: notice, label.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under a creative commons attribution sharealike license", "cc-by-sa"),
    ("this is free and unencumbered software released into the public domain", "public-domain"),
)

SHIFT = 4  # diagonals up to this far apart always share a group


def _templates(spark, phrases, notices) -> DataFrame:
    rows = [
        (n, label, exact, at, pair[0], pair[1], len(words) - 1)
        for n, (words, label, exact) in enumerate(
            [(p.split(), label, True) for p, label in phrases] + [(p.split(), label, False) for p, label in notices]
        )
        for at, pair in enumerate(zip(words, words[1:]))
    ]
    return spark.createDataFrame(
        rows, "template int, label string, exact boolean, at int, first string, second string, pairs int"
    ).withColumn("hash", F.xxhash64("first", "second"))


def scan_licenses(docs: DataFrame, phrases=PHRASES, notices=NOTICES, share: float = 0.75) -> DataFrame:
    """Per row of ``docs``, the license phrases and notices in its text.

    Phrases and notices are lower-case words separated by spaces, two words or more. ``share`` is
    how much of a notice's word pairs must be found. Returns ``doc_id``, ``n_words``, ``n_base``
    (places of phrases), ``first_word`` and ``last_word`` (smallest and largest start of a phrase,
    from 0, else null), ``base_labels``, ``labels`` (with those of notices; both sorted and
    comma-joined, empty if none) and ``score`` (largest share of any phrase or notice found). Null
    and empty texts have no words; rows repeated in full are returned each.
    """
    templates = _templates(docs.sparkSession, phrases, notices)
    pairs = F.transform(
        F.when(F.size("w") > 1, F.sequence(F.lit(1), F.size("w") - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct((i - 1).alias("start"), F.xxhash64(F.get("w", i - 1), F.get("w", i)).alias("hash")),
    )
    # A start of -1 stands for the document itself, which joins a template row of its own.
    whole = F.when(F.col("begin") == 0, F.array(
        F.struct(F.lit(-1).alias("start"), F.lit(0).cast("bigint").alias("hash"))
    )).otherwise(F.array())
    itself = docs.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("hash"), F.lit(-1).alias("template"))
    hits = (
        word_blocks(docs, overlap=1)
        .select("doc_id", "key", "begin", "n_words", "w", F.explode(F.concat(whole, pairs)).alias("pair"))
        .select("doc_id", "key", "begin", "n_words", "w", "pair.*")
        .join(F.broadcast(templates.unionByName(itself, allowMissingColumns=True)), "hash")
        .filter(
            ((F.col("start") < 0) & (F.col("template") < 0))
            | ((F.get("w", F.col("start")) == F.col("first")) & (F.get("w", F.col("start") + 1) == F.col("second")))
        )
    )
    diagonal = F.col("begin") + F.col("start") - F.col("at")
    # Groups of 2 * SHIFT diagonals, laid twice with an offset of SHIFT.
    near = F.array(
        F.floor(diagonal / (2 * SHIFT)) * 2, F.floor((diagonal + SHIFT) / (2 * SHIFT)) * 2 + 1
    )
    groups = F.when(F.col("exact"), F.array(diagonal.cast("bigint"))).otherwise(near)
    votes = (
        hits.select(
            "doc_id", "key", "template", "label", "exact", "pairs", "at", F.when(F.col("start") < 0, F.col("n_words")).alias("n_words"),
            F.explode(F.when(F.col("start") < 0, F.array(F.lit(0).cast("bigint"))).otherwise(groups)).alias("diagonal"),
        )
        .groupBy("key", "template", "diagonal").agg(
            F.first("doc_id").alias("doc_id"), F.first("label").alias("label"), F.first("exact").alias("exact"),
            F.max("n_words").alias("n_words"), F.count("n_words").alias("rows"),
            (F.size(F.collect_set("at")) / F.first("pairs")).alias("share"),
        )
    )
    place = F.when(F.col("exact") & (F.col("share") == 1), F.col("diagonal"))
    found = F.when((place.isNotNull()) | (~F.col("exact") & (F.col("share") >= share)), F.col("label"))
    return (
        votes.groupBy("key").agg(
            F.first("doc_id").alias("doc_id"), F.max("rows").cast("int").alias("rows"),
            F.max("n_words").cast("bigint").alias("n_words"), F.count(place).alias("n_base"),
            F.min(place).alias("first_word"), F.max(place).alias("last_word"),
            F.concat_ws(",", F.array_sort(F.collect_set(F.when(place.isNotNull(), F.col("label"))))).alias("base_labels"),
            F.concat_ws(",", F.array_sort(F.collect_set(found))).alias("labels"),
            F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
        .drop("key", "rows", "copy")
    )
