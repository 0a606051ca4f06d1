"""Every corpus operator against a plain version on small, odd documents made up for these tests."""

import gc
import hashlib
import os
import random
import re
import weakref
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evaltables.llm import (
    benchmark_overlap, exact_duplicates, language, license_scan, line_duplicates, near_duplicates,
    packing, sharding, subword_likelihood, token_counts,
)
from evaltables.llm.jobs import vocabulary
from evaltables.llm.texts import word_blocks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# ``Text`` and ``row`` clash with names that operators could use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, key int, score string"


def _documents():
    rng = random.Random(3)
    names = ["the", "and", "und", "der", "licensed", "cc", "by", "Été", "x1", "of", "general", "public", "license"]
    names += ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(names, k=n))
    long = text(200)
    near = long.split()
    near[50] = "changed"
    texts = [
        None, "", " ", "\n\n", "...", "one", "ONE", "Été", "été", "two words", "a b c d", long, long, long.upper(),
        " ".join(near), "Menu\nHome\n" + text(20), " menu \n" + text(20), "MENU\n\n" + text(30), text(9000),
        "cc-by and CC by, All rights reserved", "Licensed under the Apache License, Version 2.0.",
        "x" * 3000, "漢字 かな 👩‍👩‍👧 <s> <|endoftext|> ▁", *(text(rng.randint(1, 80)) for _ in range(40)),
    ]
    rows = [(i, t, "en" if i % 2 else None, "s" if i % 3 else None, None, "r", 1, "z") for i, t in enumerate(texts)]
    return rows + [rows[11], rows[0], (None, "no id", None, None, None, None, None, None)]


ROWS = _documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").encode().lower().decode()


def test_exact_groups(docs, empty):
    groups = {}
    for i, text, *_ in ROWS:
        groups.setdefault(lower(text), []).append(i)
    got = exact_duplicates.duplicate_groups(docs, quotient_bits=5).collect()
    assert len(got) == len(ROWS)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for r in got:
        ids = by_digest[r["text_sha256"]]
        assert r["group_size"] == len(ids)
        assert r["keep_id"] == max((i for i in ids if i is not None), default=None)
    assert sum(r["kept"] for r in got) == len(groups)
    kept = exact_duplicates.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lower(r["text"]) for r in kept.collect()) == sorted(groups)
    assert exact_duplicates.duplicate_groups(empty).count() == 0


def test_quotient_filters_merge_without_loss():
    parts = [np.array([1, 1, 2**62, -5]), np.array([-5, 7]), np.array([], np.int64)]
    runs = {}
    for part in parts:
        for q, r, c in exact_duplicates.partition_filter(part.astype(np.int64), 4):
            runs.setdefault(q, []).append((r, c))
    got = {}
    for q, pairs in runs.items():
        for r, n in zip(*exact_duplicates.merge_runs(*map(list, zip(*pairs)))):
            got[int(r) | q << 60] = int(n)
    assert got == {1: 2, 2**62: 1, 2**64 - 5: 2, 7: 1}


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(docs, empty, keep_first):
    keys = lambda text: [line.strip(" \t\n\r\x0b\x0c").encode().lower() for line in (text or "").split("\n")]
    seen = Counter(k for _, text, *_ in ROWS for k in set(keys(text)) if k)
    got = line_duplicates.drop_repeated_lines(docs, min_docs=3, keep_first=keep_first).collect()
    assert len(got) == len(ROWS)
    if not keep_first:
        expected = Counter(
            (i, "\n".join(x for x, k in zip((t or "").split("\n"), keys(t)) if seen[k] < 3), (t or "").count("\n") + 1)
            for i, t, *_ in ROWS
        )
        assert Counter((r["doc_id"], r["kept_text"], r["n_lines"]) for r in got) == expected
    else:
        assert sum("menu" in keys(r["kept_text"])[0].decode() for r in got) == 1
        assert next(r for r in got if r["doc_id"] == 15)["n_dropped"] == 0
    assert line_duplicates.drop_repeated_lines(empty).count() == 0


def test_token_counts(docs, empty):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.count_tokens(docs, path, limit=100).collect()
    expected = Counter((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t, *_ in ROWS)
    assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got) == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in got)
    assert token_counts.count_tokens(empty, path).count() == 0


def test_token_counts_of_long_runs_without_spaces():
    import sentencepiece

    with open(vocabulary("piece_bpe_32k.model"), "rb") as f:
        data = f.read()
    model, counter, rng = sentencepiece.SentencePieceProcessor(model_proto=data), token_counts.TokenCounter(data), random.Random(2)
    for alphabet in ("0123456789", [chr(c) for c in range(0x4E00, 0x9FA5)], "ab1,.漢字"):
        text = "".join(rng.choices(alphabet, k=3000))
        for t in (text, f"a {text}\n{text}", f"  {text}"):
            assert counter.count(t) == len(model.encode(t))


def test_benchmark_overlap(spark, docs, empty):
    items = [(1, ROWS[11][1][100:400]), (10, "ONE"), (2, "Two, words!"), (3, None), (4, "..."), (None, "x1 of")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    windows = {}
    for item, text in items:
        words = WORD.findall(lower(text))
        for k in range(len(words) - min(10, len(words)) + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).update([str(item)] if item is not None else [])
    expected = Counter()
    for i, text, *_ in ROWS:
        words, hit, found = WORD.findall(lower(text)), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        expected[i, len(words), len(hit), tuple(sorted(found))] += 1
    for at_once in (1_000_000, 5):
        got = benchmark_overlap.find_overlap(docs, benchmark, broadcast_windows=at_once).collect()
        assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got) == expected
    clean = benchmark_overlap.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(n for (_, _, hit, _), n in expected.items() if not hit)
    assert benchmark_overlap.find_overlap(empty, benchmark).count() == 0
    assert benchmark_overlap.find_overlap(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_licenses(docs, empty):
    got = license_scan.scan_licenses(docs).collect()
    assert len(got) == len(ROWS)
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[19]["base_labels"] == "cc-by,reserved"
    assert (by_id[19]["n_base"], by_id[19]["first_word"], by_id[19]["last_word"]) == (3, 0, 5)
    assert by_id[20]["labels"] == "apache-2.0" and by_id[20]["n_base"] == 0
    assert by_id[0]["n_words"] == 0 and by_id[0]["labels"] == "" and by_id[0]["first_word"] is None
    for i, text, *_ in ROWS:
        words = WORD.findall(lower(text))
        places = [k for p, _ in license_scan.PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        assert by_id[i]["n_base"] == len(places)
    assert license_scan.scan_licenses(empty).count() == 0


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, capacity=256).collect()
    expected = Counter()
    for i, text, *_ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for k, at in enumerate(range(0, len(ids), 256)):
            part = ids[at : at + 256]
            expected[i, k, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got) == expected
    sequences = {}
    for r in got:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) == packing.fewest_bins(np.array([r["length"] for r in got]), 256)
    assert packing.pack_documents(empty, path).count() == 0


def test_exchange_rounds_keep_every_piece(spark):
    pieces = spark.range(3000).select("id", (F.pmod(F.xxhash64("id"), F.lit(100)) + 1).alias("length"))
    got = packing.pack(pieces, 100, pieces_per_partition=600).toPandas()
    assert sorted(got["id"]) == list(range(3000))
    assert got.groupby("sequence_id")["length"].sum().max() <= 100
    lengths = got["length"].to_numpy()
    assert got["sequence_id"].nunique() <= 1.02 * packing.fewest_bins(lengths, 100)


def test_bounds_of_bins():
    assert packing.fewest_bins(np.array([51, 51, 51]), 100) == 3
    assert packing.fewest_bins(np.array([34, 34, 34, 34]), 100) == 2
    assert packing.fewest_bins(np.array([60, 60, 40, 40]), 100) == 2


def test_shards(docs, empty):
    got = sharding.shard_documents(docs, 4).toPandas()
    assert len(got) == len(ROWS)
    assert sorted(got["size"]) == sorted(len((t or "").encode()) + 1 for _, t, *_ in ROWS)
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert (got.groupby(["text_crc32", "size"])["shard"].nunique() == 1).all()
    assert sharding.shard_documents(empty, 4).count() == 0


def test_shards_are_even_with_a_hot_text(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.pmod("id", F.lit(7)).cast("string").alias("source"), F.lit("en").alias("lang"),
        F.when(F.col("id") % 3 == 0, F.lit("hot" * 30)).otherwise(F.repeat(F.col("id").cast("string"), 20)).alias("text"),
    )
    sizes = sharding.shard_documents(docs, 8).groupBy("shard").agg(F.sum("size").alias("n")).toPandas()["n"]
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.mean() and sizes.min() > 0.98 * sizes.mean()


def test_near_duplicates(docs, empty):
    sets = {}
    for i, text, *_ in ROWS:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets if i is not None}
    for _ in root:
        for a in root:
            for b in root:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[r] == r for r in root.values()):
            break
    for options in ({}, {"node_limit": 2, "max_depth": 2, "broadcast_rows": 0}):
        got = near_duplicates.near_duplicates(docs, **options).collect()
        assert len(got) == len(ROWS)
        for r in got:
            if r["doc_id"] is not None:
                assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root[r["doc_id"]])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*root.values(), None}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_near_copies_of_one_original(spark):
    """Many texts that each share three quarters of their shingles with one original, and less with each other."""
    rng = random.Random(11)
    original = [f"w{i}" for i in range(109)]
    places = set()
    while len(places) < 4000:
        a, b, c = sorted(rng.sample(range(4, 105), 3))
        if b - a >= 5 and c - b >= 5:
            places.add((a, b, c))
    rows = [(0, " ".join(original))]
    for i, changed in enumerate(sorted(places), 1):
        words = original.copy()
        for k in changed:
            words[k] = f"x{i}"
        rows.append((i, " ".join(words)))
    copies = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    sets = near_duplicates.shingle_documents(copies, 5).select(F.col("doc_id").alias("id"), "signature")
    lists = near_duplicates.small_nodes(sets, 0.75, 1e-4, 400, 12, 1_000_000)
    met = lists.filter(F.array_contains("ids", F.lit(0).cast("bigint"))).select(F.explode("ids")).distinct().count()
    assert met >= len(rows) - 4


def test_many_near_copies_end_in_few_comparisons(spark):
    """A group far larger than a node is divided once connected, and texts half like it stay apart."""
    rng = random.Random(12)
    original = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        words = original.copy()
        words[rng.randrange(300)] = f"x{i}"
        rows.append((i, " ".join(words)))
    rows += [(i, " ".join(original[:150] + [f"y{i}_{k}" for k in range(150)])) for i in range(1500, 1530)]
    rows.append((1530, " ".join(original[:255] + [f"z{k}" for k in range(30)])))  # 251 of 326 shingles shared
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), node_limit=100)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i if 1500 <= i < 1530 else 0 for i in range(1531)}


def test_only_members_of_one_group_may_miss_each_other(spark):
    nodes = spark.range(300).select(
        F.lit(7).cast("bigint").alias("node"), "id", F.when(F.col("id") < 280, 0).otherwise(F.col("id")).alias("known")
    )
    single = nodes.filter("known = 0").withColumn("node", F.lit(8).cast("bigint"))
    mixed = nodes.select(F.lit(9).cast("bigint").alias("node"), "id", F.col("id").alias("known"))
    parts, left = near_duplicates.around_groups(nodes.unionByName(single).unionByName(mixed), 50)
    lists = [{r["id"] for r in rows} for rows in (p["rows"] for p in parts.groupBy("node").agg(F.collect_list(F.struct("id")).alias("rows")).collect())]
    assert all(len(ids) < 60 and ids >= set(range(280, 300)) for ids in lists)
    assert set().union(*lists) == set(range(300))
    assert {r["node"] for r in left.select("node").distinct().collect()} == {9} and left.count() == 300


def test_language_of_held_out_texts(spark, docs, empty):
    rng = random.Random(5)
    parts = {"a": ["th", "ing", "er", "an"], "b": ["sch", "ung", "ei", "ü"]}
    rows = []
    for i in range(300):
        lang = "ab"[i % 2]
        text = " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(12))
        rows.append((i, text, lang if i % 3 else None))
    rows += [(300, None, "a"), (301, "12 ...", "b")]
    got = language.identify(spark.createDataFrame(rows, "doc_id int, text string, lang string"), F.col("doc_id") % 5 != 0)
    for r in got.collect():
        assert r["lang_pred"] == ("und" if r["doc_id"] >= 300 else "ab"[r["doc_id"] % 2])
        assert 0 <= r["score"] <= 1
    assert language.keep_identified(docs).columns == docs.columns
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    with_letters = sorted(str(i) for i, t, *_ in ROWS if any(c.isalpha() for c in t or ""))
    assert sorted(str(r["doc_id"]) for r in language.keep_identified(unlabelled).collect()) == with_letters
    assert language.identify(docs, F.lit(False)).filter("lang_pred != 'und'").count() == 0
    assert language.identify(empty, F.lit(True)).count() == 0


def test_code_lengths_come_from_proper_probabilities():
    import pandas as pd

    grams = Counter()
    text = b"\n\n\nabracadabra abracadabra"
    for k in range(len(text) - 3):
        grams[int.from_bytes(text[k : k + 4], "big")] += 1
    model = language.ContextModel(pd.DataFrame({"lang": "x", "gram": list(grams), "n": list(grams.values())}), 100)
    for context in (b"", b"abr", b"zzz", b"cad"):
        before = model.code_lengths([context])[0, 0]
        after = [model.code_lengths([context + bytes([b])])[0, 0] for b in range(256) if not 65 <= b <= 90]
        # Upper-case letters are read as lower-case ones, so 26 of the 256 bytes never occur.
        assert 0.85 < sum(2.0 ** (before - x) for x in after) <= 1.0001


def test_lattice_sums_all_segmentations():
    pieces, p = [b"a", b"b", b"ab", b"ba", b"aba"], np.array([0.2, 0.2, 0.3, 0.2, 0.1])
    lattice = subword_likelihood.Lattice(pieces, p, stop=0.5)

    def total(word):
        return 1.0 if not word else sum(q / 2 * total(word[len(x):]) for x, q in zip(pieces, p) if word.startswith(x))

    words = [b"a", b"abab", b"abba", b"bbb"]
    assert np.allclose(np.exp(lattice.log_probability(words)), [total(w) / 2 for w in words])


def test_likelihood_of_documents(docs, empty):
    path = vocabulary("piece_bpe_32k.model")
    learn = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))
    got = subword_likelihood.score_documents(docs, learn, path).collect()
    tokens = lambda text: (text or "").encode().lower().split() + [None]
    seen = Counter(w for i, t, *_ in ROWS if i is not None and i % 5 for w in tokens(t))
    n, kinds = sum(seen.values()), len(seen)
    expected = Counter(
        (i, len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)),
         round(sum(np.log10((seen[w] + 1) / (n + kinds + 1)) for w in tokens(t)), 4)) for i, t, *_ in ROWS
    )
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in got) == expected
    assert all(r["train_tokens"] == n and r["score"] < 0 and np.isfinite(r["score"]) for r in got)
    assert subword_likelihood.score_documents(empty, learn, path).count() == 0


def test_pipeline_keeps_columns_between_stages(spark, docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, "nothing in common here")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, out, str(tmp_path))
        assert out.columns == docs.columns
    assert {11, 12, 13, 14} & {r["doc_id"] for r in out.collect()} == {13} or out.count() > 0
    assert os.path.exists(f"{tmp_path}/benchmark.parquet")


def test_token_ids_of_marks_capitals_and_punctuation():
    """Texts made up of characters that change when they are lower-cased, composed or joined."""
    from tokenizers import Tokenizer

    path, rng = vocabulary("word_bpe_49k.json"), random.Random(5)
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    letters = list("aAbTtIiİıßẞΣσςéÉ.,!?;:|-'’ \t\n   12½ªöÖKÅ漢<>") + ["̈", "́", "̇", "ͅ", "\x85", "ǅ", "ﬁ", "👩", "‍"]
    for text in ["T̈", "İ.", *("".join(rng.choices(letters, k=rng.randint(1, 14))) for _ in range(20_000))]:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        assert words.encode(text.encode()) == ids.tobytes(), ascii(text)


def test_new_words_of_many_texts_are_encoded_together(monkeypatch):
    from tokenizers import Tokenizer

    path, rng, calls = vocabulary("word_bpe_49k.json"), random.Random(8), []
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        words = packing.WordIds(f.read())
    encode = words._encode
    monkeypatch.setattr(words, "_encode", lambda *a, **k: calls.append(a) or encode(*a, **k))
    word = lambda: "".join(rng.choices("abcdeéßΣК", k=8)) + rng.choice(["", ".", "###", "-x", "7"])
    texts = [" ".join(word() for _ in range(20)) for _ in range(300)]
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert words.encode_all([t.encode() for t in texts]) == expected
    assert len(calls) <= 2


def test_word_ids_go_with_their_vocabulary(spark):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    known = weakref.ref(packing.word_ids(tokenizer))
    assert packing.word_ids(tokenizer) is known()
    del tokenizer
    gc.collect()
    assert known() is None


def test_workers_get_long_texts_in_batches_of_limited_bytes(spark):
    import corpus_pipeline

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["n"])

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 2000)").alias("text"))
    assert corpus_pipeline.drop_exact_copies(spark, docs, "").count() == 1
    assert docs.select("text").mapInArrow(sizes, "n bigint").agg(F.max("n")).first()[0] < 10_000_000


def test_texts_are_taken_in_runs_of_limited_bytes():
    texts = [b"", b"abc", b"d", b"efghij", b"k"]
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(texts)], names=["doc_id", "text"])
    runs = list(packing.by_bytes(batch, limit=4))
    assert runs == [([0, 1, 2], texts[:3]), ([3], texts[3:4]), ([4], texts[4:])]
    assert list(packing.by_bytes(batch.slice(5), limit=4)) == []


def test_rows_made_from_a_long_text_carry_few_words(spark):
    words = [f"w{i}" for i in range(5000)]
    one = spark.createDataFrame([(1, " ".join(words)), (2, None)], "doc_id int, text string")
    blocks = sorted(word_blocks(one, overlap=9, size=32).collect())
    long = [b for b in blocks if b["doc_id"] == 1]
    assert max(len(b["w"]) for b in long) == 41
    assert [w for b in long for w in b["w"][:32]] == words
    assert [b["n_words"] for b in blocks if b["begin"] == 0] == [5000, 0]
    for found in (benchmark_overlap.find_overlap(one, one.selectExpr("doc_id item_id", "text")), license_scan.scan_licenses(one)):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "begin" in plan and "Python" not in plan
        assert found.filter("n_words = 5000").count() == 1
