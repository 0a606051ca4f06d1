"""The ready-made corpus jobs on a small folder of tables made up for these tests: columns, types and values."""

import hashlib
import zlib
from collections import Counter

import pytest

from evaltables.llm import jobs

from .test_corpus_operators import ROWS, SCHEMA, WORD, lower

ITEMS = [(1, " ".join(WORD.findall(lower(ROWS[11][1]))[20:40])), (10, "x1 of the"), (2, None), (3, "no such words here")]
# Each document once, with an id: equal rows are tested with the operators.
DOCS = list({r[0]: r for r in ROWS if r[0] is not None}.values())
TEXTS = {r[0]: r[1] for r in DOCS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCS, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows_of(df, types):
    """All rows by ``doc_id``, after checking the leading columns: ``types`` is a list of ``name type``."""
    assert [f"{name} {kind}" for name, kind in df.dtypes][: len(types.split(", "))] == types.split(", ")
    rows = {r["doc_id"]: r for r in df.collect()}
    assert rows.keys() == TEXTS.keys()
    return rows


def remainder(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


def words(text):
    return lower(text).encode().split()


def test_near_duplicate_groups(spark, folder):
    got = rows_of(jobs.near_duplicate_groups(spark, folder), "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean")
    sets = {}
    for i, t in TEXTS.items():
        w = words(t)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()
    }


def test_document_languages(spark, folder):
    got = rows_of(jobs.document_languages(spark, folder), "doc_id bigint, held_out boolean, lang_pred string, score double")
    for i, r in got.items():
        assert r["held_out"] == (remainder(i, 4) == 2) and 0 <= r["score"] <= 1
        assert r["lang_pred"] == ("en" if any(c.isalpha() for c in TEXTS[i] or "") else "und")


def test_repeated_lines_and_exact_groups(spark, folder):
    got = rows_of(jobs.repeated_lines(spark, folder), "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string")
    for i, r in got.items():  # no line is in ten documents
        assert (r["n_lines"], r["n_dropped"]) == ((TEXTS[i] or "").count("\n") + 1, 0)
        assert r["kept_sha256"] == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest()
    got = rows_of(
        jobs.exact_duplicate_groups(spark, folder),
        "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    )
    for i, r in got.items():
        same = [k for k, t in TEXTS.items() if lower(t) == lower(TEXTS[i])]
        digest = hashlib.sha256(lower(TEXTS[i]).encode()).hexdigest()
        assert tuple(r)[1:] == (max(same), len(same), i == max(same), digest)


def test_language_model_scores(spark, folder):
    got = rows_of(
        jobs.language_model_scores(spark, folder),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
    seen = Counter(w for i, t in TEXTS.items() if remainder(i, 7) != 2 for w in [*words(t), None])
    for i, r in got.items():
        tokens = [*words(TEXTS[i]), None]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            remainder(i, 7) == 2, len(tokens), sum(seen[w] > 0 for w in tokens), sum(seen.values())
        )
        assert r["score"] < 0


def test_benchmark_and_license_columns(spark, folder):
    got = rows_of(
        jobs.benchmark_contamination(spark, folder),
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    )
    for i, r in got.items():
        w, hit, items = WORD.findall(lower(TEXTS[i])), set(), set()
        for item, text in ITEMS:
            x = WORD.findall(lower(text))
            n = min(10, len(x))
            runs = {tuple(x[k : k + n]) for k in range(len(x) - n + 1)} if x else set()
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in runs:
                    hit.update(range(k, k + n))
                    items.add(str(item))
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(w), len(hit), len(items), digest, bool(hit))
    rows_of(
        jobs.license_labels(spark, folder),
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double",
    )


def test_shards_and_packed_pieces(spark, folder):
    got = rows_of(
        jobs.balanced_shards(spark, folder),
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    )
    slots = {}
    for i, r in got.items():
        text = (TEXTS[i] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"]) == (len(text) + 1, zlib.crc32(text), "bytes") and 0 <= r["shard"] < 16
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    pieces = jobs.packed_sequences(spark, folder)
    assert dict(pieces.dtypes) == {
        "doc_id": "bigint", "piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint",
        "sequence_id": "bigint", "offset": "bigint",
    }
    assert pieces.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").isEmpty()


def test_token_counts(spark, folder):
    got = rows_of(jobs.document_token_counts(spark, folder), "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) and r["n_bytes"] == len((TEXTS[i] or "").encode()) for i, r in got.items())
