"""Operators that choose documents, against plain versions on small, odd documents made up for these tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from evaltables.llm import importance, jobs, quality_rules

from .test_corpus_operators import ROWS, SCHEMA, WORD, lower

TARGET = [(1, "the general public license of the public"), (2, None), (None, "der und Été"), (1, "the general public")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """A folder of tables, as the ready-made jobs read it."""
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(TARGET, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def by_value(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(x is None, str(type(x)), x or 0) for x in r])


def runs_of(text, longest):
    words = WORD.findall(lower(text))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_sample(texts, targets, percent, longest, buckets, seed, min_words=20):
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s = Counter(bucket(r) for _, t in texts for r in runs_of(t, longest))
    t = Counter(bucket(r) for _, x in targets for r in runs_of(x, longest))
    all_s, all_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in range(buckets)]
    rows = []
    for i, text in texts:
        h = int(hashlib.sha256((f"{seed}:{i}" if i is not None else str(seed)).encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(r)] for r in runs_of(text, longest))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(runs_of(text, longest)), weight, score, None])
    fit = [r for r, (_, t) in zip(rows, texts) if len(WORD.findall(lower(t))) >= min_words]
    fit.sort(key=lambda r: (-r[3], r[0] is not None, r[0]))
    for k in range(percent * len(fit) // 100):
        fit[k][4] = k + 1
    return rows


def test_drawn_documents(spark, folder):
    got = jobs.target_like_sample(spark, folder)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert set(dict(got.dtypes).values()) == {"bigint"}
    want = plain_sample([r[:2] for r in ROWS], TARGET, 10, 1, 10_000, 2024)
    assert by_value(got.collect()) == by_value(want)
    assert any(r[4] for r in want)


@pytest.mark.parametrize("longest, block", [(2, 1 << 18), (3, 1), (3, 7), (3, 64)])
def test_word_runs_stay_within_a_text(monkeypatch, longest, block):
    monkeypatch.setattr(importance, "BLOCK", block)
    texts = [lower(r[1]) for r in ROWS]
    got = Counter()
    for doc, bucket, n in importance.word_runs([t.encode() for t in texts], longest, 1 << 32):
        got.update(zip(doc.tolist(), bucket.tolist()))
    want = Counter((d, zlib.crc32(run.encode())) for d, t in enumerate(texts) for run in runs_of(t, longest))
    assert got == want


def test_longer_runs_and_empty_tables(spark, docs, empty):
    target = spark.createDataFrame(TARGET, "item_id bigint, text string")
    got = importance.resample(docs, target, percent=50, longest=2, buckets=97, seed=5)
    assert by_value(got.collect()) == by_value(plain_sample([r[:2] for r in ROWS], TARGET, 50, 2, 97, 5))
    assert importance.resample(empty, target).count() == 0
    assert importance.resample(docs, empty).count() == len(ROWS)


# Texts made up for the quality rules; the last ones are deliberately broken.
PROSE = "The cat sat on the mat, and the dog lay in the sun for a while. It was warm."
JUDGED = [
    (PROSE, []),
    ("Der Hund und die Katze liegen in der Sonne, und das ist für beide gut.", []),
    ("one two three four", ["too few words"]),
    (None, ["too few words"]),
    ("\n".join(["a b c d e f g h i j k"] * 2), ["repeated passages", "word length"]),
    (" ".join(f"{w}$$$" for w in PROSE.split()), ["symbols"]),
    ("\n".join(["Home page", PROSE, *["Home page"] * 3]), ["repeated lines"]),
    (" ".join(f"word{i}" for i in range(80)), ["stop words"]),
]


def test_quality_rules(spark):
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(JUDGED)], "doc_id int, text string")
    got = {r["doc_id"]: r for r in quality_rules.judge(rows).collect()}
    assert [got[i]["broken"] for i in range(len(JUDGED))] == [b for _, b in JUDGED]
    assert all(r["kept"] == (not r["broken"]) for r in got.values())


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, r in enumerate(runs) if r in often for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
        len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_quality_counts(spark, folder, empty):
    got = jobs.quality_verdicts(spark, folder)
    first = got.drop("kept", "broken")
    assert first.columns == [
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    ]
    assert by_value(first.collect()) == by_value([(r[0], *plain_counts(r[1])) for r in ROWS])
    assert got.filter("base_failed and kept").isEmpty()
    assert quality_rules.judge(empty).count() == 0
    texts = ["a b c d e " * 3, "x a b c d e y a b c d e", "a a a a a a", "b\n\nb\n \n ", "a b c d e f a b c d e"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert by_value(quality_rules.judge(rows).drop("kept", "broken").collect()) == by_value(
        [(i, *plain_counts(t)) for i, t in enumerate(texts)]
    )


def test_quality_rules_use_no_python_and_no_shuffle(docs):
    plan = quality_rules.judge(docs.select("doc_id", "text"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Aggregate" not in plan and "Join" not in plan
