"""Language identification and likelihood against plain versions, on texts made up for these tests."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from evaltables.llm import language, subword_likelihood
from evaltables.llm.jobs import vocabulary

SYLLABLES = {"en": "th ing er on an re he in ed nd", "de": "sch ein ich ung ver ge ber zu keit ö", "fr": "eau que ou ent é è ai en tion la"}


def prose(rng, lang, words):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    return [(i, prose(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]


def plain_bits(train, text):
    """Bits of a text after prediction by partial matching, one byte and context at a time."""
    counts = defaultdict(Counter)
    for t in train:
        data = language.START + t.encode().lower()
        for i in range(language.ORDER, len(data)):
            for order in range(language.ORDER + 1):
                counts[order, data[i - order : i]][data[i]] += 1

    def table(context):
        shorter = {b: 1 / 256 for b in range(256)} if context is None else table(context[1:] if context else None)
        known = counts.get((len(context), context)) if context is not None else None
        if not known:
            return shorter
        total, rest = sum(known.values()) + len(known), sum(p for b, p in shorter.items() if b not in known)
        return {b: known[b] / total if b in known else len(known) / total * p / max(rest, 1e-9) for b, p in shorter.items()}

    data = language.START + text.encode().lower()
    return sum(-math.log2(table(data[i - language.ORDER : i])[data[i]]) for i in range(language.ORDER, len(data)))


def test_code_lengths_match_a_plain_version(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id int, text string, lang string")
    model = language.train(docs)
    asked = [texts[0][1], texts[1][1], "Été!", "unseen: 漢字 ?"]
    got = model.code_lengths([t.encode() for t in asked])
    for k, lang in enumerate(model.langs):
        train = [t for _, t, of in texts if of == lang]
        assert np.allclose(got[:, k], [plain_bits(train, t) for t in asked], rtol=1e-4)


def test_stage_keeps_known_languages_and_drops_others(spark, texts):
    others = [(900, "这是一个没有语言标签的文档" * 3, None), (901, "qX7#kZ9$vB2@wN4%jL8^pR1&", None), (902, "123 ...", "en"), (903, None, None)]
    docs = spark.createDataFrame(texts + others, "doc_id int, text string, lang string")
    assert {r["doc_id"] for r in language.keep_identified(docs).collect()} == {i for i, *_ in texts}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.keep_identified(unlabelled).count() == len(texts) + 2


def test_words_cut_where_no_piece_spans_keep_their_probability():
    pieces, p = subword_likelihood.read_vocabulary(vocabulary("piece_bpe_32k.model"))
    lattice, rng = subword_likelihood.Lattice(pieces, p, 0.3), random.Random(3)
    signs = [chr(c) for c in range(0x4E00, 0x5000)]
    words = ["".join(rng.choices(signs, k=90)).encode(), "สวัสดีครับ".encode() * 5, b"x" * 90, b"http://www.example.com/" * 4, b"ab\xff\xfe" * 20, b"the"]
    at_once = [lattice.forward(np.frombuffer(w, np.uint8)[None])[-1, 0] + lattice.log_stop for w in words]
    assert np.allclose(lattice.log_probability(words), at_once)
    assert np.allclose(lattice.expected(words), lattice._expected(words, np.ones(len(words))))
    parts, _, _ = lattice.cut(words[:1])
    assert max(map(len, parts)) <= 12
