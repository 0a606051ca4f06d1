"""One definition of a valid payload for loaders, checks and analyses."""

import pytest

from evaltables.functions.payload import parse_payload, parse_variant

GOOD = '{"win_model": "m", "eval": [{"model_name": "m", "avg": 4.0}]}'

# Texts made up for this test.
CASES = [
    (GOOD, True),
    (" " + GOOD + "\n", True),
    ("{}", True),
    ("[1, 2]", True),
    (GOOD.replace('"', "'"), False),
    (GOOD.replace("4.0", "NaN"), False),
    (GOOD.replace("4.0}", "4.0,}"), False),
    (GOOD + " done", False),
    (GOOD + GOOD, False),
    (GOOD + ", " + GOOD, False),
    (GOOD + "}", False),
    (GOOD + "} done", False),
    (GOOD + ', "x": 1', False),
    (GOOD + ', "x": 1}', False),
    (GOOD + "]", False),
    (GOOD + "], done", False),
    (GOOD + ", 1]", False),
    ("[1, 2]]", False),
    ("4}", False),
    ("", False),
    ("  ", False),
    (None, False),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, eval_json string")


def test_checks_and_loaders_agree(rows):
    expected = [ok for _, ok in CASES]
    checked = parse_payload(rows).orderBy("i").collect()
    assert [r["payload_ok"] for r in checked] == expected
    loaded = rows.select("i", parse_variant("eval_json").isNotNull().alias("ok")).orderBy("i").collect()
    assert [r["ok"] for r in loaded] == expected
    assert checked[0]["payload"]["eval"][0]["avg"] == 4.0


def test_stored_variants_are_typed_like_text(rows):
    stored = rows.select("i", parse_variant("eval_json").alias("eval_json"))
    key = lambda df: [(r["payload_ok"], r["payload"]) for r in parse_payload(df).orderBy("i").collect()]
    assert key(stored)[:3] == key(rows)[:3]
    assert [ok for ok, _ in key(stored)] == [ok for _, ok in CASES]


def test_strict_parsing_stops_on_text_after_the_document(spark):
    def load(text):
        rows = spark.createDataFrame([(text,)], "eval_json string")
        return parse_payload(rows, strict=True).collect()

    assert load(GOOD)[0]["payload_ok"] and not load(None)[0]["payload_ok"]
    for text in (GOOD + "}", GOOD + "]", GOOD + " done"):
        with pytest.raises(Exception, match="malformed JSON"):
            load(text)
