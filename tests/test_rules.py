"""The winner rule and the exact rounding, on small hand-built rows."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from evaltables.functions.payload import EVAL_DDL
from evaltables.functions.ranking import ranked_entries, select_winner
from evaltables.functions.rounding import mean_half_up_2, std_half_up_2

CASES = [
    ("highest average", [("a", 4.1, 0.2, 10), ("b", 4.2, 0.8, 300)], "b"),
    ("lower spread", [("a", 4.0, 0.5, 10), ("b", 4.0, 0.4, 300)], "b"),
    ("shorter duration", [("a", 4.0, 0.4, 120), ("b", 4.0, 0.4, 35)], "b"),
    ("full tie keeps position", [("z", 4.0, 0.4, 35), ("a", 4.0, 0.4, 35)], "z"),
    ("one entry", [("a", 3.0, 0.2, 10)], "a"),
    ("null average ranks last", [("n", None, 0.2, 10), ("x", 3.0, 0.8, 300)], "x"),
    ("null spread ranks last", [("n", 4.0, None, 10), ("x", 4.0, 0.8, 300)], "x"),
    ("null duration ranks last", [("n", 4.0, 0.2, None), ("x", 4.0, 0.2, 300)], "x"),
    ("empty list", [], None),
]


def _frame(spark, cases):
    rows = [(name, [(m, a, None, None, s, d) for m, a, s, d in entries]) for name, entries, _ in cases]
    return spark.createDataFrame(rows, f"case string, eval {EVAL_DDL}")


def test_rule_winner_cases(spark):
    got = dict(_frame(spark, CASES).select("case", select_winner(F.col("eval")).alias("w")).collect())
    assert got == {name: want for name, _, want in CASES}


def test_ranked_order_is_full_rule_order(spark):
    entries = [("c", 3.0, 0.5, 10), ("a", 4.0, 0.5, 10), ("b", 4.0, 0.3, 10), ("d", None, 0.1, 1)]
    df = _frame(spark, [("x", entries, None)])
    order = df.select(F.transform(ranked_entries(F.col("eval")), lambda r: r["entry"]["model_name"])).first()[0]
    assert order == ["b", "a", "c", "d"]


def _half_up(q: Fraction) -> float:
    return math.floor(q * 100 + Fraction(1, 2)) / 100


@pytest.mark.parametrize("long_safe", [2_000_000, 0])
@pytest.mark.parametrize("scores", [[1], [2, 3], [1, 2, 2], [5, 5, 5, 4], [1, 5] * 7, [3, 4, 4, 4, 5, 1, 2, 2], [1] * 63 + [3]])
def test_rounding_is_exact_half_up(spark, scores, long_safe):
    n, s, ss = len(scores), sum(scores), sum(x * x for x in scores)
    row = spark.createDataFrame([(n, s, ss)], "n long, s long, ss long").select(
        mean_half_up_2(F.col("n"), F.col("s")).alias("avg"),
        std_half_up_2(F.col("n"), F.col("s"), F.col("ss"), long_safe).alias("std"),
    ).first()
    assert row["avg"] == _half_up(Fraction(s, n))
    if n == 1:
        assert row["std"] == 0.0
    else:
        var = Fraction(n * ss - s * s, n * (n - 1))
        # Exact half-up of sqrt(var) in hundredths: the k with (k - 1/2)^2 <= 10000 var < (k + 1/2)^2.
        k = 0
        while Fraction(2 * k + 1, 2) ** 2 <= var * 10000:
            k += 1
        assert row["std"] == k / 100


def test_rounding_ties_round_up(spark):
    # 2.675 exactly: 107 / 40. Half up gives 2.68 even though the double 2.675 lies below it.
    row = spark.createDataFrame([(40, 107)], "n long, s long").select(mean_half_up_2(F.col("n"), F.col("s"))).first()[0]
    assert row == 2.68


def test_strict_parse_fails_on_malformed_text(spark):
    from evaltables.functions.payload import parse_payload

    # A trailing comma, as some deliveries carry (made up for the test).
    df = spark.createDataFrame([('{"win_model": "a", "eval": [{"model_name": "a"},]}',)], "eval_json string")
    assert parse_payload(df).first()["payload_ok"] is False
    with pytest.raises(Exception):
        parse_payload(df, strict=True).collect()
