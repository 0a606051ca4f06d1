"""Approximate and sampled score queries against exact brute-force answers."""

import math

from pyspark.sql import functions as F

from evaltables.operators import scores
from evaltables.sources import TableFolder, read_scores

from .conftest import data_dir


def _scores(spark, name="sf0.01"):
    return read_scores(spark, TableFolder(data_dir(name)).path("judge_scores"))


def test_duration_percentiles_lie_within_the_allowed_rank_error(spark):
    raw = _scores(spark)
    got = {r["model_name"]: r for r in scores.duration_percentiles(raw).collect()}
    exact = raw.select("score_id", "model_name", "task_duration_sec").distinct().where("task_duration_sec is not null")
    per_model = exact.groupBy("model_name").agg(F.sort_array(F.collect_list("task_duration_sec")).alias("v")).collect()
    for r in per_model:
        v, n = r["v"], len(r["v"])
        g = got[r["model_name"]]
        assert g["n"] == n
        assert g["p50"] <= g["p90"] <= g["p99"]
        for q, value in ((0.5, g["p50"]), (0.9, g["p90"]), (0.99, g["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == value]
            assert ranks, (r["model_name"], q, value)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r["model_name"], q)


def test_approx_distinct_items_error(spark):
    raw = _scores(spark, "sf0.1")
    got = scores.approx_distinct_items(raw)
    exact = raw.groupBy("suite_id", "model_name").agg(F.count_distinct("item_id").alias("exact"))
    rows = got.join(exact, ["suite_id", "model_name"]).collect()
    assert len(rows) == exact.count()
    errors = [abs(r["items"] - r["exact"]) / r["exact"] for r in rows]
    assert all(r["items"] == r["exact"] for r in rows if r["exact"] <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_audit_sample_is_repeatable_and_near_its_rate(spark):
    raw = _scores(spark, "sf0.1")
    a = scores.sample_scores_for_audit(raw, seed=9)
    b = scores.sample_scores_for_audit(raw.repartition(5).orderBy(F.rand(1)), seed=9)
    c = scores.sample_scores_for_audit(raw, seed=10)
    ids_a = {r[0] for r in a.select("score_id").collect()}
    assert ids_a == {r[0] for r in b.select("score_id").collect()}
    assert ids_a != {r[0] for r in c.select("score_id").collect()}
    assert a.count() == len(ids_a)
    m = raw.select("score_id", "judge", "model_name").distinct().groupBy("judge", "model_name").agg(F.count(F.lit(1)).alias("m"))
    k = a.groupBy("judge", "model_name").agg(F.count(F.lit(1)).alias("k"))
    for r in m.join(k, ["judge", "model_name"], "left").collect():
        got, mm = r["k"] or 0, r["m"]
        assert abs(got - 0.01 * mm) <= 4 * math.sqrt(0.01 * mm) + 2, r


def test_dedupe_keeps_one_row_per_score(spark):
    raw = _scores(spark, "odd")
    out = scores.dedupe_scores(raw)
    assert out.count() == raw.select("score_id").distinct().count()
    assert out.subtract(raw).count() == 0
