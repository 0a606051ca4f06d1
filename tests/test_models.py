"""Ratings and models against brute-force versions and their quality bars."""

import math
from datetime import datetime, timezone

import pytest

from evaltables import jobs
from evaltables.operators import ratings
from evaltables.operators.checks import pool_names
from evaltables.sources import TableFolder, read_scores, read_staged

from .conftest import data_dir

HOLDOUT = datetime(2026, 1, 8, tzinfo=timezone.utc)


def _challenge(spark, name="sf0.01"):
    return read_staged(spark, TableFolder(data_dir(name)).staged("challenge"))


def _scores(spark, name="sf0.01"):
    return read_scores(spark, TableFolder(data_dir(name)).path("judge_scores"))


def test_elo_matches_one_sequential_pass(spark):
    ch = _challenge(spark)
    got = {r["model_name"]: r for r in ratings.elo_ratings(ch, partitions=5).collect()}
    rows = ratings.ranked_results(ch).orderBy("test_set_from", "suite_id", "type").collect()
    r, seen, won = {}, {}, {}
    for row in rows:
        names = row["ranked"]
        before = {n: r.get(n, 1500.0) for n in names}
        for i, a in enumerate(names):
            seen[a] = seen.get(a, 0) + 1
            for b in names[i + 1:]:
                e = 1 / (1 + 10 ** ((before[b] - before[a]) / 400))
                r[a] = r.get(a, 1500.0) + 16 * (1 - e)
                r[b] = r.get(b, 1500.0) - 16 * (1 - e)
                won[a] = won.get(a, 0) + 1
    assert set(got) == set(r)
    for n in r:
        assert math.isclose(got[n]["rating"], r[n], rel_tol=1e-9)
        assert got[n]["rows"] == seen[n]
        assert got[n]["pairs_won"] == won.get(n, 0)


def test_bradley_terry_is_the_likelihood_maximum(spark):
    ch = _challenge(spark)
    s = {r["model_name"]: r["strength"] for r in ratings.bradley_terry_strengths(ch).collect()}
    w = {(r["model_a"], r["model_b"]): r["a_ahead"] for r in jobs.results.head_to_head(ch).collect()}
    assert math.isclose(sum(math.log(v) for v in s.values()), 0.0, abs_tol=1e-9)
    for a in s:
        wins = sum(c for (x, y), c in w.items() if x == a and y in s)
        expected = sum((w.get((a, b), 0) + w.get((b, a), 0)) * s[a] / (s[a] + s[b]) for b in s if b != a)
        assert math.isclose(wins, expected, rel_tol=1e-7, abs_tol=1e-7)


def test_bradley_terry_keeps_largest_strong_component():
    wins = {("a", "b"): 2, ("b", "a"): 1, ("b", "c"): 1, ("c", "b"): 1, ("c", "d"): 3}
    got = ratings.fit_bradley_terry(wins)
    assert set(got) == {"a", "b", "c"}


def test_bradley_terry_reports_a_fit_that_does_not_settle():
    wins = {("a", "b"): 9, ("b", "a"): 1, ("b", "c"): 9, ("c", "b"): 1}
    assert ratings.fit_bradley_terry(wins)["a"] > 1
    with pytest.raises(RuntimeError, match="did not settle"):
        ratings.fit_bradley_terry(wins, max_iter=2)
