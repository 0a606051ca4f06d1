"""Score shifts, paired comparisons and late scores on rows made up for these tests."""

from datetime import timedelta

import pytest

from evaltables.operators import comparison, shifts
from evaltables.plans import restate, store
from evaltables.sources.tables import SCORES_SCHEMA

from .test_results_upkeep import START, entry, result, staged


def levels(spark, scores, up=0.0):
    return staged(spark, [result(w, names=[entry("a", avg=x + up)]) for w, x in enumerate(scores)])


def test_a_shift_is_found_where_it_happened(spark):
    scores = [3.0 + 0.01 * (i % 3) for i in range(40)] + [3.5 + 0.01 * (i % 3) for i in range(30)]
    r = shifts.find_score_shifts(levels(spark, scores)).first()
    assert (r["before_rows"], r["after_rows"]) == (40, 30) and r["explained"] > 0.99
    assert r["shifted_at"] == (START + timedelta(hours=40)).replace(tzinfo=None)
    assert r["after_avg"] - r["before_avg"] == pytest.approx(0.5, abs=0.01)
    moved = shifts.find_score_shifts(levels(spark, scores, up=1.0)).first()
    assert moved["shifted_at"] == r["shifted_at"] and moved["explained"] == pytest.approx(r["explained"])


def test_equal_scores_and_short_series_have_no_shift(spark):
    assert shifts.find_score_shifts(levels(spark, [4.1] * 60)).isEmpty()
    assert shifts.find_score_shifts(levels(spark, [3.0] * 23 + [4.0] * 24)).isEmpty()


def scores(spark, rows):
    """Rows of (item, judge, model, score), or with an hour of scoring and one of arrival."""
    full = [(*r, 0, 0) if len(r) == 4 else r for r in rows]
    at = lambda hour: START + timedelta(hours=hour)
    return spark.createDataFrame(
        [(i, 1, item, "MATCH", m, j, s, 30, at(h), at(a), None) for i, (item, j, m, s, h, a) in enumerate(full)], SCORES_SCHEMA
    )


def test_models_are_compared_within_a_judge(spark):
    # The strict judge scores b alone on item 3, which says nothing about a.
    rows = [(i, j, m, s - (j == "strict")) for i in (1, 2) for j in ("mild", "strict") for m, s in (("a", 5), ("b", 4))]
    r = comparison.paired_model_comparison(scores(spark, [*rows, (3, "strict", "b", 1), (4, None, "a", 1)])).collect()
    assert [tuple(x) for x in r] == [("MATCH", "a", "b", 2, 1.0, 1.0, 1.0, "a")]
    single = comparison.paired_model_comparison(scores(spark, rows[:4])).first()
    assert single["items"] == 1 and single["low"] is None and single["better"] is None


def test_late_scores_restate_only_their_results(spark, tmp_path):
    rows = [
        (1, "j", "a", 4, 1, 1), (2, "j", "b", 3, 1, 6.5), (3, "j", "b", 5, 1, 6.6), (4, "j", "b", 5, 2, 9),  # b wins with late scores
        (5, "j", "a", 4, 7, 7),  # nothing late
        (6, "j", "c", 2, 13, 40),  # nothing on time
    ]
    got = {r["test_set_from"].hour: tuple(r)[3:] for r in restate.restate_late_results(scores(spark, rows), "['x']", f"{tmp_path}/t").collect()}
    assert got == {0: (2, 2, "a", "b", True), 12: (0, 1, None, "c", True)}
    stored = store.result_view(store.read_evals(spark, f"{tmp_path}/t")).collect()
    assert {(r["test_set_from"].hour, r["win_model"], r["n_entries"], r["test_set_size"]) for r in stored} == {(0, "b", 2, 4), (12, "c", 1, 1)}
