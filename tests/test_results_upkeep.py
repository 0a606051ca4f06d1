"""Validation, rebuilding, history, backfill and switching decisions on rows made up for these tests."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from evaltables import jobs
from evaltables.operators import audit, decisions, validation
from evaltables.operators.profiles import load_settings
from evaltables.plans import backfill, history, store
from evaltables.sources import TableFolder, read_profiles
from evaltables.sources.tables import SCORES_SCHEMA, STAGED_SCHEMA, SUITES_SCHEMA

from .conftest import data_dir

START = datetime(2025, 12, 15, tzinfo=timezone.utc)
TYPES = ("EXTRACT", "MATCH", "COMPARE", "SUMMARY")


def entry(name, avg=4.0, std=0.5, seconds=60):
    return {"model_name": name, "avg": avg, "min": 2.0, "max": 5.0, "std": std, "task_duration_sec": seconds}


def result(window=0, kind="MATCH", names=("a",), batch=1, hours=1, winner=None, **changes):
    """A staged row; ``names`` are model names or whole entries, the first of which wins."""
    at = START + timedelta(hours=hours * window)
    entries = [n if isinstance(n, dict) else entry(n, 4.0 - i / 10) for i, n in enumerate(names)]
    row = {
        "batch_id": batch, "suite_id": 1, "type": kind, "eval_model": "['x']", "test_set_from": at,
        "test_set_to": at + timedelta(hours=hours), "test_set_size": 6000, "created_at": at + timedelta(hours=hours, minutes=30),
        "eval_json": json.dumps({"win_model": winner or entries[0]["model_name"], "eval": entries}),
    }
    return row | changes


def staged(spark, rows, profile=None):
    names = [c.split()[0] for c in STAGED_SCHEMA.split(", ")]
    df = spark.createDataFrame([tuple(r[n] for n in names) for r in rows], STAGED_SCHEMA)
    return df.withColumn("profile", F.lit(profile)) if profile else df


@pytest.fixture(scope="module")
def settings(spark):
    return load_settings(read_profiles(spark, TableFolder(data_dir("sf0.001")).path("eval_profiles")))


def suites(spark, hours, ids=(1,)):
    rows = [(i, f"suite {i}", None, START, START + timedelta(hours=hours), START) for i in ids]
    return spark.createDataFrame(rows, SUITES_SCHEMA)


# One planted defect for each check, as changes of a complete table of two hourly windows.
DEFECTS = {
    "missing": lambda rows: rows[1:],
    "unexpected": lambda rows: [*rows, result(0, "match")],
    "repeated": lambda rows: [*rows, rows[0]],
    "times": lambda rows: [rows[0] | {"created_at": rows[0]["test_set_to"]}, *rows[1:]],
    "payload": lambda rows: [rows[0] | {"eval_json": rows[0]["eval_json"] + "}"}, *rows[1:]],
    "winner": lambda rows: [result(0, TYPES[0], ["a", "b"], winner="b"), *rows[1:]],
    "scores": lambda rows: [result(0, TYPES[0], [entry("a", avg=5.0)]), *rows[1:]],
}


@pytest.mark.parametrize("planted", [None, *DEFECTS])
def test_each_check_finds_its_defect_in_the_stored_table(spark, settings, tmp_path, planted):
    rows = [result(w, kind) for w in range(2) for kind in TYPES]
    store.append_evals(staged(spark, DEFECTS[planted](rows) if planted else rows), f"{tmp_path}/t")
    stored = store.read_evals(spark, f"{tmp_path}/t").withColumn("profile", F.lit("current"))
    got = validation.validate_stored(stored, suites(spark, 2, (1, 2)), {"current": settings["current"]})
    found = {(r["suite_id"], r["check"]): r["violations"] for r in got.collect()}
    assert len(found) == 14 and found.pop((2, "missing")) == 8
    assert {k for k, n in found.items() if n} == ({(1, planted)} if planted else set())


def test_rebuilt_tables_hold_the_chosen_windows_and_no_old_row(spark):
    folder, names = data_dir("sf0.001"), {"current_table": "rebuilt_current", "challenge_table": "rebuilt_challenge"}
    first = jobs.rebuild_sample_tables(spark, folder, seed=1, periods=9, **names).drop("id").collect()
    got = jobs.rebuild_sample_tables(spark, folder, seed=2, start="2026-02-01 06:00:00", periods=3, **names)
    n_suites = spark.read.parquet(f"{folder}/eval_suites.parquet").count()
    for profile, hours in (("current", 1), ("challenge", 6)):
        rows = got.where(F.col("profile") == profile)
        assert rows.count() == n_suites * 3 * 4 == rows.select("id").distinct().count()
        starts = sorted(r[0] for r in rows.select("test_set_from").distinct().collect())
        assert starts == [datetime(2026, 2, 1, 6) + timedelta(hours=hours * k) for k in range(3)]
        assert spark.table(f"rebuilt_{profile}").count() == rows.count()
    assert not set(map(str, first)) & set(map(str, got.drop("id").collect()))
    for name in names.values():
        spark.sql(f"DROP TABLE {name}")


def test_history_is_the_same_for_any_order_of_deliveries(spark, tmp_path):
    rows = [
        result(0, names=["a"], batch=1), result(0, names=["b"], batch=5), result(0, names=["b"], batch=7),
        result(0, batch=9, eval_json="{"), result(1, batch=5), result(40, names=["c"], batch=2),
    ]
    at_once = history.record_versions(staged(spark, rows + rows, "current"), f"{tmp_path}/a")
    for batch in (7, 2, 9, 5, 1, 5):
        bit = history.record_versions(staged(spark, [r for r in rows if r["batch_id"] == batch], "current"), f"{tmp_path}/b")
    assert sorted(map(str, at_once.collect())) == sorted(map(str, bit.collect()))
    first = at_once.where(F.col("test_set_from") == F.lit(START)).orderBy("version").collect()
    assert [(r["batch_id"], r["win_model"], r["winner_changed"]) for r in first] == [
        (1, "a", False), (5, "b", True), (7, "b", False), (9, None, True)
    ]
    assert [r["valid_to"] for r in first] == [r["valid_from"] for r in first[1:]] + [None]


def test_history_shows_what_was_known_at_a_time(spark, tmp_path):
    at = START + timedelta(days=3)
    rows = [result(0, names=["a"], batch=1), result(0, names=["b"], batch=2, created_at=at)]
    versions = history.record_versions(staged(spark, rows, "current"), f"{tmp_path}/h")
    known = lambda when: [r["win_model"] for r in history.valid_at(versions, F.lit(when)).collect()]
    assert known(START) == [] and known(at - timedelta(seconds=1)) == ["a"] and known(at) == ["b"]


def score(i, model, value, hour, kind="MATCH"):
    at = START + timedelta(hours=hour)
    return (i, 1, i, kind, model, "judge", value, 20 + i, at, at, None)


def test_backfill_appends_only_what_has_scores(spark, settings, tmp_path):
    rows = [result(0, kind, ["a", "b"], hours=6) for kind in TYPES[1:]] + [result(1, "MATCH", hours=6, eval_json="{}}")]
    scores = [score(1, "b", 5, 1, "EXTRACT"), score(2, "b", 4, 5, "EXTRACT"), score(3, "a", 5, 6), score(4, "c", 1, 7), score(5, "c", 9, 7)]
    scores += [scores[0], score(6, "a", 3, 1)]  # a copy, and a score of a result that is there
    got = backfill.backfill_results(
        staged(spark, rows), spark.createDataFrame(scores, SCORES_SCHEMA), suites(spark, 12), settings["challenge"], f"{tmp_path}/t"
    )
    found = {(r["test_set_from"].hour, r["type"]): (r["test_set_size"], r["win_model"], len(r["eval"])) for r in got.collect()}
    assert found == {
        (0, "EXTRACT"): (2, "b", 1), (6, "MATCH"): (2, "a", 2), (6, "EXTRACT"): (0, None, 0),
        (6, "COMPARE"): (0, None, 0), (6, "SUMMARY"): (0, None, 0),
    }
    table = store.read_evals(spark, f"{tmp_path}/t")
    assert {(r["test_set_from"].hour, r["type"]) for r in table.collect()} == {(0, "EXTRACT"), (6, "MATCH")}


def test_switching_is_advised_for_a_majority_of_shared_results(spark):
    pool = F.array(*map(F.lit, "abcd"))
    use = staged(spark, [result(0, names=["b"]), result(1, names=["a"]), result(2, names=["not in the pool"])])

    def advice(*lists):
        rows = staged(spark, [result(w, names=names, hours=6) for w, names in enumerate(lists)])
        r = decisions.recommend_model_switch(use, rows, pool).first()
        return r["in_use"], r["candidate"], r["windows"], r["ahead"], r["advised"]

    assert advice(["b", "a"], ["a", "b"], ["c", "a"], ["d", "b"]) == ("a", "c", 1, 1, True)
    assert advice(["b", "a"], ["a", "b"]) == ("a", "b", 2, 1, False)
    assert advice(["c", "b", "a"], ["b", "c", "a"]) == ("a", "b", 2, 2, True)  # a tie goes to the first name
    assert advice(["b", "c"], ["a"]) == ("a", None, 0, 0, False)
    # The second entry of a repeated name doesn't count.
    assert advice([entry("b", 3.0), entry("a", 4.0), entry("b", 5.0)]) == ("a", "b", 1, 0, False)


def test_backtest_scores_the_earlier_winner_in_the_present_window(spark):
    use = staged(spark, [result(6 * w, names=["a"]) for w in range(5)])
    rows = [
        result(0, names=["b", "a"], hours=6),
        result(1, names=["a", "b"], hours=6),  # b was picked: worse
        result(3, names=["b", "a"], hours=6),  # a was picked after a gap: equal
        result(4, names=["c", "a"], hours=6),  # b was picked, but isn't listed
    ]
    r = decisions.backtest_winner_switching(use, staged(spark, rows)).first()
    assert (r["windows"], r["better"], r["worse"]) == (2, 0, 1)
    assert r["pick_avg"] == pytest.approx((3.9 + 3.9) / 2) and r["in_use_avg"] == pytest.approx((4.0 + 3.9) / 2)


def test_audit_counts_both_sides(spark):
    published = staged(spark, [result(0, names=[entry("a", 4.5), "b", entry("a", 1.0)])], "current")
    scores = spark.createDataFrame([score(1, "a", 4, 0), score(2, "c", 4, 0), score(3, "a", 4, 1)], SCORES_SCHEMA)
    got = {r["profile"]: tuple(r)[2:] for r in audit.audit_results(published, scores).collect()}
    assert got == {"current": (1, 1, 2, 0.5), "challenge": (0, 0, 2, None)}
