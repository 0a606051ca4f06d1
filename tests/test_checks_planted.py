"""Each data-quality check passes clean generated rows and catches a planted defect."""

import pytest
from pyspark.sql import functions as F

from evaltables.operators import checks, generate
from evaltables.operators.profiles import load_settings
from evaltables.sources import TableFolder, read_pool, read_profiles, read_suites

from .conftest import data_dir


@pytest.fixture(scope="module")
def clean(spark):
    folder = TableFolder(data_dir("sf0.01"))
    settings = load_settings(read_profiles(spark, folder.path("eval_profiles")))
    pool = read_pool(spark, folder.path("model_pool"))
    suites = read_suites(spark, folder.path("eval_suites"))
    names = sorted(r[0] for r in pool.select("model_name").collect())
    parts = []
    for profile in ("current", "challenge"):
        rows = generate.as_staged(generate.generate_results(suites, settings[profile], names, seed=3))
        rows = rows.withColumn("batch_id", F.lit(1 if profile == "current" else 2).cast("long"))
        parts.append(rows.select(F.lit(profile).alias("profile"), *rows.columns))
    staged = parts[0].unionByName(parts[1]).cache()
    return staged, settings, pool, suites


def _all_checks(staged, settings, pool, suites):
    return {
        "row_count": checks.check_row_count(staged, suites, settings),
        "type_balance": checks.check_type_balance(staged, suites, settings),
        "window_complete": checks.check_window_complete(staged, settings),
        "cadence": checks.check_cadence(staged, suites, settings),
        "time_order": checks.check_time_order(staged, settings),
        "current_winner": checks.check_current_winner(staged.where("profile = 'current'").drop("profile")),
        "challenge_winner": checks.check_challenge_winner(staged.where("profile = 'challenge'").drop("profile")),
        "score_bounds": checks.check_score_bounds(staged, settings),
        "domains": checks.check_domains(staged, settings, pool),
    }


def test_clean_generated_rows_pass_every_check(clean):
    staged, settings, pool, suites = clean
    found = {k: v.count() for k, v in _all_checks(staged, settings, pool, suites).items()}
    assert found == dict.fromkeys(found, 0)


def _replace_payload(df, where, payload):
    return df.withColumn("eval_json", F.when(F.expr(where), F.lit(payload)).otherwise(F.col("eval_json")))


DEFECTS = {
    "appended twice": (lambda s: s.unionByName(s), {"row_count", "type_balance", "window_complete"}),
    "one type removed": (lambda s: s.where("type <> 'MATCH'"), {"row_count", "type_balance", "window_complete"}),
    "relabelled type": (
        lambda s: s.withColumn("type", F.when((F.col("type") == "MATCH") & (F.col("test_set_size") % 7 == 0), "EXTRACT").otherwise(F.col("type"))),
        {"type_balance", "window_complete"},
    ),
    "window removed": (lambda s: s.where(F.hour("test_set_from") != 12), {"cadence"}),
    "created at window end": (lambda s: s.withColumn("created_at", F.col("test_set_to")), {"time_order"}),
    "wrong current winner": (
        lambda s: s.withColumn("eval_json", F.when(F.col("profile") == "current", F.regexp_replace("eval_json", '"win_model":"[^"]*"', '"win_model":"someone-else"')).otherwise(F.col("eval_json"))),
        {"current_winner"},
    ),
    "challenge winner not listed": (
        lambda s: s.withColumn("eval_json", F.when(F.col("profile") == "challenge", F.regexp_replace("eval_json", '"win_model":"[^"]*"', '"win_model":"orbit-9"')).otherwise(F.col("eval_json"))),
        {"challenge_winner"},
    ),
    "max above five": (lambda s: s.withColumn("eval_json", F.regexp_replace("eval_json", '"max":[0-9.]+', '"max":5.01')), {"score_bounds"}),
    "size out of range": (lambda s: s.withColumn("test_set_size", F.lit(4999)), {"domains"}),
    "trailing comma": (lambda s: s.withColumn("eval_json", F.regexp_replace("eval_json", r"\]\}$", ",]}")), {"domains"}),
}


@pytest.mark.parametrize("defect", sorted(DEFECTS))
def test_planted_defect_is_caught(clean, defect):
    staged, settings, pool, suites = clean
    plant, must_fire = DEFECTS[defect]
    found = {k: v.count() for k, v in _all_checks(plant(staged), settings, pool, suites).items()}
    assert all(found[k] > 0 for k in must_fire), found
