"""Physical plans: built-in expressions only, pushed-down filters, no shuffle where none is needed."""

import re

import pytest
from pyspark.sql import functions as F

from evaltables import jobs
from evaltables.operators import generate
from evaltables.operators.profiles import load_settings
from evaltables.sources import TableFolder, read_pool, read_profiles, read_suites

from .conftest import data_dir

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")

# Every job except the ones whose result is assembled on the driver from a small fitted model.
PLANNED = [
    "row_count", "type_counts", "window_counts", "distinct_windows", "size_stats", "daily_counts",
    "window_type_listing", "time_gaps", "window_hours", "window_lookup", "duplicate_results",
    "late_results", "check_row_count", "check_type_balance", "check_window_complete", "check_cadence",
    "check_time_order", "check_current_winner", "check_challenge_winner", "check_score_bounds",
    "check_domains", "table_summary", "flatten_payload", "recompute_winners", "model_win_counts",
    "model_win_rate", "head_to_head", "runner_up_margin", "close_calls", "winner_changes",
    "winner_streaks", "model_daily_trend", "rolling_model_avg", "in_use_model_history",
    "model_switch_impact", "type_leaderboard", "current_vs_challenge", "score_anomalies",
    "owner_summary", "suite_activity", "score_distribution", "model_score_summary", "judge_agreement",
    "judge_bias", "hardest_items", "late_scores", "duration_percentiles", "approx_distinct_items",
    "sample_scores_for_audit", "score_rollup", "windowed_winners", "challenge_results_from_scores",
    "duration_model", "winner_forecast", "delivery_sla", "judge_drift", "model_pool_coverage",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert not PYTHON_NODES.search(plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_window_lookup_pushes_its_filter(spark, sf001):
    plan = _plan(jobs.window_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(test_set_from), EqualTo(test_set_from" in plan


def test_score_jobs_push_the_score_range(spark, sf001):
    plan = _plan(jobs.windowed_winners(spark, sf001))
    assert "GreaterThanOrEqual(score,1)" in plan and "LessThanOrEqual(score,5)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(jobs.approx_distinct_items(spark, sf001))
    assert "ReadSchema: struct<suite_id:bigint,item_id:bigint,model_name:string>" in plan


def test_generation_is_spread_over_many_tasks(spark):
    folder = TableFolder(data_dir("sf0.01"))
    settings = load_settings(read_profiles(spark, folder.path("eval_profiles")))
    names = sorted(r[0] for r in read_pool(spark, folder.path("model_pool")).select("model_name").collect())
    rows = generate.generate_results(read_suites(spark, folder.path("eval_suites")), settings["challenge"], names)
    partitions = rows.groupBy(F.spark_partition_id()).count().count()
    assert partitions > 1


def test_results_table_scan_skips_by_type(spark, tmp_path):
    from evaltables.plans import store
    from evaltables.sources import read_staged

    location = str(tmp_path / "results")
    store.append_evals(read_staged(spark, TableFolder(data_dir("sf0.01")).staged("current")), location)
    plan = _plan(store.read_evals(spark, location).where(F.col("type") == "MATCH").select("id"))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,MATCH)]" in plan


@pytest.mark.parametrize("name", ["model_win_counts", "window_type_listing", "hardest_items"])
def test_top_k_runs_a_partial_group_limit_before_the_shuffle(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


@pytest.mark.parametrize("name", ["score_rollup", "model_score_summary", "duration_percentiles", "approx_distinct_items"])
def test_score_aggregates_combine_map_side(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert re.search(r"(Hash|ObjectHash|Sort)Aggregate\(keys=\[[^\]]*\], functions=\[partial_", plan)
