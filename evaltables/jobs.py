"""Ready-to-run jobs: one function per query, each taking ``(spark, folder)`` and, for some, options.

``folder`` holds the input tables as ``<folder>/<table>.parquet``. Each job reads what it needs
with declared schemas and returns a lazy DataFrame; the caller picks the action. Jobs that write
tables put them under :func:`evaltables.session.output_root`.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import plans
from .functions.payload import entries, parse_payload, stored_winner
from .operators import (
    audit, checks, comparison, decisions, generate, learning, ratings, reports, results, rollup, scores, shifts, validation,
)
from .operators.profiles import load_settings
from .plans import backfill, history, load, merge, quarantine, refresh, restate, samples, store
from .session import configure, fresh_location, output_root
from .sources import (
    PROFILES,
    TableFolder,
    read_pool,
    read_profiles,
    read_scores,
    read_staged,
    read_staged_both,
    read_suites,
)


class Inputs:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = TableFolder(folder)
        self._settings = None

    def staged(self) -> DataFrame:
        return read_staged_both(self.spark, self.folder)

    def current(self) -> DataFrame:
        return read_staged(self.spark, self.folder.staged("current"))

    def challenge(self) -> DataFrame:
        return read_staged(self.spark, self.folder.staged("challenge"))

    def scores(self) -> DataFrame:
        return read_scores(self.spark, self.folder.path("judge_scores"))

    def suites(self) -> DataFrame:
        return read_suites(self.spark, self.folder.path("eval_suites"))

    def pool(self) -> DataFrame:
        return read_pool(self.spark, self.folder.path("model_pool"))

    def profiles(self) -> DataFrame:
        return read_profiles(self.spark, self.folder.path("eval_profiles"))

    def settings(self):
        if self._settings is None:
            self._settings = load_settings(self.profiles())
        return self._settings


# --- reports over the staged tables -------------------------------------------------------


def row_count(spark, folder):
    """Rows per profile, all rows counted; a profile with an empty table reports 0."""
    return reports.row_count(Inputs(spark, folder).staged())


def type_counts(spark, folder):
    """Rows per profile and exact stored type value."""
    return reports.type_counts(Inputs(spark, folder).staged())


def window_counts(spark, folder):
    """Rows per profile, suite and window start, every window present reported."""
    return reports.window_counts(Inputs(spark, folder).staged())


def distinct_windows(spark, folder):
    """Exact number of distinct window starts per profile and suite."""
    return reports.distinct_windows(Inputs(spark, folder).staged())


def size_stats(spark, folder):
    """Mean, smallest and largest test-set size per profile and stored type."""
    return reports.size_stats(Inputs(spark, folder).staged())


def daily_counts(spark, folder):
    """Rows per profile and UTC date of the window start."""
    return reports.daily_counts(Inputs(spark, folder).staged())


def window_type_listing(spark, folder, n: int = 20):
    """First ``n`` rows per profile by window start, type (code point order), suite and batch."""
    return reports.window_type_listing(Inputs(spark, folder).staged(), n)


def preview(spark, folder, n: int = 3):
    """Any ``n`` complete rows per profile. A plain limit per profile: no sort, no full scan."""
    return reports.preview(Inputs(spark, folder).staged(), n)


def time_gaps(spark, folder):
    """Window length in hours and creation delay in minutes, fractional, for every row."""
    return reports.time_gaps(Inputs(spark, folder).staged())


def window_hours(spark, folder):
    """Window length in whole hours, truncated toward zero, for every row."""
    return reports.window_hours(Inputs(spark, folder).staged())


def window_lookup(spark, folder, ts: str = "2025-12-15 00:00:00"):
    """Every row whose window starts exactly at ``ts`` (UTC), ordered by profile, suite and type."""
    return reports.window_lookup(Inputs(spark, folder).staged(), datetime.fromisoformat(ts))


def duplicate_results(spark, folder):
    """Result keys delivered more than once: rows, batches, distinct payload texts, creation span."""
    return reports.duplicate_results(Inputs(spark, folder).staged())


def late_results(spark, folder):
    """Rows created more than the profile's lag after their window closed, copies collapsed."""
    i = Inputs(spark, folder)
    return reports.late_results(i.staged(), i.settings())


def delivery_sla(spark, folder):
    """Per profile, suite and day: deliveries, how many arrived within the lag, and the worst delay."""
    i = Inputs(spark, folder)
    return reports.delivery_sla(i.staged(), i.settings())


# --- data-quality checks ----------------------------------------------------------------------


def check_row_count(spark, folder):
    """Suites whose staged row count differs from windows x task types, per profile."""
    i = Inputs(spark, folder)
    return checks.check_row_count(i.staged(), i.suites(), i.settings())


def check_type_balance(spark, folder):
    """Per profile, suite and type value: rows differ from the expected one per window."""
    i = Inputs(spark, folder)
    return checks.check_type_balance(i.staged(), i.suites(), i.settings())


def check_window_complete(spark, folder):
    """Windows that miss a task type, repeat one, or hold an unknown type value."""
    i = Inputs(spark, folder)
    return checks.check_window_complete(i.staged(), i.settings())


def check_cadence(spark, folder):
    """Expected window starts that are missing, and present starts that are off the grid or range."""
    i = Inputs(spark, folder)
    return checks.check_cadence(i.staged(), i.suites(), i.settings())


def check_time_order(spark, folder):
    """Every staged row breaking the time order, width or creation lag, repeats included."""
    i = Inputs(spark, folder)
    return checks.check_time_order(i.staged(), i.settings())


def check_current_winner(spark, folder):
    """Current rows whose win_model is not exactly the single entry's name."""
    return checks.check_current_winner(Inputs(spark, folder).current())


def check_challenge_winner(spark, folder):
    """Challenge rows whose win_model is absent from the list or differs from the rule's pick."""
    return checks.check_challenge_winner(Inputs(spark, folder).challenge())


def check_score_bounds(spark, folder, strict: bool = False):
    """Every payload entry outside ``score_min <= min <= avg <= max <= score_max`` or with std < 0.

    With ``strict``, an average equal to the minimum or maximum is reported too.
    """
    i = Inputs(spark, folder)
    return checks.check_score_bounds(i.staged(), i.settings(), strict)


def check_domains(spark, folder):
    """One row per staged row and broken domain rule."""
    i = Inputs(spark, folder)
    return checks.check_domains(i.staged(), i.settings(), i.pool())


def table_summary(spark, folder):
    """One line per profile: size, coverage, entry counts and violation totals, in one pass."""
    i = Inputs(spark, folder)
    return checks.table_summary(i.staged(), i.settings(), i.pool())


# --- analyses over result payloads -------------------------------------------------------------


def flatten_payload(spark, folder):
    """One row per payload entry, with the row's identity and stored winner."""
    return results.flatten_payload(Inputs(spark, folder).staged())


def recompute_winners(spark, folder):
    """Every row with a parsed, non-empty list: the rule's winner and whether the stored one agrees."""
    return results.recompute_winners(Inputs(spark, folder).staged())


def model_win_counts(spark, folder):
    """Wins per type and stored winner over the latest challenge results."""
    return results.model_win_counts(Inputs(spark, folder).challenge())


def model_win_rate(spark, folder):
    """Per model: latest challenge results it took part in, how many it won, and the rate."""
    return results.model_win_rate(Inputs(spark, folder).challenge())


def head_to_head(spark, folder):
    """Pairwise record: results shared by two models and how often each ranked ahead."""
    return results.head_to_head(Inputs(spark, folder).challenge())


def runner_up_margin(spark, folder):
    """Rule winner, runner-up and the gap between their averages, per latest challenge result."""
    return results.runner_up_margin(Inputs(spark, folder).challenge())


def close_calls(spark, folder):
    """Which level of the rule separated the first two ranked entries of each latest result."""
    return results.close_calls(Inputs(spark, folder).challenge())


def winner_changes(spark, folder):
    """Windows where a series' stored winner differs from its previous window's."""
    return results.winner_changes(Inputs(spark, folder).challenge())


def winner_streaks(spark, folder):
    """Maximal runs of consecutive windows won by one model, per series (gaps do not break runs)."""
    return results.winner_streaks(Inputs(spark, folder).challenge())


def model_daily_trend(spark, folder):
    """Daily mean ``avg`` per profile, type and model over every entry of the latest results."""
    return results.model_daily_trend(Inputs(spark, folder).staged())


def rolling_model_avg(spark, folder):
    """Trailing 24-hour mean score of the model in use, per suite and type, at every window."""
    return results.rolling_model_avg(Inputs(spark, folder).current())


def in_use_model_history(spark, folder):
    """Per suite and model in use: first and last window, distinct windows and result rows."""
    return results.in_use_model_history(Inputs(spark, folder).current())


def model_switch_impact(spark, folder):
    """For every change of the model in use in a (suite, type) series, mean scores before and after."""
    return results.model_switch_impact(Inputs(spark, folder).current())


def model_pool_coverage(spark, folder):
    """Per pool model: latest challenge results listing it, their suites and types, and its span."""
    i = Inputs(spark, folder)
    return results.model_pool_coverage(i.challenge(), i.pool())


def type_leaderboard(spark, folder):
    """Models ranked per type by mean ``avg`` over every entry of the latest challenge results."""
    return results.type_leaderboard(Inputs(spark, folder).challenge())


def current_vs_challenge(spark, folder):
    """Per latest challenge result: the models in use during its window and whether a challenger won."""
    return results.current_vs_challenge(Inputs(spark, folder).staged())


def recommend_model_switch(spark, folder):
    """Per suite and task type: the best other model, and whether to switch to it from the one in use."""
    i = Inputs(spark, folder)
    return decisions.recommend_model_switch(i.current(), i.challenge(), checks.pool_names(i.pool()))


def backtest_winner_switching(spark, folder):
    """Per suite and task type: how always using the previous window's winner would have scored."""
    i = Inputs(spark, folder)
    return decisions.backtest_winner_switching(i.current(), i.challenge())


def audit_results_against_scores(spark, folder):
    """Per profile and suite: published entries with and without scores, and how far the averages differ."""
    i = Inputs(spark, folder)
    return audit.audit_results(i.staged(), i.scores())


def find_score_shifts(spark, folder):
    """Per suite, type and model in use: when its score level most clearly shifted, and by how much."""
    return shifts.find_score_shifts(Inputs(spark, folder).current())


def score_anomalies(spark, folder):
    """Current results more than 3 deviations from the model's mean over the previous 7 days."""
    return results.score_anomalies(Inputs(spark, folder).current())


def owner_summary(spark, folder):
    """Per owner: suites, staged rows of each profile and rows with a bad payload."""
    i = Inputs(spark, folder)
    return results.owner_summary(i.suites(), i.staged())


def suite_activity(spark, folder):
    """Per suite: span of delivered windows, staged rows per profile, distinct and late judge scores."""
    i = Inputs(spark, folder)
    return results.suite_activity(i.suites(), i.staged(), i.scores())


# --- raw judge scores ---------------------------------------------------------------------------


def dedupe_scores(spark, folder):
    """Writes the judge scores with re-delivered copies removed and returns the written table."""
    return plans.write_and_read(scores.dedupe_scores(Inputs(spark, folder).scores()), "clean_scores")


def invalid_scores(spark, folder):
    """Writes every distinct score breaking a rule, with its reasons, to a quarantine table and returns it."""
    i = Inputs(spark, folder)
    bad = scores.invalid_scores(i.scores(), i.settings(), checks.pool_names(i.pool()))
    return plans.write_and_read(bad, "score_quarantine")


def score_distribution(spark, folder):
    """Histogram: distinct scores per model, type and non-null score value."""
    return scores.score_distribution(Inputs(spark, folder).scores())


def model_score_summary(spark, folder):
    """Count, exact mean, sample spread, extremes and mean duration per model and type."""
    return scores.model_score_summary(Inputs(spark, folder).scores())


def judge_agreement(spark, folder):
    """Per pair of judges: shared cells, exact agreements and mean absolute difference."""
    return scores.judge_agreement(Inputs(spark, folder).scores())


def judge_bias(spark, folder):
    """Per judge and model: mean of (judge's cell value - mean of the other judges' values)."""
    return scores.judge_bias(Inputs(spark, folder).scores())


def paired_model_comparison(spark, folder):
    """Per type and pair of models: their difference on items that the same judge scored for both."""
    return comparison.paired_model_comparison(Inputs(spark, folder).scores())


def judge_drift(spark, folder):
    """Per judge and week: counted scores, their mean, and the bias against other judges."""
    return scores.judge_drift(Inputs(spark, folder).scores())


def hardest_items(spark, folder, top: int = 10, min_scores: int = 3):
    """Per suite, the ``top`` items with the lowest mean score among items with enough scores."""
    return scores.hardest_items(Inputs(spark, folder).scores(), top, min_scores)


def late_scores(spark, folder):
    """Per suite and UTC day of scoring: scores, late arrivals and the worst delay in hours."""
    return scores.late_scores(Inputs(spark, folder).scores())


def duration_percentiles(spark, folder):
    """Approximate p50, p90 and p99 task duration per model, plus the exact count."""
    return scores.duration_percentiles(Inputs(spark, folder).scores())


def approx_distinct_items(spark, folder):
    """Approximate distinct items per suite and model with mergeable HLL sketches."""
    return scores.approx_distinct_items(Inputs(spark, folder).scores())


def sample_scores_for_audit(spark, folder, seed: int = 42, rate: float = 0.01):
    """A repeatable Bernoulli sample of distinct scores: the choice depends only on seed and score_id."""
    return scores.sample_scores_for_audit(Inputs(spark, folder).scores(), seed, rate)


def score_rollup(spark, folder):
    """Hourly ('current') and six-hourly ('challenge') statistics per suite, type and model."""
    return rollup.score_rollup(Inputs(spark, folder).scores())


def windowed_winners(spark, folder):
    """The winning model of each six-hour window, suite and type, judged from raw scores."""
    return rollup.windowed_winners(Inputs(spark, folder).scores())


def challenge_results_from_scores(spark, folder):
    """Challenge result rows (payload and rule winner) built from raw judge scores."""
    i = Inputs(spark, folder)
    s = i.settings()["challenge"]
    built = rollup.challenge_results_from_scores(i.scores(), s.eval_model, s.lag_minutes)
    # Written in the staged row shape (payload as JSON text), ready to append; returned as read back.
    location = fresh_location(spark, "challenge_results_from_scores")
    rollup.as_staged_rows(built, batch_id=0).write.parquet(location)
    return rollup.results_from_staged(read_staged(spark, location))


# --- loads, merges, quarantine and generated tables ---------------------------------------------


def _tables(spark, folder: str) -> str:
    """Output folder for tables derived from ``folder``: reruns on the same input reuse it."""
    digest = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{digest}"


def load_current_results(spark, folder, table: str = ""):
    """Appends every staged current row to the results table in folder ``table``; returns the appended rows."""
    i = Inputs(spark, folder)
    _, appended = load.load_results(i.current(), table or f"{_tables(spark, folder)}/current_results")
    return appended


def load_challenge_results(spark, folder, table: str = ""):
    """Appends every staged challenge row to the results table in folder ``table``; returns the appended rows."""
    i = Inputs(spark, folder)
    _, appended = load.load_results(i.challenge(), table or f"{_tables(spark, folder)}/challenge_results")
    return appended


def resume_result_load(spark, folder):
    """Restartable load of both profiles' batches, each committed once; returns the loaded content."""
    i = Inputs(spark, folder)
    root = f"{_tables(spark, folder)}/resumable"
    parts = []
    for profile in PROFILES:
        location = f"{root}/{profile}"
        rows = i.staged().where(F.col("profile") == profile).drop("profile")
        load.resume_load(rows, profile, location, f"{root}/_commits")
        parts.append(load.read_loaded(spark, location).select(F.lit(profile).alias("profile"), "*"))
    out = parts[0].unionByName(parts[1])
    return out.select(
        "profile", "batch_id", "suite_id", "type", "test_set_from", "test_set_to", "test_set_size",
        "created_at", "eval_model", "payload_ok",
    )


def merge_results(spark, folder):
    """Upserts both profiles' staged rows into keyed tables (latest batch wins); returns them."""
    i = Inputs(spark, folder)
    root = f"{_tables(spark, folder)}/keyed"
    parts = []
    for profile in PROFILES:
        rows = i.staged().where(F.col("profile") == profile).drop("profile")
        parts.append(merge.keyed_view(merge.merge_into(rows, f"{root}/{profile}"), profile))
    return parts[0].unionByName(parts[1])


def quarantine_bad_results(spark, folder):
    """Loads passing staged rows and returns the failing ones with the rules they break."""
    i = Inputs(spark, folder)
    root = fresh_location(spark, "validated")
    targets = {p: f"{root}/{p}_results" for p in PROFILES}
    return quarantine.quarantine(i.staged(), i.settings(), i.pool(), targets, f"{root}/quarantine")


def daily_refresh(spark, folder):
    """Loads new batches once, upserts them, checks the merged rows; one line of counts per profile."""
    i = Inputs(spark, folder)
    where = refresh.RefreshLocations(f"{_tables(spark, folder)}/refresh")
    return refresh.daily_refresh(i.staged(), i.settings(), i.pool(), where)


def validate_results_tables(spark, folder):
    """Loads both profiles' staged rows into new results tables and checks what is stored, per suite."""
    i = Inputs(spark, folder)
    root, parts = fresh_location(spark, "stored-results"), []
    for profile in PROFILES:
        store.append_evals(i.staged().where(F.col("profile") == profile), f"{root}/{profile}")
        parts.append(store.read_evals(spark, f"{root}/{profile}").select(F.lit(profile).alias("profile"), "*"))
    return validation.validate_stored(parts[0].unionByName(parts[1]), i.suites(), i.settings())


def backfill_missing_results(spark, folder, table: str = ""):
    """Builds missing or unreadable challenge results from raw scores, appends them and returns every gap."""
    i = Inputs(spark, folder)
    table = table or fresh_location(spark, "challenge_results")
    return backfill.backfill_results(i.challenge(), i.scores(), i.suites(), i.settings()["challenge"], table)


def restate_late_results(spark, folder, table: str = ""):
    """Appends restated rows for results with late scores and returns where the winner changed."""
    i = Inputs(spark, folder)
    s = i.settings()["challenge"]
    return restate.restate_late_results(
        i.scores(), s.eval_model, table or fresh_location(spark, "challenge_results"), s.window_minutes, s.lag_minutes
    )


def result_version_history(spark, folder):
    """Adds all deliveries to the version history and returns it: each version with its period of validity."""
    location = f"{_tables(spark, folder)}/result_history"
    return history.record_versions(Inputs(spark, folder).staged(), location).drop("window_date")


def rebuild_sample_tables(
    spark, folder, seed: int = 42, start: str = "2025-12-15 00:00:00", periods: int = 125,
    current_table: str = "sample_current_results", challenge_table: str = "sample_challenge_results",
):
    """Drops both sample results tables of the catalog, fills them anew and returns all their rows."""
    i = Inputs(spark, folder)
    tables = {"current": current_table, "challenge": challenge_table}
    names = checks.pool_name_list(i.pool())
    return samples.rebuild_sample_tables(i.suites(), i.settings(), names, tables, datetime.fromisoformat(start), periods, seed)


def _generated(spark, folder, profile: str, seed: int, table: str):
    i = Inputs(spark, folder)
    names = checks.pool_name_list(i.pool())
    rows = generate.generate_results(i.suites(), i.settings()[profile], names, seed)
    location = table or fresh_location(spark, f"generated_{profile}")  # a new table each run
    if store._exists(spark, location):
        raise ValueError(f"{location} exists; generated rows go to a new table")
    store.append_evals(generate.as_staged(rows), location)
    stored = parse_payload(store.read_evals(spark, location))
    return stored.select("*", entries().alias("eval"), stored_winner().alias("win_model"))


def generate_current_table(spark, folder, seed: int = 42, table: str = ""):
    """Writes a repeatable sample current-profile table to the new folder ``table`` and reads it back."""
    return generate.current_view(_generated(spark, folder, "current", seed, table))


def generate_challenge_table(spark, folder, seed: int = 42, table: str = ""):
    """Writes a repeatable sample challenge table with rule winners to the new folder ``table`` and reads it back."""
    return generate.challenge_view(_generated(spark, folder, "challenge", seed, table))


# --- ratings and models ---------------------------------------------------------------------


def elo_ratings(spark, folder):
    """Final Elo rating, results taken part in and pairs won, per model."""
    return ratings.elo_ratings(Inputs(spark, folder).challenge())


def bradley_terry_strengths(spark, folder):
    """Bradley-Terry strengths of the models in the largest strongly connected comparison set."""
    return ratings.bradley_terry_strengths(Inputs(spark, folder).challenge())


def score_model_regression(spark, folder):
    """Effects of model, judge and task type on raw scores from an additive least-squares fit."""
    i = Inputs(spark, folder)
    types = list(next(iter(i.settings().values())).task_types)
    return learning.score_model_regression(i.scores(), checks.pool_names(i.pool()), types)


def duration_model(spark, folder):
    """Predicts each held-out score's duration by its model's training median."""
    return learning.duration_model(Inputs(spark, folder).scores())


def winner_forecast(spark, folder):
    """Forecasts each held-out challenge window's winner from the series' earlier winners."""
    return learning.winner_forecast(Inputs(spark, folder).challenge())


def winner_forecast_accuracy(spark, folder):
    """Daily hits of the winner forecast per suite and task type, next to those of the previous winner."""
    return learning.forecast_accuracy(Inputs(spark, folder).challenge())


def judge_reliability_em(spark, folder):
    """Each judge's estimated confusion between true and given scores (Dawid-Skene EM)."""
    confusion, _ = learning.judge_reliability(Inputs(spark, folder).scores())
    return confusion


def judge_answer_truth(spark, folder):
    """Each answer's posterior over true scores and its most likely score (Dawid-Skene EM)."""
    _, answers = learning.judge_reliability(Inputs(spark, folder).scores())
    return answers


def suite_clustering(spark, folder):
    """Suites grouped by how their models score across task types (k-means)."""
    i = Inputs(spark, folder)
    models = checks.pool_name_list(i.pool())
    types = list(next(iter(i.settings().values())).task_types)
    return learning.suite_clustering(i.scores(), i.suites(), models, types)
