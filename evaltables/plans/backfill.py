"""Find challenge results that are missing or unreadable and build them from the raw judge scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import EVAL_DDL
from ..functions.timegrid import MICROS_PER_MINUTE
from ..operators.profiles import ProfileSettings
from ..operators.results import latest_rows
from ..operators.rollup import GROUP, as_staged_rows, results_from_statistics, sums_by, window_statistics
from ..operators.scores import counted_scores
from ..operators.validation import expected_results
from . import write_and_read
from .store import append_evals

RESULT = ["suite_id", "test_set_from", "type"]


def missing_results(challenge: DataFrame, suites: DataFrame, s: ProfileSettings) -> DataFrame:
    """The expected results whose latest delivery is absent or has no valid payload."""
    expected = expected_results(suites, {s.profile: s}).select(*RESULT)
    return expected.join(latest_rows(challenge).select(*RESULT), RESULT, "left_anti")


def _scores_of(gaps: DataFrame, scores: DataFrame, suites: DataFrame, s: ProfileSettings) -> DataFrame:
    """The counted scores that belong to the gaps, with the start of their window.

    Windows are counted from the suite's own start. Scores of other windows leave before anything is
    grouped, and the first and last gap bound the part of the score table that is read.
    """
    width = s.window_minutes * MICROS_PER_MINUTE
    first, last = gaps.agg(F.min("test_set_from"), F.max(F.unix_micros("test_set_from") + width)).first()
    span = F.lit(False) if first is None else (F.col("scored_at") >= F.lit(first)) & (F.col("scored_at") < F.timestamp_micros(F.lit(last)))
    rows = counted_scores(scores.where(span), "suite_id", "type", "model_name", "task_duration_sec", "scored_at")
    at, begin = F.unix_micros("scored_at"), F.unix_micros("active_from")
    placed = rows.join(suites.select("suite_id", "active_from"), "suite_id").withColumn(
        "test_set_from", F.timestamp_micros(at - F.pmod(at - begin, F.lit(width)))
    )
    return placed.join(gaps, RESULT, "left_semi")


def backfill_results(
    challenge: DataFrame, scores: DataFrame, suites: DataFrame, s: ProfileSettings, table: str, batch_id: int = 0,
) -> DataFrame:
    """Appends what the scores give for missing results to the results table and returns every gap.

    A gap without scores is returned with size 0 and no entries, and is not appended.
    """
    gaps = write_and_read(missing_results(challenge, suites, s), "result-gaps")
    sums = sums_by(_scores_of(gaps, scores, suites, s), GROUP, first=True)
    stats = window_statistics(sums, s.profile, s.window_minutes)
    built = write_and_read(results_from_statistics(stats, s.eval_model, s.lag_minutes), "backfilled")
    append_evals(as_staged_rows(built, batch_id), table)
    return gaps.join(built, RESULT, "left").select(
        *RESULT, F.coalesce("test_set_size", F.lit(0)).alias("test_set_size"), "win_model",
        F.coalesce("eval", F.array().cast(EVAL_DDL)).alias("eval"),
    )
