"""Restate challenge results whose judge scores arrived too late for publication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timegrid import add_minutes, grid_start
from ..operators.rollup import GROUP, as_staged_rows, results_from_statistics, sums_by, window_statistics
from ..operators.scores import counted_scores
from . import write_and_read
from .store import append_evals

RESULT = ["suite_id", "test_set_from", "type"]


def restate_late_results(
    scores: DataFrame, eval_model: str, table: str, window_minutes: int = 360, lag_minutes: int = 30, batch_id: int = 0,
) -> DataFrame:
    """Appends a restated row for every result with late scores, and returns what changed.

    A result is published ``lag_minutes`` after its window ends, from the scores that have arrived by then.
    Scores are summed per model once, on-time and late ones apart; both winners come from these sums.
    Results without late scores are neither appended nor returned.
    """
    rows = counted_scores(scores, "suite_id", "type", "model_name", "task_duration_sec", "scored_at", "ingested_at")
    start = grid_start(F.col("scored_at"), window_minutes)
    late = F.col("ingested_at") > add_minutes(start, window_minutes + lag_minutes)
    sums = sums_by(rows.withColumn("test_set_from", start).withColumn("late", late), [*GROUP, "late"], first=True)
    counts = sums.groupBy(*RESULT).agg(
        F.sum(F.when(F.col("late"), 0).otherwise(F.col("n"))).alias("on_time_scores"),
        F.sum(F.when(F.col("late"), F.col("n")).otherwise(0)).alias("late_scores"),
    ).where("late_scores > 0")
    affected = write_and_read(sums.join(counts, RESULT), "late-results")

    def results(of: DataFrame) -> DataFrame:
        stats = window_statistics(sums_by(of, GROUP, first=False), "challenge", window_minutes)
        return results_from_statistics(stats, eval_model, lag_minutes)

    restated = write_and_read(results(affected), "restated")
    append_evals(as_staged_rows(restated, batch_id), table)
    published = results(affected.where("not late")).select(*RESULT, F.col("win_model").alias("published_winner"))
    return (
        affected.select(*RESULT, "on_time_scores", "late_scores").distinct().join(published, RESULT, "left")
        .join(restated.select(*RESULT, F.col("win_model").alias("restated_winner")), RESULT)
        .withColumn("winner_changed", ~F.col("published_winner").eqNullSafe(F.col("restated_winner")))
    )
