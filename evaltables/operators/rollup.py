"""Roll raw judge scores up into per-model window statistics and result rows.

Scores count once per score_id and only on the 1-5 scale. Hourly statistics are aggregated from
the raw rows in one pass, with map-side partial aggregation of ``n``, ``sum``, ``sum of squares``,
``min``, ``max`` and the longest duration; six-hour statistics are rolled up from the hourly ones,
since both grids start at the same origin and every six-hour window is six whole hourly windows.
Means and spreads are then rounded half up to two decimals from the exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import EVAL_DDL, build_payload, parse_payload
from ..functions.ranking import select_winner
from ..functions.rounding import mean_half_up_2, std_half_up_2
from ..functions.timegrid import add_minutes, grid_start
from .scores import counted_scores

GROUP = ["suite_id", "test_set_from", "type", "model_name"]
PROFILE_WIDTHS = (("current", 60), ("challenge", 360))


def sums_by(df: DataFrame, keys: list[str], first: bool) -> DataFrame:
    """Sums per key, of score rows (``first``) or of sums made earlier."""
    if first:
        return df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.sum("score").alias("s"),
            F.sum(F.col("score").cast("long") * F.col("score")).alias("ss"),
            F.min("score").alias("lo"), F.max("score").alias("hi"),
            F.max("task_duration_sec").alias("dur"),
        )
    return df.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"),
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("dur").alias("dur"),
    )


def window_statistics(sums: DataFrame, profile: str, width: int) -> DataFrame:
    """Rounded statistics of each window from its sums."""
    return sums.select(
        F.lit(profile).alias("profile"), "suite_id", "test_set_from",
        add_minutes(F.col("test_set_from"), width).alias("test_set_to"), "type", "model_name",
        F.col("n").cast("long").alias("n"),
        mean_half_up_2(F.col("n"), F.col("s")).alias("avg"),
        F.col("lo").cast("double").alias("min"), F.col("hi").cast("double").alias("max"),
        std_half_up_2(F.col("n"), F.col("s"), F.col("ss")).alias("std"),
        F.col("dur").cast("int").alias("task_duration_sec"),
    )


def window_sums(scores: DataFrame, width_minutes: int = 60) -> DataFrame:
    """Mergeable sums per (suite, window, type, model) for counted scores."""
    rows = counted_scores(scores, "suite_id", "type", "model_name", "task_duration_sec", "scored_at")
    rows = rows.withColumn("test_set_from", grid_start(F.col("scored_at"), width_minutes))
    return sums_by(rows, GROUP, first=True)


def score_rollup(scores: DataFrame) -> DataFrame:
    """Hourly ('current') and six-hourly ('challenge') statistics per suite, type and model."""
    hourly = window_sums(scores, 60)
    six = sums_by(hourly.withColumn("test_set_from", grid_start(F.col("test_set_from"), 360)), GROUP, first=False)
    return window_statistics(hourly, "current", 60).unionByName(window_statistics(six, "challenge", 360))


def challenge_rollup(scores: DataFrame) -> DataFrame:
    """Six-hour statistics only (the 'challenge' rows of :func:`score_rollup`)."""
    return window_statistics(window_sums(scores, 360), "challenge", 360)


def windowed_winners(scores: DataFrame) -> DataFrame:
    """The winning model of each six-hour window, suite and type, judged from raw scores.

    Order: higher avg, lower std, lower duration (null last), then smaller model name. A window
    has one row per model, so the per-window ranking is small.
    """
    stats = challenge_rollup(scores)
    w = Window.partitionBy("suite_id", "test_set_from", "type").orderBy(
        F.col("avg").desc(), F.col("std").asc(), F.col("task_duration_sec").asc_nulls_last(), F.col("model_name")
    )
    return (
        stats.withColumn("rk", F.row_number().over(w))
        .where("rk = 1")
        .select("suite_id", "type", "test_set_from", F.col("model_name").alias("win_model"), "avg", "std", "task_duration_sec")
    )


def results_from_statistics(stats: DataFrame, eval_model: str, lag_minutes: int = 30) -> DataFrame:
    """Result rows built from per-model window statistics: entries ordered by model name, rule winner.

    Each window's entry list holds one element per model with scores in it, so it is bounded by the
    number of models, not by the number of scores.
    """
    entry = F.struct(
        "model_name", "avg", "min", "max", "std", "task_duration_sec"
    )
    rows = stats.groupBy("suite_id", "test_set_from", "type").agg(
        F.first("test_set_to").alias("test_set_to"),
        F.sum("n").cast("int").alias("test_set_size"),
        F.array_sort(F.collect_list(entry)).cast(EVAL_DDL).alias("eval"),
    )
    return rows.select(
        "suite_id", "type", F.lit(eval_model).alias("eval_model"), "test_set_from", "test_set_to", "test_set_size",
        add_minutes(F.col("test_set_to"), lag_minutes).alias("created_at"),
        select_winner(F.col("eval")).alias("win_model"), "eval",
    )


def challenge_results_from_scores(scores: DataFrame, eval_model: str, lag_minutes: int = 30) -> DataFrame:
    """Challenge result rows built from all raw scores."""
    return results_from_statistics(challenge_rollup(scores), eval_model, lag_minutes)


def as_staged_rows(results: DataFrame, batch_id: int) -> DataFrame:
    """Serializes built result rows into the staged row shape, payload as JSON text.

    ``batch_id`` is the delivery id stamped on every row, as a staged table expects.
    """
    payload = build_payload(F.col("win_model"), F.col("eval"))
    return results.select(
        F.lit(batch_id).cast("long").alias("batch_id"), "suite_id", "type", "eval_model", "test_set_from",
        "test_set_to", "test_set_size", payload.alias("eval_json"), "created_at",
    )


def results_from_staged(staged: DataFrame) -> DataFrame:
    """Staged-shape challenge rows back to the built columns, payload parsed from its JSON text."""
    parsed = parse_payload(staged)
    return parsed.select(
        "suite_id", "type", "eval_model", "test_set_from", "test_set_to", "test_set_size", "created_at",
        F.col("payload.win_model").alias("win_model"), F.col("payload.eval").alias("eval"),
    )
