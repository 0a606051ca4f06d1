"""Validation of stored results tables: seven checks for each suite in one pass.

Stored rows and the expected (window, type) pairs are brought together in one aggregation by result
key, and its totals in one by suite. Both have partial aggregates before their shuffle, so a suite or a
key that holds a large share of all rows is spread over the tasks that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import entries, parse_payload, stored_winner
from ..functions.ranking import select_winner
from ..functions.timegrid import add_minutes
from .checks import _settings_frame
from .profiles import ProfileSettings, setting

CHECKS = ("missing", "unexpected", "repeated", "times", "payload", "winner", "scores")
KEY = ["profile", "suite_id", "test_set_from", "type"]
ROW_COUNTS = ("rows", "times", "payload", "winner", "scores")


def expected_results(suites: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """The key of every result that the suites should have: each window of their range with each task type."""
    frame = _settings_frame(suites, settings).where("windows > 0")
    windows = frame.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("windows") - 1)).alias("k"))
    start = add_minutes(F.col("active_from"), F.col("k") * F.col("width_minutes"))
    return windows.select("profile", "suite_id", start.alias("test_set_from"), F.explode("task_types").alias("type"))


def _scores_broken(settings: dict[str, ProfileSettings]) -> Column:
    low, high = setting(settings, "score_min"), setting(settings, "score_max")
    in_order = lambda e: (low <= e["min"]) & (e["min"] < e["avg"]) & (e["avg"] < e["max"]) & (e["max"] <= high)
    return F.exists(entries(), lambda e: ~F.coalesce(in_order(e), F.lit(False)))


def validate_stored(stored: DataFrame, suites: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """One row per profile, suite and check with its number of ``violations``, 0 if none.

    - ``missing``: expected (window, type) pairs without a row; ``unexpected``: rows with any other pair;
    - ``repeated``: rows beyond the first of their pair;
    - ``times``: rows that are not in the order window start, window end, creation;
    - ``payload``: rows without a valid payload. Among the others, ``winner``: ``win_model`` is not the
      entry that the winner rule picks; ``scores``: an entry is off the scale or out of order.
    """
    ok = F.col("payload_ok")
    in_order = (F.col("test_set_from") < F.col("test_set_to")) & (F.col("test_set_to") < F.col("created_at"))
    right_winner = F.coalesce(stored_winner() == select_winner(entries()), F.lit(False))
    flags = {
        "rows": F.lit(True), "times": ~F.coalesce(in_order, F.lit(False)), "payload": ~ok,
        "winner": ok & ~right_winner, "scores": ok & F.coalesce(_scores_broken(settings), F.lit(False)),
    }
    rows = parse_payload(stored).select(*KEY, *(flag.cast("int").alias(n) for n, flag in flags.items()), F.lit(0).alias("expected"))
    none = [F.lit(0).alias(n) for n in ROW_COUNTS]
    expected = expected_results(suites, settings).select(*KEY, *none, F.lit(1).alias("expected"))
    # A suite without windows or rows is still reported.
    known = _settings_frame(suites, settings).select(
        "profile", "suite_id", F.lit(None).cast("timestamp").alias("test_set_from"), F.lit(None).cast("string").alias("type"),
        *none, F.lit(0).alias("expected"),
    )
    by_key = rows.unionByName(expected).unionByName(known).groupBy(*KEY).agg(
        *(F.sum(n).alias(n) for n in ROW_COUNTS), F.max("expected").alias("expected")
    )
    stored_rows, is_expected = F.col("rows"), F.col("expected") == 1
    totals = by_key.groupBy("profile", "suite_id").agg(
        F.count_if(is_expected & (stored_rows == 0)).alias("missing"),
        F.sum(F.when(is_expected, 0).otherwise(stored_rows)).alias("unexpected"),
        F.sum(F.greatest(stored_rows - 1, F.lit(0))).alias("repeated"),
        *(F.sum(n).alias(n) for n in ROW_COUNTS[1:]),
    )
    each = F.array(*(F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations")) for c in CHECKS))
    return totals.select("profile", "suite_id", F.explode(each).alias("c")).select("profile", "suite_id", "c.*")
