"""The winner rule, applied inside one payload's entry list.

An entry ranks ahead of another by: higher ``avg``; then lower ``std``; then lower
``task_duration_sec``; then earlier position in the list. At every level a null value ranks after
every non-null one. Each entry is mapped to a sort key struct and the list is sorted or reduced
with built-in array functions, so ranking needs no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_key(entry: Column, pos: Column) -> Column:
    """Sort key for one entry: ascending order of this struct is rule order.

    A null flag precedes each value so nulls sort after non-null values at that level.
    """
    return F.struct(
        entry["avg"].isNull().alias("avg_null"),
        (-entry["avg"]).alias("neg_avg"),
        entry["std"].isNull().alias("std_null"),
        entry["std"].alias("std"),
        entry["task_duration_sec"].isNull().alias("dur_null"),
        entry["task_duration_sec"].alias("dur"),
        pos.alias("pos"),
        entry.alias("entry"),
    )


def ranked_entries(eval_list: Column) -> Column:
    """The entries in rule order, each as ``struct<…key…, pos, entry>``; null for a null list."""
    return F.array_sort(F.transform(eval_list, rank_key))


def winner_entry(eval_list: Column) -> Column:
    """The entry ranked first, as a ranked struct (``.entry``, ``.pos``); null for an empty list."""
    return F.array_min(F.transform(eval_list, rank_key))


def select_winner(eval_list: Column) -> Column:
    """Model name of the entry ranked first; null when the list is null or empty."""
    return winner_entry(eval_list)["entry"]["model_name"]
