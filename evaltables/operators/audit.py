"""Reconcile published results with the raw judge scores behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import entries
from .results import latest_rows
from .rollup import score_rollup

ENTRY = ["profile", "suite_id", "test_set_from", "type", "model_name"]


def published_entries(staged: DataFrame) -> DataFrame:
    """One row per latest result and listed model with its published average; the first entry of a name counts."""
    names = F.transform(entries(), lambda e: e["model_name"])
    first = F.filter(entries(), lambda e, i: F.array_position(names, e["model_name"]) == i + 1)
    listed = latest_rows(staged).select(*ENTRY[:4], F.explode(first).alias("e"))
    return listed.select(*ENTRY[:4], F.col("e.model_name").alias("model_name"), F.col("e.avg").alias("published"))


def audit_results(staged: DataFrame, scores: DataFrame) -> DataFrame:
    """Per profile and suite, how far published entries and the rollup of the scores agree.

    ``matched``: entries with scores in their window; ``unscored``: entries without; ``unreported``: models
    with scores in a window whose result does not list them; ``mean_abs_diff``: the mean difference of the
    averages over matched entries that have one, null if none has.
    """
    published = published_entries(staged).withColumn("listed", F.lit(True))
    measured = score_rollup(scores).select(*ENTRY, F.col("avg").alias("measured"))
    both = published.join(measured, ENTRY, "full")
    listed, scored = F.col("listed").isNotNull(), F.col("measured").isNotNull()
    return both.groupBy("profile", "suite_id").agg(
        F.count_if(listed & scored).alias("matched"), F.count_if(listed & ~scored).alias("unscored"),
        F.count_if(~listed).alias("unreported"), F.avg(F.abs(F.col("published") - F.col("measured"))).alias("mean_abs_diff"),
    )
