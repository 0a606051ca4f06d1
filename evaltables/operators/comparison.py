"""Compare models on the items that the same judge scored for both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scores import counted_scores


def paired_model_comparison(scores: DataFrame, z: float = 1.96) -> DataFrame:
    """Per type and pair of models, their mean difference over shared items with its confidence interval.

    A judge's scores of both models on an item are compared with each other, which takes the judge's and
    the item's own level out. Pairs are formed within the scores of one judge on one item, a list as long
    as the number of models there. ``better`` names a model if the interval excludes 0.
    """
    rows = counted_scores(scores, "type", "item_id", "judge", "model_name").where(F.col("judge").isNotNull())
    means = rows.groupBy("type", "item_id", "judge", "model_name").agg(F.avg("score").alias("mean"))
    judged = means.groupBy("type", "item_id", "judge").agg(
        F.array_sort(F.collect_list(F.struct("model_name", "mean"))).alias("models")
    ).where(F.size("models") > 1)
    first = judged.select("type", "item_id", "models", F.posexplode("models").alias("place", "a"))
    pairs = first.select("type", "item_id", "a", F.explode(F.slice("models", F.col("place") + 2, F.size("models"))).alias("b"))
    by_item = pairs.groupBy("type", F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b"), "item_id").agg(
        F.avg(F.col("a.mean") - F.col("b.mean")).alias("difference")
    )
    margin = z * F.col("deviation") / F.sqrt("items")
    out = by_item.groupBy("type", "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("items"), F.avg("difference").alias("mean_diff"), F.stddev_samp("difference").alias("deviation")
    ).select(
        "type", "model_a", "model_b", "items", "mean_diff", (F.col("mean_diff") - margin).alias("low"),
        (F.col("mean_diff") + margin).alias("high"),
    )
    better = F.when(F.col("low") > 1e-9, F.col("model_a")).when(F.col("high") < -1e-9, F.col("model_b"))
    return out.withColumn("better", better)
