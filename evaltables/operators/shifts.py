"""Find lasting shifts in the score level of a model in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import first_entry
from .results import latest_rows

SERIES = ["suite_id", "type", "model_name"]


def find_score_shifts(current: DataFrame, min_rows: int = 24) -> DataFrame:
    """Per suite, type and model in use, the point that best splits its scores into two levels.

    ``explained`` is the share of the scores' variance that the two levels account for. Each side of a
    split has ``min_rows`` results or more; of equally good splits the earliest counts. Series without a
    split, or with equal scores, have no row. Sums of deviations from the mean, taken in time order, give
    every split at once, so a series is read once and a constant added to all scores changes nothing else.
    """
    scores = latest_rows(current).select(
        "suite_id", "type", first_entry()["model_name"].alias("model_name"), "test_set_from", first_entry()["avg"].alias("score")
    ).where(F.col("model_name").isNotNull() & F.col("score").isNotNull())
    series, by_time = Window.partitionBy(*SERIES), Window.partitionBy(*SERIES).orderBy("test_set_from")
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    centred = scores.select(
        "*", F.avg("score").over(series).alias("mean"), F.count(F.lit(1)).over(series).alias("rows"),
        (F.max("score").over(series) > F.min("score").over(series)).alias("differ"),
    ).where("differ").withColumn("off", F.col("score") - F.col("mean"))
    before, after, moved = F.col("before_rows"), F.col("after_rows"), F.col("moved")
    splits = centred.select(
        "*", (F.row_number().over(by_time) - 1).cast("bigint").alias("before_rows"), F.sum("off").over(earlier).alias("moved"),
        F.sum(F.col("off") * F.col("off")).over(series).alias("spread"),
    ).withColumn("after_rows", F.col("rows") - before).where((before >= min_rows) & (after >= min_rows))
    shares = splits.withColumn("explained", moved * moved * F.col("rows") / (before * after * F.col("spread")))
    best = shares.withColumn("best", F.max("explained").over(series)).where(F.col("explained") >= F.col("best") - 1e-9)
    chosen = best.withColumn("place", F.row_number().over(by_time)).where("place = 1")
    return chosen.select(
        *SERIES, F.col("test_set_from").alias("shifted_at"), "before_rows", "after_rows",
        (F.col("mean") + moved / before).alias("before_avg"), (F.col("mean") - moved / after).alias("after_avg"), "explained",
    )
