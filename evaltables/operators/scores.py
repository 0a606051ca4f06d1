"""Operators over the raw judge-score feed.

Re-delivered scores are exact copies with the same ``score_id``. Every operator collapses them by
projecting the columns it needs and taking ``distinct`` over them (a hash aggregate with map-side
partial aggregation), so a score delivered many times costs one row per map partition in the
shuffle, and a hot model or suite is spread over all map tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timegrid import MICROS_PER_HOUR
from .profiles import ProfileSettings
from .reports import utc_date

SCORE_COLUMNS = (
    "score_id", "suite_id", "item_id", "type", "model_name", "judge", "score",
    "task_duration_sec", "scored_at", "ingested_at", "feedback",
)


def distinct_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """One row per score_id with the given columns (copies are identical, so this is exact)."""
    cols = ["score_id", *[c for c in columns if c != "score_id"]]
    return scores.select(*cols).distinct()


def counted_scores(scores: DataFrame, *columns: str) -> DataFrame:
    """Distinct scores whose value lies on the 1-5 scale."""
    return distinct_scores(scores, "score", *columns).where(F.col("score").between(1, 5))


def dedupe_scores(scores: DataFrame) -> DataFrame:
    """One row per score_id, every column unchanged.

    Re-deliveries are exact copies, so a plain ``distinct`` over all columns is one row per
    score_id; it runs as a hash aggregate with map-side partial de-duplication.
    """
    return scores.select(*SCORE_COLUMNS).distinct()


def _shared(settings: dict[str, ProfileSettings], field: str):
    values = {getattr(s, field) for s in settings.values()}
    if len(values) != 1:
        raise ValueError(f"profiles disagree on {field}: {sorted(map(str, values))}")
    return values.pop()


def score_reasons(settings: dict[str, ProfileSettings], allowed_models) -> F.Column:
    """Broken score rules, in order: score, model, type, judge, duration, time."""
    lo, hi = _shared(settings, "score_min"), _shared(settings, "score_max")
    dlo, dhi = _shared(settings, "duration_min"), _shared(settings, "duration_max")
    types = F.array(*[F.lit(t) for t in _shared(settings, "task_types")])
    s, d = F.col("score"), F.col("task_duration_sec")
    rules = [
        ("score", s.isNull() | (s < lo) | (s > hi)),
        ("model", ~F.coalesce(F.array_contains(allowed_models, F.col("model_name")), F.lit(False))),
        ("type", ~F.coalesce(F.array_contains(types, F.col("type")), F.lit(False))),
        ("judge", F.col("judge").isNull()),
        ("duration", d.isNull() | (d < dlo) | (d > dhi)),
        ("time", F.coalesce(F.col("ingested_at") < F.col("scored_at"), F.lit(False))),
    ]
    return F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]), lambda x: x.isNotNull()
    )


def invalid_scores(scores: DataFrame, settings: dict[str, ProfileSettings], allowed_models) -> DataFrame:
    """Distinct scores breaking at least one rule, with the list of broken rules.

    The rules are evaluated per row before de-duplication; only failing rows reach the shuffle.
    """
    flagged = scores.select("score_id", "suite_id", score_reasons(settings, allowed_models).alias("reasons"))
    return flagged.where(F.size("reasons") > 0).distinct()


def score_distribution(scores: DataFrame) -> DataFrame:
    """Histogram: distinct scores per model, type and non-null score value."""
    rows = distinct_scores(scores, "model_name", "type", "score").where(F.col("score").isNotNull())
    return rows.groupBy("model_name", "type", "score").agg(F.count(F.lit(1)).alias("cnt"))


def model_score_summary(scores: DataFrame) -> DataFrame:
    """Count, exact mean, sample spread, extremes and mean duration per model and type."""
    rows = counted_scores(scores, "model_name", "type", "task_duration_sec")
    return rows.groupBy("model_name", "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("score").alias("mean_score"),
        F.when(F.count(F.lit(1)) == 1, F.lit(0.0)).otherwise(F.stddev_samp("score")).alias("std_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("task_duration_sec").alias("mean_duration"),
    )


def judge_cells(scores: DataFrame) -> DataFrame:
    """Each judge's mean score per answer cell (item_id, model_name)."""
    rows = counted_scores(scores, "item_id", "model_name", "judge").where(F.col("judge").isNotNull())
    return rows.groupBy("item_id", "model_name", "judge").agg(F.avg("score").alias("value"))


def judge_agreement(scores: DataFrame) -> DataFrame:
    """Per pair of judges: shared cells, exact agreements and mean absolute difference.

    Cells are joined with themselves on (item_id, model_name); a cell holds one row per judge, so
    the pairs per cell are bounded by the number of judges squared.
    """
    cells = judge_cells(scores)
    a = cells.select("item_id", "model_name", F.col("judge").alias("judge_a"), F.col("value").alias("va"))
    b = cells.select("item_id", "model_name", F.col("judge").alias("judge_b"), F.col("value").alias("vb"))
    pairs = a.join(b, ["item_id", "model_name"]).where(F.col("judge_a") < F.col("judge_b"))
    diff = F.abs(F.col("va") - F.col("vb"))
    return pairs.groupBy("judge_a", "judge_b").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("va") == F.col("vb")).alias("exact_agree"),
        F.avg(diff).alias("mean_abs_diff"),
    )


def judge_bias(scores: DataFrame) -> DataFrame:
    """Per judge and model: mean of (judge's cell value - mean of the other judges' values)."""
    cells = judge_cells(scores)
    cell = Window.partitionBy("item_id", "model_name")
    with_others = cells.select(
        "judge", "model_name", "value",
        F.sum("value").over(cell).alias("cell_sum"), F.count(F.lit(1)).over(cell).alias("cell_n"),
    ).where(F.col("cell_n") >= 2)
    diff = F.col("value") - (F.col("cell_sum") - F.col("value")) / (F.col("cell_n") - 1)
    return with_others.groupBy("judge", "model_name").agg(
        F.count(F.lit(1)).alias("cells"), F.avg(diff).alias("bias")
    )


def hardest_items(scores: DataFrame, top: int = 10, min_scores: int = 3) -> DataFrame:
    """Per suite, the ``top`` items with the lowest mean score among items with enough scores.

    The per-suite top-k runs as a group limit inside each map task before the shuffle, so a
    suite with most of the items still ships only ``top`` rows per task.
    """
    rows = counted_scores(scores, "suite_id", "item_id")
    items = rows.groupBy("suite_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"))
    w = Window.partitionBy("suite_id").orderBy("mean_score", "item_id")
    return (
        items.where(F.col("n") >= min_scores)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("suite_id", F.col("rank").cast("int"), "item_id", "n", "mean_score")
    )


def late_scores(scores: DataFrame, late_after_hours: float = 1.0) -> DataFrame:
    """Per suite and UTC day of scoring: scores, late arrivals and the worst delay in hours."""
    rows = distinct_scores(scores, "suite_id", "scored_at", "ingested_at")
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("scored_at")
    return rows.groupBy("suite_id", utc_date(F.col("scored_at")).alias("score_date")).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(delay_us > F.lit(int(late_after_hours * MICROS_PER_HOUR))).alias("late"),
        (F.max(delay_us) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
    )


def duration_percentiles(scores: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 task duration per model, plus the exact count.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges partial summaries,
    so the model with the most scores needs no more memory than any other; the rank error is at
    most ``n / accuracy`` and every returned value is one of the model's durations.
    """
    rows = distinct_scores(scores, "model_name", "task_duration_sec").where(F.col("task_duration_sec").isNotNull())
    agg = rows.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("task_duration_sec", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        "model_name", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99")
    )


def approx_distinct_items(scores: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct items per suite and model with mergeable HLL sketches.

    Sketches of ``2^lg_config_k`` slots give about 0.8% relative error, are exact-in-practice for
    small counts, and merge across partitions, so no per-group set is ever materialised.
    """
    return scores.groupBy("suite_id", "model_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", lg_config_k)).alias("items")
    )


def sample_scores_for_audit(scores: DataFrame, seed: int = 42, rate: float = 0.01) -> DataFrame:
    """A repeatable Bernoulli sample of distinct scores: the choice depends only on seed and score_id.

    A 64-bit hash of (seed, score_id) is mapped to a uniform number in [0, 1); copies of a score
    share the hash, so the sample is taken before de-duplication and the shuffle sees only the
    sampled rows.
    """
    u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("score_id")), 11).cast("double") / float(1 << 53)
    return scores.where(u < rate).select(*SCORE_COLUMNS).distinct()


def week_start(ts) -> F.Column:
    """Monday of the UTC week holding ``ts``."""
    day = utc_date(ts)
    return F.date_sub(day, F.pmod(F.datediff(day, F.lit("1970-01-05").cast("date")), F.lit(7)).cast("int"))


def judge_drift(scores: DataFrame) -> DataFrame:
    """Per judge and UTC week: counted scores, their mean, and the judge's bias that week.

    The bias compares, on answers (item, model) that other judges also scored, the judge's mean
    score with the other judges' mean; each judge-answer pair belongs to the week of the judge's
    first score on that answer. A judge whose weekly bias moves is drifting.
    """
    rows = counted_scores(scores, "item_id", "model_name", "judge", "scored_at").where(F.col("judge").isNotNull())
    weekly = rows.groupBy("judge", week_start(F.col("scored_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score")
    )
    cells = rows.groupBy("item_id", "model_name", "judge").agg(
        F.avg("score").alias("value"), F.min("scored_at").alias("first_scored")
    )
    cell = Window.partitionBy("item_id", "model_name")
    shared = cells.select(
        "judge", "value", week_start(F.col("first_scored")).alias("week_start"),
        F.sum("value").over(cell).alias("cell_sum"), F.count(F.lit(1)).over(cell).alias("cell_n"),
    ).where(F.col("cell_n") >= 2)
    diff = F.col("value") - (F.col("cell_sum") - F.col("value")) / (F.col("cell_n") - 1)
    bias = shared.groupBy("judge", "week_start").agg(F.count(F.lit(1)).alias("cells"), F.avg(diff).alias("bias"))
    return weekly.join(bias, ["judge", "week_start"], "left").select(
        "judge", "week_start", "n", "mean_score", F.coalesce("cells", F.lit(0)).cast("long").alias("cells"), "bias"
    )
