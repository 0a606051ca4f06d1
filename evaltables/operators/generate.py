"""Repeatable sample results tables generated on executors.

Every draw is a 64-bit hash of (seed, profile, suite, window start, type, salt), so the same seed
gives the same rows at any partitioning and no row is built on the driver. Windows come from each
suite's active range; the model pool is a small catalogue passed as a literal array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import EVAL_DDL, build_payload
from ..functions.ranking import select_winner
from ..functions.timegrid import MICROS_PER_MINUTE, add_minutes
from .profiles import ProfileSettings

# Draw ranges of the sample generator: average 3.00-4.50, min below it by 0.30-0.80, max above it
# by 0.20-0.50 (both kept within 1-5), spread 0.20-0.80, all in hundredths.
AVG_RANGE = (300, 450)
MIN_GAP_RANGE = (30, 80)
MAX_GAP_RANGE = (20, 50)
STD_RANGE = (20, 80)


def _hash(seed: int, profile: str, *parts: Column | str | int) -> Column:
    cols = [F.lit(seed), F.lit(profile), F.col("suite_id"), F.col("t_us"), F.col("type")]
    cols += [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.xxhash64(*cols)


def draw_int(h: Column, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi] from a 64-bit hash."""
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


def window_grid(suites: DataFrame, s: ProfileSettings) -> DataFrame:
    """Every window start of each suite's active range paired with every task type.

    One row per (suite, window, type), generated by exploding each suite's window count. The suites
    are few and fit one file, so they are dealt out over all shuffle partitions first.
    """
    suites = suites.repartition(int(suites.sparkSession.conf.get("spark.sql.shuffle.partitions")), "suite_id")
    width = s.window_minutes * MICROS_PER_MINUTE
    span = F.unix_micros("active_to") - F.unix_micros("active_from")
    windows = F.when(span > 0, F.floor((span + width - 1) / width)).otherwise(0).cast("long")
    k = F.explode(
        F.when(windows > 0, F.sequence(F.lit(0).cast("long"), windows - 1)).otherwise(F.array().cast("array<long>"))
    )
    grid = suites.select("suite_id", "active_from", k.alias("k"))
    grid = grid.select(
        "suite_id", add_minutes(F.col("active_from"), F.col("k") * s.window_minutes).alias("test_set_from")
    ).withColumn("t_us", F.unix_micros("test_set_from"))
    return grid.select("*", F.explode(F.array(*[F.lit(t) for t in s.task_types])).alias("type"))


def window_times(grid: DataFrame, s: ProfileSettings) -> DataFrame:
    """Adds the window end and the creation time (window end plus the profile's lag)."""
    return grid.withColumn("test_set_to", add_minutes(F.col("test_set_from"), s.window_minutes)).withColumn(
        "created_at", add_minutes(F.col("test_set_from"), s.window_minutes + s.lag_minutes)
    )


def draw_sizes(grid: DataFrame, s: ProfileSettings, seed: int) -> DataFrame:
    """Adds a test-set size drawn in the profile's range."""
    return grid.withColumn("test_set_size", draw_int(_hash(seed, s.profile, "size"), s.size_min, s.size_max))


def sample_models(pool_names: list[str], k: int, seed: int, profile: str) -> Column:
    """``k`` distinct pool models per row, without replacement, drawn afresh for each row.

    The pool is ordered by a per-row hash of each name and the first ``k`` are kept.
    """
    pool = F.array(*[F.lit(n) for n in pool_names])
    keyed = F.transform(pool, lambda m: F.struct(_hash(seed, profile, "pick", m).alias("h"), m.alias("m")))
    return F.transform(F.slice(F.array_sort(keyed), 1, k), lambda x: x["m"])


def draw_stats(name: Column, i: Column, s: ProfileSettings, seed: int) -> Column:
    """One entry's statistics in hundredths: average, min and max around it, spread, duration."""
    profile = s.profile
    avg = draw_int(_hash(seed, profile, "avg", i), *AVG_RANGE)
    lo = F.greatest(avg - draw_int(_hash(seed, profile, "min", i), *MIN_GAP_RANGE), F.lit(int(s.score_min * 100)))
    hi = F.least(avg + draw_int(_hash(seed, profile, "max", i), *MAX_GAP_RANGE), F.lit(int(s.score_max * 100)))
    std = draw_int(_hash(seed, profile, "std", i), *STD_RANGE)
    return F.struct(
        name.alias("model_name"), (avg / 100.0).alias("avg"), (lo / 100.0).alias("min"),
        (hi / 100.0).alias("max"), (std / 100.0).alias("std"),
        draw_int(_hash(seed, profile, "duration", i), s.duration_min, s.duration_max).alias("task_duration_sec"),
    )


def generate_results(suites: DataFrame, s: ProfileSettings, pool_names: list[str], seed: int = 42) -> DataFrame:
    """One row per suite, window and task type with ``models_per_row`` distinct sampled models."""
    grid = draw_sizes(window_times(window_grid(suites, s), s), s, seed)
    picked = sample_models(pool_names, s.models_per_row, seed, s.profile)
    eval_list = F.transform(picked, lambda m, i: draw_stats(m, i, s, seed)).cast(EVAL_DDL)
    rows = grid.select(
        "suite_id", "test_set_from", "type", "test_set_to", "created_at",
        F.lit(s.eval_model).alias("eval_model"), "test_set_size", eval_list.alias("eval"),
    )
    return rows.withColumn("win_model", select_winner(F.col("eval")))


def generate_current(suites: DataFrame, s: ProfileSettings, pool_names: list[str], seed: int = 42) -> DataFrame:
    """The current profile's sample table, flattened to its single entry."""
    return current_view(generate_results(suites, s, pool_names, seed))


def generate_challenge(suites: DataFrame, s: ProfileSettings, pool_names: list[str], seed: int = 42) -> DataFrame:
    """The challenge profile's sample table, entries as a list and the rule's winner."""
    return challenge_view(generate_results(suites, s, pool_names, seed))


def as_staged(generated: DataFrame) -> DataFrame:
    """Generated rows in the staged shape (payload as JSON text, no batch id)."""
    payload = build_payload(F.col("win_model"), F.col("eval"))
    return generated.select(
        F.lit(None).cast("long").alias("batch_id"), "suite_id", "type", "eval_model", "test_set_from",
        "test_set_to", "test_set_size", payload.alias("eval_json"), "created_at",
    )


def current_view(generated: DataFrame) -> DataFrame:
    e = F.get(F.col("eval"), 0)
    return generated.select(
        "suite_id", "test_set_from", "type", "test_set_to", "created_at", "eval_model", "test_set_size",
        "win_model", e["model_name"].alias("model_name"), e["avg"].alias("avg"), e["min"].alias("min"),
        e["max"].alias("max"), e["std"].alias("std"), e["task_duration_sec"].alias("task_duration_sec"),
    )


def challenge_view(generated: DataFrame) -> DataFrame:
    return generated.select(
        "suite_id", "test_set_from", "type", "test_set_to", "created_at", "eval_model", "test_set_size",
        "win_model", "eval",
    )
