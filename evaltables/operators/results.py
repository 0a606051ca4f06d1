"""Analyses over result payloads: winners, rankings, trends and comparisons between profiles.

Most of them read the *latest* version of every result: per profile and exact
(suite_id, test_set_from, type), the row with the highest batch_id, kept when its payload parses.
Ranking inside a payload uses array functions on the row itself (no shuffle). Time-ordered
analyses partition by (suite, type) series; after taking the latest version a series holds at
most one row per window start, so its size is bounded by the time span, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import entries, first_entry, parse_payload, parse_variant, stored_winner
from ..functions.ranking import ranked_entries, select_winner
from ..functions.timegrid import GRID_ORIGIN, MICROS_PER_HOUR, origin_micros
from .reports import utc_date

RESULT_KEY = ["profile", "suite_id", "test_set_from", "type"]
DAY_MICROS = 24 * MICROS_PER_HOUR


def latest_rows(staged: DataFrame, parsed_only: bool = True) -> DataFrame:
    """Latest delivered version of each result key, with ``payload_ok`` and ``payload``.

    Copies inside one batch are identical, so any row with the top batch_id will do. The
    row_number filter is planned with a per-partition group limit before the shuffle. The payload
    is parsed below the window: filters on it then stay above the window, so the JSON text is
    parsed once per row instead of once in a pushed-down filter and again in the projection.
    """
    key = [c for c in RESULT_KEY if c in staged.columns]
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    parsed = parse_payload(staged)
    latest = parsed.withColumn("version_rank", F.row_number().over(w)).where("version_rank = 1").drop("version_rank")
    return latest.where("payload_ok") if parsed_only else latest


def flatten_payload(staged: DataFrame) -> DataFrame:
    """One row per payload entry, with the row's identity and stored winner.

    Rows with a bad payload or an empty list keep one row with null entry fields.
    """
    parsed = parse_payload(staged)
    return parsed.select(
        "profile", "batch_id", "suite_id", "test_set_from", "type",
        stored_winner().alias("win_model"), F.posexplode_outer(entries()).alias("pos", "e"),
    ).select(
        "profile", "batch_id", "suite_id", "test_set_from", "type", "win_model",
        F.col("pos").cast("int"), *[F.col(f"e.{f}").alias(f) for f in ("model_name", "avg", "min", "max", "std", "task_duration_sec")],
    )


def recompute_winners(staged: DataFrame) -> DataFrame:
    """Every row with a parsed, non-empty list: the rule's winner and whether the stored one agrees."""
    parsed = parse_payload(staged).where(F.col("payload_ok") & (F.array_size(entries()) > 0))
    winner = select_winner(entries())
    return parsed.select(
        "profile", "batch_id", "suite_id", "test_set_from", "type",
        stored_winner().alias("win_model"), winner.alias("rule_winner"),
        F.coalesce(stored_winner() == winner, F.lit(False)).alias("agrees"),
    )


def model_win_counts(challenge: DataFrame) -> DataFrame:
    """Wins per type and stored winner over the latest challenge results."""
    latest = latest_rows(challenge).where(stored_winner().isNotNull())
    return latest.groupBy("type", stored_winner().alias("model_name")).agg(F.count(F.lit(1)).alias("wins"))


def model_win_rate(challenge: DataFrame) -> DataFrame:
    """Per model: latest challenge results it took part in, how many it won, and the rate."""
    latest = latest_rows(challenge)
    names = F.array_distinct(F.transform(entries(), lambda e: e["model_name"]))
    per_row = latest.select(stored_winner().alias("win_model"), F.explode(names).alias("model_name")).where(
        F.col("model_name").isNotNull()
    )
    return (
        per_row.groupBy("model_name")
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            F.count_if(F.col("win_model") == F.col("model_name")).alias("wins"),
        )
        .withColumn("win_rate", F.col("wins") / F.col("appearances"))
    )


def _first_listed(ranked: Column) -> Column:
    """Ranked entries without null names, keeping only the earliest-listed entry of each name."""
    return F.filter(
        ranked,
        lambda x: x["entry"]["model_name"].isNotNull()
        & ~F.exists(ranked, lambda y: (y["entry"]["model_name"] == x["entry"]["model_name"]) & (y["pos"] < x["pos"])),
    )


def explode_pairs(df: DataFrame, names: str, keep: list[str]) -> DataFrame:
    """One row per (ahead, behind) pair of a rank-ordered name list: columns ``winner``, ``loser``.

    Two generators over the materialised list, so the list is built once per row and each pair is
    one output row (a list of k names gives k*(k-1)/2 rows).
    """
    # The outer forms keep Spark from inferring a non-empty filter that would rebuild the list.
    first = df.select(*keep, names, F.posexplode_outer(names).alias("i", "winner"))
    second = first.select(*keep, "i", "winner", F.posexplode_outer(names).alias("j", "loser"))
    return second.where(F.col("j") > F.col("i")).select(*keep, "winner", "loser")


def ranked_names_of(eval_list: Column) -> Column:
    """Distinct non-null model names of a list in rule order (a repeated name uses its first entry)."""
    return F.transform(_first_listed(ranked_entries(eval_list)), lambda x: x["entry"]["model_name"])


def pair_outcomes(challenge: DataFrame) -> DataFrame:
    """One row per latest challenge result and ordered pair: ``model_a`` ranked ahead of ``model_b``."""
    key = ["suite_id", "test_set_from", "type"]
    ranked = latest_rows(challenge).select(*key, ranked_names_of(entries()).alias("ranked"))
    return explode_pairs(ranked, "ranked", key)


def head_to_head(challenge: DataFrame) -> DataFrame:
    """Pairwise record: results shared by two models and how often each ranked ahead."""
    outcomes = pair_outcomes(challenge)
    both = outcomes.select(
        F.explode(
            F.array(
                F.struct(F.col("winner").alias("model_a"), F.col("loser").alias("model_b"), F.lit(1).alias("ahead")),
                F.struct(F.col("loser").alias("model_a"), F.col("winner").alias("model_b"), F.lit(0).alias("ahead")),
            )
        ).alias("r")
    ).select("r.*")
    return both.groupBy("model_a", "model_b").agg(
        F.count(F.lit(1)).alias("together"), F.sum("ahead").cast("long").alias("a_ahead")
    )


def _top_two(challenge: DataFrame) -> DataFrame:
    latest = latest_rows(challenge).where(F.array_size(entries()) >= 2)
    ranked = ranked_entries(entries())
    return latest.select(
        "suite_id", "test_set_from", "type",
        F.get(ranked, 0)["entry"].alias("first"), F.get(ranked, 1)["entry"].alias("second"),
    )


def runner_up_margin(challenge: DataFrame) -> DataFrame:
    """Rule winner, runner-up and the gap between their averages, per latest challenge result."""
    top = _top_two(challenge)
    return top.select(
        "suite_id", "test_set_from", "type",
        F.col("first.model_name").alias("winner"), F.col("second.model_name").alias("runner_up"),
        (F.col("first.avg") - F.col("second.avg")).alias("margin"),
    )


def close_calls(challenge: DataFrame) -> DataFrame:
    """Which level of the rule separated the first two ranked entries of each latest result."""
    top = _top_two(challenge)

    def differ(field: str) -> Column:
        return ~F.col(f"first.{field}").eqNullSafe(F.col(f"second.{field}"))

    decided = (
        F.when(differ("avg"), "avg").when(differ("std"), "std")
        .when(differ("task_duration_sec"), "duration").otherwise("position")
    )
    return top.select(
        "suite_id", "test_set_from", "type", F.col("first.model_name").alias("winner"), decided.alias("decided_by")
    )


def _winner_series(challenge: DataFrame) -> DataFrame:
    return latest_rows(challenge).where(stored_winner().isNotNull()).select(
        "suite_id", "type", "test_set_from", stored_winner().alias("win_model")
    )


def winner_changes(challenge: DataFrame) -> DataFrame:
    """Windows where a series' stored winner differs from its previous window's."""
    series = _winner_series(challenge)
    w = Window.partitionBy("suite_id", "type").orderBy("test_set_from")
    return (
        series.withColumn("previous_winner", F.lag("win_model").over(w))
        .where(F.col("previous_winner").isNotNull() & (F.col("previous_winner") != F.col("win_model")))
        .select("suite_id", "type", "test_set_from", "previous_winner", "win_model")
    )


def winner_streaks(challenge: DataFrame) -> DataFrame:
    """Maximal runs of consecutive windows won by one model, per series (gaps do not break runs)."""
    series = _winner_series(challenge)
    by_series = Window.partitionBy("suite_id", "type").orderBy("test_set_from")
    by_model = Window.partitionBy("suite_id", "type", "win_model").orderBy("test_set_from")
    runs = series.withColumn("run", F.row_number().over(by_series) - F.row_number().over(by_model))
    return runs.groupBy("suite_id", "type", "win_model", "run").agg(
        F.min("test_set_from").alias("run_start"), F.max("test_set_from").alias("run_end"),
        F.count(F.lit(1)).alias("length"),
    ).select("suite_id", "type", "run_start", "win_model", "run_end", "length")


def model_daily_trend(staged: DataFrame) -> DataFrame:
    """Daily mean ``avg`` per profile, type and model over every entry of the latest results."""
    latest = latest_rows(staged)
    flat = latest.select("profile", "type", utc_date(F.col("test_set_from")).alias("eval_date"),
                         F.explode(entries()).alias("e"))
    return (
        flat.where(F.col("e.model_name").isNotNull())
        .groupBy("profile", "eval_date", "type", F.col("e.model_name").alias("model_name"))
        .agg(F.count(F.lit(1)).alias("entries"), F.avg("e.avg").alias("mean_avg"))
    )


def _current_scores(current: DataFrame) -> DataFrame:
    return latest_rows(current).where(F.array_size(entries()) > 0).select(
        "suite_id", "type", "test_set_from", stored_winner().alias("win_model"),
        first_entry()["avg"].alias("score"), F.unix_micros("test_set_from").alias("t_us"),
    )


def rolling_model_avg(current: DataFrame) -> DataFrame:
    """Trailing 24-hour mean score of the model in use, per suite and type, at every window."""
    rows = _current_scores(current)
    w = Window.partitionBy("suite_id", "type").orderBy("t_us").rangeBetween(-(DAY_MICROS - 1), 0)
    return rows.select(
        "suite_id", "type", "test_set_from",
        F.count(F.lit(1)).over(w).alias("window_rows"), F.avg("score").over(w).alias("rolling_avg"),
    )


def in_use_model_history(current: DataFrame) -> DataFrame:
    """Per suite and model in use: first and last window, distinct windows and result rows."""
    rows = latest_rows(current).where(stored_winner().isNotNull())
    return rows.groupBy("suite_id", stored_winner().alias("model_name")).agg(
        F.min("test_set_from").alias("first_seen"), F.max("test_set_from").alias("last_seen"),
        F.count_distinct("test_set_from").alias("windows"), F.count(F.lit(1)).alias("result_rows"),
    )


def model_switch_impact(current: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """For every change of the model in use in a (suite, type) series, mean scores before and after.

    ``before`` covers the ``horizon_hours`` before the switch window, ``after`` the switch window
    and the following ``horizon_hours`` minus one window's worth of time.
    """
    rows = _current_scores(current).where(F.col("win_model").isNotNull())
    h = horizon_hours * MICROS_PER_HOUR
    order = Window.partitionBy("suite_id", "type").orderBy("t_us")
    before = order.rangeBetween(-h, -1)
    after = order.rangeBetween(0, h - 1)
    marked = rows.select(
        "*",
        F.lag("win_model").over(order).alias("previous_model"),
        F.count("score").over(before).alias("before_n"), F.avg("score").over(before).alias("before_avg"),
        F.count("score").over(after).alias("after_n"), F.avg("score").over(after).alias("after_avg"),
    )
    return marked.where(
        F.col("previous_model").isNotNull() & (F.col("previous_model") != F.col("win_model"))
    ).select(
        "suite_id", "type", F.col("test_set_from").alias("switched_at"), "previous_model",
        F.col("win_model").alias("new_model"), "before_n", "before_avg", "after_n", "after_avg",
        (F.col("after_avg") - F.col("before_avg")).alias("delta"),
    )


def type_leaderboard(challenge: DataFrame) -> DataFrame:
    """Models ranked per type by mean ``avg`` over every entry of the latest challenge results."""
    latest = latest_rows(challenge)
    flat = latest.select("type", F.explode(entries()).alias("e")).where(F.col("e.model_name").isNotNull())
    stats = flat.groupBy("type", F.col("e.model_name").alias("model_name")).agg(
        F.count(F.lit(1)).alias("entries"), F.avg("e.avg").alias("mean_avg"),
        F.avg("e.std").alias("mean_std"), F.avg("e.task_duration_sec").alias("mean_duration"),
    )
    w = Window.partitionBy("type").orderBy(
        F.col("mean_avg").desc_nulls_last(), F.col("mean_std").asc_nulls_last(), F.col("model_name")
    )
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def current_vs_challenge(staged: DataFrame, challenge_hours: int = 6) -> DataFrame:
    """Per latest challenge result: the models in use during its window and whether a challenger won.

    The time-range join is binned: a current row at ``t`` lies in a challenge window starting at
    ``s`` only if ``floor(t / width)`` is ``floor(s / width)`` or the next bin, so each challenge row
    is offered to two bins and the join stays an equi-join with at most a few matches per row.
    """
    width = challenge_hours * MICROS_PER_HOUR
    latest = latest_rows(staged)
    origin = origin_micros(GRID_ORIGIN)

    def bin_of(us: Column) -> Column:
        return F.floor((us - F.lit(origin)) / F.lit(width)).cast("long")

    ch = latest.where(F.col("profile") == "challenge").select(
        "suite_id", "type", "test_set_from", stored_winner().alias("challenge_winner"),
        F.unix_micros("test_set_from").alias("s_us"),
    )
    ch = ch.withColumn("bin", F.explode(F.array(bin_of(F.col("s_us")), bin_of(F.col("s_us")) + 1)))
    cur = latest.where(F.col("profile") == "current").select(
        "suite_id", "type", F.unix_micros("test_set_from").alias("t_us"),
        stored_winner().alias("in_use"), first_entry()["avg"].alias("in_use_score"),
    ).withColumn("bin", bin_of(F.col("t_us")))
    cond = (
        (ch["suite_id"] == cur["suite_id"]) & (ch["type"] == cur["type"]) & (ch["bin"] == cur["bin"])
        & (cur["t_us"] >= ch["s_us"]) & (cur["t_us"] < ch["s_us"] + F.lit(width))
    )
    joined = ch.join(cur, cond, "left").select(
        ch["suite_id"], ch["type"], ch["test_set_from"], ch["challenge_winner"], cur["in_use"], cur["in_use_score"]
    )
    agg = joined.groupBy("suite_id", "test_set_from", "type").agg(
        F.first("challenge_winner").alias("challenge_winner"),
        F.array_sort(F.collect_set("in_use")).alias("in_use_models"),
        F.avg("in_use_score").alias("in_use_avg"),
    )
    wins = F.when(
        (F.size("in_use_models") > 0) & F.col("challenge_winner").isNotNull(),
        ~F.array_contains("in_use_models", F.col("challenge_winner")),
    )
    return agg.select(
        "suite_id", "test_set_from", "type", "in_use_models", "in_use_avg", "challenge_winner",
        wins.alias("challenger_wins"),
    )


def score_anomalies(current: DataFrame, baseline_days: int = 7, min_baseline: int = 24, z_limit: float = 3.0) -> DataFrame:
    """Current results whose score is more than ``z_limit`` baseline deviations from the model's
    mean over the previous ``baseline_days`` in the same suite and type."""
    rows = _current_scores(current).where(F.col("score").isNotNull() & F.col("win_model").isNotNull())
    w = (
        Window.partitionBy("suite_id", "type", "win_model").orderBy("t_us")
        .rangeBetween(-baseline_days * DAY_MICROS, -1)
    )
    base = rows.select(
        "suite_id", "type", "test_set_from", "win_model", "score",
        F.count("score").over(w).alias("baseline_n"), F.avg("score").over(w).alias("baseline_mean"),
        F.stddev_samp("score").over(w).alias("baseline_std"),
    )
    tested = base.where((F.col("baseline_n") >= min_baseline) & (F.col("baseline_std") > 0))
    z = (F.col("score") - F.col("baseline_mean")) / F.col("baseline_std")
    return tested.withColumn("z", z).where(F.abs("z") > z_limit).select(
        "suite_id", "type", "test_set_from", "win_model", "score", "baseline_n", "baseline_mean", "z"
    )


def owner_summary(suites: DataFrame, staged: DataFrame) -> DataFrame:
    """Per owner: suites, staged rows of each profile and rows with a bad payload."""
    per_suite = staged.groupBy("suite_id").agg(
        F.count_if(F.col("profile") == "current").alias("current_rows"),
        F.count_if(F.col("profile") == "challenge").alias("challenge_rows"),
        F.count_if(parse_variant("eval_json").isNull()).alias("bad_json"),
    )
    joined = suites.select("suite_id", "owner").join(per_suite, "suite_id", "left")
    return joined.groupBy("owner").agg(
        F.count(F.lit(1)).alias("suites"),
        F.coalesce(F.sum("current_rows"), F.lit(0)).cast("long").alias("current_rows"),
        F.coalesce(F.sum("challenge_rows"), F.lit(0)).cast("long").alias("challenge_rows"),
        F.coalesce(F.sum("bad_json"), F.lit(0)).cast("long").alias("bad_json"),
    )


def suite_activity(suites: DataFrame, staged: DataFrame, scores: DataFrame) -> DataFrame:
    """Per suite: span of delivered windows, staged rows per profile, distinct and late judge scores.

    Score copies are collapsed per (suite, score_id) with a partial aggregate before counting.
    """
    results = staged.groupBy("suite_id").agg(
        F.min("test_set_from").alias("first_window"), F.max("test_set_from").alias("last_window"),
        F.count_if(F.col("profile") == "current").alias("current_rows"),
        F.count_if(F.col("profile") == "challenge").alias("challenge_rows"),
    )
    late = F.unix_micros("ingested_at") - F.unix_micros("scored_at") > F.lit(MICROS_PER_HOUR)
    per_score = scores.groupBy("suite_id", "score_id").agg(F.max(late).alias("late"))
    score_counts = per_score.groupBy("suite_id").agg(
        F.count(F.lit(1)).alias("scores"), F.count_if("late").alias("late_scores")
    )
    return (
        suites.select("suite_id", "suite_name")
        .join(results, "suite_id", "left")
        .join(score_counts, "suite_id", "left")
        .select(
            "suite_id", "suite_name", "first_window", "last_window",
            F.coalesce("current_rows", F.lit(0)).cast("long").alias("current_rows"),
            F.coalesce("challenge_rows", F.lit(0)).cast("long").alias("challenge_rows"),
            F.coalesce("scores", F.lit(0)).cast("long").alias("scores"),
            F.coalesce("late_scores", F.lit(0)).cast("long").alias("late_scores"),
        )
    )


def model_pool_coverage(challenge: DataFrame, pool: DataFrame) -> DataFrame:
    """Per pool model: latest challenge results listing it, their suites and task types, and the
    first and last window it was compared in; pool models never compared show zeros.

    Each result contributes its distinct listed names once; the pool is the small side of the join.
    """
    latest = latest_rows(challenge)
    names = F.array_distinct(F.transform(entries(), lambda e: e["model_name"]))
    listed = latest.select("suite_id", "type", "test_set_from", F.explode(names).alias("model_name"))
    per_model = listed.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("suite_id").alias("suites"),
        F.count_distinct("type").alias("types"),
        F.min("test_set_from").alias("first_window"),
        F.max("test_set_from").alias("last_window"),
    )
    return pool.select("model_name", "family", "added_at").join(per_model, "model_name", "left").select(
        "model_name", "family", "added_at",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("results", "suites", "types")],
        "first_window", "last_window",
    )
