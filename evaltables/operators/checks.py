"""Data-quality checks over staged result rows.

Every check returns a DataFrame of violations, empty when the rule holds. Row-level checks are
single projections and filters over the staged scan; completeness checks compare the rows with the
windows each suite should have delivered, generated per suite from its active range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.payload import entries, first_entry, stored_winner, parse_payload
from ..functions.ranking import select_winner
from ..functions.timegrid import MICROS_PER_MINUTE, add_minutes
from .profiles import ProfileSettings, setting

ROW_ID = ["profile", "batch_id", "suite_id", "type", "test_set_from"]


def _settings_frame(suites: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """One row per (profile, suite) with the suite's expected window count for that profile.

    The profile list is a literal array (one element per profile), so this is a per-row explode
    of the suites table, not a join.
    """
    profiles = F.array(*[F.lit(p) for p in settings])
    width = setting(settings, "window_minutes").cast("long") * F.lit(MICROS_PER_MINUTE)
    span = F.unix_micros("active_to") - F.unix_micros("active_from")
    windows = F.when(span > 0, F.floor((span + width - 1) / width)).otherwise(F.lit(0)).cast("long")
    return (
        suites.select("suite_id", "active_from", "active_to", F.explode(profiles).alias("profile"))
        .withColumn("windows", windows)
        .withColumn("task_types", setting(settings, "task_types"))
        .withColumn("width_minutes", setting(settings, "window_minutes"))
    )


def check_row_count(staged: DataFrame, suites: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """Suites whose staged row count differs from windows x task types, per profile."""
    expected = _settings_frame(suites, settings).select(
        "profile", "suite_id", (F.col("windows") * F.size("task_types")).cast("long").alias("expected")
    )
    actual = staged.groupBy("profile", "suite_id").agg(F.count(F.lit(1)).alias("actual"))
    return (
        expected.join(actual, ["profile", "suite_id"], "full")
        .select(
            "profile", "suite_id",
            F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
            F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        )
        .where(F.col("expected") != F.col("actual"))
    )


def check_type_balance(staged: DataFrame, suites: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """Per profile, suite and type value: rows differ from the expected one per window.

    Task types expect one row per window; any other stored value expects none.
    """
    expected = _settings_frame(suites, settings).select(
        "profile", "suite_id", F.explode("task_types").alias("type"), "windows"
    ).withColumn("expected", F.col("windows"))
    actual = (
        staged.join(suites.select("suite_id"), "suite_id", "left_semi")
        .groupBy("profile", "suite_id", "type")
        .agg(F.count(F.lit(1)).alias("actual"))
    )
    return (
        expected.join(actual, ["profile", "suite_id", "type"], "full")
        .select(
            "profile", "suite_id", "type",
            F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
            F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        )
        .where(F.col("expected") != F.col("actual"))
    )


def check_window_complete(staged: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """Windows that miss a task type, repeat one, or hold an unknown type value.

    Rows are counted per (window, type) first, so the per-window list is bounded by the number of
    distinct type values in one window, however many copies were delivered.
    """
    per_type = staged.groupBy("profile", "suite_id", "test_set_from", "type").agg(
        F.count(F.lit(1)).alias("n")
    )
    task_types = setting(settings, "task_types")
    grouped = per_type.groupBy("profile", "suite_id", "test_set_from").agg(
        F.sum("n").alias("cnt"), F.collect_list(F.struct("type", "n")).alias("types")
    )
    present = F.transform("types", lambda t: t["type"])
    missing = F.array_sort(F.array_except(task_types, present))
    extra = F.array_sort(
        F.array_distinct(
            F.transform(
                F.filter("types", lambda t: (~F.array_contains(task_types, t["type"])) | (t["n"] > 1)),
                lambda t: t["type"],
            )
        )
    )
    out = grouped.select(
        "profile", "suite_id", "test_set_from", F.col("cnt").cast("long").alias("cnt"),
        missing.alias("missing_types"), extra.alias("extra_types"),
    )
    return out.where(
        (F.col("cnt") != F.size(task_types)) | (F.size("missing_types") > 0) | (F.size("extra_types") > 0)
    )


def check_cadence(staged: DataFrame, suites: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """Expected window starts that are missing, and present starts that are off the grid or range."""
    frame = _settings_frame(suites, settings)
    k = F.explode(
        F.when(F.col("windows") > 0, F.sequence(F.lit(0).cast("long"), F.col("windows") - 1))
        .otherwise(F.array().cast("array<long>"))
    )
    expected = frame.select("profile", "suite_id", "active_from", "width_minutes", k.alias("k")).select(
        "profile", "suite_id",
        add_minutes(F.col("active_from"), F.col("k") * F.col("width_minutes")).alias("test_set_from"),
        F.lit(True).alias("is_expected"),
    )
    present = (
        staged.join(suites.select("suite_id"), "suite_id", "left_semi")
        .select("profile", "suite_id", "test_set_from")
        .distinct()
        .withColumn("is_present", F.lit(True))
    )
    joined = expected.join(present, ["profile", "suite_id", "test_set_from"], "full")
    problem = F.when(F.col("is_present").isNull(), "missing").when(F.col("is_expected").isNull(), "unexpected")
    return joined.select("profile", "suite_id", "test_set_from", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def time_order_ok(settings: dict[str, ProfileSettings]) -> Column:
    """Row passes: from < to < created, exact width and exact creation lag; nulls fail."""
    width = setting(settings, "window_minutes")
    lag = setting(settings, "lag_minutes")
    rule = (
        (F.col("test_set_from") < F.col("test_set_to"))
        & (F.col("test_set_to") < F.col("created_at"))
        & (add_minutes(F.col("test_set_from"), width) == F.col("test_set_to"))
        & (add_minutes(F.col("test_set_to"), lag) == F.col("created_at"))
    )
    return F.coalesce(rule, F.lit(False))


def check_time_order(staged: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """Every staged row breaking the time order, width or creation lag, repeats included."""
    return staged.where(~time_order_ok(settings)).select(
        "profile", "batch_id", "suite_id", "type", "test_set_from", "test_set_to", "created_at"
    )


def current_winner_ok() -> Column:
    first = first_entry()["model_name"]
    return F.coalesce(
        F.col("payload_ok") & stored_winner().isNotNull() & first.isNotNull() & (stored_winner() == first),
        F.lit(False),
    )


def challenge_winner_ok() -> Column:
    names = F.transform(entries(), lambda e: e["model_name"])
    ok = (
        F.col("payload_ok")
        & stored_winner().isNotNull()
        & F.array_contains(names, stored_winner())
        & (stored_winner() == select_winner(entries()))
    )
    return F.coalesce(ok, F.lit(False))


def check_current_winner(current: DataFrame) -> DataFrame:
    """Current rows whose win_model is not exactly the single entry's name."""
    parsed = parse_payload(current)
    return parsed.where(~current_winner_ok()).select(
        "batch_id", "suite_id", "type", "test_set_from",
        stored_winner().alias("win_model"), first_entry()["model_name"].alias("first_model"),
    )


def check_challenge_winner(challenge: DataFrame) -> DataFrame:
    """Challenge rows whose win_model is absent from the list or differs from the rule's pick."""
    parsed = parse_payload(challenge)
    return parsed.where(~challenge_winner_ok()).select(
        "batch_id", "suite_id", "type", "test_set_from",
        stored_winner().alias("win_model"), select_winner(entries()).alias("rule_winner"),
    )


def entry_scores_ordered(e: Column, settings: dict[str, ProfileSettings], strict: bool = False) -> Column:
    """All four statistics present and ``score_min <= min <= avg <= max <= score_max``.

    With ``strict``, ``avg`` must lie truly between ``min`` and ``max``.
    """
    lo, hi = setting(settings, "score_min"), setting(settings, "score_max")
    ok = (
        e["min"].isNotNull() & e["avg"].isNotNull() & e["max"].isNotNull() & e["std"].isNotNull()
        & (lo <= e["min"]) & (e["min"] <= e["avg"]) & (e["avg"] <= e["max"]) & (e["max"] <= hi)
    )
    if strict:
        ok = ok & (e["min"] < e["avg"]) & (e["avg"] < e["max"])
    return F.coalesce(ok, F.lit(False))


def entry_bounds_ok(e: Column, settings: dict[str, ProfileSettings], strict: bool = False) -> Column:
    """The score-bounds check: ordered statistics on the scale and a non-negative spread."""
    return entry_scores_ordered(e, settings, strict) & F.coalesce(e["std"] >= 0, F.lit(False))


def check_score_bounds(staged: DataFrame, settings: dict[str, ProfileSettings], strict: bool = False) -> DataFrame:
    """Every payload entry outside ``score_min <= min <= avg <= max <= score_max`` or with std < 0.

    With ``strict``, an average equal to the minimum or maximum is reported too. By default it is not:
    a model with a single score has all three equal.
    """
    parsed = parse_payload(staged).where("payload_ok")
    # The outer form keeps Spark from inferring a non-empty filter that would parse the JSON again.
    flat = parsed.select(
        "profile", "batch_id", "suite_id", "type", "test_set_from",
        F.posexplode_outer(entries()).alias("pos", "e"),
    ).where(F.col("pos").isNotNull())
    return flat.where(~entry_bounds_ok(F.col("e"), settings, strict)).select(
        "profile", "batch_id", "suite_id", "type", "test_set_from", F.col("pos").cast("int"),
        F.col("e.model_name").alias("model_name"), F.col("e.min").alias("min"),
        F.col("e.avg").alias("avg"), F.col("e.max").alias("max"), F.col("e.std").alias("std"),
    )


def domain_rules(settings: dict[str, ProfileSettings], allowed: Column) -> Column:
    """Names of the broken domain rules of a parsed row, in rule order (an empty array if none).

    ``allowed`` is an array column holding every allowed model name.
    """
    ok = F.col("payload_ok")
    types = setting(settings, "task_types")
    names = F.transform(entries(), lambda e: e["model_name"])
    dur_bad = F.exists(
        entries(),
        lambda e: e["task_duration_sec"].isNull()
        | (e["task_duration_sec"] < setting(settings, "duration_min"))
        | (e["task_duration_sec"] > setting(settings, "duration_max")),
    )
    pool_bad = F.exists(entries(), lambda e: e["model_name"].isNull() | ~F.array_contains(allowed, e["model_name"]))
    size = F.col("test_set_size")
    rules = [
        ("json", ~ok),
        ("type", ~F.coalesce(F.array_contains(types, F.col("type")), F.lit(False))),
        ("eval_model", F.col("eval_model").isNull() | (F.col("eval_model") != setting(settings, "eval_model"))),
        ("size", size.isNull() | (size < setting(settings, "size_min")) | (size > setting(settings, "size_max"))),
        ("entries", ok & F.coalesce(F.array_size(entries()) != setting(settings, "models_per_row"), F.lit(True))),
        ("distinct", ok & F.coalesce(F.array_size(F.array_distinct(names)) != F.array_size(names), F.lit(False))),
        ("pool", ok & F.coalesce(pool_bad, F.lit(False))),
        ("duration", ok & F.coalesce(dur_bad, F.lit(False))),
        ("win_null", ok & stored_winner().isNull()),
    ]
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )


# The model pool is a catalogue of model names; more rows than this means it is not.
MAX_POOL = 100_000


def pool_name_list(pool: DataFrame) -> list[str]:
    """The allowed model names, sorted. The pool is a small catalogue (one row per model)."""
    names = [r[0] for r in pool.select("model_name").limit(MAX_POOL + 1).collect()]
    if len(names) > MAX_POOL:
        raise ValueError(f"model_pool holds more than {MAX_POOL} names")
    return sorted({n for n in names if n is not None})


def pool_names(pool: DataFrame) -> Column:
    """The allowed model names as a literal array column.

    Read once; membership tests then run as a plain expression on each row, with no join.
    """
    return F.array(*[F.lit(n) for n in pool_name_list(pool)]).cast("array<string>")


def check_domains(staged: DataFrame, settings: dict[str, ProfileSettings], pool: DataFrame) -> DataFrame:
    """One row per staged row and broken domain rule."""
    parsed = parse_payload(staged)
    return parsed.select(
        *ROW_ID, F.explode_outer(domain_rules(settings, pool_names(pool))).alias("rule")
    ).where(F.col("rule").isNotNull()).select("profile", "batch_id", "suite_id", "type", "test_set_from", "rule")


def winner_ok(settings: dict[str, ProfileSettings]) -> Column:
    """The profile's winner check: single-entry name for 'current', the rule for 'challenge'."""
    return F.when(F.col("profile") == "current", current_winner_ok()).otherwise(challenge_winner_ok())


def table_summary(staged: DataFrame, settings: dict[str, ProfileSettings], pool: DataFrame) -> DataFrame:
    """One line per profile: size, coverage, entry counts and violation totals, in one pass."""
    parsed = parse_payload(staged)
    allowed = pool_names(pool)
    bounds_bad = F.coalesce(
        F.col("payload_ok") & F.exists(entries(), lambda e: ~entry_bounds_ok(e, settings)), F.lit(False)
    )
    flags = parsed.select(
        "profile", "suite_id", "test_set_from", "type", "payload_ok",
        F.when(F.col("payload_ok"), F.array_size(entries())).alias("n_entries"),
        (~time_order_ok(settings)).alias("time_bad"),
        (~winner_ok(settings)).alias("winner_bad"),
        bounds_bad.alias("bounds_bad"),
        (F.size(domain_rules(settings, allowed)) > 0).alias("domain_bad"),
    )
    # Totals per (profile, suite, window, type) first: the exact distinct counts then run over
    # distinct keys instead of every staged row.
    per_key = flags.groupBy("profile", "suite_id", "test_set_from", "type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("n_entries").alias("min_entries"),
        F.max("n_entries").alias("max_entries"),
        F.count_if(~F.col("payload_ok")).alias("bad_json"),
        F.count_if("time_bad").alias("time_violations"),
        F.count_if("winner_bad").alias("winner_violations"),
        F.count_if("bounds_bad").alias("bound_violations"),
        F.count_if("domain_bad").alias("domain_violations"),
    )
    totals = ["rows", "bad_json", "time_violations", "winner_violations", "bound_violations", "domain_violations"]
    return per_key.groupBy("profile").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count_distinct("suite_id").alias("suites"),
        F.count_distinct("suite_id", "test_set_from").alias("windows"),
        F.count_distinct("type").alias("types"),
        F.min("min_entries").cast("int").alias("min_entries"),
        F.max("max_entries").cast("int").alias("max_entries"),
        *[F.sum(c).cast("long").alias(c) for c in totals[1:]],
    ).select("profile", "rows", "suites", "windows", "types", "min_entries", "max_entries", *totals[1:])


def quarantine_reasons(settings: dict[str, ProfileSettings], allowed: Column) -> Column:
    """Broken rules of a parsed row, in order; only 'json' when the payload does not parse.

    Rules: json, type, eval_model, size, times, entries, model, scores, duration, winner.
    """
    ok = F.col("payload_ok")
    types = setting(settings, "task_types")
    names = F.transform(entries(), lambda e: e["model_name"])
    size = F.col("test_set_size")
    times = ~F.coalesce(
        (add_minutes(F.col("test_set_from"), setting(settings, "window_minutes")) == F.col("test_set_to"))
        & (add_minutes(F.col("test_set_to"), setting(settings, "lag_minutes")) == F.col("created_at")),
        F.lit(False),
    )
    count_bad = F.coalesce(
        (F.array_size(entries()) != setting(settings, "models_per_row")) | (F.array_size(F.array_distinct(names)) != F.array_size(names)),
        F.lit(True),
    )
    model_bad = F.exists(entries(), lambda e: ~F.coalesce(F.array_contains(allowed, e["model_name"]), F.lit(False)))
    scores_bad = F.exists(entries(), lambda e: ~entry_scores_ordered(e, settings))
    dur_bad = F.exists(
        entries(),
        lambda e: ~F.coalesce(
            e["task_duration_sec"].between(setting(settings, "duration_min"), setting(settings, "duration_max")),
            F.lit(False),
        ),
    )
    winner_bad = ~stored_winner().eqNullSafe(select_winner(entries()))
    later = [
        ("type", ~F.coalesce(F.array_contains(types, F.col("type")), F.lit(False))),
        ("eval_model", ~F.coalesce(F.col("eval_model") == setting(settings, "eval_model"), F.lit(False))),
        ("size", size.isNull() | (size < setting(settings, "size_min")) | (size > setting(settings, "size_max"))),
        ("times", times),
        ("entries", count_bad),
        ("model", model_bad),
        ("scores", scores_bad),
        ("duration", dur_bad),
        ("winner", winner_bad),
    ]
    checked = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in later]), lambda x: x.isNotNull()
    )
    return F.when(~ok, F.array(F.lit("json"))).otherwise(checked)


def quarantine_flags(staged: DataFrame, settings: dict[str, ProfileSettings], pool: DataFrame) -> DataFrame:
    """Staged rows with a ``reasons`` array (empty for rows that pass every rule)."""
    return parse_payload(staged).withColumn("reasons", quarantine_reasons(settings, pool_names(pool)))
