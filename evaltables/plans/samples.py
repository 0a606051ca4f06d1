"""Replace both results tables by sample results for a chosen start and number of windows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import entries, parse_payload, stored_winner
from ..functions.timegrid import add_minutes, ts_literal
from ..operators import generate
from ..operators.profiles import ProfileSettings
from ..operators.validation import validate_stored
from .store import append_evals, read_evals, reset_table


def suites_from(suites: DataFrame, start: datetime, periods: int, s: ProfileSettings) -> DataFrame:
    """The suites, each active for ``periods`` windows of the profile from ``start``."""
    begin = ts_literal(start)
    return suites.withColumn("active_from", begin).withColumn("active_to", add_minutes(begin, periods * s.window_minutes))


def rebuild_sample_tables(
    suites: DataFrame, settings: dict[str, ProfileSettings], pool_names: list[str], tables: dict[str, str],
    start: datetime, periods: int, seed: int,
) -> DataFrame:
    """Drops the catalog tables named in ``tables`` (one for each profile) and fills them anew.

    Every suite gets one row for each of ``periods`` windows from ``start`` and each task type. The stored
    rows are checked; a table that breaks a check fails the job. Returns all rows of the tables.
    """
    spark, parts = suites.sparkSession, []
    for profile, name in tables.items():
        s = settings[profile]
        active = suites_from(suites, start, periods, s)
        location = reset_table(spark, name)
        append_evals(generate.as_staged(generate.generate_results(active, s, pool_names, seed)), location, name)
        spark.catalog.refreshTable(name)
        stored = read_evals(spark, location).select(F.lit(profile).alias("profile"), "*")
        broken = validate_stored(stored, active, {profile: s}).where("violations > 0").groupBy("check").agg(F.sum("violations"))
        if found := {check: n for check, n in broken.collect()}:
            raise ValueError(f"{name} breaks checks: {found}")
        parts.append(stored)
    rows = parse_payload(parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0])
    return rows.select(
        "profile", "suite_id", "test_set_from", "type", "id", "test_set_to", "created_at", "eval_model",
        "test_set_size", stored_winner().alias("win_model"), entries().alias("eval"),
    )
