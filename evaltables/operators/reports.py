"""Reports over the staged result tables of both profiles.

Each function takes the union of both staged tables with a ``profile`` column
(:func:`evaltables.sources.read_staged_both`) and runs as one job over it. Grouped counts use
hash aggregation with map-side partial aggregation, so a hot suite or type never sends its rows
through one task; top-k listings use a per-partition group limit before their shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timegrid import MICROS_PER_HOUR, seconds_between, ts_literal
from ..sources.tables import PROFILES
from .profiles import ProfileSettings, setting

STAGED_COLUMNS = (
    "batch_id", "suite_id", "type", "eval_model", "test_set_from", "test_set_to",
    "test_set_size", "eval_json", "created_at",
)


def utc_date(ts):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _all_profiles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(p,) for p in PROFILES], "profile string")


def row_count(staged: DataFrame) -> DataFrame:
    """Rows per profile, all rows counted; a profile with an empty table reports 0."""
    counts = staged.groupBy("profile").agg(F.count(F.lit(1)).alias("cnt"))
    names = _all_profiles(staged.sparkSession)
    return names.join(counts, "profile", "left").select(
        "profile", F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt")
    )


def type_counts(staged: DataFrame) -> DataFrame:
    """Rows per profile and exact stored type value."""
    return staged.groupBy("profile", "type").agg(F.count(F.lit(1)).alias("cnt"))


def window_counts(staged: DataFrame) -> DataFrame:
    """Rows per profile, suite and window start, every window present reported."""
    return staged.groupBy("profile", "suite_id", "test_set_from").agg(F.count(F.lit(1)).alias("cnt"))


def distinct_windows(staged: DataFrame) -> DataFrame:
    """Exact number of distinct window starts per profile and suite."""
    return staged.groupBy("profile", "suite_id").agg(
        F.count_distinct("test_set_from").alias("unique_times")
    )


def size_stats(staged: DataFrame) -> DataFrame:
    """Mean, smallest and largest test-set size per profile and stored type."""
    return staged.groupBy("profile", "type").agg(
        F.avg("test_set_size").alias("avg_test_set_size"),
        F.min("test_set_size").alias("min_test_set_size"),
        F.max("test_set_size").alias("max_test_set_size"),
    )


def daily_counts(staged: DataFrame) -> DataFrame:
    """Rows per profile and UTC date of the window start."""
    return staged.groupBy("profile", utc_date(F.col("test_set_from")).alias("eval_date")).agg(
        F.count(F.lit(1)).alias("eval_count")
    )


def window_type_listing(staged: DataFrame, n: int = 20) -> DataFrame:
    """First ``n`` rows per profile by window start, type (code point order), suite and batch."""
    w = Window.partitionBy("profile").orderBy("test_set_from", "type", "suite_id", "batch_id")
    return (
        staged.select("profile", "test_set_from", "type", "suite_id", "batch_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("profile", F.col("rank").cast("int"), "test_set_from", "type", "suite_id", "batch_id")
    )


def preview(staged: DataFrame, n: int = 3) -> DataFrame:
    """Any ``n`` complete rows per profile. A plain limit per profile: no sort, no full scan."""
    parts = [staged.where(F.col("profile") == p).limit(n) for p in PROFILES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("profile", *STAGED_COLUMNS)


def time_gaps(staged: DataFrame) -> DataFrame:
    """Window length in hours and creation delay in minutes, fractional, for every row."""
    return staged.select(
        "profile", "batch_id", "suite_id", "type", "test_set_from", "test_set_to", "created_at",
        (seconds_between(F.col("test_set_from"), F.col("test_set_to")) / 3600.0).alias("hours_diff_set"),
        (seconds_between(F.col("test_set_to"), F.col("created_at")) / 60.0).alias("minutes_diff_created"),
    )


def window_hours(staged: DataFrame) -> DataFrame:
    """Window length in whole hours, truncated toward zero, for every row."""
    diff = F.unix_micros("test_set_to") - F.unix_micros("test_set_from")
    hours = F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_HOUR))).otherwise(
        -F.floor(-diff / F.lit(MICROS_PER_HOUR))
    )
    return staged.select(
        "profile", "batch_id", "suite_id", "type", "test_set_from", "test_set_to", "created_at",
        hours.cast("long").alias("hour_diff"),
    )


def window_lookup(staged: DataFrame, ts: datetime = datetime(2025, 12, 15)) -> DataFrame:
    """Every row whose window starts exactly at ``ts`` (UTC), ordered by profile, suite and type.

    The equality filter reaches the Parquet scan as a pushed filter.
    """
    return (
        staged.where(F.col("test_set_from") == ts_literal(ts))
        .select("profile", "suite_id", "type", "test_set_from", "batch_id", "eval_json")
        .orderBy("profile", "suite_id", "type")
    )


def duplicate_results(staged: DataFrame) -> DataFrame:
    """Result keys delivered more than once: rows, batches, distinct payload texts, creation span.

    Copies inside one batch are identical, so rows are first collapsed per (key, batch, payload)
    with a partial hash aggregate; each remaining row is one batch's version of the key, and the
    distinct payload count then runs over versions, not copies.
    """
    key = ["profile", "suite_id", "test_set_from", "type"]
    versions = staged.groupBy(*key, "batch_id", "eval_json").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )
    return (
        versions.groupBy(*key)
        .agg(
            F.sum("n").alias("row_count"),
            F.count_distinct("batch_id").alias("batches"),
            F.count_distinct("eval_json").alias("payloads"),
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
        )
        .where(F.col("row_count") > 1)
        .select(*key, F.col("row_count").cast("long"), "batches", "payloads", "first_created", "last_created")
    )


def late_results(staged: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """Rows created more than the profile's lag after their window closed, copies collapsed.

    The lateness test is per row, so it runs before the de-duplication shuffle, which then only
    sees late rows.
    """
    lag = setting(settings, "lag_minutes")
    late = seconds_between(F.col("test_set_to"), F.col("created_at")) / 60.0 - lag
    return (
        staged.withColumn("late_minutes", late)
        .where(F.col("late_minutes") > 0)
        .dropDuplicates(["profile", "batch_id", "suite_id", "test_set_from", "type"])
        .select("profile", "batch_id", "suite_id", "test_set_from", "type", "test_set_to",
                "created_at", "late_minutes")
    )


def delivery_sla(staged: DataFrame, settings: dict[str, ProfileSettings]) -> DataFrame:
    """Per profile, suite and UTC day of the window start: delivered results, how many arrived
    within the profile's lag after their window closed, that share, and the worst delay beyond
    the lag in minutes (negative when every result came early).

    Copies of one batch collapse to one delivery; corrections re-sent in later batches count as
    further deliveries. The per-row delay is computed before the de-duplication shuffle.
    """
    lag = setting(settings, "lag_minutes")
    delay = seconds_between(F.col("test_set_to"), F.col("created_at")) / 60.0 - lag
    deliveries = staged.select(
        "profile", "batch_id", "suite_id", "test_set_from", "type", delay.alias("delay_minutes")
    ).dropDuplicates(["profile", "batch_id", "suite_id", "test_set_from", "type"])
    per_day = deliveries.groupBy("profile", "suite_id", utc_date(F.col("test_set_from")).alias("eval_date")).agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("delay_minutes") <= 0).alias("on_time"),
        F.max("delay_minutes").alias("worst_delay_minutes"),
    )
    return per_day.select(
        "profile", "suite_id", "eval_date", "results", "on_time",
        (F.col("on_time") / F.col("results")).alias("on_time_share"), "worst_delay_minutes",
    )
