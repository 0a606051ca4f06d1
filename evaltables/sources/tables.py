"""Typed readers. Every reader applies a declared schema; nothing is inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Staged result rows as delivered: the result row shape plus delivery batch and suite.
STAGED_SCHEMA = (
    "batch_id bigint, suite_id bigint, type string, eval_model string, "
    "test_set_from timestamp, test_set_to timestamp, test_set_size int, "
    "eval_json string, created_at timestamp"
)

# Raw per-item judge scores.
SCORES_SCHEMA = (
    "score_id bigint, suite_id bigint, item_id bigint, type string, model_name string, "
    "judge string, score int, task_duration_sec int, scored_at timestamp, "
    "ingested_at timestamp, feedback string"
)

# The allowed values each result profile should obey.
PROFILE_SCHEMA = (
    "profile string, window_minutes int, models_per_row int, lag_minutes int, "
    "task_types array<string>, eval_model string, size_min int, size_max int, "
    "duration_min int, duration_max int, score_min double, score_max double"
)

POOL_SCHEMA = "model_name string, family string, pool_rank int, added_at timestamp"

SUITES_SCHEMA = (
    "suite_id bigint, suite_name string, owner string, active_from timestamp, "
    "active_to timestamp, created_at timestamp"
)

PROFILES = ("current", "challenge")


@dataclass(frozen=True)
class TableFolder:
    """A folder holding one Parquet table per name, as ``<folder>/<name>.parquet``."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def staged(self, profile: str) -> str:
        return self.path(f"{profile}_eval_batches")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_staged(spark: SparkSession, path: str, profile: str | None = None) -> DataFrame:
    """Staged result rows; with ``profile`` given, a leading ``profile`` column is added."""
    df = _read(spark, path, STAGED_SCHEMA)
    if profile is None:
        return df
    return df.select(F.lit(profile).alias("profile"), *df.columns)


def read_staged_both(spark: SparkSession, folder: TableFolder | str) -> DataFrame:
    """Both staged tables as one frame with a ``profile`` column ('current', 'challenge').

    Reports over both profiles run as one job over this union instead of one job per table.
    """
    folder = folder if isinstance(folder, TableFolder) else TableFolder(folder)
    parts = [read_staged(spark, folder.staged(p), p) for p in PROFILES]
    return parts[0].unionByName(parts[1])


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SCORES_SCHEMA)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, PROFILE_SCHEMA)


def read_pool(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, POOL_SCHEMA)


def read_suites(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SUITES_SCHEMA)
