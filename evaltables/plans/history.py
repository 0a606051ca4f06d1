"""The version history of results: every delivered version with the period in which it was valid.

The history is partitioned by the date of the window start. New deliveries are joined with the stored
versions of the dates that they touch, numbered again and written in their place. A delivery that is
already in the history changes nothing, and batches may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import parse_payload, stored_winner
from ..operators.reports import utc_date
from ..session import checkpoint_root
from .merge import _same_dates
from .store import _exists

RESULT = ["profile", "suite_id", "test_set_from", "type"]
HISTORY_SCHEMA = (
    "profile string, suite_id bigint, test_set_from timestamp, type string, version int, batch_id bigint, "
    "valid_from timestamp, valid_to timestamp, win_model string, winner_changed boolean, window_date date"
)


def read_history(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(location)


def _delivered(staged: DataFrame) -> DataFrame:
    """One row per result and batch; rows repeated within a batch are copies."""
    return parse_payload(staged.dropDuplicates([*RESULT, "batch_id"])).select(
        *RESULT, "batch_id", F.col("created_at").alias("valid_from"), stored_winner().alias("win_model"),
        utc_date(F.col("test_set_from")).alias("window_date"),
    )


def number_versions(delivered: DataFrame) -> DataFrame:
    """Numbers each result's versions by batch and closes each one where the next begins."""
    by_batch = Window.partitionBy(*RESULT).orderBy("batch_id")
    version = F.row_number().over(by_batch)
    changed = (version > 1) & ~F.col("win_model").eqNullSafe(F.lag("win_model").over(by_batch))
    return delivered.select(
        *RESULT, version.alias("version"), "batch_id", "valid_from", F.lead("valid_from").over(by_batch).alias("valid_to"),
        "win_model", changed.alias("winner_changed"), "window_date",
    )


def record_versions(staged: DataFrame, location: str) -> DataFrame:
    """Adds the staged deliveries of both profiles to the history at ``location`` and returns all of it."""
    spark = staged.sparkSession
    checkpoint_root(spark)
    delivered = _delivered(staged)
    if _exists(spark, location):
        touched = _same_dates(staged.select(utc_date(F.col("test_set_from")).alias("window_date")))
        known = read_history(spark, location).where(touched).select(*delivered.columns)
        delivered = known.unionByName(delivered).dropDuplicates([*RESULT, "batch_id"])
    # Computed before the files that it reads are replaced.
    numbered = number_versions(delivered).checkpoint(eager=True)
    (
        numbered.repartitionByRange("window_date", "suite_id", "test_set_from").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("window_date").parquet(location)
    )
    return read_history(spark, location)


def valid_at(history: DataFrame, moment) -> DataFrame:
    """The results as they were known at ``moment``: the newest version created by then."""
    newest = Window.partitionBy(*RESULT).orderBy(F.desc("version"))
    known = history.where(F.col("valid_from") <= moment)
    return known.withColumn("age", F.row_number().over(newest)).where("age = 1").drop("age")
