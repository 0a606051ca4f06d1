"""Loading staged batches into results tables.

Two modes. :func:`load_results` appends every staged row, as a plain append does (rerunning it
adds the rows again). :func:`resume_load` is restartable: it records committed batch ids per
profile, skips them on the next run, loads each pending batch once (identical re-deliveries
collapse), and writes them into one folder for each load. A run that stops before recording its
commits is redone by the next run, which writes into the same folder in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .store import RESULTS_SCHEMA, STORED_COLUMNS, _exists, append_evals, assign_ids, conform_rows, layout_by_type

COMMIT_SCHEMA = "profile string, batch_id bigint, load int"
BATCH_KEY = ["batch_id", "suite_id", "test_set_from", "type"]


def load_results(staged: DataFrame, location: str, name: str | None = None) -> tuple[int, DataFrame]:
    """Appends all staged rows (repeats included) with new ids; returns (count, appended rows)."""
    return append_evals(staged, location, name)


def committed_batches(spark: SparkSession, log_location: str) -> DataFrame:
    if not _exists(spark, log_location):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    return spark.read.schema(COMMIT_SCHEMA).parquet(log_location)


def pending_rows(staged: DataFrame, profile: str, log_location: str) -> DataFrame:
    """Staged rows of batches not yet committed for ``profile``, one row per delivered row key."""
    done = committed_batches(staged.sparkSession, log_location).where(F.col("profile") == profile).select("batch_id")
    return staged.join(done, "batch_id", "left_anti").dropDuplicates(BATCH_KEY)


def next_load(spark: SparkSession, profile: str, log_location: str) -> int:
    """The number of the profile's next load: one more than its last committed one."""
    done = committed_batches(spark, log_location).where(F.col("profile") == profile)
    return (done.agg(F.max("load")).first()[0] or 0) + 1


def write_batches(pending: DataFrame, location: str, number: int) -> None:
    """Writes the pending batches into the folder of one load, replacing any earlier attempt at it."""
    rows, _, _ = assign_ids(conform_rows(pending), location)
    (
        layout_by_type(rows.select(*STORED_COLUMNS)).withColumn("load", F.lit(number)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(location)
    )


def record_commits(pending: DataFrame, profile: str, log_location: str, number: int) -> None:
    done = pending.select(F.lit(profile).alias("profile"), "batch_id", F.lit(number).alias("load")).distinct()
    done.coalesce(1).write.mode("append").parquet(log_location)  # one short row for each batch


def resume_load(staged: DataFrame, profile: str, location: str, log_location: str) -> None:
    """Loads the batches of one profile that are not yet committed.

    The pending set is materialised first so that writing the commits cannot change it. Commits
    are recorded only after the data is in place; a stop before that reloads the same batches into
    the same folder on the next run, replacing the partial attempt.
    """
    spark = staged.sparkSession
    checkpoint_root(spark)
    pending = pending_rows(staged, profile, log_location).checkpoint(eager=True)
    if pending.isEmpty():
        return
    number = next_load(spark, profile, log_location)
    write_batches(pending, location, number)
    record_commits(pending, profile, log_location, number)


def read_loaded(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(RESULTS_SCHEMA).parquet(location).select(*STORED_COLUMNS)
