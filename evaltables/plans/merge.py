"""Keyed results tables: one row per (suite_id, test_set_from, type), latest delivery wins.

Merging is an upsert by rewrite of the affected partitions. The keyed table is partitioned by
the UTC date of the window start; a merge reads only the dates present in the incoming rows
(partition pruning), combines them with the incoming rows, keeps per key the row with the
highest batch_id and the set of batch ids that delivered it, and overwrites just those dates.
Keeping the maximum and a set union makes the merge order-free and idempotent: merging batches
in any order, or a batch twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import utc_date
from ..session import checkpoint_root
from .store import _exists

KEY = ["suite_id", "test_set_from", "type"]
VALUE_COLUMNS = ["batch_id", "test_set_to", "test_set_size", "created_at", "eval_model", "eval_json"]
KEYED_SCHEMA = (
    "suite_id bigint, test_set_from timestamp, type string, batch_id bigint, test_set_to timestamp, "
    "test_set_size int, created_at timestamp, eval_model string, eval_json string, "
    "batch_ids array<bigint>, window_date date"
)


def read_keyed(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(KEYED_SCHEMA).parquet(location)


def read_keyed_or_empty(spark: SparkSession, location: str) -> DataFrame:
    return read_keyed(spark, location) if _exists(spark, location) else spark.createDataFrame([], KEYED_SCHEMA)


def _incoming(staged: DataFrame) -> DataFrame:
    return staged.select(
        *KEY, *VALUE_COLUMNS, F.array("batch_id").alias("batch_ids"),
        utc_date(F.col("test_set_from")).alias("window_date"),
    )


def merge_keyed(rows: DataFrame) -> DataFrame:
    """Collapses rows of the keyed shape to one per key: highest batch_id, union of batch ids."""
    latest = F.max_by(F.struct(*VALUE_COLUMNS), "batch_id")
    merged = rows.select("*", F.explode("batch_ids").alias("delivered_by")).groupBy(*KEY).agg(
        latest.alias("v"), F.collect_set("delivered_by").alias("batch_ids"), F.first("window_date").alias("window_date")
    )
    return merged.select(*KEY, *[F.col(f"v.{c}").alias(c) for c in VALUE_COLUMNS],
                         F.array_sort("batch_ids").alias("batch_ids"), "window_date")


def _same_dates(incoming: DataFrame) -> Column:
    """Filter on the incoming rows' dates, at most one value a calendar day, so that only these are read."""
    dates = [r[0] for r in incoming.select("window_date").distinct().collect()]
    same = F.col("window_date").isin([d for d in dates if d is not None])
    return same | F.col("window_date").isNull() if None in dates else same


def merge_into(staged: DataFrame, location: str) -> DataFrame:
    """Upserts staged rows of one profile into the keyed table at ``location``; returns the table."""
    spark = staged.sparkSession
    checkpoint_root(spark)
    incoming = _incoming(staged)
    if _exists(spark, location):
        combined = read_keyed(spark, location).where(_same_dates(incoming)).unionByName(incoming)
    else:
        combined = incoming
    # Materialise before overwriting: the new rows must not be read from files being replaced.
    merged = merge_keyed(combined).checkpoint(eager=True)
    # Range partitioning spreads a busy date over several writers instead of one task per date.
    (
        merged.repartitionByRange("window_date", "suite_id", "test_set_from").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("window_date").parquet(location)
    )
    return read_keyed(spark, location)


def keyed_view(keyed: DataFrame, profile: str) -> DataFrame:
    return keyed.select(
        F.lit(profile).alias("profile"), *KEY, *VALUE_COLUMNS, F.size("batch_ids").cast("int").alias("versions")
    )
