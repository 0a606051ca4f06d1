"""Rewrite results tables that many small appends have left with many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root, fresh_location
from .store import layout_by_type, read_evals, reserve_ids


def table_location(spark: SparkSession, name: str) -> str:
    return spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"]


def type_files(stored: DataFrame) -> DataFrame:
    """Per exact type of a stored table: its rows, the files that hold some of them, and these files' bytes."""
    by_file = stored.groupBy("type", F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")
    )
    return by_file.groupBy("type").agg(
        F.sum("rows").alias("result_rows"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes")
    )


def compact_table(spark: SparkSession, name: str, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrites a catalog table into files of about ``target_bytes`` that each hold one exact type.

    The rows, ids and payloads included, are written to a new folder, and the table moves there in one
    step once all of them are in place. A stop before that leaves the table as it was. The old files stay
    where they are, for their owner to keep or delete. Returns one row per type: ``type``, ``result_rows``,
    ``files_before``, ``files_after`` and ``bytes_after``.
    """
    checkpoint_root(spark)
    stored = read_evals(spark, table_location(spark, name))
    before = type_files(stored).select("type", F.col("files").alias("files_before")).checkpoint(eager=True)
    rows = stored.count()
    size = stored.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.sum("file_size")).first()[0] or 1
    location = fresh_location(spark, name)
    layout_by_type(stored, max(1, target_bytes * rows // size)).write.parquet(location)
    compacted = read_evals(spark, location)
    if (kept := compacted.count()) != rows:
        raise RuntimeError(f"{name} has {rows} rows, but {kept} were written")
    reserve_ids(spark, location, 0)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    after = type_files(compacted).join(before.withColumnRenamed("type", "of"), F.col("type").eqNullSafe(F.col("of")))
    return after.select("type", "result_rows", "files_before", F.col("files").alias("files_after"), F.col("bytes").alias("bytes_after"))
