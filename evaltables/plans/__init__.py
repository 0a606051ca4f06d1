"""End-to-end plans that write tables: loads, merges, quarantines and the daily refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import fresh_location


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a new Parquet table under the output root and returns a scan of it.

    Writing cuts the lineage: the returned frame reads the stored files, not the plan that made
    them, so a lost executor re-reads files instead of recomputing the whole job.
    """
    spark = df.sparkSession
    location = fresh_location(spark, name)
    df.write.mode("errorifexists").parquet(location)
    return spark.read.schema(df.schema).parquet(location)
