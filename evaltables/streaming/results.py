"""Streaming ingest of staged result batches into the keyed results tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.merge import keyed_view, merge_into, read_keyed_or_empty
from ..sources.tables import PROFILES, STAGED_SCHEMA


def read_staged_stream(spark: SparkSession, folders: dict[str, str], files_per_trigger: int = 100) -> DataFrame:
    """Both profiles' staged rows as one stream with a ``profile`` column."""
    parts = [
        spark.readStream.schema(STAGED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)
        .select(F.lit(profile).alias("profile"), "*")
        for profile, folder in folders.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_results_stream(staged: DataFrame, keyed_root: str, checkpoint: str) -> StreamingQuery:
    """Upserts every micro-batch into ``<keyed_root>/<profile>``.

    The upsert keeps the highest batch_id per key and the set of delivering batches, so replaying
    a micro-batch after a failure leaves the tables unchanged: the sink is idempotent and the
    checkpoint makes the source exactly-once, which together give exactly-once results.
    """

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        for profile in PROFILES:
            rows = batch.where(F.col("profile") == profile).drop("profile")
            if not rows.isEmpty():
                merge_into(rows, f"{keyed_root}/{profile}")

    return staged.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).start()


def read_keyed_tables(spark: SparkSession, keyed_root: str) -> DataFrame:
    parts = [keyed_view(read_keyed_or_empty(spark, f"{keyed_root}/{p}"), p) for p in PROFILES]
    return parts[0].unionByName(parts[1])
