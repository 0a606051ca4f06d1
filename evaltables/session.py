"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.evaltables.output.dir"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and turn on adaptive execution.

    Window bounds, calendar dates and the six-hour grid are all defined in UTC, so a session in
    another zone would shift every date and hour. AQE coalesces small shuffle partitions and splits
    skewed join partitions at run time. Streams keep their state in RocksDB, on disk rather than in
    the executors' heap, because every score id ever seen stays in it. Rows go to Python workers in
    batches of limited bytes, so that long texts don't fill an executor's memory.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    spark.conf.set(STATE_STORE_CONF, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; it is read from the session. Only a local
    session without the setting gets a fresh private folder, so tests run without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        current = tempfile.mkdtemp(prefix="evaltables-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs: ``spark.evaltables.output.dir`` or under the checkpoint root."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/evaltables-tables"


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the output root, for one run of a job."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
