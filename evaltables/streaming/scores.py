"""Streaming jobs over the judge-score feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.timegrid import add_minutes, grid_start
from ..operators.rollup import GROUP, sums_by, window_statistics, window_sums
from ..operators.scores import SCORE_COLUMNS
from ..sources.tables import SCORES_SCHEMA

WIDTH_MINUTES = 360
AT_END = -1  # batch number of the windows written when the input ends


def read_score_stream(spark: SparkSession, folder: str, files_per_trigger: int = 100) -> DataFrame:
    """Judge scores as a stream from Parquet files arriving in ``folder``."""
    return spark.readStream.schema(SCORES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def dedupe_score_stream(scores: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    """Passes the first arrival of each score_id and drops later copies; appends to ``out``.

    Every id stays in the checkpointed state, so a copy is recognised however late it comes, and a
    file that arrives out of order loses none of its new ids.
    """
    return (
        scores.dropDuplicates(["score_id"]).select(*SCORE_COLUMNS).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", out).start()
    )


def rollup_score_stream(scores: DataFrame, out: str, late_out: str, checkpoint: str,
                        allowed_lateness_minutes: int = 120) -> StreamingQuery:
    """Six-hour per-model window statistics from a score stream, emitted once each window is final.

    A score counts once per score_id, if it lies on the 1-5 scale and arrives at most
    ``allowed_lateness_minutes`` after its window ends. All later scores, and those without a time,
    go to ``late_out``.

    Each micro-batch leaves the sums of its windows under ``checkpoint``. A window closes when scores
    arrive (``ingested_at``) from after its deadline; a score dated in the future therefore closes
    nothing. If a file comes out of order and adds to a closed window, the window is written again and
    :func:`read_rollup` takes its newest version. A replayed micro-batch replaces its own folders.
    Call :func:`close_open_windows` when the input has ended.
    """
    minutes = WIDTH_MINUTES + allowed_lateness_minutes
    sums, arrived = f"{checkpoint}/sums", f"{checkpoint}/arrived"

    def roll(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        deadline = add_minutes(grid_start(F.col("scored_at"), WIDTH_MINUTES), minutes)
        rows = batch.withColumn("on_time", F.coalesce(F.col("ingested_at") <= deadline, F.lit(False))).persist()
        rows.where("not on_time").select(*SCORE_COLUMNS).write.mode("overwrite").parquet(f"{late_out}/batch={number}")
        closes = add_minutes(F.col("test_set_from"), minutes)
        (
            window_sums(rows.where("on_time"), WIDTH_MINUTES)
            .withColumn("closes_at", closes).withColumn("closes_on", F.to_date("closes_at"))
            .write.mode("overwrite").partitionBy("closes_on").parquet(f"{sums}/batch={number}")
        )
        before = spark.read.parquet(f"{arrived}/batch={number - 1}").first()[0] if number else 0
        now = max(before, rows.agg(F.max(F.unix_micros("ingested_at"))).first()[0] or 0)
        spark.range(1).select(F.lit(now).cast("bigint").alias("micros")).write.mode("overwrite").parquet(f"{arrived}/batch={number}")
        rows.unpersist()

        totals = _read_sums(spark, sums)
        start, end = F.timestamp_micros(F.lit(before)), F.timestamp_micros(F.lit(now))
        passed = F.col("closes_on").between(F.to_date(start), F.to_date(end)) & (F.col("closes_at") > start)
        added = (F.col("batch") == number) & (F.col("closes_on") <= F.to_date(end))
        due = totals.where((passed | added) & (F.col("closes_at") <= end)).select("closes_on", "closes_at").distinct()
        _write_windows(totals.join(due, ["closes_on", "closes_at"], "left_semi"), out, number)

    return (
        scores.dropDuplicates(["score_id"]).writeStream.foreachBatch(roll)
        .option("checkpointLocation", f"{checkpoint}/stream").start()
    )


def close_open_windows(spark: SparkSession, out: str, checkpoint: str) -> None:
    """Writes the windows that no arrival has closed yet, once the input of a rollup has ended."""
    now = spark.read.parquet(f"{checkpoint}/arrived").agg(F.max("micros")).first()[0]
    still_open = F.col("closes_at") > F.timestamp_micros(F.lit(now))
    _write_windows(_read_sums(spark, f"{checkpoint}/sums").where(still_open), out, AT_END)


SUMS_SCHEMA = (
    "suite_id bigint, test_set_from timestamp, type string, model_name string, n bigint, s bigint, ss bigint, "
    "lo int, hi int, dur int, closes_at timestamp, batch bigint, closes_on date"
)
ROLLUP_SCHEMA = (
    "suite_id bigint, test_set_from timestamp, test_set_to timestamp, type string, model_name string, "
    "n bigint, avg double, min double, max double, std double, task_duration_sec int"
)


def _read_sums(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SUMS_SCHEMA).parquet(folder)


def _write_windows(sums: DataFrame, out: str, number: int) -> None:
    stats = window_statistics(sums_by(sums, GROUP, first=False), "challenge", WIDTH_MINUTES)
    stats.drop("profile").write.mode("overwrite").parquet(f"{out}/batch={number}")


def read_rollup(spark: SparkSession, out: str) -> DataFrame:
    """The newest version of every window's statistics."""
    rows = spark.read.schema(f"{ROLLUP_SCHEMA}, batch bigint").parquet(out)
    columns = [c for c in rows.columns if c != "batch"]
    newest = rows.groupBy(*GROUP).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
    return newest.select("row.*")


def read_late_scores(spark: SparkSession, late_out: str) -> DataFrame:
    """The scores that a rollup set aside."""
    return spark.read.schema(f"{SCORES_SCHEMA}, batch bigint").parquet(late_out).drop("batch")


def read_clean_scores(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).parquet(out)
