"""The daily refresh: restartable load, keyed upsert, row checks and a per-profile report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import quarantine_flags
from ..operators.profiles import ProfileSettings
from ..sources.tables import PROFILES
from ..session import checkpoint_root
from .load import committed_batches, resume_load
from ..operators.reports import utc_date
from .merge import _incoming, _same_dates, keyed_view, merge_into
from .store import _exists

CHECKED_SCHEMA = (
    "batch_id bigint, suite_id bigint, test_set_from timestamp, type string, payload_ok boolean, "
    "reasons array<string>, profile string, window_date date"
)


@dataclass(frozen=True)
class RefreshLocations:
    """Where the refresh keeps its tables, all under one root folder."""

    root: str

    def loaded(self, profile: str) -> str:
        return f"{self.root}/loaded/{profile}"

    def commits(self) -> str:
        return f"{self.root}/loaded/_commits"

    def keyed(self, profile: str) -> str:
        return f"{self.root}/keyed/{profile}"

    def checked(self) -> str:
        return f"{self.root}/checked"


def read_checked(spark: SparkSession, where: RefreshLocations) -> DataFrame:
    """Every merged row's key with the rules it breaks; the quarantined rows are those with ``reasons``."""
    if not _exists(spark, where.checked()):
        return spark.createDataFrame([], CHECKED_SCHEMA)
    return spark.read.schema(CHECKED_SCHEMA).parquet(where.checked())


def check_merged(keyed: DataFrame, profile: str, settings: dict[str, ProfileSettings], pool: DataFrame,
                 where: RefreshLocations) -> None:
    """Checks whole dates of a keyed table and replaces what was recorded for these dates.

    The refresh passes the dates that new batches touched. After a change of the settings or the model
    pool, pass the whole keyed table.
    """
    flagged = quarantine_flags(keyed_view(keyed, profile), settings, pool)
    rows = flagged.withColumn("window_date", utc_date(F.col("test_set_from")))
    (
        rows.select(*[c.split()[0] for c in CHECKED_SCHEMA.split(", ")])
        .repartitionByRange("window_date", "suite_id", "test_set_from").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("profile", "window_date").parquet(where.checked())
    )


def daily_refresh(staged: DataFrame, settings: dict[str, ProfileSettings], pool: DataFrame,
                  where: RefreshLocations) -> DataFrame:
    """Runs the load, the upsert and the checks; returns one line of counts per profile.

    Only batches not yet committed are processed. They are materialised first, upserted into the
    keyed tables (an idempotent merge), the dates they touch are checked, and then they are loaded and
    committed; a stop anywhere in between leaves them uncommitted, so the next run repeats the merge
    harmlessly and loads them once. Rerunning on the same input changes no table.
    """
    spark = staged.sparkSession
    checkpoint_root(spark)
    done = committed_batches(spark, where.commits())
    pending = staged.join(done, ["profile", "batch_id"], "left_anti").checkpoint(eager=True)
    for profile in PROFILES:
        rows = pending.where(F.col("profile") == profile).drop("profile")
        if not rows.isEmpty():
            keyed = merge_into(rows, where.keyed(profile))
            check_merged(keyed.where(_same_dates(_incoming(rows))), profile, settings, pool, where)
            resume_load(rows, profile, where.loaded(profile), where.commits())
    merged_counts = read_checked(spark, where).groupBy("profile").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(~F.col("payload_ok")).alias("bad_json"),
        F.count_if(F.size("reasons") > 0).alias("failing"),
    )
    staged_counts = staged.groupBy("profile").agg(
        F.count(F.lit(1)).alias("rows_staged"), F.count_distinct("batch_id").alias("batches")
    )
    names = staged.sparkSession.createDataFrame([(p,) for p in PROFILES], "profile string")
    out = names.join(staged_counts, "profile", "left").join(merged_counts, "profile", "left")
    return out.select(
        "profile", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_staged", "batches", "keys", "bad_json", "failing")]
    )
