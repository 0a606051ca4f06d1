"""Results tables: typed staged rows with a parsed payload and unique increasing ids.

A results table is a Parquet folder (optionally registered in the session catalog). The payload is
stored as a ``VARIANT`` so readers can extract any field without re-parsing JSON text. Rows are
dealt out by type and window start on write, so each file holds one type's rows in time order and
scans filtered by type or time skip whole files and row groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.payload import parse_variant
from ..session import checkpoint_root, fresh_location

RESULTS_SCHEMA = (
    "id bigint, batch_id bigint, suite_id bigint, type string, eval_model string, "
    "test_set_from timestamp, test_set_to timestamp, test_set_size int, eval_json variant, "
    "payload_ok boolean, created_at timestamp"
)

STORED_COLUMNS = [c.split()[0] for c in RESULTS_SCHEMA.split(", ")]


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def create_table(spark: SparkSession, location: str, name: str | None = None) -> None:
    """Creates an empty results table at ``location`` unless one exists; registers ``name`` if given."""
    if not _exists(spark, location):
        spark.createDataFrame([], RESULTS_SCHEMA).write.mode("ignore").parquet(location)
    if name:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")


def read_evals(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(RESULTS_SCHEMA).parquet(location)


def reset_table(spark: SparkSession, name: str) -> str:
    """Gives a catalog table a new, empty folder before it is regenerated; returns that folder.

    The old files stay where they are, for their owner to keep or delete, and no longer belong to the table.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    location = fresh_location(spark, name)
    create_table(spark, location, name)
    return location


def conform_rows(staged: DataFrame) -> DataFrame:
    """Staged rows to the stored shape: columns unchanged, payload parsed once into a variant."""
    return staged.select(
        "batch_id", "suite_id", "type", "eval_model", "test_set_from", "test_set_to", "test_set_size",
        parse_variant("eval_json").alias("eval_json"), "created_at",
    ).withColumn("payload_ok", F.col("eval_json").isNotNull())


def max_id(spark: SparkSession, location: str) -> int:
    """Largest id in the table (0 when empty), from a scan of the id column alone."""
    row = read_evals(spark, location).agg(F.max("id")).collect()[0][0]
    return int(row or 0)


def reserve_ids(spark: SparkSession, location: str, n: int) -> int:
    """Sets ``n`` ids of the table aside and returns the largest id below them.

    The table's ``_ids`` folder logs the largest id of every reservation, so stored rows are read only
    for a table that has no log yet. An append that fails afterwards leaves a gap, never a repeated id.
    """
    log = f"{location}/_ids"
    if _exists(spark, log):
        below = spark.read.schema("last bigint").parquet(log).agg(F.max("last")).first()[0]
    else:
        below = max_id(spark, location) if _exists(spark, location) else 0
    spark.range(1).select(F.lit(below + n).cast("long").alias("last")).write.mode("append").parquet(log)
    return below


def assign_ids(rows: DataFrame, location: str) -> tuple[DataFrame, int, int]:
    """Adds consecutive ids above the table's largest; returns the rows, the largest id before, and their count.

    Rows are numbered within their partition and shifted by the rows of the partitions before it, so
    there is no global sort. They are checkpointed first, so a recomputed task assigns the same ids.
    The shifts, which are broadcast, are two numbers for each partition.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    part, place = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    placed = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint(eager=True)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("part", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shift"))
    n = int(sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0])
    below = reserve_ids(spark, location, n)
    numbered = placed.withColumn("part", part).join(F.broadcast(shifts), "part")
    return numbered.withColumn("id", below + 1 + F.col("shift") + place).drop("part", "size", "shift", "place"), below, n


def layout_by_type(rows: DataFrame, rows_per_file: int = 1_000_000) -> DataFrame:
    """Deals rows to partitions, and so to files, that each hold one exact type in time order.

    A type with more than about ``rows_per_file`` rows is cut between windows. The plan of the files has
    one row for each type and window, however many results these hold.
    """
    by_time = Window.partitionBy("type").orderBy("test_set_from").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.coalesce(F.sum("count").over(by_time), F.lit(0))
    cut = rows.groupBy("type", "test_set_from").count().select(
        F.col("type").alias("of"), F.col("test_set_from").alias("at"), F.floor(earlier / rows_per_file).alias("part")
    )
    plan = cut.withColumn("file", (F.dense_rank().over(Window.orderBy("of", "part")) - 1).cast("int")).checkpoint(eager=True)
    files = (plan.agg(F.max("file")).first()[0] or 0) + 1
    dealt = rows.join(plan, F.col("type").eqNullSafe(F.col("of")) & F.col("test_set_from").eqNullSafe(F.col("at")))
    return dealt.repartitionById(files, "file").select(*rows.columns).sortWithinPartitions("test_set_from")


def append_evals(staged: DataFrame, location: str, name: str | None = None) -> tuple[int, DataFrame]:
    """Appends staged rows to the results table; returns (rows appended, the appended rows).

    Appends are not idempotent: loading the same rows again adds them again with new ids.
    Single-writer: concurrent appends to one table could both reserve the same ids.
    """
    spark = staged.sparkSession
    create_table(spark, location, name)
    rows, below, n = assign_ids(conform_rows(staged), location)
    layout_by_type(rows.select(*STORED_COLUMNS)).write.mode("append").parquet(location)
    appended = read_evals(spark, location).where(F.col("id").between(below + 1, below + n))
    return n, result_view(appended)


def result_view(stored: DataFrame) -> DataFrame:
    """Stored rows with the winner and entry count read out of the variant payload."""
    return stored.select(
        "id", "suite_id", "type", "eval_model", "test_set_from", "test_set_to", "test_set_size", "created_at",
        F.try_variant_get("eval_json", "$.win_model", "string").alias("win_model"),
        F.array_size(F.try_variant_get("eval_json", "$.eval", "array<variant>")).cast("int").alias("n_entries"),
        "payload_ok",
    )
