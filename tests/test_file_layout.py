"""How results tables lie in files: one type for each, few files, and none lost when they are rewritten."""

from glob import glob

from pyspark.sql import functions as F

from evaltables.plans import compact, load, store
from evaltables.sources import TableFolder, read_staged

from .conftest import data_dir


def _current(spark):
    return read_staged(spark, TableFolder(data_dir("sf0.01")).staged("current"))


def types_by_file(stored):
    return stored.groupBy(F.input_file_name()).agg(F.count_distinct("type").alias("types"), F.min("test_set_from"), F.max("test_set_from"))


def test_each_written_file_holds_one_type(spark, tmp_path):
    rows = _current(spark)
    store.append_evals(rows, f"{tmp_path}/t")
    files = types_by_file(store.read_evals(spark, f"{tmp_path}/t")).collect()
    assert len(files) == rows.select("type").distinct().count()
    assert all(f["types"] == 1 for f in files)


def test_a_large_type_is_cut_in_time_order(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(f"{tmp_path}/checkpoints")
    rows = _current(spark).where("type = 'MATCH'")
    store.layout_by_type(rows, rows_per_file=100).write.parquet(f"{tmp_path}/t")
    files = sorted(types_by_file(spark.read.parquet(f"{tmp_path}/t")).collect(), key=lambda f: f[2])
    assert rows.count() // 200 < len(files) <= rows.count() // 100 + 1
    assert all(a[3] < b[2] for a, b in zip(files, files[1:]))


def test_compaction_keeps_all_rows_and_merges_files(spark):
    name, rows = "compact_me", _current(spark)
    location = store.reset_table(spark, name)
    for k in range(3):
        store.append_evals(rows.where(F.pmod("batch_id", F.lit(3)) == k), location, name)
    stored = lambda: store.read_evals(spark, compact.table_location(spark, name))
    content = lambda: sorted(map(str, stored().withColumn("eval_json", F.to_json("eval_json")).collect()))
    before = content()
    for target in (128 << 20, 40_000):
        got = compact.compact_table(spark, name, target).collect()
        assert content() == before
        assert sum(r["result_rows"] for r in got) == len(before) == spark.table(name).count()
        assert all(r["files_after"] <= 1 + 2 * r["bytes_after"] / target for r in got)
        files = types_by_file(stored())
        assert files.where("types > 1").isEmpty() and files.count() == sum(r["files_after"] for r in got)
    assert store.append_evals(rows.limit(5), compact.table_location(spark, name), name)[1].agg(F.min("id")).first()[0] > len(before)
    spark.sql(f"DROP TABLE {name}")


def test_files_of_a_load_follow_its_types_not_its_batches(spark, tmp_path):
    rows = _current(spark)
    load.resume_load(rows, "current", f"{tmp_path}/t", f"{tmp_path}/log")
    files = glob(f"{tmp_path}/t/**/*.parquet", recursive=True)
    assert len([f for f in files if "_ids" not in f]) == rows.select("type").distinct().count()
    assert rows.select("batch_id").distinct().count() > 20
