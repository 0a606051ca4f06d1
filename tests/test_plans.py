"""Loads, restartable loads, keyed merges and generated tables."""

import tempfile

from pyspark.sql import functions as F

from evaltables.operators import generate
from evaltables.operators.profiles import load_settings
from evaltables.plans import load, merge, store
from evaltables.sources import TableFolder, read_pool, read_profiles, read_staged, read_suites

from .conftest import data_dir

STAGED_KEY = ["batch_id", "suite_id", "test_set_from", "type"]


def _folder():
    return TableFolder(data_dir("sf0.01"))


def _current(spark):
    return read_staged(spark, _folder().staged("current"))


def test_appends_get_unique_ids_above_existing(spark):
    location = tempfile.mkdtemp(prefix="results-") + "/t"
    rows = _current(spark)
    n1, first = load.load_results(rows, location)
    top = first.agg(F.max("id")).first()[0]
    n2, second = load.load_results(rows, location)
    assert n1 == n2 == rows.count()
    assert second.agg(F.min("id")).first()[0] > top
    table = store.read_evals(spark, location)
    assert table.count() == 2 * n1
    assert table.select("id").distinct().count() == 2 * n1


def test_load_keeps_columns_and_flags_bad_payloads(spark):
    location = tempfile.mkdtemp(prefix="results-") + "/t"
    rows = _current(spark)
    _, appended = load.load_results(rows, location)
    got = appended.select("suite_id", "type", "test_set_from", "payload_ok").groupBy("payload_ok").count().collect()
    bad = rows.where(F.try_parse_json("eval_json").isNull()).count()
    assert dict((r[0], r[1]) for r in got).get(False, 0) == bad
    assert sorted(r[0] for r in appended.select("type").distinct().collect()) == sorted(
        r[0] for r in rows.select("type").distinct().collect()
    )


def test_resume_skips_committed_batches_and_collapses_copies(spark):
    root = tempfile.mkdtemp(prefix="resume-")
    rows = _current(spark)
    batches = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    early = rows.where(F.col("batch_id").isin(batches[: len(batches) // 2]))
    # A first run that saw only the early batches, then a full rerun, then a repeat of it.
    load.resume_load(early, "current", f"{root}/t", f"{root}/log")
    load.resume_load(rows, "current", f"{root}/t", f"{root}/log")
    load.resume_load(rows, "current", f"{root}/t", f"{root}/log")
    table = load.read_loaded(spark, f"{root}/t")
    assert table.count() == rows.dropDuplicates(STAGED_KEY).count()
    assert table.select("id").distinct().count() == table.count()
    assert table.groupBy(*STAGED_KEY).count().where("count > 1").count() == 0


def test_merge_is_order_free_and_idempotent(spark):
    rows = _current(spark)
    batches = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    late, early = batches[len(batches) // 2:], batches[: len(batches) // 2]
    a = tempfile.mkdtemp(prefix="keyed-") + "/t"
    b = tempfile.mkdtemp(prefix="keyed-") + "/t"
    merge.merge_into(rows.where(F.col("batch_id").isin(late)), a)
    merge.merge_into(rows.where(F.col("batch_id").isin(early)), a)
    merge.merge_into(rows, a)
    merge.merge_into(rows, b)
    ta = merge.keyed_view(merge.read_keyed(spark, a), "current")
    tb = merge.keyed_view(merge.read_keyed(spark, b), "current")
    assert sorted(ta.collect()) == sorted(tb.collect())
    assert ta.count() == rows.select("suite_id", "test_set_from", "type").distinct().count()


def _generated(spark, profile, seed, partitions):
    folder = _folder()
    settings = load_settings(read_profiles(spark, folder.path("eval_profiles")))
    names = sorted(r[0] for r in read_pool(spark, folder.path("model_pool")).select("model_name").collect())
    suites = read_suites(spark, folder.path("eval_suites")).repartition(partitions)
    return generate.generate_results(suites, settings[profile], names, seed=seed), settings[profile], names


def test_generation_is_repeatable_at_any_partitioning(spark):
    a, _, _ = _generated(spark, "challenge", 5, 1)
    b, _, _ = _generated(spark, "challenge", 5, 7)
    c, _, _ = _generated(spark, "challenge", 6, 3)
    key = ["suite_id", "test_set_from", "type"]
    rows_a, rows_b = sorted(a.collect()), sorted(b.collect())
    assert rows_a == rows_b
    assert rows_a != sorted(c.collect())
    assert a.groupBy(*key).count().where("count > 1").count() == 0


def test_generated_values_respect_their_ranges(spark):
    rows, s, names = _generated(spark, "challenge", 11, 4)
    e = rows.select("*", F.explode("eval").alias("e"))
    bad = e.where(
        ~F.col("e.avg").between(3.0, 4.5) | ~F.col("e.std").between(0.2, 0.8)
        | ~F.col("e.task_duration_sec").between(10, 300)
        | ~F.round(F.col("e.avg") - F.col("e.min"), 2).between(0.3, 0.8)
        | ~F.round(F.col("e.max") - F.col("e.avg"), 2).between(0.2, 0.5)
        | ~F.col("e.model_name").isin(*names)
    )
    assert bad.count() == 0
    assert rows.where(F.size(F.array_distinct(F.transform("eval", lambda x: x["model_name"]))) != s.models_per_row).count() == 0
    assert rows.where(~F.col("test_set_size").between(s.size_min, s.size_max)).count() == 0


def test_daily_refresh_is_incremental_and_idempotent(spark):
    from evaltables import jobs
    from evaltables.plans import refresh

    i = jobs.Inputs(spark, data_dir("sf0.01"))
    staged = i.staged()
    batches = sorted(r[0] for r in staged.select("batch_id").distinct().collect())
    early = staged.where(F.col("batch_id").isin(batches[: len(batches) // 2]))
    where = refresh.RefreshLocations(tempfile.mkdtemp(prefix="refresh-"))
    refresh.daily_refresh(early, i.settings(), i.pool(), where).collect()
    full = sorted(refresh.daily_refresh(staged, i.settings(), i.pool(), where).collect())
    again = sorted(refresh.daily_refresh(staged, i.settings(), i.pool(), where).collect())
    fresh_where = refresh.RefreshLocations(tempfile.mkdtemp(prefix="refresh-"))
    fresh = sorted(refresh.daily_refresh(staged, i.settings(), i.pool(), fresh_where).collect())
    assert full == again == fresh
    loaded = load.read_loaded(spark, where.loaded("current"))
    assert loaded.count() == staged.where("profile = 'current'").dropDuplicates(STAGED_KEY).count()


def test_resume_after_a_stop_between_data_and_commit(spark):
    root = tempfile.mkdtemp(prefix="resume-stop-")
    rows = _current(spark)
    batches = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    first = rows.where(F.col("batch_id").isin(batches[:5]))
    load.resume_load(first, "current", f"{root}/t", f"{root}/log")
    # A run that wrote the next batches' data but stopped before recording their commits.
    partial = load.pending_rows(rows.where(F.col("batch_id").isin(batches[:10])), "current", f"{root}/log")
    load.write_batches(partial, f"{root}/t", load.next_load(spark, "current", f"{root}/log"))
    load.resume_load(rows, "current", f"{root}/t", f"{root}/log")
    table = load.read_loaded(spark, f"{root}/t")
    assert table.count() == rows.dropDuplicates(STAGED_KEY).count()
    assert table.select("id").distinct().count() == table.count()
    log = load.committed_batches(spark, f"{root}/log")
    assert sorted(r[0] for r in log.select("batch_id").distinct().collect()) == batches
