"""Resetting tables, date-pruned merges and the winner forecast. All rows are made up for the tests."""
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from evaltables import jobs
from evaltables.__main__ import job_names, job_options
from evaltables.operators import checks
from evaltables.operators.profiles import load_settings
from evaltables.plans import merge, refresh, store
from evaltables.sources import TableFolder, read_pool, read_profiles
from evaltables.sources.tables import STAGED_SCHEMA

from .conftest import data_dir

START = datetime(2026, 1, 6, tzinfo=timezone.utc)


def staged(spark, rows):
    """Rows of (batch_id, window number, winner); a window of None has no start."""
    names = [c.split()[0] for c in STAGED_SCHEMA.split(", ")]
    out = []
    for batch, window, winner in rows:
        at = None if window is None else START + timedelta(hours=6 * window)
        row = dict.fromkeys(names) | {
            "batch_id": batch, "suite_id": 1, "type": "MATCH", "test_set_from": at, "created_at": START,
            "eval_json": f'{{"win_model": "{winner}", "eval": []}}',
        }
        out.append(tuple(row[n] for n in names))
    return spark.createDataFrame(out, STAGED_SCHEMA)


def test_reset_table_is_empty_and_takes_new_rows(spark):
    name = "reset_me"
    location = store.reset_table(spark, name)
    store.append_evals(staged(spark, [(1, 0, "a"), (1, 1, "b")]), location, name)
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == 2
    again = store.reset_table(spark, name)
    assert spark.table(name).count() == 0
    store.append_evals(staged(spark, [(2, 0, "c")]), again, name)
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == 1
    spark.sql(f"DROP TABLE {name}")


def test_merge_reads_only_the_incoming_dates_and_keeps_rows_without_one(spark, tmp_path):
    location = f"{tmp_path}/keyed"
    merge.merge_into(staged(spark, [(1, 0, "a"), (1, 9, "b"), (3, None, "c")]), location)
    late = staged(spark, [(2, 0, "d"), (2, None, "e")])
    filtered = merge.read_keyed(spark, location).where(merge._same_dates(merge._incoming(late.limit(1))))
    plan = filtered._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "window_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    rows = merge.merge_into(late, location).collect()
    assert sorted((r.batch_id, len(r.batch_ids)) for r in rows) == [(1, 1), (2, 2), (3, 2)]


def test_ids_stay_consecutive_over_many_appends_without_a_scan(spark, tmp_path, monkeypatch):
    location = f"{tmp_path}/results"
    store.append_evals(staged(spark, [(1, i, "a") for i in range(5)]).repartition(3), location)
    monkeypatch.setattr(store, "max_id", lambda *_: pytest.fail("scanned the stored rows"))
    for k in range(4):
        n, appended = store.append_evals(staged(spark, [(2, i, "b") for i in range(k)]).repartition(4), location)
        assert n == appended.count() == k
    assert sorted(r.id for r in store.read_evals(spark, location).select("id").collect()) == list(range(1, 12))


def test_refresh_checks_only_the_dates_of_new_batches(spark, tmp_path, monkeypatch):
    folder = TableFolder(data_dir("sf0.001"))
    settings = load_settings(read_profiles(spark, folder.path("eval_profiles")))
    pool = read_pool(spark, folder.path("model_pool"))
    where = refresh.RefreshLocations(f"{tmp_path}/refresh")
    checked, check = [], refresh.quarantine_flags

    def counted(rows, *rest):
        checked.append(rows.count())
        return check(rows, *rest)

    monkeypatch.setattr(refresh, "quarantine_flags", counted)
    first = [(1, 0, "a"), (1, 1, "a"), (1, 9, "a")]  # two dates
    as_current = lambda rows: staged(spark, rows).select(F.lit("current").alias("profile"), "*")
    for rows in (first, [*first, (2, 9, "b"), (2, 10, "b")], [*first, (2, 9, "b"), (2, 10, "b")]):
        out = refresh.daily_refresh(as_current(rows), settings, pool, where).collect()
    assert checked == [3, 2]
    assert {(r["profile"], r["keys"], r["failing"]) for r in out} == {("current", 4, 4), ("challenge", 0, 0)}
    assert refresh.read_checked(spark, where).count() == 4


def test_strict_score_bounds_report_an_average_on_the_edge(spark):
    settings = load_settings(read_profiles(spark, TableFolder(data_dir("sf0.001")).path("eval_profiles")))
    entry = '{"model_name": "m", "avg": %s, "min": 3.0, "max": 4.0, "std": 0.1, "task_duration_sec": 20}'
    rows = staged(spark, [(1, 0, "a")]).select(F.lit("current").alias("profile"), "*").withColumn(
        "eval_json", F.lit('{"win_model": "m", "eval": [%s]}' % ", ".join(entry % avg for avg in ("3.0", "3.5", "4.0", "4.5")))
    )
    assert [r["pos"] for r in checks.check_score_bounds(rows, settings).collect()] == [3]
    assert sorted(r["pos"] for r in checks.check_score_bounds(rows, settings, strict=True).collect()) == [0, 2, 3]


def test_jobs_take_options(spark, tmp_path):
    assert {"window_lookup", "row_count", "generate_current_table"} <= set(job_names())
    assert job_options("sample_scores_for_audit", ["seed=7", "rate=0.5"]) == {"seed": 7, "rate": 0.5}
    assert job_options("check_score_bounds", ["strict=true"]) == {"strict": True}
    with pytest.raises(ValueError):
        job_options("row_count", ["seed=7"])
    folder, table = data_dir("sf0.001"), f"{tmp_path}/sample"
    made = jobs.generate_current_table(spark, folder, seed=7, table=table)
    assert made.count() == store.read_evals(spark, table).count() > 0
    assert made.where("model_name is null or win_model != model_name").count() == 0
    with pytest.raises(ValueError):
        jobs.generate_current_table(spark, folder, table=table)
    late = jobs.window_lookup(spark, folder, ts="2025-12-16 06:00:00")
    assert {str(r[0]) for r in late.select(F.date_format("test_set_from", "yyyy-MM-dd HH")).distinct().collect()} <= {"2025-12-16 06"}
