"""Score streams lose nothing: late, future-dated and out-of-order scores. All rows are made up for the tests."""

from datetime import datetime, timedelta, timezone

import pytest

from evaltables.operators.rollup import challenge_rollup
from evaltables.session import configure
from evaltables.sources.tables import SCORES_SCHEMA
from evaltables.streaming import scores as streams

START = datetime(2025, 12, 15, tzinfo=timezone.utc)


def score(number, hour, delay_hours=0.1, value=3):
    at = START + timedelta(hours=hour)
    return (number, 1, 1, "MATCH", "m", "j", value, 20, at, at + timedelta(hours=delay_hours), None)


@pytest.fixture
def feed(spark, tmp_path):
    configure(spark)

    def run(start, rows):
        spark.createDataFrame(rows, SCORES_SCHEMA).write.mode("append").parquet(f"{tmp_path}/inbox")
        query = start(streams.read_score_stream(spark, f"{tmp_path}/inbox"))
        query.processAllAvailable()
        query.stop()

    return run


def test_rollup_counts_each_score_on_time_and_sets_all_others_aside(spark, tmp_path, feed):
    out, late, state = (f"{tmp_path}/{name}" for name in ("out", "late", "state"))
    future = score(3, 24 * 3650, delay_hours=-24 * 3650 + 2)
    first = [score(1, 1), score(2, 2, value=5), score(2, 2, value=5), future]
    second = [score(4, 5), score(5, 1, delay_hours=9), score(6, 30), score(7, 2, delay_hours=500)]
    backfilled = [score(8, 3, value=1), score(1, 1)]
    for rows in (first, second, backfilled):
        feed(lambda scores: streams.rollup_score_stream(scores, out, late, state), rows)

    closed = {r.test_set_from for r in streams.read_rollup(spark, out).collect()}
    assert len(closed) == 2  # the arrivals have passed the first day's windows, not the future one
    streams.close_open_windows(spark, out, state)
    counted = spark.createDataFrame([*first, second[0], second[2], backfilled[0]], SCORES_SCHEMA)
    want = challenge_rollup(counted).drop("profile")
    assert sorted(streams.read_rollup(spark, out).collect()) == sorted(want.collect())
    assert sorted(r.score_id for r in streams.read_late_scores(spark, late).collect()) == [5, 7]


def test_dedupe_keeps_new_ids_of_old_files_and_drops_copies_however_late(spark, tmp_path, feed):
    out, state = f"{tmp_path}/out", f"{tmp_path}/state"
    for rows in ([score(1, 1)], [score(2, 5000)], [score(3, 2), score(1, 1)], [score(2, 5000)]):
        feed(lambda scores: streams.dedupe_score_stream(scores, out, state), rows)
    assert sorted(r.score_id for r in streams.read_clean_scores(spark, out).collect()) == [1, 2, 3]
