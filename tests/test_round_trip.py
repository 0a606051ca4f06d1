"""Built result rows survive serialization to staged JSON and a load into a results table."""

import tempfile

from pyspark.sql import functions as F

from evaltables.functions.payload import parse_payload
from evaltables.operators import rollup
from evaltables.plans import store
from evaltables.sources import TableFolder, read_scores

from .conftest import data_dir

KEY = ["suite_id", "test_set_from", "type"]


def test_built_rows_round_trip_through_json_and_variant(spark):
    scores = read_scores(spark, TableFolder(data_dir("sf0.01")).path("judge_scores"))
    built = rollup.challenge_results_from_scores(scores, "['a', 'b', 'c']").cache()
    staged = rollup.as_staged_rows(built, batch_id=7)
    parsed = parse_payload(staged).select(*KEY, "payload")
    back = parsed.select(*KEY, F.col("payload.win_model").alias("win_model"), F.col("payload.eval").alias("eval"))
    assert sorted(back.collect()) == sorted(built.select(*KEY, "win_model", "eval").collect())

    location = tempfile.mkdtemp(prefix="roundtrip-") + "/t"
    n, appended = store.append_evals(staged, location)
    assert n == built.count()
    stored = store.read_evals(spark, location).select(
        *KEY, F.try_variant_get("eval_json", "$.eval", "array<struct<model_name:string,avg:double,min:double,"
                                "max:double,std:double,task_duration_sec:int>>").alias("eval")
    )
    assert sorted(stored.collect()) == sorted(built.select(*KEY, "eval").collect())
    assert appended.where(~F.col("payload_ok")).count() == 0
