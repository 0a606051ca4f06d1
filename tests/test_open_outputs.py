"""Queries whose exact rows are open: the laws they must keep."""

from collections import Counter

from pyspark.sql import functions as F

from evaltables import jobs
from evaltables.sources import read_staged_both


def test_preview_rows_exist_and_respect_multiplicity(spark, odd):
    got = jobs.preview(spark, odd).collect()
    table = read_staged_both(spark, odd)
    per_profile = Counter(r["profile"] for r in got)
    assert per_profile == {"current": 3, "challenge": 3}
    available = Counter(tuple(r) for r in table.collect())
    for row, k in Counter(tuple(r) for r in got).items():
        assert available[row] >= k


def test_suite_clustering_assigns_every_scored_suite_once(spark, sf001):
    got = jobs.suite_clustering(spark, sf001)
    suites = jobs.Inputs(spark, sf001).suites()
    assert got.count() == got.select("suite_id").distinct().count()
    assert got.join(suites, "suite_id", "left_anti").count() == 0
    assert got.where(F.col("cluster").isNull() | (F.col("cluster") < 0)).count() == 0
