"""Quarantine reasons on small hand-built staged rows (payloads made up for the test)."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from evaltables.operators import checks
from evaltables.operators.profiles import load_settings
from evaltables.sources import TableFolder, read_pool, read_profiles
from evaltables.sources.tables import STAGED_SCHEMA

from .conftest import data_dir

T0 = datetime(2025, 12, 20, 6, 0)


def _entry(name, avg=4.0, lo=3.5, hi=4.5, std=0.3, dur=60):
    return {"model_name": name, "avg": avg, "min": lo, "max": hi, "std": std, "task_duration_sec": dur}


def _row(payload, **over):
    base = dict(batch_id=1, suite_id=7, type="MATCH", eval_model="['kestrel-5-2', 'sorrel-4-5', 'quillon-3-pro']",
                test_set_from=T0, test_set_to=T0 + timedelta(hours=1), test_set_size=10000,
                eval_json=payload if isinstance(payload, str) or payload is None else json.dumps(payload),
                created_at=T0 + timedelta(minutes=90))
    base.update(over)
    return base


CASES = {
    "clean": (_row({"win_model": "kestrel-5", "eval": [_entry("kestrel-5")]}), []),
    "trailing comma": (_row('{"win_model": "kestrel-5", "eval": [{"model_name": "kestrel-5"},]}'), ["json"]),
    "null payload": (_row(None), ["json"]),
    "negative spread is not a score-order failure": (
        _row({"win_model": "kestrel-5", "eval": [_entry("kestrel-5", std=-0.1)]}), []),
    "min above avg": (_row({"win_model": "kestrel-5", "eval": [_entry("kestrel-5", lo=4.2)]}), ["scores"]),
    "unknown model and wrong winner": (_row({"win_model": "kestrel-5", "eval": [_entry("orbit-9")]}), ["model", "winner"]),
    "padded type, late and short": (
        _row({"win_model": "kestrel-5", "eval": [_entry("kestrel-5", dur=301)]}, type=" MATCH",
             created_at=T0 + timedelta(hours=30), test_set_size=4999),
        ["type", "size", "times", "duration"]),
    "null winner": (_row({"win_model": None, "eval": [_entry("kestrel-5")]}), ["winner"]),
}


@pytest.fixture(scope="module")
def flagged(spark):
    folder = TableFolder(data_dir("sf0.01"))
    settings = load_settings(read_profiles(spark, folder.path("eval_profiles")))
    pool = read_pool(spark, folder.path("model_pool"))
    cols = [c.split()[0] for c in STAGED_SCHEMA.split(", ")]
    rows = [tuple(r[c] for c in cols) + (name,) for name, (r, _) in CASES.items()]
    df = spark.createDataFrame(rows, STAGED_SCHEMA + ", case string").withColumn("profile", F.lit("current"))
    out = checks.quarantine_flags(df, settings, pool).select("case", "reasons").collect()
    bounds = checks.check_score_bounds(df, settings).select("std").collect()
    return {r["case"]: r["reasons"] for r in out}, bounds


@pytest.mark.parametrize("case", sorted(CASES))
def test_reasons(flagged, case):
    reasons, _ = flagged
    assert reasons[case] == CASES[case][1]


def test_score_bounds_still_catch_negative_spread(flagged):
    _, bounds = flagged
    assert any(r["std"] == -0.1 for r in bounds)
