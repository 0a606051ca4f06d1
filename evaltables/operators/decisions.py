"""Decisions from the comparison of models: whether to switch, and whether switching would have paid.

Both read the latest version of every result. Models are compared inside each challenge result, so no
pair of results is ever formed; what is grouped is one row for each result and listed model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import entries, first_entry
from ..functions.ranking import ranked_entries, select_winner
from .results import _first_listed, latest_rows

SERIES = ["suite_id", "type"]


def _ranked_models(eval_list: Column) -> Column:
    """Name and average of each listed model in rule order; a repeated name uses its first entry."""
    return F.transform(
        _first_listed(ranked_entries(eval_list)),
        lambda x: F.struct(x["entry"]["model_name"].alias("name"), x["entry"]["avg"].alias("avg")),
    )


def recommend_model_switch(current: DataFrame, challenge: DataFrame, pool_names: Column) -> DataFrame:
    """For each suite and task type, the best other model and whether it should replace the one in use.

    The model in use is the one named first in the latest current result. A candidate is judged by the
    challenge results that list both: it is advised if it ranks ahead in more than half of them. The best
    candidate has the largest lead, then the most results, then the first name. ``pool_names`` is an array
    column of the models that count. Without any comparison there is no candidate.
    """
    in_pool = lambda name: F.coalesce(F.array_contains(pool_names, name), F.lit(False))
    in_use = (
        latest_rows(current).select(*SERIES, "test_set_from", first_entry()["model_name"].alias("in_use"))
        .where(in_pool(F.col("in_use"))).groupBy(*SERIES).agg(F.max_by("in_use", "test_set_from").alias("in_use"))
    )
    listed = latest_rows(challenge).select(
        *SERIES, F.explode_outer(F.array(F.filter(_ranked_models(entries()), lambda m: in_pool(m["name"])))).alias("models")
    )
    own = F.get(F.filter("models", lambda m: m["name"] == F.col("in_use")), F.lit(0))
    compared = (
        listed.join(in_use, SERIES).where(F.exists("models", lambda m: m["name"] == F.col("in_use")))
        .select(
            *SERIES, own["avg"].alias("own_avg"), F.array_position(F.transform("models", lambda m: m["name"]), F.col("in_use")).alias("own_place"),
            "in_use", F.posexplode("models").alias("place", "m"),
        )
        .where(F.col("m.name") != F.col("in_use"))
    )
    by_model = compared.groupBy(*SERIES, F.col("m.name").alias("candidate")).agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(F.col("place") + 1 < F.col("own_place")).alias("ahead"),
        F.avg("own_avg").alias("in_use_avg"), F.avg("m.avg").alias("candidate_avg"),
    )
    lead = 2 * F.col("ahead") - F.col("windows")
    best = Window.partitionBy(*SERIES).orderBy(lead.desc(), F.desc("windows"), F.asc("candidate"))
    chosen = by_model.withColumn("place", F.row_number().over(best)).where("place = 1")
    return in_use.join(chosen, SERIES, "left").select(
        *SERIES, "in_use", "candidate", F.coalesce("windows", F.lit(0)).alias("windows"),
        F.coalesce("ahead", F.lit(0)).alias("ahead"), "in_use_avg", "candidate_avg",
        F.coalesce(lead > 0, F.lit(False)).alias("advised"),
    )


def backtest_winner_switching(current: DataFrame, challenge: DataFrame) -> DataFrame:
    """Replays the rule "use the previous window's winner" against the models that were in use.

    Both are scored in the present challenge window. A window counts if its result lists both models with
    an average. Returns one row per suite and task type with counted windows.
    """
    previous = Window.partitionBy(*SERIES).orderBy("test_set_from")
    picked = latest_rows(challenge).select(
        *SERIES, "test_set_from", _ranked_models(entries()).alias("models"), select_winner(entries()).alias("winner")
    ).select("*", F.lag("winner").over(previous).alias("pick"))
    in_use = latest_rows(current).select(*SERIES, "test_set_from", first_entry()["model_name"].alias("in_use"))
    avg_of = lambda name: F.get(F.filter("models", lambda m: m["name"] == F.col(name)), F.lit(0))["avg"]
    scored = picked.join(in_use, [*SERIES, "test_set_from"]).select(
        *SERIES, avg_of("pick").alias("pick_avg"), avg_of("in_use").alias("in_use_avg")
    )
    return scored.where(F.col("pick_avg").isNotNull() & F.col("in_use_avg").isNotNull()).groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(F.col("pick_avg") > F.col("in_use_avg")).alias("better"),
        F.count_if(F.col("pick_avg") < F.col("in_use_avg")).alias("worse"),
        F.avg("pick_avg").alias("pick_avg"), F.avg("in_use_avg").alias("in_use_avg"),
    )
