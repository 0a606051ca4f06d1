"""Model ratings from the rankings inside challenge results: Elo and Bradley-Terry.

The heavy part (parsing payloads, taking latest versions, ranking entries, forming pairs) runs as
DataFrame operations. Elo is a fold whose every step depends on the ratings before it, so it is run
over results range-partitioned and sorted by time: one partition at a time, in order, with only
the ratings map (one number per model) carried from one partition to the next. Bradley-Terry is
fitted to the pairwise win matrix, an aggregate with one cell per pair of models.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import entries
from ..session import checkpoint_root
from .results import explode_pairs, head_to_head, latest_rows, ranked_names_of

ELO_START = 1500.0
ELO_K = 16.0
# Pairwise aggregates are collected for fitting only when the model catalogue is this small.
MAX_MODELS = 5000


def ranked_results(challenge: DataFrame) -> DataFrame:
    """Latest challenge results in processing order, each with its distinct names in rank order."""
    return latest_rows(challenge).select(
        "test_set_from", "suite_id", "type", ranked_names_of(entries()).alias("ranked")
    )


def elo_ratings(challenge: DataFrame, partitions: int | None = None) -> DataFrame:
    """Final Elo rating, results taken part in and pairs won, per model."""
    spark = challenge.sparkSession
    checkpoint_root(spark)
    ordered = ranked_results(challenge).filter("ranked is not null")  # a payload may lack its list
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        ordered.repartitionByRange(n_parts, "test_set_from", "suite_id", "type")
        .sortWithinPartitions("test_set_from", "suite_id", "type")
        .checkpoint(eager=True)
    )
    rdd = ranged.rdd
    start_rating, k_factor = ELO_START, ELO_K

    def fold(rows, ratings):
        """Applies the Elo updates of an ordered run of results to ``ratings`` (shipped by value)."""
        for row in rows:
            names = row["ranked"]
            before = {n: ratings.get(n, start_rating) for n in names}
            delta = dict.fromkeys(names, 0.0)
            for i, a in enumerate(names):
                for b in names[i + 1:]:
                    expected_a = 1.0 / (1.0 + 10.0 ** ((before[b] - before[a]) / 400.0))
                    delta[a] += k_factor * (1.0 - expected_a)
                    delta[b] -= k_factor * (1.0 - expected_a)
            for n in names:
                ratings[n] = before[n] + delta[n]
        return ratings

    ratings: dict[str, float] = {}
    sc = spark.sparkContext
    for pid in range(rdd.getNumPartitions()):
        start = dict(ratings)
        ratings = sc.runJob(rdd, lambda it, start=start: [fold(it, dict(start))], [pid])[0]
    final = spark.createDataFrame(sorted(ratings.items()), "model_name string, rating double")
    # Counts come from the checkpointed ranking, not from re-parsing the payloads.
    appearances = ranged.select(F.explode("ranked").alias("model_name")).groupBy("model_name").agg(
        F.count(F.lit(1)).alias("rows")
    )
    wins = explode_pairs(ranged, "ranked", []).groupBy(F.col("winner").alias("model_name")).agg(
        F.count(F.lit(1)).alias("pairs_won")
    )
    return final.join(appearances, "model_name", "left").join(wins, "model_name", "left").select(
        "model_name", "rating", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("pairs_won", F.lit(0)).cast("long").alias("pairs_won"),
    )


def _largest_strong_component(names: list[str], beats: dict[str, set[str]]) -> list[str]:
    """Largest strongly connected set of the 'ranked ahead at least once' graph.

    Ties go to the component holding the smallest name. Iterative Tarjan.
    """
    index, low, on_stack, stack, comps = {}, {}, set(), [], []
    counter = [0]
    for root in sorted(names):
        if root in index:
            continue
        work = [(root, iter(sorted(beats.get(root, ()))))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on_stack.add(root)
        while work:
            node, it = work[-1]
            advanced = False
            for nxt in it:
                if nxt not in index:
                    index[nxt] = low[nxt] = counter[0]
                    counter[0] += 1
                    stack.append(nxt)
                    on_stack.add(nxt)
                    work.append((nxt, iter(sorted(beats.get(nxt, ())))))
                    advanced = True
                    break
                if nxt in on_stack:
                    low[node] = min(low[node], index[nxt])
            if advanced:
                continue
            work.pop()
            if work:
                parent = work[-1][0]
                low[parent] = min(low[parent], low[node])
            if low[node] == index[node]:
                comp = []
                while True:
                    x = stack.pop()
                    on_stack.discard(x)
                    comp.append(x)
                    if x == node:
                        break
                comps.append(sorted(comp))
    return min(comps, key=lambda c: (-len(c), c[0])) if comps else []


def fit_bradley_terry(wins: dict[tuple[str, str], int], tol: float = 1e-13, max_iter: int = 100_000) -> dict[str, float]:
    """Maximum-likelihood strengths (product 1) by the minorise-maximise iteration.

    Raises an error instead of returning strengths that still move after ``max_iter`` iterations.
    """
    names = sorted({a for a, _ in wins} | {b for _, b in wins})
    beats: dict[str, set[str]] = {}
    for (a, b), w in wins.items():
        if w > 0:
            beats.setdefault(a, set()).add(b)
    kept = _largest_strong_component(names, beats)
    if len(kept) < 2:
        return {n: 1.0 for n in kept}
    pos = {n: i for i, n in enumerate(kept)}
    m = len(kept)
    w = np.zeros((m, m))
    for (a, b), c in wins.items():
        if a in pos and b in pos:
            w[pos[a], pos[b]] += c
    games = w + w.T
    total_wins = w.sum(axis=1)
    s = np.ones(m)
    for _ in range(max_iter):
        denom = (games / (s[:, None] + s[None, :])).sum(axis=1)
        new = total_wins / denom
        new = new / math.exp(np.log(new).mean())
        if np.max(np.abs(np.log(new) - np.log(s))) < tol:
            break
        s = new
    else:
        raise RuntimeError(f"strengths did not settle in {max_iter} iterations")
    return {n: float(new[pos[n]]) for n in kept}


def bradley_terry_strengths(challenge: DataFrame) -> DataFrame:
    """Bradley-Terry strengths of the models in the largest strongly connected comparison set."""
    spark = challenge.sparkSession
    h2h = head_to_head(challenge).select("model_a", "model_b", "a_ahead")
    cells = h2h.limit(MAX_MODELS * MAX_MODELS + 1).collect()
    if len(cells) > MAX_MODELS * MAX_MODELS:
        raise ValueError("too many model pairs to fit strengths")
    strengths = fit_bradley_terry({(r[0], r[1]): int(r[2]) for r in cells})
    rows = [(n, s, math.log(s)) for n, s in sorted(strengths.items())]
    return spark.createDataFrame(rows, "model_name string, strength double, log_strength double")
