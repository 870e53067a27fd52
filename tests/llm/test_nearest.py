"""Nearest vectors against a comparison with all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlake.llm import nearest
from motorlake.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, queries, k):
    """Each query's nearest rows by the definition."""
    usable = {(i, tuple(v)) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    found = {}
    for i, v in sorted(usable):
        if i in queries:
            scores = [(-float(np.dot(np.float64(v), np.float64(w))), j) for j, w in usable if j != i and len(w) == len(v)]
            found.setdefault(i, []).extend(scores)
    return {i: [j for _, j in sorted(set(s))[:k]] for i, s in found.items() if s}


def answers(df):
    rows = sorted((r.query_id, r["rank"], r.vec_id) for r in df.collect())
    found = {}
    for query, rank, vec_id in rows:
        found.setdefault(query, []).append(vec_id)
        assert rank == len(found[query])
    return found


@pytest.fixture()
def small_leaves(monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 8)


def sample(seed=5):
    rng = np.random.default_rng(seed)
    rows = [(i, (rng.integers(-3, 4, 4) * 1.0).tolist()) for i in range(400)]  # many ties
    rows += [(1000 + i, [3.0, 1.0, 0.0, 2.0]) for i in range(150)]  # one very common vector
    rows += rows[:30]
    rows += [(2000, None), (2001, [0.0] * 4), (2002, [1.0, None, 1.0, 1.0]), (2003, [float("nan")] * 4), (2004, [float("inf"), 1.0, 0.0, 0.0])]
    return rows + [(2005, []), (None, [1.0] * 4), (2010, [1.0, 2.0]), (2015, [2.0, 2.0]), (2020, [5.0])]


@pytest.mark.parametrize("shards", [1, 4])
def test_exact_search_equals_brute_force(spark, small_leaves, shards):
    rows = sample()
    df = spark.createDataFrame(rows, SCHEMA).withColumn("shard", F.lit("clash")).withColumn("asks", F.lit(0)).repartition(5)
    found = answers(nearest_vectors(df, F.col("vec_id") % 5 == 0, k=7, relax=1.0, shards=shards))
    assert found == brute_force(rows, {i for i, _ in rows if i is not None and i % 5 == 0}, 7)


def test_pruning_leaves_halves_out(monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 8)
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(c, 0.01, (200, 3)) for c in np.eye(3) * 5])
    seen = []
    for relax in (1.0, 5.0):
        shard = nearest.Shard(np.arange(600), points, float((points**2).sum(axis=1).max()), 5, relax)
        counted, take = [0], np.partition
        monkeypatch.setattr(nearest.np, "partition", lambda *a, **k: counted.__setitem__(0, counted[0] + 1) or take(*a, **k))
        ids = shard.answer(np.array([0]), points[:1])[1]
        monkeypatch.setattr(nearest.np, "partition", take)
        seen.append((counted[0], ids.tolist()))
    scores = points @ points[0]
    scores[0] = -np.inf
    assert seen[0][1] == np.argsort(-scores)[:5].tolist()
    assert seen[1][0] <= seen[0][0] < 2 * len(points) // 8


def test_recall_with_default_pruning(spark, sf001, small_leaves):
    df = spark.read.parquet(f"{sf001}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    found = answers(nearest_vectors(df, F.col("vec_id") % 20 == 0))
    exact = brute_force(rows, {i for i, _ in rows if i % 20 == 0}, 20)
    assert found.keys() == exact.keys()
    assert np.mean([len(set(found[q]) & set(exact[q])) / len(exact[q]) for q in exact]) >= 0.95


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], SCHEMA)
    assert nearest_vectors(one, F.col("vec_id") == 0).count() == 0
    assert nearest_vectors(one.limit(0), F.col("vec_id") == 0).count() == 0
    two = spark.createDataFrame([(0, [1.0, 2.0]), (7, [0.5, 0.0])], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(two, F.col("vec_id") == 0).collect()] == [(0, 1, 7, 0.5)]
