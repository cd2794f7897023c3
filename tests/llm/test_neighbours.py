"""Neighbour search against every pair."""

import numpy as np

from lakeforge.llm import neighbours


def brute_force(rows, queries, k):
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    found = {}
    for q in queries:
        own = vectors[ids == q][0]
        score = (vectors * own).sum(axis=1) / np.sqrt((vectors ** 2).sum(axis=1) * (own ** 2).sum())
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        found[q] = [(int(ids[i]), round(score[i], 9)) for i in order]
    return found


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 40)
    monkeypatch.setattr(neighbours, "LEAST_READ", 50)
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 30)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + rng.normal(size=16) * 0.4).tolist()) for i in range(2000)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as list").repartition(4)
    queries = list(range(0, 2000, 50))
    found = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    expected = brute_force(rows, queries, 5)
    hits = sum(len(set(found[q]) & set(expected[q])) for q in queries)
    assert hits >= 0.9 * 5 * len(queries) and all(len(found[q]) == 5 for q in queries)


def test_copies_ties_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(30)] + [(50, [3.0, 2.0, 1.0]), (100, [1.0, 0.0, 0.0])]
    odd = [(200, None), (250, [0.0, 0.0, 0.0]), (300, [float("nan"), 1.0, 1.0]), (350, [None, 1.0, 1.0]), (400, []), (None, [1.0, 1.0, 1.0]),
           (450, [float("inf"), 0.0, 0.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 9)))
    assert found == brute_force(rows, [0, 50, 100], 5)
    few = frame.where("vec_id in (0, 1, 50)")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(frame.limit(0), frame).count() == 0
