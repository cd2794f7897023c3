"""Toxicity: held-out quality, exact neighbours and odd texts."""

import numpy as np

from lakeforge.llm import toxicity


def test_held_out_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    hits = ((found.predicted == 1) & (found.toxic == 1)).sum()
    recall, precision = hits / (found.toxic == 1).sum(), hits / (found.predicted == 1).sum()
    assert recall > 0.85 and precision > 0.9, (recall, precision)


def test_skipped_blocks_hold_no_neighbour():
    rng = np.random.default_rng(2)
    weights = rng.random((30, 500)) * (rng.random((30, 500)) < 0.2)
    weights /= np.maximum(np.sqrt((weights ** 2).sum(axis=0)), 1e-9)
    bounds = np.maximum.reduceat(weights, np.arange(0, 500, toxicity.BLOCK), axis=1)
    index = toxicity.Index(np.arange(30), np.arange(30), np.ones(30), weights, bounds, rng.integers(0, 2, 500).astype(float), np.ones(500),
                           np.arange(500), 0.1, (np.zeros(0), np.zeros(0)))
    for _ in range(50):
        words = np.sort(rng.choice(30, rng.integers(1, 5), replace=False))
        tf = rng.integers(1, 4, len(words))
        query = 1 + np.log(tf)
        score = query / np.sqrt(query @ query) @ weights[words]
        nearest = [i for i in np.lexsort((np.arange(500), -score))[:toxicity.NEIGHBOURS] if score[i] > 0]
        assert toxicity.vote(weights, words, tf, index)[1].tolist() == nearest


def test_odd_rows(spark):
    rows = [(i, f"plain text number {i}" + (" you idiot!" if i % 2 else "")) for i in range(80)] + [(None, None), (900, ""), (901, "IDIOT"), (901, "IDIOT")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as score")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.build_index(docs, labels)).collect()
    assert len(found) == len(rows) and {r.predicted for r in found if r.doc_id == 901} == {1}
    assert all(r.predicted == 0 and 0 <= r.score <= 1 for r in found if r.doc_id in (None, 900, 2))
    assert toxicity.score_toxicity(docs, toxicity.build_index(docs, labels.limit(0))).count() == len(rows)
