"""Language-model scores against counts taken plainly."""

import math
import zlib
from collections import Counter

import numpy as np

from lakeforge.llm import maxent


def test_base_scores_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(maxent, "SHARED_WORDS", 3)
    texts = ["The cat sat", "the cat SAT on the mat", None, "", " \n", "été the", "x " * 3000, "the cat sat", "unseen"] * 2
    rows = list(enumerate(texts)) + [(None, "no id"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as row_id").repartition(3)
    train = docs.where("doc_id < 8")
    tokenize = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t in rows if i is not None and i < 8 for w in tokenize(t))
    total = sum(counts.values())
    expected = sorted((i or -1, len(w := tokenize(t)), sum(counts[x] > 0 for x in w), total,
                       round(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in w), 6)) for i, t in rows)
    found = maxent.score_texts(docs, train).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert all(r.score < 0 for r in found)
    assert maxent.score_texts(docs.limit(0), train).count() == 0
    assert maxent.score_texts(docs, train.limit(0)).where("n_known = 0").count() == len(rows)


def test_context_beats_counts_on_held_out_texts(spark, sf001):
    found = maxent.document_scores(spark, sf001)
    row = found.where("held_out").selectExpr("sum(score) as model", "sum(base_score) as base", "count(*) as n").first()
    assert row.n > 50 and row.model > row.base
    one = found.where("doc_id = 5").first()
    assert one.held_out == (zlib.crc32(b"5") % 7 == 2)


def test_larger_corpora_tell_more_contexts_apart():
    words = np.random.default_rng(1).integers(0, 1 << 63, 100_000).astype(np.uint64)
    offsets = np.array([0, len(words)])
    told = [len(np.unique(maxent.features(words, offsets, maxent.feature_bits(n))[2])) for n in (10**5, 10**8, 10**10)]
    assert told[0] == 4096 and told[1] > 10 * told[0] and told[2] > told[1]
