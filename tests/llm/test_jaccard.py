"""The Jaccard join against a brute-force version over every pair."""

import random

import pyarrow as pa
import pytest

from lakeforge.llm import jaccard


def brute_force(rows, n_words, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + n_words]) for i in range(max(1, len(words) - n_words + 1))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group[root(i)] = root(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[root(i)] = min(doc_id, lowest.get(root(i), doc_id))
    return {doc_id: (len(s), lowest[root(i)]) for i, ((doc_id, _), s) in enumerate(zip(rows, sets, strict=True))}


def invented_texts(seed):
    """Made-up texts of 0 to 300 words with copies, edited copies and a passage that many share."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Été ÉTÉ", "a b c", "a b c d"]
    for size in [9, 10, 11, 12, 15, 20, 22, 30, 40, 60, 120, 300] * 3:
        base = [rng.choice(words) for _ in range(size)]
        if rng.random() < 0.4:
            base[size // 2:size // 2] = passage
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(copy) // 25)):
                at = rng.randrange(len(copy))
                copy[at:at + 1] = rng.choice([[], [rng.choice(words)], [copy[at], rng.choice(words)]])
            texts.append("\n".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
        texts.append(" ".join(base[:-1]))
    rng.shuffle(texts)
    return [(i * 3 - 50, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize(("n_words", "percent", "block"), [(3, 90, 1024), (5, 80, 1024), (3, 90, 3), (1, 80, 4)])
def test_groups_equal_brute_force(spark, monkeypatch, n_words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    monkeypatch.setattr(jaccard, "HUB_SETS", min(block, jaccard.HUB_SETS))
    rows = invented_texts(n_words * percent + block)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = jaccard.jaccard_components(docs, n_words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, n_words, percent)
    assert len(found) == len(rows)


def test_boundary_follows_cost():
    assert jaccard.light_boundary({15: 10}, 90) >= 15
    assert jaccard.light_boundary({39: 10}, 90) < 39


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as set_id", "'x' as component_id")
    found = sorted(((r.doc_id or -1, r.n_shingles, r.component_id) for r in jaccard.jaccard_components(docs).collect()))
    assert found == [(-1, 1, None), (5, 1, 5), (5, 1, 5), (7, 0, 7)]
    assert jaccard.jaccard_components(docs.limit(0)).count() == 0


def test_links_of_a_block_equal_brute_force():
    draw = random.Random(8)
    for n in (0, 1, 40, 120):
        base = [{draw.randrange(5000) for _ in range(60)} for _ in range(12)]
        # Lists of every length: shingles of one set, of one family and of all sets.
        sets = [(draw.choice(base) ^ {draw.randrange(5000) for _ in range(draw.randrange(6))}) | set(range(9000, 9010)) for _ in range(n)]
        block = pa.table({"set_id": pa.array(range(n), pa.int64()), "shingles": pa.array([sorted(s) for s in sets], pa.list_(pa.int64()))})
        expected = list(range(n))
        for a in range(n):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((expected[a], expected[b]))
                    expected = [low if label == high else label for label in expected]
        found = dict(zip(range(n), range(n)))
        found.update(zip(*(c.to_pylist() for c in jaccard.count_links(block, 80).columns)))
        assert list(found.values()) == expected
