"""Keyword search, answers and completions against plain versions; all texts are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from lakeforge.operators import keywords


def exhaustive(questions, chunks, k=3):
    counts = {key: Counter(keywords.words(text)) for key, text in chunks.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    out = []
    for item, question in questions.items():
        scored = []
        for key, own in counts.items():
            shared = set(keywords.words(question)) & own.keys()
            score = 0.0
            for word in shared:
                n = sum(word in c for c in counts.values())
                score += math.log(1 + (len(counts) - n + 0.5) / (n + 0.5)) * 2.2 * own[word] / (own[word] + 0.3 + 0.9 * own.total() / mean)
            if shared:
                scored.append((-round(score, 6), *key))
        out += [(item, rank, *key, -score) for rank, (score, *key) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_words():
    assert keywords.words("Näive CAFÉ-42, don't 日本 カナ ét") == ["näive", "café", "42", "don", "t", "日", "本", "カ", "ナ", "ét"]
    assert keywords.words(None) == keywords.words(" -- ") == []


@pytest.mark.parametrize("at_once", [5000, 7])
def test_search_equals_exhaustive_scores(spark, monkeypatch, at_once):
    monkeypatch.setattr(keywords, "QUESTIONS_AT_ONCE", at_once)
    draw = random.Random(2)
    vocabulary = [f"w{int(draw.paretovariate(0.6)) % 300}" for _ in range(3000)] + ["日", "本"]
    chunks = {(i // 3, i % 3): " ".join(draw.choices(vocabulary, k=draw.randrange(1, 60))) for i in range(900)} | {(999, 0): None, (999, 1): ""}
    chunks |= {(1000 + i, 0): "the same text W1" for i in range(5)}
    questions = {i: " ".join(draw.choices(vocabulary, k=draw.randrange(1, 12))) for i in range(40)} | {40: None, 41: "?!", 42: "same SAME w1", 43: "unseen"}
    found = keywords.search_keywords(spark.createDataFrame(list(questions.items()), "item_id long, text string"), spark.createDataFrame(
        [(*key, text) for key, text in chunks.items()], "doc_id long, chunk_idx int, text string").repartition(6)).collect()
    assert all(r.text == chunks[r.doc_id, r.chunk_idx] for r in found)
    wanted = {r[:4]: r[4] for r in exhaustive(questions, chunks)}
    assert {(r.item_id, r.rank, r.doc_id, r.chunk_idx): pytest.approx(r.score, abs=2e-6) for r in found} == wanted
