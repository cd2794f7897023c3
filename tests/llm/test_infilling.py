"""Fill-in-the-middle texts against plain expressions; the texts are made up for the test."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeforge.llm import infilling

TEXTS = [None, "", "one", "a b", "né 日本語 mixed, text", "<P> is a mark", "ends with <", "\n\t  \n", "x" * 70_000,
         "日" * 70_000, "word " * 40_000, "a1" * 90_000, "repeated row"] + [f"Some text {i}, cut <S anywhere>. 𝄞" for i in range(60)]


def expected(doc_id, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_equal_plain_expressions_and_can_be_restored(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(12, TEXTS[12], "clash"), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    cut = infilling.fill_in_middle(docs)
    found = cut.withColumn("restored", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for row in found:
        text = "no id" if row.doc_id is None else TEXTS[row.doc_id] or ""
        assert row.restored == text
        if row.doc_id is not None:
            assert tuple(row)[1:6] == expected(row.doc_id, text)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("positions, kinds", [
    (np.arange(0, 60_000, 7), ["BitmapContainer"]), (np.arange(5, 200_000), ["RunContainer"] * 4),
    (np.array([3, 70_000, 70_001, 1 << 20]), ["ArrayContainer"] * 3), (np.arange(0), []),
    (np.concatenate((np.arange(0, 65_536, 300), np.arange(65_536, 131_072, 3), np.arange(131_072, 140_000))),
     ["ArrayContainer", "BitmapContainer", "RunContainer"])])
def test_every_container_selects_by_rank(positions, kinds):
    found = infilling.BoundarySet(positions)
    assert [type(c).__name__ for c in found.containers] == kinds
    assert len(found) == len(positions)
    ranks = np.unique(np.linspace(0, len(positions) - 1, 500).astype(int)) if len(positions) else []
    assert [found.select(r) for r in ranks] == [positions[r] for r in ranks]


def test_digests_cover_every_document(spark, sf0001):
    found = infilling.infilling_texts(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        n, form, prefix, middle, output = expected(row.doc_id, texts[row.doc_id])
        digests = tuple(hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[row.doc_id]))
        assert tuple(row) == (row.doc_id, n, form, prefix, middle, *digests)
