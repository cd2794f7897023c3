"""Language identification on held-out documents and odd texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lakeforge.llm import language


def test_held_out_accuracy(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(documents, "doc_id").where("held_out and length(text) > 60")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    assert language.document_languages(spark, sf001).count() == documents.count()


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "le chat et les chiens", "fr"), (None, None, "en"), (4, "", None), (5, "123 !?", "en"), (5, "123 !?", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' as lang_pred")
    found = [(r.doc_id, r.lang_pred, r.score) for r in language.identify(docs, language.fit(docs)).collect()]
    assert found[0][1] == "en" and found[1][1] == "fr" and all(0 <= f[2] <= 1 for f in found)
    assert [f[1:] for f in found[2:]] == [("und", 0.0)] * 4
    assert language.identify(docs, language.fit(docs.limit(0))).where("lang_pred = 'und'").count() == 6
    assert language.in_known_language(docs).columns == docs.columns


def test_chances_sum_to_one_and_texts_are_independent():
    counts = np.array([[3.0, 0, 1, 0], [0, 0, 0, 0]])
    assert np.allclose(language._escape(counts, np.full((2, 4), 0.25)).sum(axis=1), 1)
    grams = np.arange(50) % 7 + 97
    model = language._code_lengths(np.array(["a"] * 25 + ["b"] * 25), (((grams * 256 + 98) * 256) + 99) * 256 + grams[::-1], np.ones(50))
    texts = ["a", "", "bcab", "xyz" * 9, "ab"]
    together = language.code_lengths(pa.array(texts), model)[0]
    alone = np.concatenate([language.code_lengths(pa.array([t]), model)[0] for t in texts])
    assert np.allclose(together, alone, atol=1e-3)


def test_tables_grow_with_the_contexts_seen():
    grams = np.frombuffer(b"   t  ththe he catsat ", np.uint8)[:20].reshape(5, 4).astype(np.int64) @ 256 ** np.arange(3, -1, -1)
    model = language._code_lengths(np.array(["en"] * 5), grams, np.ones(5))
    assert sum(table.nbytes for table in model[1:]) < 1_000_000
    unseen, last_only = (language.code_lengths(pa.array([text]), model)[0] for text in ("qzxt", "xqzt"))
    assert np.isfinite(unseen).all() and np.isclose(unseen, last_only)


def test_copies_do_not_fill_the_sample(spark):
    rows = [(f"{word} and the other words of text {word}", "en") for word in ("one", "two", "three", "four", "five", "six")]
    once = spark.createDataFrame(rows, "text string, lang string")
    copied = spark.createDataFrame(rows * 9, "text string, lang string")
    for found, expected in zip(language.fit(copied, 3), language.fit(once, 3), strict=True):
        assert np.array_equal(found, expected)


def test_other_languages_go_and_labelled_texts_stay(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    # Made up for the test, in languages that no label teaches.
    others = ["Tämä on suomenkielinen lause, jonka kirjoitin eilen illalla kotona.", "Это предложение написано вчера вечером дома.",
              "To jest zdanie po polsku, które napisałem wczoraj wieczorem w domu.", "これは日本語の文章です。昨日の夜に家で書きました。"]
    added = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(others)], documents.schema)
    kept = {r.doc_id for r in language.in_known_language(documents.unionByName(added)).select("doc_id").collect()}
    sure = language.identify(documents, language.fit(documents)).where("lang = lang_pred and score >= 0.5").select("doc_id").collect()
    assert min(kept) >= 0 and len(sure) > 500 and {r.doc_id for r in sure} <= kept


def test_filtering_keeps_columns_of_any_name(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").selectExpr("*", "doc_id * 2.5 as Score", "'x' as lang_pred", "1 as usual_bits")
    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns
    assert kept.count() > 100 and kept.where("Score <=> doc_id * 2.5 and lang_pred = 'x' and usual_bits = 1").count() == kept.count()
