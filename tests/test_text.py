"""Chunking, sentences, page assembly, mentions and prompts."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given
from lakeforge.operators import inference, prompts, text
from lakeforge.plans import text as text_plans
from lakeforge.session import small_batches
from tests.conftest import same_rows


def test_chunk_fixed_lengths(spark):
    docs = spark.createDataFrame([(0, ""), (1, "x" * 1024), (2, "y" * 1025), (3, "é\n" * 700)], "doc_id long, text string")
    rows = text.chunk_fixed(docs).collect()
    counts = {d: sum(1 for r in rows if r.doc_id == d) for d in range(4)}
    assert counts == {0: 0, 1: 1, 2: 2, 3: 2}
    rebuilt = "".join(r.text for r in sorted((r for r in rows if r.doc_id == 3), key=lambda r: r.slice_idx))
    assert rebuilt == "é\n" * 700


def test_chunk_fixed_matches_reference_sql(spark, sf001, duck001):
    rows = text_plans.chunk_fixed(spark, sf001).collect()
    assert len(rows) == 2868
    assert same_rows(rows, duck001.execute(text_plans.CHUNK_FIXED_SQL).fetchall())


def test_sentences_rules_and_law(spark, sf001):
    docs = spark.createDataFrame([(1, 'He said "Stop!" Then left.\nNew line  without end'), (2, "a.b c... d?  ")],
                                 "doc_id long, text string")
    got = {}
    for r in text.split_sentences(docs).collect():
        got.setdefault(r.doc_id, []).append((r.sentence_idx, r.text))
    assert [t for _, t in sorted(got[1])] == ['He said "Stop!"', "Then left.", "New line  without end"]
    assert [t for _, t in sorted(got[2])] == ["a.b c...", "d?"]
    corpus = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    pieces = {}
    for r in text.split_sentences(corpus).collect():
        pieces.setdefault(r.doc_id, []).append((r.sentence_idx, r.text))
    for r in corpus.collect():
        joined = "".join(t for _, t in sorted(pieces.get(r.doc_id, [])))
        assert re.sub(r"\s", "", joined) == re.sub(r"\s", "", r.text)


def test_document_text_reorders_pages(spark):
    pages = spark.createDataFrame([(1, 2, "world"), (1, 1, "hello "), (2, 1, "")], "doc_id long, page int, text string")
    assert sorted(map(tuple, text.document_text(pages).collect())) == [(1, "hello world"), (2, "")]


def test_mentions_by_label(spark):
    docs = spark.createDataFrame([(1, "call 42 or mail a@b.com, 42 again"), (2, "none here")], "doc_id long, text string")
    rows = {r.doc_id: r.entities for r in text.entities_by_label(docs).collect()}
    assert rows[1] == {"NUMBER": ["42", "42"], "EMAIL": ["a@b.com,"]}
    assert rows[2] == {}
    mentions = spark.createDataFrame([(1, "ORG", "x", 0), (1, "DATE", "y", 5), (1, "ORG", "x", 9)],
                                     "doc_id long, label string, text string, start int")
    assert text.group_mentions(mentions).collect()[0].entities == {"ORG": ["x", "x"], "DATE": ["y"]}


def test_prompt_template(spark):
    questions = spark.createDataFrame([(1, "Why?"), (2, "How?")], "item_id long, question string")
    hits = spark.createDataFrame([(1, 2, "second"), (1, 1, "first")], "item_id long, rank int, text string")
    rows = {r.item_id: r for r in prompts.build_prompts(questions, hits).collect()}
    indent = "\n" + " " * 8
    assert rows[1].context == "first second" and rows[2].context == ""
    assert rows[1].prompt == (indent + "Context: first second" + indent + indent + "Question: Why?" + indent + indent
                              + "Based on the context, provide a detailed and accurate response:" + indent)


def test_sentences_keep_control_characters_and_know_closing_brackets(spark):
    docs = spark.createDataFrame([(1, "a\x00b. 「go!」 Then"), (2, None), (3, " \n ")], "doc_id long, text string")
    rows = sorted(tuple(r) for r in text.split_sentences(docs).collect())
    assert rows == [(1, 0, "a\x00b."), (1, 1, "「go!」"), (1, 2, "Then")]


def test_a_key_sentence_at_the_end_can_be_chosen(spark):
    # Made-up sentences; the last one shares words with all the others.
    key = ("The harbour council voted to rebuild the old bridge, reopen the market and pay for the boats, after a winter in which the river "
           "had risen over all of them twice.")
    parts = ["Lunch was late.", "The old bridge had stood for a century.", "Rain again.", "The market stayed shut all winter.",
             "The boats were lost when the river rose.", "Someone sang.", key]
    docs = [(1, " ".join(parts)), (2, None), (3, ""), (4, "word " * 150), (5, "One. Two.")]
    found = {r.doc_id: r.summary for r in inference.summarize(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found[1] == key
    assert found[2] == found[3] == "" and found[5] == "One. Two."
    assert len(found[4].split()) == 130


def test_batches_are_cut_small_and_whole():
    batches = [pa.record_batch({"n": list(range(600))}), pa.record_batch({"n": [600]})]
    small = list(small_batches(iter(batches)))
    assert [b.num_rows for b in small] == [256, 256, 88, 1]
    assert [n for b in small for n in b.column("n").to_pylist()] == list(range(601))


class _BatchSizes:
    """A model whose vectors tell how many texts it was given at once."""

    def __call__(self):
        return self

    def embed(self, texts):
        return [[float(len(texts))]] * len(texts)
