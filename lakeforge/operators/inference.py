"""Batch inference over tables with pluggable backends (see ``lakeforge.functions.models``).

Every model call is one vectorised call per Arrow batch on the executors,
with the backend built once per Python worker.  Inputs are pruned to the
columns the model needs before the Python stage, and results are joined
back by key.  Per-document reassembly (slice summaries, ordered key
phrases) groups by document, which is bounded by the document's own size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.functions import models
from lakeforge.operators import text
from lakeforge.session import ship_package

SENTIMENT_CHARS = 512
SUMMARY_SLICE = 1024
KEY_PHRASE_ROLES = ("nsubj", "dobj", "pobj")


def generate(df: DataFrame, prompt_col: str = "prompt", out_col: str = "completion", max_length: int = 1024,
             factory=None) -> DataFrame:
    """One deterministic completion of at most ``max_length`` tokens per prompt."""
    ship_package(df.sparkSession)
    make = factory or _generator_factory(max_length)

    @F.pandas_udf("string")
    def complete(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = models.cached(make)
        for prompts in batches:
            yield pd.Series(model.generate(prompts.tolist()))

    return df.withColumn(out_col, complete(F.col(prompt_col)))


class _GeneratorFactory:
    """Picklable factory of the stand-in generator with a length cap."""

    def __init__(self, max_length: int):
        self.max_length = max_length

    def __call__(self):
        return models.ExtractiveGenerator(self.max_length)


def _generator_factory(max_length: int):
    return _GeneratorFactory(max_length)


def sentiment(docs: DataFrame, key: str = "doc_id", text_col: str = "text", factory=models.LexiconSentiment,
              chars: int = SENTIMENT_CHARS) -> DataFrame:
    """``(key, sentiment struct<label, score>)`` from the first ``chars`` characters of each text."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("struct<label: string, score: double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = models.cached(factory)
        for texts in batches:
            rows = model.score(texts.tolist())
            yield pd.DataFrame({"label": [r[0] for r in rows], "score": [float(r[1]) for r in rows]})

    return docs.select(key, score(F.substring(F.coalesce(F.col(text_col), F.lit("")), 1, chars)).alias("sentiment"))


def summarize(docs: DataFrame, key: str = "doc_id", text_col: str = "text", factory=models.CentralitySummarizer) -> DataFrame:
    """``(key, summary)``: each 1024-character slice summarised, summaries joined by one space in order."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def summary(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = models.cached(factory)
        for texts in batches:
            yield pd.Series(model.summarize(texts.tolist()))

    slices = text.chunk_fixed(docs.select(key, text_col), SUMMARY_SLICE, key, text_col)
    parts = slices.select(key, "slice_idx", summary(F.col("text")).alias("s"))
    ordered = F.sort_array(F.collect_list(F.struct("slice_idx", "s")))
    joined = (parts.groupBy(key).agg(ordered.alias("_p"))
              .select(key, F.array_join(F.transform("_p", lambda p: p.s), " ").alias("summary")))
    return docs.select(key).join(joined, key, "left").withColumn("summary", F.coalesce("summary", F.lit("")))


def extract_entities(docs: DataFrame, key: str = "doc_id", text_col: str = "text",
                     factory=models.PatternTagger) -> DataFrame:
    """Mention rows ``(key, label, text, start)`` with 0-based offsets, in text order."""
    ship_package(docs.sparkSession)
    key_type = dict(docs.dtypes)[key]

    def tag(batches):
        model = models.cached(factory)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out = {key: [], "label": [], "text": [], "start": []}
            for k, found in zip(keys, model.tag(texts)):
                for label, mention, start in found:
                    out[key].append(k)
                    out["label"].append(label)
                    out["text"].append(mention)
                    out["start"].append(start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[key], batch.schema.field(0).type), pa.array(out["label"], pa.string()),
                 pa.array(out["text"], pa.string()), pa.array(out["start"], pa.int32())],
                names=[key, "label", "text", "start"])

    return docs.select(key, text_col).mapInArrow(tag, f"{key} {key_type}, label string, text string, start int")


def noun_chunks(docs: DataFrame, key: str = "doc_id", text_col: str = "text",
                factory=models.HeuristicChunker) -> DataFrame:
    """Noun chunk rows ``(key, text, dep, start)`` from the parser backend."""
    ship_package(docs.sparkSession)
    key_type = dict(docs.dtypes)[key]

    def parse(batches):
        model = models.cached(factory)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out = {key: [], "text": [], "dep": [], "start": []}
            for k, found in zip(keys, model.chunks(texts)):
                for chunk, dep, start in found:
                    out[key].append(k)
                    out["text"].append(chunk)
                    out["dep"].append(dep)
                    out["start"].append(start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[key], batch.schema.field(0).type), pa.array(out["text"], pa.string()),
                 pa.array(out["dep"], pa.string()), pa.array(out["start"], pa.int32())],
                names=[key, "text", "dep", "start"])

    return docs.select(key, text_col).mapInArrow(parse, f"{key} {key_type}, text string, dep string, start int")


def key_phrases(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(key, key_phrases)``: noun chunks in a subject or object role, in text order with repeats."""
    chunks = noun_chunks(docs, key, text_col).where(F.col("dep").isin(list(KEY_PHRASE_ROLES)))
    ordered = F.sort_array(F.collect_list(F.struct("start", "text")))
    phrases = (chunks.groupBy(key).agg(ordered.alias("_c"))
               .select(key, F.transform("_c", lambda c: c.text).alias("key_phrases")))
    return (docs.select(key).join(phrases, key, "left")
            .withColumn("key_phrases", F.coalesce("key_phrases", F.array().cast("array<string>"))))


def answer_questions(pairs: DataFrame, question_col: str = "question", context_col: str = "context",
                     factory=models.OverlapReader) -> DataFrame:
    """Add ``answer, confidence, start, end`` (0-based, end-exclusive) to question/context pairs."""
    ship_package(pairs.sparkSession)

    @F.pandas_udf("struct<answer: string, confidence: double, start: int, end: int>")
    def read(questions: pd.Series, contexts: pd.Series) -> pd.DataFrame:
        model = models.cached(factory)
        rows = model.answer(questions.tolist(), contexts.tolist())
        return pd.DataFrame({"answer": [r[0] for r in rows], "confidence": [r[1] for r in rows],
                             "start": pd.array([r[2] for r in rows], dtype="Int32"),
                             "end": pd.array([r[3] for r in rows], dtype="Int32")})

    return pairs.withColumn("_a", read(F.col(question_col), F.col(context_col))).select("*", "_a.*").drop("_a")
