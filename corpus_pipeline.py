"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the
one before it kept.  Its result is written as Parquet and read again, so a
lost executor never sends the work back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.llm.decontaminate import without_leaks
from lakeforge.llm.jaccard import jaccard_components
from lakeforge.llm.language import in_known_language
from lakeforge.llm.packing import pack_documents
from lakeforge.llm.secrets import redact
from lakeforge.llm.tokens import tokenizer_path
from lakeforge.session import materialize, run_dir, table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return in_known_language(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group: five-word shingles, similarity 0.8."""
    groups = jaccard_components(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced."""
    return redact(docs, f"{run_dir(spark, 'secrets')}/ledger")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
