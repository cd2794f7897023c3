"""Text document jobs over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeforge.operators import text
from lakeforge.session import table


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "documents").select("doc_id", "text")


def chunk_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into consecutive 1024-character slices."""
    return text.chunk_fixed(_docs(spark, tables_dir))


def chunk_recursive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document split into chunks of at most 500 characters with 50 of overlap."""
    return text.chunk_recursive(_docs(spark, tables_dir))


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document split into stripped, non-empty sentences."""
    return text.split_sentences(_docs(spark, tables_dir))


def entities_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and e-mail mentions of every document, grouped by label in text order."""
    return text.entities_by_label(_docs(spark, tables_dir))


# Reference SQL (DuckDB).
CHUNK_FIXED_SQL = """
SELECT doc_id, CAST(i AS INTEGER) AS slice_idx, CAST(i * 1024 AS INTEGER) AS start,
       substring(text, i * 1024 + 1, 1024) AS text
FROM (SELECT doc_id, text, unnest(range(CAST(ceil(length(text) / 1024.0) AS BIGINT))) AS i
      FROM documents WHERE length(text) > 0)
"""
