"""Text documents: fixed and recursive chunking, sentences, page assembly, mentions.

Fixed slices, sentences and pattern mentions are built-in expressions over
each document row (no shuffle, no Python).  Recursive chunking needs a
stateful greedy pack, so it runs as a Python function per Arrow batch.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.textsplit import CHUNK_OVERLAP, CHUNK_SIZE, recursive_chunks
from lakeforge.session import ship_package, small_batches, spread

SLICE_CHARS = 1024


def chunk_fixed(docs: DataFrame, size: int = SLICE_CHARS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Consecutive ``size``-code-point slices ``(key, slice_idx, start, text)``; empty text gives none."""
    n = F.length(text)
    count = F.when(n > 0, F.ceil(n / size)).otherwise(0).cast("int")
    idx = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return (docs.select(key, text, F.posexplode(idx).alias("_p", "slice_idx"))
            .select(key, "slice_idx", (F.col("slice_idx") * size).alias("start"),
                    F.expr(f"substring({text}, slice_idx * {size} + 1, {size})").alias("text")))


def chunk_recursive(docs: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Overlapping chunks on natural boundaries: ``(key, chunk_idx, text)``, text order."""
    key_type = dict(docs.dtypes)[key]
    ship_package(docs.sparkSession)

    def split_batches(batches):
        for batch in small_batches(batches):
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            out_keys, out_idx, out_text = [], [], []
            for k, t in zip(keys, texts):
                for i, chunk in enumerate(recursive_chunks(t, size, overlap)):
                    out_keys.append(k)
                    out_idx.append(i)
                    out_text.append(chunk)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_keys, type=batch.schema.field(0).type), pa.array(out_idx, type=pa.int32()),
                 pa.array(out_text, type=pa.string())], names=[key, "chunk_idx", "text"])

    return spread(docs.select(key, text)).mapInArrow(split_batches, f"{key} {key_type}, chunk_idx int, text string")


# Closing quotes and brackets that may follow sentence-ending punctuation.  Initial quotes (Pi) close in some languages.
CLOSERS = r"""['"\p{Pe}\p{Pf}\p{Pi}]"""
# A sentence up to its end mark, or the rest of a line without one.
SENTENCE = rf"(?U)[^\r\n]*?[.!?]+{CLOSERS}*(?=\s|\z)|[^\r\n]+"


def sentences(text: Column) -> Column:
    """Stripped, non-empty sentences of ``text`` in order.

    A sentence ends after a run of ``.``, ``!`` or ``?`` (with closing quotes
    or brackets right after it) followed by white space or the end, and at
    every line break.
    """
    pieces = F.regexp_extract_all(text, F.lit(SENTENCE), 0)
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    return F.filter(stripped, lambda p: p != "")


def split_sentences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per sentence: ``(key, sentence_idx, text)``."""
    return (spread(docs.select(key, text)).select(key, F.posexplode(sentences(F.col(text))).alias("sentence_idx", "text"))
            .withColumn("sentence_idx", F.col("sentence_idx").cast("int")))


def document_text(pages: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document's page texts concatenated in page order with no separator.

    One group per document: a document's pages are bounded by its own size.
    """
    ordered = F.sort_array(F.collect_list(F.struct("page", "text")))
    return (pages.groupBy(key).agg(ordered.alias("_pages"))
            .select(key, F.array_join(F.transform("_pages", lambda p: F.coalesce(p.text, F.lit(""))), "").alias("text")))


# Offline mention tagger: label to the Java regular expression of its mentions.
MENTION_PATTERNS = {
    "NUMBER": "[0-9]+",
    "EMAIL": r"(?U)\S*@\S*\.\S*",
}


def entities_by_label(docs: DataFrame, patterns: dict[str, str] = MENTION_PATTERNS, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Map from each label present to its mention texts in text order, repeats kept."""
    pairs = []
    for label, pattern in patterns.items():
        pairs += [F.lit(label), F.regexp_extract_all(F.col(text), F.lit(pattern), 0)]
    found = F.map_filter(F.create_map(*pairs), lambda k, v: F.size(v) > 0)
    return spread(docs.select(key, text)).select(key, found.alias("entities"))


def group_mentions(mentions: DataFrame, key: str = "doc_id") -> DataFrame:
    """Mention rows ``(key, label, text, start)`` grouped to a label map, ordered by start."""
    per_label = (mentions.groupBy(key, "label")
                 .agg(F.sort_array(F.collect_list(F.struct("start", "text"))).alias("_m"))
                 .select(key, "label", F.transform("_m", lambda m: m.text).alias("texts")))
    return per_label.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("label", "texts"))).alias("entities"))
