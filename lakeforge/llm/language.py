"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three bytes long.  A byte is
coded by the longest context that has seen it; every shorter step costs an
escape, whose probability grows with the number of different bytes a context
has seen.  A text's language is the one whose frozen statistics give it the
shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeforge.llm.words import row_chunks, segment_sums, text_buffer
from lakeforge.session import ship_package, table

#: The most different labelled texts per language that the statistics are taken from.
#: Up to 1000, Spark keeps only so many hashes of each partition before it shuffles them.
TRAINING_TEXTS = 1000
#: The most different bytes told apart; rarer ones share a code.
CODES = 128
#: A text in a known language takes at most so many times the bits per byte that are usual for it.
#: Short texts with keys or numbers in them come near 2; other languages lie far above.
MOST_BITS = 2.0

_LETTER = regex.compile(r"\p{L}")


def folded(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z and every ASCII byte that is no letter as a space."""
    lower = np.arange(256, dtype=np.uint8)
    lower[ord("A"):ord("Z") + 1] += 32
    ascii_letter = (lower >= ord("a")) & (lower <= ord("z"))
    lower[:128][~ascii_letter[:128]] = 32
    return lower[data]


class Model(NamedTuple):
    """Code lengths in bits: ``short[pairs[pair], code]`` after two bytes, ``long[tree[pairs[pair], first], code]`` after three known ones.

    Pairs that no text taught share the row of their last byte, so the tables
    grow with the contexts that were seen.
    """

    languages: list[str]
    codes: np.ndarray
    pairs: np.ndarray
    short: np.ndarray
    tree: np.ndarray
    long: np.ndarray


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each run of four folded bytes, by language; three spaces stand before a text."""
    for batch in batches:
        language = np.array(batch.column("lang").to_pylist(), dtype=object)
        for name in sorted(set(language)):
            data, offsets = text_buffer(batch.column("text").filter(pa.array(language == name)))
            for first, last in row_chunks(offsets):
                grams = _grams(folded(data[offsets[first]:offsets[last]]).astype(np.uint32), offsets[first:last + 1] - offsets[first], 256, 32)
                found, counts = np.unique(grams, return_counts=True)
                yield pa.record_batch({"lang": [name] * len(found), "gram": found.astype(np.int64), "n": counts.astype(np.int64)})


def _grams(codes: np.ndarray, offsets: np.ndarray, base: int, space: int) -> np.ndarray:
    """Each byte with the three before it as one number."""
    grams = codes.copy()
    starts = np.unique(offsets[:-1][np.diff(offsets) > 0])
    for back in (1, 2, 3):
        before = np.full_like(codes, space)
        before[back:] = codes[:-back] if back < len(codes) else codes[:0]
        for step in range(back):
            at = starts + step
            before[at[at < len(codes)]] = space
        grams += before * codes.dtype.type(base ** back)
    return grams


def fit(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS) -> Model:
    """Statistics from ``text`` and ``lang`` of at most ``texts_per_language`` labelled texts of each language.

    The texts are drawn by hash, alike in every run; copies of a text count once.
    """
    ship_package(labelled.sparkSession)
    texts = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("key"))
    turns = texts.select("lang", "key").distinct().withColumn("turn", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
    drawn = texts.join(F.broadcast(turns.where(F.col("turn") <= texts_per_language)), ["lang", "key"]).dropDuplicates(["lang", "key"])
    grams = drawn.select("text", "lang").mapInArrow(_gram_counts, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return _code_lengths(grams["lang"].to_numpy(), grams["gram"].to_numpy(np.int64), grams["n"].to_numpy(np.float64))


def _code_lengths(lang: np.ndarray, gram: np.ndarray, n: np.ndarray) -> Model:
    languages = sorted(set(lang))
    if not languages:
        return Model([], *np.zeros((5, 0)))
    each = np.bincount(gram & 255, n, 256)
    common = np.argsort(-each, kind="stable")[:CODES - 1]
    common = common[each[common] > 0]
    codes = np.full(256, CODES - 1, np.uint32)
    codes[common] = np.arange(len(common))
    a, b, c, d = (codes[(gram >> shift) & 255].astype(np.int64) for shift in (24, 16, 8, 0))
    contexts, context = np.unique((a * CODES + b) * CODES + c, return_inverse=True)
    seen = np.unique(b * CODES + c)
    last = np.append(seen % CODES, np.arange(CODES))
    pairs = np.tile(np.arange(len(seen), len(last), dtype=np.int32), CODES)
    pairs[seen] = np.arange(len(seen))
    parent = pairs[contexts % CODES ** 2]
    tree = np.full(len(last) * CODES, -1, np.int32)
    tree[parent * CODES + contexts // CODES ** 2] = np.arange(len(contexts))
    short = np.zeros((len(last), CODES, len(languages)), np.float32)
    long = np.zeros((len(contexts), CODES, len(languages)), np.float32)
    for k, name in enumerate(languages):
        own = lang == name

        def counts(index: np.ndarray, rows: int) -> np.ndarray:
            return np.bincount(index[own] * CODES + d[own], n[own], rows * CODES).reshape(rows, CODES)

        chance = np.full((1, CODES), 1 / CODES)
        chance = _escape(counts(np.zeros_like(c), 1), chance)
        chance = _escape(counts(c, CODES), chance)
        chance = _escape(counts(pairs[b * CODES + c], len(last)), chance[last])
        short[:, :, k] = -np.log2(chance)
        long[:, :, k] = -np.log2(_escape(counts(context, len(contexts)), chance[parent]))
    return Model(languages, codes, pairs, short.reshape(-1, len(languages)), tree, long.reshape(-1, len(languages)))


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Chances in contexts with ``counts``: seen bytes by count, others by an escape to the ``shorter`` context."""
    total = counts.sum(axis=1, keepdims=True)
    kinds = (counts > 0).sum(axis=1, keepdims=True)
    escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
    unseen = np.where(counts > 0, 0.0, shorter).sum(axis=1, keepdims=True)
    return np.where(counts > 0, counts / np.maximum(total + kinds, 1), escape * shorter / np.maximum(unseen, 1e-12))


def code_lengths(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray]:
    """Bits of each text under each language, and each text's bytes."""
    data, offsets = text_buffer(texts)
    bits = np.zeros((len(offsets) - 1, len(model.languages)))
    for first, last in row_chunks(offsets):
        bounds = offsets[first:last + 1] - offsets[first]
        grams = _grams(model.codes[folded(data[offsets[first]:offsets[last]])], bounds, CODES, int(model.codes[32]))
        width = CODES.bit_length() - 1
        code, pair = grams & np.uint32(CODES - 1), model.pairs[grams >> np.uint32(width) & np.uint32(CODES ** 2 - 1)]
        node = model.tree[pair * CODES + (grams >> np.uint32(3 * width)).view(np.int32)]
        costs = model.long[np.maximum(node, 0) * CODES + code.view(np.int32)]
        unknown = np.flatnonzero(node < 0)
        costs[unknown] = model.short[pair[unknown] * CODES + code[unknown].view(np.int32)]
        for k in range(len(model.languages)):
            bits[first:last, k] = segment_sums(costs[:, k].astype(np.float64), bounds)
    return bits, np.diff(offsets)


def predict(texts: pa.Array, model: Model) -> tuple[pa.Array, pa.Array, pa.Array]:
    """The language with the shortest code for each text, its posterior chance and its bits per byte.

    Texts without letters are ``und`` with 0 for both.
    """
    letters = np.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()], dtype=bool)
    if not model.languages:
        none = pa.array(np.zeros(len(texts)))
        return pa.array(["und"] * len(texts), pa.string()), none, none
    bits, size = code_lengths(texts, model)
    best = bits.argmin(axis=1)
    least = bits.min(axis=1)
    chance = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
    names = np.where(letters, np.array(model.languages, dtype=object)[best], "und")
    return pa.array(names, pa.string()), pa.array(np.where(letters, chance, 0.0)), pa.array(np.where(letters, least / np.maximum(size, 1), 0.0))


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` and ``lang_bits`` (a byte), from ``text`` alone.

    Texts that are null or hold no letter are ``und`` with score 0, as are all
    texts if the model learned no language.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "score", "lang_bits")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, *predict(batch.column("text"), shared.value)],
                                  names=[*batch.schema.names, "lang_pred", "score", "lang_bits"])

    schema = StructType([*kept.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("lang_bits", DoubleType())])
    return kept.mapInArrow(rows, schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from training, by the CRC-32 of its id's text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def usual_bits(documents: DataFrame) -> DataFrame:
    """The median bits per byte of labelled texts in each language (``lang_pred``, ``usual_bits``).

    An eighth of the texts is coded by what the others teach; a language without texts in either part is missing.
    """
    labelled = documents.where("lang is not null and text is not null").select("text", "lang")
    apart = F.pmod(F.xxhash64("text", F.lit(8)), F.lit(8)) == 0
    return identify(labelled.where(apart), fit(labelled.where(~apart))).where("lang = lang_pred") \
        .groupBy("lang_pred").agg(F.percentile_approx("lang_bits", 0.5).alias("usual_bits"))


def in_known_language(documents: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``documents`` whose text reads as one of the languages that their own labels teach.

    The score only tells these languages apart, so texts that take far more bits than usual go as well.
    """
    added = ("lang_pred", "score", "lang_bits", "usual_bits")
    # Columns of the documents that have these names stand aside.
    aside = {c: f"{c}_of_document" for c in documents.columns if c.lower() in added}
    columns, documents = documents.columns, documents.withColumnsRenamed(aside)
    found = identify(documents, fit(documents)).where(f"lang_pred <> 'und' and score >= {least_score}")
    kept = found.join(F.broadcast(usual_bits(documents)), "lang_pred", "left") \
        .where(F.col("usual_bits").isNull() | (F.col("lang_bits") <= MOST_BITS * F.col("usual_bits"))) \
        .drop(*added)
    return kept.withColumnsRenamed({now: before for before, now in aside.items()}).select(*columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of them."""
    documents = table(spark, tables_dir, "documents")
    model = fit(documents.where(~held_out(F.col("doc_id"), 4, 2)))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
