"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the terms that tell labelled toxic texts from
others: words, words' beginnings, and either of them seen several times.  Examples stand in an inverted index cut into blocks, each with the
largest weight of every word.  That bounds what a block can score, so blocks
that cannot hold one of the nearest are skipped and the result stays exact.
Neighbours vote by cosine; an isotonic fit over the examples, each scored
without itself, turns votes into chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.language import held_out
from lakeforge.llm.words import SPACES_AND_MARKS, Words, hashed_words, mix
from lakeforge.session import ship_package, table

#: The most examples of each label.
EXAMPLES = 1000
NEIGHBOURS = 15
BLOCK = 64
#: How far a word's frequency must differ between labels, as a chi-squared value.
TELLING = 20.0
MOST_TERMS = 2048
#: Bytes of a word's beginning, and how often a term of its own asks for.
BEGINNING = 6
OFTEN = (1, 2, 4, 8)


class Index(NamedTuple):
    """Examples by block: ``weights[term, example]``, ``bounds[term, block]``; votes map to chances by ``steps``."""

    words: np.ndarray
    terms: np.ndarray
    idf: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    toxic: np.ndarray
    value: np.ndarray
    doc_id: np.ndarray
    none: float
    steps: tuple[np.ndarray, np.ndarray]


def _beginnings(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Which words have BEGINNING bytes or more, and the hash of those first bytes."""
    long = np.flatnonzero(words.end - words.start >= BEGINNING)
    lower = np.arange(256, dtype=np.uint64)
    lower[ord("A"):ord("Z") + 1] += np.uint64(32)
    packed = np.zeros(len(long), np.uint64)
    for k in range(BEGINNING):
        packed = (packed << np.uint64(8)) | lower[words.data[words.start[long] + k]]
    return long, mix(packed)


def term_counts(texts: pa.Array, only: np.ndarray | None = None) -> Iterator[tuple[int, int, pa.Table]]:
    """Terms of each row: first row, rows, and a table of row, term, ``word`` (what the term counts) and tf.

    ``only`` are the sorted words and beginnings to look at.
    """
    for words in hashed_words(texts, SPACES_AND_MARKS):
        long, beginning = _beginnings(words)
        row, word = np.concatenate((words.row, words.row[long])), np.concatenate((words.hash, beginning))
        if only is not None:
            known = only[np.minimum(np.searchsorted(only, word), len(only) - 1)] == word if len(only) else np.zeros(len(word), bool)
            row, word = row[known], word[known]
        order = np.lexsort((word, row))
        row, word = row[order], word[order]
        begins = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (word[1:] != word[:-1])))) if len(row) else np.zeros(0, int)
        tf = np.diff(np.append(begins, len(row)))
        row, word = row[begins], word[begins]
        often = [np.flatnonzero(tf >= times) for times in OFTEN]
        every = np.concatenate(often)
        term = np.concatenate([mix(word[at] + np.uint64(times)) for at, times in zip(often, OFTEN, strict=True)])
        order = np.lexsort((term, row[every]))
        every = every[order]
        yield words.first_row, words.n_rows, pa.table({"row": row[every], "term": term[order], "word": word[every], "tf": tf[every]})


def places(found: pa.Table, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the sorted ``vocabulary`` and tf of the terms that it holds."""
    row, term, tf = (found.column(c).to_numpy() for c in ("row", "term", "tf"))
    at = np.minimum(np.searchsorted(vocabulary, term), max(len(vocabulary) - 1, 0))
    known = vocabulary[at] == term if len(vocabulary) else np.zeros(len(term), bool)
    return row[known], at[known], tf[known]


def vote(weights: np.ndarray, words: np.ndarray, tf: np.ndarray, index: Index, skip: int = -1) -> tuple[float, np.ndarray]:
    """The nearest examples of one text and the share of toxic votes among them."""
    query = (1 + np.log(tf)) * index.idf[words]
    query /= np.sqrt(query @ query)
    most = query @ index.bounds[words]
    best_score, best = np.zeros(0), np.zeros(0, np.int64)
    for block in np.argsort(-most, kind="stable"):
        if most[block] <= 0 or (len(best) == NEIGHBOURS and most[block] < best_score[-1] - 1e-12):
            break
        own = np.arange(block * BLOCK, min((block + 1) * BLOCK, weights.shape[1]))
        score = query @ weights[words, own[0]:own[-1] + 1]
        keep = (score > 0) & (own != skip)
        best_score, best = np.concatenate((best_score, score[keep])), np.concatenate((best, own[keep]))
        order = np.lexsort((best, -best_score))[:NEIGHBOURS]
        best_score, best = best_score[order], best[order]
    if not len(best):
        return index.none, best
    power = best_score * index.value[best]
    return float(power @ index.toxic[best] / power.sum()), best


def isotonic(votes: np.ndarray, toxic: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rising steps from votes to the share of toxic texts, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for i in np.lexsort((toxic, votes)):
        pools.append([votes[i], toxic[i] * value[i], value[i]])
        while len(pools) > 1 and (pools[-2][0] == pools[-1][0] or pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]):
            last = pools.pop()
            pools[-1] = [last[0], pools[-1][1] + last[1], pools[-1][2] + last[2]]
    return np.array([p[0] for p in pools]), np.array([p[1] / p[2] for p in pools])


def build_index(documents: DataFrame, labels: DataFrame) -> Index:
    """Index at most EXAMPLES labelled texts of each label, drawn by hash; word frequencies are those of all documents."""
    spark = documents.sparkSession
    ship_package(spark)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = known.withColumn("turn", F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))) \
        .where(F.col("turn") <= EXAMPLES)
    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    toxic = texts.column("toxic").to_numpy().astype(float)
    rows, terms, words, tfs = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, _, found in term_counts(texts.column("text")):
        rows.append(found.column("row").to_numpy() + first)
        for column, name in ((terms, "term"), (words, "word"), (tfs, "tf")):
            column.append(found.column(name).to_numpy())
    row, term, word, tf = map(np.concatenate, (rows, terms, words, tfs))
    vocabulary, first_seen, place = np.unique(term, return_index=True, return_inverse=True)
    in_toxic, in_all = np.bincount(place, toxic[row], len(vocabulary)), np.bincount(place, minlength=len(vocabulary))
    n, n_toxic = max(len(toxic), 1), toxic.sum()
    expected = in_all * n_toxic / n
    spread = expected * (1 - n_toxic / n) * (1 - in_all / n)
    telling = np.where(spread > 0, (in_toxic - expected) ** 2 / np.maximum(spread, 1e-9), 0)
    chosen = np.sort(np.argsort(-telling, kind="stable")[:MOST_TERMS])
    chosen = chosen[telling[chosen] >= TELLING]
    vocabulary, words = vocabulary[chosen], np.unique(word[first_seen[chosen]])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            total += batch.num_rows
            for _, _, found in term_counts(batch.column("text"), words):
                held += np.bincount(places(found, vocabulary)[1], minlength=len(vocabulary))
        yield pa.record_batch({"term": np.arange(-1, len(vocabulary)), "n": np.concatenate(([total], held))})

    count = {r["term"]: r["n"] for r in documents.select("text").mapInArrow(frequencies, "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    idf = np.array([np.log((count.get(-1, 0) + 1) / (count.get(i, 0) + 1)) + 1 for i in range(len(vocabulary))])
    back = np.full(len(in_all), -1)
    back[chosen] = np.arange(len(chosen))
    keep = back[place] >= 0
    weights = np.zeros((len(vocabulary), len(toxic)))
    weights[back[place[keep]], row[keep]] = (1 + np.log(tf[keep])) * idf[back[place[keep]]]
    weights /= np.maximum(np.sqrt((weights ** 2).sum(axis=0)), 1e-12)
    value = np.array([sizes.get(int(t), 1) / max((toxic == t).sum(), 1) for t in toxic])
    starts = np.arange(0, len(toxic), BLOCK)
    bounds = np.maximum.reduceat(weights, starts, axis=1) if weights.size else np.zeros((len(vocabulary), len(starts)))
    empty = weights.sum(axis=0) == 0 if len(vocabulary) else np.ones(len(toxic), bool)
    none = float((toxic * value)[empty].sum() / value[empty].sum()) if empty.any() else 0.0
    index = Index(words, vocabulary, idf, weights, bounds, toxic, value, texts.column("doc_id").to_numpy(), none, (np.zeros(0), np.zeros(0)))
    by_row = [np.flatnonzero(keep & (row == i)) for i in range(len(toxic))]
    votes = np.array([vote(weights, back[place[own]], tf[own], index, skip=i)[0] if len(own) else none for i, own in enumerate(by_row)])
    return index._replace(steps=isotonic(votes, toxic, value))


def score_toxicity(documents: DataFrame, index: Index, threshold: float = 0.7) -> DataFrame:
    """Per document of ``documents``: ``doc_id``, ``score`` (0 to 1), ``predicted`` and ``evidence``, its nearest examples.

    Only ``text`` counts.  Texts that share no telling word with an example,
    null and empty ones included, get the share of toxic texts among such.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(index)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        known: dict[bytes, tuple[float, list[int]]] = {}
        for batch in batches:
            for first, n, found in term_counts(batch.column("text"), held.words):
                row, word, tf = places(found, held.terms)
                votes, evidence = np.full(n, held.none), [[]] * n
                cut = np.searchsorted(row, np.arange(n + 1))
                for i in np.flatnonzero(np.diff(cut)):
                    own = slice(cut[i], cut[i + 1])
                    key = word[own].tobytes() + tf[own].tobytes()
                    if key not in known:
                        if len(known) > 50_000:
                            known.clear()
                        share, nearest = vote(held.weights, word[own], tf[own], held)
                        known[key] = share, held.doc_id[nearest].tolist()
                    votes[i], evidence[i] = known[key]
                scores = np.interp(votes, *held.steps) if len(held.steps[0]) else np.zeros(n)
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, n), "score": scores,
                                       "predicted": (scores >= threshold).astype(np.int32),
                                       "evidence": pa.array(evidence, pa.list_(pa.int64()))})

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, score double, predicted int, evidence array<long>")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    documents, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    apart = held_out(F.col("doc_id"), 3, 1)
    return score_toxicity(documents, build_index(documents, labels.where(~apart))).select(
        "doc_id", apart.alias("held_out"), "score", "predicted", "evidence")
