"""Scoring of texts by a hashed maximum-entropy language model.

A word's chance is that of its class after the words before it, times that of
the word within its class.  Classes follow from a word's last two bytes.  The
class softmax has a bias and hashed features: the previous word, the one
before it (a skip) and the pair, in tables that grow with the training texts.
Its weights come from gradient steps over all training texts, taken in every
task and averaged.  Within classes, words weigh by their counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.language import held_out
from lakeforge.llm.words import Words, constants, hashed_words, mix, segment_sums
from lakeforge.session import materialize, run_dir, ship_package, table

CLASSES = 32
#: A kind of feature has this many slots, times the square root of the training tokens.
SLOTS = 4
STEP_TOKENS = 8192
#: Training tokens that a task should have for each slot, so that the weights which tasks return stay smaller than the texts.
SLOT_TOKENS = 128
RATE = 0.3
#: Words whose counts every task holds; other words meet their counts in a join.
SHARED_WORDS = 400_000

END = np.uint64(0x9E3779B97F4A7C15)
_CLASS_KEY = constants(2, seed=23)
_PAIR_KEY = constants(3, seed=29)


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's words and one end token: hashes, classes (0 for the end) and the rows' offsets."""
    lower = np.arange(256, dtype=np.uint64)
    lower[ord("A"):ord("Z") + 1] += np.uint64(32)
    last = lower[words.data[words.end - 1]]
    before = np.where(words.end - words.start > 1, lower[words.data[words.end - 2]], np.uint64(0))
    kind = 1 + (mix(last * _CLASS_KEY[0] + before * _CLASS_KEY[1]) >> np.uint64(33)).astype(np.int64) % (CLASSES - 1)
    counts = np.bincount(words.row, minlength=words.n_rows)
    offsets = np.concatenate(([0], np.cumsum(counts + 1)))
    place = np.arange(len(words.row)) + words.row
    hashes, classes = np.full(offsets[-1], END), np.zeros(offsets[-1], np.int64)
    hashes[place], classes[place] = words.hash, kind
    return hashes, classes, offsets


def feature_bits(n_tokens: int) -> int:
    """Bits of a slot's number.  Slots grow as vocabularies do, with the square root of the tokens (Heaps' law)."""
    return max(12, math.ceil(math.log2(SLOTS * math.sqrt(max(n_tokens, 1)))))


def features(hashes: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """Rows of the weight table for each token; before a text stand end tokens."""
    one = np.concatenate(([END], hashes[:-1]))
    two = np.concatenate(([END, END], hashes[:-2]))[:len(hashes)]
    starts = offsets[:-1]
    one[starts] = two[starts] = END
    second = starts + 1
    two[second[second < len(hashes)]] = END
    shift = np.uint64(64 - bits)
    found = [mix(one * _PAIR_KEY[0]), mix(two * _PAIR_KEY[1]), mix(one * _PAIR_KEY[0] ^ two * _PAIR_KEY[2])]
    return np.stack([(f >> shift).astype(np.int64) + (k << bits) for k, f in enumerate(found)])


def class_chances(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights[rows[0]]
    logits += weights[rows[1]]
    logits += weights[rows[2]]
    logits += bias
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hashed_words(batch.column("text")):
            hashes, classes, _ = tokens(words)
            found, first, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch({"word": found.view(np.int64), "class": classes[first].astype(np.int32), "n": n.astype(np.int64)})


def _gradient_steps(batches: Iterator[pa.RecordBatch], weights: np.ndarray, bias: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One pass of gradient steps from shared weights; returns this task's weights times the tokens that met them."""
    weights = weights.copy()
    bits = table_bits(weights)
    met = np.zeros((len(weights), 1), np.float32)
    squares = np.full((len(weights), 1), 1e-2, np.float32)
    for batch in batches:
        for words in hashed_words(batch.column("text")):
            hashes, classes, offsets = tokens(words)
            rows = features(hashes, offsets, bits)
            for at in range(0, len(hashes), STEP_TOKENS):
                part = rows[:, at:at + STEP_TOKENS]
                slope = class_chances(weights, bias, part)
                slope[np.arange(len(slope)), classes[at:at + STEP_TOKENS]] -= 1
                for own in part:
                    order = np.argsort(own)
                    ordered = own[order]
                    begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
                    total = np.add.reduceat(slope[order], begins, axis=0)
                    row = ordered[begins]
                    met[row, 0] += np.diff(begins, append=len(own))
                    square = squares[row] + np.einsum("ij,ij->i", total, total)[:, None] / CLASSES
                    squares[row] = square
                    total *= RATE / np.sqrt(square)
                    weights[row] -= total
    task = TaskContext.get().partitionId()
    for block, (part, times) in enumerate(zip(np.split(weights, 1 << (bits - 8)), np.split(met, 1 << (bits - 8)))):
        if times.any():
            yield pa.record_batch({"block": [block], "task": [task], "weights": [np.hstack([part * times, times]).tobytes()]})


def _sum_weights(rows: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(w.as_py(), np.float32) for w in rows.column("weights")], axis=0, dtype=np.float64)
    return pa.table({"block": rows.column("block")[:1], "task": pa.array([0]), "weights": [total.astype(np.float32).tobytes()]})


def table_bits(weights: np.ndarray) -> int:
    return (len(weights) // 3).bit_length() - 1


def fit_weights(texts: DataFrame, bias: np.ndarray, n_tokens: int, rounds: int = 1) -> np.ndarray:
    """Weights averaged over the tasks' gradient steps, each by the tokens that met it."""
    bits = feature_bits(n_tokens)
    weights = np.zeros((3 << bits, CLASSES), np.float32)
    context = texts.sparkSession.sparkContext
    tasks = max(context.defaultParallelism, n_tokens // (SLOT_TOKENS << bits))
    texts = texts.coalesce(tasks)
    schema = "block long, task long, weights binary"
    for _ in range(rounds):
        shared = context.broadcast((weights, bias))
        parts = texts.mapInArrow(lambda b: _gradient_steps(b, *shared.value), schema)
        # Blocks are summed in two levels, so no group holds more than a share of the tasks.
        some = parts.groupBy("block", F.expr(f"task % {tasks // 16 + 1} as part")).applyInArrow(_sum_weights, schema)
        weights = weights.copy()
        blocks = np.split(weights, 1 << (bits - 8))
        for row in some.groupBy("block").applyInArrow(_sum_weights, schema).toLocalIterator():
            sums = np.frombuffer(row["weights"], np.float32).reshape(-1, CLASSES + 1)
            known = sums[:, -1] > 0
            blocks[row["block"]][known] = sums[known, :-1] / sums[known, -1:]
    return weights


def frequent_words(counts: DataFrame, most: int) -> pa.Table:
    """Words seen more often than some count, ``most`` at most, ordered by ``word``.

    The count comes from a histogram, so only the words themselves reach the
    driver.  Words near the limit may stay out together.
    """
    step = F.floor(F.log2("n") * 16)
    taken, least = 0, None
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        least = row["step"]
    return counts.where(step >= F.lit(least)).select("word", "n").toArrow().sort_by("word")


def _scores(batches: Iterator[pa.RecordBatch], weights, bias, shared_words, shared_counts, class_logs) -> Iterator[pa.RecordBatch]:
    """Per text: what the shared tables say, and the words whose counts they lack."""
    row_id = TaskContext.get().partitionId() << 33
    for batch in batches:
        for words in hashed_words(batch.column("text")):
            hashes, classes, offsets = tokens(words)
            rows = features(hashes, offsets, table_bits(weights))
            model = -class_logs[classes]
            for at in range(0, len(hashes), STEP_TOKENS):
                part = slice(at, at + STEP_TOKENS)
                chance = class_chances(weights, bias, rows[:, part])
                model[part] += np.log10(np.maximum(chance[np.arange(len(chance)), classes[part]], 1e-30))
            signed = hashes.view(np.int64)
            at = np.minimum(np.searchsorted(shared_words, signed), max(len(shared_words) - 1, 0))
            known = shared_words[at] == signed if len(shared_words) else np.zeros(len(signed), bool)
            logs = np.where(known, np.log10(shared_counts[at] + 1.0), 0.0) if len(shared_words) else np.zeros(len(signed))
            rest = np.concatenate(([0], np.cumsum(~known)))[offsets].astype(np.int32)
            n = words.n_rows
            yield pa.record_batch({
                "row_id": np.arange(row_id, row_id + n), "doc_id": batch.column("doc_id").slice(words.first_row, n),
                "n_tokens": np.diff(offsets), "known": segment_sums(known.astype(np.int64), offsets),
                "logs": segment_sums(logs, offsets), "model": segment_sums(model, offsets),
                "rest": pa.ListArray.from_arrays(rest, signed[~known])})
            row_id += n


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text, learned from all texts of ``training``.

    Both have ``text``; ``documents`` has ``doc_id`` too.  Tokens are words and
    one end a text; null texts have the end alone.  Returns ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (by word counts, plus one each) and ``score`` (the model's).
    """
    spark = documents.sparkSession
    ship_package(spark)
    root = run_dir(spark, "maxent")
    counts = materialize(training.select("text").mapInArrow(_word_counts, "word long, class int, n long")
                         .groupBy("word", "class").agg(F.sum("n").alias("n")), f"{root}/counts")
    by_class = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    totals, words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in by_class:
        totals[row["class"]], words[row["class"]] = row["n"], row["words"]
    bias = np.log((totals + 1) / (totals + 1).sum()).astype(np.float32)
    weights = fit_weights(training.select("text"), bias, int(totals.sum()))
    top = frequent_words(counts, SHARED_WORDS)
    shared = spark.sparkContext.broadcast((weights, bias, top["word"].to_numpy(), top["n"].to_numpy().astype(np.float64),
                                           np.log10(totals + words + 1)))
    rows = materialize(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: _scores(b, *shared.value),
        "row_id long, doc_id long, n_tokens long, known long, logs double, model double, rest array<long>"), f"{root}/rows")
    rare = rows.select("row_id", F.explode("rest").alias("word")).join(counts.select("word", "n"), "word") \
        .groupBy("row_id").agg(F.sum(F.log10(F.col("n") + 1.0)).alias("rare_logs"), F.count("*").alias("rare_known"))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    trained = int(totals.sum())
    return rows.drop("rest").join(rare, "row_id", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(trained).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(trained + words.sum() + 1))).alias("base_score"),
        (logs + F.col("model")).alias("score"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents scored by a model of six sevenths of them."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    apart = held_out(F.col("doc_id"), 7, 2)
    return score_texts(documents, documents.where(~apart)).select("doc_id", apart.alias("held_out"), "n_tokens", "n_known",
                                                                  "train_tokens", "base_score", "score")
