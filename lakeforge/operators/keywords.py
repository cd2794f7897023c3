"""Keyword search: the passages that match each question's words best, by BM25.

Questions go in blocks of bounded size, each a pass over all passages.  A first
stage reduces every passage to the counts of words that some question uses and
sums up how frequent they are; these narrow rows are stored.  A second stage
scores them batch by batch.  It skips a question for a batch when the largest
weights of its words there add up to less than its best matches so far, so
most batches cost a question no more than a sum.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.session import materialize, run_dir, ship_package, spread

TOP_K = 3
QUESTIONS_AT_ONCE = 5000
SATURATION, LENGTH_SHARE = 1.2, 0.75

#: Runs of letters, marks and digits; characters of scripts without spaces stand alone.
_ALONE = r"\p{Han}\p{Hiragana}\p{Katakana}"
_WORD = regex.compile(rf"(?V1)[{_ALONE}]|[[\p{{L}}\p{{M}}\p{{Nd}}]--[{_ALONE}]]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _postings(batches: Iterator[pa.RecordBatch], number: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Each passage's length and how often it holds each of the numbered words."""
    for batch in batches:
        lengths, offsets, found, times = [], [0], [], []
        for text in batch.column("text").to_pylist():
            own = words(text)
            counts = Counter(map(number.get, own))
            counts.pop(None, None)
            lengths.append(len(own))
            found += counts.keys()
            times += counts.values()
            offsets.append(len(found))
        lists = lambda values: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "chunk_idx": batch.column("chunk_idx"),
                               "length": pa.array(lengths, pa.int64()), "words": lists(found), "times": lists(times)})


def _best(batches: Iterator[pa.RecordBatch], questions: list[tuple[int, np.ndarray]], rarity: np.ndarray, mean_length: float,
          k: int) -> Iterator[pa.RecordBatch]:
    """Each batch's best passages for every question that can still gain from them."""
    least = np.zeros(len(questions))
    for batch in batches:
        n = batch.num_rows
        lists = batch.column("words")
        row = np.repeat(np.arange(n), np.diff(lists.offsets.to_numpy()))
        word = lists.flatten().to_numpy(zero_copy_only=False)
        times = batch.column("times").flatten().to_numpy(zero_copy_only=False)
        length = batch.column("length").to_numpy()[row]
        spread_out = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * length / mean_length)
        weight = rarity[word] * (SATURATION + 1) * times / (times + spread_out)
        order = np.argsort(word, kind="stable")
        row, word, weight = row[order], word[order], weight[order]
        starts = np.searchsorted(word, np.arange(len(rarity) + 1))
        largest = np.zeros(len(rarity))
        np.maximum.at(largest, word, weight)
        doc_id, chunk_idx = (batch.column(c).to_numpy() for c in ("doc_id", "chunk_idx"))
        out = []
        for at, (item_id, own) in enumerate(questions):
            bound = largest[own].sum()
            if bound == 0 or bound < least[at] - 1e-6:
                continue
            places = np.concatenate([np.arange(starts[w], starts[w + 1]) for w in own])
            hit, back = np.unique(row[places], return_inverse=True)
            score = np.round(np.bincount(back, weight[places]), 6)
            if len(hit) > k:
                kth = np.partition(score, -k)[-k]
                least[at] = max(least[at], kth)
                hit, score = hit[score >= kth], score[score >= kth]
            first = np.lexsort((chunk_idx[hit], doc_id[hit], -score))[:k]
            out += [(item_id, int(doc_id[i]), int(chunk_idx[i]), float(s)) for i, s in zip(hit[first], score[first])]
        columns = list(zip(*out)) or [[]] * 4
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.float64()))],
                              names=["item_id", "doc_id", "chunk_idx", "score"])


def search_keywords(questions: DataFrame, passages: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(item_id, rank, doc_id, chunk_idx, text, score)``: the ``k`` best passages for each question.

    ``questions`` is ``(item_id, text)`` with unique ids, ``passages``
    ``(doc_id, chunk_idx, text)``.  Passages that share no word with a
    question are not returned; ties go to the lower ``doc_id``, then
    ``chunk_idx``.  Questions without words have no rows.
    """
    spark = passages.sparkSession
    ship_package(spark)
    root = run_dir(spark, "keywords")
    passages = materialize(passages.select("doc_id", "chunk_idx", "text"), f"{root}/passages")
    blocks = max(1, -(-questions.count() // QUESTIONS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    hits = [_search_block(questions.where(block == i), passages, k, f"{root}/{i}") for i in range(blocks)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id", "chunk_idx")
    best = reduce(DataFrame.unionByName, hits).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(passages, ["doc_id", "chunk_idx"]).select("item_id", F.col("rank").cast("int"), "doc_id", "chunk_idx", "text", "score")


def _search_block(questions: DataFrame, passages: DataFrame, k: int, folder: str) -> DataFrame:
    spark = passages.sparkSession
    asked = {r.item_id: sorted(set(words(r.text))) for r in questions.select("item_id", "text").collect()}
    number = {word: i for i, word in enumerate(sorted(set().union(*asked.values())))}
    shared = spark.sparkContext.broadcast(number)
    postings = materialize(spread(passages).mapInArrow(
        lambda b: _postings(b, shared.value), "doc_id long, chunk_idx int, length long, words array<int>, times array<int>"), folder)
    total = postings.agg(F.count("*").alias("n"), F.avg("length").alias("length")).first()
    holders = np.zeros(len(number))
    for r in postings.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holders[r["word"]] = r["count"]
    rarity = np.log1p((total.n - holders + 0.5) / (holders + 0.5))
    lists = [(item_id, np.array([number[w] for w in own])) for item_id, own in asked.items() if own]
    model = spark.sparkContext.broadcast((lists, rarity, total.length or 1.0, k))
    return postings.where("size(words) > 0").mapInArrow(lambda b: _best(b, *model.value), "item_id long, doc_id long, chunk_idx int, score double")
