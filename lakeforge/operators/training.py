"""Language-model training data: splits, tokenization, labels, batches and validation loss.

Tokenization runs per Arrow batch with a SentencePiece model shipped to the
executors with ``addFile``.  Labels, batch ids and the loss are built-in
expressions, windows and aggregations.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakeforge.functions import models
from lakeforge.session import ship_package, spread

MAX_LENGTH = 512
BATCH_SIZE = 4
EPOCHS = 3
BOS_ID, EOS_ID = 1, 2
IGNORE_INDEX = -100
# Percent of documents held out for validation.
VALIDATION_PERCENT = 10
SPLIT_SALT = "split"
# Tasks that number the rows of a split; fixed, so that batches do not depend on session settings.
BATCH_SHARDS = 4096


def assign_split(docs: DataFrame, key: str = "doc_id", percent: int = VALIDATION_PERCENT) -> DataFrame:
    """Add ``split`` ('train' or 'validation') decided by a hash of the key alone.

    Documents that already have a ``split`` column are returned as given.
    If the hash leaves a split empty while there are two or more documents,
    the document with the smallest key moves to the empty split, so both
    splits are non-empty; on real corpora this never happens.
    """
    if "split" in docs.columns:
        return docs
    bucket = F.pmod(F.xxhash64(F.lit(SPLIT_SALT), F.col(key)), F.lit(100))
    labelled = docs.withColumn("split", F.when(bucket < percent, F.lit("validation")).otherwise(F.lit("train")))
    stats = labelled.agg(F.count(F.when(F.col("split") == "train", 1)).alias("t"),
                         F.count(F.when(F.col("split") == "validation", 1)).alias("v"), F.min(key).alias("k")).first()
    if stats["t"] + stats["v"] >= 2 and (stats["t"] == 0 or stats["v"] == 0):
        empty = "train" if stats["t"] == 0 else "validation"
        labelled = labelled.withColumn("split", F.when(F.col(key) == stats["k"], F.lit(empty)).otherwise(F.col("split")))
    return labelled


class PieceTokenizer:
    """SentencePiece model loaded once per Python worker from a file shipped with ``addFile``."""

    def __init__(self, file_name: str):
        self.file_name = file_name

    def __call__(self):
        import sentencepiece as spm

        path = self.file_name if os.path.isabs(self.file_name) and os.path.exists(self.file_name) \
            else SparkFiles.get(os.path.basename(self.file_name))
        return spm.SentencePieceProcessor(model_file=path)


def tokenize(docs: DataFrame, model_path: str, key: str = "doc_id", text_col: str = "text",
             keep: tuple[str, ...] = ("split",), max_length: int = MAX_LENGTH) -> DataFrame:
    """``(key, *keep, input_ids, attention_mask)``: BOS + piece ids, truncated, right-padded with EOS."""
    spark = docs.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(model_path)
    factory = PieceTokenizer(os.path.basename(model_path))
    cols = [key, *keep]
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.select(*cols).dtypes)
    schema += ", input_ids array<int>, attention_mask array<int>"
    n_cols = len(cols)

    def encode(batches):
        sp = models.cached(factory)
        for batch in batches:
            texts = [t or "" for t in batch.column(n_cols).to_pylist()]
            ids = np.full((len(texts), max_length), EOS_ID, dtype=np.int32)
            mask = np.zeros((len(texts), max_length), dtype=np.int32)
            for row, pieces in enumerate(sp.encode(texts)):
                seq = [BOS_ID, *pieces][:max_length]
                ids[row, : len(seq)] = seq
                mask[row, : len(seq)] = 1
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(n_cols)]
                                             + [_fixed_lists(ids), _fixed_lists(mask)],
                                             names=[*cols, "input_ids", "attention_mask"])

    return spread(docs.select(*cols, text_col)).mapInArrow(encode, schema)


def _fixed_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of an int32 matrix as an Arrow list array."""
    width = matrix.shape[1]
    offsets = pa.array(np.arange(0, matrix.size + 1, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1)))


def with_labels(tokenized: DataFrame) -> DataFrame:
    """Labels copy ``input_ids`` unshifted, with -100 wherever ``attention_mask`` is 0."""
    labels = F.zip_with("input_ids", "attention_mask", lambda i, m: F.when(m == 1, i).otherwise(F.lit(IGNORE_INDEX)))
    return tokenized.withColumn("labels", labels)


def with_batches(rows: DataFrame, key: str = "doc_id", batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_id``: the rows of each split in batches of ``batch_size``, of which only the last can be short.

    Rows are numbered by key within hashed shards, so no task orders a whole
    split; the counts of the earlier shards (at most BATCH_SHARDS rows a
    split, broadcast) turn these numbers into places in the split.
    """
    sharded = rows.withColumn("_shard", F.pmod(F.xxhash64(F.lit("batch"), F.col(key)), F.lit(BATCH_SHARDS)))
    earlier = Window.partitionBy("split").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sharded.groupBy("split", "_shard").agg(F.count("*").alias("_rows"))
              .select(F.col("split").alias("_split"), F.col("_shard").alias("_of"),
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                      F.dense_rank().over(Window.orderBy("split")).alias("_no")))
    place = F.col("_start") + F.row_number().over(Window.partitionBy("split", "_shard").orderBy(key)) - 1
    return (sharded.join(F.broadcast(starts), F.col("split").eqNullSafe(F.col("_split")) & (F.col("_shard") == F.col("_of")))
            .withColumn("batch_id", F.shiftleft(F.col("_no").cast("bigint"), 40) + F.floor(place / batch_size))
            .select(*rows.columns, "batch_id"))


def _pairs(rows: DataFrame) -> DataFrame:
    """``(prev, next)`` token pairs of the labelled positions of each row."""
    n = F.size(F.filter("labels", lambda x: x != IGNORE_INDEX))
    idx = F.when(n > 1, F.sequence(F.lit(0), n - 2)).otherwise(F.array().cast("array<int>"))
    return rows.select(F.explode(F.transform(idx, lambda i: F.struct(
        F.element_at("input_ids", i + 1).alias("prev"), F.element_at("input_ids", i + 2).alias("next")))).alias("p")
    ).select("p.prev", "p.next")


def validation_loss(rows: DataFrame, vocab_size: int, epochs: int = EPOCHS) -> DataFrame:
    """Mean next-token loss on the validation split after each epoch of a smoothed bigram model.

    The stand-in model counts token bigrams of the train split; after epoch
    ``e`` each count has been seen ``e`` times, and probabilities are add-one
    smoothed over the vocabulary: ``(e*c(a,b) + 1) / (e*c(a) + V)``.  Both
    sides are reduced to distinct pairs before they are joined, so frequent
    tokens do not skew the join.
    """
    train = _pairs(rows.where(F.col("split") == "train")).groupBy("prev", "next").agg(F.count(F.lit(1)).alias("c_ab"))
    unigram = train.groupBy("prev").agg(F.sum("c_ab").alias("c_a"))
    val = _pairs(rows.where(F.col("split") == "validation")).groupBy("prev", "next").agg(F.count(F.lit(1)).alias("w"))
    joined = (val.join(train, ["prev", "next"], "left").join(unigram, "prev", "left")
              .select("w", F.coalesce("c_ab", F.lit(0)).alias("c_ab"), F.coalesce("c_a", F.lit(0)).alias("c_a")))
    sums = [F.sum(F.col("w") * -F.log((e * F.col("c_ab") + 1.0) / (e * F.col("c_a") + float(vocab_size)))).alias(f"l{e}")
            for e in range(1, epochs + 1)]
    totals = joined.agg(F.sum("w").cast("bigint").alias("eval_tokens"), *sums)
    per_epoch = F.explode(F.array(*[F.struct(F.lit(e).alias("epoch"), F.col(f"l{e}").alias("nll"))
                                    for e in range(1, epochs + 1)]))
    return (totals.select("eval_tokens", per_epoch.alias("x"))
            .select(F.col("x.epoch").cast("int").alias("epoch"), "eval_tokens",
                    (F.col("x.nll") / F.col("eval_tokens")).alias("eval_loss")))
