"""Packing of tokenized documents into training sequences of a fixed length.

Best-two-fit: each sequence takes the longest pieces that still fit.  Its
smallest piece then gives way to two unpacked ones if together they fill the
room more tightly.  Pieces are packed in shards of bounded size, which costs
at most one part-filled sequence a shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.tokens import encoder, tokenizer_path
from lakeforge.session import materialize, run_dir, ship_package, table

SHARD_PIECES = 25_000


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each item; lengths must lie between 1 and ``capacity``.

    Unpacked lengths are bits of an integer, so the longest that fits and the
    best two for a room are found by shifts.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(lengths, kind="stable")
    cut = np.searchsorted(lengths[order], np.arange(capacity + 2))
    left = [order[cut[n]:cut[n + 1]].tolist() for n in range(capacity + 1)]
    free = sum(1 << n for n, items in enumerate(left) if items)
    mirrored = sum(1 << (capacity - n) for n, items in enumerate(left) if items)

    def take(n: int) -> tuple[int, int]:
        nonlocal free, mirrored
        item = left[n].pop()
        if not left[n]:
            free ^= 1 << n
            mirrored ^= 1 << (capacity - n)
        return n, item

    number = 0
    while free:
        placed, room = [], capacity
        while fits := free & ((1 << (room + 1)) - 1):
            placed.append(take(fits.bit_length() - 1))
            room -= placed[-1][0]
        if room and free:
            smallest = placed[-1][0]
            for total in range(room + smallest, smallest, -1):
                either = free & (mirrored >> (capacity - total))
                if total % 2 == 0 and either >> (total // 2) & 1 and len(left[total // 2]) < 2:
                    either ^= 1 << (total // 2)
                if either:
                    n, item = placed.pop()
                    longer = either.bit_length() - 1
                    placed += [take(longer), take(total - longer)]
                    left[n].append(item)
                    free |= 1 << n
                    mirrored |= 1 << (capacity - n)
                    break
        at = 0
        for n, item in placed:
            bins[item], offsets[item] = number, at
            at += n
        number += 1
    return bins, offsets


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    end = np.array([end_id], "<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder(path).encode(batch.column("text").to_pylist()), strict=True):
            ids += end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
        if rows:
            columns = zip(*rows, strict=True)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])


def token_pieces(documents: DataFrame, path: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """The token ids of each document and an end id, cut only where longer than ``capacity``."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda b: _pieces(b, path, capacity, end_id, with_ids),
        "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    bins, offsets = best_two_fit(shard.column("length").to_numpy(), capacity)
    sequence = shard.column("shard").to_numpy() * (1 << 32) + bins
    return shard.drop_columns(["shard"]).append_column("sequence_id", pa.array(sequence)) \
        .append_column("offset", pa.array(offsets))


def pack_documents(documents: DataFrame, path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity``.

    Returns per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Null and empty texts hold the end id alone; repeated rows are packed as
    often as given.
    """
    spark = documents.sparkSession
    ship_package(spark)
    pieces = materialize(token_pieces(documents, path, capacity, end_id).drop("ids"), f"{run_dir(spark, 'pieces')}/all")
    shards = -(-pieces.count() // SHARD_PIECES)
    return pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, shards)))) \
        .groupBy("shard").applyInArrow(
            lambda t: _pack_shard(t, capacity),
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_sequences(documents: DataFrame, placed: DataFrame, path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of each sequence of ``pack_documents``: ``sequence_id``, ``ids`` (little-endian 32-bit), ``lengths``.

    Needs unique document ids.
    """
    pieces = token_pieces(documents, path, capacity, end_id, with_ids=True).select("doc_id", "piece", "ids")
    parts = placed.join(pieces, ["doc_id", "piece"]).groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias("parts"))
    joined = F.aggregate("parts.ids", F.lit(b""), lambda ids, part: F.concat(ids, part))
    return parts.select("sequence_id", joined.alias("ids"), F.col("parts.length").alias("lengths"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
