"""Token ids in Arrow files of equal-length sequences, readable at random without copying.

Each shard is two Arrow IPC files.  The sequence file holds record batches of
two fixed-size lists: ``ids`` and ``mask`` (one bit a token, set for real
tokens).  The index file tells where each document lies.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.tokens import encoder, tokenizer_path
from lakeforge.session import materialize, run_dir, ship_package, table

BATCH_SEQUENCES = 256


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    local = re.fullmatch(r"file:/+(.*)", uri)
    return fs.FileSystem.from_uri(f"/{local[1]}" if local else uri)


class SequenceWriter:
    """Appends ids to a file of sequences; only the last one is padded."""

    def __init__(self, sink, length: int, kind: np.dtype):
        if length % 8:
            raise ValueError("sequence length must be a multiple of 8")
        self.length, self.kind, self.tokens, self.waiting, self.size = length, np.dtype(kind), 0, [], 0
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(self.kind), length),
                                 "mask": pa.list_(pa.uint8(), length // 8)})
        self.file = pa.ipc.new_file(sink, self.schema)

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.size += len(ids)
        self.tokens += len(ids)
        if self.size >= (batch := BATCH_SEQUENCES * self.length):
            ids = np.concatenate(self.waiting)
            whole = len(ids) // batch * batch
            for at in range(0, whole, batch):
                self._write(ids[at:at + batch])
            self.waiting, self.size = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.kind)
        padded[:len(ids)] = ids
        mask = np.packbits(np.arange(len(padded)) < len(ids), bitorder="little")
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length // 8)], schema=self.schema))

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.waiting))
        self.file.close()


class SequenceFile:
    """Random access to a file of sequences."""

    def __init__(self, source):
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("ids").type.list_size
        self.loaded, self.ids, self.mask = -1, None, None

    def _load(self, batch: int) -> None:
        if batch != self.loaded:
            found = self.file.get_batch(batch)
            self.loaded = batch
            self.ids, self.mask = (found.column(c).flatten().to_numpy(zero_copy_only=True) for c in ("ids", "mask"))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Views of one sequence's ids and of its packed mask."""
        self._load(number // BATCH_SEQUENCES)
        at = number % BATCH_SEQUENCES
        return self.ids[at * self.length:(at + 1) * self.length], self.mask[at * self.length // 8:(at + 1) * self.length // 8]

    def tokens(self, start: int, length: int) -> Iterator[np.ndarray]:
        """Views of the real tokens from ``start`` on, one per record batch."""
        batch = BATCH_SEQUENCES * self.length
        while length > 0:
            self._load(start // batch)
            part = self.ids[start % batch:start % batch + length]
            if not len(part):
                raise ValueError("tokens beyond the end of the file")
            yield part
            start, length = start + len(part), length - len(part)


INDEX = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})


def _write_shard(batches: Iterator[pa.RecordBatch], folder: str, path: str, length: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Write one partition; a retried task writes new files, and only those it reports are read."""
    batch = next((b for b in batches if b.num_rows), None)
    if batch is None:
        return
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    name = uuid.uuid4().hex
    encode, first = encoder(path), batch.column("doc_id")[0].as_py()
    kind = np.uint16 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
    end = np.array([end_id], "<u4").tobytes()
    with store.open_output_stream(f"{root}/{name}.sequences") as out, store.open_output_stream(f"{root}/{name}.index") as listed:
        writer, index = SequenceWriter(out, length, kind), pa.ipc.new_file(listed, INDEX)
        while batch is not None:
            starts, sizes = [], []
            for ids in encode.encode(batch.column("text").to_pylist()):
                starts.append(writer.tokens)
                writer.append(np.frombuffer(ids + end, "<u4"))
                sizes.append(writer.tokens - starts[-1])
            index.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(starts, pa.int64()),
                                               pa.array(sizes, pa.int64())], schema=INDEX))
            batch = next(batches, None)
        writer.close()
        index.close()
    yield pa.record_batch({"name": [name], "first_doc": pa.array([first], pa.int64()), "tokens": [writer.tokens]})


def write_sequences(documents: DataFrame, folder: str, path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Encode all texts and write their ids, each closed by ``end_id``, in ascending ``doc_id`` order.

    Files go to ``folder``, one shard per partition.  Returns the shards in
    order: ``name``, ``first_doc``, ``tokens`` and ``start`` (tokens of all
    earlier shards).  Null texts are empty; rows without ``doc_id`` come
    first; repeated rows are kept, next to each other.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shards = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda b: _write_shard(b, f"{folder}/files", path, length, end_id), "name string, first_doc long, tokens long")
    order = Window.orderBy(F.asc_nulls_first("first_doc")).rowsBetween(Window.unboundedPreceding, -1)
    return materialize(shards, f"{folder}/shards").withColumn(
        "start", F.coalesce(F.sum("tokens").over(order), F.lit(0)))


def _read_shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, root = open_store(folder)
    for shard in (row for batch in batches for row in batch.to_pylist()):
        with store.open_input_file(f"{root}/{shard['name']}.sequences") as source, \
                store.open_input_file(f"{root}/{shard['name']}.index") as listed:
            file, index = SequenceFile(source), pa.ipc.open_file(listed)
            for documents in map(index.get_batch, range(index.num_record_batches)):
                sums = []
                for start, size in zip(*(documents.column(c).to_pylist() for c in ("start", "n_tokens")), strict=True):
                    crc = 0
                    for part in file.tokens(start, size):
                        crc = zlib.crc32(part.astype("<u4").tobytes(), crc)
                    sums.append(crc)
                starts = documents.column("start").to_numpy() + shard["start"]
                yield pa.record_batch({"doc_id": documents.column("doc_id"), "start": starts,
                                       "n_tokens": documents.column("n_tokens"), "ids_crc32": pa.array(sums, pa.int64())})


def read_documents(shards: DataFrame, folder: str) -> DataFrame:
    """Per document of written shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of its ids in the files."""
    # With a number given, Spark does not merge the few rows into one task.
    return shards.select("name", "start").repartition(max(1, shards.count())).mapInArrow(
        lambda b: _read_shards(b, f"{folder}/files"), "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as sequences of 2048 ids and read back."""
    folder = run_dir(spark, "sequences")
    shards = write_sequences(table(spark, tables_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json"))
    return read_documents(shards, folder)
