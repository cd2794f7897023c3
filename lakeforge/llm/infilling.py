"""Fill-in-the-middle training texts, cut at token boundaries.

A text's boundaries are kept as a compressed set of byte positions: containers
of 65,536 positions, each held as a sorted array, a bitmap or runs, whichever
is smallest, with cumulative cardinalities.  Finding the cut after any number
of tokens is a search for the container, then a select within it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.words import row_chunks, text_buffer
from lakeforge.session import ship_package, table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CONTAINER_BITS = 16
_WORDS = (1 << CONTAINER_BITS) // 64

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True


class ArrayContainer:
    """Positions as they are: best when few are set."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    """One bit a position, with the bits set before each word."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(_WORDS * 64, dtype=np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.before, rank, side="right")) - 1
        bits = np.unpackbits(self.words[word:word + 1].view(np.uint8), bitorder="little")
        return word * 64 + int(np.flatnonzero(bits)[rank - self.before[word]])


class RunContainer:
    """First positions of unbroken runs, with the positions before each run."""

    def __init__(self, low: np.ndarray):
        first = np.flatnonzero(np.concatenate(([True], np.diff(low) != 1)))
        self.starts, self.before = low[first].astype(np.uint16), first

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for ascending positions below 65,536."""
    runs = 1 + np.count_nonzero(np.diff(low) != 1)
    sizes = {ArrayContainer: 2 * len(low), BitmapContainer: _WORDS * 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.get)(low)


class BoundarySet:
    """A set of ascending positions that finds the one at any rank."""

    def __init__(self, positions: np.ndarray):
        high = positions >> CONTAINER_BITS
        first = np.flatnonzero(np.concatenate(([True], high[1:] != high[:-1]))) if len(positions) else np.zeros(0, np.int64)
        self.bases = high[first] << CONTAINER_BITS
        self.before = np.append(first, len(positions))
        self.containers = [container(positions[a:b] - base) for a, b, base in
                           zip(self.before[:-1], self.before[1:], self.bases, strict=True)]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, rank: int) -> int:
        at = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.bases[at]) + self.containers[at].select(rank - int(self.before[at]))


def boundaries(data: np.ndarray, offsets: np.ndarray) -> Iterator[BoundarySet]:
    """For each text: where its tokens start, and its end.  A token is a run of A-Z and a-z or any other character."""
    for first, last in row_chunks(offsets):
        part = data[offsets[first]:offsets[last]]
        letter = _LETTER[part]
        starts = (part & 0xC0) != 0x80
        starts[1:] &= ~(letter[1:] & letter[:-1])
        bounds = offsets[first:last + 1] - offsets[first]
        begun = bounds[:-1][np.diff(bounds) > 0]
        starts[begun] = True
        found = np.flatnonzero(starts)
        rows = np.searchsorted(found, bounds)
        for row in range(last - first):
            own = found[rows[row]:rows[row + 1]] - bounds[row]
            yield BoundarySet(np.append(own, bounds[row + 1] - bounds[row]))


def _cut(batches: Iterator[pa.RecordBatch], seed: int, plain_percent: int, suffix_first_percent: int) -> Iterator[pa.RecordBatch]:
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    chars = lambda text: len(text.decode())
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        rows = {name: [] for name in ("n", "form", "prefix_chars", "middle_chars", "output")}
        for row, (doc_id, ends) in enumerate(zip(batch.column("doc_id").to_pylist(), boundaries(data, offsets), strict=True)):
            text = data[offsets[row]:offsets[row + 1]].tobytes()
            digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
            draws = [int(digest[at:at + 8], 16) for at in (0, 8, 16, 24)]
            n = len(ends) - 1
            if not text or doc_id is None or draws[2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
                found = n, "plain", None, None, text
            else:
                first, second = (ends.select(rank) for rank in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
                prefix, middle, suffix = text[:first], text[first:second], text[second:]
                spm = draws[3] % 100 < suffix_first_percent
                parts = (marks[1], suffix, marks[0], prefix) if spm else (marks[0], prefix, marks[1], suffix)
                found = n, "spm" if spm else "psm", chars(prefix), chars(middle), b"".join((*parts, marks[2], middle))
            for column, value in zip(rows.values(), found, strict=True):
                column.append(value)
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n": pa.array(rows["n"], pa.int64()), "form": pa.array(rows["form"], pa.string()),
            "prefix_chars": pa.array(rows["prefix_chars"], pa.int64()), "middle_chars": pa.array(rows["middle_chars"], pa.int64()),
            "output": pa.array(rows["output"], pa.binary()).cast(pa.string())})


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Texts of ``documents`` (``doc_id``, ``text``) rearranged so that a model learns to fill gaps.

    Returns ``doc_id``, ``n`` (tokens), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form ``psm`` gives prefix, suffix,
    middle; ``spm`` gives suffix, prefix, middle; ``plain`` leaves the text as
    it is.  Cuts and forms follow from ``seed`` and ``doc_id`` alone, so every
    run gives the same.  Null texts are empty.  Empty texts, texts that hold a
    mark and rows without ``doc_id`` stay plain; repeated rows are repeated.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda b: _cut(b, seed, plain_percent, suffix_first_percent),
                           "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from what it made of it."""
    prefix, suffix, middle = (F.instr(output, mark) for mark in (PREFIX, SUFFIX, MIDDLE))
    between = lambda start, end: F.substring(output, start + 3, end - start - 3)
    rest = F.substring(output, middle + 3, F.length(output))
    return F.when(form == "psm", F.concat(between(prefix, suffix), rest, between(suffix, middle))) \
        .when(form == "spm", F.concat(between(prefix, middle), rest, between(suffix, prefix))) \
        .otherwise(output)


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut for filling in the middle, with digests of the texts made and of those restored."""
    cut = fill_in_middle(table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
