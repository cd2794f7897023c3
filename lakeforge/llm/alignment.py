"""Alignment of the tokens that two tokenizers make of the same texts.

Byte offsets where tokens of both end cut a text into groups.  The last tokens
of a group are linked, and links are counted over the corpus.  Most groups are
one token of each side with the same bytes.  An array from the first
tokenizer's ids to the other's finds these, and a vector as long as the
vocabulary counts them.  Only links of irregular groups are counted as pairs.

Both tokenizers work within words, so a word's groups are found once and kept.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.tokens import tokenizer_path
from lakeforge.llm.words import segment_sums
from lakeforge.session import materialize, run_dir, ship_package, table

CACHED_CHARS = 6_000_000
TEXTS_AT_ONCE = 250
WORDS_AT_ONCE = 2000
#: Where both tokenizers part a text for certain: before spaces that follow a character other than white space.
_CUT = re.compile(r"(?<=[^\s\u180e])(?= +[^ ])")
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, identical array<int>, irregular array<long>"


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Groups of a byte-level tokenizer's ids (A) and a piece tokenizer's (B), which puts a space before a text."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self.a.encode_special_tokens = True
        bytes_of = byte_level_characters()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for entry, number in vocabulary.items():
            self.bytes_a[number] = bytes(map(bytes_of.get, entry)) if all(c in bytes_of for c in entry) else entry.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        number_of = {p: i for i, p in reversed(list(enumerate(self.bytes_b))) if self.b.is_byte(i)}
        number_of |= {p: i for i, p in enumerate(self.bytes_b) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        #: For each A id, the B id with the same bytes, or -1.
        self.identity = np.array([number_of.get(p, -1) for p in self.bytes_a])
        self.size_a, self.size_b = (np.array(list(map(len, known))) for known in (self.bytes_a, self.bytes_b))
        self.numbers = np.array(list(map(str, range(max(len(self.bytes_a), len(self.bytes_b))))), object)
        self.divides = not any(re.search("[^▁]▁", p) for p in pieces)
        self.words: dict[str, tuple | None] = {}
        self.held = 0

    def align(self, parts: list[str]) -> list[tuple | None]:
        """For each part of a text: groups as text, A and B tokens, and the links.  None if a tokenizer changes the part.

        Parts follow each other with a space before each, where both tokenizers
        divide.  Links are A ids (32 bits) where the B id has the same bytes,
        and pairs (64 bits) elsewhere.
        """
        text = " ".join(parts)
        ids = self.a.encode(f" {text}", add_special_tokens=False).ids, self.b.encode(text)
        if any(b"".join(map(known.__getitem__, own)) != f" {text}".encode() for known, own in zip((self.bytes_a, self.bytes_b), ids)):
            return [None] if len(parts) == 1 else [found for part in parts for found in self.align([part])]
        a, b = (np.array(own, np.int64) for own in ids)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        one = (n_a == 1) & (n_b == 1) & (self.identity[a[last_a]] == b[last_b])
        part_ends = np.searchsorted(ends, np.cumsum([len(part.encode()) + 1 for part in parts]))

        # Every id's place in the written groups, and the mark after it.
        place_a = np.arange(len(a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)
        place_b = np.arange(len(b)) + np.repeat(np.cumsum(n_a), n_b)
        written, marks = np.empty((2, len(a) + len(b)), object)
        written[place_a], written[place_b], marks[:] = self.numbers[a], self.numbers[b], ","
        marks[place_a[last_a]], marks[place_b[last_b]], marks[place_b[last_b[part_ends]]] = "|", ";", "\n"
        groups = "".join((written + marks).tolist()).split("\n")

        def links(values: np.ndarray, kept: np.ndarray) -> list[bytes]:
            data, cuts = values[kept].tobytes(), (np.cumsum(kept)[part_ends] * values.itemsize).tolist()
            return [data[start:end] for start, end in zip([0, *cuts], cuts)]

        return list(zip(groups, np.diff(last_a[part_ends], prepend=-1).tolist(), np.diff(last_b[part_ends], prepend=-1).tolist(),
                        links(a[last_a].astype("<i4"), one), links(a[last_a] << 32 | b[last_b], ~one)))

    def _learn(self, words: Iterable[str]) -> None:
        if self.held > CACHED_CHARS:
            self.words.clear()
            self.held = 0
        new = [w for w in words if w not in self.words]
        self.held += sum(map(len, new)) + 8 * len(new)
        # A word that white space ends, or none at all, does not stand for itself: the next word's spaces belong to it.
        whole = [w for w in new if w and not (w[-1].isspace() or w[-1] == "\u180e")]
        self.words.update(dict.fromkeys(new))
        for at in range(0, len(whole), WORDS_AT_ONCE):
            some = whole[at:at + WORDS_AT_ONCE]
            self.words.update((word, found or ()) for word, found in zip(some, self.align(some), strict=True))

    def align_texts(self, texts: list[str | None]) -> Iterator[tuple]:
        """What ``align`` gives for each text, from its words' groups; texts without tokens give an empty tuple."""
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            some = [text.split(" ") if text and self.divides else None for text in texts[first:first + TEXTS_AT_ONCE]]
            self._learn(set().union(*filter(None, some)))
            for text, words in zip(texts[first:first + TEXTS_AT_ONCE], some, strict=True):
                found = list(map(self.words.__getitem__, words)) if words else [None]
                if text and None in found:
                    cut = [part[1:] for part in _CUT.split(f" {text}")] if self.divides else [text]
                    found = [part or () for part in self.align(cut)]
                if not text or () in found:
                    yield ()
                    continue
                groups, n_a, n_b, same, other = zip(*found, strict=True)
                yield ";".join(groups), sum(n_a), sum(n_b), b"".join(same), b"".join(other)


@cache
def aligner(path_a: str, path_b: str) -> Aligner:
    """One aligner per process and pair of files."""
    return Aligner(path_a, path_b)


def _lists(parts: list[bytes], kind: str) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)]) // np.dtype(kind).itemsize
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(parts), kind))


def _align(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            found = [f or ("", 0, 0, b"", b"") for f in aligner(path_a, path_b).align_texts(part.column("text").to_pylist())]
            groups, n_a, n_b, same, other = zip(*found, strict=True)
            count = lambda values: pa.array(values, pa.int64())
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_a": count(n_a), "n_b": count(n_b),
                "n_groups": count([len(s) // 4 + len(o) // 8 for s, o in zip(same, other, strict=True)]),
                "groups": pa.array(groups, pa.string()), "identical": _lists(same, "<i4"), "irregular": _lists(other, "<i8")})


def align_documents(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Groups of tokens for each of ``documents`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``groups``
    (``a1,a2|b1;a3|b2,b3`` in ids) and the links: ``identical``, the A ids of groups
    of one token each with the same bytes, and ``irregular``, the last ids of all
    other groups (A times 2^32, plus B).  Null and empty texts, and texts that
    a tokenizer does not give back byte by byte, have no tokens.  Repeated rows
    are repeated.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda b: _align(b, path_a, path_b), _ALIGNED)


def _count(batches: Iterator[pa.RecordBatch], identity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's links: one vector over the vocabulary for the regular ones, pairs of each batch for the others."""
    regular = np.zeros(len(identity), np.int64)
    for batch in batches:
        regular += np.bincount(batch.column("identical").flatten().to_numpy(zero_copy_only=False), minlength=len(identity))
        pairs, n = np.unique(batch.column("irregular").flatten().to_numpy(zero_copy_only=False), return_counts=True)
        yield pa.record_batch({"pair": pairs, "n": n.astype(np.int64)})
    found = np.flatnonzero(regular)
    yield pa.record_batch({"pair": found << 32 | identity[found], "n": regular[found]})


def link_counts(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How often each pair of ids is linked in ``align_documents`` output: ``pair``, ``a``, ``b``, ``n``, ``best``.

    ``best`` marks the most frequent pairs of each B id.  Of two linked tokens
    one ends with the other, so there are no more pairs than the tokens of
    both vocabularies have endings, however large the corpus.
    """
    shared = aligned.sparkSession.sparkContext.broadcast(aligner(path_a, path_b).identity)
    counts = aligned.select("identical", "irregular").mapInArrow(lambda b: _count(b, shared.value), "pair long, n long") \
        .groupBy("pair").agg(F.sum("n").alias("n"))
    counts = counts.select("pair", F.expr("pair >> 32").alias("a"), F.expr("pair & 4294967295").alias("b"), "n")
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def _weigh(batches: Iterator[pa.RecordBatch], identity: np.ndarray, pairs: np.ndarray, n: np.ndarray, best: np.ndarray) -> Iterator[pa.RecordBatch]:
    regular = np.searchsorted(pairs, np.arange(len(identity), dtype=np.int64) << 32 | np.maximum(identity, 0))
    for batch in batches:
        sums = np.zeros((2, batch.num_rows), np.int64)
        for name in ("identical", "irregular"):
            links = batch.column(name)
            values = links.flatten().to_numpy(zero_copy_only=False)
            at = regular[values] if name == "identical" else np.searchsorted(pairs, values)
            offsets = np.concatenate(([0], np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
            sums += [segment_sums(best[at].astype(np.int64), offsets), segment_sums(n[at], offsets)]
        kept = [c for c in batch.schema.names if c not in ("identical", "irregular")]
        yield pa.record_batch([*map(batch.column, kept), pa.array(sums[0]), pa.array(sums[1])], names=[*kept, "n_best", "count_sum"])


def weigh_links(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``aligned`` with ``n_best`` (links that are the most frequent of their B id) and ``count_sum`` instead of the links."""
    spark = aligned.sparkSession
    counts = link_counts(aligned, path_a, path_b).select("pair", "n", "best").toArrow().sort_by("pair")
    shared = spark.sparkContext.broadcast((aligner(path_a, path_b).identity, *(counts.column(c).to_numpy() for c in ("pair", "n", "best"))))
    schema = ", ".join(f"`{c}` {t}" for c, t in aligned.dtypes if c not in ("identical", "irregular"))
    return aligned.mapInArrow(lambda b: _weigh(b, *shared.value), f"{schema}, n_best long, count_sum long")


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' alignments of a byte-level and a piece tokenizer, as counts and a digest of the groups."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_documents(table(spark, tables_dir, "documents"), *paths)
    aligned = materialize(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "identical", "irregular"),
                          run_dir(spark, "alignment"))
    return weigh_links(aligned, *paths).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
