"""Encoding, packing and sequence files against the tokenizers library used plainly."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakeforge.llm import packing, sequences, tokens
from lakeforge.session import run_dir

#: Made up, with strings that are special to the tokenizer and letters it folds or composes.
TEXTS = [None, "", " \n", "Hello, WORLD it's 1234 o'clock!", "x² ½ a_b__c", "été ΑΣ İstanbul ǅ", "a<|endoftext|>b",
         "\x1cdivided\x1fby\x85odd spaces", "日本語 text", "a,b;c" * 50, "word " * 5000, "ÀÉÎ ÿ ŉ ß"]


@pytest.fixture(scope="module")
def path():
    return tokens.tokenizer_path("word_bpe_49k.json")


def plain_ids(path, text, end):
    return [*Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids, end]


def test_encoder_equals_library(path, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 3)
    monkeypatch.setattr(tokens, "LEARNED_TEXTS", 2)
    found = tokens.Encoder(path).encode(TEXTS * 2)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [plain_ids(path, t, 0)[:-1] for t in TEXTS * 2]


def test_byte_level_tokenizer():
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    found = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.Encoder(path).encode(TEXTS)]
    assert found == [plain_ids(path, t, 0)[:-1] for t in TEXTS]


def test_best_two_fit_keeps_items_apart_and_fills_well():
    rng = np.random.default_rng(3)
    for lengths in [np.zeros(0, int), np.array([100]), np.full(7, 51), rng.integers(1, 101, 3000), rng.integers(40, 60, 500)]:
        bins, offsets = packing.best_two_fit(lengths, 100)
        order = np.lexsort((offsets, bins))
        end = (offsets + lengths)[order]
        first = np.concatenate(([True], bins[order][1:] != bins[order][:-1])) if len(order) else np.zeros(0, bool)
        assert (offsets[order][first] == 0).all() and (offsets[order][1:][~first[1:]] == end[:-1][~first[1:]]).all()
        assert (end <= 100).all()
    lengths = rng.integers(1, 101, 3000)
    assert packing.best_two_fit(lengths, 100)[0].max() + 1 <= -(-lengths.sum() // 100) * 1.03


def test_two_replace_the_smallest():
    bins, _ = packing.best_two_fit(np.array([60, 30, 20, 20]), 100)
    assert bins[0] == bins[2] == bins[3] != bins[1]


def test_packed_documents_round_trip(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 9)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "1L as offset")
    placed = packing.pack_documents(docs, path, capacity=64)
    full = {i: plain_ids(path, t, 0) for i, t in enumerate(TEXTS)}
    rows = placed.collect()
    assert sum(r.length for r in rows) == sum(map(len, full.values()))
    for r in rows:
        part = full[r.doc_id][r.start:r.start + r.length]
        assert (r.start, r.length) == (64 * r.piece, len(part)) and r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    sequence = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.packed_sequences(docs, placed, path, 64).collect()}
    for r in rows:
        assert sequence[r.sequence_id][r.offset:r.offset + r.length] == full[r.doc_id][r.start:r.start + r.length]
    assert max(map(len, sequence.values())) <= 64
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_sequence_files_round_trip(spark, path, monkeypatch):
    monkeypatch.setattr(sequences, "BATCH_SEQUENCES", 3)
    rows = [(i * 7 - 20, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (1, "repeated"), (1, "repeated")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1L as start").repartition(3)
    folder = run_dir(spark, "sequences-test")
    shards = sequences.write_sequences(docs, folder, path, length=16)
    found = sorted(sequences.read_documents(shards, folder).collect(), key=lambda r: r.start)
    at, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = plain_ids(path, text, 1)
        expected.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert [tuple(r) for r in found] == expected
    empty = f"{folder}/empty"
    assert sequences.read_documents(sequences.write_sequences(docs.limit(0), empty, path), empty).count() == 0


def test_sequences_are_views_with_masks():
    sink = pa.BufferOutputStream()
    writer = sequences.SequenceWriter(sink, 8, np.uint16)
    writer.append(np.arange(19))
    writer.close()
    file = sequences.SequenceFile(sink.getvalue())
    ids, mask = file.sequence(2)
    assert ids.tolist() == [16, 17, 18, 0, 0, 0, 0, 0] and np.unpackbits(mask, bitorder="little").tolist() == [1] * 3 + [0] * 5
    assert not ids.flags.owndata
