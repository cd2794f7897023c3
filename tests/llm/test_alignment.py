"""Token alignments against groups found from whole encodings; the texts are made up for the test."""

import hashlib
from bisect import bisect_left
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeforge.llm import alignment
from lakeforge.llm.tokens import tokenizer_path

TEXTS = [None, "", " ", "    ", "plain words, it's  here", "ends with space ", "ends with two  ", " starts so", "\n\n  lines \n and\ttabs\r\n here\x0b x",
         "nbsp\xa0 here \xa0there", "a literal ▁ mark", "日本語 のテキスト です。", "<s> </s> <unk> <|endoftext|> <0x41>A", "𝄞 é ſ ﬁ \x00 null", "Ünïcode wörds Ünïcode",
         "x" * 3000, "1234567890 " * 300, "don't 'll '' ''' \"quoted\"", "᠎ sep ᠎  x", "line  sep \x85 \x1c y", "repeated row"]


@pytest.fixture(scope="module")
def paths():
    return tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")


def whole_groups(texts, paths):
    """Groups of ids of each text, from the end offsets of both tokenizers' tokens."""
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    values = alignment.byte_level_characters()
    found = []
    for text in texts:
        if not text:
            found.append([])
            continue
        a = [(i, bytes(values[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)]
        if any(b"".join(p for _, p in side) != f" {text}".encode() for side in (a, b)):
            found.append([])
            continue
        ends = [list(accumulate(len(piece) for _, piece in side)) for side in (a, b)]
        places = [[bisect_left(own, end) for own in ends] for end in sorted(set(ends[0]) & set(ends[1]))]
        found.append([tuple([i for i, _ in side[low + 1:high + 1]] for side, low, high in zip((a, b), before, place, strict=True))
                      for before, place in pairwise([[-1, -1], *places])])
    return found


def check(rows, texts, paths):
    groups = dict(zip(texts, whole_groups(texts.values(), paths), strict=True))
    counts = Counter((a[-1], b[-1]) for r in rows for a, b in groups[r.doc_id])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for row in rows:
        own = groups[row.doc_id]
        links = [(a[-1], b[-1]) for a, b in own]
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in own)
        assert tuple(row) == (
            row.doc_id, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(own),
            sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if own else "")


def test_alignments_equal_those_of_whole_texts(spark, tmp_path):
    texts = dict(enumerate(TEXTS))
    rows = [(i, t, 1) for i, t in texts.items()] + [(len(TEXTS) - 1, TEXTS[-1], 2)]
    spark.createDataFrame(rows, "doc_id long, text string, n_a int").write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.token_alignments(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == sorted([*texts, len(TEXTS) - 1])
    check(found, texts, paths=(tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")))


def test_alignments_of_a_corpus(spark, sf0001, paths):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    check(alignment.token_alignments(spark, sf0001).collect(), texts, paths)


def test_nothing_to_align(spark, paths):
    none = alignment.align_documents(spark.createDataFrame([], "doc_id long, text string"), *paths)
    assert alignment.weigh_links(none, *paths).count() == 0
