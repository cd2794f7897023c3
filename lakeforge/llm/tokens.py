"""Encoding of whole texts with a tokenizer file, fast enough for a corpus.

Tokenizers that cut at white space encode every word alone, so a word's ids
are looked up once and kept.  Texts for which that is not certain (special
token strings, letters outside the Latin blocks) go to the tokenizer whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np

CACHED_WORDS = 1_000_000
LEARNED_TEXTS = 250
#: Characters that neither compose, nor change length in lower case, nor divide words in one library only.
_PLAIN = re.compile("[\t-\r\x20-\x84\x86-įı-ɏ]*")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


#: A word's parts: runs of letters, and what stands between them.  Words with an apostrophe stay whole.
_PARTS = re.compile(r"[^\W\d_]+|[\W\d_]+")


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers, without special tokens added."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        whole, *parts = map(self.encode_whole, ["Don't (cut)99\nHère,it", "don't", "(", "cut", ")99", "hère", ",", "it"])
        comma = self.encode_whole(",")
        self.comma = int.from_bytes(comma, "little")
        self.by_part = whole == b"".join(parts) and len(comma) == 4

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Ids of each text; null is empty."""
        for first in range(0, len(texts), LEARNED_TEXTS):
            some = texts[first:first + LEARNED_TEXTS]
            words = [text.lower().split() if text and self._divides(text) else None for text in some]
            self._learn(set().union(*filter(None, words)))
            for text, cut in zip(some, words, strict=True):
                if cut is not None:
                    yield b"".join(map(self.words.__getitem__, cut))
                else:
                    yield self.encode_whole(text) if text else b""

    def _divides(self, text: str) -> bool:
        return self.by_part and _PLAIN.fullmatch(text) is not None and not self.special.search(text)

    def _learn(self, words: set[str]) -> None:
        """Add the ids of ``words``, forgetting earlier ones when there are too many."""
        for known in (self.words, self.parts):
            if len(known) > CACHED_WORDS:
                known.clear()
        cut = {w: [w] if "'" in w else _PARTS.findall(w) for w in words.difference(self.words)}
        new = {p for parts in cut.values() for p in parts}.difference(self.parts)
        letters = list(filter(str.isalpha, new))
        self.parts.update((p, self.encode_whole(p)) for p in new.difference(letters))
        if letters:
            # Encoded together, with commas between, which no run of letters holds.
            encoded = self.tokenizer.encode_batch_fast([" , ".join(letters)], add_special_tokens=False)[0]
            ids = np.array(encoded.ids, dtype="<u4")
            commas = 4 * np.flatnonzero(ids == self.comma)
            ids = ids.tobytes()
            self.parts.update(zip(letters, map(ids.__getitem__, map(
                slice, [0, *(commas + 4).tolist()], [*commas.tolist(), len(ids)])), strict=True))
        parts_of = self.parts.__getitem__
        self.words.update((w, parts_of(p[0]) if len(p) == 1 else b"".join(map(parts_of, p))) for w, p in cut.items())


@cache
def encoder(path: str) -> Encoder:
    """One encoder per process and file."""
    return Encoder(path)
