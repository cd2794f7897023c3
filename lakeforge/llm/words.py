"""Vectorised word and shingle hashing over Arrow string columns.

Words are maximal runs of bytes other than ASCII white space (space, tab to
carriage return); A-Z count as a-z.  A whole column chunk is hashed with a few
numpy passes over its character buffer, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 60_000
SHINGLE_BITS = 48

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character that is neither letter nor digit.
SPACES_AND_MARKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: every input bit changes about half of the output bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit multipliers, the same in every process."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(steps + np.uint64(seed)) | np.uint64(1)


def _byte_values() -> np.ndarray:
    values = constants(256, seed=7)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_BYTE = _byte_values()
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    steps = np.full(1 << bits, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Words(NamedTuple):
    """Words of consecutive rows: ``row`` counts from ``first_row``; ``start`` and ``end`` index ``data``."""

    first_row: int
    n_rows: int
    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets into them; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def row_chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about CHUNK_BYTES each; a longer row is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + CHUNK_ROWS, n)
        yield first, last
        first = last


def hashed_words(texts: pa.Array, between: np.ndarray = SPACES) -> Iterator[Words]:
    """64-bit hashes of every word of a string column, in order; ``between`` marks the bytes that part words."""
    data, offsets = text_buffer(texts)
    for first, last in row_chunks(offsets):
        part = data[offsets[first]:offsets[last]]
        bounds = offsets[first:last + 1] - offsets[first]
        word = ~between[part]
        breaks = np.zeros(len(part) + 1, dtype=bool)
        breaks[bounds] = True
        before = np.ones(len(part), dtype=bool)
        before[1:] = ~word[:-1]
        after = np.ones(len(part), dtype=bool)
        after[:-1] = ~word[1:]
        start = np.flatnonzero(word & (before | breaks[:-1]))
        end = np.flatnonzero(word & (after | breaks[1:])) + 1
        bits = max(len(part), CHUNK_BYTES).bit_length()
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[part] * _powers(_BASE, bits)[:len(part)], out=sums[1:])
        hashes = (sums[end] - sums[start]) * _powers(_BASE_INVERSE, bits)[start]
        row = np.searchsorted(bounds, start, side="right") - 1
        yield Words(first, last - first, row, mix(hashes), start, end, part)


class Sets(NamedTuple):
    """Distinct shingles per row, ascending: row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    offsets: np.ndarray
    values: np.ndarray


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[Sets]:
    """The set of ``n_words``-word shingles of each row, as 48-bit fingerprints.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    multipliers = constants(n_words + 1, seed=11)
    for words in hashed_words(texts):
        total = len(words.hash)
        mixed = np.zeros(total, dtype=np.uint64)
        length = np.zeros(total, dtype=np.uint64)
        for k in range(n_words):
            same = words.row[k:] == words.row[:total - k] if k < total else np.zeros(0, bool)
            mixed[:len(same)] += np.where(same, words.hash[k:] * multipliers[k], np.uint64(0))
            length[:len(same)] += same.astype(np.uint64)
        first_word = np.ones(total, dtype=bool)
        first_word[1:] = words.row[1:] != words.row[:-1]
        keep = (length == n_words) | first_word
        shingles = mix(mixed[keep] + length[keep] * multipliers[n_words]) >> np.uint64(64 - SHINGLE_BITS)
        keys = np.sort((words.row[keep].astype(np.uint64) << np.uint64(SHINGLE_BITS)) | shingles)
        if len(keys):
            keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
        rows = keys >> np.uint64(SHINGLE_BITS)
        offsets = np.searchsorted(rows, np.arange(words.n_rows + 1, dtype=np.uint64))
        yield Sets(words.first_row, offsets, keys & np.uint64((1 << SHINGLE_BITS) - 1))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive ``offsets``; 0 for an empty range (wraps for unsigned values)."""
    running = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=running[1:])
    return running[offsets[1:]] - running[offsets[:-1]]
