"""Whole Arrow columns of text as arrays of 64-bit word hashes.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``. Hashes depend
only on the word's bytes, so they agree between tasks and runs. Two different words share
a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed at a time; each takes about 40 bytes of working memory.
SLICE_BYTES = 4_000_000

_BYTE = np.random.default_rng(20_240_601).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about `limit` bytes; yields (first row, texts).

    A null text counts as an empty one.
    """
    row = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(chunk).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(chunk):
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield row + at, chunk.slice(at, to - at)
            at = to
        row += len(chunk)


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 of all texts in a row, and each text's bounds in it."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _table(lower: bool, between: bytes) -> np.ndarray:
    """A number for each byte, 0 for those that end words."""
    table = (_LOWER_BYTE if lower else _BYTE).copy()
    table[list(between)] = 0
    return table


def _word_starts(filled: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(filled))]
    begins[inner] = filled[inner]
    return np.flatnonzero(begins)


def word_counts(texts: pa.Array, between: bytes = b"") -> np.ndarray:
    """The number of words in each text; takes the same `between` as word_hashes."""
    data, offsets = _bytes(texts)
    return np.diff(np.searchsorted(_word_starts((_table(False, between) != 0)[data], offsets), offsets))


def _hashed(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at `starts`, from the numbers of their bytes."""
    lengths = np.diff(starts, append=len(values))
    powers = np.full(int(lengths.max()), _STEP)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    return mix(np.add.reduceat(values * powers[np.arange(len(values)) - np.repeat(starts, lengths)], starts))


def word_hashes(texts: pa.Array, lower: bool = False, between: bytes = b"") -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's bounds among them (one more than texts).

    `lower` folds A-Z to a-z first; other letters keep their case. The bytes `between` end
    words too.
    """
    data, offsets = _bytes(texts)
    table = _table(lower, between)
    starts = _word_starts((table != 0)[data], offsets)
    ends = np.append(starts[1:], len(data))
    hashes, at = [np.empty(0, np.uint64)], 0
    while at < len(starts):
        # A very long text takes several turns, so the working memory stays the same.
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        hashes.append(_hashed(table[data[starts[at] : ends[to - 1]]], starts[at:to] - starts[at]))
        at = to
    return np.concatenate(hashes), np.searchsorted(starts, offsets)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of `n` consecutive words; empty when there are fewer words."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    size = len(words) - n + 1
    h = words[:size].copy()
    for i in range(1, n):
        h *= _STEP
        h += words[i : i + size]
    return mix(h)
