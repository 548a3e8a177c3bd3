"""Word hashes of whole columns."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from chatmart.llm import words

TEXTS = ["one two  one", "", None, " Two\ttwo é", "x" * 50 + " one", "two"]


def test_hashes_tell_words_apart_and_do_not_depend_on_slices(monkeypatch):
    column = pa.array([text or "" for text in TEXTS], pa.large_string())
    hashes, bounds = words.word_hashes(column)
    found = re.findall(r"\S+", " ".join(text or "" for text in TEXTS))
    assert len({(word, h) for word, h in zip(found, hashes.tolist(), strict=True)}) == len(set(found)) == len(set(hashes.tolist()))
    assert np.diff(bounds).tolist() == words.word_counts(column).tolist() == [3, 0, 0, 3, 2, 1]
    monkeypatch.setattr(words, "SLICE_BYTES", 4)
    assert words.word_hashes(column)[0].tolist() == hashes.tolist()
    assert words.word_hashes(column.slice(3))[0].tolist() == hashes[3:].tolist()
