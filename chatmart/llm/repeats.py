"""Removal of long word passages that already occur earlier in the corpus.

Runs of `window` words are the edges of a De Bruijn graph whose nodes are runs of
`window - 1` words. An edge that several places share is a repeated passage, and
consecutive repeated edges of a text compact into one path. Hashed edges meet in Spark
shuffles (see `exchange`), which tell each block of documents which of its edges start
earlier; the block then joins that with its own texts, walks the edges in source order and
compacts them into spans of word coordinates.

Defined results: a NULL text has no words; texts shorter than the window stay whole; of
rows with the same doc_id, any may count as the earlier one; a table without rows gives
none. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatmart.llm.exchange import answers, group_count, in_blocks, question, shard_of, unpacked
from chatmart.llm.words import ngram_hashes, text_slices, word_hashes

WINDOW_WORDS = 20


def _edges(texts: pa.ChunkedArray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all edges, text by text, and the number of words of each text."""
    hashes, counts = [], []
    for _, part in text_slices(texts):
        words, bounds = word_hashes(part)
        edges = ngram_hashes(words, window)
        inside = np.zeros(len(edges) + 1, np.int64)
        sizes = np.diff(bounds)
        long = sizes >= window
        np.add.at(inside, bounds[:-1][long], 1)
        np.add.at(inside, bounds[1:][long] - window + 1, -1)
        hashes.append(edges[np.cumsum(inside)[:-1] > 0])
        counts.append(sizes)
    return np.concatenate(hashes or [np.empty(0, np.uint64)]), np.concatenate(counts or [np.empty(0, np.int64)])


def _starts_earlier(rows: pa.Table) -> pa.Table:
    """For each key of each block, whether a smaller block has it too, as packed bits."""
    keys, bounds = unpacked(rows["keys"], np.uint64)
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    earlier = np.zeros(len(keys), bool)
    earlier[order[1:]] = ranked[1:] == ranked[:-1]
    bits = [np.packbits(earlier[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = pa.array(np.diff(bounds).astype(np.int32))
    return pa.table({"block": rows["block"], "shard": rows["shard"], "size": sizes, "earlier": pa.array(bits, pa.binary())})


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Drop each word inside a run of `window` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the same one.
    Returns doc_id, n_words, n_removed, spans (first word and number of words of each
    removed passage, words counted from 0) and text (the kept words, one space between).
    """
    groups = group_count(docs)
    blocks = in_blocks(docs, groups)

    def ask(key: tuple, rows: pa.Table) -> pa.Table:
        edges, _ = _edges(rows["text"], window)
        keys = np.unique(edges)
        return question(key[0].as_py(), shard_of(keys, groups), {"keys": keys})

    def compact(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts = texts.sort_by("doc_id")
        found = found.sort_by("shard")
        edges, counts = _edges(texts["text"], window)
        keys, first, which = np.unique(edges, return_index=True, return_inverse=True)
        earlier = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n.as_py()) for x, n in zip(found["earlier"], found["size"], strict=True)]
        seen = np.concatenate(earlier or [np.empty(0, np.uint8)]).astype(bool)
        repeated = seen[which] | (first[which] != np.arange(len(edges)))
        kept, removed, spans, at = [], [], [], 0
        for n, text in zip(counts, texts["text"], strict=True):
            size = max(0, n - window + 1)
            own = repeated[at : at + size]
            at += size
            words = text.as_buffer().to_pybytes().split() if text.is_valid else []
            passages = []
            if own.any():
                steps = np.zeros(n + 1, np.int64)
                steps[:size] += own
                steps[window : window + size] -= own
                gone = np.cumsum(steps) > 0
                turns = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
                passages = [{"first_word": a, "n_words": b - a} for a, b in zip(turns[::2], turns[1::2], strict=True)]
                words = [w for w, out in zip(words, gone.tolist(), strict=False) if not out]
            kept.append(b" ".join(words))
            removed.append(n - len(words))
            spans.append(passages)
        return pa.table({
            "doc_id": texts["doc_id"], "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))),
            "text": pa.array(kept, pa.binary()).cast(pa.string()),
        })

    asked = blocks.groupBy("block").applyInArrow(ask, "shard int, block int, keys binary")
    found = answers(asked, _starts_earlier, "block int, shard int, size int, earlier binary")
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        compact, "doc_id long, n_words long, n_removed long, spans array<struct<first_word: long, n_words: long>>, text string"
    )
