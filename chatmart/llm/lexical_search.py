"""Ranked search for words over whole corpora, in K2-treaps.

The index cuts the corpus into blocks of documents. A block is a grid with a row for each term
and a column for each document; a cell that is not empty holds the term's impact on the
document's score. The grid is stored as squares that are halved both ways again and again.
Each quarter that holds anything is a node with a mask of its own quarters and the greatest
impact inside. Terms are ordered by frequency, so rare ones lie along a diagonal and share
their nodes.

A search follows the paths of all its terms down together. Ranges of documents wait in order
of the sum of their terms' greatest impacts; the best are halved first, and the search of a
block ends when no range left can reach the results found so far. A task carries these from
block to block. Scores are exact.

Score: the sum over the item's terms, repeats included, of weight * impact, all whole numbers
with divisions rounded down: weight = floor(1000 * ln((2N + 2) / (2df + 1))), impact =
1000000000 tf / (1000 tf + 12 m), m = 75 + 25 n N / L, with N documents that hold any term, L
terms in all of them, n terms in this one, df documents with the term and tf its occurrences.

Terms are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z. They are
compared by 64-bit hashes. Defined results: NULL and empty texts have no terms. Documents and
items with a NULL identifier take no part. Repeated documents are ranked one by one; items
that repeat identifier and text count once. Empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatmart.llm.components import stored
from chatmart.llm.words import text_slices, word_counts, word_hashes

#: Characters between terms.
BETWEEN = bytes(x for x in range(128) if not chr(x).isalnum())

#: A block ends at so many documents or bytes of text.
BLOCK_DOCS, BLOCK_BYTES = 4096, 16_000_000
#: Text of the items that are searched in one pass over the index.
PASS_BYTES = 8_000_000
#: Ranges of documents that are halved at a time.
HALVED = 64
#: Inner nodes hold impacts in units of this, rounded up.
UNIT = 16

#: For each mask and quarter: how many quarters before it are there.
BEFORE = np.array([[(mask & ((1 << q) - 1)).bit_count() for q in range(4)] for mask in range(16)], np.int32)

INDEX = "doc_ids binary, terms binary, holders binary, ranks binary, masks binary, maxima binary, impacts binary"


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero between the bits of numbers below 2**16."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        x = (x | (x << shift)) & mask
    return x


def _height(n_docs: int) -> int:
    return max(1, (n_docs - 1).bit_length())


def build_block(doc_ids: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]], lengths: np.ndarray, n_docs: int, n_terms: int) -> dict[str, bytes]:
    """The index of one block: postings are (term, document's place, occurrences), lengths are terms per document."""
    terms, docs, counts = (np.concatenate(x) for x in zip(*postings, strict=True))
    m = 75 + 25 * lengths * n_docs // max(1, n_terms)
    impacts = 1_000_000_000 * counts // (1000 * counts + 12 * m[docs])
    terms, row, holders = np.unique(terms, return_inverse=True, return_counts=True)
    first_doc = np.full(len(terms), len(doc_ids))
    np.minimum.at(first_doc, row, docs)
    ranks = np.empty(len(terms), np.int64)
    ranks[np.lexsort((first_doc, -holders))] = np.arange(len(terms))

    height = _height(len(doc_ids))
    row = ranks[row]
    cell = (row >> height << 2 * height) | (_spread(row & ((1 << height) - 1)) << 1) | _spread(docs)
    order = np.argsort(cell)
    cell, impacts = cell[order], impacts[order].astype(np.uint32)
    masks, maxima, greatest = [], [], -(-impacts // UNIT)
    for _ in range(height):
        starts = np.flatnonzero(np.diff(cell >> 2, prepend=-1))
        masks.append(np.bitwise_or.reduceat(1 << (cell & 3), starts).astype(np.uint8) if len(cell) else np.empty(0, np.uint8))
        greatest = np.maximum.reduceat(greatest, starts) if len(cell) else greatest
        maxima.append(greatest.astype(np.uint16))
        cell = cell[starts] >> 2
    arrays = doc_ids, terms, holders.astype(np.int32), ranks.astype(np.int32), np.concatenate(masks[::-1]), np.concatenate(maxima[::-1]), impacts
    return dict(zip(("doc_ids", "terms", "holders", "ranks", "masks", "maxima", "impacts"), (x.tobytes() for x in arrays), strict=True))


def _postings(texts: pa.Array, first: int) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    words, bounds = word_hashes(texts, lower=True, between=BETWEEN)
    lengths = np.diff(bounds)
    terms, term = np.unique(words, return_inverse=True)
    pairs, counts = np.unique(term * len(texts) + np.repeat(np.arange(len(texts)), lengths), return_counts=True)
    return (terms[pairs // len(texts)], first + pairs % len(texts), counts), lengths


def build_index(docs: DataFrame) -> tuple[DataFrame, int]:
    """Index of all documents (doc_id, text) as stored rows, one for each block, and their number N."""
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.concatenate([np.zeros(0, np.int64), *(word_counts(texts, BETWEEN) for _, texts in text_slices(batch["text"]))])
            yield pa.RecordBatch.from_pylist([{"docs": int((lengths > 0).sum()), "terms": int(lengths.sum())}])

    total = docs.select("text").mapInArrow(count, "docs long, terms long").agg(F.sum("docs").alias("docs"), F.sum("terms").alias("terms")).first()
    n_docs, n_terms = total.docs or 0, total.terms or 0

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, postings, lengths, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            built = build_block(np.concatenate(ids), postings, np.concatenate(lengths), n_docs, n_terms)
            for part in (ids, postings, lengths):
                part.clear()
            return pa.RecordBatch.from_pylist([built])

        for batch in batches:
            names = batch["doc_id"].to_numpy()
            for at in range(0, len(batch), 1024):
                for first, texts in text_slices(batch["text"].slice(at, 1024)):
                    if ids and (sum(map(len, ids)) + len(texts) > BLOCK_DOCS or size > BLOCK_BYTES):
                        yield block()
                        size = 0
                    found, n_words = _postings(texts, sum(map(len, ids)))
                    postings.append(found)
                    lengths.append(n_words)
                    ids.append(names[at + first : at + first + len(texts)])
                    size += texts.nbytes
        if ids:
            yield block()

    return stored(docs.mapInArrow(blocks, INDEX), "lexical_index"), n_docs


class _Block:
    """A block of the index, ready to search."""

    def __init__(self, row: dict[str, bytes]) -> None:
        self.doc_ids, self.terms = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["terms"], np.uint64)
        self.ranks, masks = np.frombuffer(row["ranks"], np.int32), np.frombuffer(row["masks"], np.uint8)
        impacts = np.frombuffer(row["impacts"], np.uint32)
        self.height = _height(len(self.doc_ids))
        # Nodes of all levels in one row: squares, their quarters and so on, an empty node, and the cells.
        self.empty = len(masks)
        self.values = np.concatenate([np.frombuffer(row["maxima"], np.uint16).astype(np.int32) * UNIT, np.zeros(1, np.int32), impacts.astype(np.int32)])
        self.masks = np.append(masks, np.uint8(0))
        squares = -(-len(self.terms) >> self.height)
        below = squares + np.cumsum(np.bitwise_count(masks), dtype=np.int32) - np.bitwise_count(masks)
        self.below = np.append(below + (below >= self.empty), np.int32(0))

    def search(self, terms: np.ndarray, weights: np.ndarray, best: _Best) -> None:
        """Offer `best` every document that could be among the results."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        there = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        rows, weights = self.ranks[at[there]], weights[there]
        if not len(rows):
            return
        nodes, depth, docs = (rows >> self.height)[None], np.zeros(1, np.int64), np.zeros(1, np.int64)
        bounds = self.values[nodes] @ weights
        while len(bounds):
            if len(bounds) > HALVED:
                now = np.argpartition(-bounds, HALVED)
                now, later = now[:HALVED], now[HALVED:]
            else:
                now, later = np.arange(len(bounds)), np.empty(0, np.int64)
            above, upper = nodes[now], 2 * ((rows >> (self.height - 1 - depth[now])[:, None]) & 1)
            masks, below = self.masks[above], self.below[above]
            halves = [np.where(masks >> (upper + c) & 1, below + BEFORE[masks, upper + c], self.empty) for c in (0, 1)]
            nodes, depth = np.concatenate([nodes[later], *halves]), np.concatenate([depth[later], depth[now] + 1, depth[now] + 1])
            docs = np.concatenate([docs[later], 2 * docs[now], 2 * docs[now] + 1])
            bounds = np.concatenate([bounds[later], *(self.values[half] @ weights for half in halves)])
            ended = (depth == self.height) & (bounds > 0)
            if ended.any():
                best.add(bounds[ended], self.doc_ids[docs[ended]])
            left = (depth < self.height) & (bounds >= best.least)
            nodes, depth, docs, bounds = nodes[left], depth[left], docs[left], bounds[left]


class _Best:
    """The k best documents so far; equal scores go by identifier."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 1
        self.scores, self.doc_ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        fits = scores >= self.least
        scores, doc_ids = np.append(self.scores, scores[fits]), np.append(self.doc_ids, doc_ids[fits])
        order = np.lexsort((doc_ids, -scores))[: self.k]
        self.scores, self.doc_ids = scores[order], doc_ids[order]
        if len(order) == self.k:
            self.least = self.scores[-1]


def _holders(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                own, holders = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["holders"], np.int32)
                _, here, there = np.intersect1d(terms, own, assume_unique=True, return_indices=True)
                total[here] += holders[there]
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    holders = np.zeros(len(terms), np.int64)
    for term, n in index.select("terms", "holders").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        holders[term] = n
    return holders


def _search(index: DataFrame, n_docs: int, texts: list[str], k: int) -> DataFrame:
    """(item, doc_id, score, rank) for the places of the items' texts."""
    words, bounds = word_hashes(pa.array(texts, pa.large_string()), lower=True, between=BETWEEN)
    terms, word = np.unique(words, return_inverse=True)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in _holders(index, terms).tolist()], np.int64)
    items = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        own, repeats = np.unique(word[start:end], return_counts=True)
        items.append((terms[own], weights[own] * repeats))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = [_Best(k) for _ in items]
        for batch in batches:
            for at in range(len(batch)):
                block = _Block(batch.slice(at, 1).to_pylist()[0])
                for (own, weight), best in zip(items, results, strict=True):
                    block.search(own, weight, best)
        found = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (
            [np.full(len(best.scores), i) for i, best in enumerate(results)], [best.doc_ids for best in results], [best.scores for best in results])]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["item", "doc_id", "score"])

    found = index.drop("holders").mapInArrow(search, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k best documents (doc_id, text) for each of the items (item_id, text).

    Returns item_id, rank, doc_id and score, for scores above 0.
    """
    index, n_docs = build_index(docs)
    items = stored(items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct(), "search_items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // PASS_BYTES))
    results = []
    for number in range(passes):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        found = _search(index, n_docs, [item.text for item in chosen], k)
        schema = f"item long, item_id {items.schema['item_id'].dataType.simpleString()}"
        names = docs.sparkSession.createDataFrame([(i, item.item_id) for i, item in enumerate(chosen)], schema)
        results.append(stored(names.join(found, "item").select("item_id", "rank", "doc_id", "score"), "search_results"))
    return reduce(DataFrame.unionAll, results)
