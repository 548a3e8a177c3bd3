"""Documents that contain passages of a benchmark.

A passage as long as a benchmark item may begin at every word of a document. It is compared
with the item by the weighted Jaccard similarity of their word shingles, where a shingle
counts less the more items have it. No such pair is missed: a passage that reaches
`SIMILARITY` holds at least that share of the item's weight, so it has one of any shingles
that weigh more than the rest. Each item is therefore indexed by its rarest shingles up to that
weight, and documents that have one of them are compared with the item exactly, at every start.

Items are a query set that goes to every task, `ITEMS_PER_PASS` at a time; a larger
benchmark takes more passes over the documents, one after the other, with the same result. Defined results: NULL and empty texts match
nothing on either side; an item shorter than a shingle has its whole word sequence as one;
repeated items are reported for each item_id; empty tables give no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.llm.components import stored
from chatmart.llm.words import ngram_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
ITEMS_PER_PASS = 20_000
#: Similarities come from running sums and are rounded, so that equal ones compare as equal.
DECIMALS = 9
#: Bits of a shingle that a small table looks up first; most shingles of documents end there.
SIEVE_BITS = 22


class ItemIndex:
    """Benchmark items by their rarest shingles.

    `spread` has the number of items that hold each shingle, and `n_items` is the number of
    all items with words; both default to those of `items`.
    """

    def __init__(self, items: list[tuple[int, str]], spread: dict[int, int] | None = None, n_items: int | None = None) -> None:
        words = [(item_id, word_hashes(pa.array([text], pa.large_string()), lower=True)[0]) for item_id, text in items]
        words = [(item_id, own) for item_id, own in words if len(own)]
        self.ids = [item_id for item_id, _ in words]
        #: Words in a shingle of each item, and shingles in the item.
        self.width = np.array([min(SHINGLE_WORDS, len(own)) for _, own in words], np.int64)
        self.length = np.array([len(own) for _, own in words], np.int64) - self.width + 1
        own = [np.unique(ngram_hashes(w, n), return_index=True, return_counts=True) for (_, w), n in zip(words, self.width.tolist(), strict=True)]
        none = [np.empty(0, np.uint64)]
        self.shingles, number, holders = np.unique(np.concatenate(none + [x for x, _, _ in own]), return_inverse=True, return_counts=True)
        if spread is not None:
            holders = np.array([spread[x] for x in self.shingles.view(np.int64).tolist()], np.int64)
        n_items = n_items or len(words)
        self.weight = np.log1p(n_items / holders)
        self.plain = math.log1p(n_items)
        ends = np.cumsum([len(x) for x, _, _ in own], dtype=np.int64)
        #: Each item's shingles (their numbers, ascending), where it has them first, and how often.
        self.own = [(part, first, times) for part, (_, first, times) in zip(np.split(number, ends[:-1]), own, strict=False)]
        self.total = np.array([self.weight[part] @ times for part, _, times in self.own])
        keys, holders = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for item, (part, _, times) in enumerate(self.own):
            rarest = np.argsort(-self.weight[part], kind="stable")
            sums = np.cumsum((self.weight[part] * times)[rarest])
            enough = np.searchsorted(sums, (1 - SIMILARITY + 10**-DECIMALS) * self.total[item], "right") + 1
            keys.append(part[rarest[:enough]])
            holders.append(np.full(len(keys[-1]), item))
        keys, holders = np.concatenate(keys), np.concatenate(holders)
        self.holders = holders[np.argsort(keys, kind="stable")]
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=len(self.shingles)))])
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[self.shingles >> np.uint64(64 - SIEVE_BITS)] = True

    def search(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[int, float]]:
        """Best match (first word, similarity) for each text and item, texts laid end to end."""
        best: dict[tuple[int, int], tuple[int, float]] = {}
        for width in np.unique(self.width).tolist():
            grams = ngram_hashes(words, width)
            at = np.flatnonzero(self.sieve[grams >> np.uint64(64 - SIEVE_BITS)])
            number = np.minimum(np.searchsorted(self.shingles, grams[at]), len(self.shingles) - 1)
            text = np.searchsorted(bounds, at, "right") - 1
            known = (self.shingles[number] == grams[at]) & (at + width <= bounds[text + 1])
            at, number, text = at[known], number[known], text[known]
            if not len(at):
                continue
            weights = np.full(len(grams), self.plain)
            weights[at] = self.weight[number]
            sums = np.concatenate([[0.0], np.cumsum(weights)])

            counts = self.bounds[number + 1] - self.bounds[number]
            hit = np.repeat(np.arange(len(at)), counts)
            item = self.holders[np.arange(len(hit)) + np.repeat(self.bounds[number] - np.cumsum(counts) + counts, counts)]
            fits = self.width[item] == width
            hit, item = hit[fits], item[fits]
            pairs, first = np.unique(text[hit] * len(self.ids) + item, return_index=True)
            last = len(hit) - 1 - np.unique((text[hit] * len(self.ids) + item)[::-1], return_index=True)[1]
            for pair, low, high in zip(pairs.tolist(), at[hit[first]].tolist(), at[hit[last]].tolist(), strict=True):
                t, i = divmod(pair, len(self.ids))
                found = self.compare(i, at, number, sums, (low, high), (int(bounds[t]), int(bounds[t + 1]) - width + 1))
                if found and found[1] >= SIMILARITY:
                    best[t, i] = found[0] - int(bounds[t]), found[1]
        return best

    def compare(
        self, item: int, at: np.ndarray, number: np.ndarray, sums: np.ndarray, hits: tuple[int, int], text: tuple[int, int],
    ) -> tuple[int, float] | None:
        """The start with the greatest similarity, among those of all passages that hold a hit.

        Of equally similar passages, the one with most shingles in the item's own places counts.

        `at` and `number` are the places and numbers of known shingles, `sums` the running
        weights of all shingles, `hits` the first and last hit, `text` the text's bounds.
        """
        own, first, times = self.own[item]
        length, total = int(self.length[item]), self.total[item]
        low, high = max(text[0], hits[0] - length + 1), hits[1]
        near = slice(*np.searchsorted(at, [low, min(high + length, text[1])]))
        place = np.minimum(np.searchsorted(own, number[near]), len(own) - 1)
        shared = own[place] == number[near]
        at, place = at[near][shared], place[shared]
        weight = self.weight[own[place]]
        if weight.sum() < (SIMILARITY - 10**-DECIMALS) * total:
            return None
        # An occurrence counts for the passages that hold it, unless they hold as many earlier ones as the item has.
        order = np.argsort(place, kind="stable")
        at, place, weight = at[order], place[order], weight[order]
        earlier = np.arange(len(at)) - times[place]
        full, earlier = earlier >= 0, np.maximum(earlier, 0)
        full &= place[earlier] == place
        begin = np.maximum(np.where(full, at[earlier] + 1, low), np.maximum(at - length + 1, low))
        end = np.minimum(at, high) + 1
        counts = begin < end
        size = high - low + 2
        change = np.bincount(begin[counts] - low, weight[counts], size) - np.bincount(end[counts] - low, weight[counts], size)
        both = np.cumsum(change)[:-1]
        starts = np.arange(low, high + 1)
        passage = sums[np.minimum(starts + length, text[1])] - sums[starts]
        similarity = np.round(both / (total + passage - both), DECIMALS)
        lined_up = at - first[place] - low
        lined_up = np.bincount(lined_up[(lined_up >= 0) & (lined_up < len(starts))], minlength=len(starts))
        equal = np.flatnonzero(similarity == similarity.max())
        top = int(equal[np.argmax(lined_up[equal])])
        return low + top, float(similarity[top])


def _item_shingles(items: DataFrame) -> DataFrame:
    """One row for each item and distinct shingle, as `shingle`."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                words, bounds = word_hashes(texts, lower=True)
                parts = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True) if a < b]
                found = [np.unique(ngram_hashes(part, min(SHINGLE_WORDS, len(part)))) for part in parts]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64))], ["shingle"])

    return items.select("text").mapInArrow(shingles, "shingle long")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items where the document contains the item.

    Takes doc_id and text, and item_id and text. Returns doc_id, item_id, first_word (where
    the best match begins, words counted from 0) and similarity.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("similarity", pa.float64())])

    def scan(index: ItemIndex) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, part in text_slices(batch["text"]):
                    found = index.search(*word_hashes(part, lower=True))
                    ids = batch["doc_id"].slice(row, len(part)).to_pylist() if found else []
                    rows = [{"doc_id": ids[t], "item_id": index.ids[i], "first_word": at, "similarity": score} for (t, i), (at, score) in sorted(found.items())]
                    yield pa.RecordBatch.from_pylist(rows, schema)

        return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, first_word long, similarity double")

    if passes == 1:
        return scan(ItemIndex([tuple(row) for row in items.collect()]))
    # Weights come from all items, so a pass finds what a single one would.
    items = stored(items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))), "benchmark_items")
    spread = stored(_item_shingles(items).groupBy("shingle").agg(F.count("*").alias("n")), "benchmark_shingles")
    n_items = items.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).count()
    found = []
    for k in range(passes):
        part = items.where(F.col("part") == k)
        own = {row.shingle: row.n for row in spread.join(_item_shingles(part), "shingle", "left_semi").collect()}
        index = ItemIndex([(row.item_id, row.text) for row in part.collect()], own, n_items)
        found.append(stored(scan(index), "benchmark_leaks"))
    return reduce(DataFrame.unionAll, found)
