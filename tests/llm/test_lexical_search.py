"""Ranked search against scores of all documents, over texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from chatmart.llm import lexical_search
from chatmart.llm.exact_copies import UPPER
from chatmart.llm.lexical_search import search_documents

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOLD = str.maketrans(UPPER, UPPER.lower())
DOCS = "doc_id long, text string, score string, item_id string"
ITEMS = "item_id string, text string, rank string"


def made_up_tables() -> tuple[list[tuple], list[tuple]]:
    chance = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "é", "ß9"]
    often = [1 / (i + 1) for i in range(len(vocabulary))]
    prose = lambda n: " ".join(chance.choices(vocabulary, often, k=n))
    texts = [prose(chance.randint(1, 60)) for _ in range(300)] + ["W1, w2!w2"] * 30 + [prose(5000), None, "", " .,", "w1", "w299\x00w299"]
    docs = [(1000 - i, text, "x", None) for i, text in enumerate(texts)]
    items = [(f"item {i}", prose(chance.randint(1, 15)), None) for i in range(20)]
    items += [("none", None, None), ("empty", "", None), ("unknown", "nowhere", None), (None, "w1", None), ("twice", "w1 W1 w7", None), ("twice", "w1 W1 w7", None)]
    return [*docs, docs[0], docs[0], (None, "w1 w2", None, None)], items


def by_all_documents(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    terms = lambda text: re.findall(TERM, (text or "").translate(FOLD))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs if doc_id is not None]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in {(item_id, text) for item_id, text, *_ in items if item_id is not None}:
        scores = []
        for doc_id, count in counts:
            m = 75 + 25 * count.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 12 * m)) for t in terms(text) if count[t])
            if score > 0:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize(("block", "partitions"), [(4096, 1), (50, 3), (1, 2)])
def test_equal_to_scores_of_all_documents(spark, monkeypatch, block, partitions):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 400)
    monkeypatch.setattr(lexical_search, "HALVED", 3)
    docs, items = made_up_tables()
    found = search_documents(spark.createDataFrame(docs, DOCS).repartition(partitions), spark.createDataFrame(items, ITEMS), 10).collect()
    assert sorted(tuple(row) for row in found) == by_all_documents(docs, items, 10)


def test_empty_tables_give_no_rows(spark):
    docs, items = made_up_tables()
    assert search_documents(spark.createDataFrame([], DOCS), spark.createDataFrame(items, ITEMS)).count() == 0
    assert search_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS)).count() == 0
