"""Hard negatives against scores of all pairs, over vectors made up for these tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatmart.llm import hard_negatives
from chatmart.llm.hard_negatives import cells_by_bound, mine_negatives

SCHEMA = "id long, label int, vector array<float>, anchor string, score string"


def made_up_vectors(n: int, seed: int = 3) -> list[tuple]:
    """Clustered vectors with many ties, one very common vector, and odd rows."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(8, 6))
    rows = []
    for i in range(n):
        vector = centres[i % 8] + 0.1 * chance.normal(size=6) if i % 3 else centres[0]
        rows.append((i, int(chance.integers(0, 4)), [float(x) for x in np.round(vector, 1)], "x", None))
    odd = [(0, None, [1.0] * 6), (None, 1, [1.0] * 6), (n, 2, None), (n + 1, 2, [1.0, None, 1.0]), (n + 2, 2, [math.nan] * 6),
           (n + 3, 2, [math.inf] * 6), (n + 4, 2, [1.5]), (n + 5, 3, []), (20 * n, 99, [1.0] * 6)]
    return rows + [(*row, None, None) for row in odd]


def by_all_pairs(rows: list[tuple], every: int, scale: int) -> set[tuple]:
    usable = [(i, label, np.floor(scale * np.pad(np.float32(v).astype(float), (0, 6 - len(v))))) for i, label, v, *_ in rows
              if i is not None and label is not None and v is not None and None not in v and np.isfinite(v).all()]
    found = set()
    for i, label, vector in usable:
        if i % every == 0:
            scored = sorted((-int(vector @ other), j, own) for j, own, other in usable if j != i)
            for p, j, _ in [x for x in scored if x[2] == label][:5]:
                fits = [x for x in scored if x[2] != label and 80 * -p <= 100 * -x[0] <= 100 * -p]
                found |= {(i, j, rank, x[1], -p, -x[0]) for rank, x in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("cell_rows", [4, 100_000])
def test_equal_to_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(hard_negatives, "PASS_ANCHORS", 30)
    rows = made_up_vectors(400)
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("id") % 10 == 0, scale=16).collect()
    expected = by_all_pairs(rows, 10, 16)
    assert len(expected) > 100
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_empty_table_gives_no_rows(spark):
    assert mine_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).count() == 0


def test_heap_visits_all_cells_in_order():
    chance = np.random.default_rng(1)
    first, second = chance.normal(size=7), chance.normal(size=5)
    visited = list(cells_by_bound(first, second))
    assert [bound for bound, *_ in visited] == sorted((a + b for a in first for b in second), reverse=True)
    assert len({(i, j) for _, i, j in visited}) == 35
