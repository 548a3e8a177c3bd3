"""Exact copies against a plain grouping of texts made up for these tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from chatmart.llm.exact_copies import UPPER, mark_copies

FOLD = str.maketrans(UPPER, UPPER.lower())
SCHEMA = "doc_id long, text string, run string, digest string, size long"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = ["Same", "same", "SAME ", "ÄB", "äb", "Äb", None, "", " ", "x" * 300_000, "X" * 300_000, "İ", "i̇"]
    texts += ["common"] * 200 + [f"text {i}" for i in range(60)] + [f"Text {i}" for i in range(0, 60, 3)]
    # Columns with names that the operator uses itself.
    rows = [((i * 37) % 1009, text, "a", None, i) for i, text in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, "common", "a", "b", 1), (None, "alone", None, None, None), (None, "pair", "", "", 0), (None, "pair", "", "", 0)]


@pytest.mark.parametrize("partitions", [1, 3, 40])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_a_plain_grouping(spark, rows, partitions, keep):
    found = mark_copies(spark.createDataFrame(rows, SCHEMA).repartition(partitions), keep).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256((text or "").translate(FOLD).encode()).digest()].append(doc_id)
    members, kept = defaultdict(list), defaultdict(list)
    for row in found:
        digest = bytes(row.digest)
        known = [i for i in groups[digest] if i is not None]
        stays = (min(known) if keep == "smallest" else max(known)) if known else None
        assert (row.keep_id, row.group_size) == (stays, len(groups[digest]))
        members[digest].append(row.id)
        if row.kept:
            kept[digest].append(row.id)
    ordered = lambda ids: sorted(ids, key=lambda i: (i is None, i or 0))
    assert {k: ordered(v) for k, v in members.items()} == {k: ordered(v) for k, v in groups.items()}
    assert all(len(kept[digest]) == 1 for digest in groups)
    assert all(row.id == row.keep_id for row in found if row.kept)


def test_empty_table_gives_no_rows(spark):
    assert mark_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_unknown_rule_is_an_error(spark):
    with pytest.raises(ValueError, match="keep"):
        mark_copies(spark.createDataFrame([], SCHEMA), "newest")
