"""Reply graph, PageRank, hour-profile clusters and the watermark stream on hand-made rows.

All names and messages are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import numpy as np

from chatmart import schemas
from chatmart.operators import clustering, graph

T = dt.datetime


def brute_pagerank(nodes, edges, damping=0.85, iterations=20):
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[index[s]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(iterations):
        flow = np.zeros(n)
        for s, d, w in edges:
            flow[index[d]] += rank[index[s]] * w / out[index[s]]
        dangling = rank[out == 0].sum()
        rank = (1 - damping) / n + damping * (flow + dangling / n)
    return {node: rank[index[node]] for node in nodes}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 3.0), ("b", "e", 1.0)]
    df = spark.createDataFrame(edges, "src STRING, dst STRING, weight DOUBLE")
    got = {r.node: r.score for r in graph.pagerank(df).collect()}
    expected = brute_pagerank(sorted({x for e in edges for x in e[:2]}), edges)
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_reply_edges_follow_the_previous_stamp(spark):
    rows = [
        (T(2024, 1, 1, 10, 0), "Ann", "q"),
        (T(2024, 1, 1, 10, 0), "Ann", "q2"),
        (T(2024, 1, 1, 10, 5), "Ben", "a"),
        (T(2024, 1, 1, 10, 5), "Cy", "a2"),
        (T(2024, 1, 1, 10, 29), "Ann", "ok"),
        (T(2024, 1, 1, 11, 30), "Ben", "late"),
        (T(2024, 1, 1, 11, 31), None, "joined"),
    ]
    edges = {(r.src, r.dst): r.weight for r in graph.reply_edges(spark.createDataFrame(rows, schemas.CHATS)).collect()}
    assert edges == {("Ben", "Ann"): 1.0, ("Cy", "Ann"): 1.0, ("Ann", "Ben"): 1.0, ("Ann", "Cy"): 1.0}


def test_influence_equals_pagerank_over_listed_edges(spark):
    names = ["Ann", "Ben", "Cy", "Di", None]
    rows = [(T(2024, 1, 1 + i // 40, 10 + i % 7, (i * i) % 6), names[(i * i + i // 3) % 5], "x") for i in range(200)]
    rows += [(T(2025, 1, 1, 1, 0), "Solo", "x"), (T(2025, 1, 1, 1, 5), "Solo", "x"), (T(2025, 1, 1, 1, 9), "Eve", "x")]
    chats = spark.createDataFrame(rows, schemas.CHATS)
    edges = graph.reply_edges(chats).checkpoint()
    expected = {r.node: r.score for r in graph.pagerank(edges).collect()}
    got = {r.sender: r for r in graph.reply_graph_influence(chats).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k].influence - expected[k]) < 1e-9 for k in got)
    listed = edges.collect()
    for name, row in got.items():
        assert row.replies_sent == sum(e.weight for e in listed if e.src == name)
        assert row.replies_received == sum(e.weight for e in listed if e.dst == name)


def exchanges(plan):
    """The shuffles by key that a plan makes itself, not those behind rows it finds stored."""
    found, stored_at = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if stored_at is None or depth <= stored_at:
            stored_at = depth if "InMemoryRelation" in line else None
            found += [line.strip(" :+-")] if "Exchange hashpartitioning" in line else []
    return found


def test_iterations_move_only_sums_per_member(spark, monkeypatch):
    rows = [(T(2024, 1, 1, i % 5, i % 7), f"made-up {i % 9}", "x") for i in range(400)]
    chats, plans = spark.createDataFrame(rows, schemas.CHATS), []
    checkpoint = type(chats).checkpoint

    def recording(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(type(chats), "checkpoint", recording)
    assert graph.reply_graph_influence(chats, iterations=3).count() == 9
    moved = [line for plan in plans[-3:] for line in exchanges(plan)]
    assert moved and all(line.startswith("Exchange hashpartitioning(sender") for line in moved)


def test_influence_of_no_messages_is_empty(spark):
    assert graph.reply_graph_influence(spark.createDataFrame([], schemas.CHATS)).count() == 0


def test_clusters_separate_morning_and_night_members(spark):
    rows = []
    for name, hours in (("m1", (6, 7)), ("m2", (6, 8)), ("m3", (7, 8)), ("n1", (22, 23)), ("n2", (23, 1)), ("n3", (0, 2))):
        for day in range(1, 6):
            for h in hours:
                rows.append((T(2024, 1, day, h, 0), name, "x"))
    out = {r.sender: r.cluster for r in clustering.member_hour_profile_clusters(
        spark.createDataFrame(rows, schemas.CHATS), k=2
    ).collect()}
    assert out["m1"] == out["m2"] == out["m3"]
    assert out["n1"] == out["n2"] == out["n3"]
    assert out["m1"] != out["n1"]
