"""Approximate aggregates against exact values; near duplicates against brute force."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F
from chatmart.operators import approximate
from chatmart.operators.facts import tokenize_messages
from chatmart.sources import tables
from tests.conftest import data_dir


def test_approx_distinct_senders_within_bounds(spark):
    chats = tables.chats(spark, data_dir("sf0.01"))
    exact = {
        r.date: r.n
        for r in chats.groupBy(F.to_date("timestamp").alias("date")).agg(F.count_distinct("sender").alias("n")).collect()
    }
    for r in approximate.approx_distinct_senders_daily(chats).collect():
        e = exact[r.date]
        assert abs(r.approx_senders - e) <= (1 if e < 20 else 0.05 * e)


def test_approx_quantiles_are_close_ranks(spark):
    chats = tables.chats(spark, data_dir("sf0.01"))
    lengths = {}
    for r in chats.filter(F.col("message").isNotNull()).select(
        F.to_date("timestamp").alias("d"), F.char_length("message").alias("n")
    ).collect():
        lengths.setdefault(r.d, []).append(r.n)
    for r in approximate.approx_message_length_quantiles(chats).collect():
        values = sorted(lengths[r.date])
        n = len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, v in enumerate(values) if v == est]
            assert positions and min(abs(p / n - q) for p in positions) <= 0.01 + 1.0 / n


def test_heavy_hitters_meet_bounds(spark):
    chats = tables.chats(spark, data_dir("sf0.01"))
    tokens = tokenize_messages(chats)
    n = tokens.count()
    true = {r.word: r.c for r in tokens.groupBy("word").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.word: r.est_count for r in approximate.heavy_hitter_words(tokens).collect()}
    assert {w for w, c in true.items() if c >= 0.001 * n} <= set(got)
    assert all(true[w] >= 0.0005 * n and abs(c - true[w]) <= 0.0005 * n for w, c in got.items())
