"""Bursts, experts and forum scorecards, with known answers and plain searches.

All chats, names and exports are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from chatmart import schemas
from chatmart.operators import dimensions as dims
from chatmart.operators import forums
from chatmart.operators.bursts import best_runs, topic_bursts
from chatmart.operators.facts import tokenize_messages
from chatmart.operators.questions import topic_experts


def chats(spark, rows):
    return spark.createDataFrame([(dt.datetime.fromisoformat(t), sender, message) for t, sender, message in rows], schemas.CHATS)


def every_set_of_runs(n):
    """All ways to choose runs of days with a day between them."""
    for chosen in itertools.product((False, True), repeat=n):
        days = [i for i in range(n) if chosen[i]]
        yield [(run[0], run[-1]) for run in (list(g) for _, g in itertools.groupby(days, lambda d, c=itertools.count(): d - next(c)))]


def test_bursts_equal_the_best_of_all_sets_of_runs(spark):
    chance = random.Random(5)
    start = dt.date(2024, 1, 1)
    for trial in range(4):
        mentions = [chance.choice((0, 0, 0, 1, 7, 12)) for _ in range(10)]
        messages = [m + chance.choice((0, 3, 15)) for m in mentions]
        rows = [(f"{start + dt.timedelta(days=i)} 10:00", "Ann", "Rust, x") for i in range(10) for _ in range(mentions[i])]
        rows += [(f"{start + dt.timedelta(days=i)} 10:00", None, None) for i in range(10) for _ in range(messages[i] - mentions[i])]
        rows += [("1970-01-01 00:00", "Ann", "rust rust java")] * 5
        usual = sum(mentions) / sum(messages)
        gains = [m * math.log(2) - usual * n for m, n in zip(mentions, messages)]
        value = lambda runs: sum(sum(gains[a:b + 1]) - math.log(10) for a, b in runs)
        length = lambda runs: sum(b - a + 1 for a, b in runs)
        best = max(every_set_of_runs(10), key=lambda runs: (round(value(runs), 9), -length(runs)))
        frame = chats(spark, rows)
        found = topic_bursts(tokenize_messages(frame), dims.dim_topic(spark), frame, dims.calendar_days(spark, "2024-01-01", "2024-01-10")).collect()
        assert sorted(((r.burst_start - start).days, (r.burst_end - start).days) for r in found) == best, trial
        for r in found:
            days = slice((r.burst_start - start).days, (r.burst_end - start).days + 1)
            assert (r.topic, r.mentions) == ("rust", sum(mentions[days]))
            assert r.expected == pytest.approx(usual * sum(messages[days]))
            assert r.strength == pytest.approx(sum(gains[days]) - math.log(10)) and r.strength > 0


def test_runs_bridge_small_gaps_and_split_at_large_ones():
    assert list(best_runs([3.0, 3.0, 3.0], [0.0, -0.5, -5.0], 1.0)) == [(2, 2), (0, 1)]
    assert list(best_runs([0.5, -1.0], [0.0, 0.0], 1.0)) == []
    assert list(best_runs([], [], 1.0)) == []


def test_experts_are_the_first_to_answer(spark):
    rows = [
        ("2024-01-01 10:00", "Ann", "Rust or JAVA? rust"), ("2024-01-01 10:00", "Ann", "Rust or JAVA? rust"), ("2024-01-01 10:00", "Ann", "why rust?"),
        ("2024-01-01 10:05", "Ann", "hm"), ("2024-01-01 10:30", "Ben", "yes"), ("2024-01-01 10:30", "Cid", None), ("2024-01-01 10:30", None, "notice"),
        ("2024-01-02 10:00", "Cid", "rust?"), ("2024-01-02 10:01", "Ben", "no"), ("2024-01-02 10:01", "Cid", "rust?"),
        ("2024-01-03 10:00", "Ann", "java?"), ("2024-01-03 10:31", "Ben", "too late"), ("2024-01-04 10:00", None, "java?"), ("2024-01-04 10:01", "Ben", "x"),
    ]
    found = {tuple(row) for row in topic_experts(chats(spark, rows), dims.dim_topic(spark)).collect()}
    assert found == {("rust", "Ben", 3, 2, 1), ("rust", "Cid", 2, 1, 2), ("java", "Ben", 1, 1, 1), ("java", "Cid", 1, 1, 1)}


def test_scorecard_and_members_of_several_forums(spark):
    rows = [
        ("a", "2024-01-31 10:00", "Ben", "zig"), ("a", "2024-01-31 10:00", "Ann", "php, php"), ("a", "2024-02-01 10:00", "Ann", "vue zig"),
        ("a", "2024-02-01 10:00", None, "zig"), ("a", "2024-02-02 10:00", "Cid", None), ("a", "2024-02-02 10:00", "Cid", ""), ("a", "2024-03-01 10:00", None, "x"),
        ("b", "2024-02-01 10:00", "Ann", "x"), ("b", "2024-02-01 10:00", "Ann", "x"), ("b", "2024-02-01 10:00", "ann", "x"),
    ]
    messages = spark.createDataFrame([(s, dt.datetime.fromisoformat(t), who, text) for s, t, who, text in rows], "source string, timestamp timestamp_ntz, sender string, message string")
    forums.with_topics(messages).createOrReplaceTempView("forum_test_messages")
    found = {tuple(row) for row in spark.sql(forums.MONTHLY_SCORECARD.format(messages="forum_test_messages")).collect()}
    assert found == {
        ("a", 2024, 1, 2, 2, 2, "Ann", "php"), ("a", 2024, 2, 4, 2, 1, "Cid", "zig"), ("a", 2024, 3, 1, 0, 0, None, None), ("b", 2024, 2, 3, 2, 2, "Ann", None),
    }
    assert [tuple(row) for row in forums.cross_forum_members(messages).collect()] == [("Ann", 2, 4, "a", 0.5)]
