"""Periods in which a topic is mentioned much more than usual."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BURSTS = "topic string, burst_start date, burst_end date, mentions bigint, expected double, strength double"


def best_runs(gains: list[float], gaps: list[float], price: float) -> Iterator[tuple[int, int]]:
    """The set of runs over `gains` with the greatest total, each run costing `price`.

    A run that goes on from item i-1 to item i also takes `gaps[i]`. Of equally good sets, the
    one with the fewest items is taken. Yields the first and last item of each run, last run first.
    """
    outside, inside = 0.0, -math.inf
    starts, ends = [], []
    for gain, gap in zip(gains, gaps, strict=True):
        fresh, longer = outside - price, inside + gap
        starts.append(fresh >= longer)
        inside = max(fresh, longer) + gain
        ends.append(inside > outside)
        outside = max(outside, inside)
    i = len(gains) - 1
    while i >= 0:
        if not ends[i]:
            i -= 1
            continue
        last = i
        while not starts[i]:
            i -= 1
        yield i, last
        i -= 1


def topic_bursts(tokens: DataFrame, topics: DataFrame, chats: DataFrame, calendar: DataFrame, factor: float = 2.0) -> DataFrame:
    """Bursts of each topic: runs of calendar days with about `factor` times the usual mentions.

    A day's expected mentions are its messages times the topic's mentions per message over the
    whole calendar. A day gains its mentions times ln(factor), less (factor - 1) times what was
    expected, which is how much better a raised rate explains the day than the usual one. A
    burst costs the logarithm of the number of calendar days, so that chance peaks don't count.
    The bursts of a topic are the runs with the greatest total. Messages on days outside the
    calendar are ignored.

    Days without a mention never begin or end a burst, so only days with mentions are kept per
    topic, each with the messages sent up to it. A topic's rows number at most the calendar's
    days, whatever the number of messages.
    """
    days = chats.groupBy(F.to_date("timestamp").alias("date")).agg(F.count("*").alias("messages"))
    days = calendar.select("date").join(days, "date", "left").fillna(0)
    everything = Window.partitionBy()
    days = days.select(
        "date", "messages", F.sum("messages").over(Window.orderBy("date")).alias("so_far"),
        F.sum("messages").over(everything).alias("total"), F.count("*").over(everything).alias("n_days"),
    )
    mentions = tokens.join(F.broadcast(topics.select("topic")), F.col("word") == F.col("topic")).groupBy("topic", "date").agg(F.count("*").alias("mentions"))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date", ignore_index=True)
        usual = rows.mentions.sum() / rows.total[0]
        price = math.log(rows.n_days[0])
        before = rows.so_far - rows.messages
        gains = rows.mentions * math.log(factor) - (factor - 1) * usual * rows.messages
        gaps = -(factor - 1) * usual * (before - rows.so_far.shift(fill_value=0))
        found = []
        for first, last in best_runs(gains.tolist(), gaps.tolist(), price):
            seen = int(rows.mentions[first:last + 1].sum())
            expected = usual * float(rows.so_far[last] - before[first])
            strength = seen * math.log(factor) - (factor - 1) * expected - price
            found.append((rows.topic[0], rows.date[first], rows.date[last], seen, expected, strength))
        return pd.DataFrame(found, columns=["topic", "burst_start", "burst_end", "mentions", "expected", "strength"])

    return mentions.join(F.broadcast(days), "date").groupBy("topic").applyInPandas(find, BURSTS)
