"""Approximate aggregates that stay cheap and mergeable at large scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_senders_daily(chats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact message count and a HyperLogLog++ estimate of distinct senders.

    The sketch is built per task and merged, so a busy day never needs its
    senders gathered in one place.
    """
    return chats.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("n_messages"),
        F.approx_count_distinct("sender", rsd).cast("long").alias("approx_senders"),
    )


def approx_message_length_quantiles(chats: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per date: message count and approximate 50th, 90th and 99th length percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary whose rank error
    is about 1/accuracy; each estimate is a length that occurs that day.
    """
    q = F.percentile_approx(F.char_length("message"), [0.5, 0.9, 0.99], accuracy)
    per_day = chats.filter(F.col("message").isNotNull()).groupBy(
        F.to_date("timestamp").alias("date")
    ).agg(F.count(F.lit(1)).cast("long").alias("n_messages"), q.alias("q"))
    return per_day.select(
        "date",
        "n_messages",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def heavy_hitter_words(tokens: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Words whose share of all token rows is at least ``support``, with their counts, in bounded memory.

    Candidates come from Spark's frequent-items sketch (the Karp et al.
    counter algorithm), which keeps about 1/s counters per task and merges
    them, and returns every word whose share exceeds s; s is set just below
    ``support`` so no qualifying word is missed. Only those candidates (at
    most about 1/s words, so the list is safe to broadcast) are then counted
    exactly, and words at or above the midpoint between ``support - error``
    and ``support`` are kept, which meets any error bound up to ``error``.
    No step shuffles one row per distinct word.
    """
    sketch_support = support * 0.9
    candidates = tokens.stat.freqItems(["word"], sketch_support).select(
        F.explode(F.col("word_freqItems")).alias("word")
    )
    total = tokens.count()
    threshold = (support - error / 2.0) * total
    counted = (
        tokens.join(F.broadcast(candidates), "word", "left_semi")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    return counted.filter(F.col("est_count") >= F.lit(threshold)).select(
        "word", F.col("est_count").cast("long").alias("est_count")
    )
