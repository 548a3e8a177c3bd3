"""The message fact, tokenization and the word-count fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.text import clean_token, cleans_to_empty, split_tokens


def calendar_keys(dim_date: DataFrame) -> DataFrame:
    """The set of calendar dates, for broadcast lookups.

    The date dimension has one row per calendar day (its key is unique), so
    it holds a few hundred rows per year and is safe to broadcast.
    """
    return F.broadcast(dim_date.select("date_key"))


def fact_chat(chats: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every chat row with its calendar date key (NULL outside the calendar) and hour key."""
    keyed = chats.join(
        calendar_keys(dim_date),
        F.to_date(chats["timestamp"]) == F.col("date_key"),
        "left",
    )
    return keyed.select(
        "date_key",
        F.hour("timestamp").cast("long").alias("hour_key"),
        "sender",
        "message",
        "timestamp",
    )


def tokenize_messages(chats: DataFrame, punctuation: str = "first") -> DataFrame:
    """One row per cleaned word occurrence: date (of the timestamp), sender, word.

    Messages split at runs of space, tab, LF, FF and CR; tokens are
    lower-cased and lose their first punctuation run (or all punctuation);
    tokens left empty are dropped. NULL messages give no rows.
    """
    return _words(chats.withColumn("date", F.to_date("timestamp")), "date", punctuation)


def _words(chats: DataFrame, day: str, punctuation: str) -> DataFrame:
    raw = chats.filter(F.col("message").isNotNull()).select(
        day, "sender", F.explode(split_tokens(F.col("message"))).alias("token")
    )
    return raw.filter(~cleans_to_empty(F.col("token"))).select(
        day, "sender", clean_token(F.col("token"), punctuation).alias("word")
    )


def word_counts(tokens: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count token rows per (date_key, sender, word); dates outside the calendar merge into NULL."""
    return _count_words(tokens.join(calendar_keys(dim_date), tokens["date"] == F.col("date_key"), "left"))


def _count_words(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("date_key", "sender", "word").agg(
        F.count(F.lit(1)).cast("long").alias("count")
    )


def fact_word_count(chats: DataFrame, dim_date: DataFrame, punctuation: str = "first") -> DataFrame:
    """Word occurrences per calendar day, sender and word (no stop words, no stemming)."""
    return word_counts(tokenize_messages(chats, punctuation), dim_date)


def keyed_word_count(chats: DataFrame, punctuation: str = "first") -> DataFrame:
    """The word fact of chats that have their ``date_key`` already.

    Where the chats are partitioned by ``date_key`` and ``sender``, words are counted in
    place. Messages take far less room than their words, so it pays to partition them first.
    """
    return _count_words(_words(chats, "date_key", punctuation))
