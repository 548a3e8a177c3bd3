"""Reports that compare many forums; each export is one forum."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.functions.text import clean_words
from chatmart.operators.dimensions import DEFAULT_TOPICS

#: The monthly scorecard over a stored table of forum messages. It reads their topics, not their texts.
MONTHLY_SCORECARD = """
WITH members AS (
  SELECT source, trunc(timestamp, 'MONTH') AS month, sender, count(*) AS n
  FROM {messages} GROUP BY ALL
), joined AS (
  SELECT *, min(month) OVER (PARTITION BY source, sender) = month AS is_new FROM members
), months AS (
  SELECT source, month, sum(n) AS n_messages, count(sender) AS n_members,
         count_if(is_new AND sender IS NOT NULL) AS n_new_members,
         min(struct(-n, sender)) FILTER (WHERE sender IS NOT NULL).sender AS top_member
  FROM joined GROUP BY ALL
), mentions AS (
  SELECT source, month, topic, count(*) AS n
  FROM (SELECT source, trunc(timestamp, 'MONTH') AS month, explode(topics) AS topic FROM {messages}) GROUP BY ALL
), topics AS (
  SELECT source, month, min(struct(-n, topic)).topic AS top_topic FROM mentions GROUP BY ALL
)
SELECT source, year(month) AS year, month(month) AS month, n_messages, n_members, n_new_members, top_member, top_topic
FROM months LEFT JOIN topics USING (source, month)
"""


def with_topics(messages: DataFrame, topics: Sequence[str] = DEFAULT_TOPICS) -> DataFrame:
    """Add the array `topics`: each mention of a listed topic, in order, repeats included."""
    listed = F.array(*map(F.lit, topics))
    mentions = F.filter(clean_words(F.col("message")), lambda word: F.array_contains(listed, word))
    return messages.withColumn("topics", F.coalesce(mentions, F.array().cast("array<string>")))


def cross_forum_members(messages: DataFrame) -> DataFrame:
    """Members who post in more than one forum, and the forum where each posts most.

    Members are told apart by their exact name; messages without a sender are left out. Of
    forums with equally many messages, the first by name is the main one. Returns sender,
    n_forums, n_messages, main_forum and main_share.
    """
    counts = messages.where("sender IS NOT NULL").groupBy("sender", "source").agg(F.count("*").alias("n"))
    members = counts.groupBy("sender").agg(
        F.count("*").alias("n_forums"), F.sum("n").alias("n_messages"), F.min(F.struct(-F.col("n"), "source")).alias("main"),
        F.max("n").alias("most"),
    )
    return members.where("n_forums > 1").select(
        "sender", "n_forums", "n_messages", F.col("main.source").alias("main_forum"), (F.col("most") / F.col("n_messages")).alias("main_share")
    )
