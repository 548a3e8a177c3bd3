"""Topic and vocabulary reports over word occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatmart.functions.text import clean_token, cleans_to_empty, split_tokens
from chatmart.functions.time import week_start
from chatmart.operators.dimensions import DEFAULT_TOPICS, default_topics



def _topic_hits(tokens: DataFrame, topics: DataFrame) -> DataFrame:
    # The topic list is a short caller-supplied keyword list.
    t = F.broadcast(topics.select("topic"))
    return tokens.join(t, tokens["word"] == t["topic"], "inner").drop("word")


def topic_trend_weekly(tokens: DataFrame, topics: DataFrame) -> DataFrame:
    """Mentions per (week starting Monday, topic) and the topic's rank that week."""
    counts = _topic_hits(tokens, topics).groupBy(
        week_start(F.col("date")).alias("week_start"), "topic"
    ).agg(F.count(F.lit(1)).cast("long").alias("mentions"))
    w = Window.partitionBy("week_start").orderBy(F.desc("mentions"))
    return counts.withColumn("rank", F.rank().over(w).cast("long"))


def member_topic_affinity(tokens: DataFrame, topics: DataFrame) -> DataFrame:
    """Per (sender, topic): mentions, share of the sender's topic mentions, and rank."""
    counts = (
        _topic_hits(tokens.filter(F.col("sender").isNotNull()), topics)
        .groupBy("sender", "topic")
        .agg(F.count(F.lit(1)).cast("long").alias("mentions"))
    )
    per_sender = Window.partitionBy("sender")
    w = Window.partitionBy("sender").orderBy(F.desc("mentions"))
    return counts.select(
        "sender",
        "topic",
        "mentions",
        (F.col("mentions") / F.sum("mentions").over(per_sender)).cast("double").alias("share"),
        F.rank().over(w).cast("long").alias("rank"),
    )


def member_top_words(tokens: DataFrame, k: int = 10) -> DataFrame:
    """Per sender: its k most used words (ties by word in code-point order)."""
    counts = (
        tokens.filter(F.col("sender").isNotNull())
        .groupBy("sender", "word")
        .agg(F.count(F.lit(1)).cast("long").alias("n"))
    )
    w = Window.partitionBy("sender").orderBy(F.desc("n"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("long"))
        .filter(F.col("rank") <= k)
        .select("sender", "rank", "word", "n")
    )


def daily_keywords_tfidf(tokens: DataFrame, k: int = 5) -> DataFrame:
    """Per day: the k words with the highest tf * ln(D / df), ties by word."""
    counts = tokens.groupBy("date", "word").agg(F.count(F.lit(1)).alias("c"))
    # One row per day: the day count D comes from a window over this small table.
    totals = counts.groupBy("date").agg(F.sum("c").alias("total")).withColumn(
        "n_days", F.count(F.lit(1)).over(Window.partitionBy())
    )
    doc_freq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = counts.join(totals, "date").join(doc_freq, "word").withColumn(
        "score",
        (F.col("c") / F.col("total")) * F.log(F.col("n_days").cast("double") / F.col("df")),
    )
    w = Window.partitionBy("date").orderBy(F.desc("score"), F.asc("word"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("long"))
        .filter(F.col("rank") <= k)
        .select("date", "rank", "word", F.col("score").cast("double").alias("score"))
    )


def topic_cooccurrence(chats: DataFrame, topics=DEFAULT_TOPICS) -> DataFrame:
    """Pairs of topics mentioned in the same message, with the number of such messages.

    Every row counts on its own, repeats included: each row gets a row id,
    its tokens are matched against the broadcast topic list, and the pairs
    of each row's distinct topics (at most a few dozen) are formed within
    the row, so no join pairs rows with each other.
    """
    candidates = chats.filter(F.col("message").isNotNull())
    rows = candidates.select(F.monotonically_increasing_id().alias("_rid"), "message")
    tokens = rows.select("_rid", F.explode(split_tokens(F.col("message"))).alias("token"))
    words = tokens.filter(~cleans_to_empty(F.col("token"))).select(
        "_rid", clean_token(F.col("token")).alias("word")
    )
    listed = F.broadcast(default_topics(candidates.sparkSession, topics))
    hits = words.join(listed, words["word"] == listed["topic"], "inner").select("_rid", "topic").distinct()
    found = (
        hits.groupBy("_rid")
        .agg(F.array_sort(F.collect_list("topic")).alias("found"))
        .filter(F.size("found") >= 2)
    )
    arr = F.col("found")
    pairs = F.flatten(
        F.transform(
            arr,
            lambda a, i: F.transform(
                F.slice(arr, i + 2, F.size(arr)),
                lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b")),
            ),
        )
    )
    return (
        found.select(F.explode(pairs).alias("p"))
        .groupBy("p.topic_a", "p.topic_b")
        .agg(F.count(F.lit(1)).cast("long").alias("n_messages"))
    )
