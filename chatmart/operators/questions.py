"""Questions: those that nobody followed up, and who answers the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatmart.functions.text import WHITE_SPACE, clean_words
from chatmart.operators.ranking import rank_desc


def _following(stamps: DataFrame, value: Column, out: str) -> DataFrame:
    """Add the smallest `value` among all later stamps.

    A window runs within each day; a table with one row per day carries what later days hold.
    """
    stamps = stamps.withColumn("_value", value)
    later = Window.partitionBy("day").orderBy("timestamp").rowsBetween(1, Window.unboundedFollowing)
    days = stamps.groupBy("day").agg(F.min("_value").alias("_least"))
    days = days.select("day", F.min("_least").over(Window.orderBy("day").rowsBetween(1, Window.unboundedFollowing)).alias("_later"))
    # Values rise with time, so one from the same day comes first.
    found = stamps.withColumn("_today", F.min("_value").over(later)).join(F.broadcast(days), "day")
    return found.withColumn(out, F.coalesce("_today", "_later")).drop("_value", "_today", "_later")


def next_messages(chats: DataFrame) -> DataFrame:
    """Per distinct timestamp: the next one, two of its senders, and when someone else first posts after it.

    Columns: timestamp and next, a struct of timestamp, low, high and other. The two senders
    are the first and last by name. `other` matters where they are one person: it is the first
    later timestamp at which another person posts.
    """
    stamps = chats.where("sender IS NOT NULL").groupBy("timestamp").agg(F.min("sender").alias("low"), F.max("sender").alias("high"))
    stamps = stamps.withColumn("day", F.to_date("timestamp"))
    alone = F.when(F.col("low") == F.col("high"), F.col("low"))
    # The sender who was alone at the stamp before, from the same day or the last day with messages.
    before = F.struct(F.lit(True).alias("known"), alone.alias("alone"))
    last = stamps.groupBy("day").agg(F.max_by(before, "timestamp").alias("_last"))
    last = last.select("day", F.lag("_last").over(Window.orderBy("day")).alias("_last"))
    stamps = stamps.withColumn("_before", F.lag(before).over(Window.partitionBy("day").orderBy("timestamp"))).join(F.broadcast(last), "day")
    changes = ~alone.eqNullSafe(F.coalesce("_before", "_last")["alone"]) | alone.isNull()
    stamps = _following(stamps, F.when(changes, F.col("timestamp")), "other")
    return _following(stamps, F.struct("timestamp", "low", "high", "other"), "next").select("timestamp", "next")


def questions_asked(chats: DataFrame) -> DataFrame:
    """Distinct questions with `next_other`, the first later timestamp at which someone else posted.

    A question is a message with a word that ends in a question mark. Any later message by
    someone else counts as a follow-up, but not one at the same timestamp; system notices
    (no sender) neither ask nor answer.
    """
    asked = chats.where(F.col("sender").isNotNull() & F.col("message").rlike(rf"\?(?:{WHITE_SPACE}|\z)"))
    asked = asked.select("timestamp", "sender", "message").distinct().join(next_messages(chats), "timestamp")
    someone_else = (F.col("next.low") != F.col("sender")) | (F.col("next.high") != F.col("sender"))
    other = F.when(someone_else, F.col("next.timestamp")).otherwise(F.col("next.other"))
    return asked.select("timestamp", "sender", "message", other.alias("next_other"))


def _in_time(minutes: int) -> Column:
    return F.col("next_other") <= F.col("timestamp") + F.make_dt_interval(mins=F.lit(minutes))


def unanswered_questions(chats: DataFrame, minutes: int = 30) -> DataFrame:
    """Questions that no other member followed up within `minutes`.

    Repeated rows give one row: timestamp, sender, message and next_other, as in
    `questions_asked`.
    """
    return questions_asked(chats).where(F.col("next_other").isNull() | ~_in_time(minutes))


def topic_experts(chats: DataFrame, topics: DataFrame, minutes: int = 30) -> DataFrame:
    """Who answers the questions on each topic, ranked by how many they answered.

    A question is on every topic that it mentions. Whoever posts first after it within
    `minutes`, other than the one who asked, answers it; all who post at that same timestamp
    do. Returns topic, sender, n_answered (distinct questions), n_askers and rank; ties share
    a rank.

    Questions are counted per topic, asker and time of the answer before they meet those who
    posted at that time.
    """
    answered = questions_asked(chats).where(_in_time(minutes))
    mentions = answered.select("next_other", F.col("sender").alias("asker"), F.explode(F.array_distinct(clean_words(F.col("message")))).alias("topic"))
    asked = mentions.join(F.broadcast(topics.select("topic")), "topic").groupBy("topic", "next_other", "asker").agg(F.count("*").alias("n"))
    posted = chats.where("sender IS NOT NULL").select(F.col("timestamp").alias("next_other"), "sender").distinct()
    pairs = asked.join(posted, "next_other").where("sender != asker").groupBy("topic", "sender", "asker").agg(F.sum("n").alias("n"))
    return rank_desc(pairs.groupBy("topic", "sender").agg(F.sum("n").alias("n_answered"), F.count("*").alias("n_askers")), "n_answered", by=("topic",))
