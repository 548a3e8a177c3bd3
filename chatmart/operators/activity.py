"""Member and day activity reports over the chats table."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chatmart.functions.text import strip_unicode
from chatmart.functions.time import epoch_seconds, iso_week_day, whole_minutes
from chatmart.operators.dimensions import WEEKEND
from chatmart.operators.facts import calendar_keys, tokenize_messages
from chatmart.operators.ordered import running_max
from chatmart.operators.ranking import rank_desc
from chatmart.operators.reports import working_day_classes



def _count(name: str):
    return F.count(F.lit(1)).cast("long").alias(name)


def daily_activity_summary(chats: DataFrame) -> DataFrame:
    """Per message date: messages, distinct senders, notices, NULL messages, words, distinct words."""
    day = F.to_date("timestamp").alias("date")
    base = chats.groupBy(day).agg(
        _count("n_messages"),
        F.count_distinct("sender").cast("long").alias("n_senders"),
        F.count_if(F.col("sender").isNull()).cast("long").alias("n_notices"),
        F.count_if(F.col("message").isNull()).cast("long").alias("n_null_messages"),
    )
    words = tokenize_messages(chats).groupBy("date").agg(
        _count("n_words"), F.count_distinct("word").cast("long").alias("n_distinct_words")
    )
    return base.join(words, "date", "left").select(
        "date", "n_messages", "n_senders", "n_notices", "n_null_messages",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_distinct_words", F.lit(0)).cast("long").alias("n_distinct_words"),
    )


def member_activity_profile(chats: DataFrame) -> DataFrame:
    """Per sender: messages, active days, first and last activity, words written."""
    members = chats.filter(F.col("sender").isNotNull())
    base = members.groupBy("sender").agg(
        _count("n_messages"),
        F.count_distinct(F.to_date("timestamp")).cast("long").alias("n_active_days"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    words = tokenize_messages(members).groupBy("sender").agg(_count("n_words"))
    return base.join(words, "sender", "left").select(
        "sender", "n_messages", "n_active_days", "first_seen", "last_seen",
        F.coalesce("n_words", F.lit(0)).cast("long").alias("n_words"),
    )


def hour_weekday_heatmap(chats: DataFrame) -> DataFrame:
    """Messages per (weekday Monday=1..Sunday=7, hour 0..23)."""
    return chats.groupBy(
        iso_week_day(F.to_date("timestamp")).alias("week_day"),
        F.hour("timestamp").cast("int").alias("hour"),
    ).agg(_count("n_messages"))


def daily_hour_class_counts(fact_chat: DataFrame, dim_hour: DataFrame) -> DataFrame:
    """Per calendar day and part-of-day class: messages and distinct senders."""
    inside = fact_chat.filter(F.col("date_key").isNotNull())
    return (
        inside.join(F.broadcast(dim_hour), "hour_key", "left")
        .groupBy(F.col("date_key").alias("date"), "animal_type")
        .agg(_count("n_messages"), F.count_distinct("sender").cast("long").alias("n_senders"))
    )


def member_rankings_alltime(chats: DataFrame) -> DataFrame:
    """Per sender (NULL as one group): total messages, activity span and all-time rank."""
    totals = chats.groupBy("sender").agg(
        _count("total_messages"),
        F.min("timestamp").alias("active_from"),
        F.max("timestamp").alias("active_to"),
    )
    return rank_desc(totals, "total_messages").select(
        "sender", "total_messages", "active_from", "active_to", "rank"
    )


def monthly_member_rankings(chats: DataFrame) -> DataFrame:
    """Per (year, month, sender): messages and rank within the month."""
    counts = chats.groupBy(
        F.year("timestamp").alias("year"), F.month("timestamp").alias("month"), "sender"
    ).agg(_count("total_messages"))
    return rank_desc(counts, "total_messages", by=("year", "month"))


def new_members_monthly(chats: DataFrame) -> DataFrame:
    """Per (year, month): senders whose earliest message falls in it."""
    first = chats.filter(F.col("sender").isNotNull()).groupBy("sender").agg(
        F.min("timestamp").alias("first_ts")
    )
    return first.groupBy(
        F.year("first_ts").alias("year"), F.month("first_ts").alias("month")
    ).agg(_count("n_new_senders"))


def message_length_stats(chats: DataFrame, long_paste: int = 1000) -> DataFrame:
    """Per sender: non-NULL messages, mean and max length in code points, long pastes."""
    rows = chats.filter(F.col("sender").isNotNull() & F.col("message").isNotNull())
    length = F.char_length("message")
    return rows.groupBy("sender").agg(
        _count("n_messages"),
        F.avg(length).cast("double").alias("avg_chars"),
        F.max(length).cast("long").alias("max_chars"),
        F.count_if(length > long_paste).cast("long").alias("n_long"),
    )


def duplicate_messages(chats: DataFrame) -> DataFrame:
    """Rows delivered more than once (same timestamp, sender and text; NULL equals NULL)."""
    return (
        chats.groupBy("timestamp", "sender", "message")
        .agg(_count("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


def out_of_calendar_summary(chats: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per message date missing from the calendar: messages and distinct senders."""
    days = calendar_keys(calendar.select(F.col("date").alias("date_key")))
    outside = chats.join(days, F.to_date(chats["timestamp"]) == F.col("date_key"), "left_anti")
    return outside.groupBy(F.to_date("timestamp").alias("date")).agg(
        _count("n_messages"), F.count_distinct("sender").cast("long").alias("n_senders")
    )


@F.pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each text."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def sender_name_variants(chats: DataFrame) -> DataFrame:
    """Sender names that differ only by Unicode form, case or surrounding white space.

    Normalisation runs once per distinct sender, after the messages are
    counted per sender, so the Python step sees one row per name.
    """
    per_name = chats.filter(F.col("sender").isNotNull()).groupBy("sender").agg(_count("n"))
    keyed = per_name.withColumn("sender_key", F.lower(strip_unicode(nfc(F.col("sender")))))
    return (
        keyed.groupBy("sender_key")
        .agg(
            F.array_sort(F.collect_list("sender")).alias("variants"),
            F.sum("n").cast("long").alias("n_messages"),
        )
        .filter(F.size("variants") >= 2)
    )


def conversation_sessions(chats: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split the message stream into sessions separated by more than ``gap_minutes`` of silence.

    Works on messages counted per (timestamp, sender), one aggregation of
    the raw rows, and on their distinct timestamps. The previous stamp is found within
    gap-sized time buckets (or is the last stamp of the bucket before), so no
    window spans the whole stream; each stamp's session start is a chunked
    running maximum by day.
    """
    gap = gap_minutes * 60
    per_stamp = chats.groupBy("timestamp", "sender").agg(F.count(F.lit(1)).alias("n"))
    stamps = per_stamp.select("timestamp").distinct().withColumn("_e", epoch_seconds(F.col("timestamp")))
    stamps = stamps.withColumn("_b", F.floor(F.col("_e") / F.lit(gap)))
    w = Window.partitionBy("_b").orderBy("_e")
    with_lag = stamps.withColumn("_prev", F.lag("_e").over(w))
    bucket_last = stamps.groupBy((F.col("_b") + 1).alias("_b")).agg(F.max("_e").alias("_prev_bucket"))
    flagged = with_lag.join(bucket_last, "_b", "left").withColumn(
        "_p", F.coalesce("_prev", "_prev_bucket")
    )
    start = F.when(F.col("_p").isNull() | (F.col("_e") - F.col("_p") > gap), F.col("timestamp"))
    mapped = running_max(
        flagged.select("timestamp", "_e", "_p"), [], "_e", start, "session_start", True, 86400
    ).select("timestamp", "session_start")
    return (
        per_stamp.join(mapped, "timestamp", "inner")
        .groupBy("session_start")
        .agg(
            F.max("timestamp").alias("session_end"),
            F.sum("n").cast("long").alias("n_messages"),
            F.count_distinct("sender").cast("long").alias("n_senders"),
        )
    )


def member_active_streaks(chats: DataFrame) -> DataFrame:
    """Per sender: longest run of consecutive active days, when it began, and active days."""
    days = (
        chats.filter(F.col("sender").isNotNull())
        .select("sender", F.to_date("timestamp").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("sender").orderBy("day")
    runs = (
        days.withColumn("_island", F.date_sub("day", F.row_number().over(w)))
        .groupBy("sender", "_island")
        .agg(F.count(F.lit(1)).cast("long").alias("len"), F.min("day").alias("start"))
    )
    wb = Window.partitionBy("sender").orderBy(F.desc("len"), F.asc("start"))
    wt = Window.partitionBy("sender")
    best = runs.withColumn("_rn", F.row_number().over(wb)).withColumn(
        "n_active_days", F.sum("len").over(wt).cast("long")
    )
    return best.filter(F.col("_rn") == 1).select(
        "sender",
        F.col("len").alias("longest_streak"),
        F.col("start").alias("streak_start"),
        "n_active_days",
    )


def reply_gap(chats: DataFrame) -> DataFrame:
    """Per (date, sender): minutes from the latest earlier message by another member that day.

    Before a sender's first message of the day every message is by someone
    else, so the lookup is the latest distinct stamp of that day strictly
    before it: an as-of lookup over distinct stamps per day.
    """
    msgs = chats.filter(F.col("sender").isNotNull()).select(
        F.to_date("timestamp").alias("date"), "sender", "timestamp"
    )
    first = msgs.groupBy("date", "sender").agg(F.min("timestamp").alias("first_message"))
    events = msgs.select("date", "timestamp").distinct().select(
        "date", "timestamp", F.lit(1).alias("_kind"), F.col("timestamp").alias("_ev")
    )
    probes = first.select("date", F.col("first_message").alias("timestamp")).distinct().select(
        "date", "timestamp", F.lit(0).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("_ev")
    )
    w = (
        Window.partitionBy("date")
        .orderBy("timestamp", "_kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    found = (
        events.unionByName(probes)
        .withColumn("previous_other", F.max("_ev").over(w))
        .filter(F.col("_kind") == 0)
        .select("date", F.col("timestamp").alias("first_message"), "previous_other")
    )
    return first.join(found, ["date", "first_message"], "left").select(
        "date", "sender", "first_message", "previous_other",
        whole_minutes(F.col("previous_other"), F.col("first_message")).cast("long").alias("gap_minutes"),
    )


def animal_type_alltime(fact_chat: DataFrame, dim_hour: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per sender over all working days: busiest part-of-day class, its count, and the total."""
    counts = (
        working_day_classes(fact_chat, dim_hour, dim_date)
        .groupBy("sender", "animal_type")
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
    )
    w = Window.partitionBy("sender").orderBy(F.desc("count"), F.asc("animal_type"))
    wt = Window.partitionBy("sender")
    ranked = counts.withColumn("_rn", F.row_number().over(w)).withColumn(
        "total", F.sum("count").over(wt).cast("long")
    )
    return ranked.filter(F.col("_rn") == 1).select("sender", "animal_type", "count", "total")


def holiday_vs_workday_activity(fact_chat: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per sender: messages on working days, weekends, holidays and outside the calendar."""
    days = F.broadcast(dim_date.select("date_key", "holiday", "day_name"))
    rows = fact_chat.select("date_key", "sender").join(days, "date_key", "left")
    inside = F.col("date_key").isNotNull()
    holiday = inside & F.col("holiday").isNotNull()
    weekend = inside & F.col("holiday").isNull() & F.col("day_name").isin(*WEEKEND)
    working = inside & ~holiday & ~weekend
    return rows.groupBy("sender").agg(
        F.count_if(working).cast("long").alias("n_working"),
        F.count_if(weekend).cast("long").alias("n_weekend"),
        F.count_if(holiday).cast("long").alias("n_holiday"),
        F.count_if(~inside).cast("long").alias("n_outside"),
    )


def member_retention_cohorts(chats: DataFrame, calendar: DataFrame) -> DataFrame:
    """How many members of each monthly cohort are active in their first and later months.

    A member belongs to the month of their first message on a calendar day; other days are
    stray stamps and count for nothing. One row per cohort and month with an active member.
    """
    days = F.broadcast(calendar.select(F.col("date").alias("_day")))
    on_calendar = chats.where("sender IS NOT NULL").join(days, F.to_date("timestamp") == F.col("_day"), "left_semi")
    months = on_calendar.select("sender", F.trunc(F.to_date("timestamp"), "month").alias("month")).distinct()
    first = months.groupBy("sender").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = months.join(first, "sender").groupBy("cohort_month", since).agg(F.count("*").alias("n_active"))
    sizes = F.broadcast(active.where("months_since = 0").select("cohort_month", F.col("n_active").alias("cohort_size")))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "n_active", "cohort_size", (F.col("n_active") / F.col("cohort_size")).alias("retention"))
