"""Explicit schemas for every table that crosses a boundary."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CHATS = StructType(
    [
        StructField("timestamp", TimestampNTZType()),
        StructField("sender", StringType()),
        StructField("message", StringType()),
    ]
)

# A chat message with the time at which a phone delivered it.
MESSAGE_FEED = StructType([StructField("received_at", TimestampNTZType()), *CHATS.fields])

EXPORT_LINES = StructType(
    [
        StructField("source", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

CALENDAR = StructType(
    [
        StructField("date", DateType()),
        StructField("week_day", IntegerType()),
        StructField("day_name", StringType()),
        StructField("month", IntegerType()),
        StructField("month_name", StringType()),
        StructField("year", IntegerType()),
        StructField("holiday", StringType()),
    ]
)

HOLIDAYS = StructType([StructField("date", DateType()), StructField("holiday", StringType())])

TOPICS = StructType([StructField("topic", StringType())])

WORD_FACT = StructType(
    [
        StructField("date_key", DateType()),
        StructField("sender", StringType()),
        StructField("word", StringType()),
        StructField("count", LongType()),
    ]
)

# Input tables by name, as they are stored (one Parquet file or folder each).
TABLES = {
    "chat_messages": CHATS,
    "export_lines": EXPORT_LINES,
    "message_feed": MESSAGE_FEED,
    "landing_calendar": CALENDAR,
    "public_holidays": HOLIDAYS,
    "topic_keywords": TOPICS,
}
