"""Warehouse jobs: dimensions, facts, reports and checks over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.functions.time import ntz
from chatmart.operators import dimensions as dims
from chatmart.operators import facts, quality, reports
from chatmart.sources import tables
from chatmart.sources.catalog import publish_view, store_table, work_location


def _dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_date(tables.landing_calendar(spark, tables_dir))


def _fact_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.fact_chat(tables.chats(spark, tables_dir), _dim_date(spark, tables_dir))


def _fact_word_count(spark: SparkSession, tables_dir: str, punctuation: str = "first") -> DataFrame:
    return facts.fact_word_count(tables.chats(spark, tables_dir), _dim_date(spark, tables_dir), punctuation)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Store a warehouse table, replacing it, and return it as stored."""
    return store_table(df, f"warehouse.{name}", work_location(df.sparkSession, "warehouse", name))


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension from the landing calendar, stored as `warehouse.dim_date`."""
    return _stored(_dim_date(spark, tables_dir), "dim_date")


def dim_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic table from the caller's keyword list, stored as `warehouse.dim_listed_topic`."""
    return _stored(dims.dim_topic(spark, tables.topic_keywords(spark, tables_dir)), "dim_listed_topic")


def fact_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message fact: every chat row with date and hour keys, stored as `warehouse.fact_chat`."""
    return _stored(_fact_chat(spark, tables_dir), "fact_chat")


def tokenize_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word occurrences of every message."""
    return facts.tokenize_messages(tables.chats(spark, tables_dir))


def fact_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per calendar day, sender and word, stored as `warehouse.fact_word_count`."""
    return _stored(_fact_word_count(spark, tables_dir), "fact_word_count")


def fact_word_count_all_punct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts with every punctuation character removed from tokens."""
    return _fact_word_count(spark, tables_dir, punctuation="all")


def tag_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days 2020-2026 tagged with the caller's holiday names."""
    days = dims.calendar_days(spark, dims.CALENDAR_START, "2026-12-31")
    return dims.tag_holidays(days, tables.public_holidays(spark, tables_dir)).select(
        "date", "day", "week_day", "day_name", "month", "month_name", "year", "holiday"
    )


def _published(spark: SparkSession, name: str, view_sql: str, **sources: DataFrame) -> DataFrame:
    """Store what a report reads and publish the report as a view over them."""
    names = {}
    for source, df in sources.items():
        names[source] = f"warehouse.{name}_{source}"
        _stored(df, f"{name}_{source}")
    return publish_view(spark, f"warehouse.{name}", view_sql.format(**names))


def _member_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_member_rankings(_fact_chat(spark, tables_dir), _dim_date(spark, tables_dir))


def _topic_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word fact's rows of default topics; tokens are narrowed to them before counting."""
    topics = dims.dim_topic(spark)
    tokens = facts.tokenize_messages(tables.chats(spark, tables_dir))
    topic_tokens = tokens.join(F.broadcast(topics.select(F.col("topic").alias("word"))), "word", "left_semi")
    return facts.word_counts(topic_tokens, _dim_date(spark, tables_dir))


def _topic_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.report_topic_rankings(_topic_word_counts(spark, tables_dir), dims.dim_topic(spark), _dim_date(spark, tables_dir))


def report_member_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily member ranking, published as the view `warehouse.report_member_rankings`."""
    return _published(
        spark, "report_member_rankings", reports.REPORT_MEMBER_RANKINGS,
        fact_chat=_fact_chat(spark, tables_dir).select("date_key", "sender", "timestamp"), dim_date=_dim_date(spark, tables_dir),
    )


def report_topic_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ranking of the default topics, published as `warehouse.report_topic_rankings`."""
    return _published(
        spark, "report_topic_rankings", reports.REPORT_TOPIC_RANKINGS,
        fact_word_count=_topic_word_counts(spark, tables_dir), dim_topic=dims.dim_topic(spark), dim_date=_dim_date(spark, tables_dir),
    )


def report_animal_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest part of each working day per sender, published as `warehouse.report_animal_types`."""
    return _published(
        spark, "report_animal_types", reports.REPORT_ANIMAL_TYPES,
        fact_chat=_fact_chat(spark, tables_dir).select("date_key", "hour_key", "sender"), dim_hour=dims.dim_hour(spark), dim_date=_dim_date(spark, tables_dir),
    )


def daily_top_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five topics per day, newest first, forty rows."""
    return reports.daily_top_topics(_topic_rankings(spark, tables_dir))


def all_time_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per topic over every calendar day."""
    return reports.all_time_topics(_topic_rankings(spark, tables_dir))


def daily_top_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders ranked first per day, oldest first, forty rows."""
    return reports.daily_top_member(_member_rankings(spark, tables_dir))


# Parameters of the checks over the input tables.
STAMP_RANGE = ("2020-01-01 00:00:00", "2026-12-31 23:59:00")


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday dates listed more than once."""
    return quality.check_unique(tables.public_holidays(spark, tables_dir), "date")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages without a sender."""
    return quality.check_not_null(tables.chats(spark, tables_dir), "sender")


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Caller topics that are not among the default topics."""
    return quality.check_accepted_values(tables.topic_keywords(spark, tables_dir), "topic", dims.DEFAULT_TOPICS)


def check_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages stamped outside the calendar years."""
    lo, hi = STAMP_RANGE
    return quality.check_in_range(tables.chats(spark, tables_dir), "timestamp", ntz(lo), ntz(hi))


def check_positive_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-fact rows whose count is below one."""
    return quality.check_positive_integer(_fact_word_count(spark, tables_dir), "count")


def check_not_blank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose text is blank."""
    return quality.check_not_blank(tables.chats(spark, tables_dir), "message")


def input_rules():
    """The six rules over the input tables and the word fact."""
    lo, hi = STAMP_RANGE
    return (
        quality.Rule("public_holidays", "date", "unique"),
        quality.Rule("chat_messages", "sender", "not_null"),
        quality.Rule("topic_keywords", "topic", "accepted_values", values=dims.DEFAULT_TOPICS),
        quality.Rule("chat_messages", "timestamp", "in_range", lo=ntz(lo), hi=ntz(hi)),
        quality.Rule("fact_word_count", "count", "is_positive_integer"),
        quality.Rule("chat_messages", "message", "not_blank"),
    )


def run_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate the six input rules and record the results as `warehouse.input_check_results`."""
    frames = {
        "public_holidays": tables.public_holidays(spark, tables_dir),
        "chat_messages": tables.chats(spark, tables_dir),
        "topic_keywords": tables.topic_keywords(spark, tables_dir),
        "fact_word_count": _fact_word_count(spark, tables_dir),
    }
    return _stored(quality.run_checks(spark, frames, input_rules()), "input_check_results")
