"""Activity, topic and approximate analysis jobs over the chats table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatmart.operators import activity, approximate, bursts, clustering, graph, questions, sharing, similarity, topics
from chatmart.operators import dimensions as dims
from chatmart.operators.facts import fact_chat as build_fact_chat
from chatmart.operators.facts import tokenize_messages
from chatmart.sources import tables
from chatmart.sources.catalog import ensure_checkpoint_dir


def _chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.chats(spark, tables_dir)


def _dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dims.dim_date(tables.landing_calendar(spark, tables_dir))


def _fact_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_fact_chat(_chats(spark, tables_dir), _dim_date(spark, tables_dir))


def daily_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_activity_summary(_chats(spark, tables_dir))


def member_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.member_activity_profile(_chats(spark, tables_dir))


def hour_weekday_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hour_weekday_heatmap(_chats(spark, tables_dir))


def daily_hour_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_hour_class_counts(_fact_chat(spark, tables_dir), dims.dim_hour(spark))


def member_rankings_alltime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.member_rankings_alltime(_chats(spark, tables_dir))


def monthly_member_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_member_rankings(_chats(spark, tables_dir))


def new_members_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_members_monthly(_chats(spark, tables_dir))


def message_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.message_length_stats(_chats(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.duplicate_messages(_chats(spark, tables_dir))


def out_of_calendar_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.out_of_calendar_summary(
        _chats(spark, tables_dir), tables.landing_calendar(spark, tables_dir)
    )


def sender_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.sender_name_variants(_chats(spark, tables_dir))


def conversation_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.conversation_sessions(_chats(spark, tables_dir))


def member_active_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.member_active_streaks(_chats(spark, tables_dir))


def reply_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.reply_gap(_chats(spark, tables_dir))


def animal_type_alltime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.animal_type_alltime(
        _fact_chat(spark, tables_dir), dims.dim_hour(spark), _dim_date(spark, tables_dir)
    )


def holiday_vs_workday_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.holiday_vs_workday_activity(_fact_chat(spark, tables_dir), _dim_date(spark, tables_dir))


def topic_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.topic_trend_weekly(tokenize_messages(_chats(spark, tables_dir)), dims.dim_topic(spark))


def member_topic_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.member_topic_affinity(tokenize_messages(_chats(spark, tables_dir)), dims.dim_topic(spark))


def member_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.member_top_words(tokenize_messages(_chats(spark, tables_dir)))


def daily_keywords_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.daily_keywords_tfidf(tokenize_messages(_chats(spark, tables_dir)))


def topic_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.topic_cooccurrence(_chats(spark, tables_dir))


def approx_distinct_senders_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_distinct_senders_daily(_chats(spark, tables_dir))


def approx_message_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_message_length_quantiles(_chats(spark, tables_dir))


def approx_heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.heavy_hitter_words(tokenize_messages(_chats(spark, tables_dir)))


def near_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct texts whose word sets overlap heavily (Jaccard >= 0.7)."""
    return similarity.near_duplicate_messages(_chats(spark, tables_dir))


def member_hour_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members clustered by hour-of-day activity profile with k-means."""
    return clustering.member_hour_profile_clusters(_chats(spark, tables_dir))


def reply_graph_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members scored by PageRank over who replies to whom."""
    ensure_checkpoint_dir(spark)
    return graph.reply_graph_influence(_chats(spark, tables_dir))


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions that no other member followed up within thirty minutes."""
    return questions.unanswered_questions(_chats(spark, tables_dir))


def member_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohorts of members and how many of them stay active."""
    return activity.member_retention_cohorts(_chats(spark, tables_dir), tables.landing_calendar(spark, tables_dir))


def shared_links_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links that members share."""
    return sharing.shared_links(_chats(spark, tables_dir))


def topic_experts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who answers the questions on each topic."""
    return questions.topic_experts(_chats(spark, tables_dir), dims.dim_topic(spark))


def topic_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a topic was mentioned about twice as often as usual."""
    chats = _chats(spark, tables_dir)
    return bursts.topic_bursts(tokenize_messages(chats), dims.dim_topic(spark), chats, tables.landing_calendar(spark, tables_dir))
