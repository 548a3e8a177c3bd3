"""Daily member, topic and part-of-day reports, and the queries over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmart.operators.dimensions import WEEKEND


# The reports are Spark SQL over named tables: views read the tables' current
# content, and the functions below run the same text over DataFrames. The
# calendar has one row per day, so it is safe to broadcast.

# A day's ranks come from how many senders reached each number of messages,
# so no task has to order all senders of a day.
REPORT_MEMBER_RANKINGS = """
WITH activity AS (
  SELECT date_key, sender, min(timestamp) AS active_from, max(timestamp) AS active_to,
         count(1) AS total_messages
  FROM {fact_chat} GROUP BY date_key, sender
), totals AS (
  SELECT date_key, total_messages, count(1) AS senders FROM activity GROUP BY date_key, total_messages
), ranks AS (
  SELECT date_key, total_messages,
         1 + coalesce(sum(senders) OVER (PARTITION BY date_key ORDER BY total_messages DESC
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rank
  FROM totals
)
SELECT /*+ BROADCAST(d) */ a.date_key AS date, d.day_name AS day, d.month_name AS month, d.year,
       d.holiday IS NOT NULL AS is_holiday, d.holiday AS holiday_name, a.sender,
       a.active_from, a.active_to, a.total_messages, CAST(r.rank AS BIGINT) AS rank
FROM activity a
JOIN ranks r ON a.date_key <=> r.date_key AND a.total_messages = r.total_messages
LEFT JOIN {dim_date} d ON a.date_key = d.date_key
"""

# A day has at most one row per topic, so a window ranks it.
REPORT_TOPIC_RANKINGS = """
SELECT /*+ BROADCAST(d) */ m.date_key AS date, d.day_name AS day, d.month_name AS month, d.year, m.topic,
       m.total_mentions,
       CAST(rank() OVER (PARTITION BY m.date_key ORDER BY m.total_mentions DESC) AS BIGINT) AS rank
FROM (SELECT /*+ BROADCAST(t) */ w.date_key, t.topic, CAST(sum(w.count) AS BIGINT) AS total_mentions
      FROM {fact_word_count} w JOIN {dim_topic} t ON w.word = t.topic
      WHERE w.date_key IS NOT NULL
      GROUP BY w.date_key, t.topic) m
JOIN {dim_date} d ON m.date_key = d.date_key
"""

# The smallest (-messages, class) of a day and sender is the class with most
# messages, ties going to the first name.
REPORT_ANIMAL_TYPES = """
WITH by_hour AS (
  SELECT date_key, hour_key, sender, count(1) AS messages FROM {fact_chat} GROUP BY date_key, hour_key, sender
), by_class AS (
  SELECT /*+ BROADCAST(d), BROADCAST(h) */ c.date_key, c.sender, h.animal_type, sum(c.messages) AS messages
  FROM by_hour c
  JOIN {dim_date} d ON c.date_key = d.date_key AND d.holiday IS NULL AND d.day_name NOT IN ('Saturday', 'Sunday')
  LEFT JOIN {dim_hour} h ON c.hour_key = h.hour_key
  GROUP BY c.date_key, c.sender, h.animal_type
), favourite AS (
  SELECT date_key, sender, min(named_struct('less', -messages, 'animal_type', animal_type)) AS best
  FROM by_class GROUP BY date_key, sender
)
SELECT date_key AS date, best.animal_type, sender, -best.less AS count, CAST(1 AS BIGINT) AS rank
FROM favourite ORDER BY date DESC
"""


def report_member_rankings(fact_chat: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per day and sender: first and last activity, messages, holiday flag and rank.

    Messages outside the calendar form one NULL day. Rank is 1 + the number of
    senders that day with more messages (ties share a rank and leave a gap).
    """
    return fact_chat.sparkSession.sql(REPORT_MEMBER_RANKINGS, fact_chat=fact_chat, dim_date=dim_date)


def report_topic_rankings(fact_word_count: DataFrame, dim_topic: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per calendar day and topic: mentions over all senders and the topic's rank that day."""
    return fact_word_count.sparkSession.sql(
        REPORT_TOPIC_RANKINGS, fact_word_count=fact_word_count, dim_topic=dim_topic, dim_date=dim_date
    )


def working_days(dim_date: DataFrame) -> DataFrame:
    """Calendar days that are neither holidays nor weekend days."""
    return dim_date.filter(
        F.col("holiday").isNull() & ~F.col("day_name").isin(*WEEKEND)
    ).select("date_key")


def working_day_classes(fact_chat: DataFrame, dim_hour: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Messages on working days with their part-of-day class."""
    kept = fact_chat.join(F.broadcast(working_days(dim_date)), "date_key", "inner")
    return kept.join(F.broadcast(dim_hour), "hour_key", "left")


def report_animal_types(fact_chat: DataFrame, dim_hour: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per working day and sender: the part-of-day class with most messages and its count.

    Ties go to the class name first in code-point order; rank is always 1.
    Newest day first.
    """
    return fact_chat.sparkSession.sql(REPORT_ANIMAL_TYPES, fact_chat=fact_chat, dim_hour=dim_hour, dim_date=dim_date)


def daily_top_topics(topic_rankings: DataFrame, k: int = 5, limit: int = 40) -> DataFrame:
    """Topic ranking rows ranked k or better, newest day first, then rank and topic."""
    return (
        topic_rankings.filter(F.col("rank") <= k)
        .orderBy(F.desc("date"), F.asc("rank"), F.asc("topic"))
        .limit(limit)
    )


def all_time_topics(topic_rankings: DataFrame) -> DataFrame:
    """Total mentions per topic over all days, largest first."""
    return (
        topic_rankings.groupBy("topic")
        .agg(F.sum("total_mentions").cast("long").alias("total_mentions"))
        .orderBy(F.desc("total_mentions"), F.asc("topic"))
    )


def daily_top_member(member_rankings: DataFrame, limit: int = 40) -> DataFrame:
    """Every sender ranked first on a day, oldest day first (NULL day last)."""
    return (
        member_rankings.filter(F.col("rank") == 1)
        .select("date", "rank", "sender", "total_messages")
        .orderBy(F.asc_nulls_last("date"), F.asc("rank"), F.asc_nulls_last("sender"))
        .limit(limit)
    )
