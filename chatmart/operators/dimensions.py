"""Calendar, date, hour and topic dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatmart.functions.text import strip_unicode

# The 28 default technical topics whose mentions are counted.
DEFAULT_TOPICS = (
    "api", "c#", "css", "dart", "django", "elixir", "fastapi", "flask",
    "flutter", "golang", "graphql", "grpc", "html", "ictam", "java",
    "javascript", "laravel", "phoenix", "php", "python", "rails", "react",
    "rest", "ruby", "rust", "typescript", "vue", "zig",
)

# Part-of-day classes: inclusive hour ranges and their names; every other
# hour (20 to 23 and 0 to 4) is the default class.
HOUR_CLASSES = (
    (5, 8, "Early bird"),
    (9, 10, "Slacker"),
    (11, 12, "Anti-social"),
    (13, 16, "Slacker"),
    (17, 19, "Loner"),
)
DEFAULT_HOUR_CLASS = "Nocturnal bird"
HOUR_CLASS_NAMES = ("Early bird", "Slacker", "Anti-social", "Loner", "Nocturnal bird")

DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
WEEKEND = ("Saturday", "Sunday")

CALENDAR_START = "2020-01-01"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def calendar_days(spark: SparkSession, start=CALENDAR_START, end=None) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included; end defaults to today).

    Columns: date, day (day of month), week_day (Monday = 0), day_name,
    month, month_name, year. Start after end is an error.
    """
    first = _as_date(start)
    last = _as_date(end) if end is not None else dt.date.today()
    if first > last:
        raise ValueError(f"calendar start {first} is after end {last}")
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
        ).alias("date")
    )
    d = F.col("date")
    return days.select(
        d,
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("week_day"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).alias("year"),
    )


def holiday_names(holidays: DataFrame) -> DataFrame:
    """One row per date: the distinct non-NULL names, sorted by code point, joined by '; '."""
    return (
        holidays.filter(F.col("holiday").isNotNull() & F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.array_join(F.array_sort(F.collect_set("holiday")), "; ").alias("holiday"))
    )


def tag_holidays(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add each day's holiday names (or NULL), keeping one row per calendar day.

    The holiday list is collapsed to one row per date before the join, so a
    date listed twice cannot duplicate a calendar day.
    """
    return calendar.join(holiday_names(holidays), "date", "left")


def landing_calendar(spark: SparkSession, holidays: DataFrame, start=CALENDAR_START, end=None) -> DataFrame:
    """The landing calendar: calendar days without the day of month, tagged with holidays."""
    days = calendar_days(spark, start, end)
    return tag_holidays(days, holidays).select(
        "date", "week_day", "day_name", "month", "month_name", "year", "holiday"
    )


def dim_date(calendar: DataFrame) -> DataFrame:
    """Date dimension: the landing calendar keyed by date, weekday shifted to 1..7."""
    return calendar.select(
        F.col("date").cast("date").alias("date_key"),
        (F.col("week_day") + 1).cast("int").alias("week_day"),
        F.col("day_name").cast("string").alias("day_name"),
        F.col("month").cast("int").alias("month"),
        F.col("month_name").cast("string").alias("month_name"),
        F.col("year").cast("int").alias("year"),
        F.col("holiday").cast("string").alias("holiday"),
    )


def hour_class(hour, classes=HOUR_CLASSES, default: str = DEFAULT_HOUR_CLASS) -> F.Column:
    """Part-of-day class of an hour 0..23: the first (lo, hi, name) range holding it, else ``default``."""
    out = F.lit(default)
    for lo, hi, name in reversed(classes):
        out = F.when(hour.between(lo, hi), F.lit(name)).otherwise(out)
    return out


def dim_hour(spark: SparkSession, classes=HOUR_CLASSES, default: str = DEFAULT_HOUR_CLASS) -> DataFrame:
    """Hour dimension: 24 rows, hour_key 0..23 with its part-of-day class."""
    return spark.range(24).select(
        F.col("id").alias("hour_key"), hour_class(F.col("id"), classes, default).alias("animal_type")
    )


def default_topics(spark: SparkSession, topics=DEFAULT_TOPICS) -> DataFrame:
    """The fixed topic list as a one-column DataFrame."""
    return spark.range(1).select(
        F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic")
    )


def dim_topic(spark: SparkSession, keywords: DataFrame | None = None) -> DataFrame:
    """Topic dimension from a caller list (or the 28 defaults).

    Keywords are stripped of Unicode white space and lower-cased; empty
    results are dropped and copies merged. topic_key is the MD5 of the topic,
    stable across runs.
    """
    if keywords is None:
        keywords = default_topics(spark)
    topics = (
        keywords.select(F.lower(strip_unicode(F.col("topic"))).alias("topic"))
        .filter(F.col("topic").isNotNull() & (F.col("topic") != ""))
        .distinct()
    )
    return topics.select(F.md5("topic").alias("topic_key"), "topic")
