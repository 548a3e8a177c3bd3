"""CSV landing files for chats and the calendar.

Files are UTF-8 CSV with a header line. NULL becomes an empty field; fields
holding the delimiter, a double quote or a line break are quoted with inner
quotes doubled; spaces are kept as they are. Reading uses the same rules and
an explicit schema, so a written table reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatmart import schemas

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
}

CALENDAR_COLUMNS = ["date", "week_day", "day_name", "month", "month_name", "year", "holiday"]


def write_chats_csv(chats: DataFrame, path: str) -> None:
    """Write chats (timestamp, sender, message) as a CSV folder at ``path``, replacing it."""
    chats.select("timestamp", "sender", "message").write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_chats_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a chats CSV folder with the chats schema."""
    return spark.read.schema(schemas.CHATS).options(**READ_OPTIONS).csv(path)


def write_calendar_csv(calendar: DataFrame, path: str) -> None:
    """Write the seven calendar columns as a CSV folder at ``path``, replacing it."""
    calendar.select(*CALENDAR_COLUMNS).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a calendar CSV folder with the calendar schema."""
    return spark.read.schema(schemas.CALENDAR).options(**READ_OPTIONS).csv(path)
