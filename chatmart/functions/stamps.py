"""Export header formats and the conversion of their stamps to timestamps.

A header line is a stamp, then ' - ', then an optional sender ending in a
colon, then the text. Each format pairs a header pattern with the way its
captured fields become a wall-clock minute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ExportFormat:
    """A header format: name, anchored pattern and the meaning of its groups.

    ``groups`` maps 'day', 'month', 'year', 'hour', 'minute' and optionally
    'ampm' to capture-group numbers of ``pattern``.
    """

    name: str
    pattern: str
    groups: dict
    two_digit_year: bool = False
    twelve_hour: bool = False


# Day first, four-digit year, two-digit fields: 31/01/2024, 18:05
DMY_24H = ExportFormat(
    name="dmy_24h",
    pattern="^([0-9]{2})/([0-9]{2})/([0-9]{4}), ([0-9]{2}):([0-9]{2}) - ",
    groups={"day": 1, "month": 2, "year": 3, "hour": 4, "minute": 5},
)

# Month first, two-digit year, U+202F before upper-case AM/PM: 1/31/24, 6:05 PM
MDY_12H = ExportFormat(
    name="mdy_12h",
    pattern="^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}), ([0-9]{1,2}):([0-9]{2})\\u202F(AM|PM) - ",
    groups={"month": 1, "day": 2, "year": 3, "hour": 4, "minute": 5, "ampm": 6},
    two_digit_year=True,
    twelve_hour=True,
)

# Formats are tried in this order; the first match wins.
DEFAULT_FORMATS = (DMY_24H, MDY_12H)

# Two-digit years from 69 on mean 19xx; below that 20xx.
YEAR_PIVOT = 69


def _field(line: Column, fmt: ExportFormat, name: str) -> Column:
    return F.regexp_extract(line, fmt.pattern, fmt.groups[name])


def format_of(line: Column, formats=DEFAULT_FORMATS) -> Column:
    """Name of the first format whose header pattern matches, else NULL."""
    out = F.lit(None).cast("string")
    for fmt in reversed(formats):
        out = F.when(line.rlike(fmt.pattern), F.lit(fmt.name)).otherwise(out)
    return out


def stamp_timestamp(line: Column, fmt: ExportFormat) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a header line in ``fmt``; NULL if impossible."""
    def num(name: str) -> Column:
        return _field(line, fmt, name).try_cast("int")

    year = num("year")
    if fmt.two_digit_year:
        year = F.when(year >= YEAR_PIVOT, year + 1900).otherwise(year + 2000)
    hour = num("hour")
    if fmt.twelve_hour:
        pm = _field(line, fmt, "ampm") == F.lit("PM")
        hour = F.when(
            hour.between(1, 12),
            F.when(pm, hour % 12 + 12).otherwise(hour % 12),
        )
    minute = num("minute")
    minute = F.when(minute.between(0, 59), minute)
    return F.try_make_timestamp_ntz(
        year, num("month"), num("day"), hour, minute, F.lit(0)
    )


def header_timestamp(line: Column, fmt_name: Column, formats=DEFAULT_FORMATS) -> Column:
    """Timestamp of a header line, read by the format it was tagged with."""
    out = F.lit(None).cast("timestamp_ntz")
    for fmt in reversed(formats):
        out = F.when(fmt_name == F.lit(fmt.name), stamp_timestamp(line, fmt)).otherwise(out)
    return out
