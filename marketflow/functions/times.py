"""Parsing, formatting and arithmetic for timezone-naive timestamps (TIMESTAMP_NTZ).

These functions never use the session time zone, so bar timestamps in a daylight-saving gap are preserved.
"""

import re
from datetime import date, datetime, time

from marketflow.functions.text import string_literal

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"

# Inclusive epoch-millisecond bounds for years 1 to 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def time_literal(value: date | datetime) -> str:
    """Build a TIMESTAMP_NTZ literal. Dates are interpreted as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def in_period(timestamp: str, start: date | datetime, end: date | datetime) -> str:
    """Check `start <= timestamp < end` in a form that supports Parquet predicate pushdown."""
    return (
        f"({timestamp} >= {time_literal(start)} AND {timestamp} < {time_literal(end)})"
    )


def parse_time(text: str) -> str:
    """Strictly parse a `yyyy-MM-dd HH:mm:ss` timestamp, returning null if invalid."""
    return rf"IF({text} RLIKE r'\A{_DATE_PATTERN} {_TIME_PATTERN}\z', try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_time_with_pattern(text: str, pattern: str) -> str:
    """Strictly parse a timestamp with a Spark datetime pattern, returning null if invalid.

    Timestamps with a time zone are converted to UTC. Spark's parser accepts short fractional seconds and matches
    literals case-insensitively, so the text is validated against a regex first.
    """
    regex, has_zone = "", False
    for quoted, letters, letter, literal in re.findall(
        r"'([^']*)'|(([A-Za-z])\3*)|(.)", pattern
    ):
        has_zone |= letter in set("OVXZxz")
        if not letters:
            regex += "".join(
                rf"\x{{{ord(character):x}}}" for character in quoted or literal or "'"
            )
        elif letter in "yDdHKhkmsS" or letters in ("M", "MM"):
            regex += (
                rf"\d{{{len(letters)}}}"
                if len(letters) > 1 or letter == "S"
                else r"\d+"
            )
        else:
            regex += ".+"
    zoned_text, pattern = (
        (text, pattern) if has_zone else (f"concat({text}, ' Z')", f"{pattern} X")
    )
    micros = f"unix_micros(try_to_timestamp({zoned_text}, {string_literal(pattern)}))"
    return rf"IF({text} RLIKE r'\A{regex}\z', {_EPOCH} + INTERVAL '0.000001' SECOND * {micros}, NULL)"


def parse_us_date(text: str) -> str:
    """Strictly parse an `MM/dd/yyyy` date, returning null if invalid."""
    iso_date = (
        f"concat_ws('-', right({text}, 4), left({text}, 2), substring({text}, 4, 2))"
    )
    return rf"IF({text} RLIKE r'\A\d\d/\d\d/(?!0000)\d{{4}}\z', try_cast({iso_date} AS DATE), NULL)"


def format_time(timestamp: str) -> str:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return f"left(CAST({timestamp} AS STRING), 19)"


def epoch_seconds(timestamp: str) -> str:
    """Convert a whole-second timestamp, interpreted as UTC, to epoch seconds."""
    return f"CAST({timestamp} - {_EPOCH} AS BIGINT)"


def epoch_millis(timestamp: str) -> str:
    """Convert a timestamp, interpreted as UTC, to epoch milliseconds, rounding down."""
    return (
        f"CAST(floor(CAST({timestamp} - {_EPOCH} AS DECIMAL(18, 6)) * 1000) AS BIGINT)"
    )


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a UTC timestamp."""
    return f"({_EPOCH} + INTERVAL '0.001' SECOND * ({millis}))"


def utc_time(timestamp: str) -> str:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC with millisecond precision."""
    return from_epoch_millis(f"unix_millis({timestamp})")


def parse_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a UTC timestamp, returning null outside years 1 to 9999."""
    return f"IF({millis} >= {_MIN_EPOCH_MILLIS} AND {millis} <= {_MAX_EPOCH_MILLIS}, {from_epoch_millis(millis)}, NULL)"


def period_start(timestamp: str, minutes: str | int) -> str:
    """Floor a timestamp to the start of its `minutes`-long window. Windows restart at midnight each day."""
    offset_minutes = (
        f"(hour({timestamp}) * 60 + minute({timestamp})) DIV {minutes} * {minutes}"
    )
    return f"(CAST(DATE({timestamp}) AS TIMESTAMP_NTZ) + INTERVAL '1' MINUTE * ({offset_minutes}))"
