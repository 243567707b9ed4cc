"""Strict parsers that convert log timestamp strings to epoch seconds.

Each parser returns null for invalid input, drops fractional seconds, and is independent of the
session time zone and locale.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    find_in_set,
    lit,
    overlay,
    replace,
    substring_index,
    try_to_timestamp,
    unix_date,
    unix_seconds,
    when,
)

from logtally.functions.columns import floor_div

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_MILLI = 1000
MICROS_PER_SECOND = 1_000_000

TimeFormat = Callable[[Column], Column]

_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_PATTERN = (
    rf"^\d{{4}}-\d\d-\d\d[Tt]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d{{1,9}})?)?"
    r"(?:[Zz]|[+-](?:(?:0\d|1[0-7])(?::[0-5]\d){0,2}|18(?::00){0,2}))\z"
)
_COMMON_LOG_PATTERN = (
    rf"^\d\d/(?:{'|'.join(_MONTHS)})/\d{{4}}:{_HOUR_MINUTE_PATTERN}:[0-5]\d "
    r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\z"
)
_EPOCH_PATTERN = r"^\d{1,10}(?:\.\d+)?\z"

_NON_LEAP_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
# Matches a subset of the strings ``iso_time`` accepts that can be validated without calendar logic.
VALID_ISO_TIME_PATTERN = (
    rf"[1-9]\d{{3}}-(?:{_NON_LEAP_MONTH_DAY_PATTERN})T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,9}})?"
    r"(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)"
)


def iso_time(text: Column) -> Column:
    """Parse ISO-8601 with a required UTC offset of at most 18 hours. Seconds are optional."""
    has_seconds = text.substr(17, 1) == ":"
    normalized = when(has_seconds, text).otherwise(overlay(text, lit(":00"), 17, 0))
    for letter in "tz":
        normalized = replace(normalized, lit(letter), lit(letter.upper()))
    return when(text.rlike(_ISO_PATTERN), _parse_offset_timestamp(normalized))


def common_log_time(text: Column) -> Column:
    """Parse a Common Log Format timestamp, such as ``14/Feb/2025:10:00:00 +0900``."""
    month = find_in_set(text.substr(4, 3), lit(",".join(_MONTHS))).cast("string")
    date_str = concat_ws("-", text.substr(8, 4), month, text.substr(1, 2))
    normalized = concat(date_str, lit("T"), text.substr(13, 8), text.substr(22, 5))
    return when(text.rlike(_COMMON_LOG_PATTERN), _parse_offset_timestamp(normalized))


def epoch_time(text: Column) -> Column:
    """Parse epoch seconds with one to ten digits and an optional fractional part."""
    return when(text.rlike(_EPOCH_PATTERN), substring_index(text, ".", 1).cast("long"))


def make_time_format(pattern: str, offset: str | None = None) -> TimeFormat:
    """Create a timestamp parser for a Spark datetime ``pattern``.

    Pass ``offset`` (such as ``"+09:00"``) if the input does not include a UTC offset.
    """
    if offset is None and not re.search("[XxZOVz]", re.sub("'[^']*'", "", pattern)):
        raise ValueError(
            f"{pattern!r} needs an offset, or it would follow the session's time zone"
        )

    def parse(text: Column) -> Column:
        if offset is None:
            return unix_seconds(try_to_timestamp(text, lit(pattern)))
        text_with_offset = concat(text, lit(f" {offset}"))
        return unix_seconds(try_to_timestamp(text_with_offset, lit(f"{pattern} XXX")))

    return parse


def parse_time(text: Column, formats: Sequence[TimeFormat]) -> Column:
    """Parse ``text`` to epoch seconds using the first matching format."""
    if not formats:
        raise ValueError("at least one time format is needed")
    return coalesce(*(parse(text) for parse in formats))


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor_div(epoch_seconds, DAY).cast("int"))


def arrival_date() -> Column:
    """Return the UTC date of the ``arrived_at`` column."""
    return utc_date(unix_seconds("arrived_at")).alias("arrival_date")


def utc_midnight(date_col: Column) -> Column:
    """Convert a date to epoch seconds at midnight UTC."""
    return unix_date(date_col).cast("long") * DAY


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are rejected as ambiguous."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt.isoformat()} needs an offset, such as Z")
    return (dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def to_epoch_seconds(dt: datetime | date) -> int:
    """Convert a datetime or date to epoch seconds, treating a date as midnight UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time(), UTC)
    return to_epoch_micros(dt) // MICROS_PER_SECOND


def _parse_offset_timestamp(text_with_offset: Column) -> Column:
    return unix_seconds(text_with_offset.try_cast("timestamp"))
