"""Time buckets and their labels.

Within a job, a bucket is identified by its start time in epoch seconds. It is formatted as a
``yyyyMMddHHmm`` label only on output, after aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    concat,
    date_add,
    dayofmonth,
    greatest,
    length,
    lit,
    lpad,
    make_date,
    octet_length,
    pmod,
    when,
)

from logtally.functions.columns import floor_div
from logtally.functions.times import DAY, HOUR, MINUTE, utc_date, utc_midnight

LABEL_OFFSET = 9 * HOUR

_LABEL_DIGITS = 12


def format_label(second: Column, offset: Column | int = LABEL_OFFSET) -> Column:
    """Format epoch seconds as ``yyyyMMddHHmm`` at a UTC offset of ``offset`` seconds."""
    # Avoid date_format, which depends on the session time zone and its DST gaps.
    local_seconds = second + offset
    date = utc_date(local_seconds)
    minute = pmod(floor_div(local_seconds, MINUTE), lit(60))
    numeric_label = F.year(date).cast("long")
    for part in (
        F.month(date),
        dayofmonth(date),
        hour_of_day(local_seconds, 0),
        minute,
    ):
        numeric_label = numeric_label * 100 + part
    digits = numeric_label.cast("string")
    return lpad(digits, greatest(length(digits), lit(_LABEL_DIGITS)), "0")


def parse_label_digits(label: Column) -> Column:
    """Parse a 12-digit label as a long with a zero appended; return null for any other string."""
    # Pad both ends with a digit so the cast rejects the signs and spaces it would otherwise allow.
    padded = concat(lit("0"), label, lit("0"))
    return when(octet_length(label) == _LABEL_DIGITS, padded.try_cast("long"))


def label_to_epoch_seconds(numeric_label: Column, offset: int = LABEL_OFFSET) -> Column:
    """Convert a ``parse_label_digits`` result to epoch seconds, or null for an invalid datetime."""
    year, month, day, hour, minute = (
        (call_function("div", numeric_label, lit(10**exponent)) % 10**width).cast("int")
        for exponent, width in ((9, 4), (7, 2), (5, 2), (3, 2), (1, 2))
    )
    date = date_add(add_months(make_date(year, lit(1), lit(1)), month - 1), day - 1)
    is_valid = (
        (F.month(date) == month)
        & (dayofmonth(date) == day)
        & (hour < 24)
        & (minute < 60)
    )
    return when(is_valid, utc_midnight(date) + hour * HOUR + minute * MINUTE - offset)


def hour_of_day(second: Column, offset: int = LABEL_OFFSET) -> Column:
    """Extract the hour (0-23) from epoch seconds at a UTC offset of ``offset`` seconds."""
    return pmod(floor_div(second + offset, HOUR), lit(24)).cast("int")


@dataclass(frozen=True)
class Grain:
    """A time grain of fixed-width buckets with an inclusive start and an exclusive end.

    Buckets are epoch-aligned at UTC offset ``cut_offset`` and labelled at UTC offset
    ``label_offset``, both in seconds.
    """

    name: str
    seconds: int
    cut_offset: int = 0
    label_offset: int = LABEL_OFFSET

    def __post_init__(self) -> None:
        if self.seconds < 1:
            raise ValueError(
                f"a bucket is at least one second wide, not {self.seconds}"
            )

    @classmethod
    def of_width(cls, seconds: int) -> Grain:
        """Create an epoch-aligned grain with the given bucket width."""
        return cls(f"{seconds}s", seconds)

    def start(self, second: Column | str) -> Column:
        """Truncate epoch seconds to the start of the containing bucket."""
        second = col(second) if isinstance(second, str) else second
        local_seconds = second + self.cut_offset if self.cut_offset else second
        return second - pmod(local_seconds, lit(self.seconds))

    def label(self, bucket_start: Column | str) -> Column:
        """Format the label of the bucket that starts at ``bucket_start``."""
        if isinstance(bucket_start, str):
            return _format_column_label(bucket_start, self.label_offset)
        return format_label(bucket_start, self.label_offset)

    def clock(self, second: Column | str) -> Column:
        """Return the start of the containing bucket, shifted to the label's local time.

        This lets buckets of different grains share a column and be labelled with a zero offset.
        """
        return self.start(second) + self.label_offset

    def is_made_of(self, finer_grain: Grain) -> bool:
        """Return whether buckets of ``finer_grain`` roll up exactly into this grain."""
        offset_diff = self.cut_offset - finer_grain.cut_offset
        return (
            self.seconds % finer_grain.seconds == 0
            and offset_diff % finer_grain.seconds == 0
        )


@cache
def _format_column_label(name: str, offset: int) -> Column:
    return format_label(col(name), offset)


def daily_grain(offset: int, name: str = "1d") -> Grain:
    """Create a daily grain starting at midnight at UTC ``offset``, labelled ``yyyyMMdd0000``."""
    return Grain(name, DAY, cut_offset=offset, label_offset=offset)


ONE_MINUTE = Grain("1m", MINUTE)
FIVE_MINUTES = Grain("5m", 5 * MINUTE)
ONE_HOUR = Grain("1h", HOUR)
UTC_DAY = daily_grain(0)
LOCAL_DAY = daily_grain(LABEL_OFFSET)

DAY_BOUNDARIES = {"utc": UTC_DAY, "local": LOCAL_DAY}
PUBLISHED_GRAINS = (FIVE_MINUTES, ONE_HOUR, UTC_DAY)
ALL_GRAINS = (ONE_MINUTE, *PUBLISHED_GRAINS)
