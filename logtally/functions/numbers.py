"""Lenient parsing of inconsistently formatted numbers from log shippers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    when,
)

UNPARSEABLE = -1

_PLAIN_INTEGER_PATTERN = r"^[0-9]{1,18}\z"
_DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_NON_SIGNIFICANT_PATTERN = r"^[ +\-0.]+|[. ]|[eE].*"
_OVERFLOW_DIGITS = 20


def loose_number(text: Column) -> Column:
    """Parse a decimal string as a 64-bit integer, truncating toward zero.

    Accepts a sign, a fractional part, an exponent and surrounding spaces. Returns ``UNPARSEABLE``
    for nulls, malformed strings and values that overflow 64 bits.
    """
    parsed = when(text.rlike(_PLAIN_INTEGER_PATTERN), text.cast("long")).when(
        text.rlike(_DECIMAL_PATTERN), _truncate_decimal(text)
    )
    return coalesce(parsed, lit(UNPARSEABLE))


def _truncate_decimal(text: Column) -> Column:
    """Extract the integer part by truncating or padding digits, avoiding floating-point error."""
    sign = regexp_extract(text, r"^ *(-?)", 1)
    digits = regexp_replace(text, _NON_SIGNIFICANT_PATTERN, "")
    scale = length(regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = regexp_extract(concat(text, lit("e0")), r"[eE]([+-]?[0-9]+)", 1)
    width = length(digits) - scale + exponent.cast("double")
    width = greatest(least(width, lit(_OVERFLOW_DIGITS)), lit(0)).cast("int")
    return concat(sign, lit("0"), rpad(digits, width, "0")).try_cast("long")
