"""Avro's zigzag variable-length integers, from built-in expressions.

Most varints are a single byte, so each function has a short cut for those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    decode,
    lit,
    regexp_substr,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    substring,
    when,
)

LONG_BYTES = 10
INT_BYTES = 5

# The tenth byte has room for one bit only.
_VARINT = r"^(?:[\x80-\xff]{0,8}[\x00-\x7f]|[\x80-\xff]{9}[\x00\x01])"
_ALL_BYTES = bytes(range(256))


def encode_zigzag(number: Column) -> Column:
    """A signed number as an unsigned one that is small if it is near zero on either side."""
    number = number.cast("long")
    return shiftleft(number, 1).bitwiseXOR(shiftright(number, 63))


def encode_varint(unsigned: Column, max_bytes: int) -> Column:
    """The shortest varint of a result of ``zigzag``, as binary."""

    def byte(rest: Column, count: Column | int) -> Column:
        more = when(shiftrightunsigned(rest, 7) != 0, 128).otherwise(0)
        return substring(
            lit(_ALL_BYTES), rest.bitwiseAND(127).cast("int") + more + 1, count
        )

    first = byte(unsigned, 1)
    rests = (shiftrightunsigned(unsigned, 7 * index) for index in range(1, max_bytes))
    others = (byte(rest, (rest != 0).cast("int")) for rest in rests)
    return when(unsigned.between(0, 127), first).otherwise(concat(first, *others))


def extract_leading_varint(data: Column) -> Column:
    """The varint that binary ``data`` starts with, one character per byte; null if it has none."""
    first = substring(data, 1, 1)
    head = decode(substring(data, 1, LONG_BYTES), "ISO-8859-1")
    return when(first >= lit(b"\x80"), regexp_substr(head, lit(_VARINT))).when(
        first != lit(b""), first.cast("string")
    )


def decode_varint(varint: Column) -> Column:
    """The signed number in a result of ``leading_varint``."""
    first = F.ascii(varint)
    groups = (
        shiftleft(
            F.ascii(varint.substr(index + 1, 1)).bitwiseAND(127).cast("long"), 7 * index
        )
        for index in range(LONG_BYTES)
    )
    joined = reduce(lambda low, high: low.bitwiseOR(high), groups)
    unsigned = when(first < 128, first).otherwise(joined)
    return shiftrightunsigned(unsigned, 1).bitwiseXOR(-first.bitwiseAND(1))
