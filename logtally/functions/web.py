"""Column helpers for IP addresses, hostnames, URL paths and HTTP status codes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    floor,
    regexp_replace,
    shiftleft,
    shiftright,
    split,
    substring_index,
    translate,
    trim,
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"
_OCTET_SHIFTS = (24, 16, 8, 0)


def is_ipv4(text: Column) -> Column:
    """Check whether ``text`` is exactly a dotted-decimal IPv4 address with no leading zeros."""
    return text.rlike(rf"^{IPV4}\z")


def ipv4_number(ip: Column) -> Column:
    """Convert a valid dotted-decimal IPv4 address to its unsigned 32-bit value."""
    octets = split(ip, r"\.").cast("array<long>")
    return sum(
        shiftleft(octets[index], shift) for index, shift in enumerate(_OCTET_SHIFTS)
    )


def ipv4_text(number: Column) -> Column:
    """Format a 32-bit integer as a dotted-decimal IPv4 address."""
    octets = (shiftright(number, shift).bitwiseAND(255) for shift in _OCTET_SHIFTS)
    return concat_ws(".", *(octet.cast("string") for octet in octets))


def canonical_host(hostname: Column) -> Column:
    """Normalize a hostname: trim spaces, lowercase ASCII, and strip any port and trailing dot."""
    lowercased = translate(
        trim(hostname), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_replace(regexp_replace(lowercased, r":[0-9]+\z", ""), r"\.\z", "")


def strip_query_string(url_path: Column | str) -> Column:
    """Remove the query string from a request path."""
    return substring_index(url_path, "?", 1)


def status_class(status_code: Column) -> Column:
    """Return the leading digit of a three-digit HTTP status code, such as 4 for 404."""
    return floor(status_code / 100).cast("int")


def is_server_error(status_code: Column) -> Column:
    """Check whether an HTTP status code is a server error (5xx)."""
    return status_code.between(500, 599)
