"""Validate log records and split them into valid events and rejected records.

The checks are projections and filters, so they work in both batch and streaming queries. Bad
input never raises an error: an invalid record gets an ``error_code`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from logtally.functions.columns import ProjectionSteps, evaluate_once, apply_projections
from logtally.functions.numbers import loose_number
from logtally.functions.payloads import (
    parse_json_with_sentinel,
    is_simple_object,
    extract_valid_object,
)
from logtally.functions.times import (
    VALID_ISO_TIME_PATTERN,
    TimeFormat,
    common_log_time,
    epoch_time,
    iso_time,
    parse_time,
)
from logtally.functions.web import IPV4, is_ipv4

MESSAGE_SCHEMA = (
    "message_id long, shard int, arrived_at timestamp, msg_key string, payload string"
)
MESSAGE_COLUMNS = ("message_id", "shard", "arrived_at", "msg_key", "payload")
LOG_FIELDS = (
    "ip",
    "timestamp",
    "method",
    "path",
    "status",
    "bytes",
    "user_agent",
    "host",
)

# Fields checked for presence before any value is validated, in error-reporting order.
REQUIRED_FIELDS = ("ip", "bytes", "method", "path", "status", "timestamp", "user_agent")

# Error codes, branch names and limits that downstream consumers rely on.
MALFORMED = "MALFORMED"
MISSING_FIELD = "JSON_E_0001"
INVALID_VALUE = "JSON_E_0002"
SUCCESS_BRANCH = "SUCCESS_BRANCH"
FAILED_BRANCH = "FAILED_BRANCH"
MAX_STATUS = 999
MAX_BYTES = 2147483647

EVENT_SCHEMA = (
    "event_time timestamp, hostname string, httpcode int, bytes long, "
    "ip string, method string, path string, user_agent string"
)
REASON_SCHEMA = "error_code string, error_field string, error_value string"

TEXT_TIME_FORMATS = (iso_time, common_log_time, epoch_time)

# Maps log fields to their column names in the flat tables, where the names differ.
_TEXT_COLUMNS = {"timestamp": "time_text", "method": "http_method", "path": "url_path"}
_ARCHIVE_COLUMNS = {**_TEXT_COLUMNS, "timestamp": "event_time"}


def missing_fields(fields: Column) -> Column:
    """Return the comma-separated required fields that are null in the string struct ``fields``."""
    return concat_ws(
        ",", *(when(fields[name].isNull(), name) for name in REQUIRED_FIELDS)
    )


def has_valid_ip(fields: Column) -> Column:
    """Return whether the string struct ``fields`` has a canonical IPv4 address."""
    return coalesce(is_ipv4(fields["ip"]), lit(False))


def has_valid_status(fields: Column) -> Column:
    """Return whether ``status`` in the string struct ``fields`` parses to a number in range."""
    return _status_in_range(loose_number(fields["status"]))


def has_valid_bytes(fields: Column) -> Column:
    """Return whether ``bytes`` in the string struct ``fields`` parses to a number in range."""
    return _bytes_in_range(loose_number(fields["bytes"]))


def as_httpcode(number: Column) -> Column:
    """Cast a number to a status code, or null if it is out of range."""
    return when(_status_in_range(number), number.cast("int"))


def is_valid() -> Column:
    """Return whether a validated record passed every check."""
    return col("error_code").isNull()


def branch() -> Column:
    """Return the name of the branch that a validated record is routed to."""
    return when(is_valid(), SUCCESS_BRANCH).otherwise(FAILED_BRANCH)


def text_fields() -> Column:
    """Return the log fields of a delimited log line as a struct."""
    return _fields_from(_TEXT_COLUMNS)


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Parse ``payload`` into the string struct ``fields``, which is null for malformed payloads."""
    return apply_projections(messages, _parsing_steps())


def check_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate the JSON ``payload`` of each message; see ``check_fields``."""
    return check_fields(parse_payloads(messages))


def check_text_lines(lines: DataFrame) -> DataFrame:
    """Validate delimited log lines, accepting any of the three server timestamp formats."""
    return check_fields(lines.withColumn("fields", text_fields()), TEXT_TIME_FORMATS)


def check_file_records(records: DataFrame) -> DataFrame:
    """Validate like ``check_text_lines``, but mark records with ``damaged_text`` as malformed."""
    fields = when(col("damaged_text").isNull(), text_fields())
    validated = check_fields(records.withColumn("fields", fields), TEXT_TIME_FORMATS)
    return validated.withColumn("error_value", coalesce("damaged_text", "error_value"))


def check_fields(
    records: DataFrame, formats: Sequence[TimeFormat] = (iso_time,)
) -> DataFrame:
    """Coerce and validate the string struct ``fields``.

    Adds the typed ``second``, ``hostname``, ``httpcode`` and ``bytes``, which are meaningful only
    for valid records, and reports the first failed check in ``error_code`` and ``error_field``.
    If a value is present but invalid, ``error_value`` holds the value as read.
    """
    return apply_projections(
        records, [*_coercion_steps(tuple(formats)), *_validation_steps()]
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Validate rows of the typed archive, adding the same columns as ``check_fields``."""
    typed = requests.withColumns(
        {
            "fields": _fields_from(_ARCHIVE_COLUMNS),
            "second": unix_seconds("event_time"),
            "httpcode": col("status"),
        }
    )
    return apply_projections(typed, _validation_steps())


def valid_events(messages: DataFrame) -> DataFrame:
    """Return the valid messages, with the typed columns added by ``check_fields``."""
    return check_messages(messages).filter(is_valid())


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the invalid messages, with the columns added by ``check_fields``.

    Payloads whose raw text passes fast-path validation skip JSON parsing.
    """
    return check_messages(messages.filter(~_passes_fast_validation())).filter(
        ~is_valid()
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid rows of the typed archive, with ``second``, ``hostname`` and ``httpcode``.

    Applies the ``check_requests`` rules as plain filters that are pushed down to the Parquet scan.
    """
    return requests.filter(_is_valid_request()).withColumns(
        {
            "second": unix_seconds("event_time"),
            "hostname": col("host"),
            "httpcode": col("status"),
        }
    )


def distinct_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``request_id`` and ``columns`` from valid requests, deduplicating repeated loads."""
    return valid_requests(requests).select("request_id", *columns).distinct()


def event_columns() -> dict[str, Column]:
    """Return the ``EVENT_SCHEMA`` column expressions for a valid record."""
    return {
        "event_time": timestamp_seconds("second"),
        **{name: col(name) for name in ("hostname", "httpcode", "bytes")},
        **{
            name: col("fields")[name] for name in ("ip", "method", "path", "user_agent")
        },
    }


def reject_columns(passthrough: Sequence[str]) -> dict[str, Column]:
    """Return the ``passthrough`` and ``REASON_SCHEMA`` column expressions for a rejected message.

    If the error is not caused by a specific value, ``error_value`` is the whole payload.
    """
    columns = {name: col(name) for name in (*passthrough, "error_code", "error_field")}
    return columns | {
        "error_value": when(~is_valid(), coalesce("error_value", "payload"))
    }


def _status_in_range(number: Column) -> Column:
    return number.between(0, MAX_STATUS)


def _bytes_in_range(number: Column) -> Column:
    return number.between(0, MAX_BYTES)


def _fields_from(column_mapping: dict[str, str]) -> Column:
    return struct(
        *(col(column_mapping.get(name, name)).alias(name) for name in LOG_FIELDS)
    )


@cache
def _parsing_steps() -> ProjectionSteps:
    return (
        {"fields": parse_json_with_sentinel(col("payload"), LOG_FIELDS)},
        {"fields": evaluate_once(extract_valid_object(col("fields"), LOG_FIELDS))},
    )


@cache
def _coercion_steps(formats: tuple[TimeFormat, ...]) -> ProjectionSteps:
    fields = col("fields")
    return (
        {"second": evaluate_once(parse_time(fields["timestamp"], formats))},
        {"httpcode": evaluate_once(loose_number(fields["status"]))},
        {"bytes": evaluate_once(loose_number(fields["bytes"]))},
    )


@cache
def _validation_steps() -> ProjectionSteps:
    fields = col("fields")
    httpcode = col("httpcode")
    size = col("bytes")
    checks = [
        (fields.isNull(), MALFORMED, "value"),
        *((fields[name].isNull(), MISSING_FIELD, name) for name in REQUIRED_FIELDS),
        (~is_ipv4(fields["ip"]), INVALID_VALUE, "ip"),
        (~_status_in_range(httpcode), INVALID_VALUE, "status"),
        (~_bytes_in_range(size), INVALID_VALUE, "bytes"),
        (col("second").isNull(), INVALID_VALUE, "timestamp"),
        (fields["host"].isNull(), MISSING_FIELD, "host"),
    ]
    failures, codes, names = zip(*checks)
    first_failure = coalesce(
        *(when(failed, index) for index, failed in enumerate(failures))
    )
    error_field = col("error_field")
    error_value = (
        when(error_field == "ip", fields["ip"])
        .when(error_field == "status", httpcode.cast("string"))
        .when(error_field == "bytes", size.cast("string"))
        .otherwise(fields["timestamp"].cast("string"))
    )
    return (
        {"_failed_check": evaluate_once(first_failure)},
        {
            "error_code": get(lit(list(codes)), "_failed_check"),
            "error_field": get(lit(list(names)), "_failed_check"),
        },
        {
            "error_value": when(col("error_code") == INVALID_VALUE, error_value),
            "hostname": fields["host"],
            "httpcode": as_httpcode(httpcode),
        },
    )


def _passes_fast_validation() -> Column:
    """Return whether the raw payload can be proven valid without parsing it.

    May miss valid payloads, but must never accept one that fails ``_validation_steps``.
    """

    def build_bounded_number_pattern(limit: int) -> str:
        max_digits = len(str(limit + 1)) - 1
        number = rf"(?:0|[1-9]\d{{0,{max_digits - 1}}}+)"
        return f'{number}|"{number}"'

    patterns = {
        "ip": f'"{IPV4}"',
        "timestamp": f'"{VALID_ISO_TIME_PATTERN}"',
        "status": build_bounded_number_pattern(MAX_STATUS),
        "bytes": build_bounded_number_pattern(MAX_BYTES),
    }
    return is_simple_object(col("payload"), dict.fromkeys(LOG_FIELDS) | patterns)


@cache
def _is_valid_request() -> Column:
    valid = _status_in_range(col("status")) & _bytes_in_range(col("bytes"))
    for name in LOG_FIELDS:
        valid &= col(_ARCHIVE_COLUMNS.get(name, name)).isNotNull()
    return valid & is_ipv4(col("ip"))
