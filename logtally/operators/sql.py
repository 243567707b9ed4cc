"""DuckDB SQL fragments that reimplement the log validation and bucket labelling rules.

Each package's ``sql`` module uses them to build reference queries for its jobs, over views named
after the stored tables. The queries share no code with the jobs, so tests can use them as an
independent oracle. They favour readability over speed.
"""

from __future__ import annotations

_OCTET = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"{_OCTET}(\.{_OCTET}){{3}}"
_NUMBER = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_ISO = (
    r"^(\d{4}-\d\d-\d\d)[Tt]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.\d{1,9})?)?"
    r"(?:[Zz]|([+-])(\d\d)(?::([0-5]\d)(?::([0-5]\d))?)?)$"
)
_COMMON_LOG = r"^(\d\d/[A-Z][a-z]{2}/\d{4}):([01]\d|2[0-3]):([0-5]\d):([0-5]\d) ([+-])(\d\d)([0-5]\d)()$"


def bucket(second: str, width: int | str) -> str:
    """Return SQL for the start of the ``width``-second bucket containing ``second``."""
    return f"({second} - (({second}) % {width} + {width}) % {width})"


def label(second: str, width: int | str) -> str:
    """Return SQL for the label of the ``width``-second bucket containing ``second``."""
    return f"strftime(make_timestamp(({bucket(second, width)} + 32400) * 1000000), '%Y%m%d%H%M')"


def utc_date(second: str) -> str:
    """Return SQL for the UTC date of ``second``."""
    return f"make_timestamp(({second}) * 1000000)::DATE"


def day_label(second: str) -> str:
    """Return SQL for the label of the UTC day containing ``second``."""
    return f"strftime({utc_date(second)}, '%Y%m%d0000')"


def whole_seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to epoch seconds, rounding down."""
    return f"({bucket(f'epoch_us({timestamp})', 1000000)} // 1000000)"


def loose_number(text: str) -> str:
    """Return SQL that parses decimal ``text`` and truncates it toward zero (-1 if invalid)."""
    number = f"try_cast(trunc(try_cast({text} AS DECIMAL(38, 18))) AS BIGINT)"
    return f"coalesce(if(regexp_full_match({text}, '{_NUMBER}'), {number}, NULL), -1)"


def iso_time(text: str) -> str:
    """Return SQL that parses ISO-8601 ``text`` to epoch seconds (null if invalid)."""
    return _zoned_time(text, _ISO, "%Y-%m-%d")


def server_time(text: str) -> str:
    """Return SQL that parses common-log or epoch ``text`` to epoch seconds (null if invalid)."""
    epoch = rf"try_cast(regexp_extract({text}, '^(\d{{1,10}})(\.\d+)?$', 1) AS BIGINT)"
    return f"coalesce({_zoned_time(text, _COMMON_LOG, '%d/%b/%Y')}, {epoch})"


def is_ipv4(text: str) -> str:
    """Return SQL that checks whether ``text`` is a canonical IPv4 address."""
    return f"regexp_full_match({text}, '{_IPV4}')"


def filter_valid_labels(table: str) -> str:
    """Return SQL for the rows of ``table`` with a valid label, parsed into ``second``."""
    return f"(SELECT *, {LABEL_SECOND} AS second FROM {table} WHERE second IS NOT NULL)"


def parse_payloads(table: str) -> str:
    """Return SQL that adds the payload's log fields and a ``malformed`` flag to ``table``."""
    names = (
        "ip",
        "timestamp",
        "method",
        "path",
        "status",
        "bytes",
        "user_agent",
        "host",
    )
    fields = ", ".join(
        f"""texts[list_position(names, '{name}')] AS "{name}\"""" for name in names
    )
    return f"""(
  SELECT * EXCLUDE (object, names, texts), object IS NULL AS malformed, {fields}
  FROM (
    SELECT *, list_reverse(json_keys(object)) AS names,
      list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM (SELECT *, {JSON_OBJECT} AS object FROM {table})
  )
)"""


def validate_rows(relation: str, second: str) -> str:
    """Return SQL that adds ``second``, ``httpcode``, ``size`` and the first error to log rows."""
    required = ("ip", "bytes", "method", "path", "status", "timestamp", "user_agent")
    null_checks = " ".join(
        f"""WHEN "{name}" IS NULL THEN ['JSON_E_0001', '{name}']""" for name in required
    )
    return f"""(
  SELECT *, error[1] AS error_code, error[2] AS error_field, error[3] AS error_value,
    try_cast(code AS INT) AS httpcode
  FROM (
    SELECT *, CASE WHEN malformed THEN ['MALFORMED', 'value'] {null_checks}
      WHEN NOT {is_ipv4("ip")} THEN ['JSON_E_0002', 'ip', ip]
      WHEN code NOT BETWEEN 0 AND 999 THEN ['JSON_E_0002', 'status', code::VARCHAR]
      WHEN size NOT BETWEEN 0 AND 2147483647 THEN ['JSON_E_0002', 'bytes', size::VARCHAR]
      WHEN second IS NULL THEN ['JSON_E_0002', 'timestamp', "timestamp"]
      WHEN host IS NULL THEN ['JSON_E_0001', 'host'] END AS error
    FROM (
      SELECT *, {loose_number("status")} AS code, {loose_number("bytes")} AS size,
        {second} AS second
      FROM {relation}
    )
  )
)"""


def by_grain(relation: str, columns: str, grains: str = "5m 1h 1d") -> str:
    """Return SQL that selects ``columns`` (dimensions and aggregates) per bucket of each grain."""
    labels = {
        "1m": label("second", 60),
        "5m": label("second", 300),
        "1h": label("second", 3600),
        "1d": day_label("second"),
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{grain}' AS grain, {labels[grain]} AS stat_date, {columns} "
        f"FROM {relation} GROUP BY ALL"
        for grain in grains.split()
    )


def _zoned_time(text: str, pattern: str, date_format: str) -> str:
    def extract_group(index: int) -> str:
        return f"regexp_extract({text}, '{pattern}', {index})"

    def to_seconds(hour_group: int) -> str:
        units = enumerate((3600, 60, 1), hour_group)
        return " + ".join(
            f"('0' || {extract_group(index)})::INT * {unit}" for index, unit in units
        )

    midnight = f"epoch(try_strptime({extract_group(1)}, '{date_format}'))::BIGINT"
    offset = f"if({extract_group(5)} = '-', -1, 1) * ({to_seconds(6)})"
    return (
        f"if({to_seconds(6)} <= 64800, {midnight} + {to_seconds(2)} - {offset}, NULL)"
    )


JSON_OBJECT = (
    r"if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)"
)

LABEL_SECOND = r"""if(regexp_full_match(stat_date, '\d{8}([01]\d|2[0-3])[0-5]\d'),
  epoch(try_strptime(stat_date, '%Y%m%d%H%M'))::BIGINT - 32400, NULL)"""

REQUESTS_AND_ERRORS = """sum(request_count)::BIGINT AS requests,
  sum(if(httpcode BETWEEN 500 AND 599, request_count, 0))::BIGINT AS errors"""

_TIME = '"timestamp"'

_TEXT_FIELDS = """(
  SELECT *, false AS malformed, time_text AS "timestamp", http_method AS method, url_path AS path
  FROM text_log
)"""

EVENTS = f"""
checked_messages AS MATERIALIZED {validate_rows(parse_payloads("log_messages"), iso_time(_TIME))},
log_events AS (
  SELECT * REPLACE (size AS bytes), host AS hostname FROM checked_messages WHERE error_code IS NULL
)"""

CHECKED_LINES = f"""
checked_lines AS MATERIALIZED
{validate_rows(_TEXT_FIELDS, f"coalesce({iso_time(_TIME)}, {server_time(_TIME)})")}"""

REQUESTS = f"""
valid_rows AS (
  SELECT *, host AS hostname, status AS httpcode, {whole_seconds("event_time")} AS second,
    epoch_us(event_time) AS micros, split_part(url_path, '?', 1) AS page
  FROM access_log
  WHERE COLUMNS(*) IS NOT NULL AND {is_ipv4("ip")}
    AND status BETWEEN 0 AND 999 AND bytes BETWEEN 0 AND 2147483647
),
distinct_rows AS (SELECT DISTINCT * FROM valid_rows)"""

HOST_HOURS = f"""
host_hours AS (
  SELECT {bucket("second", 3600)} AS hour, hostname, {REQUESTS_AND_ERRORS}
  FROM {filter_valid_labels("status_totals")} GROUP BY ALL
),
failing_hours AS (SELECT * FROM host_hours WHERE requests >= 20 AND errors * 20 >= requests)"""

HOST_BYTES = f"""
byte_hours AS (
  SELECT {bucket("second", 3600)} AS hour, hostname, sum(bytes)::BIGINT AS bytes
  FROM {filter_valid_labels("byte_totals")} GROUP BY ALL
),
byte_days AS (
  SELECT {bucket("hour", 86400)} AS day, hostname, sum(bytes)::BIGINT AS bytes
  FROM byte_hours GROUP BY ALL
)"""
