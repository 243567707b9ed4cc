"""Equivalent DuckDB SQL for the batch jobs with their default parameters."""

from __future__ import annotations

from logtally.operators.sql import (
    CHECKED_LINES,
    EVENTS,
    HOST_BYTES,
    JSON_OBJECT,
    LABEL_SECOND,
    REQUESTS,
    by_grain,
    validate_rows,
    day_label,
    is_ipv4,
    iso_time,
    label,
    filter_valid_labels,
    loose_number,
    parse_payloads,
    server_time,
    utc_date,
    whole_seconds,
)

_FIELDS = 'ip, "timestamp", method, path, status, bytes, user_agent, host'
_MESSAGES_WHERE = (
    f"SELECT message_id, {_FIELDS} FROM {parse_payloads('log_messages')} WHERE"
)
_ARRIVAL_DATE = utc_date(whole_seconds("arrived_at"))
_COUNTS = "hostname, httpcode, count(*) AS count"
_BYTES = "hostname, sum(bytes)::BIGINT AS bytes"
_TRAFFIC = "hostname, count(*) AS requests, sum(bytes)::BIGINT AS bytes"
_ALL_GRAINS = "1m 5m 1h 1d"


def _at_grain(columns: str, grain: str) -> str:
    return f"WITH {EVENTS} SELECT * EXCLUDE (grain) FROM ({by_grain('log_events', columns, grain)})"


PARSE_LOGS_SQL = (
    f"SELECT message_id, malformed, {_FIELDS} FROM {parse_payloads('log_messages')}"
)

PROJECT_EVENTS_SQL = f"""
WITH {EVENTS}
SELECT message_id, {label("second", 60)} AS stat_date, hostname, httpcode, bytes FROM log_events
"""

COERCE_FIELDS_SQL = f"""
SELECT line_id, {loose_number("status")} AS status_number, {loose_number("bytes")} AS bytes_number,
  if(status_number BETWEEN 0 AND 999, status_number, NULL)::INT AS httpcode,
  httpcode::VARCHAR AS httpcode_text
FROM text_log
"""

PARSE_EVENT_TIME_SQL = (
    f"SELECT line_id, {iso_time('time_text')} AS epoch_seconds FROM text_log"
)

REJECT_REASONS_SQL = f"""
WITH {EVENTS},
sent AS (
  SELECT *, {_ARRIVAL_DATE} AS arrival_date,
    count(*) OVER (PARTITION BY arrival_date, msg_key) AS messages
  FROM checked_messages
)
SELECT arrival_date, msg_key, error_code, error_field, count(*) AS rejected,
  count(*) / max(messages) AS share, min(message_id) AS first_message_id
FROM sent WHERE error_code IS NOT NULL GROUP BY ALL
"""

VALIDATION_RULE_AUDIT_SQL = f"""
SELECT line_id,
  concat_ws(',', if(ip IS NULL, 'ip', NULL), if(bytes IS NULL, 'bytes', NULL),
    if(http_method IS NULL, 'method', NULL), if(url_path IS NULL, 'path', NULL),
    if(status IS NULL, 'status', NULL), if(time_text IS NULL, 'timestamp', NULL),
    if(user_agent IS NULL, 'user_agent', NULL)) AS missing_fields,
  coalesce({is_ipv4("ip")}, false) AS ip_ok,
  {loose_number("status")} BETWEEN 0 AND 999 AS status_ok,
  {loose_number("bytes")} BETWEEN 0 AND 2147483647 AS bytes_ok
FROM text_log
"""

FILTER_REQUIRED_FIELDS_SQL = f"""
{_MESSAGES_WHERE} ip || bytes || method || path || status || "timestamp" || user_agent IS NOT NULL
"""
FILTER_IPV4_SQL = f"{_MESSAGES_WHERE} {is_ipv4('ip')}"
FILTER_STATUS_RANGE_SQL = (
    f"{_MESSAGES_WHERE} {loose_number('status')} BETWEEN 0 AND 999"
)
FILTER_BYTES_RANGE_SQL = (
    f"{_MESSAGES_WHERE} {loose_number('bytes')} BETWEEN 0 AND 2147483647"
)

PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH written AS (
  SELECT message_id, {_ARRIVAL_DATE} AS arrival_date, msg_key,
    unnest(json_keys(object)) AS field_name, unnest(json_type(object, '$.*')) AS kind,
    generate_subscripts(json_keys(object), 1) AS place
  FROM (SELECT *, {JSON_OBJECT} AS object FROM log_messages)
),
winning AS (
  SELECT * FROM written QUALIFY place = max(place) OVER (PARTITION BY message_id, field_name)
)
SELECT arrival_date, field_name,
  CASE WHEN kind = 'VARCHAR' THEN 'string'
    WHEN kind IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(kind)
    ELSE 'number' END AS json_type,
  count(*) AS messages, count(DISTINCT msg_key) AS shippers, min(message_id) AS first_message_id
FROM winning GROUP BY ALL
"""

_REPAIRED_LETTERS = f"""(
  SELECT * REPLACE (if(bytes = '-', '0', bytes) AS bytes, coalesce(user_agent, '-') AS user_agent,
    if(starts_with(ip, '::ffff:'), ip[8:], ip) AS ip)
  FROM {parse_payloads("(SELECT DISTINCT * FROM dead_letters)")}
)"""

DEAD_LETTER_REPLAY_SQL = f"""
SELECT topic, {label("second", 3600)} AS stat_date, host AS hostname, count(*) AS requests,
  sum(size)::BIGINT AS bytes
FROM {validate_rows(_REPAIRED_LETTERS, iso_time('"timestamp"'))}
WHERE error_code IS NULL GROUP BY ALL
"""

DEAD_LETTER_RECONCILE_SQL = """
SELECT min(letter_id) AS first_letter_id, msg_key, payload,
  count(DISTINCT letter_id) FILTER (topic = 'HTTPCODE_VALIDATOR_FAILED') AS status_letters,
  count(DISTINCT letter_id) FILTER (topic = 'BYTES_VALIDATOR_FAILED') AS bytes_letters
FROM dead_letters WHERE topic IN ('HTTPCODE_VALIDATOR_FAILED', 'BYTES_VALIDATOR_FAILED')
GROUP BY msg_key, payload HAVING status_letters <> bytes_letters
"""

TIME_BUCKETS_SQL = f"""
SELECT request_id, {label("second", 60)} AS stat_1m, {label("second", 300)} AS stat_5m,
  {label("second", 3600)} AS stat_1h, {label("second", 25200)} AS stat_custom
FROM (SELECT DISTINCT request_id, {whole_seconds("event_time")} AS second FROM access_log)
"""

PARSE_STAT_DATE_SQL = f"""
SELECT stat_date, hostname, bytes, {LABEL_SECOND} AS epoch_seconds,
  {day_label("epoch_seconds")} AS day_label
FROM byte_totals
"""

DAY_BOUNDARIES_SQL = f"""
WITH {REQUESTS}
SELECT 'utc' AS day_boundary, {day_label("second")} AS stat_date, {_TRAFFIC}
FROM valid_rows GROUP BY ALL
UNION ALL
SELECT 'local', {day_label("second + 32400")}, {_TRAFFIC} FROM valid_rows GROUP BY ALL
"""

STATUS_COUNTS_1M_SQL = _at_grain(_COUNTS, "1m")
STATUS_COUNTS_5M_SQL = _at_grain(_COUNTS, "5m")
STATUS_COUNTS_1H_SQL = _at_grain(_COUNTS, "1h")
STATUS_COUNTS_1D_SQL = _at_grain(_COUNTS, "1d")
STATUS_ALL_GRAINS_SQL = f"WITH {EVENTS} {by_grain('log_events', _COUNTS, _ALL_GRAINS)}"

BYTES_1M_SQL = _at_grain(_BYTES, "1m")
BYTES_5M_SQL = _at_grain(_BYTES, "5m")
BYTES_1H_SQL = _at_grain(_BYTES, "1h")
BYTES_1D_SQL = _at_grain(_BYTES, "1d")
BYTES_ALL_GRAINS_SQL = f"WITH {EVENTS} {by_grain('log_events', _BYTES, _ALL_GRAINS)}"

STATUS_BACKFILL_JOB_SQL = STATUS_ALL_GRAINS_SQL
BYTES_BACKFILL_JOB_SQL = (
    f"WITH {REQUESTS} {by_grain('distinct_rows', _BYTES, _ALL_GRAINS)}"
)

BYTES_BY_STATUS_FILTER_SQL = f"""
WITH {EVENTS}
SELECT {label("second", 3600)} AS stat_date, hostname,
  sum(if(httpcode BETWEEN 200 AND 299, size, 0))::BIGINT AS bytes,
  sum(if(httpcode BETWEEN 200 AND 299, 0, size))::BIGINT AS excluded_bytes
FROM log_events GROUP BY ALL
"""

STATUS_DELTAS_TO_5M_SQL = f"""
SELECT {label("second", 300)} AS stat_date, hostname, httpcode, sum(request_count)::BIGINT AS count
FROM {filter_valid_labels("status_deltas")} GROUP BY ALL
"""

BYTE_DELTAS_ALL_GRAINS_SQL = by_grain(filter_valid_labels("byte_deltas"), _BYTES)

STATUS_UPDATES_TO_HOURLY_SQL = f"""
SELECT {label("second", 3600)} AS stat_date, hostname, httpcode, sum(total)::BIGINT AS count,
  count(*) AS buckets
FROM (
  SELECT second, hostname, httpcode, arg_max(request_count, update_id) AS total
  FROM {filter_valid_labels("status_updates")} GROUP BY ALL
)
GROUP BY ALL
"""

STATUS_CALENDAR_ROLLUP_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{grain}' AS grain,
  strftime(date_trunc('{period}', {utc_date("second")}), '%Y%m%d0000') AS stat_date,
  hostname, httpcode, sum(request_count)::BIGINT AS count
FROM {filter_valid_labels("status_totals")} GROUP BY ALL"""
    for grain, period in (("1d", "day"), ("1w", "week"), ("1mo", "month"))
)

CUSTOM_METRIC_ROLLUP_SQL = f"""
WITH {REQUESTS},
readings (metric, second, hostname, dimension, amount) AS (
  SELECT 'bytes_by_method', second, hostname, http_method, bytes FROM valid_rows
  UNION ALL SELECT 'requests_by_agent', second, hostname, user_agent, 1 FROM valid_rows
  UNION ALL SELECT 'server_errors', second, hostname, '', (status // 100 = 5)::INT FROM valid_rows
)
SELECT metric, {label("second", 3600)} AS stat_date, hostname, dimension,
  sum(amount)::BIGINT AS total
FROM readings GROUP BY ALL
"""

CUSTOM_TIME_ROLLUP_SQL = f"""
SELECT {label("second", 300)} AS stat_date, host AS hostname, count(*) AS count
FROM (SELECT host, {server_time("time_text")} AS second FROM text_log)
WHERE host IS NOT NULL AND second IS NOT NULL GROUP BY ALL
"""

UNIFIED_HISTORY_ROLLUP_SQL = f"""
WITH {EVENTS}, {CHECKED_LINES}, {REQUESTS},
records (source, second, hostname, bytes) AS (
  SELECT 'text', second, host, size FROM checked_lines WHERE error_code IS NULL
  UNION ALL SELECT 'archive', second, hostname, bytes FROM distinct_rows
  UNION ALL SELECT 'stream', second, hostname, bytes FROM log_events
)
SELECT {day_label("second")} AS stat_date, {_TRAFFIC}, count(DISTINCT source)::INT AS sources
FROM records GROUP BY ALL
"""

CANONICAL_HOST_ROLLUP_SQL = rf"""
WITH {HOST_BYTES}
SELECT {day_label("day")} AS stat_date,
  regexp_replace(
    translate(trim(hostname, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '\.?(:\d+)?$', '') AS site,
  sum(bytes)::BIGINT AS bytes, count(DISTINCT hostname) AS spellings
FROM byte_days GROUP BY ALL
"""

RECORD_KEYS_SQL = """
SELECT 'T_JOB_1H_HTTPCODE' AS topic, stat_date || '_' || hostname || '_' || httpcode AS record_key,
  stat_date, hostname, httpcode, request_count AS total
FROM status_totals
UNION ALL
SELECT 'T_JOB_1H_BYTES', stat_date || '_' || hostname, stat_date, hostname, NULL, bytes
FROM byte_totals
"""

STATUS_UPSERT_COMPACTION_SQL = """
SELECT stat_date, hostname, httpcode, arg_max(request_count, update_id) AS count,
  max(update_id) AS update_id, arg_max(flushed_at, update_id) AS flushed_at,
  count(DISTINCT update_id) AS versions
FROM status_updates GROUP BY ALL
"""

TOTALS_AS_OF_SQL = """
SELECT stat_date, hostname,
  arg_max(bytes, update_id) FILTER (flushed_at <= TIMESTAMPTZ '2025-03-06 04:30:00+00')
    AS bytes_then,
  arg_max(bytes, update_id) AS bytes_now, bytes_now - bytes_then AS revision
FROM byte_updates GROUP BY stat_date, hostname HAVING bytes_then IS NOT NULL
"""

BYTE_UPDATE_HISTORY_SQL = """
SELECT update_id, stat_date, hostname, (row_number() OVER versions)::INT AS version,
  flushed_at AS valid_from, lead(flushed_at) OVER versions AS valid_to, bytes,
  bytes - lag(bytes, 1, 0) OVER versions AS increment
FROM (SELECT DISTINCT * FROM byte_updates)
WINDOW versions AS (PARTITION BY stat_date, hostname ORDER BY update_id)
"""

BYTE_TOTALS_UPSERT_SQL = f"""
SELECT stat_date, hostname, coalesce(newest, bytes) AS bytes,
  CASE WHEN newest IS NULL THEN 'kept' WHEN bytes IS NULL THEN 'inserted'
    ELSE 'updated' END AS action
FROM byte_totals FULL JOIN (
  SELECT stat_date, hostname, arg_max(bytes, update_id) AS newest
  FROM {filter_valid_labels("byte_updates")} GROUP BY ALL
) USING (stat_date, hostname)
"""

MERGE_STATUS_DELTAS_SQL = f"""
SELECT stat_date, hostname, httpcode, sum(request_count)::BIGINT AS count,
  sum(added)::BIGINT AS added
FROM (
  SELECT stat_date, hostname, httpcode, request_count, 0 AS added FROM status_totals
  UNION ALL
  SELECT {label("second", 3600)}, hostname, httpcode, request_count, request_count
  FROM {filter_valid_labels("status_deltas")}
)
GROUP BY ALL
"""

_LOAD_ACTION = """CASE WHEN bool_and(first_load) THEN 'kept'
  WHEN bool_or(first_load) THEN 'updated' ELSE 'inserted' END AS action"""

LATE_ROWS_REFRESH_SQL = f"""
WITH {REQUESTS},
loads AS (
  SELECT *, arrived_at < TIMESTAMPTZ '2025-02-27 04:30:00+00' AS first_load FROM distinct_rows
)
{by_grain("loads", f"{_TRAFFIC}, {_LOAD_ACTION}", "1h 1d")}
"""

RETENTION_DOWNSAMPLE_SQL = f"""
WITH stored AS (
  SELECT *, {utc_date("second")} >= DATE '2025-03-02' AS recent FROM {filter_valid_labels("status_totals")}
)
SELECT '1h' AS grain, stat_date, hostname, httpcode, request_count AS count FROM stored WHERE recent
UNION ALL
SELECT '1d', {day_label("second")}, hostname, httpcode, sum(request_count)::BIGINT
FROM stored WHERE NOT recent GROUP BY ALL
"""

ACCESS_LOG_COMPACTION_SQL = f"""
SELECT *, count(*) AS copies, {utc_date(whole_seconds("event_time"))} AS event_date
FROM access_log GROUP BY ALL
"""

STATE_LOSS_REPAIR_SQL = """
WITH peaks AS (
  SELECT *, lead(request_count) OVER versions AS next_count
  FROM (SELECT DISTINCT * FROM status_updates)
  WINDOW versions AS (PARTITION BY stat_date, hostname, httpcode ORDER BY update_id)
  QUALIFY next_count IS NULL OR next_count < request_count
)
SELECT stat_date, hostname, httpcode, count(next_count) AS resets,
  arg_max(request_count, update_id) AS published,
  sum(request_count) FILTER (next_count IS NOT NULL)::BIGINT AS lost,
  sum(request_count)::BIGINT AS repaired
FROM peaks GROUP BY ALL HAVING resets > 0
"""

BYTE_RESTATEMENT_JOB_SQL = f"""
WITH {EVENTS},
recounted AS (
  SELECT {label("second", 3600)} AS stat_date, hostname, sum(bytes)::BIGINT AS recount
  FROM log_events WHERE {utc_date("second")} BETWEEN '2025-03-05' AND '2025-03-11' GROUP BY ALL
),
sent AS (
  SELECT stat_date, hostname, arg_max(bytes, update_id) AS published FROM {filter_valid_labels("byte_updates")}
  WHERE {utc_date("second")} BETWEEN '2025-03-05' AND '2025-03-11' GROUP BY ALL
)
SELECT stat_date, hostname, published, coalesce(recount, 0) AS bytes,
  CASE WHEN published IS NULL THEN 'added' WHEN recount IS NULL THEN 'cleared'
    WHEN recount > published THEN 'raised' ELSE 'lowered' END AS "action"
FROM recounted FULL JOIN sent USING (stat_date, hostname) WHERE bytes IS DISTINCT FROM published
"""
