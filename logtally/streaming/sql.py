"""DuckDB reference queries for each streaming job's output after all input is processed."""

from __future__ import annotations

from logtally.operators.sql import (
    EVENTS,
    HOST_BYTES,
    REQUESTS_AND_ERRORS,
    bucket,
    by_grain,
    validate_rows,
    day_label,
    iso_time,
    label,
    filter_valid_labels,
    whole_seconds,
)

_BYTES = "sum(bytes)::BIGINT AS bytes"
_HOURLY = (
    f"{label('second', 3600)} AS stat_date, hostname, count(*) AS requests, {_BYTES}"
)
_COMBINED = f"hostname, count(*) AS requests, count(DISTINCT httpcode) AS status_codes, {_BYTES}"

STATUS_STREAM_JOB_SQL = f"""
WITH {EVENTS}
SELECT *, stat_date || '_' || hostname || '_' || httpcode AS record_key
FROM ({by_grain("log_events", "hostname, httpcode, count(*) AS count")})
"""

BYTES_STREAM_JOB_SQL = f"""
WITH {EVENTS}
SELECT *, stat_date || '_' || hostname AS record_key
FROM ({by_grain("log_events", f"hostname, {_BYTES}")})
"""

COMBINED_STREAM_JOB_SQL = f"WITH {EVENTS} {by_grain('log_events', _COMBINED)}"

STREAM_STATUS_COUNTS_SQL = f"""
WITH {EVENTS}
SELECT {label("second", 300)} AS stat_date, hostname, httpcode, count(*) AS count
FROM log_events GROUP BY ALL
"""

STREAM_BYTES_SQL = f"""
WITH {EVENTS}
SELECT {label("second", 300)} AS stat_date, hostname, {_BYTES} FROM log_events GROUP BY ALL
"""

STREAM_LOG_SOURCE_SQL = "SELECT * FROM log_messages"

DEAD_LETTER_SINK_SQL = f"""
WITH {EVENTS}
SELECT message_id, msg_key, payload, error_code, error_field,
  if(error_code = 'JSON_E_0002', error_value, payload) AS error_value
FROM checked_messages WHERE error_code IS NOT NULL
"""

STREAM_THROUGHPUT_SQL = f"""
WITH {EVENTS}
SELECT shard, {bucket(whole_seconds("arrived_at"), 5)} AS interval_start,
  count(*) - count(error_code) AS valid_count, count(error_code) AS rejected_count,
  (count(*) - count(error_code)) // 5 AS rps
FROM checked_messages GROUP BY ALL
"""

STREAM_DROP_RESENDS_SQL = f"""
WITH {EVENTS}
SELECT {_HOURLY} FROM (SELECT DISTINCT payload, second, hostname, bytes FROM log_events)
GROUP BY ALL
"""

STREAM_LATE_DATA_SQL = f"""
WITH {EVENTS}
SELECT {label("second", 300)} AS stat_date, hostname, {_BYTES},
  count(*) FILTER (late) AS late_requests, sum(if(late, size, 0))::BIGINT AS late_bytes
FROM (
  SELECT *, epoch_us(arrived_at) > ({bucket("second", 300)} + 3900) * 1000000 AS late
  FROM log_events
)
GROUP BY ALL
"""

STREAM_CLOSED_HOURS_SQL = f"""
WITH {EVENTS}
SELECT {_HOURLY} FROM log_events
WHERE epoch_us(arrived_at) >= ({bucket("second", 3600)} - 3600) * 1000000
  AND epoch_us(arrived_at) < ({bucket("second", 3600)} + 7200) * 1000000
GROUP BY ALL
"""

STREAM_WARM_START_SQL = f"""
WITH {EVENTS}, {HOST_BYTES},
live AS (
  SELECT {bucket("second", 3600)} AS hour, hostname, {_BYTES} FROM log_events
  WHERE arrived_at >= TIMESTAMPTZ '2025-03-05 03:00:00+00' GROUP BY ALL
)
SELECT {label("hour", 3600)} AS stat_date, hostname, stored.bytes AS stored_bytes,
  coalesce(stored.bytes, 0) + coalesce(live.bytes, 0) AS bytes
FROM byte_hours stored FULL JOIN live USING (hour, hostname)
"""

STREAM_UPDATES_TO_DAILY_SQL = f"""
SELECT {day_label("second")} AS stat_date, hostname, {_BYTES}, count(*) AS hours
FROM (
  SELECT second, hostname, arg_max(bytes, update_id) AS bytes
  FROM {filter_valid_labels("byte_updates")} GROUP BY ALL
)
GROUP BY ALL
"""

STREAM_JOIN_FEEDS_SQL = f"""
SELECT stat_date, hostname, requests, bytes, bytes / nullif(requests, 0) AS bytes_per_request
FROM (
  SELECT {label("second", 300)} AS stat_date, hostname, sum(request_count)::BIGINT AS requests
  FROM {filter_valid_labels("status_deltas")} GROUP BY ALL
) FULL JOIN (
  SELECT {label("second", 300)} AS stat_date, hostname, {_BYTES}
  FROM {filter_valid_labels("byte_deltas")} GROUP BY ALL
) USING (stat_date, hostname)
"""

STREAM_ERROR_ALERTS_SQL = f"""
SELECT *, errors / requests AS error_rate FROM (
  SELECT {label("start", 60)} AS window_start, hostname, {REQUESTS_AND_ERRORS}
  FROM (
    SELECT *, unnest(generate_series(second - 240, second, 60)) AS start
    FROM {filter_valid_labels("status_deltas")}
  )
  GROUP BY ALL
)
WHERE requests >= 20 AND errors * 10 >= requests
"""

STREAM_BASELINE_ALERTS_SQL = f"""
WITH history AS (
  SELECT hostname, {REQUESTS_AND_ERRORS} FROM {filter_valid_labels("status_totals")} GROUP BY ALL
),
live AS (
  SELECT {label("second", 3600)} AS stat_date, hostname, {REQUESTS_AND_ERRORS}
  FROM {filter_valid_labels("status_deltas")} GROUP BY ALL
),
compared AS (
  SELECT live.*, coalesce(past.errors, (SELECT sum(errors) FROM history)) AS past_errors,
    coalesce(past.requests, (SELECT sum(requests) FROM history)) AS past_requests
  FROM live LEFT JOIN history past ON live.hostname = past.hostname AND past.requests <> 0
)
SELECT stat_date, hostname, requests, errors, errors / requests AS error_rate,
  past_errors / past_requests AS baseline_rate
FROM compared
WHERE requests >= 20 AND errors >= 5 AND past_requests > 0
  AND errors * past_requests >= 3 * past_errors * requests
"""

STREAM_SILENT_HOSTS_SQL = f"""
SELECT hostname, {label("second", 60)} AS last_seen, {label("resumed", 60)} AS next_seen,
  (coalesce(resumed, newest) - second) // 60 AS gap_minutes
FROM (
  SELECT *, lead(second) OVER (PARTITION BY hostname ORDER BY second) AS resumed,
    max(second) OVER () AS newest
  FROM (SELECT DISTINCT hostname, second FROM {filter_valid_labels("byte_deltas")})
)
WHERE gap_minutes > 60
"""

STREAM_CLIENT_SESSIONS_SQL = f"""
WITH {EVENTS},
paused AS (
  SELECT *, second - lag(second) OVER in_order > 1800 AS after_pause FROM log_events
  WINDOW in_order AS (PARTITION BY hostname, ip ORDER BY second)
),
numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER in_order AS visit FROM paused
  WINDOW in_order AS (PARTITION BY hostname, ip ORDER BY second)
)
SELECT hostname, ip, min(second) AS first_second, max(second) AS last_second,
  count(*) AS requests, {_BYTES}
FROM numbered GROUP BY hostname, ip, visit
"""

_DAILY_COUNTS = (
    f"{day_label('second')} AS utc_day, hostname, httpcode, count(*) AS total"
)

STREAM_UNATTENDED_UPKEEP_SQL = f"""
WITH {EVENTS},
days AS (
  SELECT grain, utc_day, count(*) AS totals, sum(total)::BIGINT AS requests
  FROM ({by_grain("log_events", _DAILY_COUNTS)}) GROUP BY ALL
)
SELECT unnest(['published', 'serving']) AS store, grain, utc_day AS stat_date, totals, requests,
  totals AS stored_rows
FROM days
"""

_REPAIRED = """(
  SELECT malformed, "timestamp", method, path, status, host, error_code IS NOT NULL AS was_rejected,
    regexp_replace(ip, '^::ffff:', '') AS ip, if(bytes = '-', '0', bytes) AS bytes,
    coalesce(user_agent, '-') AS user_agent
  FROM checked_messages
)"""

LOGS_TO_DAILY_REPORT_JOB_SQL = f"""
WITH {EVENTS},
days AS (
  SELECT {bucket("second", 86400)} AS day, host AS hostname, count(*) AS requests,
    sum(size)::BIGINT AS bytes, count(*) FILTER (was_rejected) AS recovered,
    count(*) FILTER (httpcode BETWEEN 500 AND 599) AS n_5xx
  FROM {validate_rows(_REPAIRED, iso_time('"timestamp"'))} WHERE error_code IS NULL GROUP BY ALL
)
SELECT {day_label("d.day")} AS stat_date, d.* EXCLUDE (day), d.n_5xx / d.requests AS error_rate,
  earlier.bytes AS bytes_day_before
FROM days d LEFT JOIN days earlier ON earlier.hostname = d.hostname AND earlier.day = d.day - 86400
"""
