"""DuckDB SQL equivalents of the reports, using their default parameters."""

from __future__ import annotations

from logtally.operators.sql import (
    EVENTS,
    HOST_BYTES,
    HOST_HOURS,
    REQUESTS,
    bucket,
    day_label,
    label,
    filter_valid_labels,
    utc_date,
    whole_seconds,
)


def _requests_if(condition: str) -> str:
    return f"sum(if(httpcode {condition}, request_count, 0))::BIGINT"


def _burn_rate(hours: int) -> str:
    window = (
        f"(PARTITION BY hostname ORDER BY hour RANGE {(hours - 1) * 3600} PRECEDING)"
    )
    return f"1000 * sum(errors) OVER {window} / nullif(sum(requests) OVER {window}, 0) AS burn_{hours}h"


def _connected_components(nodes: str) -> str:
    """Build CTEs mapping each node in ``nodes`` to the smallest node reachable via ``links``."""
    return f"""
reach (node, other) AS (
  SELECT node, node FROM {nodes}
  UNION SELECT reach.node, links.other FROM reach JOIN links ON reach.other = links.node
),
grouped AS (SELECT node, min(other) AS least, count(*) AS size FROM reach GROUP BY node)"""


STATUS_CLASS_REPORT_SQL = f"""
SELECT *, n_5xx / nullif(requests, 0) AS error_rate FROM (
  SELECT {day_label("second")} AS stat_date, hostname, sum(request_count)::BIGINT AS requests,
    {_requests_if("BETWEEN 200 AND 299")} AS n_2xx, {_requests_if("BETWEEN 300 AND 399")} AS n_3xx,
    {_requests_if("BETWEEN 400 AND 499")} AS n_4xx, {_requests_if("BETWEEN 500 AND 599")} AS n_5xx,
    {_requests_if("NOT BETWEEN 200 AND 599")} AS n_other
  FROM {filter_valid_labels("status_totals")} GROUP BY ALL
)
"""

ERROR_BUDGET_BURN_SQL = f"""
WITH {HOST_HOURS}
SELECT {label("hour", 3600)} AS stat_date, hostname, requests, errors,
  {_burn_rate(1)}, {_burn_rate(6)}, {_burn_rate(24)}
FROM host_hours
"""

ERROR_INCIDENTS_SQL = f"""
WITH {HOST_HOURS},
starts AS (
  SELECT hostname, hour AS start FROM failing_hours
  EXCEPT SELECT hostname, hour + 3600 FROM failing_hours
)
SELECT f.hostname, {label("start", 3600)} AS first_hour, {label("max(hour)", 3600)} AS last_hour,
  count(*) AS hours, sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors,
  max(errors / requests) AS peak_error_rate
FROM failing_hours f ASOF JOIN starts s ON f.hostname = s.hostname AND hour >= start
GROUP BY f.hostname, start
"""

ERROR_HOUR_DRILLDOWN_SQL = f"""
WITH {REQUESTS},
in_hour AS (
  SELECT *, {label("second", 3600)} AS stat_date, count(*) OVER same_hour AS hour_requests,
    count(*) FILTER (status // 100 = 5) OVER same_hour AS hour_errors
  FROM valid_rows WINDOW same_hour AS (PARTITION BY hostname, {bucket("second", 3600)})
),
by_page AS (
  SELECT stat_date, hostname, page, hour_errors, count(*) AS page_errors,
    count(DISTINCT ip) AS clients
  FROM in_hour WHERE status // 100 = 5 AND hour_errors >= 3 AND hour_errors * 20 >= hour_requests
  GROUP BY ALL
)
SELECT stat_date, hostname,
  row_number() OVER (PARTITION BY stat_date, hostname ORDER BY page_errors DESC, page)::INT
    AS page_rank,
  page, page_errors, clients, hour_errors
FROM by_page QUALIFY page_rank <= 3
"""

FAILED_REQUEST_RECOVERY_SQL = f"""
WITH {REQUESTS}
SELECT e.request_id, e.hostname, e.httpcode, s.request_id AS recovery_id,
  (s.micros - e.micros) // 1000 AS wait_ms
FROM (FROM distinct_rows WHERE status BETWEEN 500 AND 599) e
LEFT JOIN (FROM distinct_rows WHERE status BETWEEN 200 AND 399) s
  ON e.host = s.host AND e.ip = s.ip AND s.micros > e.micros AND s.micros <= e.micros + 3600000000
QUALIFY row_number() OVER (PARTITION BY e.request_id ORDER BY s.micros, s.request_id) = 1
"""

SHARED_FAILURE_GROUPS_SQL = f"""
WITH RECURSIVE {HOST_HOURS},
hosts AS (SELECT hostname AS node, list(hour) AS hours FROM failing_hours GROUP BY ALL),
links AS (
  SELECT a.node, b.node AS other FROM hosts a JOIN hosts b
  ON len(list_intersect(a.hours, b.hours)) * 5 >= 3 * greatest(5, list_unique(a.hours || b.hours))
),
{_connected_components("hosts")}
SELECT node AS hostname, len(hours) AS failing_hours, least AS group_host, size AS group_size
FROM hosts JOIN grouped USING (node)
"""

TOP_HOSTS_DAILY_SQL = f"""
WITH {HOST_BYTES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY bytes DESC, hostname)::INT AS host_rank,
    bytes / nullif(sum(bytes) OVER (PARTITION BY day), 0) AS share
  FROM byte_days
)
SELECT {day_label("t.day")} AS stat_date, t.host_rank, t.hostname, t.bytes, t.share,
  y.host_rank AS previous_rank
FROM ranked t LEFT JOIN ranked y ON y.hostname = t.hostname AND y.day = t.day - 86400
WHERE t.host_rank <= 10
"""

DAILY_USAGE_TREND_SQL = f"""
WITH {HOST_BYTES}
SELECT {day_label("t.day")} AS stat_date, t.hostname, t.bytes, d.bytes AS day_before,
  w.bytes AS week_before, t.bytes / nullif(w.bytes, 0) AS week_ratio,
  sum(t.bytes) OVER (PARTITION BY t.hostname, stat_date[:6] ORDER BY t.day)::BIGINT
    AS month_to_date
FROM byte_days t
LEFT JOIN byte_days d ON d.hostname = t.hostname AND d.day = t.day - 86400
LEFT JOIN byte_days w ON w.hostname = t.hostname AND w.day = t.day - 7 * 86400
"""

HOURLY_SERIES_FILL_SQL = f"""
WITH {HOST_BYTES},
grid AS (
  SELECT hostname, unnest(generate_series(min(hour), max(hour), 3600)) AS hour
  FROM byte_hours GROUP BY hostname
)
SELECT {label("hour", 3600)} AS stat_date, hostname, coalesce(stored.bytes, 0) AS bytes,
  stored.bytes IS NULL AS filled,
  avg(coalesce(stored.bytes, 0)) OVER (PARTITION BY hostname ORDER BY hour ROWS 23 PRECEDING)
    AS mean_24h
FROM grid LEFT JOIN byte_hours stored USING (hostname, hour)
"""

BANDWIDTH_P95_SQL = f"""
WITH buckets AS (
  SELECT {bucket("second", 300)} AS start, hostname, sum(bytes)::BIGINT AS bytes
  FROM {filter_valid_labels("byte_deltas")} GROUP BY ALL
),
grid AS (
  SELECT hostname, unnest(range(day, day + 86400, 300)) AS start
  FROM (SELECT DISTINCT hostname, {bucket("start", 86400)} AS day FROM buckets)
),
days AS (
  SELECT {day_label("start")} AS stat_date, hostname, list_sort(list(coalesce(bytes, 0))) AS sizes
  FROM grid LEFT JOIN buckets USING (hostname, start) GROUP BY ALL
)
SELECT stat_date, hostname, list_sum(sizes)::BIGINT AS bytes, sizes[288] AS peak_bytes,
  sizes[274] AS p95_bytes, sizes[274] * 8 / 300 AS p95_bits_per_second
FROM days
"""

PEAK_REQUEST_RATE_SQL = f"""
WITH {REQUESTS},
loads AS (
  SELECT hostname, second, count(*) OVER (PARTITION BY hostname, second) AS in_second,
    count(*) OVER (PARTITION BY hostname, {bucket("second", 60)}) AS in_minute
  FROM distinct_rows
)
SELECT {day_label("second")} AS stat_date, hostname, count(*) AS requests,
  max(in_second) AS peak_per_second, first(second ORDER BY in_second DESC, second) AS peak_second,
  max(in_minute) AS peak_per_minute,
  first({label("second", 60)} ORDER BY in_minute DESC, second) AS peak_minute
FROM loads GROUP BY ALL
"""

TRAFFIC_CUBE_SQL = f"""
WITH {REQUESTS}
SELECT grouping(event_date, hostname, http_method, status_class)::INT AS rolled_up,
  event_date, hostname, http_method, status_class,
  count(*) AS requests, sum(bytes)::BIGINT AS bytes, count(DISTINCT ip) AS clients
FROM (SELECT *, {utc_date("second")} AS event_date, status // 100 AS status_class FROM valid_rows)
GROUP BY CUBE (event_date, hostname, http_method, status_class) HAVING count(*) > 0
"""

RECONCILE_JOB_OUTPUTS_SQL = f"""
WITH {HOST_HOURS}, {HOST_BYTES}
SELECT *, bytes / nullif(requests, 0) AS bytes_per_request FROM (
  SELECT {day_label("hour")} AS stat_date, hostname,
    count(s.requests + b.bytes) AS matched_hours,
    count(*) FILTER (b.bytes IS NULL) AS status_only_hours,
    count(*) FILTER (s.requests IS NULL) AS bytes_only_hours,
    coalesce(sum(s.requests) FILTER (b.bytes IS NOT NULL), 0)::BIGINT AS requests,
    coalesce(sum(b.bytes) FILTER (s.requests IS NOT NULL), 0)::BIGINT AS bytes
  FROM host_hours s FULL JOIN byte_hours b USING (hour, hostname) GROUP BY ALL
)
"""

TOP_PAGES_PER_HOST_SQL = f"""
WITH {REQUESTS}
SELECT hostname,
  row_number() OVER (PARTITION BY hostname ORDER BY count(*) DESC, page)::INT AS page_rank, page,
  count(*) AS requests, sum(bytes)::BIGINT AS bytes,
  count(*) FILTER (status BETWEEN 400 AND 599) AS failures,
  count(*) / sum(count(*)) OVER (PARTITION BY hostname) AS share
FROM valid_rows GROUP BY hostname, page QUALIFY page_rank <= 10
"""

VISIT_REPORT_SQL = f"""
WITH {REQUESTS},
paused AS (
  SELECT *, micros - lag(micros) OVER in_order > 1800000000 AS after_pause FROM distinct_rows
  WINDOW in_order AS (PARTITION BY host, ip, user_agent ORDER BY micros, request_id)
),
numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER in_order AS visit FROM paused
  WINDOW in_order AS (PARTITION BY host, ip, user_agent ORDER BY micros, request_id)
),
visits AS (
  SELECT hostname, min(second) AS began, count(*) AS size,
    (max(micros) - min(micros)) // 1000 AS ms, last(status ORDER BY micros, request_id) AS ending
  FROM numbered GROUP BY hostname, ip, user_agent, visit
)
SELECT {day_label("began")} AS stat_date, hostname, count(*) AS visits,
  sum(size)::BIGINT AS requests, count(*) FILTER (size = 1) AS single_request_visits,
  count(*) FILTER (ending // 100 = 5) AS ended_in_error, sum(ms)::BIGINT AS total_ms
FROM visits GROUP BY ALL
"""

CLIENT_BURSTS_SQL = f"""
WITH {REQUESTS},
loads AS (
  SELECT DISTINCT ip, second,
    count(*) OVER (PARTITION BY ip ORDER BY second RANGE 59 PRECEDING) AS in_minute
  FROM distinct_rows
)
SELECT {day_label("second")} AS stat_date, ip, max(in_minute) AS peak_load,
  first(second ORDER BY in_minute DESC, second) AS peak_second, count(*) AS seconds_over
FROM loads WHERE in_minute > 60 GROUP BY ALL
"""

SCANNER_CAMPAIGNS_SQL = f"""
WITH RECURSIVE {REQUESTS},
scanners AS (
  SELECT ip AS node, count(*) FILTER (status = 404) AS not_found FROM distinct_rows
  GROUP BY ip HAVING count(*) >= 10 AND not_found * 2 > count(*)
),
rare_probes AS (
  SELECT node, page FROM distinct_rows JOIN scanners ON ip = node WHERE status = 404
  GROUP BY node, page QUALIFY count(*) OVER (PARTITION BY page) <= 5
),
links AS (SELECT a.node, b.node AS other FROM rare_probes a JOIN rare_probes b USING (page)),
{_connected_components("scanners")}
SELECT node AS ip, not_found, least AS campaign, size AS campaign_size
FROM scanners JOIN grouped USING (node)
"""

ARRIVAL_LAG_PROFILE_SQL = f"""
WITH {EVENTS},
hosts AS (
  SELECT hostname, count(*) AS messages, list_sort(list(delay)) AS lags,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 3600) AS over_hour
  FROM (SELECT hostname, {whole_seconds("arrived_at")} - second AS delay FROM log_events)
  GROUP BY hostname
)
SELECT hostname, messages, lags[(50 * messages + 99) // 100] AS lag_p50,
  lags[(95 * messages + 99) // 100] AS lag_p95, lags[(99 * messages + 99) // 100] AS lag_p99,
  lags[-1] AS lag_max, early, over_hour
FROM hosts
"""

GRACE_PERIOD_TRADEOFF_SQL = f"""
WITH {EVENTS},
tried AS (
  SELECT bytes, epoch_us(arrived_at) - {bucket("second", 3600)} * 1000000 AS into_hour,
    unnest([0, 60, 300, 3600, 21600, 86400, 259200]) AS grace_seconds
  FROM log_events
),
outcomes AS (
  SELECT *, into_hour < grace_seconds * -1e6 OR into_hour >= (3600 + grace_seconds) * 1e6 AS missed
  FROM tried
)
SELECT grace_seconds, count(*) FILTER (missed) AS missed_requests,
  sum(if(missed, bytes, 0))::BIGINT AS missed_bytes, avg(missed::INT) AS missed_share
FROM outcomes GROUP BY ALL
"""

SHARD_BALANCE_SQL = f"""
WITH by_key AS (
  SELECT {utc_date(whole_seconds("arrived_at"))} AS arrival_date, shard, msg_key, count(*) AS sent
  FROM log_messages GROUP BY ALL
), with_idle AS (
  FROM by_key UNION ALL SELECT DISTINCT arrival_date, unnest(range(12))::INT, NULL, 0 FROM by_key
)
SELECT arrival_date, shard, sum(sent)::BIGINT AS messages,
  sum(sent) / avg(sum(sent)) OVER (PARTITION BY arrival_date) AS "load",
  first(msg_key ORDER BY sent DESC, msg_key NULLS FIRST) AS top_key,
  max(sent) / nullif(sum(sent), 0) AS top_key_share
FROM with_idle GROUP BY arrival_date, shard
"""

RESEND_REPORT_SQL = f"""
WITH sent AS (
  SELECT msg_key, row_number() OVER same > 1 AS resent, second - first(second) OVER same AS delay
  FROM (SELECT *, {whole_seconds("arrived_at")} AS second FROM log_messages WHERE payload NOT NULL)
  WINDOW same AS (PARTITION BY msg_key, payload ORDER BY second)
)
SELECT msg_key, count(*) AS messages, count(*) FILTER (resent) AS resends,
  avg(resent::INT) AS resend_share, max(delay) FILTER (resent) AS longest_delay_seconds
FROM sent GROUP BY ALL
"""
