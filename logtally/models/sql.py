"""DuckDB SQL reference queries for the closed-form models with their default parameters."""

from __future__ import annotations

from logtally.operators.sql import HOST_BYTES, HOST_HOURS, bucket, label

TRAFFIC_SURGES_SQL = f"""
WITH {HOST_HOURS},
by_clock AS (SELECT *, hour - {bucket("hour", 86400)} AS clock FROM host_hours),
usuals AS (
  SELECT hostname, clock, median(requests::DOUBLE) AS usual, mad(requests::DOUBLE) AS spread
  FROM by_clock GROUP BY ALL HAVING count(*) >= 5
)
SELECT {label("hour", 3600)} AS stat_date, hostname, requests, usual, spread,
  (requests - usual) / greatest(spread, 1) AS score
FROM by_clock JOIN usuals USING (hostname, clock) WHERE abs(score) >= 6
"""

HOST_GROWTH_TREND_SQL = f"""
WITH {HOST_BYTES}
SELECT hostname, count(*) AS hours, exp(regr_slope(y, x)) AS daily_factor,
  exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 30)) AS projected_bytes
FROM (SELECT hostname, ln(bytes) AS y, hour / 86400 AS x FROM byte_hours WHERE bytes > 0)
GROUP BY hostname HAVING count(*) >= 48
"""
