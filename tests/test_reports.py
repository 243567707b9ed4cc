"""Tests for reports with no SQL equivalent, using brute-force references or error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from ipaddress import ip_network

import pytest

from logtally.operators.sql import EVENTS, REQUESTS, bucket, by_grain, day_label
from logtally.reports.clients import heavy_subnets
from logtally.reports.estimates import (
    approx_heavy_hitters,
    approx_response_size_quantiles,
    approx_unique_clients,
    approx_weekly_clients,
)
from logtally.reports.pages import page_importance
from logtally.streaming.clients import stream_approx_unique_clients
from tests.support import (
    assert_same_rows,
    reference_pagerank,
    collect_sorted_rows,
    run_sql,
)


def query_requests(data_dir, query):
    return collect_sorted_rows(run_sql(data_dir, f"WITH {REQUESTS} {query}"))


def assert_estimates(result, exact_rows, num_estimates=1):
    """Assert that trailing distinct-count columns are within error bounds and the rest match."""
    rows = collect_sorted_rows(result)
    assert [row[:-num_estimates] for row in rows] == [
        row[:-num_estimates] for row in exact_rows
    ]
    for column in range(-num_estimates, 0):
        pairs = [
            (row[column], exact_row[column]) for row, exact_row in zip(rows, exact_rows)
        ]
        errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
        assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
        assert sum(
            error <= max(0.05 * exact, 2) for error, exact in errors
        ) >= 0.99 * len(errors)


@pytest.fixture(scope="module")
def crowd_dir(spark, tmp_path_factory):
    """Write a multi-file log with enough distinct clients, paths and sizes to fill every sketch."""
    directory = tmp_path_factory.mktemp("crowd")
    spark.range(0, 400_000, 1, 6).selectExpr(
        "id AS request_id",
        "timestamp_seconds(id) AS arrived_at",
        "timestamp_seconds(id) AS event_time",
        "'a.example' AS host",
        "concat_ws('.', '10', string(id % 7), string(id % 251), string(id % 113)) AS ip",
        "'GET' AS http_method",
        "concat('/', if(id % 3 = 0, int(1 / (rand(1) + 0.001)), id)) AS url_path",
        "200 AS status",
        "bigint(pow(rand(2), 8) * 1e9) AS bytes",
        "concat('agent/', id % 220) AS user_agent",
    ).write.parquet(str(directory / "access_log.parquet"))
    return str(directory)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_heavy_subnets(spark, data_dir):
    ip_counts = dict(
        query_requests(data_dir, "SELECT ip, count(*) FROM valid_rows GROUP BY ip")
    )
    unassigned_ips, expected = set(ip_counts), []
    for prefix_len in (32, 24, 16, 8):
        subnet_by_ip = {
            ip: str(ip_network((ip, prefix_len), strict=False)[0]) for ip in ip_counts
        }
        residuals, totals = Counter(), Counter()
        for ip, count in ip_counts.items():
            totals[subnet_by_ip[ip]] += count
            residuals[subnet_by_ip[ip]] += count * (ip in unassigned_ips)
        heavy = {
            subnet
            for subnet, count in residuals.items()
            if count * 100 >= totals.total()
        }
        expected += [
            (subnet, prefix_len, residuals[subnet], totals[subnet]) for subnet in heavy
        ]
        unassigned_ips = {ip for ip in unassigned_ips if subnet_by_ip[ip] not in heavy}
    assert len({prefix_len for _, prefix_len, _, _ in expected}) > 1
    assert_same_rows(heavy_subnets(spark, data_dir), expected)


def test_page_importance(spark, data_dir):
    query = "SELECT host, ip, micros, request_id, page FROM distinct_rows"
    requests = query_requests(data_dir, query)
    edges = [(host, page, None, 0) for host, *_, page in requests]
    for row, next_row in zip(requests, requests[1:]):
        same_session = row[:2] == next_row[:2] and next_row[2] - row[2] <= 1800 * 10**6
        if same_session and row[4] != next_row[4]:
            edges.append((row[0], row[4], next_row[4], 1))
    assert_same_rows(page_importance(spark, data_dir), reference_pagerank(edges, 10))


def test_unique_clients(spark, any_dir):
    query = by_grain("valid_rows", "hostname, count(*), count(DISTINCT ip)")
    assert_estimates(
        approx_unique_clients(spark, any_dir), query_requests(any_dir, query)
    )


def test_weekly_clients(spark, any_dir):
    query = f"""
        , seen AS (SELECT DISTINCT {bucket("second", 86400)} AS day, hostname, ip FROM valid_rows)
        SELECT {day_label("d.day")}, d.hostname, count(DISTINCT s.day),
          count(DISTINCT ip) FILTER (s.day = d.day), count(DISTINCT ip)
        FROM (SELECT DISTINCT day, hostname FROM seen) d
        JOIN seen s ON s.hostname = d.hostname AND s.day BETWEEN d.day - 6 * 86400 AND d.day
        GROUP BY ALL"""
    assert_estimates(
        approx_weekly_clients(spark, any_dir), query_requests(any_dir, query), 2
    )


def test_streaming_unique_clients(spark, data_dir):
    query = f"""
        WITH {EVENTS}
        SELECT {day_label("second")}, hostname, count(*), count(DISTINCT ip)
        FROM log_events GROUP BY ALL"""
    exact_rows = collect_sorted_rows(run_sql(data_dir, query))
    assert_estimates(stream_approx_unique_clients(spark, data_dir), exact_rows)


def test_size_quantiles_are_within_rank_error_bounds(spark, any_dir):
    query = f"""
        SELECT {day_label("second")}, hostname, list_sort(list(bytes))
        FROM valid_rows GROUP BY ALL"""
    groups = query_requests(any_dir, query)
    result = collect_sorted_rows(approx_response_size_quantiles(spark, any_dir))
    for row, (day, host, sizes) in zip(result, groups, strict=True):
        assert row[:4] == (day, host, len(sizes), sizes[-1])
        assert row[4] <= row[5] <= row[6]
        for quantile, size in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            tolerance = 0.005 * len(sizes) + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * len(sizes) <= max_rank + tolerance


def test_heavy_hitters(spark, any_dir):
    query = """
        SELECT name, value, count(*)
        FROM (UNPIVOT valid_rows ON ip, url_path, user_agent) GROUP BY ALL"""
    counts = {
        (field, value): count for field, value, count in query_requests(any_dir, query)
    }
    row_count = sum(counts.values()) / 3
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(approx_heavy_hitters(spark, any_dir))
    }

    assert {key for key, count in counts.items() if count >= 0.005 * row_count} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.004 * row_count
        assert abs(estimate - counts[key]) <= 0.001 * row_count
