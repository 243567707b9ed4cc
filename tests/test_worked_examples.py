"""Test reports against hand-calculated results for small inputs."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, unix_seconds

from logtally.catalog import jobs
from tests import wire
from tests.support import (
    EPOCH,
    assert_same_rows,
    at,
    format_time_label,
    payload,
    write_tables,
)

NOON = at("2025-03-05T12:00")
MIDNIGHT = at("2025-03-06T00:00")


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: jobs()[job](spark, write_tables(tmp_path, **tables))


def after(seconds):
    return NOON + timedelta(seconds=seconds)


def hour(offset):
    return format_time_label(NOON + timedelta(hours=offset))


def make_request_row(request_id, timestamp, status=200, agent="agent/1"):
    return (
        request_id,
        timestamp,
        timestamp,
        "a",
        "192.0.2.1",
        "GET",
        "/",
        status,
        1,
        agent,
    )


def test_visit_times_out_after_30_minutes_and_is_attributed_to_start_date(run):
    start = MIDNIGHT - timedelta(minutes=10)
    rows = [
        make_request_row(1, start),
        *[make_request_row(2, start + timedelta(seconds=1800), 503)] * 2,
        make_request_row(3, start + timedelta(seconds=3600.001)),
        make_request_row(4, start, agent="agent/2"),
    ]
    expected = [
        ("202503050000", "a", 2, 3, 1, 1, 1_800_000),
        ("202503060000", "a", 1, 1, 1, 0, 0),
    ]
    assert_same_rows(run("visit_report", access_log=rows), expected)


def test_detects_bursts_over_60_requests_in_60_seconds_across_midnight(run):
    offsets = [-30] * 60 + [28, 29, 30]
    rows = [
        make_request_row(n, MIDNIGHT + timedelta(seconds=offset))
        for n, offset in enumerate(offsets)
    ]
    expected = [("202503060000", "192.0.2.1", 62, MIDNIGHT.timestamp() + 29, 2)]
    assert_same_rows(run("client_bursts", access_log=rows), expected)


def test_bandwidth_p95_excludes_top_14_buckets_per_day(run):
    rows = [
        (
            100 * num_buckets + n,
            EPOCH,
            format_time_label(NOON + timedelta(minutes=5 * n)),
            host,
            300 * (n + 1),
        )
        for host, num_buckets in (("a", 14), ("b", 16))
        for n in range(num_buckets)
    ]
    expected = [("a", 31_500, 4200, 0, 0.0), ("b", 40_800, 4800, 600, 16.0)]
    assert_same_rows(run("bandwidth_p95", byte_deltas=rows).drop("stat_date"), expected)


def test_incident_ends_on_low_traffic_healthy_or_missing_hour(run):
    counts_by_hour = {
        10: (19, 1),
        11: (10, 10),
        12: (0, 19),
        13: (0, 20),
        15: (38, 2),
        16: (39, 2),
    }
    rows = [
        (f"20250305{hour}00", "a", status, count)
        for hour, counts in counts_by_hour.items()
        for status, count in zip((200, 503), counts)
    ]
    expected = [
        ("a", "202503051000", "202503051100", 2, 40, 11, 0.5),
        ("a", "202503051300", "202503051300", 1, 20, 20, 1.0),
        ("a", "202503051500", "202503051500", 1, 40, 2, 0.05),
    ]
    assert_same_rows(run("error_incidents", status_totals=rows), expected)


def test_state_loss_repair_adds_back_count_before_each_reset(run):
    counts = [
        (1, "a", 10),
        (2, "a", 3),
        (2, "a", 3),
        (3, "a", 5),
        (4, "a", 2),
        (5, "b", 7),
    ]
    rows = [
        (update_id, EPOCH, "202503051200", host, 200, count)
        for update_id, host, count in counts
    ]
    expected = [("202503051200", "a", 200, 2, 2, 15, 17)]
    assert_same_rows(run("state_loss_repair", status_updates=rows[::-1]), expected)


def test_resend_report_counts_duplicate_payloads_per_shipper(run):
    messages = [(0, "a", "x"), (5, "a", "x"), (90, "a", "x"), (7, "a", "y")]
    messages += [(8, "a", None), (9, "b", "x")]
    rows = [
        (second, 0, NOON + timedelta(seconds=second), *message)
        for second, *message in messages
    ]
    expected = [("a", 4, 2, 0.5, 90), ("b", 1, 0, 0.0, None)]
    assert_same_rows(run("resend_report", log_messages=rows), expected)


def test_single_active_shard_of_12_has_12_times_mean_daily_load(run):
    rows = [(message_id, 3, NOON, key, "{}") for message_id, key in enumerate("aaab")]
    idle_shard_rows = [
        (date(2025, 3, 5), shard, 0, 0.0, None, None)
        for shard in range(12)
        if shard != 3
    ]
    expected = [(date(2025, 3, 5), 3, 4, 12.0, "a", 0.75), *idle_shard_rows]
    assert_same_rows(run("shard_balance", log_messages=rows), expected)


def test_large_gap_fill_is_distributed_across_partitions(run):
    rows = [("197001010900", "a", 48), ("203601010900", "a", 240)]
    series_df = run("hourly_series_fill", byte_totals=rows)
    partition_stats_df = series_df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.sum("mean_24h")
    )
    _, row_counts, mean_sums = zip(*partition_stats_df.collect())
    assert sum(row_counts) == 578_545
    assert max(row_counts) < sum(row_counts) / 3
    assert sum(mean_sums) == pytest.approx(sum(48 / n for n in range(1, 25)) + 240 / 24)


def test_period_usage_uses_coarsest_contained_buckets_without_overlap(run):
    included = [("5M", "202503052105"), ("1H", "202503052200"), ("1D", "202503060000")]
    included += [("1H", "202503072000"), ("5M", "202503072150")]
    excluded = [("5M", "202503052100"), ("1H", "202503052100"), ("5M", "202503052200")]
    excluded += [("1H", "202503060900"), ("1D", "202503050000"), ("5M", "202503072155")]
    misaligned = [
        ("5M", "202503052106"),
        ("1H", "202503052205"),
        ("1D", "202503060900"),
    ]
    totals = [(*bucket, 1000) for bucket in (*included, *excluded, *misaligned)]
    totals += [(*bucket, 2**n) for n, bucket in enumerate(included)]
    rows = [
        (
            message_id,
            f"T_JOB_{grain}_BYTES",
            EPOCH,
            None,
            wire.encode(2, label, "a", total),
        )
        for message_id, (grain, label, total) in enumerate(totals)
    ]
    count_payload = wire.encode(1, "202503060000", "b", 200, 7)
    for message_id, metric in enumerate(("HTTPCODE", "BYTES"), len(rows)):
        rows.append((message_id, f"T_JOB_1D_{metric}", EPOCH, None, count_payload))
    expected = [("a", None, 31, 5), ("b", 7, None, 1)]
    assert_same_rows(run("period_usage_from_grains", avro_messages=rows), expected)


def test_jobs_reject_missing_or_misaligned_period(spark, odd_dir):
    with pytest.raises(ValueError, match="first_day and last_day"):
        jobs()["restate_hourly_bytes"](spark, odd_dir)
    with pytest.raises(ValueError, match="five-minute boundary"):
        jobs()["period_usage_from_grains"](
            spark, odd_dir, NOON + timedelta(microseconds=1)
        )


def test_restatement_emits_message_for_each_changed_total(spark, tmp_path, folder):
    requests = [("same", NOON), ("low", NOON), ("stray", NOON - timedelta(days=1))]
    messages = [
        (message_id, 0, NOON, None, payload(host=host, timestamp=timestamp.isoformat()))
        for message_id, (host, timestamp) in enumerate(requests)
    ]
    published_totals = enumerate([("same", 100), ("low", 100), ("low", 1), ("gone", 5)])
    updates = [
        (update_id, EPOCH, format_time_label(NOON), *total)
        for update_id, total in published_totals
    ]
    data_dir = write_tables(tmp_path, log_messages=messages, byte_updates=updates)

    audit_df = jobs()["byte_restatement_job"](spark, data_dir, folder.path)

    expected_changes = [("gone", 5, 0, "cleared"), ("low", 1, 100, "raised")]
    assert_same_rows(audit_df.drop("stat_date"), expected_changes)
    written_df = spark.read.parquet(f"{folder.path}/2025-03-05-to-2025-03-11/messages")
    expected = [
        (
            f"202503052100_{host}",
            wire.encode(2, "202503052100", host, size),
            "T_JOB_1H_BYTES",
        )
        for host, size in (("gone", 0), ("low", 100))
    ]
    assert_same_rows(written_df, expected)


def test_error_budget_burn_uses_time_based_not_row_based_windows(run):
    counts = [(0, 200, 90), (0, 503, 10), (5, 200, 100), (6, 404, 200), (24, 200, 0)]
    rows = [(hour(offset), "a", status, count) for offset, status, count in counts]
    expected = [
        (hour(0), "a", 100, 10, 100.0, 100.0, 100.0),
        (hour(5), "a", 100, 0, 0.0, 50.0, 50.0),
        (hour(6), "a", 200, 0, 0.0, 0.0, 25.0),
        (hour(24), "a", 0, 0, None, None, 0.0),
    ]
    assert_same_rows(run("error_budget_burn", status_totals=rows), expected)


def test_surge_requires_five_samples_and_deviation_of_six_mads(run):
    daily_counts = {
        "even": [10, 11, 12, 13, 14, 35],
        "flat": [7, 7, 7, 7, 1],
        "young": [1, 1, 1, 99],
    }
    rows = [
        (hour(24 * day), host, 200, count)
        for host, counts in daily_counts.items()
        for day, count in enumerate(counts)
    ]
    expected = [
        (hour(120), "even", 35, 12.5, 1.5, 15.0),
        (hour(96), "flat", 1, 7.0, 0.0, -6.0),
    ]
    assert_same_rows(run("traffic_surges", status_totals=rows), expected)


def test_cube_counts_duplicate_rows_but_deduplicates_clients(run):
    rows = [
        *[make_request_row(1, NOON)] * 2,
        make_request_row(2, NOON, 499),
        make_request_row(3, NOON, 1000),
    ]
    cube_df = run("traffic_cube", access_log=rows)
    expected = [
        (0, NOON.date(), "a", "GET", 2, 2, 2, 1),
        (0, NOON.date(), "a", "GET", 4, 1, 1, 1),
        (11, None, "a", None, None, 3, 3, 1),
        (15, None, None, None, None, 3, 3, 1),
    ]
    assert_same_rows(cube_df.filter("rolled_up IN (0, 11, 15)"), expected)
    assert cube_df.count() == 8 * 2 + 8


def test_peak_second_can_fall_outside_peak_minute(run):
    rows = [
        make_request_row(n, after(offset))
        for n, offset in enumerate([0, 0.999, 61, 61.5, 119])
    ]
    expected = [("202503050000", "a", 5, 2, int(NOON.timestamp()), 3, "202503052101")]
    assert_same_rows(run("peak_request_rate", access_log=[*rows, rows[2]]), expected)


def test_recovery_is_strictly_after_failure_and_within_one_hour(run):
    requests = [
        (-0.001, 503),
        (0, 500),
        (0, 200),
        (1, 404),
        (3600, 301),
        (3600, 200),
        (3600, 599),
    ]
    rows = [
        make_request_row(n, after(offset), status)
        for n, (offset, status) in enumerate(requests)
    ]
    rows.append(make_request_row(7, after(7200.001)))
    expected = [
        (0, "a", 503, 2, 1),
        (1, "a", 500, 4, 3_600_000),
        (6, "a", 599, None, None),
    ]
    assert_same_rows(run("failed_request_recovery", access_log=rows), expected)


def test_response_size_uses_only_hours_in_both_job_outputs(run):
    counts = [(hour(0), "a", 200, 3), (hour(0), "a", 404, 1), (hour(1), "a", 200, 9)]
    sizes = [(hour(0), "a", 10), (hour(2), "a", 7), (hour(0), "b", 1)]
    report_df = run("reconcile_job_outputs", status_totals=counts, byte_totals=sizes)
    expected = [("a", 1, 1, 1, 4, 10, 2.5), ("b", 0, 0, 1, 0, 0, None)]
    assert_same_rows(report_df, [("202503050000", *row) for row in expected])


def test_host_normalization_strips_port_before_trailing_dot(run):
    hosts = [" A.example.:80", "a.example", "a.example:80.", "É.example"]
    rows = [(hour(0), host, 2**n) for n, host in enumerate(hosts)]
    expected = [("a.example", 3, 2), ("a.example:80", 4, 1), ("É.example", 8, 1)]
    assert_same_rows(
        run("canonical_host_rollup", byte_totals=rows).drop("stat_date"), expected
    )


def test_weeks_start_on_monday_and_months_at_utc_midnight(run):
    counts_by_label = {
        "202503010800": 1,
        "202503010900": 2,
        "202503030900": 4,
        "202502300000": 8,
    }
    rows = [(label, "a", 200, count) for label, count in counts_by_label.items()]
    counts_by_grain = {
        "1d": {"0228": 1, "0301": 2, "0303": 4},
        "1w": {"0224": 3, "0303": 4},
        "1mo": {"0201": 1, "0301": 6},
    }
    expected = [
        (grain, f"2025{day}0000", "a", 200, count)
        for grain, counts in counts_by_grain.items()
        for day, count in counts.items()
    ]
    assert_same_rows(run("status_calendar_rollup", status_totals=rows), expected)


def test_status_is_truncated_before_filtering(run):
    requests = [(199.9, 1), ("200", 2), (299.9, 4), (300, 8), (1000, 16)]
    rows = [
        (size, 0, NOON, None, payload(status=status, bytes=size))
        for status, size in requests
    ]
    expected = [("202412301500", "a.example", 6, 9)]
    assert_same_rows(run("bytes_by_status_filter", log_messages=rows), expected)


def test_history_orders_versions_by_update_id_and_allows_negative_increments(run):
    updates = [(9, 20, 4), (3, 10, 5), (7, 20, 12), (3, 10, 5)]
    rows = [
        (update_id, after(second), "label", "a", size)
        for update_id, second, size in updates
    ]
    duration_seconds = unix_seconds("valid_to") - unix_seconds("valid_from")
    history_df = run("byte_update_history", byte_updates=rows)
    expected = [(3, 1, 10, 5), (7, 2, 0, 7), (9, 3, None, -8)]
    assert_same_rows(
        history_df.select("update_id", "version", duration_seconds, "increment"),
        expected,
    )


def test_compaction_keeps_latest_total_even_if_lower(run):
    rows = [
        (update_id, EPOCH, "label", "a", 200, count)
        for update_id, count in [(1, 8), (2, 3), (1, 8)]
    ]
    compacted_df = run("status_upsert_compaction", status_updates=rows)
    assert_same_rows(compacted_df.drop("flushed_at"), [("label", "a", 200, 3, 2, 2)])


def test_dead_letter_matching_is_null_safe_on_key_and_payload(run):
    status_topic = "HTTPCODE_VALIDATOR_FAILED"
    bytes_topic = "BYTES_VALIDATOR_FAILED"
    dead_letters = [
        (1, status_topic, None),
        (1, status_topic, None),
        (2, bytes_topic, None),
    ]
    dead_letters += [
        (3, bytes_topic, "{"),
        (4, status_topic, "{"),
        (5, status_topic, "{"),
        (6, "other", "["),
    ]
    rows = [
        (message_id, topic, NOON, None, text)
        for message_id, topic, text in dead_letters
    ]
    assert_same_rows(
        run("dead_letter_reconcile", dead_letters=rows), [(3, None, "{", 2, 1)]
    )


def test_local_day_starts_nine_hours_before_utc_day(run):
    rows = [
        make_request_row(1, after(3 * 3600 - 0.001)),
        *[make_request_row(2, after(3 * 3600))] * 2,
    ]
    expected = [
        ("utc", "202503050000", "a", 3, 3),
        ("local", "202503050000", "a", 1, 1),
        ("local", "202503060000", "a", 2, 2),
    ]
    assert_same_rows(run("day_boundaries", access_log=rows), expected)


def test_growth_trend_requires_48_hours_with_traffic(run):
    rows = [(hour(24 * day), "doubling", 2**day) for day in range(48)]
    rows += [(hour(offset), "idle at first", offset) for offset in range(48)]
    assert_same_rows(
        run("host_growth_trend", byte_totals=rows), [("doubling", 48, 2.0, 2.0**77)]
    )


def test_validation_rules_are_audited_independently(run):
    rows = [
        (1, "", None, "192.0.2.1", "", "", "999.9", "2147483647", ""),
        (2, None, "a", "192.0.2.01", None, "/", "0", None, "agent/1"),
        (3, "0", "a", "192.0.2.1\n", "GET", "/", "-", "-0.5", "agent/1"),
    ]
    expected = [
        (1, "", True, True, True),
        (2, "bytes,method,timestamp", False, True, False),
        (3, "", False, False, True),
    ]
    assert_same_rows(run("validation_rule_audit", text_log=rows), expected)


def test_deltas_roll_up_to_every_grain_even_if_zero(run):
    deltas_by_label = {
        "202503060854": 1,
        "202503060855": 2,
        "202503060900": 0,
        "202503062400": 4,
    }
    rows = [
        (n, EPOCH, label, "a", size)
        for n, (label, size) in enumerate(deltas_by_label.items())
    ]
    totals_by_grain = {
        "5m": {"060850": 1, "060855": 2, "060900": 0},
        "1h": {"060800": 3, "060900": 0},
        "1d": {"050000": 3, "060000": 0},
    }
    expected = [
        (grain, f"202503{start}", "a", size)
        for grain, totals in totals_by_grain.items()
        for start, size in totals.items()
    ]
    assert_same_rows(run("byte_deltas_all_grains", byte_deltas=rows), expected)


def test_time_label_is_parsed_strictly_and_mapped_to_utc_day(run):
    invalid_labels = [" 202412310000", "202502290000", "202412312400"]
    parsed_df = run(
        "parse_stat_date",
        byte_totals=[(label, "a", 1) for label in ["202412310000", *invalid_labels]],
    )
    expected = [
        ("202412310000", 1735570800, "202412300000"),
        *((label, None, None) for label in invalid_labels),
    ]
    assert_same_rows(parsed_df.drop("hostname", "bytes"), expected)
