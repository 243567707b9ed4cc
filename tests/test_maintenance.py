"""Test table maintenance jobs for idempotency, crash recovery and out-of-order input."""

from __future__ import annotations

import zlib
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from logtally.operators.sql import REQUESTS
from logtally.plans import sql
from logtally.plans.backfill import bytes_backfill_job, status_backfill_job
from logtally.plans.dead_letters import DeadLetterReplay, dead_letter_replay
from logtally.plans.housekeeping import (
    partition_by_host,
    retention_downsample,
    sample_logs_by_host,
)
from logtally.plans.merges import (
    HourlyBytes,
    HourlyCounts,
    TrafficTotals,
    byte_totals_upsert,
    late_rows_refresh,
    merge_status_deltas,
)
from logtally.sinks.day_table import DayTable
from logtally.sources.tables import read_table
from logtally.streaming.sql import DEAD_LETTER_SINK_SQL
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    at,
    crash_at_publish,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def make_archived_row(request_id, arrival_time, event_time, num_bytes=1):
    return (
        request_id,
        at(arrival_time),
        at(event_time),
        "a",
        "192.0.2.1",
        "GET",
        "/",
        200,
        num_bytes,
        "agent/1",
    )


@pytest.mark.parametrize(
    ("job", "publications"),
    [
        (status_backfill_job, 2),
        (bytes_backfill_job, 2),
        (dead_letter_replay, 2),
        (byte_totals_upsert, 3),
        (merge_status_deltas, 3),
        (merge_status_deltas, 4),
        (late_rows_refresh, 2),
        (retention_downsample, 3),
    ],
)
def test_job_recovers_from_crash_and_is_idempotent(odd_dir, folder, job, publications):
    expected = run_sql(odd_dir, getattr(sql, f"{job.__name__.upper()}_SQL"))
    with crash_at_publish(publications, after=False):
        job(folder.spark, odd_dir, folder.path)
    for _ in range(2):
        assert_same_rows(job(folder.spark, odd_dir, folder.path), expected)


def test_backfill_rerun_does_not_duplicate_dead_letters(spark, odd_dir, folder):
    for _ in range(2):
        status_backfill_job(spark, odd_dir, folder.path)
    dead_letters = DayTable.open(folder / "dead_letters").read()
    expected = run_sql(odd_dir, DEAD_LETTER_SINK_SQL).drop_columns("error_value")
    assert_same_rows(dead_letters.select(*expected.column_names), expected)


def test_backfill_overwrites_only_requested_partitions(spark, tmp_path, folder):
    def write_archive(name, num_bytes):
        timestamps = (f"2025-03-0{day}T23:59:59" for day in (1, 2, 3))
        rows = [
            make_archived_row(i, ts, ts, num_bytes) for i, ts in enumerate(timestamps)
        ]
        return write_tables(tmp_path / name, access_log=rows)

    day = date(2025, 3, 2)
    bytes_backfill_job(spark, write_archive("old", 1), folder.path)
    totals = bytes_backfill_job(
        spark, write_archive("new", 7), folder.path, first_day=day, last_day=day
    )

    expected = [("202503010000", 1), ("202503020000", 7), ("202503030000", 1)]
    assert_same_rows(
        totals.filter("grain = '1d'").select("stat_date", "bytes"), expected
    )
    assert totals.count() == 3 * 4


def test_single_late_row_does_not_overwrite_existing_partition(spark, tmp_path, folder):
    def run_backfill(name, rows, **date_range):
        data_dir = write_tables(tmp_path / name, access_log=rows)
        totals = bytes_backfill_job(spark, data_dir, folder.path, **date_range)
        return totals.filter("grain = '1d'").select("stat_date", "bytes")

    day1 = "2025-03-01T10:00"
    day2 = "2025-03-02T10:00"
    day2_rows = [
        make_archived_row(2, day2, day2, 500),
        make_archived_row(3, day2, day1, 7),
    ]
    run_backfill("first", [make_archived_row(1, day1, day1, 10_000)])
    with pytest.raises(ValueError, match="on 2025-03-01;"):
        run_backfill("second", day2_rows)

    totals = run_backfill("second", day2_rows, first_day=date(2025, 3, 2))
    assert_same_rows(totals, [("202503010000", 10_000), ("202503020000", 500)])


def test_backfill_clears_day_without_input_and_keeps_out_of_range_rejects(
    spark, tmp_path, folder
):
    day1 = "2025-03-01T10:00"
    day2 = "2025-03-02T10:00"
    target_day = date(2025, 3, 2)
    invalid_rows = [
        make_archived_row(1, day1, day1, -1),
        make_archived_row(2, day2, day2, -1),
    ]
    old_rows = [*invalid_rows, make_archived_row(3, day2, day2)]
    bytes_backfill_job(
        spark, write_tables(tmp_path / "old", access_log=old_rows), folder.path
    )
    new_dir = write_tables(
        tmp_path / "new", access_log=[make_archived_row(4, day1, day1, -1)]
    )

    assert bytes_backfill_job(
        spark, new_dir, folder.path, target_day, target_day
    ).isEmpty()
    assert_same_rows(
        DayTable.open(folder / "quarantine").read().select("request_id"), [(1,)]
    )


def test_every_dead_letter_is_recovered_or_rejected_with_error_code(
    spark, data_dir, folder
):
    dead_letters = read_table(spark, data_dir, "dead_letters")
    replay = DeadLetterReplay(folder)
    replay.run(dead_letters)
    replay.run(dead_letters)
    rejected = replay.still_rejected().filter(col("error_code").isNotNull())
    processed_ids = (
        replay.recovered.read().select("letter_id").union(rejected.select("letter_id"))
    )
    assert_same_rows(processed_ids, dead_letters.select("letter_id").distinct())


def test_upsert_ignores_stale_updates(spark, odd_dir, folder):
    updates = read_table(spark, odd_dir, "byte_updates")
    HourlyBytes(folder).seed(read_table(spark, odd_dir, "byte_totals"))
    for batch_filter in ("update_id > 5000", "update_id < 7000"):
        HourlyBytes(folder).upsert(updates.filter(batch_filter))
    assert_same_rows(
        HourlyBytes(folder).read(), run_sql(odd_dir, sql.BYTE_TOTALS_UPSERT_SQL)
    )


def test_deltas_are_applied_exactly_once_across_overlapping_batches(
    spark, odd_dir, folder
):
    deltas = read_table(spark, odd_dir, "status_deltas")
    HourlyCounts(folder).seed(read_table(spark, odd_dir, "status_totals"))
    for batch_filter in (
        "delta_id > 5000",
        "delta_id % 2 = 0",
        "false",
        "delta_id < 7000",
    ):
        HourlyCounts(folder).add(deltas.filter(batch_filter))

    counts = HourlyCounts(folder)
    assert_same_rows(counts.read(), run_sql(odd_dir, sql.MERGE_STATUS_DELTAS_SQL))
    assert (
        counts.journal.read().count() + counts.quarantine.read().count()
        == deltas.count()
    )


def test_refresh_rewrites_only_affected_partitions(spark, folder):
    rows = [
        make_archived_row(1, "2025-03-01T10:00", "2025-03-01T10:00"),
        make_archived_row(2, "2025-03-02T10:00", "2025-03-02T10:00"),
        make_archived_row(3, "2025-03-02T10:00:00.000001", "2025-03-01T10:30"),
    ]
    for row_count in (2, 3, 3):
        totals = TrafficTotals(folder)
        totals.refresh(
            spark.createDataFrame(to_arrow_table("access_log", rows[:row_count]))
        )

    assert totals.table.version == 1
    assert (totals.table.folder / "_version-1").names("day=") == ["day=2025-03-01"]
    daily_totals = (
        totals.read().filter("grain = '1d'").select("stat_date", "requests", "action")
    )
    assert_same_rows(
        daily_totals, [("202503010000", 2, "updated"), ("202503020000", 1, "kept")]
    )


def test_retention_cutoff_advances_between_runs(spark, odd_dir, folder):
    retention_downsample(spark, odd_dir, folder.path, today=date(2025, 3, 2))
    result = retention_downsample(spark, odd_dir, folder.path, today=date(2025, 3, 5))
    assert_same_rows(result, run_sql(odd_dir, sql.RETENTION_DOWNSAMPLE_SQL))


def test_retention_deletes_downsampled_hourly_rows_from_disk(spark, odd_dir, folder):
    result = retention_downsample(spark, odd_dir, folder.path)
    files = Path(folder.path, "totals").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == result.count()


@pytest.mark.parametrize("days", [0, 366])
def test_retention_rejects_out_of_range_days(spark, odd_dir, folder, days):
    with pytest.raises(ValueError, match="1 to 365"):
        retention_downsample(spark, odd_dir, folder.path, retention_days=days)
    assert not folder.exists()


def test_host_shard_is_crc32_modulo_shard_count(spark, data_dir):
    query = (
        "SELECT hostname, count(*), sum(request_count) FROM status_deltas GROUP BY ALL"
    )
    host_totals = collect_sorted_rows(run_sql(data_dir, query))
    expected = [(*row, zlib.crc32(row[0].encode()) % 3) for row in host_totals]
    assert_same_rows(partition_by_host(spark, data_dir, shards=3), expected)


def test_stratified_sample_is_uniform_weighted_and_deterministic(
    spark, data_dir, tmp_path
):
    query = f"""
        WITH {REQUESTS}
        SELECT hostname, status // 100, list_sort(list(request_id))
        FROM distinct_rows GROUP BY ALL"""
    sample = collect_sorted_rows(sample_logs_by_host(spark, data_dir))
    weights_by_stratum = defaultdict(dict)
    for request_id, host, status_class, _, weight in sample:
        weights_by_stratum[host, status_class][request_id] = weight

    in_lower_half = []
    for host, status_class, ids in collect_sorted_rows(run_sql(data_dir, query)):
        weights = weights_by_stratum.pop((host, status_class))
        assert set(weights) <= set(ids)
        assert len(weights) == min(len(ids), 50)
        assert sum(weights.values()) == pytest.approx(len(ids))
        in_lower_half += [
            sampled_id < ids[len(ids) // 2] for sampled_id in weights if len(ids) > 100
        ]
    assert not weights_by_stratum
    assert (
        abs(sum(in_lower_half) - len(in_lower_half) / 2) < 2 * len(in_lower_half) ** 0.5
    )

    reversed_rows = collect_sorted_rows(run_sql(data_dir, "FROM access_log"))[::-1]
    reordered_dir = write_tables(tmp_path, access_log=reversed_rows)
    assert_same_rows(sample_logs_by_host(spark, reordered_dir), sample)
