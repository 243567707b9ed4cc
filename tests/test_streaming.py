"""Tests for streaming jobs other than statistics. Each batch restarts from the checkpoint."""

from __future__ import annotations

import os
from collections import Counter
from itertools import groupby
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import concat, lit, rand, sha2, spark_partition_id

from logtally.operators.sql import EVENTS, label
from logtally.sinks.batch_log import BatchLog
from logtally.sinks.handover import BatchQueue
from logtally.sources.replay import Replay
from logtally.sources.streams import json_lines_stream
from logtally.sources.tables import read_table
from logtally.streaming import sql
from logtally.streaming.alerts import BaselineAlerts, ErrorAlerts, SilentHosts
from logtally.streaming.clients import ClientSessions
from logtally.streaming.consumers import AvroConsumer, DailyBytes, joined_feeds
from logtally.streaming.ingest import (
    DeadLetterSink,
    LogIngest,
    PayloadDeduplicator,
    ThroughputMonitor,
)
from logtally.streaming.job import UpsertJob
from logtally.streaming.lateness import (
    ClosedHours,
    WatermarkTotals,
    late_byte_totals,
    stream_closed_hours,
    stream_watermark_totals,
)
from logtally.streaming.takeover import DEFAULT_HANDOVER, WarmStartJob
from tests import wire
from tests.support import (
    EPOCH,
    FileStreamInput,
    assert_same_rows,
    at,
    crash_at_publish,
    payload,
    collect_sorted_rows,
    run_sql,
)


def dead_letters(stream, folder, _):
    dead_letters_df = DeadLetterSink(stream, folder).drain().letters.read()
    return dead_letters_df.drop("letter_id", "shard", "arrived_at", "batch_id")


def throughput(stream, folder, _):
    return ThroughputMonitor(stream, folder).drain().rates()


def resends(stream, folder, _):
    return PayloadDeduplicator(stream, folder).drain().totals()


def late_data(stream, folder, _):
    return UpsertJob(late_byte_totals(stream), folder).drain().table.current()


def sessions(stream, folder, _):
    return ClientSessions(stream, folder).drain().sessions()


def warm_start(stream, folder, data_dir):
    initial_df = read_table(folder.spark, data_dir, "byte_totals")
    return (
        WarmStartJob(initial_df, stream, folder, DEFAULT_HANDOVER)
        .drain()
        .table.current()
    )


def daily_bytes(stream, folder, _):
    return DailyBytes(stream, folder).drain().table.current()


def error_alerts(stream, folder, _):
    return ErrorAlerts(stream, folder).drain().table.current()


def baseline_alerts(stream, folder, data_dir):
    history_df = read_table(folder.spark, data_dir, "status_totals")
    return BaselineAlerts(stream, history_df, folder).drain().table.current()


def silences(stream, folder, _):
    return SilentHosts(stream, folder).drain().silences()


def read_state_store(folder, stage):
    return folder.spark.read.format("statestore").load(
        (folder / "_checkpoints" / stage).path
    )


@pytest.mark.parametrize(
    ("run", "table", "statement"),
    [
        pytest.param(*case, id=case[0].__name__)
        for case in (
            (dead_letters, "log_messages", sql.DEAD_LETTER_SINK_SQL),
            (throughput, "log_messages", sql.STREAM_THROUGHPUT_SQL),
            (resends, "log_messages", sql.STREAM_DROP_RESENDS_SQL),
            (late_data, "log_messages", sql.STREAM_LATE_DATA_SQL),
            (sessions, "log_messages", sql.STREAM_CLIENT_SESSIONS_SQL),
            (warm_start, "log_messages", sql.STREAM_WARM_START_SQL),
            (daily_bytes, "byte_updates", sql.STREAM_UPDATES_TO_DAILY_SQL),
            (error_alerts, "status_deltas", sql.STREAM_ERROR_ALERTS_SQL),
            (baseline_alerts, "status_deltas", sql.STREAM_BASELINE_ALERTS_SQL),
            (silences, "byte_deltas", sql.STREAM_SILENT_HOSTS_SQL),
        )
    ],
)
def test_tolerates_reordering_batching_and_crash(
    odd_dir, tmp_path, folder, run, table, statement
):
    rows = collect_sorted_rows(run_sql(odd_dir, f"FROM {table}"))
    source = FileStreamInput(folder.spark, tmp_path, table)
    source.deliver(*rows[-1::-9])
    run(source.stream(), folder, odd_dir)
    del rows[-1::-9]
    source.deliver(*rows[1::2])
    with crash_at_publish(1):
        run(source.stream(), folder, odd_dir)
    source.deliver(*rows[::2])

    assert_same_rows(run(source.stream(), folder, odd_dir), run_sql(odd_dir, statement))


def test_ingest_reads_each_file_once_and_partitions_events_by_day(
    spark, tmp_path, folder
):
    input_dir = tmp_path / "logs"
    input_dir.mkdir()
    files = {
        "first.log": [payload(), payload(), "cut"],
        "second.log": [payload(timestamp="2025-01-01T08:59:59.9+09:00", path=" /가 ")],
    }
    for name, lines in files.items():
        (input_dir / name).write_text("\n".join(lines), encoding="utf-8")
        job = LogIngest(json_lines_stream(spark, str(input_dir)), folder).drain()

    events_df = job.events.read().select("event_time", "path")
    default_row = (at("2024-12-30T06:19:01"), "/")
    assert_same_rows(
        events_df, [default_row, default_row, (at("2024-12-31T23:59:59"), " /가 ")]
    )
    assert job.events.batch(1).names("day=") == ["day=2024-12-31"]
    assert_same_rows(
        job.quarantine.read().select("payload", "error_code"), [("cut", "MALFORMED")]
    )


def test_hour_is_published_once_when_grace_period_ends(spark, tmp_path, folder):
    source = FileStreamInput(spark, tmp_path)

    def run_batch(arrival_time, *event_times):
        payloads = (payload(timestamp=f"2025-03-05T{time}Z") for time in event_times)
        source.deliver_payloads(*payloads, arrived_at=at(f"2025-03-05T{arrival_time}"))
        job = ClosedHours(source.stream(), folder).drain()
        return job.hours.read().select("stat_date", "requests")

    assert_same_rows(
        run_batch("01:59:59.9", "00:10", "00:50", "02:00", "03:00", "bad"), []
    )
    assert_same_rows(run_batch("02:00", "00:59", "01:30"), [("202503050900", 2)])
    assert_same_rows(run_batch("00:30", "00:20"), [("202503050900", 2)])
    assert (
        read_state_store(folder, "hours").filter("key.hostname IS NOT NULL").count()
        == 2
    )
    job = ClosedHours(source.stream(), folder)
    job.finish()

    expected_hours = [("202503050900", 2), ("202503051000", 1), ("202503051100", 1)]
    assert_same_rows(run_batch("02:01", "02:00"), expected_hours)
    assert_same_rows(
        job.gate.diverted.read().select("message_id"), [(3,), (5,), (7,), (8,)]
    )
    assert_same_rows(job.gate.rejected.read().select("message_id"), [(4,)])
    assert (
        read_state_store(folder, "hours").filter("key.hostname IS NOT NULL").isEmpty()
    )


def test_watermark_drops_late_events_and_is_capped_at_arrival_time(
    spark, tmp_path, folder
):
    source = FileStreamInput(spark, tmp_path)
    batches = {
        "2025-03-05T00:01": ["2025-03-05T00:00Z", "2036-01-01T00:00Z"],
        "2025-03-05T03:00": ["2025-03-05T00:01Z", "2025-03-05T03:00Z"],
        "2025-03-05T03:01": ["2025-03-05T00:02Z", "2025-03-05T02:30Z"],
    }
    for arrival, times in batches.items():
        source.deliver_payloads(
            *(payload(timestamp=ts) for ts in times), arrived_at=at(arrival)
        )
        job = WatermarkTotals(source.stream(), folder).drain()

    counts = {
        "202503050900": 2,
        "202503051130": 1,
        "202503051200": 1,
        "203601010900": 1,
    }
    five_minute_df = job.totals().filter("grain = '5m'")
    assert_same_rows(five_minute_df.select("stat_date", "count"), counts.items())
    assert_same_rows(
        job.totals().groupBy("grain").sum("count"), [("5m", 5), ("1h", 5), ("1d", 5)]
    )
    assert read_state_store(folder, "totals").count() == 2


@pytest.mark.parametrize(
    ("tables", "deliveries"), [("sample_dir", 1), ("sample_dir", 6), ("odd_dir", 3)]
)
def test_watermark_drops_same_events_regardless_of_batching(
    spark, request, tables, deliveries
):
    data_dir = request.getfixturevalue(tables)
    statement = f"""
        WITH {EVENTS}
        SELECT floor(epoch(arrived_at))::BIGINT, second, {label("second", 300)}, hostname, httpcode
        FROM log_events"""
    events = collect_sorted_rows(run_sql(data_dir, statement))
    max_event_time, counts = float("-inf"), Counter()
    for arrival_time, group in groupby(events, lambda event: event[0]):
        previous_max = max_event_time
        for _, event_time, *key in group:
            counts[tuple(key)] += event_time >= previous_max - 3600
            max_event_time = max(max_event_time, min(event_time, arrival_time))

    totals = stream_watermark_totals(spark, data_dir, deliveries=deliveries).filter(
        "grain = '5m'"
    )
    assert counts.total() < len(events)
    assert_same_rows(
        totals.drop("grain", "bytes"), [(*key, n) for key, n in counts.items() if n]
    )


def test_batch_log_consumer_reads_each_batch_once_regardless_of_file_age(folder):
    log = BatchLog(folder / "log", "month long")
    for months in ([1, 2], [3, 9]):
        for month in months:
            log.append(folder.spark.range(month, month + 1, 1, 1).toDF("month"), month)
            mtime = at(f"2025-{month:02}-01").timestamp()
            for path in Path(log.batch(month).path).iterdir():
                os.utime(path, (mtime, mtime))
        consumer = UpsertJob(
            log.stream().groupBy("month").count(), folder, ["month"]
        ).drain()
    assert_same_rows(consumer.table.current(), [(1, 1), (2, 1), (3, 1), (9, 1)])


def test_batch_queue_cleanup_retains_unread_and_previous_run_batches(folder):
    queue = BatchQueue(folder, "n long")
    queue.batch(0).create()
    for batch_id in range(6):
        queue.claim(batch_id)
        queue.batch(batch_id).create()
    for flush_id in (7, 8, 8):
        queue.tidy(flush_id)
        assert queue.batch_ids() == [0, 1, 2, 3, 4, 5]
    queue.tidy(9)
    assert queue.batch_ids() == [0, 4, 5]


@pytest.mark.parametrize("make_job", [ClosedHours, WatermarkTotals])
def test_lateness_job_restarts_after_purging_old_increments(
    spark, tmp_path, folder, make_job
):
    source = FileStreamInput(spark, tmp_path)
    job = make_job(source.stream(), folder)
    for minute in range(8):
        event_time = at(f"2025-03-05T00:{minute:02}")
        source.deliver_payloads(
            payload(timestamp=event_time.isoformat()), arrived_at=event_time
        )
        if minute < 7:
            job.drain()
    assert len(job.gate.on_time.batch_ids()) <= 4
    with crash_at_publish(2):
        job.drain()

    job = make_job(source.stream(), folder)
    if make_job is ClosedHours:
        job.finish()
        counts_df = job.hours.read().select("stat_date", "requests")
    else:
        counts_df = (
            job.drain().totals().filter("grain = '1h'").select("stat_date", "count")
        )
    assert_same_rows(counts_df, [("202503050900", 8)])


def test_hours_are_finalized_across_multiple_batches(spark, odd_dir, folder):
    stream_closed_hours(spark, odd_dir, folder.path)
    assert (
        spark.read.parquet((folder / "hours").path)
        .select("batch_id")
        .distinct()
        .count()
        > 2
    )


def test_unchanged_daily_total_is_not_republished(spark, tmp_path, folder):
    source = FileStreamInput(spark, tmp_path, "byte_updates")
    for update_id, size in ((9, 90), (5, 50), (10, 90), (11, 20)):
        source.deliver((update_id, EPOCH, "202503051200", "a", size))
        job = DailyBytes(source.stream(), folder).drain()
    assert_same_rows(job.table.read().select("batch_id", "bytes"), [(0, 90), (3, 20)])


def test_avro_consumer_ignores_stale_updates(spark, tmp_path, folder):
    source = FileStreamInput(spark, tmp_path, "avro_messages")
    for record_id, total in ((5, 50), (9, 20), (7, 70)):
        source.deliver(
            (record_id, "topic", EPOCH, None, wire.encode(2, "label", "a", total))
        )
        consumer = AvroConsumer(source.stream(), folder).drain()
    assert_same_rows(
        consumer.totals.current(), [("topic", "label_a", "label", "a", None, 20, 9)]
    )


def test_feeds_are_joined_regardless_of_arrival_delay(spark, tmp_path, folder):
    status_source = FileStreamInput(spark, tmp_path, "status_deltas")
    byte_source = FileStreamInput(spark, tmp_path, "byte_deltas")

    def run_join():
        job = UpsertJob(
            joined_feeds(status_source.stream(), byte_source.stream()), folder
        ).drain()
        return (
            job.table.current().filter("stat_date = '202503051200'").drop("stat_date")
        )

    status_source.deliver_deltas(
        ("202503051201", "a", 200, 4), ("203601010000", "a", 200, 1)
    )
    assert_same_rows(run_join(), [("a", 4, None, None)])
    byte_source.deliver_deltas(("202503051204", "a", 10))
    assert_same_rows(run_join(), [("a", 4, 10, 2.5)])


def test_alert_is_retracted_when_late_rows_lower_error_rate(spark, tmp_path, folder):
    source = FileStreamInput(spark, tmp_path, "status_deltas")

    def run_and_get_alert_minutes(*deltas):
        source.deliver_deltas(*deltas)
        alerts = error_alerts(source.stream(), folder, None).collect()
        return sorted(int(alert.window_start[-2:]) for alert in alerts)

    threshold_deltas = [("202503051210", "a", 500, 2), ("202503051210", "a", 200, 18)]
    assert run_and_get_alert_minutes(*threshold_deltas) == [6, 7, 8, 9, 10]
    assert run_and_get_alert_minutes(("202503051208", "a", 200, 1)) == [9, 10]
    assert (
        ErrorAlerts(source.stream(), folder).table.read().filter("withdrawn").count()
        == 3
    )


def test_late_rows_shorten_then_retract_inactivity_gap(spark, tmp_path, folder):
    source = FileStreamInput(spark, tmp_path, "byte_deltas")

    def run_and_get_gaps(*host_events):
        source.deliver_deltas(
            *((f"20250305{time}", host, 0) for host, time in host_events)
        )
        return silences(source.stream(), folder, None).select(
            "next_seen", "gap_minutes"
        )

    assert_same_rows(run_and_get_gaps(("a", "1000"), ("b", "1300")), [(None, 180)])
    assert_same_rows(run_and_get_gaps(("a", "1230")), [("202503051230", 150)])
    assert_same_rows(run_and_get_gaps(("a", "1200")), [("202503051200", 120)])
    assert_same_rows(run_and_get_gaps(("a", "1100")), [])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ErrorAlerts, "status_deltas"),
        (SilentHosts, "byte_deltas"),
        (DailyBytes, "byte_updates"),
    ],
)
def test_batch_writes_only_its_keys_without_reading_output(
    odd_dir, tmp_path, folder, job, table
):
    source = FileStreamInput(folder.spark, tmp_path, table)
    source.deliver(*collect_sorted_rows(run_sql(odd_dir, f"FROM {table}")))
    job(source.stream(), folder).drain()
    values = (500, 50) if table == "status_deltas" else (50,)
    source.deliver_deltas(("202503051200", "unseen.example", *values))
    with patch.object(
        BatchLog, "read", side_effect=AssertionError("read its own output")
    ):
        output_table = job(source.stream(), folder).drain().table
    assert_same_rows(
        output_table.read([1]).select("hostname").distinct(), [("unseen.example",)]
    )


def test_replay_delivers_each_row_once_in_order(spark):
    replay = Replay(spark.range(300).orderBy(rand(0)), "id")
    row_counts = []
    for _ in replay:
        delivered_df = spark.read.parquet(replay.inbox.path, recursiveFileLookup=True)
        ids = sorted(row.id for row in delivered_df.collect())
        assert ids == list(range(len(ids)))
        row_counts.append(len(ids))
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2] == 300


def test_replay_batch_of_sorted_rows_is_partitioned_across_all_cores(spark):
    text = concat(*(sha2(concat("id", lit(salt)), 512) for salt in "ab"))
    replay = Replay(
        spark.range(0, 200_000, 1, 2).withColumn("text", text), "id", deliveries=2
    )
    for batch_number in replay:
        batch_df = spark.read.parquet((replay.inbox / f"delivery-{batch_number}").path)
        nonempty_partitions = batch_df.select(spark_partition_id()).distinct().count()
        assert nonempty_partitions >= spark.sparkContext.defaultParallelism
