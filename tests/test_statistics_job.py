"""Multi-batch tests for the statistics jobs, including restarts and crash recovery."""

from __future__ import annotations

import shutil
import time
from dataclasses import replace
from unittest.mock import patch

import pytest

from logtally.functions.buckets import PUBLISHED_GRAINS
from logtally.operators.sql import EVENTS, by_grain, label, filter_valid_labels
from logtally.operators.totals import message_totals
from logtally.sinks.kafka import KafkaPublisher
from logtally.sources.folders import empty_table
from logtally.sources.streams import as_avro_messages, as_log_messages
from logtally.sources.tables import SCHEMAS, read_table
from logtally.statistic import BYTES, STATUS
from logtally.storage import Folder
from logtally.streaming.deltas import DeltaFeed, stream_minute_deltas
from logtally.streaming.job import STATE_DEFAULTS, StreamJob, stop_all
from logtally.streaming.settings import JobSettings
from logtally.streaming.sql import BYTES_STREAM_JOB_SQL, STATUS_STREAM_JOB_SQL
from logtally.streaming.statistics import (
    StatisticsJob,
    bytes_upsert_sink,
    status_upsert_sink,
)
from logtally.streaming.totals import stream_changed_totals
from logtally.streaming.upkeep import (
    AutoCompactingJob,
    compact_job,
    stream_unattended_upkeep,
)
from tests import wire
from tests.support import (
    EPOCH,
    FileStreamInput,
    assert_same_rows,
    crash_at_publish,
    payload,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamInput(spark, tmp_path)


@pytest.fixture
def settings(inbox, folder):
    return JobSettings(
        "test-job", str(inbox.path), folder.path, [BYTES], flush_seconds=(1, 1, 1)
    )


def totals(job, statistic=BYTES):
    return job.totals(statistic).select(
        "grain", "stat_date", *statistic.dimensions, "total"
    )


def expand_to_all_grains(total):
    labels = {"5m": "202412301515", "1h": "202412301500", "1d": "202412300000"}
    return [
        (grain, stat_date, "a.example", total) for grain, stat_date in labels.items()
    ]


@pytest.mark.parametrize(
    "change",
    [
        {"application_name": "ab"},
        {"application_name": "x" * 25},
        {"application_name": "../elsewhere"},
        {"input": " "},
        {"output": ""},
        {"statistics": []},
        {"statistics": [STATUS, STATUS.registered_as(7)]},
        {"statistics": [STATUS, BYTES.registered_as(1)]},
        {"input_format": "xml"},
        {"input_format": "kafka"},
        {"day_boundary": "noon"},
        {"letter_flush_seconds": 0},
        {"flush_seconds": (10, 30)},
    ],
    ids=str,
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(JobSettings("abc", "in", "out"), **change)


def test_late_message_updates_all_grains_without_double_counting(
    spark, inbox, settings
):
    batches = (
        [payload(bytes=100), payload(bytes=200)],
        [payload(bytes=50), payload(timestamp="2036-01-01T00:00:00Z")],
        [payload(timestamp="2024-12-30T06:16:00Z", bytes=7)],
    )
    for batch in batches:
        inbox.deliver_payloads(*batch)
        job = StatisticsJob(spark, settings).drain()

    actual_df = (
        job.changes(BYTES)
        .filter("stat_date < '2025'")
        .select("grain", "batch_id", "total")
    )
    updates = list(enumerate((300, 350, 357)))
    assert_same_rows(
        actual_df, [(grain, *row) for grain in ("5m", "1h", "1d") for row in updates]
    )


def test_publishes_only_new_or_changed_totals(spark, inbox, settings):
    for size in (0, 0, 5):
        inbox.deliver_payloads(payload(bytes=size))
        job = StatisticsJob(spark, settings).drain()
    hourly_df = job.outputs["T_JOB_1H_BYTES"].read()
    assert_same_rows(hourly_df.select("batch_id", "total"), [(0, 0), (2, 5)])


@pytest.mark.parametrize(
    ("number", "after"),
    [(1, False), (1, True), (2, True), (4, True), (5, True), (7, True)],
    ids=["nothing", "one write", "two writes", "all held", "one grain", "all grains"],
)
def test_output_is_exactly_once_after_crash_at_any_write(
    spark, inbox, settings, number, after
):
    inbox.deliver_payloads(payload(bytes=1), None)
    StatisticsJob(spark, settings).drain()
    inbox.deliver_payloads(payload(bytes=20), "not JSON")
    with crash_at_publish(number, after):
        StatisticsJob(spark, settings).drain()
    inbox.deliver_payloads(payload(bytes=300))

    job = StatisticsJob(spark, settings).drain()

    assert_same_rows(totals(job), expand_to_all_grains(321))
    dead_letters_df = job.dead_letters.read().select("message_id", "msg_key", "payload")
    assert_same_rows(dead_letters_df, [(1, "key", None), (3, "key", "not JSON")])


def test_out_of_order_input_matches_batch_totals_at_all_grains(
    spark, odd_dir, inbox, settings
):
    settings = JobSettings("test-job", settings.input, settings.output)
    messages = collect_sorted_rows(run_sql(odd_dir, "FROM log_messages"))
    for offset in (2, 0, 1):
        inbox.deliver(*messages[offset::3])
        job = StatisticsJob(spark, settings).drain()

    assert [stage.flush_seconds for stage in job.stages()] == [10, 5]
    assert [task.seconds for task in job.chores()] == [30, 60]
    assert len(job.outputs) == 6
    for statistic in (STATUS, BYTES):
        messages_df = read_table(spark, odd_dir, "log_messages")
        expected_df = message_totals(messages_df, statistic, *PUBLISHED_GRAINS)
        assert_same_rows(totals(job, statistic), expected_df)


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_running_job_processes_new_input_and_restores_session_config(
    spark, inbox, settings
):
    job = StatisticsJob(
        spark, replace(settings, letter_flush_seconds=1, flush_seconds=(1, 2, 3))
    )
    with patch("logtally.streaming.job.COMPACTION_SECONDS", 2):
        queries = job.start()
    try:
        for expected in (100, 200):
            inbox.deliver_payloads(payload())
            wait_until(
                lambda: collect_sorted_rows(totals(job))
                == collect_sorted_rows(expand_to_all_grains(expected))
            )
        wait_until(job.outputs["T_JOB_1D_BYTES"].superseded)
    finally:
        stop_all(queries)
    assert not any(spark.conf.get(key, None) for key in STATE_DEFAULTS)


def test_buffered_grains_publish_each_key_once_without_listing_old_batches(
    spark, inbox, settings
):
    job = StatisticsJob(spark, replace(settings, flush_seconds=(1, 3600, 3600)))
    (flush_task,) = job.chores()
    with patch.object(job, "chores", list):
        queries = job.start()
    stop_all(queries[1:])
    with patch.object(
        Folder, "numbers", side_effect=AssertionError("listed old batches")
    ):
        try:
            for size in (1, 20):
                inbox.deliver_payloads(payload(bytes=size))
                queries[0].processAllAvailable()
        finally:
            stop_all(queries)
        flush_task.action()

    published_df = job.changes(BYTES).select("grain", "total")
    assert_same_rows(published_df, [("5m", 1), ("5m", 21), ("1h", 21), ("1d", 21)])
    assert not any((table.folder / "_held").names("") for table in job.outputs.values())


def test_deleting_paths_superseded_by_compaction_loses_no_data(spark, inbox, settings):
    inbox.deliver_payloads(payload(bytes=1), payload(host="b.example"))
    StatisticsJob(spark, settings).drain()
    inbox.deliver_payloads(payload(bytes=20))
    job = StatisticsJob(spark, settings).drain()
    inbox.deliver_payloads(payload(bytes=300))
    with crash_at_publish(5):
        job.drain()
    inbox.deliver_payloads(payload(bytes=4000))

    for path in compact_job(job.folder):
        shutil.rmtree(path)

    assert not any(0 in table.batch_ids() for table in job.outputs.values())
    totals_df = totals(StatisticsJob(spark, settings).drain())
    assert_same_rows(
        totals_df.filter("hostname = 'a.example'"), expand_to_all_grains(4321)
    )
    updates_df = read_table(spark, job.folder.path, "byte_updates").filter(
        "hostname = 'b.example'"
    )
    assert_same_rows(updates_df.select("bytes"), [(100,)])


def test_crash_during_auto_compaction_preserves_totals(spark, inbox, settings):
    inbox.deliver_payloads(payload(bytes=1))
    with patch(
        "logtally.streaming.upkeep.discard", side_effect=OSError("made-up crash")
    ):
        with pytest.raises(OSError, match="made-up crash"):
            AutoCompactingJob(spark, settings, upkeep_batches=1).drain()
    job = AutoCompactingJob(spark, settings, upkeep_batches=1)
    for size in (20, 300):
        inbox.deliver_payloads(payload(bytes=size))
        job.drain()

    assert_same_rows(totals(job), expand_to_all_grains(321))
    assert_same_rows(job.consumer.totals.current().select("total"), [(321,)] * 3)
    first_run_batch_ids = [0]
    assert all(
        table.batch_ids() == first_run_batch_ids for table in job.outputs.values()
    )


def test_auto_compacting_job_loads_state_once_for_all_batches(spark, tmp_path):
    rows = [(message_id, 0, EPOCH, "key", payload()) for message_id in range(6)]
    messages_df = spark.createDataFrame(rows, SCHEMAS["log_messages"])
    messages_df.write.parquet(str(tmp_path / "log_messages.parquet"))

    with patch.object(
        StreamJob, "_launch", autospec=True, side_effect=StreamJob._launch
    ) as launch:
        result_df = stream_unattended_upkeep(
            spark, str(tmp_path), deliveries=3, upkeep_batches=2
        )

    (job,) = (
        call.args[0] for call in launch.call_args_list if call.args[1].name == "totals"
    )
    assert all(table.next_batch_id() == 3 for table in job.outputs.values())
    assert_same_rows(
        result_df.select("totals", "requests", "stored_rows"), [(1, 6, 1)] * 6
    )
    assert not spark.streams.active


def test_job_stops_all_queries_when_one_fails(spark, inbox, settings):
    inbox.deliver_payloads(payload())
    with crash_at_publish(1):
        StatisticsJob(spark, settings).run()
    assert not spark.streams.active


def test_rejects_existing_output_without_checkpoint(spark, inbox, settings):
    inbox.deliver_payloads(payload())
    job = StatisticsJob(spark, settings).drain()
    shutil.rmtree((job.folder / "_checkpoints" / "totals").path)
    with pytest.raises(FileExistsError, match="checkpoint"):
        StatisticsJob(spark, settings).start()
    assert not spark.streams.active


@pytest.mark.parametrize(
    "change", [{"day_boundary": "local"}, {"statistics": [STATUS, BYTES]}]
)
def test_rejects_restart_with_incompatible_settings(spark, settings, change):
    StatisticsJob(spark, settings)
    with pytest.raises(ValueError, match="holds BYTES with utc days"):
        StatisticsJob(spark, replace(settings, **change))


def test_json_lines_input_with_local_day_boundary(spark, tmp_path, settings):
    lines = [payload(timestamp="2024-12-30T15:00:00Z"), "cut", "cut"]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines" / "access.log").write_text("\n".join(lines))
    overrides = {
        "input": str(tmp_path / "lines"),
        "input_format": "json",
        "day_boundary": "local",
    }

    job = StatisticsJob(spark, replace(settings, **overrides)).drain()

    assert_same_rows(
        totals(job).filter("grain = '1d'"), [("1d", "202412310000", "a.example", 100)]
    )
    dead_letters_df = job.dead_letters.read().select("letter_id", "payload").distinct()
    assert_same_rows(dead_letters_df.select("payload"), [("cut",), ("cut",)])


def test_publishes_all_outputs_to_kafka_when_brokers_are_set(
    spark, inbox, settings, monkeypatch
):
    sent = []
    monkeypatch.setattr(
        KafkaPublisher, "send", lambda _, df: sent.extend(collect_sorted_rows(df))
    )
    inbox.deliver_payloads(payload(), "cut")
    overrides = {
        "bootstrap_servers": "broker.example:9092",
        "statistics": [BYTES.registered_as(9)],
    }

    StatisticsJob(spark, replace(settings, **overrides)).drain()

    expected = [
        (
            f"T_JOB_{grain.upper()}_BYTES",
            "_".join(record[:2]).encode(),
            wire.encode(9, *record),
        )
        for grain, *record in expand_to_all_grains(100)
    ]
    headers = [{"key": "message_id", "value": b"1"}]
    assert_same_rows(
        sent, [*expected, ("BYTES_VALIDATOR_FAILED", b"key", b"cut", headers)]
    )


def test_converted_kafka_records_match_table_schemas(spark):
    kafka_df = spark.createDataFrame(
        [(b"key", b"{}", "logs", partition, 5, EPOCH) for partition in (0, 1)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    messages_df = as_log_messages(kafka_df)
    assert messages_df.dtypes == empty_table(spark, SCHEMAS["log_messages"]).dtypes
    assert_same_rows(
        messages_df, [(5, 0, EPOCH, "key", "{}"), (2**48 + 5, 1, EPOCH, "key", "{}")]
    )
    assert (
        as_avro_messages(kafka_df).dtypes
        == empty_table(spark, SCHEMAS["avro_messages"]).dtypes
    )


@pytest.mark.parametrize(
    ("job", "statement", "statistic"),
    [
        (status_upsert_sink, STATUS_STREAM_JOB_SQL, STATUS),
        (bytes_upsert_sink, BYTES_STREAM_JOB_SQL, BYTES),
    ],
    ids=["status", "bytes"],
)
def test_latest_messages_encode_final_totals(spark, odd_dir, job, statement, statistic):
    expected = [
        (
            f"T_JOB_{grain.upper()}_{statistic.name}",
            key,
            wire.encode(statistic.schema_id, *record).hex().upper(),
        )
        for grain, *record, key in collect_sorted_rows(run_sql(odd_dir, statement))
    ]
    assert_same_rows(job(spark, odd_dir), expected)


def test_delta_feed_emits_only_increments_since_last_flush(inbox, folder):
    for sizes in ((100, 200), (50,)):
        inbox.deliver_payloads(*(payload(bytes=size) for size in sizes))
        feed = DeltaFeed(inbox.stream(), folder).drain()
    deltas_df = feed.deltas.read().select("batch_id", "stat_date", "count", "bytes")
    assert_same_rows(
        deltas_df, [(0, "202412301519", 2, 300), (1, "202412301519", 1, 50)]
    )


def test_minute_deltas_sum_to_totals(spark, data_dir):
    statement = f"""
        WITH {EVENTS}
        SELECT {label("second", 60)}, hostname, httpcode, count(*), sum(bytes)::BIGINT
        FROM log_events GROUP BY ALL"""
    result_df = stream_minute_deltas(spark, data_dir)
    assert_same_rows(result_df.drop("deltas"), run_sql(data_dir, statement))
    assert result_df.filter("deltas NOT BETWEEN 1 AND count").isEmpty()


def test_final_changelog_totals_equal_sum_of_increments(spark, data_dir, folder):
    columns = "hostname, httpcode, sum(request_count)::BIGINT, count(*)"
    expected = collect_sorted_rows(
        run_sql(data_dir, by_grain(filter_valid_labels("status_deltas"), columns))
    )

    result = collect_sorted_rows(stream_changed_totals(spark, data_dir, folder.path))

    assert [row[:-1] for row in result] == [row[:-1] for row in expected]
    assert all(
        1 <= row[-1] <= expected_row[-1] for row, expected_row in zip(result, expected)
    )
    assert max(row[-1] for row in result) > 1
    with pytest.raises(FileExistsError, match="twice"):
        stream_changed_totals(spark, data_dir, folder.path)
