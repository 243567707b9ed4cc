"""Tests for the command-line interface."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from logtally.catalog import jobs
from logtally.cli import main
from tests.support import FileStreamInput, assert_same_rows, payload, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", "--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())


def test_run_passes_options_to_the_job(spark, odd_dir, folder):
    job_args = ["--moment", "2040-01-01T09:00+09:00"]
    main(
        [
            "run",
            "totals_as_of",
            "--data-dir",
            odd_dir,
            "--result",
            folder.path,
            *job_args,
        ]
    )
    result = spark.read.parquet(folder.path).select("stat_date", "hostname", "revision")
    expected = run_sql(
        odd_dir, "SELECT DISTINCT stat_date, hostname, 0 FROM byte_updates"
    )
    assert_same_rows(result, expected)


def test_serve_and_compact(spark, tmp_path, folder, capsys):
    source = FileStreamInput(spark, tmp_path)
    args = ["--name", "web", "--input", str(source.path), "--output", folder.path]
    args += ["--statistics", "status", "--flush-seconds", "5", "5", "5"]
    for _ in range(2):
        source.deliver_payloads(payload(), None)
        main(["serve", *args, "--drain"])
    main(["compact", (folder / "web").path])

    daily_totals = spark.read.parquet((folder / "web" / "T_JOB_1D_HTTPCODE").path)
    key = "202412300000_a.example_200"
    assert_same_rows(daily_totals.select("msg_key", "total"), [(key, 1), (key, 2)])
    assert (
        spark.read.parquet((folder / "web" / "HTTPCODE_VALIDATOR_FAILED").path).count()
        == 2
    )
    assert (
        folder / "web/T_JOB_1D_HTTPCODE/batch_id=0"
    ).path in capsys.readouterr().out.split()


def test_serve_output_feeds_reports_repairs_and_consumer(spark, tmp_path, folder):
    source = FileStreamInput(spark, tmp_path)
    job_dir = (folder / "web").path
    serving = folder / "serving"
    args = ["--name", "web", "--input", str(source.path), "--output", folder.path]
    for batch in (
        [payload(), payload(bytes="-")],
        [payload(), payload(status=503, bytes=5)],
    ):
        source.deliver_payloads(*batch)
        main(["serve", *args, "--drain"])
    main(["consume", "--input", job_dir, "--output", serving.path, "--drain"])

    def run_job(job_name, *columns):
        return jobs()[job_name](spark, job_dir).select(*columns)

    assert_same_rows(
        run_job("status_class_report", "hostname", "requests"), [("a.example", 3)]
    )
    assert_same_rows(
        run_job("daily_usage_trend", "stat_date", "bytes"), [("202412300000", 205)]
    )
    assert_same_rows(
        run_job("status_updates_to_hourly", "httpcode", "count"), [(200, 2), (503, 1)]
    )
    assert_same_rows(run_job("dead_letter_replay", "requests", "bytes"), [(1, 0)])
    daily_totals = spark.read.parquet((serving / "totals").path).filter(
        "topic LIKE 'T_JOB_1D%'"
    )
    assert_same_rows(
        daily_totals.select("httpcode", "total"), [(200, 2), (503, 1), (None, 205)]
    )


def test_minute_delta_output_can_be_rolled_up(spark, tmp_path, folder):
    FileStreamInput(spark, tmp_path).deliver_payloads(payload(), payload())
    jobs()["stream_minute_deltas"](spark, str(tmp_path), folder.path)
    totals = jobs()["status_deltas_to_5m"](spark, folder.path).select(
        "stat_date", "count"
    )
    assert_same_rows(totals, [("202412301515", 2)])


def test_run_rejects_table_with_missing_column(spark, tmp_path, capsys):
    df = spark.sql("SELECT '202503050900' AS stat_date, 'a' AS hostname, 1L AS total")
    df.write.parquet(str(tmp_path / "byte_totals.parquet"))
    with pytest.raises(SystemExit, match="2"):
        main(["run", "daily_usage_trend", "--data-dir", str(tmp_path)])
    assert "lacks the columns bytes" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "line"),
    [
        (["ingest", "--input-format", "json", "--drain"], payload()),
        (
            ["load", "--load-id", "1"],
            "1,1735539541,a.example,192.0.2.1,GET,/,200,100,agent/1",
        ),
    ],
    ids=["ingest", "load"],
)
def test_log_files_are_parsed_into_events(spark, tmp_path, folder, command, line):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text(f"{line}\n")
    main([*command, "--input", str(tmp_path / "logs"), "--output", folder.path])
    events = spark.read.parquet((folder / "events").path)
    assert_same_rows(
        events.select("hostname", "httpcode", "bytes"), [("a.example", 200, 100)]
    )


def test_archived_messages_feed_a_backfill(spark, tmp_path, folder):
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "access.log").write_text(f"{payload()}\ncut\n{payload()}\n")
    path_args = ["--input", str(tmp_path / "logs"), "--output", folder.path]
    main(["archive", *path_args, "--input-format", "json", "--drain"])
    daily_totals = jobs()["status_backfill_job"](spark, folder.path).filter(
        "grain = '1d'"
    )
    assert_same_rows(daily_totals, [("1d", "202412300000", "a.example", 200, 2)])


def test_schema_command_prints_avro_schema(capsys):
    main(["schema", "bytes", "--record-name", "Bytes", "--namespace", "example"])
    assert json.loads(capsys.readouterr().out)["fields"][-1] == {
        "name": "bytes",
        "type": "long",
    }


def test_invalid_settings_exit_with_error_message(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["serve", "--name", "x", "--input", "in", "--output", "out"])
    assert "3 to 24" in capsys.readouterr().err


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^- `(\w+)`", job_docs, re.MULTILINE) == list(jobs())
