"""Tests for rollups against hand-calculated totals, and for caller-defined rollups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from logtally.functions.buckets import ALL_GRAINS, LOCAL_DAY, ONE_HOUR, Grain
from logtally.functions.times import make_time_format
from logtally.operators.rollup import Metric, rollup_grains
from logtally.operators.sql import REQUESTS, label
from logtally.operators.totals import message_totals
from logtally.plans.rollups import (
    custom_metric_rollup,
    custom_time_rollup,
    status_deltas_to_5m,
)
from logtally.statistic import BYTES, STATUS
from tests.support import EPOCH, assert_same_rows, payload, run_sql, write_tables

MAX_INT32 = 2147483647

LOG_ROWS = [
    ("2024-12-30T06:19:01Z", "a", 200, 100),
    ("2024-12-30T15:19:30+09:00", "a", 200, 200),
    ("2024-12-30T06:16:00Z", "a", "200", "67"),
    ("2024-12-30T06:20:00Z", "a", 404, 10),
    ("2024-12-30T14:59:59Z", "b", 200, MAX_INT32),
    ("2024-12-30T15:00:00Z", "b", 200, MAX_INT32),
    ("2024-12-31T00:00:00Z", "b", 500, 0),
]

# Grain, time label, host, request counts by status, and total bytes.
EXPECTED_TOTALS = [
    ("1m", "202412301516", "a", {200: 1}, 67),
    ("1m", "202412301519", "a", {200: 2}, 300),
    ("1m", "202412301520", "a", {404: 1}, 10),
    ("1m", "202412302359", "b", {200: 1}, MAX_INT32),
    ("1m", "202412310000", "b", {200: 1}, MAX_INT32),
    ("1m", "202412310900", "b", {500: 1}, 0),
    ("5m", "202412301515", "a", {200: 3}, 367),
    ("5m", "202412301520", "a", {404: 1}, 10),
    ("5m", "202412302355", "b", {200: 1}, MAX_INT32),
    ("5m", "202412310000", "b", {200: 1}, MAX_INT32),
    ("5m", "202412310900", "b", {500: 1}, 0),
    ("1h", "202412301500", "a", {200: 3, 404: 1}, 377),
    ("1h", "202412302300", "b", {200: 1}, MAX_INT32),
    ("1h", "202412310000", "b", {200: 1}, MAX_INT32),
    ("1h", "202412310900", "b", {500: 1}, 0),
    ("1d", "202412300000", "a", {200: 3, 404: 1}, 377),
    ("1d", "202412300000", "b", {200: 2}, 2 * MAX_INT32),
    ("1d", "202412310000", "b", {500: 1}, 0),
]


@pytest.fixture
def messages(spark):
    records = (
        dict(zip(("timestamp", "host", "status", "bytes"), row)) for row in LOG_ROWS
    )
    return spark.createDataFrame(
        [(payload(**record),) for record in records], "payload string"
    )


def test_request_counts_at_every_grain(messages):
    expected = [
        (*key, *count)
        for *key, counts, _ in EXPECTED_TOTALS
        for count in counts.items()
    ]
    assert_same_rows(message_totals(messages, STATUS, *ALL_GRAINS), expected)


def test_byte_totals_at_every_grain(messages):
    expected = [(*key, total_bytes) for *key, _, total_bytes in EXPECTED_TOTALS]
    assert_same_rows(message_totals(messages, BYTES, *ALL_GRAINS), expected)


def test_local_days_start_nine_hours_before_utc_days(messages):
    expected = [
        ("202412300000", "a", 377),
        ("202412300000", "b", MAX_INT32),
        ("202412310000", "b", MAX_INT32),
    ]
    assert_same_rows(message_totals(messages, BYTES, LOCAL_DAY), expected)


def test_rollup_rejects_grains_that_do_not_nest(messages):
    with pytest.raises(ValueError, match="not made of whole"):
        rollup_grains(messages, [Grain.of_width(420), ONE_HOUR], [], count=F.count("*"))


def test_rows_with_invalid_time_labels_are_quarantined_unchanged_once(
    spark, tmp_path, folder
):
    valid = (1, EPOCH, "202503051204", "a", 200, 2)
    invalid = (2, EPOCH, "202502300000", "a", 200, 3)
    data_dir = write_tables(tmp_path, status_deltas=[valid, invalid])

    status_deltas_to_5m(spark, data_dir, folder.path)
    counts = status_deltas_to_5m(spark, data_dir, folder.path)

    assert_same_rows(counts, [("202503051200", "a", 200, 2)])
    assert_same_rows(
        spark.read.parquet((folder / "quarantine").path).drop("batch_id"), [invalid]
    )


def test_rollup_accepts_custom_metrics_and_bucket_width(spark, odd_dir):
    metric = Metric("path_length", length("url_path"), col("httpcode"))
    query = f"""
        WITH {REQUESTS}
        SELECT 'path_length', {label("second", 900)}, hostname, status::VARCHAR,
          sum(length(url_path))::BIGINT
        FROM valid_rows GROUP BY ALL"""
    result = custom_metric_rollup(spark, odd_dir, width=900, metrics=[metric])
    assert_same_rows(result, run_sql(odd_dir, query))


def test_rollup_accepts_custom_time_formats(spark, tmp_path):
    times = ("2025/03/05 12:04:59", "2025/03/05 12:00:00", "1741143600", None)
    rows = [(i, time, "a", *[None] * 6) for i, time in enumerate(times)]
    formats = [make_time_format("yyyy/MM/dd HH:mm:ss", "+09:00")]
    result = custom_time_rollup(spark, write_tables(tmp_path, text_log=rows), formats)
    assert_same_rows(result, [("202503051200", "a", 2)])
