"""Tests for physical plan properties that affect job scalability."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from logtally.catalog import jobs
from logtally.operators.validation import valid_requests
from logtally.sources.tables import read_table, spread
from tests.support import get_executed_plan


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plans of a job's intermediate Parquet writes."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize(
    "name",
    ["status_counts_5m", "status_all_grains", "reject_reasons", "arrival_lag_profile"],
)
def test_messages_are_read_and_parsed_once(spark, odd_dir, written_plans, name):
    result_plan = get_executed_plan(jobs()[name](spark, odd_dir))
    plans = "".join([*written_plans, result_plan])
    assert len(re.findall(r"FileScan parquet \[[^]]*payload", plans)) == 1
    assert plans.count("from_json") == 1


def test_totals_use_column_pruning_and_partial_aggregation(spark, odd_dir):
    plan = get_executed_plan(jobs()["bytes_1h"](spark, odd_dir))
    assert "ReadSchema: struct<message_id:bigint,payload:string>" in plan
    assert "partial_sum(bytes" in plan


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, 1, spark.sparkContext.defaultParallelism)
    assert spread(df, "id") is df


def test_access_log_validation_filters_are_pushed_down(spark, odd_dir, capsys):
    valid_requests(read_table(spark, odd_dir, "access_log")).explain("formatted")
    assert "LessThanOrEqual(status,999)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["top_pages_per_host", "top_hosts_daily", "error_hour_drilldown"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, name):
    lines = get_executed_plan(jobs()[name](spark, odd_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in lines)


@pytest.mark.parametrize(
    "name", ["avro_import", "payload_schema_drift", "unified_history_rollup"]
)
def test_records_are_decoded_inside_the_jvm(spark, odd_dir, name):
    assert "Python" not in get_executed_plan(jobs()[name](spark, odd_dir))
