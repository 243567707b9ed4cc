"""Data quality checks and reports for incoming logs and their shippers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    inline,
    reverse,
    size,
)

from logtally.functions.payloads import field_types, json_skeleton
from logtally.functions.times import arrival_date
from logtally.operators.validation import (
    check_messages,
    has_valid_bytes,
    has_valid_ip,
    has_valid_status,
    is_valid,
    missing_fields,
    parse_payloads,
    text_fields,
)
from logtally.sources.tables import read_messages, read_table


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rejection counts and rates by reason for each shipper and arrival date."""
    outcome_counts = (
        check_messages(read_messages(spark, data_dir))
        .groupBy(arrival_date(), "msg_key", "error_code", "error_field")
        .agg(
            count("*").alias("messages"), F.min("message_id").alias("first_message_id")
        )
    )
    total_messages = F.sum("messages").over(
        Window.partitionBy("arrival_date", "msg_key")
    )
    return outcome_counts.select(
        "arrival_date",
        "msg_key",
        "error_code",
        "error_field",
        col("messages").alias("rejected"),
        (col("messages") / total_messages).alias("share"),
        "first_message_id",
    ).filter(~is_valid())


def validation_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-rule validation results for each text log line, without short-circuiting."""
    fields = col("fields")
    lines = read_table(spark, data_dir, "text_log").withColumn("fields", text_fields())
    return lines.select(
        "line_id",
        missing_fields(fields).alias("missing_fields"),
        has_valid_ip(fields).alias("ip_ok"),
        has_valid_status(fields).alias("status_ok"),
        has_valid_bytes(fields).alias("bytes_ok"),
    )


def filter_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages that have all required fields, without validating their values."""
    return _messages_where(spark, data_dir, missing_fields(col("fields")) == "")


def filter_ipv4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with a canonical IPv4 address, ignoring other fields."""
    return _messages_where(spark, data_dir, has_valid_ip(col("fields")))


def filter_status_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with a status from 0 to 999, ignoring other fields."""
    return _messages_where(spark, data_dir, has_valid_status(col("fields")))


def filter_bytes_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with a size in the range [0, 2 GiB), ignoring other fields."""
    return _messages_where(spark, data_dir, has_valid_bytes(col("fields")))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level fields and JSON types per day to detect schema drift from shippers.

    Messages are pre-aggregated by JSON structure to reduce the number of payloads parsed.
    """
    structure_counts = (
        read_messages(spark, data_dir)
        .groupBy(
            arrival_date(), "msg_key", json_skeleton(col("payload")).alias("payload")
        )
        .agg(
            count("*").alias("messages"), F.min("message_id").alias("first_message_id")
        )
    )
    names = col("written.field_name")

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return (
            array_position(reverse(names), field["field_name"]) == size(names) - index
        )

    return (
        parse_payloads(structure_counts)
        .filter(col("fields").isNotNull())
        .withColumn("written", field_types(col("payload")))
        .select("*", inline(F.filter("written", is_last_occurrence)))
        .groupBy("arrival_date", "field_name", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            count_distinct("msg_key").alias("shippers"),
            F.min("first_message_id").alias("first_message_id"),
        )
    )


def _messages_where(spark: SparkSession, data_dir: str, condition: Column) -> DataFrame:
    filtered = parse_payloads(read_messages(spark, data_dir)).filter(condition)
    return filtered.select("message_id", "fields.*")
