"""Read-only aggregations of request counts and byte totals over the stored log messages.

Each valid message is counted once per grain, bucketed by the event time in its payload.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logtally.functions.buckets import (
    ALL_GRAINS,
    FIVE_MINUTES,
    ONE_HOUR,
    ONE_MINUTE,
    UTC_DAY,
)
from logtally.functions.columns import sum_if
from logtally.operators.rollup import rollup, with_label
from logtally.operators.totals import message_totals
from logtally.operators.validation import valid_events
from logtally.sources.tables import read_messages
from logtally.statistic import BYTES, STATUS

SUCCESS_STATUSES = range(200, 300)


def status_counts_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute, host and status."""
    return message_totals(read_messages(spark, data_dir), STATUS, ONE_MINUTE)


def status_counts_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per five-minute bucket, host and status."""
    return message_totals(read_messages(spark, data_dir), STATUS, FIVE_MINUTES)


def status_counts_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per hour, host and status."""
    return message_totals(read_messages(spark, data_dir), STATUS, ONE_HOUR)


def status_counts_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per UTC day, host and status."""
    return message_totals(read_messages(spark, data_dir), STATUS, UTC_DAY)


def status_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per host and status at all four grains in one pass over the messages."""
    return message_totals(read_messages(spark, data_dir), STATUS, *ALL_GRAINS)


def bytes_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes served per minute and host."""
    return message_totals(read_messages(spark, data_dir), BYTES, ONE_MINUTE)


def bytes_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes served per five-minute bucket and host."""
    return message_totals(read_messages(spark, data_dir), BYTES, FIVE_MINUTES)


def bytes_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes served per hour and host."""
    return message_totals(read_messages(spark, data_dir), BYTES, ONE_HOUR)


def bytes_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes served per UTC day and host."""
    return message_totals(read_messages(spark, data_dir), BYTES, UTC_DAY)


def bytes_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bytes served per host at all four grains in one pass over the messages."""
    return message_totals(read_messages(spark, data_dir), BYTES, *ALL_GRAINS)


def bytes_by_status_filter(
    spark: SparkSession, data_dir: str, statuses: Collection[int] = SUCCESS_STATUSES
) -> DataFrame:
    """Sum hourly bytes per host for ``statuses``, reporting the rest as ``excluded_bytes``."""
    is_included = col("httpcode").isin(list(statuses))
    hourly_df = rollup(
        valid_events(read_messages(spark, data_dir)),
        ONE_HOUR,
        ["hostname"],
        bytes=sum_if(is_included, "bytes"),
        excluded_bytes=sum_if(~is_included, "bytes"),
    )
    return with_label(hourly_df, ONE_HOUR)
