"""Roll up deltas, running totals, stored statistics and historical logs to coarser grains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, trunc

from logtally.functions.buckets import (
    FIVE_MINUTES,
    ONE_HOUR,
    PUBLISHED_GRAINS,
    UTC_DAY,
    Grain,
)
from logtally.functions.columns import evaluate_once, union_all
from logtally.functions.times import (
    HOUR,
    TimeFormat,
    common_log_time,
    epoch_time,
    parse_time,
    utc_date,
    utc_midnight,
)
from logtally.functions.web import canonical_host, is_server_error
from logtally.operators.rollup import (
    Metric,
    rollup,
    rollup_grains,
    rollup_metrics,
    filter_valid_labels,
    with_label,
)
from logtally.operators.series import byte_series
from logtally.operators.updates import get_latest_records
from logtally.operators.validation import (
    check_text_lines,
    distinct_requests,
    is_valid,
    valid_events,
    valid_requests,
)
from logtally.sinks.quarantine import quarantine_invalid_labels
from logtally.sources.tables import read_messages, read_table
from logtally.statistic import BYTES, RECORD_KEYS, STATUS
from logtally.storage import output_folder


def status_deltas_to_5m(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up per-minute request deltas to five-minute buckets, quarantining invalid labels."""
    folder = output_folder(spark, output, "status-deltas")
    deltas = quarantine_invalid_labels(
        read_table(spark, data_dir, "status_deltas"), folder
    )
    counts = rollup(
        deltas, FIVE_MINUTES, STATUS.dimensions, count=F.sum("request_count")
    )
    return with_label(counts, FIVE_MINUTES)


def byte_deltas_all_grains(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Roll up per-minute byte deltas to every published grain, quarantining invalid labels."""
    folder = output_folder(spark, output, "byte-deltas")
    deltas = quarantine_invalid_labels(
        read_table(spark, data_dir, "byte_deltas"), folder
    )
    totals = rollup_grains(
        deltas, PUBLISHED_GRAINS, BYTES.dimensions, bytes=F.sum("bytes")
    )
    return with_label(totals, *PUBLISHED_GRAINS)


def status_updates_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly request counts from a changelog of five-minute running totals.

    Only the latest total per key is summed; summing every update would overcount requests.
    """
    latest_totals = get_latest_records(
        read_table(spark, data_dir, "status_updates"), RECORD_KEYS, "update_id"
    )
    hourly_counts = rollup(
        filter_valid_labels(latest_totals),
        ONE_HOUR,
        STATUS.dimensions,
        count=F.sum("request_count"),
        buckets=count("*"),
    )
    return with_label(hourly_counts, ONE_HOUR)


def status_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored request counts by UTC day, week (starting Monday) and calendar month."""
    hourly_counts = filter_valid_labels(read_table(spark, data_dir, "status_totals"))
    daily_counts = rollup(
        hourly_counts, UTC_DAY, STATUS.dimensions, count=F.sum("request_count")
    )
    date = utc_date(col("second"))
    period_starts = {"1d": date, "1w": trunc(date, "week"), "1mo": trunc(date, "month")}
    periods = (
        struct(lit(name).alias("grain"), utc_midnight(start_date).alias("second"))
        for name, start_date in period_starts.items()
    )
    totals = (
        daily_counts.select(inline(array(*periods)), *STATUS.dimensions, "count")
        .groupBy("grain", "second", *STATUS.dimensions)
        .agg(F.sum("count").alias("count"))
    )
    return with_label(totals, UTC_DAY)


def standard_metrics() -> list[Metric]:
    """Return the default metrics: bytes by method, requests by user agent, and server errors."""
    return [
        Metric("bytes_by_method", col("bytes"), col("http_method")),
        Metric("requests_by_agent", lit(1), col("user_agent")),
        Metric("server_errors", is_server_error(col("httpcode")).cast("int")),
    ]


def custom_metric_rollup(
    spark: SparkSession,
    data_dir: str,
    width: int = HOUR,
    metrics: Sequence[Metric] | None = None,
) -> DataFrame:
    """Aggregate ``metrics`` over the archive by host and ``width``-second bucket."""
    grain = Grain.of_width(width)
    requests = valid_requests(read_table(spark, data_dir, "access_log"))
    metrics = standard_metrics() if metrics is None else metrics
    return with_label(rollup_metrics(requests, grain, metrics), grain)


def custom_time_rollup(
    spark: SparkSession,
    data_dir: str,
    formats: Sequence[TimeFormat] = (common_log_time, epoch_time),
) -> DataFrame:
    """Count text log lines by five-minute bucket and host, for timestamps matching ``formats``."""
    lines = (
        read_table(spark, data_dir, "text_log")
        .withColumn("second", evaluate_once(parse_time(col("time_text"), formats)))
        .select("second", col("host").alias("hostname"))
        .dropna()
    )
    return with_label(
        rollup(lines, FIVE_MINUTES, ["hostname"], count=count("*")), FIVE_MINUTES
    )


def unified_history_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic per host across the text logs, the archive and the JSON stream."""
    sources = (
        check_text_lines(read_table(spark, data_dir, "text_log")).filter(is_valid()),
        distinct_requests(
            read_table(spark, data_dir, "access_log"), "second", "hostname", "bytes"
        ),
        valid_events(read_messages(spark, data_dir)),
    )
    daily_totals = union_all(
        rollup(events, UTC_DAY, ["hostname"], requests=count("*"), bytes=F.sum("bytes"))
        for events in sources
    )
    history = daily_totals.groupBy("second", "hostname").agg(
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
        count("*").cast("int").alias("sources"),
    )
    return with_label(history, UTC_DAY)


def canonical_host_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bytes per site, normalizing hostname case, port and trailing dot."""
    daily_totals = byte_series(read_table(spark, data_dir, "byte_totals"), UTC_DAY)
    site_totals = daily_totals.groupBy(
        "second", canonical_host(col("hostname")).alias("site")
    ).agg(F.sum("bytes").alias("bytes"), count("*").alias("spellings"))
    return with_label(site_totals, UTC_DAY)
