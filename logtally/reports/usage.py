"""Per-host traffic reports for charts, billing and capacity planning."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    greatest,
    grouping_id,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    trunc,
    try_divide,
    when,
)

from logtally.functions.buckets import FIVE_MINUTES, ONE_HOUR, ONE_MINUTE, UTC_DAY
from logtally.functions.columns import floor_to, sum_if, union_all
from logtally.functions.times import DAY, HOUR, utc_date
from logtally.functions.web import status_class
from logtally.operators.ranking import rank_selected_items, top_with_totals
from logtally.operators.rollup import rollup, filter_valid_labels, with_label
from logtally.operators.series import byte_series, host_timeline
from logtally.operators.validation import distinct_requests, valid_requests
from logtally.sources.tables import read_table
from logtally.storage import materialize

BILLED_PERCENTILE = 95

# A bad timestamp can create a gap of centuries, so series are gap-filled in chunks of this length.
_FILL_CHUNK_SECONDS = 1000 * HOUR
# Each chunk includes the preceding hours needed for its first moving average, then drops them.
_LOOKBACK_SECONDS = 23 * HOUR


def top_hosts_daily(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` hosts by bytes, with traffic share and previous-day rank."""
    daily_df = materialize(
        byte_series(read_table(spark, data_dir, "byte_totals"), UTC_DAY)
    )
    top_df = top_with_totals(
        daily_df, ["second"], "hostname", top_n, bytes=F.sum("bytes")
    )
    prev_day_df = daily_df.withColumn("second", col("second") + DAY)
    prev_ranks_df = rank_selected_items(
        top_df, prev_day_df, "second", "hostname", "bytes"
    )
    return top_df.join(
        prev_ranks_df.withColumnRenamed("rank", "previous_rank"),
        ["second", "hostname"],
        "left",
    ).select(
        UTC_DAY.label("second").alias("stat_date"),
        col("rank").alias("host_rank"),
        "hostname",
        "bytes",
        try_divide("bytes", "whole.bytes").alias("share"),
        "previous_rank",
    )


def daily_usage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bytes per host with 1-day and 7-day lags and a month-to-date total."""

    def lag_bytes(days: int) -> Column:
        return F.sum("bytes").over(
            host_timeline().rangeBetween(-days * DAY, -days * DAY)
        )

    month_window = Window.partitionBy(
        "hostname", trunc(utc_date(col("second")), "month")
    )
    trend_df = (
        byte_series(read_table(spark, data_dir, "byte_totals"), UTC_DAY)
        .withColumns({"day_before": lag_bytes(1), "week_before": lag_bytes(7)})
        .withColumn("week_ratio", try_divide("bytes", "week_before"))
        .withColumn(
            "month_to_date", F.sum("bytes").over(month_window.orderBy("second"))
        )
    )
    return with_label(trend_df, UTC_DAY)


def hourly_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bytes per host with missing hours zero-filled and a 24-hour moving average."""
    observed_hour = col("stored")
    chunk_start = col("piece")
    gap_end = col("gap_end")
    hourly_df = byte_series(read_table(spark, data_dir, "byte_totals")).select(
        "hostname",
        "bytes",
        col("second").alias("stored"),
        coalesce(lead("second").over(host_timeline()) - HOUR, "second").alias(
            "gap_end"
        ),
    )
    chunk_starts = sequence(
        floor_to(observed_hour, _FILL_CHUNK_SECONDS),
        gap_end + _LOOKBACK_SECONDS,
        lit(_FILL_CHUNK_SECONDS),
    )
    fill_start = greatest(observed_hour, chunk_start - _LOOKBACK_SECONDS)
    fill_end = least(gap_end, chunk_start + _FILL_CHUNK_SECONDS - HOUR)
    chunk_window = Window.partitionBy("hostname", "piece").orderBy("second")
    is_filled = col("second") != observed_hour
    # The planner only sees the small input before the explode and would run it in a single task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    filled_df = (
        hourly_df.withColumn("piece", explode(chunk_starts))
        .repartition(num_partitions, "hostname", "piece")
        .withColumn("second", explode(sequence(fill_start, fill_end, lit(HOUR))))
        .withColumns(
            {"bytes": when(is_filled, 0).otherwise(col("bytes")), "filled": is_filled}
        )
        .withColumn(
            "mean_24h",
            avg("bytes").over(chunk_window.rangeBetween(-_LOOKBACK_SECONDS, 0)),
        )
        .filter(col("second") >= chunk_start)
        .select("second", "hostname", "bytes", "filled", "mean_24h")
    )
    return with_label(filled_df, ONE_HOUR)


def bandwidth_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's daily 95th percentile of five-minute traffic for burstable billing."""
    buckets_per_day = DAY // FIVE_MINUTES.seconds
    p95_rank = math.ceil(buckets_per_day * BILLED_PERCENTILE / 100)
    padding = array_repeat(
        lit(0).cast("long"), (buckets_per_day - count("*")).cast("int")
    )
    daily_df = rollup(
        byte_series(read_table(spark, data_dir, "byte_deltas"), FIVE_MINUTES),
        UTC_DAY,
        ["hostname"],
        bytes=F.sum("bytes"),
        ascending=sort_array(concat(collect_list("bytes"), padding)),
    )
    p95 = element_at("ascending", p95_rank)
    return with_label(daily_df, UTC_DAY).select(
        "stat_date",
        "hostname",
        "bytes",
        element_at("ascending", buckets_per_day).alias("peak_bytes"),
        p95.alias("p95_bytes"),
        (p95 * 8.0 / FIVE_MINUTES.seconds).alias("p95_bits_per_second"),
    )


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak second and minute per host and day, breaking ties by earliest time.

    After aggregating per second, one host's daily data is small enough for a single task.
    """

    def get_peak_time(time_col: str, count_col: str) -> Column:
        return max_by(time_col, col(count_col) * DAY - pmod(time_col, lit(DAY)))

    requests_df = distinct_requests(
        read_table(spark, data_dir, "access_log"), "second", "hostname"
    )
    per_second_df = (
        requests_df.groupBy(UTC_DAY.start("second").alias("day"), "second", "hostname")
        .count()
        .repartition("day", "hostname")
    )
    per_minute_df = rollup(
        per_second_df,
        ONE_MINUTE,
        ["day", "hostname"],
        load=F.sum("count"),
        peak_per_second=F.max("count"),
        peak_second=get_peak_time("second", "count"),
    )
    daily_df = per_minute_df.groupBy(col("day").alias("stat_date"), "hostname").agg(
        F.sum("load").alias("requests"),
        F.max("peak_per_second").alias("peak_per_second"),
        get_peak_time("peak_second", "peak_per_second").alias("peak_second"),
        F.max("load").alias("peak_per_minute"),
        get_peak_time("second", "load").alias("peak_minute"),
    )
    return daily_df.withColumns(
        {
            "stat_date": UTC_DAY.label("stat_date"),
            "peak_minute": ONE_MINUTE.label("peak_minute"),
        }
    )


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of requests, bytes and distinct clients by day, host, method and status class.

    A rolled-up dimension is null and has its bit set in ``rolled_up``.
    """
    dimensions = ["event_date", "hostname", "http_method", "status_class"]
    per_client_df = (
        valid_requests(read_table(spark, data_dir, "access_log"))
        .withColumn("event_date", utc_date(col("second")))
        .withColumn("status_class", status_class(col("httpcode")))
        .groupBy(*dimensions, "ip")
        .agg(count("*").alias("requests"), F.sum("bytes").alias("bytes"))
    )
    cube_df = per_client_df.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("requests").alias("requests"),
        F.sum("bytes").alias("bytes"),
        count_distinct("ip").alias("clients"),
    )
    return cube_df.select("rolled_up", *dimensions, "requests", "bytes", "clients")


def reconcile_job_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both jobs' hours per host and day, with bytes per request over matched hours."""
    combined_df = union_all(
        read_table(spark, data_dir, name) for name in ("status_totals", "byte_totals")
    )
    hourly_df = rollup(
        filter_valid_labels(combined_df),
        ONE_HOUR,
        ["hostname"],
        requests=F.sum("request_count"),
        bytes=F.sum("bytes"),
    )
    has_requests = col("requests").isNotNull()
    has_bytes = col("bytes").isNotNull()
    daily_df = rollup(
        hourly_df,
        UTC_DAY,
        ["hostname"],
        matched_hours=count_if(has_requests & has_bytes),
        status_only_hours=count_if(~has_bytes),
        bytes_only_hours=count_if(~has_requests),
        requests=sum_if(has_requests & has_bytes, "requests"),
        bytes=sum_if(has_requests & has_bytes, "bytes"),
    )
    bytes_per_request = try_divide("bytes", "requests")
    return with_label(daily_df, UTC_DAY).withColumn(
        "bytes_per_request", bytes_per_request
    )
