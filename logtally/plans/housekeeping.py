"""Retention, compaction, partitioning and sampling jobs for stored logs and statistics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, least, lit, unix_seconds, xxhash64

from logtally.functions.buckets import ONE_HOUR, UTC_DAY
from logtally.functions.times import utc_date, utc_midnight
from logtally.functions.web import status_class
from logtally.operators.ranking import top_per_group
from logtally.operators.rollup import with_label
from logtally.operators.validation import distinct_requests
from logtally.sinks.day_table import DayTable, collect_distinct_days, with_day
from logtally.sinks.files import repartition_for_write, save
from logtally.sinks.quarantine import quarantine_invalid_labels
from logtally.sources.tables import SCHEMAS, read_table
from logtally.statistic import RECORD_KEYS, STATUS
from logtally.storage import materialize, output_folder

DEFAULT_TODAY = date(2025, 3, 5)
MAX_RETENTION_DAYS = 365


def retention_downsample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = DEFAULT_TODAY,
    retention_days: int = 3,
) -> DataFrame:
    """Downsample hourly request counts older than ``retention_days`` to daily totals.

    The first run copies the stored counts into a table owned by this job. A day's total is written
    before its hourly rows are dropped, and both changes commit atomically. A run then deletes only
    the superseded hourly data it wrote itself; ``DayTable.superseded`` lists that of earlier runs.
    """
    if not 1 <= retention_days <= MAX_RETENTION_DAYS:
        raise ValueError(
            f"retention is 1 to {MAX_RETENTION_DAYS} days, not {retention_days}"
        )
    folder = output_folder(spark, output, "retention")
    table = DayTable(folder / "totals", f"grain string, {SCHEMAS['status_totals']}")
    if table.is_new:
        hourly_totals = quarantine_invalid_labels(
            read_table(spark, data_dir, "status_totals"), folder
        )
        table.replace_days(
            with_day(hourly_totals).withColumn("grain", lit(ONE_HOUR.name))
        )

    cutoff = lit((today - timedelta(days=retention_days)).isoformat()).cast("date")
    is_expired = (col("grain") == ONE_HOUR.name) & (col("day") < cutoff)
    expired_days = collect_distinct_days(table.read().filter(is_expired))
    if expired_days:
        daily_totals = (
            table.read(expired_days)
            .groupBy("day", *STATUS.dimensions)
            .agg(F.sum("request_count").alias("request_count"))
            .withColumns(
                {"grain": lit(UTC_DAY.name), "second": utc_midnight(col("day"))}
            )
        )
        table.replace_days(with_label(daily_totals, UTC_DAY))
        table.free_own_superseded()
    return table.read().select(
        "grain", *RECORD_KEYS, col("request_count").alias("count")
    )


def access_log_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the archive, counting ``copies`` per request, and partition it by event date."""
    archive = read_table(spark, data_dir, "access_log")
    requests = (
        archive.groupBy(*archive.columns)
        .agg(count("*").alias("copies"))
        .withColumn("event_date", utc_date(unix_seconds("event_time")))
    )
    target = output_folder(spark, output, "archive") / "access_log.parquet"
    return save(repartition_for_write(requests, ["event_date"]), target, ["event_date"])


def partition_by_host(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = 2
) -> DataFrame:
    """Write request deltas to ``shards`` partitions by host and return per-host totals.

    A host's shard is the CRC-32 of its name modulo ``shards``, so any consumer can compute it.
    Every task writes to every partition, which avoids a shuffle that a busy host could skew.
    """
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    shard = (crc32(col("hostname").cast("binary")) % shards).cast("int")
    deltas = read_table(spark, data_dir, "status_deltas").withColumn("shard", shard)
    return (
        save(deltas, output_folder(spark, output, "host-shards") / "deltas", ["shard"])
        .groupBy("hostname", "shard")
        .agg(count("*").alias("delta_rows"), F.sum("request_count").alias("requests"))
        .select("hostname", "delta_rows", "requests", "shard")
    )


def sample_logs_by_host(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Write a stratified sample of up to ``size`` requests per host and status class.

    Rows are weighted to represent their whole stratum. Sampling uses a hash of the request id, so
    it is deterministic and independent of row order.
    """
    if size < 1:
        raise ValueError(f"a sample has at least one request per stratum, not {size}")
    archive = read_table(spark, data_dir, "access_log")
    strata = ["hostname", "status_class"]
    ids = distinct_requests(
        archive, "hostname", status_class(col("httpcode")).alias(strata[1])
    )
    sampled_ids = top_per_group(
        ids, strata, [xxhash64("request_id", lit(seed)), "request_id"], size
    )
    weight = col("count") / least("count", lit(size))
    weighted = sampled_ids.join(ids.groupBy(*strata).count(), strata).select(
        "request_id", *strata, weight.alias("weight")
    )
    sample = archive.join(materialize(weighted), "request_id").distinct()
    written = save(sample, output_folder(spark, output, "log-sample") / "sample")
    return written.select("request_id", *strata, "bytes", "weight")
