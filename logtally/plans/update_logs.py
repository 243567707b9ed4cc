"""Views over the changelogs of running totals published by the streaming jobs.

For each key, the update with the highest ID supersedes the others, even if its total is lower.
Updates may be duplicated or delivered out of order.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_distinct,
    max_by,
    unix_micros,
    when,
    zeroifnull,
)

from logtally.functions.times import to_epoch_micros
from logtally.operators.ordered import with_neighbours
from logtally.operators.updates import get_latest_records
from logtally.sinks.files import save
from logtally.sources.tables import read_table
from logtally.statistic import RECORD_KEYS
from logtally.storage import output_folder

DEFAULT_AS_OF = datetime(2025, 3, 6, 4, 30, tzinfo=UTC)


def status_upsert_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest request count and the number of distinct versions for each key."""
    updates_df = read_table(spark, data_dir, "status_updates").select(
        *RECORD_KEYS, col("request_count").alias("count"), "update_id", "flushed_at"
    )
    latest_df = get_latest_records(
        updates_df, RECORD_KEYS, "update_id", versions=count_distinct("update_id")
    )
    return save(latest_df, output_folder(spark, output, "status-compaction") / "totals")


def totals_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare a snapshot of the hourly byte totals at ``as_of`` with their latest values."""
    visible_update_id = when(
        unix_micros("flushed_at") <= to_epoch_micros(as_of), col("update_id")
    )
    return (
        read_table(spark, data_dir, "byte_updates")
        .groupBy("stat_date", "hostname")
        .agg(
            max_by("bytes", visible_update_id).alias("bytes_then"),
            max_by("bytes", "update_id").alias("bytes_now"),
        )
        .filter(col("bytes_then").isNotNull())
        .withColumn("revision", col("bytes_now") - col("bytes_then"))
    )


def byte_update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each hourly byte total with its validity interval and delta."""
    updates_df = read_table(spark, data_dir, "byte_updates").distinct()
    return with_neighbours(updates_df, ["stat_date", "hostname"], ["update_id"]).select(
        "update_id",
        "stat_date",
        "hostname",
        col("position").cast("int").alias("version"),
        col("flushed_at").alias("valid_from"),
        col("following.flushed_at").alias("valid_to"),
        "bytes",
        (col("bytes") - zeroifnull("previous.bytes")).alias("increment"),
    )
