"""Generate and parse time bucket labels for entire tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_seconds

from logtally.functions.buckets import (
    FIVE_MINUTES,
    LABEL_OFFSET,
    ONE_HOUR,
    ONE_MINUTE,
    UTC_DAY,
    Grain,
    daily_grain,
)
from logtally.functions.times import HOUR
from logtally.operators.rollup import explode_grains, with_label, with_second
from logtally.operators.validation import valid_requests
from logtally.sources.tables import read_table


def time_buckets(
    spark: SparkSession, data_dir: str, width: int = 7 * HOUR
) -> DataFrame:
    """Assign each archived request to 1-minute, 5-minute, hourly and ``width``-second buckets."""
    grains = {
        "stat_1m": ONE_MINUTE,
        "stat_5m": FIVE_MINUTES,
        "stat_1h": ONE_HOUR,
        "stat_custom": Grain.of_width(width),
    }
    return (
        read_table(spark, data_dir, "access_log")
        .select("request_id", unix_seconds("event_time").alias("second"))
        .distinct()
        .withColumns({name: grain.start("second") for name, grain in grains.items()})
        .select(
            "request_id",
            *(grain.label(name).alias(name) for name, grain in grains.items()),
        )
    )


def parse_stat_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored byte total's label into epoch seconds and a UTC day, or null if invalid."""
    totals = with_second(read_table(spark, data_dir, "byte_totals"))
    return totals.withColumn("day", UTC_DAY.start("second")).select(
        "stat_date",
        "hostname",
        "bytes",
        col("second").alias("epoch_seconds"),
        UTC_DAY.label("day").alias("day_label"),
    )


def day_boundaries(
    spark: SparkSession, data_dir: str, offset: int = LABEL_OFFSET
) -> DataFrame:
    """Aggregate daily traffic per host using both UTC and local day boundaries.

    Local time is ``offset`` seconds ahead of UTC.
    """
    grains = (daily_grain(0, "utc"), daily_grain(offset, "local"))
    partial_totals = (
        valid_requests(read_table(spark, data_dir, "access_log"))
        .groupBy(
            "hostname", *(grain.start("second").alias(grain.name) for grain in grains)
        )
        .agg(
            F.min("second").alias("second"),
            count("*").alias("requests"),
            F.sum("bytes").alias("bytes"),
        )
    )
    daily_totals = (
        explode_grains(partial_totals, grains)
        .groupBy("grain", "second", "hostname")
        .agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    )
    return with_label(daily_totals, *grains).withColumnRenamed("grain", "day_boundary")
