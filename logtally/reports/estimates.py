"""Approximate distinct counts, percentiles and heavy hitters from bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from logtally.functions.buckets import FIVE_MINUTES, PUBLISHED_GRAINS, UTC_DAY
from logtally.functions.sketches import client_sketch, estimate_distinct_clients
from logtally.functions.times import DAY
from logtally.operators.rollup import explode_grains, rollup, with_label
from logtally.operators.validation import valid_requests
from logtally.sinks.files import save
from logtally.sources.tables import read_table
from logtally.storage import output_folder

SIZE_QUANTILES = {"p50_bytes": 0.50, "p95_bytes": 0.95, "p99_bytes": 0.99}
HEAVY_HITTER_FIELDS = ("ip", "url_path", "user_agent")

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

# A frequent-items sketch with n counters has an error of at most 3.5 / n of the row count. This
# many counters per potential heavy hitter keep the error below a tenth of the share threshold.
_COUNTERS_PER_HITTER = 40
_MERGE_BUCKETS = 256


def approx_unique_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save five-minute HLL sketches and estimate distinct clients per host and published grain."""
    requests_df = valid_requests(read_table(spark, data_dir, "access_log"))
    sketches_df = rollup(
        requests_df,
        FIVE_MINUTES,
        ["hostname"],
        requests=count("*"),
        sketch=client_sketch(),
    )
    output_path = output_folder(spark, output, "client-sketches") / "sketches"
    return clients_from_sketches(save(sketches_df, output_path))


def clients_from_sketches(sketches_df: DataFrame) -> DataFrame:
    """Roll up requests and estimated clients to every published grain without rescanning logs."""
    finest_grain, *coarser_grains = PUBLISHED_GRAINS
    finest_df = sketches_df.select(
        lit(finest_grain.name).alias("grain"),
        "second",
        "hostname",
        "requests",
        hll_sketch_estimate("sketch").alias("clients"),
    )
    merged_df = (
        explode_grains(sketches_df, coarser_grains)
        .groupBy("grain", "second", "hostname")
        .agg(
            F.sum("requests").alias("requests"),
            estimate_distinct_clients("sketch").alias("clients"),
        )
    )
    return with_label(finest_df.unionByName(merged_df), *PUBLISHED_GRAINS)


def approx_weekly_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's daily and trailing seven-day distinct clients for days with traffic."""
    requests_df = valid_requests(read_table(spark, data_dir, "access_log"))
    is_window_end = col("age") == 0
    weekly_df = (
        rollup(requests_df, UTC_DAY, ["hostname"], sketch=client_sketch())
        .withColumn("age", explode(lit(list(range(7)))))
        .groupBy((col("second") + col("age") * DAY).alias("second"), "hostname")
        .agg(
            count("*").cast("int").alias("active_days"),
            F.max(when(is_window_end, hll_sketch_estimate("sketch"))).alias(
                "day_clients"
            ),
            estimate_distinct_clients("sketch").alias("week_clients"),
        )
        .filter(col("day_clients").isNotNull())
        .withColumn("week_clients", greatest("week_clients", "day_clients"))
    )
    return with_label(weekly_df, UTC_DAY)


def approx_response_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 95th and 99th percentile of response size per host and day."""
    daily_df = rollup(
        valid_requests(read_table(spark, data_dir, "access_log")),
        UTC_DAY,
        ["hostname"],
        requests=count("*"),
        max_bytes=F.max("bytes"),
        sizes=percentile_approx("bytes", list(SIZE_QUANTILES.values()), _RANK_ACCURACY),
    )
    quantile_columns = {
        name: col("sizes")[index] for index, name in enumerate(SIZE_QUANTILES)
    }
    return with_label(daily_df, UTC_DAY).withColumns(quantile_columns).drop("sizes")


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the IPs, URLs and user agents with at least ``min_share`` of all requests in one pass.

    Every such value is reported, and none below 80% of that share. Each task keeps one
    frequent-items sketch per field, and the sketches are merged in two stages.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"a share is 0.0001 to 1, not {min_share}")
    cutoff = 0.9 * min_share
    top_k = math.ceil(1 / (0.8 * min_share))
    num_counters = lit(top_k * _COUNTERS_PER_HITTER)
    partial_sketch = call_function(
        "approx_top_k_accumulate", col("field_value"), num_counters
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        valid_requests(read_table(spark, data_dir, "access_log"))
        .select(
            (spark_partition_id() % _MERGE_BUCKETS).alias("lane"), *HEAVY_HITTER_FIELDS
        )
        .unpivot("lane", HEAVY_HITTER_FIELDS, "field_name", "field_value")
        .groupBy("field_name", "lane")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("field_name")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
        .select(
            "field_name", "rows", inline(estimates).alias("field_value", "requests")
        )
        .filter(col("requests") >= col("rows") * cutoff)
        .drop("rows")
    )
