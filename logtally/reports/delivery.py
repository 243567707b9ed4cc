"""Log stream delivery reports: arrival lag, shard skew and duplicate messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sha2,
    struct,
    try_divide,
    unhex,
    unix_seconds,
    when,
    zeroifnull,
)

from logtally.functions.buckets import ONE_HOUR
from logtally.functions.columns import sum_if
from logtally.functions.times import DAY, HOUR, MINUTE, arrival_date
from logtally.operators.ranking import exact_percentiles, top_with_totals
from logtally.operators.validation import valid_events
from logtally.sources.tables import read_messages, read_table

LAG_PERCENTILES = {"lag_p50": 50, "lag_p95": 95, "lag_p99": 99}
GRACE_CANDIDATES = (0, MINUTE, 5 * MINUTE, HOUR, 6 * HOUR, DAY, 3 * DAY)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each host's arrival lag in seconds to tune the grace period and detect clock skew."""
    lag = col("lag")
    lags_df = valid_events(read_messages(spark, data_dir)).select(
        "hostname", (unix_seconds("arrived_at") - col("second")).alias("lag")
    )
    profile_df = exact_percentiles(
        lags_df,
        "hostname",
        "lag",
        LAG_PERCENTILES,
        messages=F.sum("frequency"),
        lag_max=F.max(lag),
        early=sum_if(lag < 0, "frequency"),
        over_hour=sum_if(lag > HOUR, "frequency"),
    )
    return profile_df.select(
        "hostname", "messages", *LAG_PERCENTILES, "lag_max", "early", "over_hour"
    )


def grace_period_tradeoff(
    spark: SparkSession, data_dir: str, candidates: Sequence[int] = GRACE_CANDIDATES
) -> DataFrame:
    """Measure the traffic that hourly windows would drop for each grace period in ``candidates``.

    A message is dropped if it arrives more than the grace period before its window starts, or once
    the grace period after the window ends has expired.
    """
    hour_start = ONE_HOUR.start("second")
    arrival_time = unix_seconds("arrived_at")
    required_grace = greatest(
        hour_start - arrival_time, arrival_time - hour_start - HOUR + 1
    )
    grace_periods = sorted(set(candidates))
    min_sufficient_grace = coalesce(
        *(when(required_grace <= grace, grace) for grace in grace_periods)
    )
    is_missed = col("enough").isNull() | (col("enough") > col("grace_seconds"))
    return (
        valid_events(read_messages(spark, data_dir))
        .groupBy(min_sufficient_grace.alias("enough"))
        .agg(count("*").alias("requests"), F.sum("bytes").alias("bytes"))
        .withColumn("grace_seconds", explode(lit(grace_periods)))
        .groupBy("grace_seconds")
        .agg(
            sum_if(is_missed, "requests").alias("missed_requests"),
            sum_if(is_missed, "bytes").alias("missed_bytes"),
            (sum_if(is_missed, "requests") / F.sum("requests")).alias("missed_share"),
        )
    )


def shard_balance(
    spark: SparkSession, data_dir: str, num_shards: int = 12
) -> DataFrame:
    """Report daily message skew across the stream's shards and the hottest key in each shard.

    Each day has a row for shards 0 to ``num_shards - 1`` and for any other shard used that day.
    ``load`` is a shard's message count divided by the day's mean, including idle shards.
    """
    if num_shards < 1:
        raise ValueError(f"a stream has at least one shard, not {num_shards}")
    keys = ["arrival_date", "shard"]
    messages_df = read_table(spark, data_dir, "log_messages").select(
        "*", arrival_date()
    )
    active_shards_df = top_with_totals(messages_df, keys, "msg_key", 1, sent=count("*"))
    shard_ids = array_union(sequence(lit(0), lit(num_shards - 1)), array("shard"))
    usage = struct(col("whole.sent").alias("messages"), "msg_key", "sent")
    message_count = zeroifnull("usage.messages")
    return (
        active_shards_df.withColumn("each", explode(shard_ids))
        .withColumn("usage", when(col("each").eqNullSafe(col("shard")), usage))
        .groupBy("arrival_date", col("each").alias("shard"))
        .agg(F.max("usage").alias("usage"))
        .select(
            *keys,
            message_count.alias("messages"),
            (
                message_count
                / avg(message_count).over(Window.partitionBy("arrival_date"))
            ).alias("load"),
            col("usage.msg_key").alias("top_key"),
            try_divide("usage.sent", message_count).alias("top_key_share"),
        )
    )


def resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log shipper's duplicate payload count and longest resend delay.

    The statistics do not deduplicate resends, so ``resend_share`` measures how much a shipper
    inflates them.
    """
    arrival_time = unix_seconds("arrived_at")
    copies = col("copies")
    return (
        read_table(spark, data_dir, "log_messages")
        .filter(col("payload").isNotNull())
        .groupBy("msg_key", unhex(sha2("payload", 256)))
        .agg(
            count("*").alias("copies"),
            (F.max(arrival_time) - F.min(arrival_time)).alias("delay"),
        )
        .groupBy("msg_key")
        .agg(
            F.sum(copies).alias("messages"),
            F.sum(copies - 1).alias("resends"),
            (F.sum(copies - 1) / F.sum(copies)).alias("resend_share"),
            F.max(when(copies > 1, col("delay"))).alias("longest_delay_seconds"),
        )
    )
