"""Client behaviour reports: sessions, request bursts, high-traffic subnets and scanners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from logtally.functions.buckets import UTC_DAY
from logtally.functions.columns import floor_div, sum_if
from logtally.functions.times import DAY, MICROS_PER_MILLI, MICROS_PER_SECOND, MINUTE
from logtally.functions.web import (
    ipv4_number,
    ipv4_text,
    is_server_error,
    strip_query_string,
)
from logtally.operators.components import connected_components, with_component_and_size
from logtally.operators.rollup import rollup, with_label
from logtally.operators.spans import IDLE_SECONDS, merge_spans, slot_spans
from logtally.operators.validation import distinct_requests, valid_requests
from logtally.sources.tables import read_table
from logtally.storage import materialize

PREFIX_LENGTHS = (32, 24, 16, 8)


def visit_report(
    spark: SparkSession, data_dir: str, idle_seconds: int = IDLE_SECONDS
) -> DataFrame:
    """Report each host's daily visit count, total duration, bounces and visits ending in an error.

    Requests are sessionized into visits by IP address and user agent. Each visit is attributed to
    the day it started.
    """
    session_keys = ["hostname", "ip", "user_agent"]
    gap_micros = idle_seconds * MICROS_PER_SECOND
    requests_df = distinct_requests(
        read_table(spark, data_dir, "access_log"),
        *session_keys,
        unix_micros("event_time").alias("micros"),
        is_server_error(col("httpcode")).alias("failed"),
    )
    last_request = F.max(struct("micros", "request_id", "failed"))
    slots_df = slot_spans(
        requests_df,
        session_keys,
        "micros",
        gap_micros,
        requests=count("*"),
        ending=last_request,
    )
    sessions_df = merge_spans(
        slots_df,
        session_keys,
        gap_micros,
        requests=F.sum("requests"),
        ending=F.max("ending"),
    )
    daily_df = rollup(
        sessions_df.withColumn("second", floor_div(col("first"), MICROS_PER_SECOND)),
        UTC_DAY,
        ["hostname"],
        visits=count("*"),
        requests=F.sum("requests"),
        single_request_visits=count_if(col("requests") == 1),
        ended_in_error=count_if("ending.failed"),
        total_ms=F.sum(floor_div(col("last") - col("first"), MICROS_PER_MILLI)),
    )
    return with_label(daily_df, UTC_DAY)


def client_bursts(
    spark: SparkSession, data_dir: str, rate_limit: int = 60
) -> DataFrame:
    """Find each day's clients that exceed ``rate_limit`` requests in a one-minute sliding window.

    The window runs over per-second counts partitioned by client and day, which bounds the partition
    size. Each day's last minute is replicated into the next day so that windows can span midnight.
    """
    second = col("second")
    day = col("day")
    load = col("load")
    affected_days = sequence(
        UTC_DAY.start(second), UTC_DAY.start(second + MINUTE - 1), lit(DAY)
    )
    minute_window = (
        Window.partitionBy("ip", "day").orderBy("second").rangeBetween(1 - MINUTE, 0)
    )
    bursts_df = (
        distinct_requests(read_table(spark, data_dir, "access_log"), "ip", "second")
        .groupBy("ip", "second")
        .count()
        .withColumn("day", explode(affected_days))
        .withColumn("load", F.sum("count").over(minute_window))
        .filter((second >= day) & (load > rate_limit))
        .groupBy("day", "ip")
        .agg(
            F.max(load).alias("peak_load"),
            max_by(second, load * DAY - (second - day)).alias("peak_second"),
            count("*").alias("seconds_over"),
        )
    )
    return with_label(bursts_df.withColumnRenamed("day", "second"), UTC_DAY)


def heavy_subnets(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Find hierarchical heavy hitters: IPs and subnets with at least ``percent`` of all requests.

    Requests from nested heavy hitters are subtracted from each subnet. A subnet can only qualify
    if it also meets the threshold before the subtraction. At most 100 do for each prefix length,
    so the subtraction runs on a few hundred rows.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"a share is 1 to 100 percent, not {percent}")
    prefix_length = col("prefix_length")
    requests = col("requests")
    own_requests = col("own_requests")
    ip_counts_df = materialize(
        valid_requests(read_table(spark, data_dir, "access_log"))
        .groupBy("ip")
        .agg(count("*").alias("requests"))
        .select(ipv4_number(col("ip")).alias("address"), "requests")
    )
    total_requests = ip_counts_df.agg(F.sum(requests)).first()[0] or 0
    threshold = (total_requests * percent + 99) // 100
    subnets_df = (
        ip_counts_df.withColumn("prefix_length", explode(lit(list(PREFIX_LENGTHS))))
        .groupBy(prefix_length, _network(prefix_length).alias("address"))
        .agg(F.sum(requests).alias("requests"))
        .filter(requests >= threshold)
        .withColumns(
            {"own_requests": requests, "widest": _network(lit(PREFIX_LENGTHS[-1]))}
        )
        .repartition("widest")
    )
    for bits in PREFIX_LENGTHS[1:]:
        subnet_window = Window.partitionBy("widest", _network(lit(bits)))
        nested_requests = sum_if(
            (prefix_length > bits) & (own_requests >= threshold), own_requests
        ).over(subnet_window)
        residual_requests = when(
            prefix_length == bits, requests - nested_requests
        ).otherwise(own_requests)
        subnets_df = subnets_df.withColumn("own_requests", residual_requests)
    return subnets_df.filter(own_requests >= threshold).select(
        ipv4_text(col("address")).alias("network"),
        prefix_length,
        own_requests,
        requests,
    )


def scanner_campaigns(
    spark: SparkSession,
    data_dir: str,
    min_requests: int = 10,
    max_scanners_per_page: int = 5,
) -> DataFrame:
    """Group scanners into campaigns: connected components linked by the rare 404 pages they probed.

    A scanner is a client with at least ``min_requests`` requests, most of which returned 404. A
    page is rare if at most ``max_scanners_per_page`` scanners probed it. Each of those scanners is
    linked to the one with the lowest ``ip`` rather than to all the others.
    """
    not_found_page = when(col("httpcode") == 404, strip_query_string("url_path")).alias(
        "page"
    )
    requests_df = distinct_requests(
        read_table(spark, data_dir, "access_log"), "ip", not_found_page
    )
    counts_df = materialize(requests_df.groupBy("ip", "page").count())
    is_probe = col("page").isNotNull()
    request_count = col("sent")
    scanners_df = materialize(
        counts_df.groupBy("ip")
        .agg(F.sum("count").alias("sent"), sum_if(is_probe, "count").alias("not_found"))
        .filter(
            (request_count >= min_requests) & (col("not_found") * 2 > request_count)
        )
        .drop("sent")
    )
    probes_df = counts_df.filter(is_probe).join(scanners_df, "ip", "left_semi")
    rare_pages_df = (
        probes_df.groupBy("page")
        .agg(F.min("ip").alias("first_ip"), count("*").alias("scanners"))
        .filter(col("scanners").between(2, max_scanners_per_page))
    )
    campaigns_df = connected_components(
        probes_df.join(rare_pages_df, "page").select("ip", "first_ip")
    )
    members_df = with_component_and_size(scanners_df, "ip", campaigns_df)
    return members_df.toDF("ip", "not_found", "campaign", "campaign_size")


def _network(prefix_length: Column) -> Column:
    """Mask the ``address`` column to its network address for the given prefix length."""
    mask = call_function("shiftleft", lit(-1).cast("long"), 32 - prefix_length)
    return col("address").bitwiseAND(mask)
