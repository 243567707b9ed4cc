"""Host availability reports: error rates, outages, recovery times and correlated failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    try_divide,
    unix_micros,
    when,
)

from logtally.functions.buckets import ONE_HOUR, UTC_DAY
from logtally.functions.columns import floor_div, sum_if
from logtally.functions.times import HOUR, MICROS_PER_MILLI, MICROS_PER_SECOND
from logtally.functions.web import is_server_error, strip_query_string
from logtally.operators.components import with_component_and_size
from logtally.operators.ordered import with_next_match
from logtally.operators.ranking import top_per_group
from logtally.operators.rollup import rollup, filter_valid_labels, with_label
from logtally.operators.series import (
    has_many_errors,
    host_timeline,
    is_failing,
    request_series,
)
from logtally.operators.similarity import SimilarityThreshold, cluster_similar_items
from logtally.operators.validation import distinct_requests, valid_requests
from logtally.sources.tables import read_table
from logtally.storage import materialize

BURN_HOURS = (1, 6, 24)


def status_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each host's daily request counts by status class and add the server error rate."""
    httpcode = col("httpcode")
    status_classes = {
        f"n_{digit}xx": httpcode.between(digit * 100, digit * 100 + 99)
        for digit in range(2, 6)
    }
    status_classes["n_other"] = ~httpcode.between(200, 599)
    daily_df = rollup(
        filter_valid_labels(read_table(spark, data_dir, "status_totals")),
        UTC_DAY,
        ["hostname"],
        requests=F.sum("request_count"),
        **{
            name: sum_if(condition, "request_count")
            for name, condition in status_classes.items()
        },
    )
    return with_label(daily_df, UTC_DAY).withColumn(
        "error_rate", try_divide("n_5xx", "requests")
    )


def error_budget_burn(
    spark: SparkSession, data_dir: str, requests_per_error: int = 1000
) -> DataFrame:
    """Compute each host's error budget burn rate over the trailing 1, 6 and 24 clock hours.

    The budget allows one server error in ``requests_per_error``; 1000 is a 99.9% availability SLO.
    A burn rate of 1 consumes exactly the budget.
    """

    def compute_burn_rate(hours: int) -> Column:
        window = host_timeline().rangeBetween(-(hours - 1) * HOUR, 0)
        errors = F.sum("errors").over(window)
        requests = F.sum("requests").over(window)
        return try_divide(errors * float(requests_per_error), requests)

    hourly_df = request_series(read_table(spark, data_dir, "status_totals"))
    burn_rates_df = hourly_df.withColumns(
        {f"burn_{hours}h": compute_burn_rate(hours) for hours in BURN_HOURS}
    )
    return with_label(burn_rates_df, ONE_HOUR)


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each host's consecutive hours with a high server error rate into incidents."""
    incident_key = (
        col("second") - row_number().over(host_timeline()).cast("long") * HOUR
    )
    return (
        request_series(read_table(spark, data_dir, "status_totals"))
        .filter(is_failing())
        .withColumn("run", incident_key)
        .groupBy("hostname", "run")
        .agg(
            F.min("second").alias("first_hour"),
            F.max("second").alias("last_hour"),
            count("*").alias("hours"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.max(col("errors") / col("requests")).alias("peak_error_rate"),
        )
        .withColumns(
            {name: ONE_HOUR.label(name) for name in ("first_hour", "last_hour")}
        )
        .drop("run")
    )


def error_hour_drilldown(
    spark: SparkSession, data_dir: str, top_n: int = 3, min_errors: int = 3
) -> DataFrame:
    """Return the ``top_n`` pages by server error count for each host's high-error hours."""
    requests_df = valid_requests(read_table(spark, data_dir, "access_log"))
    is_error = is_server_error(col("httpcode"))
    keys = ["second", "hostname"]
    failing_hours_df = (
        rollup(
            requests_df,
            ONE_HOUR,
            ["hostname"],
            requests=count("*"),
            errors=count_if(is_error),
        )
        .filter((col("errors") >= min_errors) & has_many_errors())
        .select(*keys, col("errors").alias("hour_errors"))
    )
    page_errors_df = rollup(
        requests_df.filter(is_error),
        ONE_HOUR,
        ["hostname", strip_query_string("url_path").alias("page")],
        page_errors=count("*"),
        clients=count_distinct("ip"),
    )
    top_pages_df = top_per_group(
        page_errors_df, keys, [desc("page_errors"), "page"], top_n
    )
    rank = col("rank").alias("page_rank")
    return with_label(top_pages_df.join(failing_hours_df, keys), ONE_HOUR).select(
        "stat_date", "hostname", rank, "page", "page_errors", "clients", "hour_errors"
    )


def failed_request_recovery(
    spark: SparkSession, data_dir: str, max_wait_seconds: int = HOUR
) -> DataFrame:
    """Match each server error to the client's next success on that host and report the wait time.

    The success must occur strictly after the error and within ``max_wait_seconds``.
    """
    httpcode = col("httpcode")
    is_error = is_server_error(httpcode)
    is_success = httpcode.between(200, 399)
    requests_df = distinct_requests(
        read_table(spark, data_dir, "access_log"),
        "hostname",
        "ip",
        "httpcode",
        unix_micros("event_time").alias("micros"),
    ).filter(is_error | is_success)
    # Sort successes first on ties so an error never matches a success with the same timestamp.
    matched_df = with_next_match(
        requests_df.withColumn("failed", is_error.cast("int")),
        ["hostname", "ip"],
        ["micros", "failed", "request_id"],
        is_success,
    )
    wait_micros = col("next_match.micros") - col("micros")
    is_recovered = wait_micros <= max_wait_seconds * MICROS_PER_SECOND
    return matched_df.filter(is_error).select(
        "request_id",
        "hostname",
        "httpcode",
        when(is_recovered, col("next_match.request_id")).alias("recovery_id"),
        when(is_recovered, floor_div(wait_micros, MICROS_PER_MILLI)).alias("wait_ms"),
    )


def shared_failure_groups(
    spark: SparkSession, data_dir: str, min_hours: int = 3, min_percent: int = 60
) -> DataFrame:
    """Cluster hosts that repeatedly fail in the same hours, which suggests a shared backend.

    Two hosts are linked if their sets of failing hours overlap by at least ``min_hours`` and have a
    Jaccard similarity of at least ``min_percent``. Each group is identified by its lowest hostname.
    """
    hourly_df = request_series(read_table(spark, data_dir, "status_totals"))
    failures_df = materialize(
        hourly_df.filter(is_failing()).select("hostname", "second")
    )
    clusters_df = cluster_similar_items(
        failures_df, SimilarityThreshold(min_hours, min_percent)
    )
    return with_component_and_size(
        failures_df.groupBy("hostname").count(), "hostname", clusters_df
    ).toDF("hostname", "failing_hours", "group_host", "group_size")
