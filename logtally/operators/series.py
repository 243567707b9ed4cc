"""Per-host time series from stored statistics.

A series has one row per host and bucket. Its length depends on the time range rather than traffic
volume, so a window partitioned by host stays small even for the busiest hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logtally.functions.buckets import ONE_HOUR, Grain
from logtally.functions.columns import sum_if
from logtally.functions.web import is_server_error
from logtally.operators.rollup import rollup, filter_valid_labels

BUSY_HOUR_REQUESTS = 20
FAILING_PERCENT = 5


def requests_and_errors() -> dict[str, Column]:
    """Return aggregate expressions for ``requests`` and server ``errors`` over status counts."""
    errors = sum_if(is_server_error(col("httpcode")), "request_count")
    return {"requests": F.sum("request_count"), "errors": errors}


def request_series(status_counts: DataFrame, grain: Grain = ONE_HOUR) -> DataFrame:
    """Sum ``requests`` and server ``errors`` per bucket and host from labelled status counts."""
    return rollup(
        filter_valid_labels(status_counts), grain, ["hostname"], **requests_and_errors()
    )


def byte_series(byte_totals: DataFrame, grain: Grain = ONE_HOUR) -> DataFrame:
    """Sum ``bytes`` per bucket and host from labelled byte totals or increments."""
    return rollup(
        filter_valid_labels(byte_totals), grain, ["hostname"], bytes=F.sum("bytes")
    )


def host_timeline() -> WindowSpec:
    """Return a window partitioned by host and ordered by time."""
    return Window.partitionBy("hostname").orderBy("second")


def is_busy() -> Column:
    """Return whether an hour has enough requests for its error rate to be meaningful."""
    return col("requests") >= BUSY_HOUR_REQUESTS


def has_many_errors() -> Column:
    """Return whether the server error rate is at least ``FAILING_PERCENT`` percent."""
    return col("errors") * 100 >= col("requests") * FAILING_PERCENT


def is_failing() -> Column:
    """Return whether an hour counts as an outage for its host."""
    return is_busy() & has_many_errors()
