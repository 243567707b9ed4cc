"""Predict hourly host outages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, least, lit, try_divide, when, zeroifnull

from logtally.functions.buckets import ONE_HOUR
from logtally.functions.times import HOUR, to_epoch_seconds
from logtally.models.forest import train_and_score
from logtally.operators.rollup import with_label
from logtally.operators.series import host_timeline, is_busy, is_failing, request_series
from logtally.sources.tables import read_table
from logtally.storage import output_folder

DEFAULT_CUTOFF = datetime(2025, 3, 2, tzinfo=UTC)

HOUR_FEATURES = (
    "error_rate_1h",
    "error_rate_3h",
    "error_rate_24h",
    "failed_last_hour",
    "hours_since_failure",
    "past_failing_share",
)

_MAX_HOURS_SINCE_FAILURE = 7 * 24


def failing_hour_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on busy hours before ``cutoff`` and predict failure ``risk`` for the remaining ones."""
    examples = build_hourly_examples(read_table(spark, data_dir, "status_totals"))
    output_dir = output_folder(spark, output, "failing-hours")
    scored = train_and_score(
        examples, HOUR_FEATURES, "failing", to_epoch_seconds(cutoff), output_dir
    )
    predictions = scored.select(
        "second", "hostname", "failing", col("chance").alias("risk")
    )
    return with_label(predictions, ONE_HOUR)


def build_hourly_examples(status_counts: DataFrame) -> DataFrame:
    """Build one example per host and busy hour, with a ``failing`` label and lagged features."""
    failing = col("failing")
    history_window = host_timeline().rowsBetween(Window.unboundedPreceding, -1)
    seconds_since_failure = col("second") - F.max(when(failing, col("second"))).over(
        history_window
    )
    features = {
        **{f"error_rate_{hours}h": _error_rate(_before(hours)) for hours in (1, 3, 24)},
        "failed_last_hour": F.max(failing.cast("double")).over(_before(1)),
        "hours_since_failure": least(
            seconds_since_failure / HOUR, lit(_MAX_HOURS_SINCE_FAILURE)
        ),
        "past_failing_share": avg(when(is_busy(), failing.cast("double"))).over(
            history_window
        ),
    }
    return (
        request_series(status_counts)
        .withColumn("failing", is_failing())
        .withColumns({name: zeroifnull(features[name]) for name in HOUR_FEATURES})
        .filter(is_busy())
        .select("second", "hostname", "failing", *HOUR_FEATURES)
    )


def _before(hours: int) -> WindowSpec:
    return host_timeline().rangeBetween(-hours * HOUR, -1)


def _error_rate(window: WindowSpec) -> Column:
    return try_divide(F.sum("errors").over(window), F.sum("requests").over(window))
