"""Per-host traffic baselines and hourly anomaly detection.

Each method groups the hourly series by host. A host has one value per hour regardless of traffic,
so group size is bounded by the time range: fewer than 9,000 values per year.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    median,
    pandas_udf,
    sort_array,
    struct,
)

from logtally.functions.buckets import ONE_HOUR, hour_of_day
from logtally.operators.rollup import with_label
from logtally.operators.series import byte_series, request_series
from logtally.sources.tables import read_table

_CLIPPED_STATS_SCHEMA = "kept_hours long, rounds int, mean_bytes double, stddev_bytes double, max_bytes long"


def traffic_surges(
    spark: SparkSession, data_dir: str, min_score: float = 6.0, min_peers: int = 5
) -> DataFrame:
    """Return the hours in which a host's request count is an outlier for that hour of day.

    ``usual`` is the median across days and ``spread`` is the median absolute deviation (MAD), so
    both are robust to outliers. ``score`` is the deviation from the median in MADs.
    """
    window = Window.partitionBy("hostname", "hour_of_day")
    deviation = col("requests") - col("usual")
    surges = (
        request_series(read_table(spark, data_dir, "status_totals"))
        .withColumn("hour_of_day", hour_of_day(col("second")))
        .withColumns(
            {
                "peers": F.count("*").over(window),
                "usual": median("requests").over(window),
            }
        )
        .withColumn("spread", median(F.abs(deviation)).over(window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .where((col("peers") >= min_peers) & (F.abs("score") >= min_score))
        .select("second", "hostname", "requests", "usual", "spread", "score")
    )
    return with_label(surges, ONE_HOUR)


def clipped_baseline(
    spark: SparkSession, data_dir: str, deviations: int = 3
) -> DataFrame:
    """Compute each host's baseline for hourly bytes using sigma clipping.

    Hours more than ``deviations`` standard deviations from the mean are removed iteratively until
    no outliers remain.
    """

    @pandas_udf(_CLIPPED_STATS_SCHEMA)
    def sigma_clip_udf(hourly_bytes: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_sigma_clip(values.tolist(), deviations) for values in hourly_bytes]
        )

    return (
        byte_series(read_table(spark, data_dir, "byte_totals"))
        .groupBy("hostname")
        .agg(
            F.count("*").alias("hours"),
            sort_array(collect_list("bytes")).alias("ascending"),
        )
        .withColumn("clipped", sigma_clip_udf("ascending"))
        .select("hostname", "hours", "clipped.*")
    )


def seasonal_smoothing(
    spark: SparkSession,
    data_dir: str,
    level_gain: float = 0.1,
    rhythm_gain: float = 0.3,
) -> DataFrame:
    """Compute ``expected``, a one-step-ahead forecast of each host's hourly requests.

    Uses additive exponential smoothing with a level and an hour-of-day seasonal component. After
    each hour they are updated by the forecast error times ``level_gain`` and ``rhythm_gain``.
    """

    @pandas_udf("array<double>")
    def forecast_udf(requests: pd.Series, hours_of_day: pd.Series) -> pd.Series:
        return pd.Series(
            _smooth(values.tolist(), hours.tolist(), level_gain, rhythm_gain)
            for values, hours in zip(requests, hours_of_day)
        )

    hour = struct("second", "requests", hour_of_day(col("second")).alias("hour_of_day"))
    smoothed = (
        request_series(read_table(spark, data_dir, "status_totals"))
        .groupBy("hostname")
        .agg(sort_array(collect_list(hour)).alias("hour"))
        .withColumn("forecast", forecast_udf("hour.requests", "hour.hour_of_day"))
        .select("hostname", inline(arrays_zip("hour", "forecast")))
        .withColumn("expected", greatest("forecast", lit(1.0)))
        .select("hour.second", "hostname", "hour.requests", "expected")
    )
    return with_label(smoothed, ONE_HOUR)


def _sigma_clip(
    sorted_values: list[int], deviations: int
) -> tuple[int, int, float, float, int]:
    """Return sigma-clipped statistics, using integer arithmetic to retain boundary values."""
    values, iterations = sorted_values, 0
    while True:
        count, total = len(values), sum(values)
        scaled_variance = count * sum(value * value for value in values) - total * total
        threshold = math.isqrt(deviations**2 * scaled_variance)
        inliers = [value for value in values if abs(count * value - total) <= threshold]
        if len(inliers) == count:
            return (
                count,
                iterations,
                total / count,
                math.sqrt(scaled_variance) / count,
                values[-1],
            )
        values, iterations = inliers, iterations + 1


def _smooth(
    values: list[int], hours_of_day: list[int], level_gain: float, seasonal_gain: float
) -> list[float]:
    level = float(values[0])
    seasonal = [0.0] * 24
    forecasts = []
    for value, hour in zip(values, hours_of_day):
        forecasts.append(level + seasonal[hour])
        error = value - forecasts[-1]
        level += level_gain * error
        seasonal[hour] += seasonal_gain * error
    return forecasts
