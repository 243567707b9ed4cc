"""Per-host day-ahead traffic forecasts and longer-term growth projections."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    map_values,
    median,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    weekday,
    zeroifnull,
)

from logtally.functions.buckets import LABEL_OFFSET, ONE_HOUR, hour_of_day
from logtally.functions.times import DAY, HOUR, to_epoch_seconds, utc_date
from logtally.operators.rollup import with_label
from logtally.operators.series import byte_series, request_series
from logtally.sinks.files import save
from logtally.sources.tables import read_table
from logtally.storage import output_folder

DEFAULT_CUTOFF = datetime(2025, 3, 4, tzinfo=UTC)
MIN_HISTORY_HOURS = 48

_DRIFT_HALF_LIFE = DAY

# Clip hourly log residuals to this magnitude so a spike does not carry over into the drift.
_MAX_RESIDUAL = 0.5


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Forecast each host's requests for the 24 hours from ``cutoff`` and save them with actuals."""
    start = to_epoch_seconds(cutoff)
    if start % HOUR:
        raise ValueError(f"a forecast starts on the hour, not at {cutoff.isoformat()}")
    series = request_series(read_table(spark, data_dir, "status_totals"))
    forecasts = predict_day(
        fit_seasonal_models(series.filter(col("second") < start)), start
    )
    actuals = series.filter(col("second").between(start, start + DAY - 1))
    joined = forecasts.join(actuals, ["second", "hostname"], "left").select(
        "second", "hostname", col("requests").alias("actual"), "predicted"
    )
    output_dir = output_folder(spark, output, "forecast") / "forecasts"
    return save(with_label(joined, ONE_HOUR), output_dir)


def fit_seasonal_models(history: DataFrame) -> DataFrame:
    """Fit a seasonal model for each host with enough hourly ``history``.

    Log requests are modelled as the sum of hour-of-day seasonality (``rhythm``), a weekday/weekend
    effect (``week``) and a recency-weighted mean residual (``drift``). The first two are medians.
    """
    host_window = Window.partitionBy("hostname")
    log_count = log1p(greatest("requests", lit(0)))
    deseasonalised = log_count - col("rhythm")
    residual = greatest(
        least(deseasonalised - col("week"), lit(_MAX_RESIDUAL)), lit(-_MAX_RESIDUAL)
    )
    age = F.max("second").over(host_window) - col("second")
    return (
        history.withColumns(_calendar_features())
        .withColumn("recency", F.pow(0.5, age / _DRIFT_HALF_LIFE))
        .withColumn(
            "rhythm",
            median(log_count).over(Window.partitionBy("hostname", "hour_of_day")),
        )
        .withColumn(
            "week",
            median(deseasonalised).over(Window.partitionBy("hostname", "weekend")),
        )
        .groupBy("hostname")
        .agg(
            count("*").alias("hours"),
            map_from_entries(collect_set(struct("hour_of_day", "rhythm"))).alias(
                "rhythm"
            ),
            map_from_entries(collect_set(struct("weekend", "week"))).alias("week"),
            (F.sum(residual * col("recency")) / F.sum("recency")).alias("drift"),
        )
        .filter(col("hours") >= MIN_HISTORY_HOURS)
    )


def predict_day(models: DataFrame, start: int) -> DataFrame:
    """Predict each host's hourly requests for the 24 hours from ``start`` (epoch seconds).

    An hour of day missing from a host's history falls back to the host's lowest seasonal value.
    """
    seasonal = coalesce(
        try_element_at("rhythm", "hour_of_day"), array_min(map_values("rhythm"))
    )
    log_count = seasonal + zeroifnull(try_element_at("week", "weekend")) + col("drift")
    hours = sequence(lit(start).cast("long"), lit(start + DAY - HOUR), lit(HOUR))
    return (
        models.withColumn("second", explode(hours))
        .withColumns(_calendar_features())
        .select(
            "second",
            "hostname",
            greatest(expm1(log_count), lit(0.0)).alias("predicted"),
        )
    )


def host_growth_trend(
    spark: SparkSession, data_dir: str, days_ahead: int = 30
) -> DataFrame:
    """Project each host's exponential trend in hourly bytes ``days_ahead`` past its last hour."""
    log_bytes = log("bytes")
    day = col("second") / DAY
    slope = regr_slope(log_bytes, day)
    return (
        byte_series(read_table(spark, data_dir, "byte_totals"))
        .filter(col("bytes") > 0)
        .groupBy("hostname")
        .agg(
            count("*").alias("hours"),
            exp(slope).alias("daily_factor"),
            exp(avg(log_bytes) + slope * (F.max(day) + days_ahead - avg(day))).alias(
                "projected_bytes"
            ),
        )
        .filter(col("hours") >= MIN_HISTORY_HOURS)
    )


def _calendar_features() -> dict[str, Column]:
    second = col("second")
    is_weekend = weekday(utc_date(second + LABEL_OFFSET)) >= 5
    return {"hour_of_day": hour_of_day(second), "weekend": is_weekend}
