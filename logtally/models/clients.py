"""Detect bots and anomalous clients from their behaviour rather than their declared identity."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    avg,
    bool_or,
    col,
    count_if,
    element_at,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    sqrt,
    struct,
    substring_index,
)

from logtally.functions.buckets import UTC_DAY
from logtally.functions.columns import nested_literal, alias_columns
from logtally.functions.times import to_epoch_seconds
from logtally.functions.web import ipv4_number, is_server_error, strip_query_string
from logtally.models.forest import train_and_score
from logtally.operators.ordered import with_neighbours
from logtally.operators.rollup import rollup, with_label
from logtally.operators.validation import distinct_requests
from logtally.sources.tables import read_table
from logtally.storage import materialize, output_folder

DEFAULT_CUTOFF = date(2025, 2, 28)

# User agent keywords that identify self-declared robots, and extensions of the static assets
# that browsers load with a page.
ROBOT_KEYWORDS = ("bot", "spider", "crawler", "fetch", "probe")
ASSET_EXTENSIONS = (
    "css",
    "js",
    "png",
    "jpg",
    "jpeg",
    "gif",
    "svg",
    "webp",
    "ico",
    "woff",
    "woff2",
)

CLIENT_FEATURES = (
    "volume",
    "hosts",
    "pages",
    "pause",
    "response_size",
    "not_found_share",
    "server_error_share",
    "asset_share",
    "query_share",
    "non_get_share",
)

# Pseudocount added to each share's denominator to smooth the ratios of low-volume clients.
_PRIOR_REQUESTS = 5
_APPROX_DISTINCT_RSD = 0.15

# Client-days above this Mahalanobis distance are excluded when the model is refitted.
_OUTLIER_THRESHOLD = 6.0
_MIN_VARIANCE = 0.005
_SCORE_STEPS = 10**9
_RANK_BLOCK_ROWS = 100


def robot_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on ``declared_robot`` labels before ``cutoff`` and score the remaining client-days."""
    features_df = build_daily_client_features(read_table(spark, data_dir, "access_log"))
    output_dir = output_folder(spark, output, "robots")
    scored = train_and_score(
        features_df,
        CLIENT_FEATURES,
        "declared_robot",
        to_epoch_seconds(cutoff),
        output_dir,
    )
    score = col("chance").alias("score")
    return with_label(
        scored.select("second", "ip", "requests", "declared_robot", score), UTC_DAY
    )


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by their highest daily anomaly score.

    ``score`` is that day's Mahalanobis distance from the mean of all client-days, and ``reason``
    is the feature with the largest absolute z-score. The model is refitted without the first
    fit's outliers so that abusive clients do not inflate the baseline variance.
    """
    features_df = materialize(
        build_daily_client_features(read_table(spark, data_dir, "access_log"))
    )
    distance, _ = _fit_gaussian(features_df)
    distance, reason = _fit_gaussian(features_df.filter(distance <= _OUTLIER_THRESHOLD))
    day = struct(distance.alias("score"), "second", reason.alias("reason"))
    clients = materialize(
        features_df.groupBy("ip").agg(
            F.sum("requests").alias("requests"), F.max(day).alias("worst")
        )
    )
    sort_keys = {
        "lowness": (-col("worst.score") * _SCORE_STEPS).cast("long"),
        "address": ipv4_number(col("ip")),
    }
    return with_neighbours(
        clients.withColumns(sort_keys), [], list(sort_keys), _RANK_BLOCK_ROWS
    ).select(
        col("position").alias("client_rank"),
        "ip",
        "requests",
        "worst.score",
        UTC_DAY.label("worst.second").alias("worst_day"),
        "worst.reason",
    )


def build_daily_client_features(access_log: DataFrame) -> DataFrame:
    """Compute ``requests``, ``CLIENT_FEATURES`` and ``declared_robot`` per IP and UTC day.

    No feature is derived from the user agent or the IP address itself.
    """
    page = strip_query_string("url_path")
    httpcode = col("httpcode")
    indicators = {
        "not_found_share": httpcode == 404,
        "server_error_share": is_server_error(httpcode),
        "asset_share": substring_index(page, ".", -1).isin(*ASSET_EXTENSIONS),
        "query_share": col("url_path").contains("?"),
        "non_get_share": col("http_method") != "GET",
    }
    requests = distinct_requests(
        access_log,
        "ip",
        "second",
        "bytes",
        F.hash("hostname").alias("host"),
        F.hash("hostname", page).alias("page"),
        col("user_agent").rlike(f"(?i){'|'.join(ROBOT_KEYWORDS)}").alias("declared"),
        *alias_columns(indicators),
    )
    count = F.count("*")
    return rollup(
        requests,
        UTC_DAY,
        ["ip"],
        requests=count,
        declared_robot=bool_or("declared"),
        volume=log(count),
        hosts=log1p(approx_count_distinct("host", _APPROX_DISTINCT_RSD)),
        pages=log1p(approx_count_distinct("page", _APPROX_DISTINCT_RSD)),
        pause=log1p((F.max("second") - F.min("second")) / greatest(count - 1, lit(1))),
        response_size=avg(log1p("bytes")),
        **{name: count_if(name) / (count + _PRIOR_REQUESTS) for name in indicators},
    )


def _fit_gaussian(features_df: DataFrame) -> tuple[Column, Column]:
    """Fit a Gaussian; return columns for the Mahalanobis distance and most anomalous feature."""
    mean, covariance = _compute_moments(features_df)
    covariance += _MIN_VARIANCE * np.eye(len(mean))
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    centred = [col(name) - mu for name, mu in zip(CLIENT_FEATURES, mean.tolist())]
    whitened = (
        sum(column * weight for column, weight in zip(centred, row) if weight)
        for row in np.tril(whitening).tolist()
    )
    distance = sqrt(sum(component**2 for component in whitened))
    stddevs = np.sqrt(np.diag(covariance)).tolist()
    abs_z_scores = array(
        *(F.abs(column) / stddev for column, stddev in zip(centred, stddevs))
    )
    max_index = array_position(abs_z_scores, array_max(abs_z_scores)).cast("int")
    return distance, element_at(
        nested_literal(CLIENT_FEATURES, "array<string>"), max_index
    )


def _compute_moments(features_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and covariance matrix of the features in a single pass."""
    products = (avg(col("value") * col(name)) for name in CLIENT_FEATURES)
    moments_df = (
        features_df.select(
            posexplode(array(*CLIENT_FEATURES)).alias("feature", "value"), "*"
        )
        .groupBy("feature")
        .agg(avg("value").alias("mean"), array(*products).alias("products"))
    )
    n_features = len(CLIENT_FEATURES)
    mean = np.zeros(n_features)
    second_moments = np.zeros((n_features, n_features))
    for row in moments_df.collect():
        mean[row.feature], second_moments[row.feature] = row.mean, row.products
    return mean, second_moments - np.outer(mean, mean)
