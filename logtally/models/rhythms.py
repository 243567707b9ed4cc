"""Cluster hosts by their hour-of-day traffic profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    expr,
    get,
    lit,
    sqrt,
    transform,
    zip_with,
)

from logtally.functions.buckets import hour_of_day
from logtally.functions.columns import nested_literal, sum_if
from logtally.operators.rollup import filter_valid_labels
from logtally.sinks.files import save
from logtally.sources.tables import read_table
from logtally.storage import materialize, output_folder

# K-means has converged once at most this fraction of hosts is closer to another centroid.
_CONVERGENCE_THRESHOLD = 0.001
_DISTANCE_TOLERANCE = 1e-12
_HOURS = range(24)

Centroids = list[list[float] | None]


def host_rhythm_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters: int = 4,
    min_requests: int = 100,
) -> DataFrame:
    """Cluster hosts by their share of requests in each hour of day, and write the mean profiles.

    Runs k-means initialized from each host's peak period of the day. Unlike MLlib's random
    initialization, this keeps the clusters numbered from night to evening and guarantees a result
    at least as good as grouping by peak period.
    """
    if clusters < 1 or len(_HOURS) % clusters:
        raise ValueError(
            f"a day cannot be cut into {clusters} equal parts of whole hours"
        )
    profiles = materialize(
        _build_hourly_profiles(
            read_table(spark, data_dir, "status_totals"), min_requests
        )
    )
    cluster_id = _peak_period(clusters)
    centroids, _ = _update_centroids(profiles, cluster_id, lit(False), clusters)
    while True:
        sq_distances = _squared_distances(centroids)
        assigned_sq_dist = get(sq_distances, cluster_id)
        min_sq_dist = array_min(sq_distances)
        nearest_id = _index_of(sq_distances, min_sq_dist)
        next_centroids, reassigned_fraction = _update_centroids(
            profiles,
            nearest_id,
            assigned_sq_dist > min_sq_dist + _DISTANCE_TOLERANCE,
            clusters,
        )
        if reassigned_fraction <= _CONVERGENCE_THRESHOLD:
            break
        cluster_id, centroids = nearest_id, next_centroids

    assignments = profiles.withColumns(
        {"cluster": cluster_id, "distance": sqrt(assigned_sq_dist)}
    )
    mean_profiles = assignments.groupBy("cluster").agg(
        F.count("*").alias("hosts"), _mean_profile()
    )
    save(mean_profiles, output_folder(spark, output, "rhythm-clusters") / "profiles")
    return assignments.drop("profile")


def _build_hourly_profiles(status_counts: DataFrame, min_requests: int) -> DataFrame:
    hourly_counts = (
        sum_if(col("hour_of_day") == hour, "request_count") for hour in _HOURS
    )
    return (
        filter_valid_labels(status_counts)
        .withColumn("hour_of_day", hour_of_day(col("second")))
        .groupBy("hostname")
        .agg(
            F.sum("request_count").alias("requests"),
            array(*hourly_counts).alias("profile"),
        )
        .filter(col("requests") >= max(min_requests, 1))
        .withColumn(
            "profile", transform("profile", lambda count: count / col("requests"))
        )
    )


def _peak_period(num_periods: int) -> Column:
    period_hours = len(_HOURS) // num_periods
    shares = array(
        *(
            _total(F.slice("profile", start + 1, period_hours))
            for start in _HOURS[::period_hours]
        )
    )
    return _index_of(shares, array_max(shares))


def _update_centroids(
    profiles: DataFrame, cluster_id: Column, is_reassigned: Column, num_clusters: int
) -> tuple[Centroids, float]:
    """Return each cluster's centroid (``None`` if empty) and the fraction of hosts reassigned."""
    counts = (F.count("*").alias("hosts"), count_if(is_reassigned).alias("moved"))
    cluster_stats = (
        profiles.groupBy(cluster_id.alias("cluster"))
        .agg(_mean_profile(), *counts)
        .collect()
    )
    centroids = {row.cluster: row.mean_profile for row in cluster_stats}
    reassigned_fraction = sum(row.moved for row in cluster_stats) / max(
        sum(row.hosts for row in cluster_stats), 1
    )
    return [centroids.get(i) for i in range(num_clusters)], reassigned_fraction


def _mean_profile() -> Column:
    avg_exprs = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    return expr(f"array({avg_exprs})").alias("mean_profile")


def _squared_distances(centroids: Centroids) -> Column:
    def squared_distance_to(centroid: Column) -> Column:
        return _total(
            zip_with("profile", centroid, lambda x, mean: (x - mean) * (x - mean))
        )

    return transform(
        nested_literal(centroids, "array<array<double>>"), squared_distance_to
    )


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _index_of(values: Column, value: Column) -> Column:
    return (array_position(values, value) - 1).cast("int")
