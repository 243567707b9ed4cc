"""Model tests: brute-force references for exact models, held-out data for trained models."""

from __future__ import annotations

import statistics
from datetime import timedelta
from fractions import Fraction
from itertools import chain, groupby

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from logtally.models.baselines import clipped_baseline, seasonal_smoothing
from logtally.models.clients import (
    CLIENT_FEATURES,
    client_anomaly_scores,
    build_daily_client_features,
    robot_classifier,
)
from logtally.models.forecasts import traffic_forecast
from logtally.models.outages import (
    HOUR_FEATURES,
    failing_hour_prediction,
    build_hourly_examples,
)
from logtally.models.rhythms import host_rhythm_clusters
from logtally.models.routes import route_template_mining
from logtally.operators.sql import HOST_BYTES, HOST_HOURS, REQUESTS, day_label, label
from logtally.sources.tables import read_table
from tests.support import (
    EPOCH,
    assert_same_rows,
    at,
    format_time_label,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(sample_root):
    """Return a dataset directory with enough examples per class to measure accuracy."""
    return str(sample_root / "sf0.1")


def host_hours(data_dir):
    query = f"WITH {HOST_HOURS} SELECT *, {label('hour', 3600)} AS stat_date FROM host_hours"
    return run_sql(data_dir, query).to_pandas()


def area_under_roc(scores, labels):
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / (positives * (len(labels) - positives))


def test_clipped_baseline(spark, data_dir):
    query = (
        f"WITH {HOST_BYTES} SELECT hostname, list(bytes) FROM byte_hours GROUP BY ALL"
    )
    expected = []
    for host, values in collect_sorted_rows(run_sql(data_dir, query)):
        retained, iterations = list(map(Fraction, values)), 0
        while True:
            mean, variance = statistics.mean(retained), statistics.pvariance(retained)
            inliers = [
                value for value in retained if (value - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        summary = (float(mean), variance**0.5, max(retained))
        expected.append((host, len(values), len(retained), iterations, *summary))
    assert_same_rows(clipped_baseline(spark, data_dir), expected)


def test_seasonal_smoothing(spark, data_dir):
    hours = sorted(
        host_hours(data_dir)[["hostname", "stat_date", "requests"]].values.tolist()
    )
    expected = []
    for host, series in groupby(hours, key=lambda row: row[0]):
        level, offsets = None, {}
        for _, stat_date, requests in series:
            level = requests if level is None else level
            time_of_day = stat_date[8:]
            forecast = level + offsets.get(time_of_day, 0)
            expected.append((stat_date, host, requests, float(max(forecast, 1))))
            level += 0.1 * (requests - forecast)
            offsets[time_of_day] = offsets.get(time_of_day, 0) + 0.3 * (
                requests - forecast
            )
    assert_same_rows(seasonal_smoothing(spark, data_dir), expected)


def test_forecast_covers_every_hour_of_every_host_with_history(spark, data_dir):
    hours = host_hours(data_dir)
    history = hours[hours.stat_date < "202503040900"].groupby("hostname").size()
    actual = hours.set_index(["stat_date", "hostname"]).requests.to_dict()
    labels = [
        format_time_label(at("2025-03-04") + timedelta(hours=offset))
        for offset in range(24)
    ]
    keys = [
        (stat_date, host)
        for stat_date in labels
        for host in history[history >= 48].index
    ]

    forecasts = traffic_forecast(spark, data_dir)

    assert_same_rows(
        forecasts.drop("predicted"), [(*key, actual.get(key)) for key in keys]
    )
    assert all(0 <= row.predicted < np.inf for row in forecasts.collect())


def test_forecast_outperforms_host_mean_baseline(spark, sample_dir):
    hours = host_hours(sample_dir)
    means = hours[hours.stat_date < "202503040900"].groupby("hostname").requests.mean()
    forecasts = traffic_forecast(spark, sample_dir).dropna().toArrow().to_pandas()

    def mean_abs_log_error(predicted):
        return np.abs(np.log1p(predicted) - np.log1p(forecasts.actual)).mean()

    assert mean_abs_log_error(forecasts.predicted) <= 0.5 * mean_abs_log_error(
        forecasts.hostname.map(means)
    )


def test_forecast_ignores_data_after_cutoff(spark, odd_dir, tmp_path):
    history = collect_sorted_rows(
        run_sql(odd_dir, "FROM status_totals WHERE stat_date < '202503040900'")
    )
    history_only = traffic_forecast(
        spark, write_tables(tmp_path, status_totals=history)
    )
    assert_same_rows(
        history_only.drop("actual"), traffic_forecast(spark, odd_dir).drop("actual")
    )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_rhythm_clusters_converge_with_low_inertia(spark, request, tables, folder):
    data_dir = request.getfixturevalue(tables)
    hours = host_hours(data_dir)
    counts = hours.pivot_table(
        "requests", "hostname", hours.stat_date.str[8:10], "sum", 0
    )
    counts = counts[counts.sum(axis=1) >= 100]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = host_rhythm_clusters(spark, data_dir, folder.path).toArrow().to_pandas()
    result = result.set_index("hostname").sort_index()

    assert result.requests.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(result.cluster).mean()
    assigned_dist = np.linalg.norm(
        profiles.values - centroids.loc[result.cluster].values, axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert result.distance.values == pytest.approx(assigned_dist, abs=1e-9)
    assert np.mean(assigned_dist <= nearest_dist + 1e-9) >= 0.99
    peak_quarters = counts.values.reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    baseline_residuals = (
        profiles - profiles.groupby(peak_quarters).transform("mean")
    ).values
    assert (assigned_dist**2).sum() <= (baseline_residuals**2).sum() + 1e-12
    saved_profiles = (
        spark.read.parquet((folder / "profiles").path).orderBy("cluster").collect()
    )
    assert np.array([row.mean_profile for row in saved_profiles]) == pytest.approx(
        centroids.values
    )


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_failing_hour_model_is_accurate_and_reloadable(spark, request, tables, folder):
    data_dir = request.getfixturevalue(tables)
    hours = host_hours(data_dir).query("requests >= 20 and stat_date >= '202503020900'")
    expected = zip(hours.stat_date, hours.hostname, hours.errors * 20 >= hours.requests)

    result = failing_hour_prediction(spark, data_dir, folder.path)

    assert_same_rows(result.drop("risk"), expected)
    risks = result.toArrow().to_pandas()
    assert risks.risk.between(0, 1).all()
    assert area_under_roc(risks.risk, risks.failing) >= 0.75
    examples = build_hourly_examples(read_table(spark, data_dir, "status_totals"))
    held_out = examples.where(col("second") >= at("2025-03-02").timestamp())
    rescored = PipelineModel.load((folder / "model").path).transform(held_out)
    assert rescored.agg(F.sum("chance")).first()[0] == pytest.approx(risks.risk.sum())


def test_hourly_features_do_not_leak_current_or_future_hours(spark, odd_dir):
    counts = read_table(spark, odd_dir, "status_totals")
    all_failing = when(col("stat_date") >= "202503020900", 500).otherwise(
        col("httpcode")
    )

    def build_features(df):
        examples = build_hourly_examples(df).where(
            col("second") <= at("2025-03-02").timestamp()
        )
        return examples.select("second", "hostname", *HOUR_FEATURES)

    assert_same_rows(
        build_features(counts.withColumn("httpcode", all_failing)),
        build_features(counts),
    )


def test_robot_classifier_detects_robots_on_held_out_days(spark, large_dir):
    query = f"""
        WITH {REQUESTS}
        SELECT {day_label("second")} AS stat_date, ip, count(*),
          bool_or(regexp_matches(lower(user_agent), 'bot|spider|crawler|fetch|probe'))
        FROM distinct_rows WHERE stat_date >= '202502280000' GROUP BY ALL"""
    result = robot_classifier(spark, large_dir)

    assert_same_rows(result.drop("score"), run_sql(large_dir, query))
    scores = result.toArrow().to_pandas()
    assert scores.score.between(0, 1).all()
    assert area_under_roc(scores.score, scores.declared_robot) >= 0.9


def test_robot_classifier_detects_robot_with_spoofed_user_agent(spark, tmp_path):
    def make_visit(ip, day, user_agent, is_robot):
        for step in range(30 if is_robot else 3):
            time = at(day) + timedelta(seconds=step * (1 if is_robot else 40))
            page = (f"/probe{step}", 404, 0) if is_robot else ("/site.css", 200, 9000)
            yield time, time, "a", ip, "GET", *page, user_agent

    visits = [
        *(
            make_visit(f"192.0.2.{n}", "2025-02-27T23:00", "ExampleBOT/1", True)
            for n in range(40)
        ),
        *(make_visit(f"198.51.100.{n}", "1969-12-31", "", False) for n in range(40)),
        make_visit("203.0.113.1", "2025-02-28", "agent/1", True),
        make_visit("203.0.113.2", "2025-02-28", "agent/1", False),
        make_visit("::1", "2025-02-28", None, True),
    ]
    rows = [(request_id, *row) for request_id, row in enumerate(chain(*visits))] * 2

    robot, human = collect_sorted_rows(
        robot_classifier(spark, write_tables(tmp_path, access_log=rows))
    )

    assert robot[:4] == ("202502280000", "203.0.113.1", 30, False)
    assert human[4] < 0.1 and robot[4] > 0.9


def test_client_features_ignore_user_agent_and_ip(spark, odd_dir):
    access_log = (
        read_table(spark, odd_dir, "access_log").where("ip = '10.0.0.1'").dropna()
    )
    spoofed = access_log.withColumns(
        {"user_agent": lit("agent/9"), "ip": lit("192.0.2.7")}
    )
    assert_same_rows(
        build_daily_client_features(spoofed).select("second", *CLIENT_FEATURES),
        build_daily_client_features(access_log).select("second", *CLIENT_FEATURES),
    )


def test_risk_defaults_to_half_without_training_data(spark, odd_dir, folder, caplog):
    risks = failing_hour_prediction(spark, odd_dir, folder.path, cutoff=EPOCH)
    assert_same_rows(risks.select("risk").distinct(), [(0.5,)])
    assert "no model was trained" in caplog.text
    assert not folder.exists()


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir", "large_dir"])
def test_unsupervised_anomaly_scores_rank_scanners_highly(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = f"""
        WITH {REQUESTS}
        SELECT ip, count(*) >= 10 AND avg((status = 404)::INT) > 0.5
        FROM distinct_rows GROUP BY ip"""
    scanner_labels = dict(collect_sorted_rows(run_sql(data_dir, query)))

    ranking = (
        client_anomaly_scores(spark, data_dir)
        .orderBy("client_rank")
        .toArrow()
        .to_pandas()
    )

    assert sorted(ranking.ip) == sorted(scanner_labels)
    assert list(ranking.client_rank) == list(range(1, len(scanner_labels) + 1))
    assert (ranking.score.diff().dropna() <= 1e-9).all()
    assert set(ranking.reason) <= set(CLIENT_FEATURES)
    assert area_under_roc(ranking.score, ranking.ip.map(scanner_labels)) >= 0.95


def test_route_templates_replace_ids_and_high_cardinality_segments(spark, tmp_path):
    words = [f"word-{letter}" for letter in "abcdefghijkl"]
    routes = {
        "/goods/{id}": ["/goods/1", "/goods/22?ref=x", "/goods/0123456789abcdef"],
        "/goods/new": ["/goods/new"],
        "/jobs/{id}/{id}.log": ["/jobs/123e4567-e89b-12d3-a456-426614174000/7.log"],
        "/static/{name}.js": [f"/static/{word}.js" for word in words],
        "/static/site.css": ["/static/site.css"],
        "/u/{name}/posts/{name}": [f"/u/{word}/posts/on-{word}" for word in words],
        **{path: [path] for path in ("", "/", "*", "/api/v1/feed")},
        **{f"/{word}": [f"/{word}"] for word in words},
    }
    paths = [path for examples in routes.values() for path in examples] * 2
    requests = [
        (request_id, EPOCH, EPOCH, "a", "192.0.2.1", "GET", path, 200, 5, "agent/1")
        for request_id, path in enumerate(paths)
    ]
    result = route_template_mining(spark, write_tables(tmp_path, access_log=requests))
    path_counts = {route: len(examples) for route, examples in routes.items()}
    assert_same_rows(
        result, [("a", route, 2 * n, 10 * n, n) for route, n in path_counts.items()]
    )


def test_probes_other_hosts_and_rare_values_do_not_merge_static_routes(spark, tmp_path):
    static_paths = ["/api/users", "/api/orders", "/api/login"]
    rare_paths = [f"/api/name-{letter}" for letter in "abcdefghijkl"]
    hits = [("shop", path, 200) for path in static_paths] + [
        ("shop", path, 404) for path in rare_paths
    ]
    hits += [("wiki", path, 200) for path in rare_paths + ["/api/search"] * 12]
    requests = [
        (request_id, EPOCH, EPOCH, host, "192.0.2.1", "GET", path, status, 5, "agent/1")
        for request_id, (host, path, status) in enumerate(hits)
    ]
    result = route_template_mining(spark, write_tables(tmp_path, access_log=requests))
    expected = [("shop", path, 1) for path in static_paths + rare_paths]
    expected += [("wiki", "/api/{name}", 12), ("wiki", "/api/search", 12)]
    assert_same_rows(result.select("hostname", "route", "requests"), expected)


def test_route_templates_preserve_traffic_totals_per_host(spark, data_dir):
    query = f"""
        WITH {REQUESTS}
        SELECT hostname, count(*), sum(bytes)::BIGINT, count(DISTINCT page)
        FROM valid_rows GROUP BY ALL"""
    totals = route_template_mining(spark, data_dir).groupBy("hostname").sum()
    assert_same_rows(totals, run_sql(data_dir, query))
