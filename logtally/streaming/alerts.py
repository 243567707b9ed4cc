"""Streaming alerts for failing and silent hosts. Late rows can raise, update or retract alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from logtally.functions.buckets import ONE_HOUR, ONE_MINUTE
from logtally.functions.columns import floor_div, alias_columns, union_all
from logtally.functions.times import MINUTE
from logtally.functions.web import is_server_error
from logtally.operators.rollup import filter_valid_labels, with_label
from logtally.operators.series import requests_and_errors
from logtally.sinks.batch_log import WITHDRAWN, UpsertTable
from logtally.sinks.files import save_if_absent
from logtally.sources.streams import table_stream
from logtally.sources.tables import read_table
from logtally.storage import Folder, output_folder
from logtally.streaming.job import StreamingStage, StreamJob, UpsertJob
from logtally.streaming.state import Entries, fold_by_key, keep_first_and_last_rows

MIN_REQUESTS = 20
MIN_ERRORS = 5

_ALERT_SCHEMA = "hostname string, requests long, errors long, error_rate double"


class ErrorAlerts(StreamJob):
    """Alerts when server errors reach ``percent`` of a host's requests in a sliding window."""

    def __init__(
        self, deltas: DataFrame, folder: Folder, minutes: int = 5, percent: int = 10
    ) -> None:
        if minutes < 1:
            raise ValueError(f"a window lasts at least a minute, not {minutes}")
        super().__init__(folder)
        self.deltas = deltas
        self.minutes = minutes
        self.percent = percent
        schema = f"window_start string, {_ALERT_SCHEMA}, {WITHDRAWN} boolean"
        self.table = UpsertTable(
            folder / "alerts", schema, ["window_start", "hostname"]
        )

    def stages(self) -> Sequence[StreamingStage]:
        earliest_start = col("second") - (self.minutes - 1) * MINUTE
        window_start = explode(sequence(earliest_start, col("second"), lit(MINUTE)))
        windows = _totals_and_increments(
            filter_valid_labels(self.deltas).withColumn("second", window_start)
        )
        return [StreamingStage("windows", windows, self._write, [self.table], "update")]

    def _is_alert(self, requests: Column, errors: Column) -> Column:
        return (requests >= MIN_REQUESTS) & (errors * 100 >= requests * self.percent)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts = with_label(
            _alert_changes(_pivot_totals_and_increments(batch_df), self._is_alert),
            ONE_MINUTE,
        )
        self.table.append(
            alerts.withColumnRenamed("stat_date", "window_start"), batch_id
        )


class BaselineAlerts(StreamJob):
    """Alerts when a host's hourly server error rate reaches ``factor`` times its ``history`` rate.

    A host with no history falls back to the overall rate across all hosts. Baselines are computed
    on the first run and persisted with the job, so restarts reuse them.
    """

    def __init__(
        self, deltas: DataFrame, history: DataFrame, folder: Folder, factor: int = 3
    ) -> None:
        super().__init__(folder)
        self.deltas = deltas
        self.factor = factor
        host_totals = (
            filter_valid_labels(history)
            .groupBy("hostname")
            .agg(*alias_columns(requests_and_errors()))
        )
        self.baselines = save_if_absent(host_totals, folder / "baselines")
        self.overall = self.baselines.agg(F.sum("requests"), F.sum("errors")).first()
        schema = f"stat_date string, {_ALERT_SCHEMA}, baseline_rate double, {WITHDRAWN} boolean"
        self.table = UpsertTable(folder / "alerts", schema, ["stat_date", "hostname"])

    def stages(self) -> Sequence[StreamingStage]:
        deltas = filter_valid_labels(self.deltas).withColumn(
            "second", ONE_HOUR.start("second")
        )
        return [
            StreamingStage(
                "hours",
                _totals_and_increments(deltas),
                self._write,
                [self.table],
                "update",
            )
        ]

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        baselines = self.baselines.filter(col("requests") != 0).select(
            "hostname", struct("requests", "errors").alias("past")
        )
        baseline_requests, baseline_errors = (
            coalesce(col("past")[name], lit(overall_total)).cast("decimal(19,0)")
            for name, overall_total in zip(("requests", "errors"), self.overall)
        )

        def is_alert(requests: Column, errors: Column) -> Column:
            # Cross-multiply so that rounding cannot hide a rate exactly at the threshold.
            meets_threshold = (
                errors * baseline_requests >= baseline_errors * requests * self.factor
            )
            has_enough_data = (
                (requests >= MIN_REQUESTS)
                & (errors >= MIN_ERRORS)
                & (baseline_requests > 0)
            )
            return coalesce(has_enough_data & meets_threshold, lit(False))

        alerts = _alert_changes(
            _pivot_totals_and_increments(batch_df).join(baselines, "hostname", "left"),
            is_alert,
        )
        baseline_rate = try_divide(baseline_errors.cast("double"), baseline_requests)
        alerts_with_baseline = alerts.withColumn("baseline_rate", baseline_rate).drop(
            "past"
        )
        self.table.append(with_label(alerts_with_baseline, ONE_HOUR), batch_id)


class SilentHosts(UpsertJob):
    """Detects gaps longer than ``minutes`` in which a host reported no traffic.

    The table has one row per continuous interval of host activity, with the start of the next
    interval. These intervals are also the per-host state. Late rows extend, merge or add
    intervals, which shortens, retracts or splits the gaps between them.
    """

    def __init__(self, deltas: DataFrame, folder: Folder, minutes: int = 60) -> None:
        if minutes < 1:
            raise ValueError(f"a silence lasts at least a minute, not {minutes}")
        self.gap = max_gap = minutes * MINUTE
        second = col("second")
        activity = filter_valid_labels(deltas).select(
            "hostname",
            *alias_columns(
                {"first": second, "last": second, "slot": floor_div(second, max_gap)}
            ),
        )
        interval_updates = fold_by_key(
            keep_first_and_last_rows(activity, ["hostname", "slot"], "first").drop(
                "slot"
            ),
            ["hostname"],
            lambda intervals: _merge_active_intervals(intervals, max_gap),
            _diff_intervals,
            f"first long, last long, resumed long, {WITHDRAWN} boolean",
        )
        super().__init__(interval_updates, folder, ["hostname", "first"])

    def silences(self) -> DataFrame:
        """Return closed gaps, and ongoing gaps measured to the latest minute seen from any host."""
        intervals = self.table.current()
        latest_second = lit(intervals.agg(F.max("last")).first()[0])
        return (
            intervals.withColumn(
                "gap", coalesce("resumed", latest_second) - col("last")
            )
            .filter(col("gap") > self.gap)
            .select(
                "hostname",
                ONE_MINUTE.label("last").alias("last_seen"),
                ONE_MINUTE.label("resumed").alias("next_seen"),
                floor_div(col("gap"), MINUTE).alias("gap_minutes"),
            )
        )


def stream_error_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each host's five-minute windows (one-minute slide) with a high server error rate."""
    deltas = table_stream(spark, data_dir, "status_deltas")
    return (
        ErrorAlerts(deltas, output_folder(spark, output, "error-alerts"))
        .drain()
        .table.current()
    )


def stream_baseline_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the hours when a host's server error rate is at least triple its historical rate."""
    job = BaselineAlerts(
        table_stream(spark, data_dir, "status_deltas"),
        read_table(spark, data_dir, "status_totals"),
        output_folder(spark, output, "baseline-alerts"),
    )
    return job.drain().table.current()


def stream_silent_hosts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each host's traffic gaps longer than an hour, including ongoing ones."""
    deltas = table_stream(spark, data_dir, "byte_deltas")
    return (
        SilentHosts(deltas, output_folder(spark, output, "silent-hosts"))
        .drain()
        .silences()
    )


def _totals_and_increments(deltas: DataFrame) -> DataFrame:
    """Union the running totals updated by each batch with that batch's increments.

    Subtracting the increments recovers each previous total without reading earlier output.
    """
    requests = col("request_count")
    errors = when(is_server_error(col("httpcode")), requests).otherwise(0)
    totals = deltas.groupBy("second", "hostname").agg(
        *alias_columns(requests_and_errors())
    )
    increment_cols = alias_columns({"added_requests": requests, "added_errors": errors})
    return union_all([totals, deltas.select("second", "hostname", *increment_cols)])


def _pivot_totals_and_increments(batch_df: DataFrame) -> DataFrame:
    """Aggregate a batch of ``_totals_and_increments`` to one row per bucket and host."""
    keys = ["second", "hostname"]
    sums = {name: F.sum(name) for name in batch_df.columns if name not in keys}
    return batch_df.groupBy(*keys).agg(*alias_columns(sums))


def _alert_changes(
    totals: DataFrame, is_alert: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return totals that meet the alert condition, and retractions for alerts this batch clears."""
    requests = col("requests")
    errors = col("errors")
    was_alert = is_alert(requests - col("added_requests"), errors - col("added_errors"))
    return (
        totals.withColumn(WITHDRAWN, ~is_alert(requests, errors))
        .filter(was_alert | ~col(WITHDRAWN))
        .withColumn("error_rate", try_divide(errors, requests))
        .drop("added_requests", "added_errors")
    )


def _merge_active_intervals(intervals: Entries, max_gap: int) -> Entries:
    merged: Entries = []
    for start, end in sorted(intervals):
        if merged and start - merged[-1][1] <= max_gap:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _diff_intervals(before: Entries, after: Entries) -> list[tuple]:
    def index_by_start(intervals: Entries) -> dict[int, tuple]:
        pairs = zip_longest(intervals, (start for start, _ in intervals[1:]))
        return {
            start: (start, end, next_start, False) for (start, end), next_start in pairs
        }

    old_rows = index_by_start(before)
    new_rows = index_by_start(after)
    tombstones = [
        (start, None, None, True) for start in old_rows.keys() - new_rows.keys()
    ]
    return [
        *tombstones,
        *(row for start, row in new_rows.items() if row != old_rows.get(start)),
    ]
