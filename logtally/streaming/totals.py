"""Core of the statistics jobs: aggregate deltas into running totals and publish them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from logtally.functions.buckets import (
    FIVE_MINUTES,
    ONE_HOUR,
    UTC_DAY,
    Grain,
    format_label,
)
from logtally.functions.columns import union_all
from logtally.operators.avro import check_schema_ids, encode_messages
from logtally.operators.rollup import filter_valid_labels
from logtally.sinks.batch_log import append_routed
from logtally.sinks.kafka import Publisher
from logtally.sinks.outbox import Outbox
from logtally.sources.outputs import published_table
from logtally.sources.replay import DELIVERIES, Replay
from logtally.sources.tables import read_table
from logtally.statistic import RECORD_KEYS, STATUS, Statistic
from logtally.storage import Folder
from logtally.streaming.job import PeriodicTask, StreamingStage, StreamJob

GRAIN_FLUSH_SECONDS = MappingProxyType({FIVE_MINUTES: 10, ONE_HOUR: 30, UTC_DAY: 60})


class RunningTotalsJob(StreamJob):
    """Aggregate a stream of deltas into running totals, publishing changed totals on each flush.

    ``deltas`` must contain ``second`` and the dimensions and measures of ``statistics``.
    ``outputs`` has one table per statistic and grain, which stores each total both as columns and
    as an Avro message.

    Every grain is aggregated directly from the deltas, because rolling up a finer grain's running
    totals would recount a request on every flush. A single query computes all grains, triggered at
    the shortest interval in ``flush_seconds``. Updates for grains with longer intervals are
    buffered in an outbox until their next flush.
    """

    def __init__(
        self,
        deltas: DataFrame,
        folder: Folder,
        statistics: Sequence[Statistic],
        flush_seconds: Mapping[Grain, int] = GRAIN_FLUSH_SECONDS,
        publisher: Publisher | None = None,
        upstream: StreamJob | None = None,
    ) -> None:
        check_schema_ids(*statistics)
        super().__init__(folder, upstream)
        self.deltas = deltas
        self.statistics = statistics
        self.flush_seconds = flush_seconds
        self.publisher = publisher
        self._intervals = {
            statistic.topic(grain): seconds
            for statistic in statistics
            for grain, seconds in flush_seconds.items()
        }
        self._shortest = min(flush_seconds.values())
        self.outputs = {
            topic: published_table(folder / topic) for topic in self._intervals
        }
        self.outboxes = {topic: Outbox(table) for topic, table in self.outputs.items()}
        self.sent_through: dict[str, int] = {}

    def stages(self) -> Sequence[StreamingStage]:
        updates = _aggregate_changed_totals(
            self.deltas, self.statistics, list(self.flush_seconds)
        )
        tables = self.outputs.values()
        return [
            StreamingStage(
                "totals", updates, self._write, tables, "update", self._shortest
            )
        ]

    def chores(self) -> Sequence[PeriodicTask]:
        longer_intervals = sorted(set(self._intervals.values()) - {self._shortest})
        return [
            PeriodicTask(f"flush-{seconds}s", partial(self._flush, seconds), seconds)
            for seconds in longer_intervals
        ]

    def totals(self, statistic: Statistic) -> DataFrame:
        """Return a statistic's current totals across all grains, with a ``grain`` column."""
        return union_all(
            self.outputs[statistic.topic(grain)]
            .current()
            .withColumn("grain", lit(grain.name))
            for grain in self.flush_seconds
        )

    def changes(self, statistic: Statistic) -> DataFrame:
        """Return a statistic's published changelog. ``batch_id`` orders each key's updates."""
        return union_all(
            self.outputs[statistic.topic(grain)]
            .read()
            .withColumn("grain", lit(grain.name))
            for grain in self.flush_seconds
        )

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        buffers = {topic: outbox.held for topic, outbox in self.outboxes.items()}
        append_routed(encode_messages(updates).drop("schema_id"), batch_id, buffers)
        for outbox in self.outboxes.values():
            outbox.add(batch_id)
        self._flush(self._shortest)

    def _flush(self, interval_seconds: int) -> None:
        """Flush and publish the outputs that use the given flush interval.

        After a restart, each output's last batch is republished in case it was never delivered.
        """
        unsent_batch_ids = {}
        for topic, outbox in self.outboxes.items():
            if self._intervals[topic] == interval_seconds:
                outbox.flush()
                if outbox.flushed_through > self.sent_through.get(topic, -1):
                    unsent_batch_ids[topic] = outbox.flushed_through
        if self.publisher:
            self.publisher.publish(
                {
                    topic: self.outputs[topic].read([batch_id])
                    for topic, batch_id in unsent_batch_ids.items()
                    if self.outputs[topic].batch(batch_id).exists()
                }
            )
        self.sent_through.update(unsent_batch_ids)


def stream_changed_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
    flush_seconds: Sequence[int] = tuple(GRAIN_FLUSH_SECONDS.values()),
) -> DataFrame:
    """Replay the request count deltas into a changelog and return the latest total for each key.

    ``emissions`` is the number of times the key was published. ``flush_seconds`` has one interval
    per grain, finest first.
    """
    replay = Replay(
        read_table(spark, data_dir, "status_deltas"), "delta_id", deliveries
    )
    job = RunningTotalsJob(
        filter_valid_labels(replay.stream()).withColumnRenamed(
            "request_count", STATUS.measure
        ),
        replay.new_output(output, "changed-totals"),
        [STATUS],
        dict(zip(GRAIN_FLUSH_SECONDS, flush_seconds, strict=True)),
    )
    with job.kept_running():
        for _ in replay:
            job.drain()
    return (
        job.changes(STATUS)
        .groupBy("grain", *RECORD_KEYS)
        .agg(max_by("total", "batch_id").alias("count"), count("*").alias("emissions"))
    )


def _aggregate_changed_totals(
    deltas: DataFrame, statistics: Sequence[Statistic], grains: Sequence[Grain]
) -> DataFrame:
    """Aggregate all outputs at once, skipping existing totals with only zero deltas in a batch."""
    increments = (
        _build_output_increment(statistic, grain)
        for statistic in statistics
        for grain in grains
    )
    amount = col("amount")
    batch_time = col("flush")
    last_changed_at = greatest(F.min(batch_time), F.max(when(amount != 0, batch_time)))
    return (
        deltas.select("hostname", inline(array(*increments)))
        .withColumn("flush", current_timestamp())
        .groupBy("route", "clock", "hostname", "httpcode")
        .agg(F.sum(amount).alias("total"), last_changed_at.alias("flushed_at"))
        .filter(col("flushed_at") >= current_timestamp())
        .withColumn("stat_date", format_label(col("clock"), 0))
        .select(
            "route", _schema_id(statistics, grains), *RECORD_KEYS, "total", "flushed_at"
        )
    )


def _build_output_increment(statistic: Statistic, grain: Grain) -> Column:
    """Build a struct holding a delta's contribution to one statistic and grain."""
    return struct(
        lit(statistic.topic(grain)).alias("route"),
        grain.clock("second").alias("clock"),
        statistic.httpcode(),
        col(statistic.measure).alias("amount"),
    )


def _schema_id(statistics: Sequence[Statistic], grains: Sequence[Grain]) -> Column:
    schema_ids = (
        when(col("route").isin(*map(statistic.topic, grains)), statistic.schema_id)
        for statistic in statistics
    )
    return coalesce(*schema_ids).alias("schema_id")
