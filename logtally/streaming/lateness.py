"""Three late-data strategies: unbounded lateness, arrival-time cutoff and event-time cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from logtally.functions.buckets import FIVE_MINUTES, ONE_HOUR, PUBLISHED_GRAINS
from logtally.functions.columns import alias_columns, sum_if, union_all
from logtally.functions.times import DAY, HOUR
from logtally.operators.rollup import rollup, rollup_grains, with_label
from logtally.operators.routing import aggregate_or_pass_through
from logtally.operators.validation import (
    REASON_SCHEMA,
    check_messages,
    is_valid,
    reject_columns,
    valid_events,
)
from logtally.sinks.batch_log import BatchLog, append_routed
from logtally.sinks.handover import BatchQueue
from logtally.sources.replay import DELIVERIES, Replay
from logtally.sources.streams import message_stream
from logtally.sources.tables import SCHEMAS, read_messages
from logtally.statistic import STATUS
from logtally.storage import Folder, materialize, output_folder, release
from logtally.streaming.job import StreamingStage, StreamJob, UpsertJob

# The watermark starts at the epoch and drops older rows, so shift timestamps forward by this much.
_WATERMARK_SHIFT = 1_000_000 * DAY
_MIN_ARRIVAL_TIME = -(2**63)


def late_byte_totals(messages: DataFrame, grace_seconds: int = HOUR) -> DataFrame:
    """Return five-minute byte totals, with late requests and late bytes broken out.

    A request is late if it arrives more than ``grace_seconds`` after its bucket ends.
    """
    deadline = FIVE_MINUTES.start("second") + FIVE_MINUTES.seconds + grace_seconds
    is_late = col("arrived_at") > timestamp_seconds(deadline)
    totals = rollup(
        valid_events(messages),
        FIVE_MINUTES,
        ["hostname"],
        bytes=F.sum("bytes"),
        late_requests=count_if(is_late),
        late_bytes=sum_if(is_late, "bytes"),
    )
    return with_label(totals, FIVE_MINUTES)


class ArrivalTimeRouter(StreamJob):
    """Routes messages to ``on_time`` (as hourly deltas), ``diverted`` or ``rejected``.

    A message is on time if it arrives within its event hour, extended by ``grace_seconds`` on both
    sides. The router's ``clock`` is the latest accepted arrival time. A message processed after the
    clock has closed its window is also diverted, so no data is lost when a shard lags.
    """

    def __init__(self, messages: DataFrame, folder: Folder, grace_seconds: int) -> None:
        if grace_seconds < 0:
            raise ValueError(
                f"a grace period cannot be negative, as {grace_seconds} is"
            )
        super().__init__(folder)
        self.messages = messages
        self.grace_seconds = grace_seconds
        message_schema = f"{SCHEMAS['log_messages']}, copies long"
        self.on_time = BatchQueue(
            folder / "on_time",
            "second long, hostname string, count long, bytes long, clock long",
        )
        self.diverted = BatchLog(folder / "diverted", message_schema)
        self.rejected = BatchLog(
            folder / "rejected", f"{message_schema}, {REASON_SCHEMA}"
        )
        self.closings = BatchLog(folder / "closings", "clock long")

    def stages(self) -> Sequence[StreamingStage]:
        outputs = [self.on_time, self.diverted, self.rejected]
        return [StreamingStage("gate", self.messages, self._write, outputs)]

    def close(self) -> None:
        """Advance the clock past all open hourly windows."""
        clock = self._clock(self.on_time.next_batch_id())
        if clock is not None:
            final_clock = (
                lit(clock + HOUR + 2 * self.grace_seconds).cast("long").alias("clock")
            )
            close_marker = self.folder.spark.range(1).select(final_clock)
            self.closings.append(close_marker, self.closings.next_batch_id())

    def _clock(self, before_batch: int) -> int | None:
        clock = _get_last_clock(self.on_time, before_batch)
        if self.closings.batch_ids():
            return max(clock, self.closings.read().agg(F.max("clock")).first()[0])
        return clock

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        hour_start = ONE_HOUR.start("second")
        arrival_time = unix_seconds("arrived_at")
        clock = greatest(arrival_time, lit(self._clock(batch_id)))
        window_opened = arrival_time >= hour_start - self.grace_seconds
        is_on_time = (
            is_valid()
            & window_opened
            & (clock < hour_start + HOUR + self.grace_seconds)
        )
        routed = aggregate_or_pass_through(
            check_messages(messages),
            when(is_on_time, "on_time")
            .when(is_valid(), "diverted")
            .otherwise("rejected"),
            is_on_time,
            {"second": hour_start, "hostname": col("hostname")},
            reject_columns(messages.columns),
            clock=F.max(clock),
        )
        sinks = {
            "on_time": self.on_time,
            "diverted": self.diverted,
            "rejected": self.rejected,
        }
        self.on_time.claim(batch_id)
        append_routed(routed, batch_id, sinks)


class ClosedHours(StreamJob):
    """Appends each hour's final totals to ``hours`` after its grace period and evicts its state."""

    def __init__(
        self, messages: DataFrame, folder: Folder, grace_seconds: int = HOUR
    ) -> None:
        self.gate = ArrivalTimeRouter(messages, folder, grace_seconds)
        super().__init__(folder, upstream=self.gate)
        self.hours = BatchLog(
            folder / "hours",
            "stat_date string, hostname string, requests long, bytes long",
        )

    def stages(self) -> Sequence[StreamingStage]:
        """Build the hourly aggregation, using heartbeat rows to advance the watermark.

        Each delta also yields a heartbeat row with a null hostname, timestamped one grace period
        after the router's clock. No open window starts later than that, so a delay of two grace
        periods puts the watermark one grace period behind the clock.
        """
        grace = self.gate.grace_seconds
        delta = struct(col("second").alias("time"), "hostname")
        heartbeat = struct(
            (col("clock") + grace).alias("time"), lit(None).alias("hostname")
        )
        hourly = (
            union_all([self.gate.on_time.stream(), self.gate.closings.stream()])
            .select(inline(array(delta, heartbeat)), "count", "bytes")
            .withColumn("time", timestamp_seconds(col("time") + _WATERMARK_SHIFT))
            .withWatermark("time", f"{2 * grace} seconds")
            .groupBy(window("time", f"{HOUR} seconds"), "hostname")
            .agg(F.sum("count").alias("requests"), F.sum("bytes").alias("bytes"))
            .withColumn("second", unix_seconds("window.start") - _WATERMARK_SHIFT)
            .select("second", "hostname", "requests", "bytes")
        )
        return [StreamingStage("hours", hourly, self._write, [self.hours])]

    def finish(self) -> None:
        """Process the remaining input as the end of the stream, finalizing all open windows."""
        self.gate.drain().close()
        self.drain()

    def _write(self, finalized: DataFrame, batch_id: int) -> None:
        hourly = finalized.filter(col("hostname").isNotNull())
        self.hours.append(with_label(hourly, ONE_HOUR), batch_id)
        self.gate.on_time.tidy(batch_id)


class EventTimeFilter(StreamJob):
    """Aggregates events at most ``delay_seconds`` behind the max event time into ``on_time``.

    Each event is compared with all events that arrived in earlier seconds, including those in its
    own batch, so the result does not depend on batch boundaries. Event time is capped at arrival
    time when advancing the filter's ``clock``; otherwise one server with its clock set far in the
    future would make all other events late.
    """

    def __init__(self, messages: DataFrame, folder: Folder, delay_seconds: int) -> None:
        if delay_seconds < 0:
            raise ValueError(f"a delay cannot be negative, as {delay_seconds} is")
        super().__init__(folder)
        self.messages = messages
        self.delay_seconds = delay_seconds
        self.on_time = BatchQueue(
            folder / "on_time",
            "second long, held_under long, hostname string, httpcode int, count long, bytes long, "
            "clock long",
        )

    def stages(self) -> Sequence[StreamingStage]:
        return [StreamingStage("gate", self.messages, self._write, [self.on_time])]

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        arrival_time = unix_seconds("arrived_at")
        arrival_slot = coalesce(arrival_time, lit(_MIN_ARRIVAL_TIME))
        time_columns = {"slot": arrival_slot, "trusted": least("second", arrival_time)}
        events = materialize(
            valid_events(messages)
            .groupBy(*alias_columns(time_columns), "second", *STATUS.dimensions)
            .agg(count("*").alias("count"), F.sum("bytes").alias("bytes"))
        )
        # This unpartitioned window processes only one row per arrival second, regardless of volume.
        preceding = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
        previous_clock = lit(_get_last_clock(self.on_time, batch_id)).cast("long")
        max_event_time = greatest(
            F.max(F.max("trusted")).over(preceding), previous_clock
        ).alias("seen")
        cutoff = col("seen") - self.delay_seconds
        on_time_events = events.join(
            events.groupBy("slot").agg(max_event_time), "slot"
        ).filter(cutoff.isNull() | (col("second") >= cutoff))
        watermark_bucket = FIVE_MINUTES.start(greatest("trusted", cutoff)).alias(
            "held_under"
        )
        deltas = rollup(
            on_time_events,
            FIVE_MINUTES,
            [watermark_bucket, *STATUS.dimensions],
            count=F.sum("count"),
            bytes=F.sum("bytes"),
            clock=F.max(greatest("trusted", "seen")),
        )
        self.on_time.claim(batch_id)
        append_routed(
            deltas.withColumn("route", lit("in")), batch_id, {"in": self.on_time}
        )
        release(events)


class WatermarkTotals(UpsertJob):
    """Computes both statistics with bounded state, dropping events over ``delay_seconds`` late.

    The upstream ``EventTimeFilter`` drops the late events. The watermark never overtakes events
    that the filter accepts; it only evicts state for totals that can no longer be updated.
    """

    def __init__(
        self, messages: DataFrame, folder: Folder, delay_seconds: int = HOUR
    ) -> None:
        event_filter = EventTimeFilter(messages, folder, delay_seconds)
        partial_totals = rollup(
            event_filter.on_time.stream()
            .withColumn("time", timestamp_seconds(col("held_under") + _WATERMARK_SHIFT))
            .withWatermark("time", f"{delay_seconds} seconds"),
            FIVE_MINUTES,
            [window("time", f"{FIVE_MINUTES.seconds} seconds"), *STATUS.dimensions],
            count=F.sum("count"),
            bytes=F.sum("bytes"),
        )
        super().__init__(
            partial_totals, folder, ["second", "window", *STATUS.dimensions]
        )
        self.upstream = self.gate = event_filter

    def totals(self) -> DataFrame:
        """Return on-time request and byte totals at every published grain."""
        sums = {"count": F.sum("count"), "bytes": F.sum("bytes")}
        totals = rollup_grains(
            self.table.current(), PUBLISHED_GRAINS, STATUS.dimensions, **sums
        )
        return with_label(totals, *PUBLISHED_GRAINS)

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        super()._write(updates, batch_id)
        self.gate.on_time.tidy(batch_id)


def stream_late_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain five-minute byte totals with unbounded lateness, and report the late portion."""
    totals = late_byte_totals(message_stream(spark, data_dir))
    return (
        UpsertJob(totals, output_folder(spark, output, "late-data"))
        .drain()
        .table.current()
    )


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    grace_seconds: int = HOUR,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Publish each hour's final on-time totals once, and divert messages that miss the window."""
    replay = _replay_by_arrival_time(spark, data_dir, deliveries)
    job = ClosedHours(
        replay.stream(), replay.new_output(output, "closed-hours"), grace_seconds
    )
    for _ in replay:
        job.drain()
    job.finish()
    return job.hours.read().drop("batch_id")


def stream_watermark_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay_seconds: int = HOUR,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay the log messages in arrival order and compute the statistics with bounded state."""
    replay = _replay_by_arrival_time(spark, data_dir, deliveries)
    job = WatermarkTotals(
        replay.stream(), replay.new_output(output, "watermark"), delay_seconds
    )
    for _ in replay:
        job.drain()
    return job.totals()


def _replay_by_arrival_time(
    spark: SparkSession, data_dir: str, deliveries: int
) -> Replay:
    return Replay(
        read_messages(spark, data_dir), unix_seconds("arrived_at"), deliveries
    )


def _get_last_clock(on_time: BatchLog, before_batch: int) -> int | None:
    """Return the maximum ``clock`` in the last batch before ``before_batch``, if there is one."""
    last_batch_ids = [
        batch_id for batch_id in on_time.batch_ids() if batch_id < before_batch
    ][-1:]
    return (
        on_time.read(last_batch_ids).agg(F.max("clock")).first()[0]
        if last_batch_ids
        else None
    )
