"""Log ingestion jobs: raw archive, typed events, dead letters, throughput and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    sha2,
    unhex,
    unix_seconds,
    when,
)

from logtally.functions.buckets import ONE_HOUR
from logtally.functions.columns import floor_div, floor_to, alias_columns
from logtally.functions.times import utc_date
from logtally.operators.rollup import rollup, with_label
from logtally.operators.routing import split_by_validity
from logtally.operators.validation import (
    EVENT_SCHEMA,
    FAILED_BRANCH,
    REASON_SCHEMA,
    SUCCESS_BRANCH,
    check_messages,
    event_columns,
    is_valid,
    reject_columns,
    rejected_messages,
    valid_events,
)
from logtally.sinks.batch_log import BatchLog, append_routed
from logtally.sinks.files import repartition_for_write
from logtally.sinks.kafka import Publisher
from logtally.sources.outputs import letter_id, letter_log
from logtally.sources.streams import message_stream, table_stream
from logtally.sources.tables import SCHEMAS, table_path
from logtally.storage import Folder, output_folder
from logtally.streaming.job import StreamingStage, StreamJob

RATE_SECONDS = 5
DEAD_LETTER_FLUSH_SECONDS = 5

_REJECT_SCHEMA = f"{SCHEMAS['log_messages']}, {REASON_SCHEMA}"


class MessageArchive(StreamJob):
    """Archives every raw message, so ``folder`` can be used as the ``data_dir`` of a backfill."""

    def __init__(self, messages: DataFrame, folder: Folder) -> None:
        super().__init__(folder)
        self.messages = messages
        table_folder = Folder(folder.spark, table_path(folder.path, "log_messages"))
        self.retained = BatchLog(table_folder, SCHEMAS["log_messages"])

    def stages(self) -> Sequence[StreamingStage]:
        return [
            StreamingStage(
                "archive", self.messages, self.retained.append, [self.retained]
            )
        ]


class LogIngest(StreamJob):
    """Appends valid messages to the typed table ``events`` and invalid ones to ``quarantine``.

    Events are partitioned by UTC event date, and rejected messages by UTC arrival date.
    """

    def __init__(self, messages: DataFrame, folder: Folder) -> None:
        super().__init__(folder)
        self.messages = messages
        self.events = BatchLog(folder / "events", f"{EVENT_SCHEMA}, day date")
        self.quarantine = BatchLog(folder / "quarantine", f"{_REJECT_SCHEMA}, day date")

    def stages(self) -> Sequence[StreamingStage]:
        return [
            StreamingStage(
                "ingest", self.messages, self._write, [self.events, self.quarantine]
            )
        ]

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        partition_time = when(is_valid(), col("second")).otherwise(
            unix_seconds("arrived_at")
        )
        routed = split_by_validity(
            check_messages(messages).withColumn("day", utc_date(partition_time)),
            event_columns(),
            reject_columns(messages.columns),
            shared=["day"],
        )
        sinks = {SUCCESS_BRANCH: self.events, FAILED_BRANCH: self.quarantine}
        append_routed(
            repartition_for_write(routed, ["route", "day"]), batch_id, sinks, ["day"]
        )


class DeadLetterSink(StreamJob):
    """Appends every rejected message, unchanged, to ``letters`` with the first check it failed.

    If a ``publisher`` is given, dead letters are also published to ``topics`` (default: ``name``).
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: Folder,
        name: str = "dead_letters",
        flush_seconds: int = DEAD_LETTER_FLUSH_SECONDS,
        publisher: Publisher | None = None,
        topics: Sequence[str] = (),
    ) -> None:
        super().__init__(folder)
        self.messages = messages
        self.topics = topics or [name]
        self.flush_seconds = flush_seconds
        self.publisher = publisher
        self.letters = letter_log(folder / name)

    def stages(self) -> Sequence[StreamingStage]:
        rejected = rejected_messages(self.messages)
        dead_letters = rejected.select(
            *alias_columns(reject_columns(self.messages.columns))
        )
        return [
            StreamingStage(
                "letters",
                dead_letters,
                self._write,
                [self.letters],
                "append",
                self.flush_seconds,
            )
        ]

    def _write(self, rejected: DataFrame, batch_id: int) -> None:
        self.letters.append(
            rejected.withColumn("letter_id", letter_id(batch_id)), batch_id
        )
        if self.publisher:
            self.publisher.publish(
                dict.fromkeys(self.topics, self.letters.read([batch_id]))
            )


class ThroughputMonitor(StreamJob):
    """Counts valid and rejected messages per shard and five-second arrival interval.

    Past intervals receive no new messages, so the job is stateless. Each micro-batch appends its
    own counts, and partial counts for an interval that spans two batches are summed on read.
    """

    def __init__(self, messages: DataFrame, folder: Folder) -> None:
        super().__init__(folder)
        self.messages = messages
        self.counts = BatchLog(
            folder / "counts",
            "shard int, interval_start long, valid_count long, rejected_count long",
        )

    def stages(self) -> Sequence[StreamingStage]:
        return [
            StreamingStage(
                "counts",
                self.messages,
                self._write,
                [self.counts],
                "append",
                RATE_SECONDS,
            )
        ]

    def rates(self) -> DataFrame:
        """Return both counts per shard and interval, with valid records per second rounded down."""
        sums = {name: F.sum(name) for name in ("valid_count", "rejected_count")}
        intervals = (
            self.counts.read()
            .groupBy("shard", "interval_start")
            .agg(*alias_columns(sums))
        )
        return intervals.withColumn("rps", floor_div(col("valid_count"), RATE_SECONDS))

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        interval = floor_to(unix_seconds("arrived_at"), RATE_SECONDS).alias(
            "interval_start"
        )
        counts = {
            "valid_count": count_if(is_valid()),
            "rejected_count": count_if(~is_valid()),
        }
        intervals = (
            check_messages(messages)
            .groupBy("shard", interval)
            .agg(*alias_columns(counts))
        )
        self.counts.append(intervals, batch_id)


class PayloadDeduplicator(StreamJob):
    """Aggregates hourly traffic, deduplicating payloads no matter how late the duplicates arrive.

    The state holds one SHA-256 digest per distinct payload. An aggregation is used instead of
    ``dropDuplicates`` because it combines duplicates of a hot key before the shuffle.
    """

    def __init__(self, messages: DataFrame, folder: Folder) -> None:
        super().__init__(folder)
        self.messages = messages
        self.increments = BatchLog(
            folder / "increments",
            "stat_date string, hostname string, requests long, bytes long",
        )

    def stages(self) -> Sequence[StreamingStage]:
        new_events = (
            valid_events(self.messages)
            .withColumn("flush", current_timestamp())
            .groupBy(
                unhex(sha2("payload", 256)).alias("digest"),
                "second",
                "hostname",
                "bytes",
            )
            .agg((F.min("flush") == F.max("flush")).alias("is_new"))
            .filter("is_new")
            .select("second", "hostname", "bytes")
        )
        return [
            StreamingStage(
                "unseen", new_events, self._write, [self.increments], "update"
            )
        ]

    def totals(self) -> DataFrame:
        """Return deduplicated request and byte totals per hour and host."""
        sums = {name: F.sum(name) for name in ("requests", "bytes")}
        return (
            self.increments.read()
            .groupBy("stat_date", "hostname")
            .agg(*alias_columns(sums))
        )

    def _write(self, new_events: DataFrame, batch_id: int) -> None:
        hourly = rollup(
            new_events,
            ONE_HOUR,
            ["hostname"],
            requests=count("*"),
            bytes=F.sum("bytes"),
        )
        self.increments.append(with_label(hourly, ONE_HOUR), batch_id)


def stream_log_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw log stream for later backfills, and return the archived messages."""
    messages = table_stream(spark, data_dir, "log_messages")
    archive = MessageArchive(
        messages, output_folder(spark, output, "message-archive")
    ).drain()
    return archive.retained.read().drop("batch_id")


def dead_letter_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the rejected log messages to a dead-letter table, and return that table."""
    folder = output_folder(spark, output, "dead-letters")
    sink = DeadLetterSink(message_stream(spark, data_dir), folder).drain()
    return sink.letters.read().drop("letter_id", "shard", "arrived_at", "batch_id")


def stream_throughput(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report valid and rejected counts and the ingest rate per shard and five-second interval."""
    folder = output_folder(spark, output, "throughput")
    return ThroughputMonitor(message_stream(spark, data_dir), folder).drain().rates()


def stream_deduplicate_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the log stream by payload, and return hourly traffic per host."""
    folder = output_folder(spark, output, "resends")
    return PayloadDeduplicator(message_stream(spark, data_dir), folder).drain().totals()
