"""Downstream jobs that consume the totals, deltas and dead letters of the statistics jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from logtally.functions.buckets import FIVE_MINUTES, UTC_DAY
from logtally.functions.columns import union_all
from logtally.operators.avro import decode_messages
from logtally.operators.rollup import rollup, filter_valid_labels, with_label
from logtally.operators.updates import get_latest_records
from logtally.sinks.batch_log import BatchLog, UpsertTable, append_routed
from logtally.sinks.kafka import ID_HEADER
from logtally.sources.replay import DELIVERIES, Replay
from logtally.sources.streams import table_stream
from logtally.sources.tables import SCHEMAS, read_table
from logtally.statistic import BYTES, RECORD_KEYS, RECORD_SCHEMA, STATUS, Statistic
from logtally.storage import Folder, output_folder
from logtally.streaming.job import FLUSH_SECONDS, StreamingStage, StreamJob, UpsertJob
from logtally.streaming.state import Entries, fold_by_key, keep_first_and_last_rows
from logtally.streaming.totals import RunningTotalsJob

_DEAD_LETTER_KEYS = ["topic", "message_id"]


class AvroConsumer(StreamJob):
    """Upserts messages into the serving table ``totals`` and quarantines undecodable ones.

    The table is versioned by ``record_id`` rather than by batch, so a late or redelivered message
    never overwrites a newer total.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: Folder,
        status: Statistic = STATUS,
        sizes: Statistic = BYTES,
        flush_seconds: int = FLUSH_SECONDS,
    ) -> None:
        super().__init__(folder)
        self.messages = messages
        self.statistics = (status, sizes)
        self.flush_seconds = flush_seconds
        self.totals = UpsertTable(
            folder / "totals",
            f"topic string, record_key string, {RECORD_SCHEMA}, record_id long",
            ["topic", "record_key"],
            version="record_id",
        )
        self.quarantine = BatchLog(folder / "quarantine", SCHEMAS["avro_messages"])

    def stages(self) -> Sequence[StreamingStage]:
        tables = [self.totals, self.quarantine]
        return [
            StreamingStage(
                "consumer",
                self.messages,
                self._write,
                tables,
                "append",
                self.flush_seconds,
            )
        ]

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        """Write both outputs in one pass, using each undecodable message as its own dedup key."""
        raw_message = struct("record_id", "flushed_at", "msg_key", "payload")
        unreadable = when(~col("decoded"), raw_message).alias("unreadable")
        records = decode_messages(messages, *self.statistics).select(
            *self.totals.keys, *RECORD_KEYS, "total", "record_id", unreadable
        )
        route = when(col("unreadable").isNull(), "totals").otherwise("quarantine")
        raw_columns = {
            name: col("unreadable")[name]
            for name in ("flushed_at", "msg_key", "payload")
        }
        routed = (
            get_latest_records(records, [*self.totals.keys, "unreadable"], "record_id")
            .withColumns({"route": route, **raw_columns})
            .drop("unreadable")
        )
        append_routed(
            routed, batch_id, {"totals": self.totals, "quarantine": self.quarantine}
        )


class DeadLetterConsumer(StreamJob):
    """Stores dead letters, deduplicating redeliveries within each topic.

    ``records`` come from Kafka or ``FileTopics``. They are deduplicated on the ``message_id``
    header, so a payload that a log shipper sent twice remains two dead letters. Records without
    that header cannot be deduplicated and are all kept.
    """

    def __init__(self, records: DataFrame, folder: Folder) -> None:
        super().__init__(folder)
        self.records = records
        key_schema = "topic string, message_id long"
        self.letters = BatchLog(
            folder / "letters", f"{key_schema}, msg_key string, payload string"
        )
        self.receipts = BatchLog(folder / "receipts", key_schema)

    def stages(self) -> Sequence[StreamingStage]:
        id_header = get(
            F.filter("headers", lambda header: header["key"] == ID_HEADER), 0
        )
        delivered = self.records.select(
            "topic",
            id_header["value"].cast("string").try_cast("long").alias("message_id"),
            col("key").cast("string").alias("msg_key"),
            col("value").cast("string").alias("payload"),
        )
        with_id = delivered.filter(col("message_id").isNotNull())
        deduplicated = with_id.dropDuplicates(_DEAD_LETTER_KEYS).union(
            delivered.filter(isnull("message_id"))
        )
        routes = {
            "letters": deduplicated,
            "receipts": with_id.select(*_DEAD_LETTER_KEYS),
        }
        routed = union_all(
            df.withColumn("route", lit(name)) for name, df in routes.items()
        )
        return [
            StreamingStage(
                "letters", routed, self._write, [self.letters, self.receipts]
            )
        ]

    def held(self) -> DataFrame:
        """Return the stored dead letters, each with its delivery count in ``deliveries``."""
        counts = self.receipts.read().groupBy(*_DEAD_LETTER_KEYS).count()
        dead_letters = (
            self.letters.read().drop("batch_id").join(counts, _DEAD_LETTER_KEYS, "left")
        )
        return dead_letters.withColumn("deliveries", coalesce("count", lit(1))).drop(
            "count"
        )

    def _write(self, routed: DataFrame, batch_id: int) -> None:
        append_routed(
            routed, batch_id, {"letters": self.letters, "receipts": self.receipts}
        )


class DailyBytes(UpsertJob):
    """Aggregates a stream of hourly running byte totals by day, emitting only changed totals.

    An update replaces the previous value for its hour, which a streaming sum cannot express. The
    state for each host and day therefore stores the latest update per hour.
    """

    def __init__(self, updates: DataFrame, folder: Folder) -> None:
        day = UTC_DAY.start("second").alias("day")
        hour = col("second").alias("hour")
        hourly = filter_valid_labels(updates).select(
            day, "hostname", hour, "update_id", "bytes"
        )
        daily = fold_by_key(
            keep_first_and_last_rows(hourly, ["hostname", "hour"], "update_id"),
            ["day", "hostname"],
            _latest_per_hour,
            _changed_day,
            "bytes long, hours long",
        )
        super().__init__(
            with_label(daily.withColumnRenamed("day", "second"), UTC_DAY), folder
        )


def create_consumer(
    job: RunningTotalsJob, folder: Folder, flush_seconds: int = FLUSH_SECONDS
) -> AvroConsumer:
    """Create a consumer for all outputs of ``job``, which need not have started yet."""
    for table in job.outputs.values():
        table.folder.create()
    stats_by_name = {statistic.name: statistic for statistic in job.statistics}
    unused_id = min({0, 1, 2} - {statistic.schema_id for statistic in job.statistics})
    status, sizes = (
        stats_by_name.get(stat.name, stat.registered_as(unused_id))
        for stat in (STATUS, BYTES)
    )
    messages = table_stream(folder.spark, job.folder.path, "avro_messages")
    return AvroConsumer(messages, folder, status, sizes, flush_seconds)


def joined_feeds(status_deltas: DataFrame, byte_deltas: DataFrame) -> DataFrame:
    """Combine both feeds into five-minute requests, bytes and mean response size per host.

    Aggregating the union is equivalent to a full outer join and needs only one state row per key,
    regardless of the delay between the two streams.
    """
    deltas = filter_valid_labels(union_all([status_deltas, byte_deltas]))
    totals = rollup(
        deltas,
        FIVE_MINUTES,
        ["hostname"],
        requests=F.sum("request_count"),
        bytes=F.sum("bytes"),
    )
    mean_size = try_divide("bytes", "requests")
    return with_label(totals, FIVE_MINUTES).withColumn("bytes_per_request", mean_size)


def avro_consumer_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume the six published topics into a serving table of current totals, and return it."""
    messages = table_stream(spark, data_dir, "avro_messages")
    consumer = AvroConsumer(messages, output_folder(spark, output, "avro-consumer"))
    return consumer.drain().totals.current()


def stream_updates_to_daily(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay the hourly running byte totals and aggregate them into daily totals per host."""
    replay = Replay(
        read_table(spark, data_dir, "byte_updates"), "update_id", deliveries
    )
    job = DailyBytes(replay.stream(), replay.new_output(output, "daily-bytes"))
    with job.kept_running():
        for _ in replay:
            job.drain()
    return job.table.current()


def stream_join_feeds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the live request and byte feeds into one five-minute view per host."""
    view = joined_feeds(
        table_stream(spark, data_dir, "status_deltas"),
        table_stream(spark, data_dir, "byte_deltas"),
    )
    return (
        UpsertJob(view, output_folder(spark, output, "joined-feeds"))
        .drain()
        .table.current()
    )


def _latest_per_hour(updates: Entries) -> Entries:
    return list({update[0]: update for update in sorted(updates)}.values())


def _changed_day(before: Entries, after: Entries) -> list[tuple]:
    previous, current = (
        (sum(size for *_, size in entries), len(entries)) for entries in (before, after)
    )
    return [] if current == previous else [current]
