"""Replay and reconcile the dead letters from the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_replace,
    unix_seconds,
    when,
)

from logtally.functions.buckets import ONE_HOUR
from logtally.operators.rollup import rollup, with_label
from logtally.operators.routing import split_by_validity
from logtally.operators.validation import (
    EVENT_SCHEMA,
    FAILED_BRANCH,
    REASON_SCHEMA,
    SUCCESS_BRANCH,
    check_fields,
    event_columns,
    parse_payloads,
    reject_columns,
)
from logtally.sinks.batch_log import BatchLog, UpsertTable, append_routed
from logtally.sources.tables import SCHEMAS, read_table
from logtally.statistic import BYTES, STATUS, dead_letter_topic
from logtally.storage import Folder, output_folder


class DeadLetterReplay:
    """Repairs dead letters and appends them to the ``recovered`` event table under ``folder``.

    Each run retries every unrecovered message, so new repair rules also apply to past failures.
    """

    def __init__(self, folder: Folder) -> None:
        self.recovered = BatchLog(
            folder / "recovered", f"letter_id long, topic string, {EVENT_SCHEMA}"
        )
        self.rejected = UpsertTable(
            folder / "rejected",
            f"{SCHEMAS['dead_letters']}, {REASON_SCHEMA}",
            ["letter_id"],
        )

    def run(self, dead_letters: DataFrame) -> None:
        """Repair and revalidate ``dead_letters``, recovering each at most once."""
        pending = dead_letters.distinct().join(
            self.recovered.read(), "letter_id", "left_anti"
        )
        repaired = parse_payloads(pending).withColumn("fields", _repair(col("fields")))
        routed = split_by_validity(
            check_fields(repaired),
            event_columns(),
            reject_columns(["arrived_at", "msg_key", "payload"]),
            shared=["letter_id", "topic"],
        )
        sinks = {SUCCESS_BRANCH: self.recovered, FAILED_BRANCH: self.rejected}
        append_routed(
            routed, max(sink.next_batch_id() for sink in sinks.values()), sinks
        )

    def still_rejected(self) -> DataFrame:
        """Return unrecovered dead letters, unmodified, with the error from their latest attempt."""
        return self.rejected.current().join(
            self.recovered.read(), "letter_id", "left_anti"
        )

    def corrections(self) -> DataFrame:
        """Aggregate recovered requests and bytes by dead-letter topic, hour and host."""
        events = self.recovered.read().withColumn("second", unix_seconds("event_time"))
        hourly_totals = rollup(
            events,
            ONE_HOUR,
            ["topic", "hostname"],
            requests=count("*"),
            bytes=F.sum("bytes"),
        )
        labelled = with_label(hourly_totals, ONE_HOUR)
        return labelled.select("topic", "stat_date", "hostname", "requests", "bytes")


def dead_letter_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair common log shipper errors in dead letters and return hourly corrections per job."""
    replay = DeadLetterReplay(output_folder(spark, output, "dead-letter-replay"))
    replay.run(read_table(spark, data_dir, "dead_letters"))
    return replay.corrections()


def dead_letter_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose rejection counts differ between the status and bytes jobs.

    A mismatch means that one job skipped or reprocessed input.
    """
    topic = col("topic")
    status_topic = dead_letter_topic([STATUS])
    bytes_topic = dead_letter_topic([BYTES])
    return (
        read_table(spark, data_dir, "dead_letters")
        .filter(topic.isin(status_topic, bytes_topic))
        .drop("arrived_at")
        .distinct()
        .groupBy("msg_key", "payload")
        .agg(
            F.min("letter_id").alias("first_letter_id"),
            count_if(topic == status_topic).alias("status_letters"),
            count_if(topic == bytes_topic).alias("bytes_letters"),
        )
        .filter(col("status_letters") != col("bytes_letters"))
        .select(
            "first_letter_id", "msg_key", "payload", "status_letters", "bytes_letters"
        )
    )


def _repair(fields: Column) -> Column:
    """Fix three errors: a dash for zero bytes, a missing user agent and IPv4-mapped IPv6."""
    size = when(fields["bytes"] == "-", "0").otherwise(fields["bytes"])
    return (
        fields.withField("bytes", size)
        .withField("user_agent", coalesce(fields["user_agent"], lit("-")))
        .withField("ip", regexp_replace(fields["ip"], "^::ffff:", ""))
    )
