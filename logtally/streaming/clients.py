"""Streaming client sessionization and distinct client counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hll_sketch_estimate

from logtally.functions.buckets import UTC_DAY
from logtally.functions.sketches import client_sketch
from logtally.operators.rollup import rollup, with_label
from logtally.operators.spans import IDLE_SECONDS, merge_spans, slot_spans
from logtally.operators.validation import valid_events
from logtally.sources.streams import message_stream
from logtally.storage import Folder, output_folder
from logtally.streaming.job import UpsertJob

_CLIENT = ("hostname", "ip")


class ClientSessions(UpsertJob):
    """Sessionizes each client's requests to a host, with an inactivity timeout of ``idle_seconds``.

    Spark's session windows need a watermark, which would drop late events. Instead, this job keeps
    one span per client and time slot of ``idle_seconds``. An event of any age updates exactly one
    span, and adjacent spans are merged on read, so late events can extend or merge sessions.
    """

    def __init__(
        self, messages: DataFrame, folder: Folder, idle_seconds: int = IDLE_SECONDS
    ) -> None:
        self.idle_seconds = idle_seconds
        aggs = {"requests": count("*"), "bytes": F.sum("bytes")}
        spans = slot_spans(
            _client_events(messages), _CLIENT, "second", idle_seconds, **aggs
        )
        super().__init__(spans, folder, [*_CLIENT, "slot"])

    def sessions(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        aggs = {"requests": F.sum("requests"), "bytes": F.sum("bytes")}
        sessions = merge_spans(self.table.current(), _CLIENT, self.idle_seconds, **aggs)
        return sessions.withColumnsRenamed(
            {"first": "first_second", "last": "last_second"}
        )


def daily_clients(messages: DataFrame) -> DataFrame:
    """Count requests and estimate distinct clients with one HLL sketch per UTC day and host."""
    approx_clients = hll_sketch_estimate(client_sketch())
    daily_counts = rollup(
        _client_events(messages),
        UTC_DAY,
        ["hostname"],
        requests=count("*"),
        clients=approx_clients,
    )
    return with_label(daily_counts, UTC_DAY)


def stream_client_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the log stream into client sessions with a 30-minute inactivity timeout."""
    folder = output_folder(spark, output, "sessions")
    return ClientSessions(message_stream(spark, data_dir), folder).drain().sessions()


def stream_approx_unique_clients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a running estimate of each host's distinct clients per day."""
    counts = daily_clients(message_stream(spark, data_dir))
    return (
        UpsertJob(counts, output_folder(spark, output, "daily-clients"))
        .drain()
        .table.current()
    )


def _client_events(messages: DataFrame) -> DataFrame:
    return valid_events(messages).withColumn("ip", col("fields.ip"))
