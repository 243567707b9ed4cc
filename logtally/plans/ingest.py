"""Parse raw log records into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, unix_seconds

from logtally.functions.buckets import ONE_MINUTE
from logtally.functions.columns import union_all
from logtally.functions.numbers import loose_number
from logtally.functions.times import iso_time
from logtally.operators.routing import split_by_validity
from logtally.operators.validation import (
    EVENT_SCHEMA,
    FAILED_BRANCH,
    REASON_SCHEMA,
    SUCCESS_BRANCH,
    as_httpcode,
    check_file_records,
    event_columns,
    parse_payloads,
    valid_events,
)
from logtally.sinks.batch_log import BatchLog, append_routed
from logtally.sources.delimited import read_delimited
from logtally.sources.tables import SCHEMAS, read_messages, read_table
from logtally.storage import Folder


def parse_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into eight unvalidated string fields and flag malformed payloads."""
    parsed = parse_payloads(read_messages(spark, data_dir))
    malformed = col("fields").isNull().alias("malformed")
    return parsed.select("message_id", malformed, "fields.*")


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the minute bucket, host, status and size of each valid message for aggregation."""
    minute_label = ONE_MINUTE.label("second").alias("stat_date")
    events = valid_events(read_messages(spark, data_dir))
    return events.select("message_id", minute_label, "hostname", "httpcode", "bytes")


def coerce_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently coerce each text log line's status and size to numbers, or -1 if unparseable."""
    coerced = read_table(spark, data_dir, "text_log").select(
        "line_id",
        loose_number(col("status")).alias("status_number"),
        loose_number(col("bytes")).alias("bytes_number"),
    )
    httpcode = as_httpcode(col("status_number"))
    return coerced.withColumns(
        {"httpcode": httpcode, "httpcode_text": httpcode.cast("string")}
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text log timestamps to epoch seconds, or null if not ISO-8601 with an offset."""
    lines = read_table(spark, data_dir, "text_log")
    return lines.select("line_id", iso_time(col("time_text")).alias("epoch_seconds"))


class DelimitedLogLoader:
    """Loads delimited log files into typed event and quarantine tables under ``folder``."""

    def __init__(self, folder: Folder) -> None:
        self.spark = folder.spark
        self.events = BatchLog(folder / "events", f"line_id long, {EVENT_SCHEMA}")
        self.quarantine = BatchLog(
            folder / "quarantine",
            f"line_id long, line struct<{SCHEMAS['text_log']}>, {REASON_SCHEMA}",
        )

    def load(self, path: str, load_id: int = 0) -> None:
        """Validate the records at ``path`` and route them to the event or quarantine table.

        Loads are idempotent per ``load_id``. A line that is not part of a complete record is
        marked ``MALFORMED``, with its raw text in ``error_value``.
        """
        lines = read_delimited(self.spark, path)
        line_struct = struct(*lines.drop("damaged_text").columns)
        validated = check_file_records(lines.withColumn("line", line_struct))
        error_columns = {
            name: col(name)
            for name in ("line", "error_code", "error_field", "error_value")
        }
        routed = split_by_validity(
            validated, event_columns(), error_columns, shared=["line_id"]
        )
        sinks = {SUCCESS_BRANCH: self.events, FAILED_BRANCH: self.quarantine}
        append_routed(routed, load_id, sinks)

    def outcomes(self) -> DataFrame:
        """Return each loaded line's branch and its first validation error or parsed values."""
        accepted = self.events.read().withColumns(
            {"branch": lit(SUCCESS_BRANCH), "epoch_seconds": unix_seconds("event_time")}
        )
        rejected = self.quarantine.read().withColumn("branch", lit(FAILED_BRANCH))
        return union_all([accepted, rejected]).select(
            "line_id",
            "branch",
            "error_code",
            "error_field",
            "epoch_seconds",
            "httpcode",
            "bytes",
        )
