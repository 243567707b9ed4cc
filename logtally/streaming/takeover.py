"""Warm-start a job from a previous deployment's totals without replaying its logs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from logtally.functions.buckets import ONE_HOUR
from logtally.functions.columns import union_all
from logtally.functions.times import to_epoch_micros
from logtally.operators.rollup import rollup, filter_valid_labels, with_label
from logtally.operators.validation import valid_events
from logtally.sinks.files import save_if_absent
from logtally.sources.folders import folder_stream
from logtally.sources.streams import message_stream
from logtally.sources.tables import read_table
from logtally.storage import Folder, output_folder
from logtally.streaming.job import UpsertJob

DEFAULT_HANDOVER = datetime(2025, 3, 5, 3, tzinfo=UTC)


class WarmStartJob(UpsertJob):
    """Compute hourly byte totals from ``stored_totals`` plus messages arriving from ``handover`` on.

    The first run snapshots the stored totals in the job's folder and reads them as a second stream.
    The checkpoint ensures they are counted exactly once, even if the source table changes later.
    """

    def __init__(
        self,
        stored_totals: DataFrame,
        messages: DataFrame,
        folder: Folder,
        handover: datetime,
    ) -> None:
        columns = ("second", "hostname", "bytes")
        snapshot = folder / "starting_totals"
        schema = save_if_absent(
            filter_valid_labels(stored_totals).select(*columns), snapshot
        ).schema.toDDL()
        initial_totals = folder_stream(
            folder.spark, snapshot.path, schema, split_backlog=False
        )
        is_post_handover = col("arrived_at") >= timestamp_micros(
            lit(to_epoch_micros(handover))
        )
        live_events = valid_events(messages.filter(is_post_handover)).select(*columns)
        hourly_totals = rollup(
            union_all(
                [initial_totals.withColumn("stored_bytes", col("bytes")), live_events]
            ),
            ONE_HOUR,
            ["hostname"],
            stored_bytes=F.sum("stored_bytes"),
            bytes=F.sum("bytes"),
        )
        super().__init__(with_label(hourly_totals, ONE_HOUR), folder)


def stream_warm_start(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    handover: datetime = DEFAULT_HANDOVER,
) -> DataFrame:
    """Seed hourly byte totals from the stored table and update them from the live stream."""
    stored_totals = read_table(spark, data_dir, "byte_totals")
    folder = output_folder(spark, output, "warm-start")
    job = WarmStartJob(stored_totals, message_stream(spark, data_dir), folder, handover)
    return job.drain().table.current()
