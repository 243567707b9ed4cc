"""Single-query jobs that maintain one statistic at one grain.

These jobs have the lowest latency, but produce no dead letters or Avro messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.functions.buckets import FIVE_MINUTES, Grain
from logtally.operators.totals import message_totals
from logtally.sources.streams import message_stream
from logtally.statistic import BYTES, STATUS, Statistic
from logtally.storage import Folder, output_folder
from logtally.streaming.job import UpsertJob


class DirectTotals(UpsertJob):
    """Upserts ``statistic`` at ``grain`` directly from a stream of log messages."""

    def __init__(
        self,
        messages: DataFrame,
        folder: Folder,
        statistic: Statistic,
        grain: Grain = FIVE_MINUTES,
    ) -> None:
        totals = message_totals(messages, statistic, grain)
        super().__init__(totals, folder, ["stat_date", *statistic.dimensions])


def stream_status_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live table of request counts per five-minute bucket, host and status."""
    folder = output_folder(spark, output, "live-counts")
    return (
        DirectTotals(message_stream(spark, data_dir), folder, STATUS)
        .drain()
        .table.current()
    )


def stream_bytes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live table of bytes served per five-minute bucket and host."""
    folder = output_folder(spark, output, "live-bytes")
    return (
        DirectTotals(message_stream(spark, data_dir), folder, BYTES)
        .drain()
        .table.current()
    )
