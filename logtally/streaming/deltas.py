"""A stateless delta feed for consumers that maintain their own totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    current_timestamp,
    explode,
    lit,
    sequence,
)

from logtally.functions.buckets import ONE_MINUTE, Grain
from logtally.operators.routing import deltas_and_rejects
from logtally.operators.validation import FAILED_BRANCH, SUCCESS_BRANCH, check_messages
from logtally.sinks.batch_log import append_routed
from logtally.sources.outputs import DELTAS, delta_log, letter_id, letter_log
from logtally.sources.streams import message_stream
from logtally.statistic import BYTES, RECORD_KEYS, STATUS, dead_letter_topic
from logtally.storage import Folder, output_folder
from logtally.streaming.job import StreamingStage, StreamJob

DELTA_FLUSH_SECONDS = 5


class DeltaFeed(StreamJob):
    """Parses each message once and routes it to ``deltas`` or ``dead_letters``.

    Each micro-batch emits the requests and bytes received since the previous one, grouped by
    ``grain`` bucket, host and status. The job is stateless, so consumers must sum the rows.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: Folder,
        grain: Grain = ONE_MINUTE,
        flush_seconds: int = DELTA_FLUSH_SECONDS,
    ) -> None:
        super().__init__(folder)
        self.messages = messages
        self.grain = grain
        self.flush_seconds = flush_seconds
        self.deltas = delta_log(folder / DELTAS)
        self.dead_letters = letter_log(folder / dead_letter_topic([STATUS, BYTES]))

    def stages(self) -> Sequence[StreamingStage]:
        outputs = [self.deltas, self.dead_letters]
        return [
            StreamingStage(
                "deltas",
                self.messages,
                self._write,
                outputs,
                "append",
                self.flush_seconds,
            )
        ]

    def _write(self, messages: DataFrame, batch_id: int) -> None:
        copy_indices = sequence(lit(1), coalesce("copies", lit(1)))
        routed = (
            deltas_and_rejects(check_messages(messages), self.grain, STATUS.dimensions)
            .withColumn("copies", explode(copy_indices))
            .drop("copies")
            .withColumn("stat_date", self.grain.label("second"))
            .withColumns(
                {"flushed_at": current_timestamp(), "letter_id": letter_id(batch_id)}
            )
        )
        sinks = {SUCCESS_BRANCH: self.deltas, FAILED_BRANCH: self.dead_letters}
        append_routed(routed, batch_id, sinks)


def stream_minute_deltas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit per-minute request and byte deltas, and return their sums."""
    folder = output_folder(spark, output, "minute-deltas")
    feed = DeltaFeed(message_stream(spark, data_dir), folder).drain()
    return (
        feed.deltas.read()
        .groupBy(*RECORD_KEYS)
        .agg(
            F.sum("count").alias("count"),
            F.sum("bytes").alias("bytes"),
            count("*").alias("deltas"),
        )
    )
