"""Compaction that keeps a long-running job's tables small and fast to read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from logtally.functions.buckets import PUBLISHED_GRAINS, UTC_DAY
from logtally.functions.columns import sum_if, union_all
from logtally.operators.rollup import with_second
from logtally.sinks.batch_log import UpsertTable
from logtally.sources.outputs import TOPICS, published_table
from logtally.sources.replay import Replay
from logtally.sources.tables import read_table
from logtally.statistic import STATUS
from logtally.storage import Folder, discard
from logtally.streaming.consumers import create_consumer
from logtally.streaming.job import FLUSH_SECONDS, PeriodicTask
from logtally.streaming.settings import JobSettings
from logtally.streaming.statistics import StatisticsJob

COMPACTION_INTERVAL_BATCHES = 360


class Compactor:
    """Compact a job-owned ``table`` into a snapshot and delete the superseded files.

    Only files written after the compactor was created are deleted; ``superseded`` lists those left
    by earlier runs. The snapshot is written first, so an interruption never affects the totals.
    """

    def __init__(self, table: UpsertTable) -> None:
        self.table = table
        self._first_own_batch = table.next_batch_id()
        self._own_snapshot: Folder | None = None

    def run(self, max_batch_id: int) -> None:
        """Compact batches up to and including ``max_batch_id``. Consumers must be done with them."""
        snapshot = self.table.compact(max_batch_id)
        for batch_id in self.table.batch_ids():
            if self._first_own_batch <= batch_id <= max_batch_id:
                discard(self.table.batch(batch_id))
        if snapshot:
            if self._own_snapshot:
                discard(self._own_snapshot)
            self._own_snapshot = snapshot


class AutoCompactingJob(StatisticsJob):
    """Statistics job that periodically compacts its outputs and its only ``consumer``'s table.

    Published batches are deleted once consumed, so the outputs must have no other consumers.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: JobSettings,
        upkeep_batches: int = COMPACTION_INTERVAL_BATCHES,
    ) -> None:
        if upkeep_batches < 1:
            raise ValueError(
                f"upkeep comes after at least one batch, not {upkeep_batches}"
            )
        super().__init__(spark, settings)
        self.consumer = create_consumer(self, self.folder / "serving")
        self.upkeep_batches = upkeep_batches
        self._published = {
            topic: Compactor(table) for topic, table in self.outputs.items()
        }
        self._serving = Compactor(self.consumer.totals)
        self._batches = self._batches_at_upkeep = 0

    def chores(self) -> Sequence[PeriodicTask]:
        return [*super().chores(), PeriodicTask("serving", self._serve, FLUSH_SECONDS)]

    def compaction(self) -> Sequence[PeriodicTask]:
        return []

    def upkeep(self) -> None:
        """Let the consumer catch up, then compact the published and serving stores."""
        self._batches_at_upkeep = self._batches
        published_batch_ids = dict(self.sent_through)
        self.consumer.drain()
        for topic, max_batch_id in published_batch_ids.items():
            self._published[topic].run(max_batch_id)
        self._serving.run(self.consumer.totals.next_batch_id() - 1)

    def stores(self) -> DataFrame:
        """Return each ``store``'s totals (``is_current`` true) and all its stored rows (false)."""
        tables = [
            ("serving", True, self.consumer.totals.current()),
            ("serving", False, self.consumer.totals.stored()),
        ]
        for topic, outbox in self.outboxes.items():
            stored_rows = outbox.table.stored().unionByName(outbox.held.read())
            for is_current, df in (
                (True, outbox.table.current()),
                (False, stored_rows),
            ):
                tables.append(
                    ("published", is_current, df.withColumn("topic", lit(topic)))
                )
        return union_all(
            df.withColumns({"store": lit(store), "is_current": lit(is_current)})
            for store, is_current, df in tables
        )

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        super()._write(updates, batch_id)
        self._batches += 1

    def _serve(self) -> None:
        if self._batches - self._batches_at_upkeep >= self.upkeep_batches:
            self.upkeep()
        else:
            self.consumer.drain()


def compact_job(folder: Folder) -> list[str]:
    """Compact a statistics job's outputs into snapshots and return the superseded batch paths.

    Nothing is deleted, and it is safe to call this while the job is running.
    """
    outputs = [
        published_table(folder / topic) for topic in TOPICS if (folder / topic).exists()
    ]
    if not outputs:
        raise ValueError(f"{folder.path} holds no published totals")
    for table in outputs:
        table.compact()
    return [path for table in outputs for path in table.superseded()]


def stream_unattended_upkeep(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = 12,
    upkeep_batches: int = 4,
) -> DataFrame:
    """Replay the logs through an auto-compacting status job and summarize the retained data.

    Returns the number of ``totals``, ``requests`` and ``stored_rows`` per store, grain and UTC day.
    """
    replay = Replay(
        read_table(spark, data_dir, "log_messages"), "message_id", deliveries
    )
    folder = replay.new_output(output, "unattended")
    settings = JobSettings("status-counts", replay.inbox.path, folder.path, [STATUS])
    job = AutoCompactingJob(spark, settings, upkeep_batches)
    with job.kept_running():
        for _ in replay:
            job.drain()
    job.upkeep()

    grain_names = (
        when(col("topic") == STATUS.topic(grain), grain.name)
        for grain in PUBLISHED_GRAINS
    )
    day_label = when(col("grain") == UTC_DAY.name, col("stat_date"))
    return (
        with_second(job.stores())
        .withColumns(
            {"grain": coalesce(*grain_names), "second": UTC_DAY.start("second")}
        )
        .groupBy(
            "store",
            "grain",
            day_label.otherwise(UTC_DAY.label("second")).alias("stat_date"),
        )
        .agg(
            count_if("is_current").alias("totals"),
            sum_if(col("is_current"), "total").alias("requests"),
            count_if(~col("is_current")).alias("stored_rows"),
        )
    )
