"""Base classes for streaming jobs: checkpoints, triggers and state store configuration."""

from __future__ import annotations

import itertools
import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logtally.sinks.batch_log import BatchLog, UpsertTable
from logtally.storage import Folder, is_local, scratch_folder

FLUSH_SECONDS = 10
REPORT_SECONDS = 60
COMPACTION_SECONDS = 3600

# Totals accept late data indefinitely, so store state on disk rather than on the executor heap.
# Each default applies only if the session does not already set that key.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_PARTITIONS = "spark.sql.shuffle.partitions"
_POLL_INTERVAL = "200 milliseconds"

_log = logging.getLogger(__name__)
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamingStage:
    """A streaming query whose ``write`` callback saves each micro-batch of ``rows`` to ``outputs``.

    ``write`` must be idempotent: calling it again with the same batch id must be a no-op.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, int], None]
    outputs: Collection[BatchLog]
    mode: str = "append"
    flush_seconds: int = FLUSH_SECONDS

    def __post_init__(self) -> None:
        if self.flush_seconds < 1:
            raise ValueError(
                f"a flush interval is at least a second, not {self.flush_seconds}"
            )


@dataclass(frozen=True)
class PeriodicTask:
    """A task that a running job executes every ``seconds``, even when there is no new input."""

    name: str
    action: Callable[[], None]
    seconds: int


class StreamJob(ABC):
    """A streaming application that stores its outputs and checkpoints in ``folder``.

    A job recreated with the same folder resumes from its checkpoints. If it reads the output of an
    ``upstream`` job, it runs that job too. While running, it compacts its upsert tables every hour
    to keep reads fast.
    """

    def __init__(self, folder: Folder, upstream: StreamJob | None = None) -> None:
        self.folder = folder
        self.upstream = upstream
        self._running: list[StreamingQuery] = []

    @abstractmethod
    def stages(self) -> Sequence[StreamingStage]:
        """Return this job's own stages, which run as concurrent queries."""

    def chores(self) -> Sequence[PeriodicTask]:
        """Return the periodic tasks needed alongside the stages to keep the outputs up to date."""
        return []

    def compaction(self) -> Sequence[PeriodicTask]:
        """Return the upsert table compaction tasks. Old files are kept for streaming readers."""
        outputs = (output for stage in self.stages() for output in stage.outputs)
        tables = [output for output in outputs if isinstance(output, UpsertTable)]

        def compact() -> None:
            for table in tables:
                table.compact()

        return (
            [PeriodicTask("compaction", compact, COMPACTION_SECONDS)] if tables else []
        )

    def start(self) -> list[StreamingQuery]:
        """Start and return the queries. Each stage triggers at its flush interval until stopped."""
        with ExitStack() as on_failure:
            queries = self.upstream.start() if self.upstream else []
            on_failure.callback(stop_all, queries)
            for stage in self.stages():
                queries.append(
                    self._launch(stage, processingTime=f"{stage.flush_seconds} seconds")
                )
            for task in (*self.chores(), *self.compaction()):
                queries.append(self._repeat(task))
            on_failure.pop_all()
        return queries

    def run(self) -> None:
        """Run in the foreground and log progress, until one of the queries stops or fails."""
        queries = self.start()
        try:
            elapsed_seconds = itertools.count(1)
            while all(query.isActive for query in queries):
                time.sleep(1)
                if next(elapsed_seconds) % REPORT_SECONDS == 0:
                    _log_progress(queries)
        finally:
            stop_all(queries)
        for query in queries:
            query.awaitTermination()

    @contextmanager
    def following(self) -> Iterator[None]:
        """Run the job during the ``with`` block, then process any remaining input and stop."""
        queries = self.start()
        try:
            yield
            stage_query_names = {
                f"{self.folder.name}.{stage.name}" for stage in self.stages()
            }
            for query in queries:
                if query.name in stage_query_names:
                    query.processAllAvailable()
        finally:
            stop_all(queries)

    @contextmanager
    def kept_running(self) -> Iterator[None]:
        """Keep this job's own queries active during the block, processing input as it arrives.

        Otherwise each ``drain`` restarts them and reloads the state from all previous batches.
        """
        try:
            for stage in self.stages():
                self._running.append(self._launch(stage, processingTime=_POLL_INTERVAL))
            yield
        finally:
            queries, self._running = self._running, []
            stop_all(queries)

    def drain(self) -> Self:
        """Process all available input, then stop unless called inside ``kept_running``."""
        if self.upstream:
            self.upstream.drain()
        if self._running:
            for query in self._running:
                query.processAllAvailable()
            _log_progress(self._running)
        else:
            self._run_once()
        for task in self.chores():
            task.action()
        return self

    def _run_once(self) -> None:
        queries: list[StreamingQuery] = []
        try:
            queries.extend(
                self._launch(stage, availableNow=True) for stage in self.stages()
            )
            for query in queries:
                query.awaitTermination()
            _log_progress(queries)
        finally:
            stop_all(queries)

    def _repeat(self, task: PeriodicTask) -> StreamingQuery:
        spark = self.folder.spark
        return (
            spark.readStream.format("rate")
            .load()
            .writeStream.queryName(f"{self.folder.name}.{task.name}")
            .option("checkpointLocation", scratch_folder(spark, task.name).path)
            .trigger(processingTime=f"{task.seconds} seconds")
            .foreachBatch(lambda _batch_df, _batch_id: task.action())
            .start()
        )

    def _launch(self, stage: StreamingStage, **trigger: str | bool) -> StreamingQuery:
        checkpoint = self.folder / "_checkpoints" / stage.name
        if not checkpoint.exists() and any(
            output.next_batch_id() for output in stage.outputs
        ):
            raise FileExistsError(
                f"{self.folder.path} holds output that was not written through {checkpoint.path}; "
                "restore the checkpoint and the settings it was made with, or use a new folder"
            )
        for output in stage.outputs:
            output.folder.create()
        writer = (
            stage.rows.writeStream.queryName(f"{self.folder.name}.{stage.name}")
            .outputMode(stage.mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(stage.write)
        )
        with _temporary_query_settings(self.folder.spark):
            return writer.start()


class UpsertJob(StreamJob):
    """Keeps ``table`` in sync with the streaming aggregate ``totals`` by upserting changed rows."""

    def __init__(
        self,
        totals: DataFrame,
        folder: Folder,
        keys: Sequence[str] = ("stat_date", "hostname"),
        flush_seconds: int = FLUSH_SECONDS,
    ) -> None:
        super().__init__(folder)
        self.table = UpsertTable(
            folder / "totals", totals.schema.toNullable().toDDL(), keys
        )
        self._stage = StreamingStage(
            "totals", totals, self._write, [self.table], "update", flush_seconds
        )

    def stages(self) -> Sequence[StreamingStage]:
        return [self._stage]

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        self.table.append(updates, batch_id)


def stop_all(queries: Collection[StreamingQuery]) -> None:
    """Stop the queries returned by ``StreamJob.start``. Incomplete batches rerun on restart."""
    for query in queries:
        query.stop()


def _log_progress(queries: Collection[StreamingQuery]) -> None:
    if not _log.isEnabledFor(logging.INFO):
        return
    for progress in filter(None, (query.lastProgress for query in queries)):
        _log.info(
            "%s: batch %d took %d rows at %.0f a second; state rows: %d updated, %d too late",
            progress.name,
            progress.batchId,
            progress.numInputRows,
            progress.processedRowsPerSecond,
            sum(operator.numRowsUpdated for operator in progress.stateOperators),
            sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ),
        )


def _query_settings(spark: SparkSession) -> dict[str, str]:
    settings = {
        key: spark.conf.get(key, value) for key, value in STATE_DEFAULTS.items()
    }
    if is_local(spark):
        # Each partition has its own state store, so cap partitions at the core count in local mode.
        partitions = min(
            int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism
        )
        settings[_PARTITIONS] = str(partitions)
    return settings


@contextmanager
def _temporary_query_settings(spark: SparkSession) -> Iterator[None]:
    """Override the session config only during query startup, when the query copies it."""
    with _query_start_lock, ExitStack() as cleanup:
        for key, value in _query_settings(spark).items():
            if (previous_value := spark.conf.get(key, None)) is None:
                cleanup.callback(spark.conf.unset, key)
            else:
                cleanup.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield
