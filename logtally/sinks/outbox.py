"""Buffer changes so an output can be published less often than it is updated."""

from __future__ import annotations

import threading

from logtally.operators.updates import get_latest_records
from logtally.sinks.batch_log import BatchLog, UpsertTable
from logtally.storage import discard


class Outbox:
    """Buffers batches of changes in ``held`` until they are flushed to ``table`` as one batch.

    Folders are listed only once, on initialization. After that, batches are looked up by ID, so
    the cost of a flush does not grow with the job's uptime.
    """

    def __init__(self, table: UpsertTable) -> None:
        self.table = table
        self.held = BatchLog(table.folder / "_held", table.schema)
        self.flushed_through = table.next_batch_id() - 1
        self._inherited = set(self.held.batch_ids())
        self._waiting = {
            batch_id for batch_id in self._inherited if batch_id > self.flushed_through
        }
        self._lock = threading.Lock()

    def add(self, batch_id: int) -> None:
        """Mark a batch as pending if it exists in ``held``; an empty batch may not be written."""
        if self.held.batch(batch_id).exists():
            with self._lock:
                self._waiting.add(batch_id)

    def flush(self) -> None:
        """Upsert the latest pending change per key, using the highest pending batch ID."""
        with self._lock:
            pending_ids = set(self._waiting)
        # A batch replayed after a restart may already have been flushed.
        if new_ids := sorted(
            batch_id for batch_id in pending_ids if batch_id > self.flushed_through
        ):
            self._publish(new_ids)
            self.flushed_through = new_ids[-1]
        with self._lock:
            self._waiting -= pending_ids
        for batch_id in pending_ids - self._inherited:
            discard(self.held.batch(batch_id))

    def _publish(self, batch_ids: list[int]) -> None:
        latest_id = batch_ids[-1]
        if len(batch_ids) == 1:
            self.held.batch(latest_id).publish_as(self.table.batch(latest_id))
        else:
            changes_df = get_latest_records(
                self.held.read(batch_ids), self.table.keys, "batch_id"
            )
            self.table.append(changes_df.drop("batch_id"), latest_id)
