"""A file-based queue between two streaming queries, with cleanup of consumed batches."""

from __future__ import annotations

from collections import deque

from logtally.sinks.batch_log import BatchLog
from logtally.storage import Folder, discard

# The writer may replay its latest batch, which requires reading the previous one.
_WRITER_RETAINED_BATCHES = 2
# Batches present during flush N are consumed by flush N+1, which is committed once N+2 starts.
_FLUSHES_UNTIL_COMMITTED = 2


class BatchQueue(BatchLog):
    """A single-writer, single-reader log whose batches are deleted once consumed.

    The reader lists the folder on every flush, which would get slower over time without cleanup.
    Only batches from the current run are deleted, so each restart leaves a few behind.
    """

    def __init__(self, folder: Folder, schema: str) -> None:
        super().__init__(folder, schema)
        self._own: deque[int] = deque()
        self._spare_at_flush: dict[int, int] = {}

    def claim(self, batch_id: int) -> None:
        """Mark a batch as owned by this run before writing it, unless it already exists."""
        if not self.batch(batch_id).exists():
            self._own.append(batch_id)

    def tidy(self, flush_id: int) -> None:
        """Delete consumed batches. The reader calls this in each micro-batch, passing its ID."""
        eligible_ids = self.batch_ids()[:-_WRITER_RETAINED_BATCHES]
        self._spare_at_flush.setdefault(flush_id, max(eligible_ids, default=-1))
        cutoff_id = self._spare_at_flush.pop(flush_id - _FLUSHES_UNTIL_COMMITTED, -1)
        while self._own and self._own[0] <= cutoff_id:
            discard(self.batch(self._own.popleft()))
