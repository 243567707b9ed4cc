"""Tables stored as numbered batches, so replaying a batch is idempotent.

Each batch is written to a staging folder and then renamed to ``batch_id=N``. Like Spark's streaming
checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from logtally.functions.columns import union_all
from logtally.operators.updates import get_latest_records
from logtally.sinks.files import save, save_routed, staged
from logtally.sources.folders import empty_table, folder_stream
from logtally.storage import Folder

WITHDRAWN = "withdrawn"

_BATCH = "batch_id="
_SNAPSHOT = "through-"
# Batches are written in order, so a stream can stop tracking old files without missing new ones.
_MAX_FILE_AGE_DAYS = 7


class BatchLog:
    """An append-only Parquet table in which each batch is stored exactly once."""

    def __init__(self, folder: Folder, schema: str) -> None:
        self.folder = folder
        self.schema = schema

    def batch_ids(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        return self.folder.numbers(_BATCH)

    def next_batch_id(self) -> int:
        """Return the highest stored batch ID plus one, or 0 if the log is empty."""
        return max(self.batch_ids(), default=-1) + 1

    def batch(self, batch_id: int) -> Folder:
        """Return the folder for a batch, whether or not it exists."""
        return self.folder / f"{_BATCH}{batch_id}"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as a batch unless that batch already exists."""
        target = self.batch(batch_id)
        if target.exists():
            # A replayed micro-batch must still execute so that the stream commits its state.
            df.write.format("noop").mode("append").save()
            return
        with staged(df, target) as staging:
            staging.publish_as(target)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch_id`` column."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        schema = f"{self.schema}, batch_id long"
        if not batch_ids:
            return empty_table(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*(self.batch(batch_id).path for batch_id in batch_ids))

    def history(self) -> DataFrame:
        """Return all retained rows with their ``batch_id``."""
        return self.read()

    def stream(self) -> DataFrame:
        """Stream existing and new rows with their ``batch_id``, as complete batches in order."""
        path = self.folder.create().path
        df = folder_stream(
            self.folder.spark,
            path,
            self.schema,
            split_backlog=False,
            remembered_days=_MAX_FILE_AGE_DAYS,
        )
        path_suffix = substring_index("_metadata.file_path", _BATCH, -1)
        return df.withColumn(
            "batch_id", substring_index(path_suffix, "/", 1).cast("long")
        )


class UpsertTable(BatchLog):
    """A keyed table stored as a changelog, where each key's highest ``version`` is its current row.

    An upsert appends a batch with at most one row per key, so its cost is independent of table
    size. If the schema has the boolean column ``withdrawn``, a row where it is true is a tombstone
    that deletes its key.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        version: str = "batch_id",
    ) -> None:
        super().__init__(folder, schema)
        self.keys = list(keys)
        self.version = version
        self._snapshots = folder / "_snapshots"

    def current(self, through: int | None = None) -> DataFrame:
        """Return the current table state, or its state as of batch ``through`` (inclusive)."""
        df = self._newest_rows(through)
        if WITHDRAWN in df.columns:
            df = df.filter(~col(WITHDRAWN))
        return df.drop(WITHDRAWN, "batch_id")

    def next_batch_id(self) -> int:
        """Return the next ID after all stored and compacted batches."""
        return (
            max([*self.batch_ids(), *self._snapshots.numbers(_SNAPSHOT)], default=-1)
            + 1
        )

    def history(self) -> DataFrame:
        """Return all retained changes, plus the latest snapshot's rows from expired batches."""
        batch_ids = self.batch_ids()
        changes_df = self.read(batch_ids)
        for snapshot_id in self._snapshots.numbers(_SNAPSHOT)[-1:]:
            is_expired = f"batch_id NOT IN ({', '.join(map(str, [-1, *batch_ids]))})"
            changes_df = changes_df.unionByName(
                self._read_snapshot(snapshot_id).filter(is_expired)
            )
        return changes_df

    def stored(self) -> DataFrame:
        """Return every physically stored row across all batches and snapshots."""
        snapshot_dfs = map(self._read_snapshot, self._snapshots.numbers(_SNAPSHOT))
        return union_all([self.read(), *snapshot_dfs])

    def compact(self, through: int | None = None) -> Folder | None:
        """Compact all batches, or those up to ``through``, into a base snapshot for reads.

        Returns the snapshot folder if one was created. Safe to run while a job is appending.
        """
        through = self.next_batch_id() - 1 if through is None else through
        if through < 0 or self._snapshot(through).exists():
            return None
        save(self._newest_rows(through), self._snapshot(through))
        return self._snapshot(through)

    def superseded(self) -> list[str]:
        """List the paths that ``current`` no longer reads, for a retention policy to expire."""
        *older_ids, latest_id = self._snapshots.numbers(_SNAPSHOT) or [-1]
        batches = (
            self.batch(batch_id)
            for batch_id in self.batch_ids()
            if batch_id < latest_id
        )
        return [folder.path for folder in (*batches, *map(self._snapshot, older_ids))]

    def _snapshot(self, through: int) -> Folder:
        return self._snapshots / f"{_SNAPSHOT}{through}"

    def _read_snapshot(self, through: int) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self.schema}, batch_id long")
        return reader.parquet(self._snapshot(through).path)

    def _newest_rows(self, through: int | None) -> DataFrame:
        def filter_visible(batch_ids: list[int]) -> list[int]:
            return [
                batch_id
                for batch_id in batch_ids
                if through is None or batch_id <= through
            ]

        snapshot_ids = filter_visible(self._snapshots.numbers(_SNAPSHOT))[-1:]
        uncompacted_ids = [
            batch_id
            for batch_id in filter_visible(self.batch_ids())
            if batch_id > max(snapshot_ids, default=-1)
        ]
        changes_df = self.read(uncompacted_ids)
        for snapshot_id in snapshot_ids:
            changes_df = changes_df.unionByName(self._read_snapshot(snapshot_id))
        if len(snapshot_ids + uncompacted_ids) <= 1:
            return changes_df
        # Keys are unique within each file, so sorting to deduplicate before the shuffle is wasted.
        return get_latest_records(
            changes_df.repartition(*self.keys), self.keys, self.version
        )


def append_routed(
    df: DataFrame,
    batch_id: int,
    logs: Mapping[str, BatchLog],
    partition_by: Sequence[str] = (),
) -> None:
    """Append each row to the log named by its ``route`` column, in a single Spark job."""
    save_routed(
        df, {route: log.batch(batch_id) for route, log in logs.items()}, partition_by
    )
