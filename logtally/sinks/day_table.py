"""A Parquet table partitioned by UTC day, with atomic partition overwrites.

Overwriting partitions in place loses rows if a job fails between the delete and the move. Instead,
each commit writes only the affected days to a new ``_version-N`` folder, along with a manifest that
maps each partition to its version. The commit takes effect when that folder is renamed into place.
Versions are hidden from plain Parquet readers, which would otherwise double-count overwritten days.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from logtally.functions.times import utc_date
from logtally.sinks.files import repartition_for_write, staged
from logtally.sources.folders import empty_table
from logtally.storage import Folder, discard

_VERSION = "_version-"
_MANIFEST = "_manifest.json"
# The only visible file. It makes a plain Parquet reader fail instead of returning no rows.
_NOTICE = "READ-WITH-DayTable.txt"


def with_day(df: DataFrame) -> DataFrame:
    """Add a ``day`` column with the UTC date of ``second``."""
    return df.withColumn("day", utc_date(col("second")))


def collect_distinct_days(df: DataFrame) -> set[str]:
    """Collect the distinct ``day`` values as ``yyyy-MM-dd`` strings, one per calendar day."""
    days_df = df.select("day").distinct().select(col("day").cast("string"))
    return {row.day for row in days_df.collect()}


class DayTable:
    """A snapshot of the table in ``folder``, with the columns in ``schema`` plus ``day``.

    The table is partitioned by the ``outer`` columns and then by day. A commit is rejected if
    another writer has modified the table since it was opened.
    """

    def __init__(self, folder: Folder, schema: str, outer: Sequence[str] = ()) -> None:
        self.folder = folder
        self.schema = f"{schema}, day date"
        self.version = max(folder.numbers(_VERSION), default=-1)
        self.notes: dict[str, int] = {}
        self._description = {"schema": schema, "outer": list(outer)}
        self._layout = [*outer, "day"]
        self._columns = StructType.fromDDL(self.schema).fieldNames()
        self._partitions: dict[str, int] = {}
        self._written_here: set[tuple[str, int]] = set()
        if not self.is_new:
            manifest = _manifest(folder, self.version)
            self.notes = manifest["notes"]
            self._partitions = manifest["partitions"]

    @classmethod
    def open(cls, folder: Folder) -> DayTable:
        """Open an existing table using the schema and partitioning in its latest manifest."""
        versions = folder.numbers(_VERSION)
        if not versions:
            raise FileNotFoundError(f"{folder.path} holds no table")
        manifest = _manifest(folder, versions[-1])
        return cls(folder, manifest["schema"], manifest["outer"])

    @property
    def is_new(self) -> bool:
        """Whether the table has no committed versions."""
        return self.version < 0

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the table, pruning to the partitions for ``days`` if given."""
        paths = [
            (_version_folder(self.folder, version) / partition).path
            for partition, version in self._partitions.items()
            if days is None or _day_of(partition) in days
        ]
        if not paths:
            return empty_table(self.folder.spark, self.schema)
        read_options = {
            "basePath": self.folder.path,
            "ignoreInvalidPartitionPaths": True,
        }
        reader = self.folder.spark.read.schema(self.schema).options(**read_options)
        return reader.parquet(*paths).select(*self._columns)

    def replace_days(
        self, df: DataFrame, cleared: Collection[str] = (), **metadata: int
    ) -> None:
        """Overwrite the days in ``df`` or ``cleared`` with ``df``, leaving other days unchanged.

        ``metadata``, such as input offsets, is recorded in the same commit.
        """
        version = self.version + 1
        target = _version_folder(self.folder, version)
        metadata = self.notes | metadata
        df = repartition_for_write(df.select(*self._columns), self._layout)
        with staged(df, target, self._layout) as staging:
            written_partitions = self._partitions_in(staging)
            replaced_days = {*cleared, *map(_day_of, written_partitions)}
            partitions = {
                partition: partition_version
                for partition, partition_version in self._partitions.items()
                if _day_of(partition) not in replaced_days
            } | dict.fromkeys(written_partitions, version)
            manifest = {
                **self._description,
                "notes": metadata,
                "partitions": partitions,
            }
            staging.write_text(_MANIFEST, json.dumps(manifest))
            staging.publish_as(target)
        self.version, self.notes, self._partitions = version, metadata, partitions
        self._written_here.update(
            (partition, version) for partition in written_partitions
        )
        if not (self.folder / _NOTICE).exists():
            self.folder.write_text(
                _NOTICE, "Read this table with DayTable.open(folder).read().\n"
            )

    def free_own_superseded(self) -> None:
        """Delete the partitions that this instance wrote and later replaced."""
        for partition, version in self._written_here - self._partitions.items():
            discard(_version_folder(self.folder, version) / partition)

    def superseded(self) -> list[str]:
        """List the paths that ``read`` no longer uses, for a retention policy to expire."""
        return [
            (_version_folder(self.folder, version) / partition).path
            for version in range(self.version)
            for partition in self._partitions_in(_version_folder(self.folder, version))
            if self._partitions.get(partition) != version
        ]

    def _partitions_in(self, folder: Folder) -> list[str]:
        partitions = folder.names(f"{self._layout[0]}=")
        for column in self._layout[1:]:
            partitions = [
                f"{outer}/{inner}"
                for outer in partitions
                for inner in (folder / outer).names(f"{column}=")
            ]
        return partitions


def _version_folder(table_folder: Folder, version: int) -> Folder:
    return table_folder / f"{_VERSION}{version}"


def _manifest(table_folder: Folder, version: int) -> dict:
    return json.loads(_version_folder(table_folder, version).read_text(_MANIFEST))


def _day_of(partition: str) -> str:
    return partition.rpartition("day=")[2]
