"""Plain Parquet writers that never overwrite existing data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from logtally.storage import Folder, staging_folder


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so small partitions get one file and large ones many, written in parallel."""
    return rows.hint("rebalance", *partition_by)


@contextmanager
def staged(
    rows: DataFrame, target: Folder, partition_by: Sequence[str] = ()
) -> Iterator[Folder]:
    """Write ``rows`` to a hidden staging folder next to ``target`` and yield it for publishing."""
    with staging_folder(target) as staging:
        rows.write.partitionBy(*partition_by).parquet(staging.path)
        yield staging


def save(
    rows: DataFrame, target: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table atomically and return a DataFrame that reads from it."""
    if target.exists():
        raise FileExistsError(target.path)
    with staged(rows, target, partition_by) as staging:
        staging.publish_as(target)
    return _read_back(rows, target)


def save_if_absent(rows: DataFrame, target: Folder) -> DataFrame:
    """Like ``save``, but return the existing table if a previous run already wrote it."""
    return _read_back(rows, target) if target.exists() else save(rows, target)


def save_routed(
    rows: DataFrame, targets: Mapping[str, Folder], partition_by: Sequence[str] = ()
) -> None:
    """Write each row to the target named by its ``route`` column, in a single Spark job.

    Existing targets are skipped, so a retry only publishes those that a failed attempt missed.
    Targets with no rows are not created.
    """
    with staged(
        rows, next(iter(targets.values())), ["route", *partition_by]
    ) as staging:
        for partition in staging.names("route="):
            target = targets[partition.removeprefix("route=")]
            if not target.exists():
                (staging / partition).publish_as(target)


def _read_back(rows: DataFrame, target: Folder) -> DataFrame:
    return (
        target.spark.read.schema(rows.schema).parquet(target.path).select(*rows.columns)
    )
