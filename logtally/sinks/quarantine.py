"""Quarantine statistics rows with invalid time labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logtally.operators.rollup import filter_invalid_labels, filter_valid_labels
from logtally.sinks.batch_log import BatchLog
from logtally.storage import Folder


def quarantine_invalid_labels(df: DataFrame, folder: Folder) -> DataFrame:
    """Return rows with valid labels; append the rest to ``folder/quarantine`` idempotently."""
    quarantine = BatchLog(folder / "quarantine", df.schema.toDDL())
    invalid_df = filter_invalid_labels(df)
    batch_id = quarantine.next_batch_id()
    if batch_id > 0:
        invalid_df = invalid_df.exceptAll(quarantine.read().drop("batch_id"))
    quarantine.append(invalid_df, batch_id)
    return filter_valid_labels(df)
