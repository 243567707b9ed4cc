"""Outputs of the statistics jobs, and views that map them to the stored table schemas.

These views let a job's folder serve as the ``data_dir`` of any report, repair or consumer.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    xxhash64,
)

from logtally.functions.buckets import FIVE_MINUTES, ONE_HOUR, PUBLISHED_GRAINS
from logtally.functions.columns import union_all
from logtally.operators.validation import MESSAGE_SCHEMA, REASON_SCHEMA
from logtally.sinks.batch_log import BatchLog, UpsertTable
from logtally.sources.folders import check_columns
from logtally.statistic import (
    BYTES,
    RECORD_KEYS,
    RECORD_SCHEMA,
    STATUS,
    dead_letter_topic,
)
from logtally.storage import Folder

DELTAS = "deltas"
TOPICS = [
    statistic.topic(grain)
    for statistic in (STATUS, BYTES)
    for grain in PUBLISHED_GRAINS
]

_DEAD_LETTER_TOPICS = [
    dead_letter_topic(stats)
    for size in (1, 2)
    for stats in permutations((STATUS, BYTES), size)
]
_KEY_HASH_BITS = 36


def published_table(folder: Folder) -> UpsertTable:
    """Open a statistics job's output table, which can be read and compacted while the job runs."""
    schema = f"{RECORD_SCHEMA}, flushed_at timestamp, msg_key string, payload binary"
    return UpsertTable(folder, schema, RECORD_KEYS)


def letter_log(folder: Folder) -> BatchLog:
    """Open a job's dead-letter log of rejected messages and their rejection reasons."""
    return BatchLog(folder, f"letter_id long, {MESSAGE_SCHEMA}, {REASON_SCHEMA}")


def letter_id(batch_id: int) -> Column:
    """Return the dead-letter id: ``message_id``, or a generated id if that is null."""
    return coalesce(
        "message_id", xxhash64(lit(batch_id), monotonically_increasing_id())
    )


def delta_log(folder: Folder) -> BatchLog:
    """Open the batch log that stores a feed's deltas."""
    keys = "second long, stat_date string, hostname string, httpcode int"
    return BatchLog(folder, f"{keys}, count long, bytes long, flushed_at timestamp")


# Maps each stored table to the job outputs that back it and the function that opens them.
_SOURCES: dict[str, tuple[list[str], Callable[[Folder], BatchLog]]] = {
    "status_totals": ([STATUS.topic(ONE_HOUR)], published_table),
    "byte_totals": ([BYTES.topic(ONE_HOUR)], published_table),
    "status_updates": ([STATUS.topic(FIVE_MINUTES)], published_table),
    "byte_updates": ([BYTES.topic(ONE_HOUR)], published_table),
    "avro_messages": (TOPICS, published_table),
    "status_deltas": ([DELTAS], delta_log),
    "byte_deltas": ([DELTAS], delta_log),
    "dead_letters": (_DEAD_LETTER_TOPICS, letter_log),
}


def job_table(
    folder: Folder, table_name: str, streaming: bool = False
) -> DataFrame | None:
    """Read the job output in ``folder`` that backs ``table_name``, or return None if absent."""
    topics, open_log = _SOURCES.get(table_name, ([], None))
    logs = {
        topic: open_log(folder / topic) for topic in topics if (folder / topic).exists()
    }
    if not logs:
        return None

    def read_log(log: BatchLog) -> DataFrame:
        for latest_batch_id in log.batch_ids()[-1:]:
            check_columns(folder.spark, log.batch(latest_batch_id).path, log.schema)
        if table_name.endswith("_totals"):
            return log.current()
        return log.stream() if streaming else log.history()

    df = union_all(
        read_log(log).withColumn("topic", lit(topic)) for topic, log in logs.items()
    )
    return _with_stored_names(df)


def _with_stored_names(df: DataFrame) -> DataFrame:
    """Map job output columns to the stored table columns.

    Ids pack the batch id in the high bits and a key hash in the low bits, so they increase per key.
    """
    if "total" in df.columns:
        df = df.withColumns(dict.fromkeys(("count", "bytes"), col("total")))
    if {"batch_id", *RECORD_KEYS} <= set(df.columns):
        key_hash = pmod(xxhash64(*RECORD_KEYS), lit(2**_KEY_HASH_BITS))
        row_id = shiftleft("batch_id", _KEY_HASH_BITS) + key_hash
        df = df.withColumns(
            dict.fromkeys(("delta_id", "update_id", "record_id"), row_id)
        )
    return df.withColumnRenamed("count", "request_count")
