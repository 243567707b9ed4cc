"""Stored tables at ``<data_dir>/<table_name>.parquet``, each a file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logtally.operators.validation import MESSAGE_SCHEMA
from logtally.sources.folders import check_columns
from logtally.sources.outputs import job_table
from logtally.storage import Folder

_STATUS_ROW = "stat_date string, hostname string, httpcode int, request_count long"
_BYTE_ROW = "stat_date string, hostname string, bytes long"

SCHEMAS = {
    "log_messages": MESSAGE_SCHEMA,
    "access_log": (
        "request_id long, arrived_at timestamp, event_time timestamp, host string, ip string, "
        "http_method string, url_path string, status int, bytes long, user_agent string"
    ),
    "text_log": (
        "line_id long, time_text string, host string, ip string, http_method string, "
        "url_path string, status string, bytes string, user_agent string"
    ),
    "dead_letters": (
        "letter_id long, topic string, arrived_at timestamp, msg_key string, payload string"
    ),
    "status_deltas": f"delta_id long, flushed_at timestamp, {_STATUS_ROW}",
    "byte_deltas": f"delta_id long, flushed_at timestamp, {_BYTE_ROW}",
    "status_updates": f"update_id long, flushed_at timestamp, {_STATUS_ROW}",
    "byte_updates": f"update_id long, flushed_at timestamp, {_BYTE_ROW}",
    "status_totals": _STATUS_ROW,
    "byte_totals": _BYTE_ROW,
    "avro_messages": (
        "record_id long, topic string, flushed_at timestamp, msg_key string, payload binary"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the storage path of ``table_name``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the declared columns of ``table_name``, regardless of how its folder is partitioned.

    ``data_dir`` may also be the output folder of a job that produces the table. A missing column
    raises ``ValueError``, since Spark would otherwise read it as nulls.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    df = job_table(Folder(spark, data_dir), table_name)
    if df is None:
        check_columns(spark, table_path(data_dir, table_name), SCHEMAS[table_name])
        df = spark.read.schema(schema).parquet(table_path(data_dir, table_name))
    return df if df.columns == schema.names else df.select(*schema.names)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored log messages, partitioned for parallel parsing."""
    return spread(read_table(spark, data_dir, "log_messages"), "message_id")


def spread(
    df: DataFrame, unique_id_col: str, static_df: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work such as JSON parsing.

    Only input with fewer partitions than cores is shuffled, so large tables never are. For a
    stream, the partition count comes from ``static_df``, a batch read of the same files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if static_df is None else static_df).rdd.getNumPartitions()
    return (
        df.repartition(num_cores, unique_id_col)
        if 0 < num_partitions < num_cores
        else df
    )
