"""Streaming sources: watched folders and Kafka topics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft
from pyspark.sql.types import StructType

from logtally.sources.folders import (
    BATCH_RECORDS_PER_CORE,
    check_columns,
    folder_stream,
)
from logtally.sources.outputs import job_table
from logtally.sources.tables import SCHEMAS, spread, table_path
from logtally.storage import Folder

INPUT_FORMATS = ("parquet", "json", "kafka")

_OFFSET_BITS = 48


def table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a stored table, or the equivalent job output in ``data_dir``."""
    output_df = job_table(Folder(spark, data_dir), table_name, streaming=True)
    if output_df is not None:
        return output_df.select(*StructType.fromDDL(SCHEMAS[table_name]).names)
    return _parquet_stream(spark, table_path(data_dir, table_name), table_name)


def message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored log messages, partitioned for parallel parsing."""
    return live_messages(spark, table_path(data_dir, "log_messages"), "parquet")


def live_messages(
    spark: SparkSession,
    source: str,
    input_format: str,
    servers: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream log messages from the folder or topic ``source``, in one of the ``INPUT_FORMATS``."""
    if input_format == "kafka":
        return as_log_messages(topic_stream(spark, servers, source, kafka_options))
    if input_format == "json":
        return json_lines_stream(spark, source)
    if input_format == "parquet":
        messages = _parquet_stream(spark, source, "log_messages")
        # Only a single file can be sized up front; a folder's contents don't predict later batches.
        if Folder(spark, source).is_file():
            static_df = spark.read.schema(messages.schema).parquet(source)
            return spread(messages, "message_id", static_df)
        return messages
    raise ValueError(
        f"the input format is one of {INPUT_FORMATS}, not {input_format!r}"
    )


def json_lines_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the lines of the text files under ``path`` as log messages with null ids.

    The arrival time is the file's modification time, and the message key is the file's path.
    """
    return folder_stream(spark, path, "payload string", "text").select(
        lit(None).cast("long").alias("message_id"),
        lit(0).alias("shard"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        col("_metadata.file_path").alias("msg_key"),
        "payload",
    )


def topic_stream(
    spark: SparkSession,
    servers: str | None,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream Kafka records from ``topic``, which may be a comma-separated list of topics.

    Requires Spark's ``spark-sql-kafka`` package on the classpath.
    """
    if not servers:
        raise ValueError("a topic needs bootstrap servers")
    num_cores = spark.sparkContext.defaultParallelism
    reader_options = {
        "kafka.bootstrap.servers": servers,
        "kafka.isolation.level": "read_committed",
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_RECORDS_PER_CORE * num_cores,
        "minPartitions": num_cores,
        "includeHeaders": "true",
        **(options or {}),
    }
    return spark.readStream.format("kafka").options(**reader_options).load()


def as_log_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records of JSON logs to the log message schema.

    The message id packs the partition in the high bits and the offset in the low bits.
    """
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return kafka_df.select(
        message_id.alias("message_id"),
        col("partition").alias("shard"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def as_avro_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records of published totals to the Avro message schema.

    Each key stays in one partition, so offsets order the records of a key.
    """
    return kafka_df.select(
        col("offset").alias("record_id"),
        "topic",
        col("timestamp").alias("flushed_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("payload"),
    )


def _parquet_stream(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    check_columns(spark, path, SCHEMAS[table_name], recursiveFileLookup=True)
    return folder_stream(spark, path, SCHEMAS[table_name])
