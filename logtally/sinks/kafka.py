"""Publishers for Kafka topics and for append-only files that emulate them.

Delivery is at-least-once. Redelivered totals are idempotent upserts by key. Dead letters carry a
``message_id`` header so consumers can distinguish a redelivery from a message that was actually
sent twice. The tables that the jobs write alongside the topics store each row exactly once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from logtally.functions.columns import alias_columns, union_all
from logtally.sources.folders import folder_stream
from logtally.storage import Folder

ID_HEADER = "message_id"
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.enable.idempotence": "true",
    "kafka.compression.type": "gzip",
}

_RECORD = "topic string, key binary, value binary, headers array<struct<key string, value binary>>"


class Publisher(ABC):
    """Base class for publishing stored messages to topics."""

    def publish(self, dfs_by_topic: Mapping[str, DataFrame]) -> None:
        """Publish each DataFrame to its topic, with ``msg_key`` as key and ``payload`` as value."""
        if dfs_by_topic:
            self.send(
                union_all(
                    _to_kafka_records(df, topic) for topic, df in dfs_by_topic.items()
                )
            )

    @abstractmethod
    def send(self, records_df: DataFrame) -> None:
        """Send records with ``topic``, ``key``, ``value`` and, for dead letters, ``headers``."""


@dataclass(frozen=True)
class FileTopics(Publisher):
    """Topics backed by Parquet files in ``folder``. Records are not deduplicated."""

    folder: Folder

    def send(self, records_df: DataFrame) -> None:
        records_df.write.mode("append").parquet(self.folder.path)

    def stream(self) -> DataFrame:
        """Stream the records from all topics."""
        return folder_stream(self.folder.spark, self.folder.create().path, _RECORD)


@dataclass(frozen=True)
class KafkaPublisher(Publisher):
    """A publisher for the brokers at ``servers``. Requires ``spark-sql-kafka`` on the classpath.

    ``options`` are passed to Spark's Kafka writer.
    """

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, records_df: DataFrame) -> None:
        options = {
            **PRODUCER_OPTIONS,
            "kafka.bootstrap.servers": self.servers,
            **self.options,
        }
        records_df.write.format("kafka").options(**options).save()


def _to_kafka_records(df: DataFrame, topic: str) -> DataFrame:
    columns = {
        "topic": lit(topic),
        "key": col("msg_key").cast("binary"),
        "value": col("payload").cast("binary"),
    }
    if "letter_id" in df.columns:
        encoded_id = col("letter_id").cast("string").cast("binary")
        header = {"key": lit(ID_HEADER), "value": encoded_id}
        columns["headers"] = array(struct(*alias_columns(header)))
    return df.select(*alias_columns(columns))
