"""Write, read and audit the Avro messages used to publish totals."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import pairwise, zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from logtally.functions.buckets import (
    LABEL_OFFSET,
    ONE_HOUR,
    PUBLISHED_GRAINS,
    Grain,
    format_label,
)
from logtally.functions.columns import alias_columns, evaluate_once, union_all
from logtally.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_micros,
    to_epoch_seconds,
)
from logtally.operators.avro import check_schema_ids, decode_messages, encode_messages
from logtally.operators.rollup import filter_valid_labels
from logtally.operators.updates import get_latest_records
from logtally.sinks.files import save
from logtally.sources.tables import read_table
from logtally.statistic import BYTES, RECORD_KEYS, STATUS, Statistic, record_key
from logtally.storage import output_folder

DEFAULT_PERIOD_START = datetime(2025, 3, 5, 12, 5, tzinfo=UTC)
DEFAULT_PERIOD_END = datetime(2025, 3, 7, 12, 55, tzinfo=UTC)

_FINEST_MICROS = PUBLISHED_GRAINS[0].seconds * MICROS_PER_SECOND


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored hourly total with its topic and message key."""
    records = _read_stored_records(spark, data_dir, STATUS, BYTES)
    return records.select(
        "topic", record_key().alias("record_key"), *RECORD_KEYS, "total"
    )


def avro_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    status_schema_id: int = STATUS.schema_id,
    bytes_schema_id: int = BYTES.schema_id,
) -> DataFrame:
    """Write the stored hourly totals as keyed Avro messages, partitioned by topic."""
    status_stat = STATUS.registered_as(status_schema_id)
    bytes_stat = BYTES.registered_as(bytes_schema_id)
    check_schema_ids(status_stat, bytes_stat)
    messages = encode_messages(
        _read_stored_records(spark, data_dir, status_stat, bytes_stat)
    )
    target = output_folder(spark, output, "avro-export") / "messages"
    exported = save(messages.select("topic", "msg_key", "payload"), target, ["topic"])
    return exported.select("topic", "msg_key", F.hex("payload").alias("payload_hex"))


def avro_import(
    spark: SparkSession,
    data_dir: str,
    status_schema_id: int = STATUS.schema_id,
    bytes_schema_id: int = BYTES.schema_id,
) -> DataFrame:
    """Decode published messages of both schemas into one typed table, flagging decode failures."""
    status_stat = STATUS.registered_as(status_schema_id)
    bytes_stat = BYTES.registered_as(bytes_schema_id)
    return decode_messages(
        read_table(spark, data_dir, "avro_messages"), status_stat, bytes_stat
    ).select(
        "record_id", "topic", "decoded", "schema_id", *RECORD_KEYS, "count", "bytes"
    )


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose key does not match the key derived from their payload.

    A keyed consumer would store these records under the wrong key.
    """
    return (
        decode_messages(read_table(spark, data_dir, "avro_messages"))
        .filter(col("decoded") & ~col("msg_key").eqNullSafe(col("record_key")))
        .select(
            "record_id", "topic", "msg_key", col("record_key").alias("expected_key")
        )
    )


def grain_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published hourly and daily totals with the next finer grain to find overcounts."""
    total = col("total")
    null_long = lit(None).cast("long")

    def build_entry(
        grain: Grain, label: Column, published: Column, summed: Column
    ) -> Column:
        return struct(
            topic_at(grain).alias("topic"),
            record_key(label).alias("record_key"),
            published.alias("published"),
            summed.alias("summed"),
        )

    entries, parent_times = [], []
    for finer, grain in pairwise(PUBLISHED_GRAINS):
        published_entry = build_entry(grain, col("stat_date"), total, null_long)
        entries.append(when(col("topic") == topic_at(grain), published_entry))
        is_child = col("topic") == topic_at(finer)
        entries.append(
            when(is_child, build_entry(grain, col("parent"), null_long, total))
        )
        parent_times.append(when(is_child, grain.clock("second")))
    return (
        current_totals(read_table(spark, data_dir, "avro_messages"))
        .withColumn("parent", coalesce(*parent_times))
        .withColumn("parent", evaluate_once(format_label(col("parent"), 0)))
        .select(inline(array(*entries)))
        .filter(col("topic").isNotNull())
        .groupBy("topic", "record_key")
        .agg(F.sum("published").alias("published"), F.sum("summed").alias("summed"))
        .withColumn("excess", zeroifnull("published") - zeroifnull("summed"))
    )


def period_usage_from_grains(
    spark: SparkSession,
    data_dir: str,
    start: datetime = DEFAULT_PERIOD_START,
    end: datetime = DEFAULT_PERIOD_END,
) -> DataFrame:
    """Sum published request and byte totals per host over the interval ``[start, end)``.

    Uses the coarsest non-overlapping buckets that are fully contained in the interval.
    """
    if start > end or any(
        to_epoch_micros(bound) % _FINEST_MICROS for bound in (start, end)
    ):
        raise ValueError(
            "a period runs forward, from one five-minute boundary to another"
        )

    def is_in_period(grain: Grain, epoch_seconds: Column) -> Column:
        return grain.start(epoch_seconds).between(
            to_epoch_seconds(start), to_epoch_seconds(end) - grain.seconds
        )

    is_selected = lit(False)
    for grain, coarser in zip_longest(PUBLISHED_GRAINS, PUBLISHED_GRAINS[1:]):
        epoch_seconds = col("second") + (LABEL_OFFSET - grain.label_offset)
        matches_grain = (col("topic") == topic_at(grain)) & (
            grain.start(epoch_seconds) == epoch_seconds
        )
        parent_in_period = (
            is_in_period(coarser, epoch_seconds) if coarser else lit(False)
        )
        is_selected |= (
            matches_grain & is_in_period(grain, epoch_seconds) & ~parent_in_period
        )

    keys = ["topic", *RECORD_KEYS]
    records = filter_valid_labels(
        decode_messages(read_table(spark, data_dir, "avro_messages"))
    )
    selected = records.filter(is_selected).select(*keys, "record_id", "count", "bytes")
    agg_exprs = {
        "requests": F.sum("count"),
        "bytes": F.sum("bytes"),
        "totals_used": count("*"),
    }
    return (
        get_latest_records(selected, keys, "record_id")
        .groupBy("hostname")
        .agg(*alias_columns(agg_exprs))
    )


def current_totals(messages: DataFrame) -> DataFrame:
    """Return the latest decodable record with a valid label for each topic, schema and key."""
    keys = ["topic", "schema_id", *RECORD_KEYS]
    records = (
        decode_messages(messages).filter("decoded").select(*keys, "record_id", "total")
    )
    return filter_valid_labels(get_latest_records(records, keys, "record_id"))


def topic_at(grain: Grain) -> Column:
    """Return the topic name for a record's statistic at ``grain``."""
    is_status = col("schema_id") == STATUS.schema_id
    return when(is_status, STATUS.topic(grain)).otherwise(BYTES.topic(grain))


def _read_stored_records(
    spark: SparkSession, data_dir: str, status_stat: Statistic, bytes_stat: Statistic
) -> DataFrame:
    sources = {
        status_stat: ("status_totals", "request_count"),
        bytes_stat: ("byte_totals", "bytes"),
    }
    return union_all(
        read_table(spark, data_dir, table).select(
            lit(statistic.topic(ONE_HOUR)).alias("topic"),
            lit(statistic.schema_id).alias("schema_id"),
            "stat_date",
            "hostname",
            statistic.httpcode(),
            col(measure).alias("total"),
        )
        for statistic, (table, measure) in sources.items()
    )
