"""Repair incorrect totals published by an earlier deployment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_if,
    inline,
    lit,
    max_by,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from logtally.functions.buckets import ONE_HOUR, PUBLISHED_GRAINS, format_label
from logtally.functions.columns import alias_columns, sum_if, union_all
from logtally.functions.times import DAY, to_epoch_seconds
from logtally.operators.avro import decode_messages, encode_messages
from logtally.operators.ordered import with_neighbours
from logtally.operators.rollup import rollup, filter_valid_labels, with_label
from logtally.operators.updates import get_latest_records
from logtally.operators.validation import valid_events
from logtally.plans.messages import topic_at
from logtally.sinks.files import save
from logtally.sources.tables import read_messages, read_table
from logtally.statistic import BYTES, RECORD_KEYS, STATUS
from logtally.storage import materialize, output_folder, staging_folder


def overcount_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write correction messages that set hourly and daily totals to their five-minute sums.

    A job that sums running totals as if they were deltas overcounts hourly totals and compounds
    the error in daily totals, while its five-minute totals stay correct. Those are the source of
    truth here, so run this only once they are complete. A bucket is skipped if it has no
    five-minute totals, or if the latest message for any of them cannot be decoded. The output is
    partitioned by ``kind`` (``overcount``, ``undercount`` or ``unpublished``) and topic.
    """
    finest_grain, *coarser_grains = PUBLISHED_GRAINS
    keys = ["topic", "schema_id", *RECORD_KEYS]
    total = col("total")
    published = col("published")
    records = _decode_with_key_fallback(read_table(spark, data_dir, "avro_messages"))
    totals = materialize(
        filter_valid_labels(get_latest_records(records, keys, "record_id"))
    )
    parent_buckets = (
        struct(topic_at(grain).alias("topic"), grain.clock("second").alias("clock"))
        for grain in coarser_grains
    )
    is_finest = col("topic") == topic_at(finest_grain)
    child_totals = (
        totals.filter(is_finest)
        .select(
            inline(array(*parent_buckets)), "schema_id", "hostname", "httpcode", total
        )
        .withColumns(
            {"stat_date": format_label(col("clock"), 0), "in_doubt": total.isNull()}
        )
    )
    agg_exprs = alias_columns({"published": F.sum(published), "total": F.sum(total)})
    mismatches = (
        union_all(
            [
                child_totals,
                totals.filter(~is_finest).select(*keys, total.alias("published")),
            ]
        )
        .groupBy(*keys)
        .agg(*agg_exprs, bool_or("in_doubt").alias("in_doubt"))
        .filter(~col("in_doubt") & ~total.eqNullSafe(published))
    )
    kind = when(published > total, "overcount").when(published < total, "undercount")
    corrections = encode_messages(mismatches).select(
        "topic",
        "msg_key",
        "payload",
        published,
        total.alias("corrected"),
        kind.otherwise("unpublished").alias("kind"),
    )
    target = output_folder(spark, output, "corrections") / "messages"
    return save(corrections, target, ["kind", "topic"]).drop("payload")


def restate_hourly_bytes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Recompute published hourly byte totals from the raw logs and correct any mismatches.

    ``first_day`` and ``last_day`` give the inclusive UTC date range with complete logs. Both are
    required, since late-arriving messages would otherwise overwrite the totals of other days.
    Writes the corrections as Avro ``messages`` and returns the ``audit`` table of old and new
    values.
    """
    if first_day is None or last_day is None or first_day > last_day:
        raise ValueError("give the first_day and last_day that the retained logs cover")
    keys = ["stat_date", "hostname"]
    byte_count = col("bytes")
    published = col("published")
    in_date_range = col("second").between(
        to_epoch_seconds(first_day), to_epoch_seconds(last_day) + DAY - 1
    )
    events = valid_events(read_messages(spark, data_dir)).filter(in_date_range)
    recomputed = rollup(events, ONE_HOUR, ["hostname"], recount=F.sum(byte_count))
    updates = filter_valid_labels(read_table(spark, data_dir, "byte_updates")).filter(
        in_date_range
    )
    action = (
        when(published.isNull(), "added")
        .when(col("recount").isNull(), "cleared")
        .otherwise(when(byte_count > published, "raised").otherwise("lowered"))
    )
    changes = (
        union_all([with_label(recomputed, ONE_HOUR), updates])
        .groupBy(*keys)
        .agg(
            max_by(byte_count, "update_id").alias("published"),
            F.sum("recount").alias("recount"),
        )
        .withColumn("bytes", zeroifnull("recount"))
        .filter(~byte_count.eqNullSafe(published))
        .select(*keys, published, byte_count, action.alias("action"))
    )
    target = output_folder(spark, output, "restatement") / f"{first_day}-to-{last_day}"
    with staging_folder(target) as staging:
        audit = save(changes, staging / "audit")
        record_columns = {
            "total": byte_count,
            "httpcode": BYTES.httpcode(),
            "schema_id": lit(BYTES.schema_id),
        }
        messages = encode_messages(audit.withColumns(record_columns)).select(
            lit(BYTES.topic(ONE_HOUR)).alias("topic"), "msg_key", "payload"
        )
        save(messages, staging / "messages", ["topic"])
        staging.publish_as(target)
    return spark.read.parquet((target / "audit").path)


def byte_restatement_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Restate the hourly byte totals for the week starting 5 March 2025."""
    return restate_hourly_bytes(
        spark, data_dir, output, date(2025, 3, 5), date(2025, 3, 11)
    )


def state_loss_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect counter resets caused by job state loss and compute the corrected request counts.

    A decrease is treated as a reset to zero, and ``lost`` sums the counts just before each reset.
    """
    updates = (
        read_table(spark, data_dir, "status_updates").drop("flushed_at").distinct()
    )
    previous_count = col("previous.request_count")
    is_reset = col("request_count") < previous_count
    return (
        with_neighbours(updates, RECORD_KEYS, ["update_id"])
        .groupBy(*RECORD_KEYS)
        .agg(
            count_if(is_reset).alias("resets"),
            max_by("request_count", "update_id").alias("published"),
            sum_if(is_reset, previous_count).alias("lost"),
        )
        .filter(col("resets") > 0)
        .withColumn("repaired", col("published") + col("lost"))
    )


def _decode_with_key_fallback(messages: DataFrame) -> DataFrame:
    """Decode messages, using the parsed key and a null total for undecodable five-minute ones."""
    status_topic, bytes_topic = (
        stat.topic(PUBLISHED_GRAINS[0]) for stat in (STATUS, BYTES)
    )
    is_status = col("topic") == status_topic
    key = when(is_status, col("msg_key")).otherwise(concat("msg_key", lit("_")))
    label, host, code = (
        regexp_extract(key, r"(?s)^(\d{12})_(.*)_(.*)", n) for n in (1, 2, 3)
    )
    key_fields = {
        "schema_id": when(is_status, STATUS.schema_id).otherwise(BYTES.schema_id),
        "stat_date": label,
        "hostname": host,
        "httpcode": code.try_cast("int"),
    }
    is_decoded = col("decoded")
    fields = {
        name: when(is_decoded, col(name)).otherwise(fallback)
        for name, fallback in key_fields.items()
    }
    is_finest = col("topic").isin(status_topic, bytes_topic)
    records = decode_messages(messages).filter(is_decoded | is_finest)
    return records.select("topic", *alias_columns(fields), "record_id", "total")
