"""Backfill the statistics at all four grains from retained logs.

A run overwrites the day partitions from ``first_day`` to ``last_day``, including those with no
input rows, and keeps all others; either bound is optional. Because of late-arriving logs, almost
any input covers some days only partially. A run without a date range may therefore add days or
rewrite identical ones, but fails if it would change an existing day.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from logtally.functions.buckets import ALL_GRAINS, ONE_MINUTE
from logtally.functions.times import DAY, arrival_date, to_epoch_seconds, utc_midnight
from logtally.operators.rollup import rollup, with_coarser_grains, with_label
from logtally.operators.routing import deltas_and_rejects
from logtally.operators.validation import (
    REASON_SCHEMA,
    check_messages,
    check_requests,
    distinct_requests,
    is_valid,
)
from logtally.sinks.day_table import DayTable, collect_distinct_days, with_day
from logtally.sources.tables import SCHEMAS, read_messages, read_table
from logtally.statistic import BYTES, STATUS, Statistic
from logtally.storage import Folder, materialize, output_folder, release

_DEAD_LETTER_SCHEMA = f"{SCHEMAS['log_messages']}, copies long"


def status_backfill_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill request counts from raw messages into ``totals``; rejects go to ``dead_letters``."""
    date_range = _DateRange(first_day, last_day)
    folder = output_folder(spark, output, "status-backfill")
    timestamp = when(is_valid(), timestamp_seconds("second")).otherwise(
        col("arrived_at")
    )
    in_range_df = check_messages(read_messages(spark, data_dir)).filter(
        date_range.hold(timestamp)
    )
    routed = materialize(deltas_and_rejects(in_range_df, ONE_MINUTE, STATUS.dimensions))
    totals = _replace_totals(
        routed.filter(is_valid()), STATUS, folder / "totals", date_range
    )
    _replace_rejects(routed, folder / "dead_letters", _DEAD_LETTER_SCHEMA, date_range)
    release(routed)
    return totals


def bytes_backfill_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill byte totals from the typed archive into ``totals``; rejects go to ``quarantine``."""
    date_range = _DateRange(first_day, last_day)
    folder = output_folder(spark, output, "bytes-backfill")
    archive = read_table(spark, data_dir, "access_log")
    in_range_df = archive.filter(date_range.hold(col("event_time")))
    requests = distinct_requests(in_range_df, "second", "hostname", "bytes")
    minute_totals = rollup(requests, ONE_MINUTE, BYTES.dimensions, bytes=F.sum("bytes"))
    totals = _replace_totals(minute_totals, BYTES, folder / "totals", date_range)
    _replace_rejects(
        check_requests(archive),
        folder / "quarantine",
        SCHEMAS["access_log"],
        date_range,
    )
    return totals


@dataclass(frozen=True)
class _DateRange:
    """The inclusive range of UTC dates that a run covers."""

    first: date | None
    last: date | None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the first day, {self.first}, is after the last, {self.last}"
            )

    def hold(self, timestamp: Column) -> Column:
        in_range = lit(True)
        if self.first:
            in_range &= timestamp >= timestamp_seconds(
                lit(to_epoch_seconds(self.first))
            )
        if self.last:
            in_range &= timestamp < timestamp_seconds(
                lit(to_epoch_seconds(self.last) + DAY)
            )
        return in_range

    def replace_in(self, table: DayTable, df: DataFrame) -> None:
        if table.is_new:
            table.replace_days(df)
        elif self.first or self.last:
            midnight = timestamp_seconds(utc_midnight(col("day")))
            table.replace_days(
                df,
                cleared=collect_distinct_days(table.read().filter(self.hold(midnight))),
            )
        else:
            df = materialize(df)
            _check_unchanged(table, df)
            table.replace_days(df)
            release(df)


def _check_unchanged(table: DayTable, df: DataFrame) -> None:
    existing = table.read(collect_distinct_days(df))
    incoming = df.filter(
        col("day").cast("string").isin(collect_distinct_days(existing))
    ).select(*existing.columns)
    if changed := collect_distinct_days(
        existing.exceptAll(incoming).union(incoming.exceptAll(existing))
    ):
        raise ValueError(
            f"the input differs from {table.folder.path} on {', '.join(sorted(changed))}; "
            "give first_day and last_day to name the days that it holds in full"
        )


def _replace_rejects(
    validated: DataFrame, folder: Folder, schema: str, date_range: _DateRange
) -> None:
    """Overwrite rejects, partitioned by arrival date because their event time may be invalid."""
    rejected = validated.filter(~is_valid() & date_range.hold(col("arrived_at")))
    table = DayTable(folder, f"{schema}, {REASON_SCHEMA}")
    date_range.replace_in(table, rejected.withColumn("day", arrival_date()))


def _replace_totals(
    minute_totals: DataFrame,
    statistic: Statistic,
    folder: Folder,
    date_range: _DateRange,
) -> DataFrame:
    base = minute_totals.select("second", *statistic.dimensions, statistic.measure)
    buckets = with_coarser_grains(base, ALL_GRAINS, statistic.dimensions)
    totals = with_label(with_day(buckets), *ALL_GRAINS)
    table = DayTable(
        folder, totals.drop("day").schema.toNullable().toDDL(), outer=["grain"]
    )
    date_range.replace_in(table, totals)
    return table.read().drop("day")
