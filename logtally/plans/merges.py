"""Incrementally update stored totals from running totals, deltas or newly arrived logs.

Each merge is atomic and overwrites only the affected day partitions. Merges are idempotent:
rerunning one after a success or a failure produces the same table.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, timestamp_micros, unix_micros, when

from logtally.functions.buckets import ONE_HOUR, UTC_DAY
from logtally.functions.columns import union_all
from logtally.functions.times import to_epoch_micros
from logtally.operators.rollup import rollup, rollup_grains, with_label, with_second
from logtally.operators.updates import get_latest_records
from logtally.operators.validation import distinct_requests
from logtally.sinks.batch_log import BatchLog, append_routed
from logtally.sinks.day_table import DayTable, collect_distinct_days, with_day
from logtally.sinks.quarantine import quarantine_invalid_labels
from logtally.sources.tables import SCHEMAS, read_table
from logtally.statistic import RECORD_KEYS, STATUS
from logtally.storage import Folder, materialize, output_folder

DEFAULT_FIRST_LOAD_END = datetime(2025, 2, 27, 4, 30, tzinfo=UTC)

_MIN_VERSION = -(2**63)


class HourlyBytes:
    """Hourly byte totals under ``folder``, keeping the latest running total for each key."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        schema = f"{SCHEMAS['byte_totals']}, update_id long, seeded boolean"
        self.table = DayTable(folder / "totals", schema)

    def seed(self, totals: DataFrame) -> None:
        """Initialize the table from ``totals``, including invalid labels, if it does not exist."""
        if self.table.is_new:
            seed_metadata = {"update_id": lit(_MIN_VERSION), "seeded": lit(True)}
            self.table.replace_days(
                with_day(with_second(totals)).withColumns(seed_metadata)
            )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert running totals, using the stored ``update_id`` to ignore stale updates."""
        keys = ["day", "stat_date", "hostname"]
        incoming = with_day(quarantine_invalid_labels(updates, self.folder)).select(
            *keys, "bytes", "update_id", lit(False).alias("seeded")
        )
        combined = self.table.read(collect_distinct_days(incoming)).unionByName(
            incoming
        )
        self.table.replace_days(
            get_latest_records(combined, keys, "update_id", seeded=bool_or("seeded"))
        )

    def read(self) -> DataFrame:
        """Return the totals with each row's merge action."""
        action = _merge_action(col("seeded"), col("update_id") != _MIN_VERSION)
        return self.table.read().select("stat_date", "hostname", "bytes", action)


class HourlyCounts:
    """Hourly request counts under ``folder``, with each delta applied exactly once.

    New deltas are appended to a write-ahead journal, which is also used to deduplicate by ID. The
    table checkpoints the last applied batch, so the next load completes a partially failed one.
    """

    def __init__(self, folder: Folder) -> None:
        delta_schema = SCHEMAS["status_deltas"]
        self.table = DayTable(
            folder / "totals", f"{SCHEMAS['status_totals']}, added long"
        )
        self.journal = BatchLog(folder / "journal", f"{delta_schema}, second long")
        self.quarantine = BatchLog(folder / "quarantine", delta_schema)

    def seed(self, totals: DataFrame) -> None:
        """Initialize the table from ``totals``, including invalid labels, if it does not exist."""
        if self.table.is_new:
            seed_rows = with_day(with_second(totals)).withColumn(
                "added", lit(0).cast("long")
            )
            self.table.replace_days(seed_rows)

    def add(self, deltas: DataFrame) -> None:
        """Apply the deltas not seen in an earlier load. IDs must be unique within a load."""
        self._journal_unseen(deltas)
        self._apply_journal()

    def read(self) -> DataFrame:
        """Return the counts, with the sum of the applied deltas in ``added``."""
        count = col("request_count").alias("count")
        return self.table.read().select(*RECORD_KEYS, count, "added")

    def _journal_unseen(self, deltas: DataFrame) -> None:
        sinks = {"journal": self.journal, "quarantine": self.quarantine}
        batch_id = max(sink.next_batch_id() for sink in sinks.values())
        if batch_id > 0:
            # Filter on this load's ID range so the scan can skip the rest of the journal.
            min_id, max_id = deltas.agg(F.min("delta_id"), F.max("delta_id")).first()
            seen_ids = union_all(
                sink.read().select("delta_id") for sink in sinks.values()
            )
            seen_ids_in_range = seen_ids.filter(col("delta_id").between(min_id, max_id))
            deltas = deltas.join(seen_ids_in_range, "delta_id", "left_anti")
        route = when(col("second").isNull(), "quarantine").otherwise("journal")
        append_routed(with_second(deltas).withColumn("route", route), batch_id, sinks)

    def _apply_journal(self) -> None:
        checkpoint = self.table.notes.get("applied_through", -1)
        pending_ids = [
            batch_id for batch_id in self.journal.batch_ids() if batch_id > checkpoint
        ]
        if not pending_ids:
            return
        deltas = with_day(self.journal.read(pending_ids))
        hourly_deltas = rollup(
            deltas, ONE_HOUR, ["day", *STATUS.dimensions], added=F.sum("request_count")
        )
        merged = (
            with_label(hourly_deltas, ONE_HOUR)
            .withColumn("request_count", col("added"))
            .unionByName(self.table.read(collect_distinct_days(deltas)))
            .groupBy("day", *RECORD_KEYS)
            .agg(
                F.sum("request_count").alias("request_count"),
                F.sum("added").alias("added"),
            )
        )
        self.table.replace_days(merged, applied_through=pending_ids[-1])


class TrafficTotals:
    """Hourly and daily requests and bytes per host under ``folder``, refreshed incrementally."""

    _GRAINS = (ONE_HOUR, UTC_DAY)
    _KEYS = ("grain", "stat_date", "hostname")

    def __init__(self, folder: Folder) -> None:
        self.table = DayTable(
            folder / "totals",
            "grain string, stat_date string, hostname string, requests long, bytes long, "
            "first_load int, last_load int",
        )

    def refresh(self, archive: DataFrame, until: datetime | None = None) -> None:
        """Merge the requests that arrived since the last refresh and before ``until``.

        Late-arriving requests are included regardless of event time. The archive must be complete
        up to ``until``, which defaults to just after its latest arrival time.
        """
        arrived_at = col("arrived_at")
        start_micros = self.table.notes.get("read_until_micros")
        if start_micros is not None:
            archive = archive.filter(arrived_at >= timestamp_micros(lit(start_micros)))
        if until is None:
            end_micros = archive.agg(unix_micros(F.max(arrived_at)) + 1).first()[0]
        else:
            end_micros = to_epoch_micros(until)
        if end_micros is not None and (
            start_micros is None or start_micros < end_micros
        ):
            new_rows = archive.filter(arrived_at < timestamp_micros(lit(end_micros)))
            self.table.replace_days(
                self._merged_days(new_rows), read_until_micros=end_micros
            )

    def read(self) -> DataFrame:
        """Return the totals with each row's merge action relative to the initial load."""
        action = _merge_action(col("first_load") == 0, col("last_load") > 0)
        return self.table.read().select(*self._KEYS, "requests", "bytes", action)

    def _merged_days(self, new_rows: DataFrame) -> DataFrame:
        requests = distinct_requests(new_rows, "second", "hostname", "bytes")
        buckets = rollup_grains(
            requests,
            self._GRAINS,
            ["hostname"],
            requests=F.count("*"),
            bytes=F.sum("bytes"),
        )
        load_metadata = dict.fromkeys(
            ("first_load", "last_load"), lit(self.table.version + 1)
        )
        deltas = with_label(with_day(buckets), *self._GRAINS).withColumns(load_metadata)
        if self.table.is_new:
            return deltas
        deltas = materialize(deltas)
        return (
            deltas.unionByName(self.table.read(collect_distinct_days(deltas)))
            .groupBy("day", *self._KEYS)
            .agg(
                F.sum("requests").alias("requests"),
                F.sum("bytes").alias("bytes"),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )
        )


def byte_totals_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the published running byte totals into a copy of the stored hourly table."""
    totals = HourlyBytes(output_folder(spark, output, "byte-totals"))
    totals.seed(read_table(spark, data_dir, "byte_totals"))
    totals.upsert(read_table(spark, data_dir, "byte_updates"))
    return totals.read()


def merge_status_deltas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge unprocessed request count deltas into a copy of the stored counts."""
    counts = HourlyCounts(output_folder(spark, output, "status-totals"))
    counts.seed(read_table(spark, data_dir, "status_totals"))
    counts.add(read_table(spark, data_dir, "status_deltas"))
    return counts.read()


def late_rows_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_load_end: datetime = DEFAULT_FIRST_LOAD_END,
) -> DataFrame:
    """Refresh hourly and daily traffic totals from the archive, merging late rows into past days.

    A new table is initialized with the rows that arrived before ``first_load_end``.
    """
    archive = read_table(spark, data_dir, "access_log")
    totals = TrafficTotals(output_folder(spark, output, "traffic-totals"))
    totals.refresh(archive, until=first_load_end)
    totals.refresh(archive)
    return totals.read()


def _merge_action(is_existing: Column, is_modified: Column) -> Column:
    action = (
        when(~is_modified, "kept").when(is_existing, "updated").otherwise("inserted")
    )
    return action.alias("action")
