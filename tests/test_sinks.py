"""Tests that sink writes are atomic and non-destructive."""

from __future__ import annotations

from datetime import date
from unittest.mock import Mock

import pytest

from logtally.sinks.batch_log import BatchLog, UpsertTable
from logtally.sinks.day_table import DayTable, collect_distinct_days, with_day
from logtally.sinks.files import save
from logtally.storage import SHARED_FOLDER_SETTING, materialize, shared_root
from tests.support import assert_same_rows, crash_at_publish

FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)


def create_daily_totals_df(spark, *rows):
    return spark.createDataFrame(rows, "grain string, total long, day date")


def test_existing_table_is_not_overwritten(spark, folder):
    table = save(spark.range(2), folder)
    with pytest.raises(FileExistsError):
        save(spark.range(5), folder)
    assert table.count() == 2


def test_failed_write_leaves_no_partial_output(spark, folder):
    with crash_at_publish(1, after=False):
        save(spark.range(2), folder / "table")
    assert folder.names("") == []


def test_replayed_batch_is_ignored(spark, folder):
    log = BatchLog(folder, "id long")
    assert log.read().isEmpty()
    for batch_id, size in ((0, 1), (1, 2), (1, 5)):
        log.append(spark.range(size), batch_id)
    assert_same_rows(log.read(), [(0, 0), (0, 1), (1, 1)])


def test_compaction_preserves_upsert_table_snapshots(spark, folder):
    table = UpsertTable(folder, "key string, total long, withdrawn boolean", ["key"])
    batches = (
        [("a", 1, False), ("b", 2, False), ("c", 3, False)],
        [("a", None, False), ("b", None, True)],
        [("c", 0, False)],
    )
    for batch_id, rows in enumerate(batches):
        table.append(spark.createDataFrame(rows, table.schema), batch_id)
        if batch_id == 1:
            table.compact()

    assert_same_rows(table.current(through=0), [("a", 1), ("b", 2), ("c", 3)])
    assert_same_rows(table.current(through=1), [("a", None), ("c", 3)])
    assert_same_rows(table.current(), [("a", None), ("c", 0)])
    assert table.superseded() == [table.batch(0).path]
    assert not any("batch_id=0" in path for path in table.current().inputFiles())


def test_replace_days_overwrites_entire_day_and_preserves_other_days(spark, folder):
    def open_table():
        return DayTable(folder, "grain string, total long", outer=["grain"])

    unchanged_rows = [("1d", 3, SECOND), ("1d", 4, None)]
    open_table().replace_days(
        create_daily_totals_df(
            spark, ("1h", 1, FIRST), ("1d", 2, FIRST), *unchanged_rows
        ),
        position=1,
    )
    open_table().replace_days(create_daily_totals_df(spark, ("1d", 9, FIRST)))

    assert_same_rows(open_table().read(), [("1d", 9, FIRST), *unchanged_rows])
    assert_same_rows(open_table().read({"2025-03-02"}), unchanged_rows[:1])
    assert open_table().notes == {"position": 1}
    assert len(open_table().superseded()) == 2


def test_direct_parquet_read_of_day_table_fails_instead_of_returning_duplicates(
    spark, folder
):
    table = DayTable(folder, "grain string, total long")
    for _ in range(2):
        table.replace_days(create_daily_totals_df(spark, ("1d", 1, FIRST)))
    for reader in (spark.read, spark.read.schema("total long")):
        with pytest.raises(Exception, match="READ-WITH-DayTable"):
            reader.parquet(folder.path).collect()


def test_stale_writer_is_rejected(spark, folder):
    writer, stale_writer = (
        DayTable(folder, "grain string, total long") for _ in range(2)
    )
    writer.replace_days(create_daily_totals_df(spark, ("1d", 1, FIRST)))
    with pytest.raises(FileExistsError):
        stale_writer.replace_days(create_daily_totals_df(spark, ("1d", 2, FIRST)))
    assert_same_rows(writer.read(), [("1d", 1, FIRST)])


def test_day_table_round_trips_extreme_timestamps(spark, folder):
    seconds = [(-62167219201,), (-62135596801,), (-12219292801,), (253402300800,)]
    df = with_day(spark.createDataFrame(seconds, "second long"))
    table = DayTable(folder, "second long")
    table.replace_days(df)
    assert_same_rows(table.read(collect_distinct_days(df)).select("second"), seconds)


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files)


def test_cluster_requires_configured_shared_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_root(mock_spark)
