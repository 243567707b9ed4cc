"""Deduplicate changelogs of running totals by keeping the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, xxhash64

from logtally.functions.columns import alias_columns


def get_latest_records(
    updates: DataFrame, keys: Sequence[str], version_col: str, **aggregates: Column
) -> DataFrame:
    """Return each key's latest row by ``version_col``, plus ``aggregates`` over all its rows.

    An aggregate replaces any column of the same name. Rows with the same key and version must be
    exact duplicates. Uses an aggregation rather than a window function, so updates to a hot key
    are partially aggregated before the shuffle.
    """
    latest_values = {
        name: max_by(name, version_col) for name in updates.columns if name not in keys
    }
    columns = dict.fromkeys([*updates.columns, *aggregates])
    # String columns force a sort-based aggregation, which is fast only if the first eight bytes of
    # the sort keys differ.
    key_hash = xxhash64(*keys).alias("_key_hash")
    return (
        updates.groupBy(key_hash, *keys)
        .agg(*alias_columns(latest_values | aggregates))
        .select(*columns)
    )
