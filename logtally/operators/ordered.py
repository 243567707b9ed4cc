"""Ordered window operations on skewed groups that may be too large for one task.

A window sends an entire group to a single task. These operators use a small sample of rows as
range boundaries, which split large groups into ordered blocks and leave almost all small groups
unsplit. One window runs within each block, and a second runs over one summary row per block to
propagate results across boundaries. The result equals that of a single window for any boundaries.

Keys must be non-null; with no keys, the whole table is one group. The order columns must be
non-null integers that together uniquely identify a row within its group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logtally.functions.columns import search_sorted, alias_columns
from logtally.storage import materialize

BLOCK_ROWS = 50_000

# Beyond this many boundaries, blocks grow instead. This also limits the number of block summaries.
MAX_BOUNDARIES = 32_768

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    rows_per_block: int = BLOCK_ROWS,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, and its ``previous`` and ``following`` row.

    The adjacent rows are structs of the non-key columns, or null at the start or end of a group.
    """
    row_struct = struct(
        *order_cols, *(name for name in df.columns if name not in (*keys, *order_cols))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_cols)
    summary_window = Window.partitionBy(*keys).orderBy("_block")
    block_aggregates = {
        "_rows_before": F.sum(count("*")).over(
            summary_window.rowsBetween(*_PRECEDING_ROWS)
        ),
        "_before": lag(F.max(row_struct)).over(summary_window),
        "_after": lead(F.min(row_struct)).over(summary_window),
    }
    return _assign_blocks(
        df, keys, order_cols, rows_per_block, block_aggregates
    ).select(
        *df.columns,
        (zeroifnull("_rows_before") + row_number().over(block_window)).alias(
            "position"
        ),
        coalesce(lag(row_struct).over(block_window), "_before").alias("previous"),
        coalesce(lead(row_struct).over(block_window), "_after").alias("following"),
    )


def with_next_match(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    condition: Column,
    rows_per_block: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``next_match``: the next row in the group that satisfies ``condition``.

    This is a forward as-of self-join. ``next_match`` is a struct of the order columns, or null if
    no later row matches.
    """
    first_match = F.min(when(condition, struct(*order_cols)))
    block_window = Window.partitionBy(*keys, "_block").orderBy(*map(desc, order_cols))
    summary_window = Window.partitionBy(*keys).orderBy(desc("_block"))
    block_aggregates = {
        "_after": F.min(first_match).over(summary_window.rowsBetween(*_PRECEDING_ROWS))
    }
    next_match = coalesce(
        first_match.over(block_window.rowsBetween(*_PRECEDING_ROWS)), "_after"
    )
    blocked_df = _assign_blocks(df, keys, order_cols, rows_per_block, block_aggregates)
    return blocked_df.select(*df.columns, next_match.alias("next_match"))


def _assign_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    rows_per_block: int,
    block_aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add ``_block`` and the ``block_aggregates`` columns; all are null for unsplit groups."""
    group_hash = xxhash64(struct(*keys))
    sort_key = array(group_hash, *(col(name).cast("long") for name in order_cols))
    boundaries = _sample_boundaries(df, sort_key, rows_per_block)
    block_id = lit(None).cast("int")
    if boundaries:
        df = materialize(df)
        is_split = group_hash.isin(sorted({boundary[0] for boundary in boundaries}))
        block_id = when(is_split, search_sorted(sort_key, boundaries, "array<long>"))
    blocked_df = df.withColumn("_block", block_id)
    block_groups = blocked_df.filter(col("_block").isNotNull()).groupBy(*keys, "_block")
    return blocked_df.join(
        block_groups.agg(*alias_columns(block_aggregates)), [*keys, "_block"], "left"
    )


def _sample_boundaries(
    df: DataFrame, sort_key: Column, rows_per_block: int
) -> list[list[int]]:
    """Sample about one sort key per ``rows_per_block`` rows, skipping groups sampled only once."""
    sample_hash = xxhash64("place")
    sampled_df = df.select(sort_key.alias("place")).filter(
        sample_hash % rows_per_block == 0
    )
    sort_keys = sorted(
        row.place
        for row in sampled_df.distinct()
        .orderBy(sample_hash)
        .limit(MAX_BOUNDARIES)
        .collect()
    )
    samples_per_group = Counter(group_hash for group_hash, *_ in sort_keys)
    return [sort_key for sort_key in sort_keys if samples_per_group[sort_key[0]] > 1]
