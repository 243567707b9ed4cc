"""Route each record to one of several outputs in a single pass.

Parsing costs more than all downstream steps, so filtering the input once per output would take
several times as long. These operators instead return one DataFrame with the columns of all
outputs. ``route`` identifies each row's output, and the columns of the other outputs are null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from logtally.functions.buckets import Grain
from logtally.functions.columns import alias_columns
from logtally.operators.validation import (
    MESSAGE_COLUMNS,
    branch,
    is_valid,
    reject_columns,
)


def split_by_validity(
    validated_df: DataFrame,
    valid_cols: Mapping[str, Column],
    rejected_cols: Mapping[str, Column],
    shared: Sequence[str] = (),
) -> DataFrame:
    """Route records by validation result, populating either ``valid_cols`` or ``rejected_cols``."""
    return validated_df.select(
        branch().alias("route"),
        *shared,
        *_null_unless(is_valid(), valid_cols),
        *_null_unless(~is_valid(), rejected_cols),
    )


def aggregate_or_pass_through(
    df: DataFrame,
    route: Column,
    should_aggregate: Column,
    keys: Mapping[str, Column],
    passthrough_cols: Mapping[str, Column],
    **aggregates: Column,
) -> DataFrame:
    """Aggregate rows matching ``should_aggregate`` by ``keys``, and pass the others through.

    Aggregated rows have ``count``, ``bytes`` and the ``aggregates``. Pass-through rows keep
    ``passthrough_cols`` and are deduplicated, with their number of occurrences in ``copies``
    (always 1 when rows have an ID).
    """
    passthrough_struct = when(
        ~should_aggregate, struct(*alias_columns(passthrough_cols))
    ).alias("kept")
    grouped_df = df.groupBy(
        route.alias("route"), *_null_unless(should_aggregate, keys), passthrough_struct
    ).agg(
        count("*").alias("rows"),
        F.sum(when(should_aggregate, col("bytes"))).alias("bytes"),
        *alias_columns(aggregates),
    )
    is_aggregated = col("kept").isNull()
    return grouped_df.select(
        "route",
        *keys,
        when(is_aggregated, col("rows")).alias("count"),
        "bytes",
        *aggregates,
        "kept.*",
        when(~is_aggregated, col("rows")).alias("copies"),
    )


def deltas_and_rejects(
    validated_df: DataFrame, grain: Grain, dimensions: Sequence[str]
) -> DataFrame:
    """Aggregate valid messages per bucket and ``dimensions``; keep rejects with their reason."""
    keys = {"second": grain.start("second"), **{name: col(name) for name in dimensions}}
    return aggregate_or_pass_through(
        validated_df, branch(), is_valid(), keys, reject_columns(MESSAGE_COLUMNS)
    )


def _null_unless(condition: Column, columns: Mapping[str, Column]) -> list[Column]:
    return [when(condition, column).alias(name) for name, column in columns.items()]
