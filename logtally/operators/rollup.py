"""Aggregate rows into time buckets.

The ``second`` column holds each row's time in epoch seconds. A rollup writes the bucket start to
the same column, so its result can be rolled up again. Rows are aggregated map-side and shuffled by
both bucket and dimensions, which spreads even the busiest host across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from logtally.functions.buckets import (
    Grain,
    format_label,
    parse_label_digits,
    label_to_epoch_seconds,
)
from logtally.functions.columns import (
    ProjectionSteps,
    alias_columns,
    evaluate_once,
    apply_projections,
)


@dataclass(frozen=True)
class Metric:
    """A user-defined metric: an integer ``measure`` to sum and an optional extra ``dimension``."""

    name: str
    measure: Column
    dimension: Column | None = None


def rollup(
    df: DataFrame,
    grain: Grain,
    dimensions: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Compute the named ``aggregates`` per bucket and ``dimensions``. Empty buckets are omitted."""
    return df.groupBy(grain.start("second").alias("second"), *dimensions).agg(
        *alias_columns(aggregates)
    )


def rollup_grains(
    df: DataFrame,
    grains: Sequence[Grain],
    dimensions: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Compute sums or counts at several ``grains``, identified by the ``grain`` column.

    The finest grain must come first. It is computed from ``df``, and the others are summed from it.
    """
    finest_grain, *_ = _validate_grains(grains)
    return with_coarser_grains(
        rollup(df, finest_grain, dimensions, **aggregates), grains, dimensions
    )


def with_coarser_grains(
    base_df: DataFrame, grains: Sequence[Grain], dimensions: Sequence[str]
) -> DataFrame:
    """Union ``base_df``, a rollup at the first of ``grains``, with its sums at the other grains."""
    finest_grain, *coarser_grains = _validate_grains(grains)
    totals = base_df.select(lit(finest_grain.name).alias("grain"), "*")
    if not coarser_grains:
        return totals
    sum_exprs = (
        F.sum(name).alias(name)
        for name in base_df.columns
        if name not in ("second", *dimensions)
    )
    return totals.unionByName(
        explode_grains(base_df, coarser_grains)
        .groupBy("grain", "second", *dimensions)
        .agg(*sum_exprs)
    )


def rollup_metrics(df: DataFrame, grain: Grain, metrics: Sequence[Metric]) -> DataFrame:
    """Compute each metric's ``total`` per bucket, host and dimension in a single pass.

    ``dimension`` is an empty string for metrics that have none.
    """
    if not metrics or len({metric.name for metric in metrics}) < len(metrics):
        raise ValueError("give one or more metrics with distinct names")

    def to_struct(metric: Metric) -> Column:
        dimension = (
            lit("") if metric.dimension is None else metric.dimension.cast("string")
        )
        return struct(
            lit(metric.name).alias("metric"),
            dimension.alias("dimension"),
            metric.measure.cast("long").alias("amount"),
        )

    metric_values = df.select(
        "second", "hostname", inline(array(*map(to_struct, metrics)))
    )
    totals = rollup(
        metric_values, grain, ["metric", "hostname", "dimension"], total=F.sum("amount")
    )
    return totals.select("metric", "second", "hostname", "dimension", "total")


def explode_grains(df: DataFrame, grains: Sequence[Grain]) -> DataFrame:
    """Emit each row once per grain, adding ``grain`` and setting ``second`` to the bucket start."""
    buckets = (
        struct(lit(grain.name).alias("grain"), grain.start("second").alias("second"))
        for grain in grains
    )
    other_cols = [name for name in df.columns if name != "second"]
    return df.select(inline(array(*buckets)), *other_cols)


def with_label(totals: DataFrame, *grains: Grain) -> DataFrame:
    """Replace ``second`` with its ``stat_date`` label. Multiple grains need a ``grain`` column."""
    label = _bucket_label(grains)
    return totals.select(
        *(label if name == "second" else name for name in totals.columns)
    )


def with_second(df: DataFrame) -> DataFrame:
    """Add ``second``: ``stat_date`` parsed to epoch seconds, or null if the label is invalid."""
    return apply_projections(df, _label_parsing_steps())


def filter_valid_labels(df: DataFrame) -> DataFrame:
    """Return the rows with a valid ``stat_date``, adding the parsed time as ``second``."""
    return with_second(df).filter(col("second").isNotNull())


def filter_invalid_labels(df: DataFrame) -> DataFrame:
    """Return the rows that ``filter_valid_labels`` drops, unchanged."""
    return with_second(df).filter(col("second").isNull()).drop("second")


def _validate_grains(grains: Sequence[Grain]) -> Sequence[Grain]:
    """Check that every grain can be rolled up from the first, and return ``grains``."""
    for grain in grains[1:]:
        if not grain.is_made_of(grains[0]):
            raise ValueError(
                f"{grain.name} buckets are not made of whole {grains[0].name} buckets"
            )
    return grains


@cache
def _bucket_label(grains: tuple[Grain, ...]) -> Column:
    offset = lit(grains[0].label_offset)
    for grain in grains[1:]:
        if grain.label_offset != grains[0].label_offset:
            offset = when(col("grain") == grain.name, grain.label_offset).otherwise(
                offset
            )
    return format_label(col("second"), offset).alias("stat_date")


@cache
def _label_parsing_steps() -> ProjectionSteps:
    return (
        {"second": evaluate_once(parse_label_digits(col("stat_date")))},
        {"second": evaluate_once(label_to_epoch_seconds(col("second")))},
    )
