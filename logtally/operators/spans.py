"""Gap-based sessionization for sessions, visits and periods of host activity.

Events are first pre-aggregated to one span per key and time slot. A slot is no wider than the
maximum gap, so its events always belong to the same session, and a key has at most one span per
slot regardless of its event count. The window function runs over those spans only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from logtally.functions.columns import floor_to, alias_columns
from logtally.functions.times import MINUTE

# Inactivity timeout after which a client's next request starts a new visit.
IDLE_SECONDS = 30 * MINUTE


def slot_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int,
    **aggregates: Column,
) -> DataFrame:
    """Compute the ``first`` and ``last`` event time and ``aggregates`` per key and ``slot``."""
    if max_gap < 1:
        raise ValueError(f"the longest pause must be positive, not {max_gap}")
    return events.groupBy(*keys, floor_to(col(time_col), max_gap).alias("slot")).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        *alias_columns(aggregates),
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: int, **aggregates: Column
) -> DataFrame:
    """Merge spans into sessions and compute ``aggregates`` over each session's spans.

    A session continues while a key's spans overlap or are at most ``max_gap`` apart.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    previous_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    session_start = when(col("first") - previous_end <= max_gap, None).otherwise(
        col("first")
    )
    return (
        spans.withColumn("run", session_start)
        .withColumn("run", F.max("run").over(window))
        .groupBy(*keys, col("run").alias("first"))
        .agg(F.max("last").alias("last"), *alias_columns(aggregates))
    )
