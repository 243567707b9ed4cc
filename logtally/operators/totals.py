"""Aggregate a statistic directly from raw log messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from logtally.functions.buckets import Grain
from logtally.operators.rollup import rollup_grains, with_label
from logtally.operators.validation import valid_events
from logtally.statistic import Statistic


def message_totals(
    messages: DataFrame, statistic: Statistic, *grains: Grain
) -> DataFrame:
    """Aggregate ``statistic`` over valid ``messages``, with a ``grain`` column for multiple grains.

    With a single grain, ``messages`` may be a streaming DataFrame.
    """
    events = valid_events(messages).withColumn("count", lit(1))
    aggregates = {statistic.measure: F.sum(statistic.measure)}
    totals = with_label(
        rollup_grains(events, grains, statistic.dimensions, **aggregates), *grains
    )
    return totals if len(grains) > 1 else totals.drop("grain")
