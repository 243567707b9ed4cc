"""Top-N rankings and exact percentiles that stay distributed when group sizes are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    grouping,
    row_number,
    struct,
    when,
)

from logtally.functions.columns import floor_div, alias_columns
from logtally.storage import materialize

PERCENTILE_BIN_WIDTH = 65536


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based ``rank``.

    Spark pushes the rank limit down to each map task (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so only candidate rows are shuffled.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= top_n)


def top_with_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    top_n: int,
    **aggregates: Column,
) -> DataFrame:
    """Return each group's ``top_n`` items by the first aggregate, breaking ties by ascending item.

    Adds ``rank`` and the struct ``whole``, which holds the same aggregates over the entire group.
    The group totals are ranked as an extra first row, which avoids a second scan and a join.
    """
    totals = df.groupingSets(
        [[*group_cols, item_col], group_cols], *group_cols, item_col
    ).agg((grouping(item_col) == 1).alias("is_whole"), *alias_columns(aggregates))
    order_cols = [desc("is_whole"), desc(next(iter(aggregates))), item_col]
    group_totals = first(struct(*aggregates)).over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return (
        top_per_group(totals, group_cols, order_cols, top_n + 1)
        .withColumn("whole", group_totals)
        .filter(~col("is_whole"))
        .select(
            *group_cols, (col("rank") - 1).alias("rank"), item_col, *aggregates, "whole"
        )
    )


def rank_selected_items(
    selected_items: DataFrame,
    df: DataFrame,
    group_col: str,
    item_col: str,
    measure_col: str,
) -> DataFrame:
    """Compute the ``rank`` in ``df`` of a few ``selected_items`` per group, by descending measure.

    A rank is one plus the number of higher-ranked rows, so a distributed count avoids sorting any
    group. Ties are broken by ascending item. Selected items missing from ``df`` are omitted.
    """
    sort_key = struct((-col(measure_col)).alias("behind"), item_col)
    selected_sort_keys = (
        df.join(selected_items, [group_col, item_col], "left_semi")
        .groupBy(group_col)
        .agg(collect_list(sort_key).alias("marks"))
    )
    return (
        df.join(selected_sort_keys, group_col)
        .select(group_col, sort_key.alias("standing"), explode("marks").alias("mark"))
        .groupBy(group_col, col("mark")[item_col].alias(item_col))
        .agg(count_if(col("standing") <= col("mark")).cast("int").alias("rank"))
    )


def exact_percentiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    **extra_aggregates: Column,
) -> DataFrame:
    """Compute nearest-rank percentiles of the integer ``value_col`` per non-null ``key_col``.

    Rows are reduced to a histogram, whose cumulative count is computed within bins of adjacent
    values and then across bins, so no task sorts a whole group. ``extra_aggregates`` are evaluated
    on the histogram: ``value_col`` and its ``frequency``.
    """
    histogram = materialize(
        df.groupBy(key_col, value_col)
        .agg(count("*").alias("frequency"))
        .withColumn("bin", floor_div(col(value_col), PERCENTILE_BIN_WIDTH))
    )
    group_window = Window.partitionBy(key_col)
    bin_offsets = (
        histogram.groupBy(key_col, "bin")
        .agg(F.sum("frequency").alias("size"))
        .select(
            key_col,
            "bin",
            (F.sum("size").over(group_window.orderBy("bin")) - col("size")).alias(
                "below"
            ),
            F.sum("size").over(group_window).alias("all"),
        )
    )
    bin_window = Window.partitionBy(key_col, "bin").orderBy(value_col)
    cumulative_counts = histogram.join(bin_offsets, [key_col, "bin"]).withColumn(
        "reached", col("below") + F.sum("frequency").over(bin_window)
    )
    percentile_exprs = {
        name: F.min(
            when(col("reached") * 100 >= col("all") * percentile, col(value_col))
        )
        for name, percentile in percentiles.items()
    }
    return cumulative_counts.groupBy(key_col).agg(
        *alias_columns(percentile_exprs | extra_aggregates)
    )
