"""Small general-purpose column helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    explode,
    from_json,
    get,
    lit,
    pmod,
    when,
)

ProjectionSteps = Sequence[dict[str, Column]]


def apply_projections(df: DataFrame, steps: ProjectionSteps) -> DataFrame:
    """Add or replace columns in order, so each step can reference columns from earlier steps.

    Steps are not bound to a DataFrame, so large ones can be built once and cached. Columns they
    define with a leading underscore are temporary and are dropped at the end.
    """
    for step in steps:
        df = df.withColumns(step)
    temp_cols = {name for step in steps for name in step if name.startswith("_")}
    return df.drop(*temp_cols) if temp_cols else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive ``expr`` once per row. Use only as a top-level projection column.

    Catalyst inlines a plain projection into every filter that references it, but never pushes a
    filter below a generator whose output it reads. A generator also starts a new codegen
    method, which helps keep each method under the JIT compiler's size limit.
    """
    return explode(array(expr))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, avoiding the per-element JVM calls that ``lit`` makes."""
    return from_json(lit(json.dumps(value)), data_type)


def search_sorted(value: Column, sorted_values: Sequence, data_type: str) -> Column:
    """Count the ``sorted_values`` (ascending) that are at most ``value``, using binary search."""
    sorted_array = nested_literal(sorted_values, f"array<{data_type}>")
    strides = [2**power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(position: Column, stride: Column) -> Column:
        can_advance = get(sorted_array, position + stride - 1) <= value
        return when(can_advance, position + stride).otherwise(position)

    return aggregate(nested_literal(strides, "array<int>"), lit(0), advance)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(condition, value).otherwise(0))


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` toward negative infinity to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division."""
    return call_function("div", floor_to(value, divisor), lit(divisor))
