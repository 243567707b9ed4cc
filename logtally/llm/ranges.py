"""Deterministic range partitioning with explicit boundaries that depend only on the data.

``repartitionByRange`` does not expose its boundaries and resamples them on every run. Here they can
be reused to co-partition a second table, and output is identical on any cluster. A skewed key that
exceeds one range appears as several boundaries, and its rows are salted across those ranges.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    length,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from logtally.functions.columns import floor_div, nested_literal
from logtally.llm.tables import select_text_bytes
from logtally.storage import materialize, release

# Past this limit, ranges grow in size instead of number; downstream tasks stream their rows.
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 32
RANGE_TEXT_BYTES = 2**23


@dataclass(frozen=True)
class KeyRanges:
    """Zero-indexed key ranges defined by the ascending boundaries in ``cuts``."""

    cuts: list
    key_type: str

    @classmethod
    def balanced(cls, keys: DataFrame, target_weight: int) -> KeyRanges:
        """Build ranges of about ``target_weight`` from non-null ``key``, ``salt`` and ``weight``."""
        key_type = keys.schema["key"].dataType.simpleString()
        total_weight = keys.agg(F.sum("weight")).first()[0] or 0
        n_ranges = min(MAX_RANGES, math.ceil(total_weight / target_weight))
        sample = (
            _weighted_sample(keys, total_weight, n_ranges * SAMPLES_PER_RANGE)
            if n_ranges > 1
            else []
        )
        if not sample:
            return cls([], key_type)
        cumulative_draws = np.cumsum([draws for _, draws in sample])
        boundary_indices = np.searchsorted(
            cumulative_draws, np.arange(1, n_ranges) * cumulative_draws[-1] / n_ranges
        )
        return cls([sample[i][0] for i in boundary_indices], key_type)

    def of(self, key: Column, salt: Column) -> Column:
        """Return the range id for a row's ``key`` and ``salt``."""
        first = self._count_cuts(operator.lt, key)
        last = self._count_cuts(operator.le, key)
        return (first + pmod(xxhash64(salt), last - first + 1)).cast("int")

    def between(self, low: Column, high: Column) -> Column:
        """Return the ids of all ranges that may contain a key from ``low`` to ``high``."""
        return sequence(
            self._count_cuts(operator.lt, low), self._count_cuts(operator.le, high)
        )

    def deal(self, df: DataFrame, *sort_columns: Column | str) -> DataFrame:
        """Repartition into one partition per ``range`` value, each sorted by ``sort_columns``."""
        partitioned = df.repartitionById(len(self.cuts) + 1, "range")
        return partitioned.sortWithinPartitions(*sort_columns)

    def _count_cuts(
        self, compare: Callable[[Column, Column], Column], key: Column
    ) -> Column:
        boundaries = nested_literal(self.cuts, f"array<{self.key_type}>")
        strides = [2**power for power in range(len(self.cuts).bit_length(), -1, -1)]

        def bisect_step(acc: Column, stride: Column) -> Column:
            can_advance = compare(get(boundaries, acc + stride - 1), key)
            return when(can_advance, acc + stride).otherwise(acc)

        return aggregate(nested_literal(strides, "array<int>"), lit(0), bisect_step)


def range_partition_texts(
    documents: DataFrame, range_bytes: int = RANGE_TEXT_BYTES
) -> DataFrame:
    """Return ``doc_id``, binary ``text`` and ``range``, sorted by id within and across partitions.

    Null ids sort first. Rows with duplicate ids are all kept, with ties broken by text.
    """
    texts = select_text_bytes(documents)
    key = coalesce("doc_id", lit(-(2**63)))
    salt = xxhash64("text")
    keys = materialize(
        texts.select(key, salt, length("text") + 1).toDF("key", "salt", "weight")
    )
    ranges = KeyRanges.balanced(keys, range_bytes)
    release(keys)
    return ranges.deal(
        texts.withColumn("range", ranges.of(key, salt)), "doc_id", "text"
    )


def _weighted_sample(
    keys: DataFrame, total_weight: int, sample_size: int
) -> list[tuple]:
    """Sample about ``sample_size`` keys by weight and return sorted (key, draw count) pairs."""
    step = math.ceil(total_weight / sample_size)
    draws = floor_div(col("weight") + pmod(xxhash64("key", "salt"), step), step)
    sampled_keys = (
        keys.select("key", "salt", draws.alias("draws"))
        .filter(col("draws") > 0)
        .distinct()
    )
    sample = sampled_keys.drop("salt").limit(2 * sample_size).toArrow().to_pydict()
    return sorted(zip(sample["key"], sample["draws"]))
