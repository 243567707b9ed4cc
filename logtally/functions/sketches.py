"""Mergeable HyperLogLog sketches for approximate distinct counts of client IP addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# 2**14 registers give a 0.8% standard error and use at most 16 KiB, far less at low cardinality.
REGISTER_BITS = 14


def client_sketch() -> Column:
    """Aggregate the ``ip`` column into an HLL sketch."""
    return hll_sketch_agg("ip", REGISTER_BITS)


def estimate_distinct_clients(sketch: Column | str) -> Column:
    """Merge a group's HLL sketches and estimate the number of distinct clients."""
    return hll_sketch_estimate(hll_union_agg(sketch))
