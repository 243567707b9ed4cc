"""Helpers for Python workers: size-bounded Arrow batches, broadcast models and memoisation."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_ITEMS = 2**20
MEMO_ENTRIES = 1_300_000
MAX_CACHE_KEY_LENGTH = 40

# Fixed per-row overhead, so that a batch of empty rows is also bounded in size.
_ROW_ITEMS = 64

Model = TypeVar("Model")


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_ITEMS`` bytes or list elements of ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        slice_ids = (
            np.cumsum(length_fn(values).to_numpy(), dtype=np.int64) // SLICE_ITEMS
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, stop - start)


def iter_rows(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[dict]:
    """Iterate over the rows of ``batches`` as dicts, converting one slice at a time."""
    return (
        row for batch in slice_batches(batches, column) for row in batch.to_pylist()
    )


def batch_rows(
    rows: Iterable[dict], schema: pa.Schema, column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of about ``SLICE_ITEMS`` items of ``column``."""
    buffer, n_items = [], 0
    for row in rows:
        buffer.append(row)
        n_items += len(row[column]) + _ROW_ITEMS
        if n_items >= SLICE_ITEMS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_items = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array from ``arrays`` without creating a Python object per element."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)


def share(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a fixed-size model. A worker loads it once and reuses its caches across tasks."""
    return spark.sparkContext.broadcast(_PortableModel(model))


class _PortableModel:
    """A wrapper that unpickles as its model, even where the model's class cannot be imported."""

    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)


class BoundedCache(dict):
    """Memoises ``compute(key)`` as ``cache[key]``. Stores only short keys and clears when full."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, key: Sized) -> object:
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value
