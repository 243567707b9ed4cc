"""Per-key state for what a streaming aggregation cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

Entries = list[tuple[int, ...]]


def fold_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    fold: Callable[[Entries], Entries],
    changes: Callable[[Entries, Entries], list[tuple]],
    schema: str,
) -> DataFrame:
    """A stream, in update mode, of ``keys`` and the columns ``schema``.

    A key's state is a list of entries, which are tuples of its rows' other, whole-number columns.
    ``fold`` reduces old and new entries to those worth keeping, and ``changes`` gives the rows that
    tell the state before a batch from that after it. A batch touches only the keys that it holds.
    """
    names = [name for name in rows.columns if name not in keys]
    result = StructType(
        [*rows.select(*keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()

    def update(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        before = after = list(map(tuple, state.get[0])) if state.exists else []
        for chunk in chunks:
            after = fold([*after, *zip(*(chunk[name].tolist() for name in names))])
        if after != before:
            state.update((list(map(list, after)),))
        if changed := changes(before, after):
            yield pd.DataFrame(
                [(*key, *row) for row in changed], None, result.names, dtype=object
            )

    return rows.groupBy(*keys).applyInPandasWithState(
        update,
        result,
        "entries array<array<long>>",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def keep_first_and_last_rows(
    rows: DataFrame, groups: Sequence[str], order: str
) -> DataFrame:
    """Within each Arrow batch, keep only every group's first and last row by ``order``.

    A stream may not be aggregated ahead of custom state; this thins a hot key before the shuffle.
    """

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ordered = batch.sort_values(order)
            yield ordered[
                ~(ordered.duplicated(groups) & ordered.duplicated(groups, keep="last"))
            ]

    return rows.mapInPandas(thin, rows.schema)
