"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import itertools
import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from logtally.sources.folders import folder_stream
from logtally.sources.tables import SCHEMAS, table_path
from logtally.storage import Folder

EPOCH = datetime.fromtimestamp(0, UTC)
LABEL_ZONE = timezone(timedelta(hours=9))

# A synthetic log record. All tests use IP addresses and hostnames reserved for documentation.
VALID_RECORD = {
    "ip": "192.0.2.1",
    "timestamp": "2024-12-30T06:19:01Z",
    "method": "GET",
    "path": "/",
    "status": 200,
    "bytes": 100,
    "user_agent": "agent/1",
    "host": "a.example",
}

_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def payload(**overrides: object) -> str:
    """Serialize ``VALID_RECORD`` to JSON with the given field overrides."""
    return json.dumps(
        VALID_RECORD | overrides, ensure_ascii=False, separators=(",", ":")
    )


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def format_time_label(timestamp: datetime) -> str:
    return timestamp.astimezone(LABEL_ZONE).strftime("%Y%m%d%H%M")


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert ``rows`` to an Arrow table using the schema of table ``name``."""
    fields = (field.split() for field in SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write each named table as Parquet and return the data directory."""
    directory.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), table_path(str(directory), name))
    return str(directory)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float values so rounding cannot affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> list:
        return [
            () if value is None or isinstance(value, float) else (value,)
            for value in row
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows match in any order, counting duplicates and comparing floats to eight digits."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def reference_pagerank(edges: Iterable[Sequence], iterations: int) -> list[tuple]:
    """Compute standard weighted PageRank from (graph, node, target or ``None``, weight) rows."""
    graphs: dict = defaultdict(lambda: defaultdict(Counter))
    for graph, node, target, weight in edges:
        graphs[graph][node].update({} if target is None else {target: weight})
    rows = []
    for graph, nodes in graphs.items():
        scores = dict.fromkeys(nodes, 1 / len(nodes))
        for _ in range(iterations):
            dangling_mass = sum(
                scores[node] for node, targets in nodes.items() if not targets
            )
            contribs = dict.fromkeys(nodes, dangling_mass / len(nodes))
            for node, targets in nodes.items():
                for target, weight in targets.items():
                    contribs[target] += scores[node] * weight / targets.total()
            scores = {
                node: 0.15 / len(nodes) + 0.85 * mass for node, mass in contribs.items()
            }
        rows += [(graph, node, score) for node, score in scores.items()]
    return rows


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


@contextmanager
def crash_at_publish(number: int, after: bool = True) -> Iterator[None]:
    """Inject and expect a failure just after (or before) the ``number``-th folder publish."""
    original_publish = Folder.publish_as
    call_counter = itertools.count(1)

    def publish_or_fail(staged: Folder, target: Folder) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_publish(staged, target)
        if should_fail:
            raise OSError("made-up crash")

    with patch.object(Folder, "publish_as", publish_or_fail):
        with pytest.raises((OSError, StreamingQueryException), match="made-up crash"):
            yield


class FileStreamInput:
    """A file stream source that tests feed with rows of table ``name``, one file at a time."""

    def __init__(
        self, spark: SparkSession, parent_dir: Path, name: str = "log_messages"
    ) -> None:
        self.spark = spark
        self.name = name
        self.path = Path(table_path(str(parent_dir), name))
        self.path.mkdir()
        self.delivered = 0

    def stream(self) -> DataFrame:
        return folder_stream(self.spark, str(self.path), SCHEMAS[self.name])

    def deliver(self, *rows: Sequence) -> None:
        staging_path = self.path / "_unfinished"
        pq.write_table(to_arrow_table(self.name, rows), staging_path)
        staging_path.rename(self.path / f"{self.delivered}.parquet")
        self.delivered += len(rows)

    def deliver_payloads(
        self, *payloads: str | None, arrived_at: datetime = EPOCH
    ) -> None:
        indexed = enumerate(payloads, self.delivered)
        self.deliver(
            *((message_id, 0, arrived_at, "key", text) for message_id, text in indexed)
        )

    def deliver_deltas(self, *deltas: Sequence) -> None:
        indexed = enumerate(deltas, self.delivered)
        self.deliver(*((delta_id, EPOCH, *delta) for delta_id, delta in indexed))


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-12)
    return actual == expected
