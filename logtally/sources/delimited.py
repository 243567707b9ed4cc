"""Delimited log files with RFC 4180 quoting and LF record separators.

An empty field is null and ``""`` is an empty string. Spark's CSV reader is not used because, after
an unclosed quote, it treats the valid lines that follow as part of that field.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from logtally.functions.columns import evaluate_once
from logtally.sources.tables import SCHEMAS

# A quote still open after this many bytes is treated as unclosed; its lines are parsed separately.
OPEN_QUOTE_BYTES = 2**26

_BATCH_RECORDS = 2048
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_BODY}"|(?!")[^,\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD}){{{SCHEMAS['text_log'].count(',')}}}"
_WHOLE_RECORD = re.compile(_RECORD.encode())
_ENDS_IN_QUOTES = re.compile(rf'(?:{_FIELD},)*+"{_QUOTED_BODY}'.encode())


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited log records, preserving quotes and line breaks inside fields.

    Every input line belongs to exactly one row. A record with the wrong field count, an invalid id
    or an unclosed quote is returned in ``damaged_text``, with null fields and its id if parseable.
    Records can span lines, so each file is processed by one task: keep files to a moderate size.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "place"
        ),
        col("value").cast("binary").alias("line"),
    )
    sorted_df = (
        lines_df.repartition("file").sortWithinPartitions("file", "place").drop("place")
    )
    record = col("record").cast("string")
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(rf"\G({_FIELD}),"))
    line_id = _extract_field(0).try_cast("long")
    is_valid = record.rlike(rf"^{_RECORD}\z") & line_id.isNotNull()
    _, *field_names = StructType.fromDDL(SCHEMAS["text_log"]).names
    return (
        sorted_df.mapInArrow(_record_batches, "record binary")
        .withColumn("cells", evaluate_once(raw_fields))
        .withColumn("is_whole", evaluate_once(is_valid))
        .select(
            line_id.alias("line_id"),
            *(
                when(col("is_whole"), _extract_field(i)).alias(name)
                for i, name in enumerate(field_names, 1)
            ),
            when(~col("is_whole"), record).alias("damaged_text"),
        )
    )


def write_delimited(df: DataFrame, path: str, lines_per_file: int = 1_000_000) -> None:
    """Write log records in the format that ``read_delimited`` expects."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    writer = df.write.options(**whitespace_options, maxRecordsPerFile=lines_per_file)
    writer.csv(path, escape='"', lineSep="\n")


def _extract_field(index: int) -> Column:
    field = get("cells", index)
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].tolist(), batch["line"].tolist())
    )
    lines_by_file = (
        map(itemgetter(1), group) for _, group in groupby(rows, itemgetter(0))
    )
    records = (record for lines in lines_by_file for record in _assemble_records(lines))
    while batch := list(islice(records, _BATCH_RECORDS)):
        yield pa.record_batch({"record": pa.array(batch, pa.binary())})


def _assemble_records(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Yield a file's lines, joining them where that closes a quote and forms a complete record."""
    line_iter, pushback = iter(lines), []

    def next_line() -> bytes | None:
        return pushback.pop() if pushback else next(line_iter, None)

    for first_line in iter(next_line, None):
        buffer, size = [first_line], 0
        in_quotes = b'"' in first_line and _ENDS_IN_QUOTES.fullmatch(first_line)
        while (
            in_quotes and size < OPEN_QUOTE_BYTES and (line := next_line()) is not None
        ):
            buffer.append(line)
            size += len(line) + 1
            in_quotes = _ENDS_IN_QUOTES.fullmatch(b'"' + line)
        if size and _WHOLE_RECORD.fullmatch(record := b"\n".join(buffer)):
            yield record
        else:
            pushback += buffer[:0:-1]
            yield first_line
