"""Encode and decode statistics as keyed Avro messages in the Schema Registry wire format.

A payload is a zero magic byte, a four-byte big-endian schema ID and one Avro binary record. Both
record types contain only strings and integers, so built-in expressions can encode and decode them
without the optional Avro module and without leaving the JVM.
"""

from __future__ import annotations

import json
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    octet_length,
    substr,
    substring,
    try_validate_utf8,
    unhex,
    when,
)

from logtally.functions.columns import ProjectionSteps, evaluate_once, apply_projections
from logtally.functions.varints import (
    INT_BYTES,
    LONG_BYTES,
    encode_varint,
    extract_leading_varint,
    decode_varint,
    encode_zigzag,
)
from logtally.statistic import BYTES, RECORD_KEYS, STATUS, Statistic, record_key

_HEADER_BYTES = 5
_KEY_TYPES = {"stat_date": "string", "hostname": "string", "httpcode": "int"}


def avro_schema(statistic: Statistic, name: str, namespace: str) -> str:
    """Return the record's Avro schema as JSON, to be registered under the statistic's schema ID."""
    key_fields = [
        {"name": key, "type": _KEY_TYPES[key]}
        for key in ("stat_date", *statistic.dimensions)
    ]
    fields = [*key_fields, {"name": statistic.measure, "type": "long"}]
    return json.dumps(
        {"type": "record", "name": name, "namespace": namespace, "fields": fields}
    )


def encode_messages(records: DataFrame) -> DataFrame:
    """Encode each record as a message, adding ``msg_key`` and the framed binary ``payload``.

    The input may mix both statistics. Each record needs its keys, ``total`` and ``schema_id``.
    """
    return apply_projections(records, _encoding_steps())


def decode_messages(
    messages: DataFrame, status: Statistic = STATUS, sizes: Statistic = BYTES
) -> DataFrame:
    """Decode each message's ``payload`` using the schema ID in its header.

    Adds ``decoded``, ``schema_id``, the fields of both record types, ``record_key`` and the
    measure as ``total``. If the payload is not exactly one complete record with valid UTF-8,
    ``decoded`` is false and the other added columns are null.
    """
    check_schema_ids(status, sizes)
    return apply_projections(messages, _decoding_steps(status, sizes))


def check_schema_ids(*statistics: Statistic) -> None:
    """Raise ``ValueError`` on duplicate schema IDs, which would be ambiguous to consumers."""
    if len({statistic.schema_id for statistic in statistics}) < len(statistics):
        raise ValueError("each statistic needs a schema id of its own")


def _header(schema_id: Column) -> Column:
    return unhex(lpad(F.hex(schema_id), 2 * _HEADER_BYTES, "0"))


@cache
def _encoding_steps() -> ProjectionSteps:
    varint_fields = {
        "_label_size": (octet_length("stat_date"), INT_BYTES),
        "_host_size": (octet_length("hostname"), INT_BYTES),
        "_httpcode": (col("httpcode"), INT_BYTES),
        "_total": (col("total"), LONG_BYTES),
    }
    payload = concat(
        _header(col("schema_id")),
        "_label_size",
        col("stat_date").cast("binary"),
        "_host_size",
        col("hostname").cast("binary"),
        coalesce("_httpcode", lit(b"")),
        "_total",
    )
    # One projection per varint keeps each generated method small enough for the JIT compiler.
    return [
        {name: encode_zigzag(value) for name, (value, _) in varint_fields.items()},
        *(
            {name: evaluate_once(encode_varint(col(name), max_bytes))}
            for name, (_, max_bytes) in varint_fields.items()
        ),
        {"msg_key": record_key(), "payload": payload},
    ]


@cache
def _decoding_steps(status: Statistic, sizes: Statistic) -> ProjectionSteps:
    """Build projections that consume fields from ``_rest``, which becomes null on a parse error."""
    remaining = col("_rest")
    value = col("_number")
    varint_length = F.length("_varint")
    read_varint_steps = [
        {"_varint": evaluate_once(extract_leading_varint(remaining))},
        {"_number": evaluate_once(decode_varint(col("_varint")))},
        {"_rest": evaluate_once(substr(remaining, varint_length + 1))},
    ]

    def read_string_steps(name: str) -> ProjectionSteps:
        length = when(value.between(0, F.length(remaining)), value.cast("int"))
        return [
            *read_varint_steps,
            {
                name: evaluate_once(
                    try_validate_utf8(substr(remaining, lit(1), length).cast("string"))
                )
            },
            {
                "_rest": evaluate_once(
                    when(col(name).isNotNull(), substr(remaining, length + 1))
                )
            },
        ]

    header = substring("payload", 1, _HEADER_BYTES)
    known_ids = (lit(status.schema_id), lit(sizes.schema_id))
    schema_id = coalesce(
        *(when(header == _header(known_id), known_id) for known_id in known_ids)
    )
    is_status_record = col("schema_id") == status.schema_id
    is_bytes_record = col("schema_id") == sizes.schema_id
    is_int32 = (varint_length <= INT_BYTES) & value.between(-(2**31), 2**31 - 1)
    at_end = F.length(remaining) == 0
    is_decoded = col("decoded")
    return [
        {"schema_id": schema_id, "_rest": substr("payload", lit(_HEADER_BYTES + 1))},
        *read_string_steps("stat_date"),
        *read_string_steps("hostname"),
        *read_varint_steps,
        {
            "httpcode": when(is_status_record & is_int32, value.cast("int")),
            "bytes": when(is_bytes_record & at_end, value),
        },
        *read_varint_steps,
        {"count": when(col("httpcode").isNotNull() & at_end, value)},
        {"total": coalesce("count", "bytes")},
        {"decoded": col("total").isNotNull(), "record_key": record_key()},
        {
            name: when(is_decoded, col(name))
            for name in ("schema_id", *RECORD_KEYS, "record_key")
        },
    ]
