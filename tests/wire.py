"""Pure-Python reference implementation of the Avro encoding, used to verify the Spark expressions."""

from __future__ import annotations

import io


def encode_varint(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while zigzag > 127:
        encoded.append(zigzag & 127 | 128)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def encode(schema_id: int, *fields: str | int) -> bytes:
    """Encode one Avro record, prefixed with the magic byte and schema ID."""
    encoded_fields = (
        (
            encode_varint(len(field.encode())) + field.encode()
            if isinstance(field, str)
            else encode_varint(field)
        )
        for field in fields
    )
    return b"\0" + schema_id.to_bytes(4, "big") + b"".join(encoded_fields)


def decode(payload: bytes | None) -> tuple[int, str, str, int | None, int] | None:
    """Decode a payload into ``(schema_id, label, host, httpcode, total)``.

    Return ``None`` unless the payload is exactly one valid record with a known schema.
    """
    stream = io.BytesIO(payload or b"")
    schema_id = {encode(1): 1, encode(2): 2}.get(stream.read(5))
    try:
        label = _read_string(stream)
        host = _read_string(stream)
        httpcode = _read_varint(stream, 32) if schema_id == 1 else None
        total = _read_varint(stream, 64)
    except ValueError:
        return None
    return (
        (schema_id, label, host, httpcode, total)
        if schema_id and not stream.read()
        else None
    )


def build_message_key(label: str, host: str, httpcode: int | None) -> str:
    return f"{label}_{host}" if httpcode is None else f"{label}_{host}_{httpcode}"


def _read_varint(stream: io.BytesIO, max_bits: int) -> int:
    zigzag = 0
    for shift in range(0, max_bits, 7):
        (byte,) = stream.read(1)
        zigzag |= (byte & 127) << shift
        if byte < 128 and zigzag < 2**max_bits:
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise ValueError("too long a number")


def _read_string(stream: io.BytesIO) -> str:
    size = _read_varint(stream, 64)
    encoded = stream.read(size)
    if len(encoded) != size:
        raise ValueError("too short a string")
    return encoded.decode()
