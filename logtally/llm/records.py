"""Store token ids as length-delimited, checksummed records, with an index for shuffled reads.

A folder contains shards and ``manifest.parquet``, which lists them. All numbers are little-endian.

``<shard>.records``, one record per document::

    u64 payload length | u32 masked CRC-32 of the length | payload | u32 masked CRC-32 of payload
    payload: i64 doc_id | u8 1, or 0 if the id is null | u8 bytes per token id, 2 or 4 | token ids

``<shard>.index``, one entry per document::

    u64 byte offset of the record | u64 number of preceding tokens in the shard

Tasks write to a hidden temporary file and then rename it. A shard's content depends only on the
documents, so task retries are idempotent. The manifest is committed only after all shards complete.
"""

from __future__ import annotations

import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from logtally.llm.ranges import RANGE_TEXT_BYTES, range_partition_texts
from logtally.llm.tasks import batch_rows, iter_rows, share
from logtally.llm.tokenizer import TextEncoder, Vocabulary
from logtally.storage import Folder

MANIFEST = "manifest.parquet"
SHARD_BYTES = 2**28

_LENGTH_FORMAT = "<Q"
_CHECKSUM_FORMAT = "<I"
_HEADER_FORMAT = "<q?B"
_INDEX_ENTRY_FORMAT = "<QQ"
# Standard CRC masking offset, which makes it safe to checksum data that contains checksums.
_MASK_DELTA = 0xA282EAD8
_BUFFER_BYTES = 2**22
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_token_records(
    documents: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    range_bytes: int = RANGE_TEXT_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Write the token ids of each full ``text`` followed by ``end_id``, ordered by ``doc_id``.

    ``folder`` must be on a file system shared by the executors and writable by PyArrow, and must
    not contain a completed write. Null or empty text produces only ``end_id``, null ids sort first,
    and duplicate rows are all written. Empty input produces a manifest with no shards.
    """
    if (folder / MANIFEST).names("part-"):
        raise FileExistsError(f"{folder.path} already holds token records")
    uri = folder.create().uri
    encoder = share(documents.sparkSession, TextEncoder(Vocabulary(tokenizer_path)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches, "text")
        for shard_number, first_row in enumerate(rows):
            sequences = (
                (
                    row["doc_id"],
                    np.append(encoder.value.encode(row["text"]), np.uint32(end_id)),
                )
                for row in chain([first_row], rows)
            )
            shard_name = f"shard-{first_row['range']:05}-{shard_number:05}"
            yield pa.RecordBatch.from_pylist(
                [_write_shard(uri, shard_name, sequences, shard_bytes)]
            )

    sorted_texts = range_partition_texts(documents, range_bytes)
    shards = sorted_texts.mapInArrow(
        write_partition, "shard string, n_records long, n_tokens long"
    )
    shard_window = Window.orderBy("shard")
    manifest = shards.withColumns(
        {
            "number": row_number().over(shard_window) - 1,
            "start": F.sum("n_tokens").over(shard_window) - col("n_tokens"),
        }
    )
    manifest.write.mode("append").parquet((folder / MANIFEST).path)


def read_token_records(folder: Folder, seed: int | None = None) -> DataFrame:
    """Read records as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. Each shard is read as one partition, and write
    order is preserved. With a ``seed``, the shards are shuffled, as are the records within each
    shard using its index. A corrupt or missing record fails the read.
    """
    uri = folder.uri
    manifest = folder.spark.read.parquet((folder / MANIFEST).path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            yield from batch_rows(
                _read_shard(uri, shard, seed), _DOCUMENT_SCHEMA, "ids"
            )

    partition_id = col("number")
    if seed is not None:
        partition_id = (
            row_number().over(
                Window.orderBy(xxhash64(lit(seed), partition_id), partition_id)
            )
            - 1
        )
    shards = manifest.withColumn("place", partition_id).repartitionById(
        max(1, manifest.count()), "place"
    )
    return shards.mapInArrow(read_partition, from_arrow_schema(_DOCUMENT_SCHEMA))


def encode_frame(payload: bytes) -> bytes:
    """Encode ``payload`` as a length-prefixed, checksummed record."""
    length = struct.pack(_LENGTH_FORMAT, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_frame(stream: BinaryIO) -> bytes:
    """Read and verify the record at the current position of ``stream``, and return its payload."""
    (length,) = struct.unpack(
        _LENGTH_FORMAT, _read_and_verify(stream, struct.calcsize(_LENGTH_FORMAT))
    )
    return _read_and_verify(stream, length)


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM_FORMAT, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF
    )


def _read_and_verify(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if stream.read(struct.calcsize(_CHECKSUM_FORMAT)) != _masked_checksum(data):
        raise ValueError(f"damaged record before byte {stream.tell()}")
    return data


def _write_shard(
    uri: str, shard_name: str, sequences: Iterator[tuple], shard_bytes: int
) -> dict:
    """Write ``sequences`` until the shard reaches ``shard_bytes``, and return its manifest row."""
    offset = n_records = n_tokens = 0
    with _open_atomic_writer(
        uri, f"{shard_name}.records"
    ) as records, _open_atomic_writer(uri, f"{shard_name}.index") as index:
        for doc_id, ids in sequences:
            byte_width = 2 if ids.max() < 2**16 else 4
            header = struct.pack(
                _HEADER_FORMAT, doc_id or 0, doc_id is not None, byte_width
            )
            index.write(struct.pack(_INDEX_ENTRY_FORMAT, offset, n_tokens))
            offset += records.write(
                encode_frame(header + ids.astype(f"<u{byte_width}").tobytes())
            )
            n_records, n_tokens = n_records + 1, n_tokens + len(ids)
            if offset >= shard_bytes:
                break
    return {"shard": shard_name, "n_records": n_records, "n_tokens": n_tokens}


@contextmanager
def _open_atomic_writer(uri: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, root = FileSystem.from_uri(uri)
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, f"{root}/{name}")


def _read_shard(uri: str, shard: dict, seed: int | None) -> Iterator[dict]:
    file_system, root = FileSystem.from_uri(uri)
    path = f"{root}/{shard['shard']}"
    with file_system.open_input_file(f"{path}.index") as stream:
        index = np.frombuffer(stream.read(), "<i8").reshape(-1, 2)
    if len(index) != shard["n_records"]:
        raise ValueError(
            f"{path}.index lists {len(index)} of {shard['n_records']} records"
        )
    entries = np.column_stack([index, np.diff(index[:, 1], append=shard["n_tokens"])])
    if seed is not None:
        entries = np.random.default_rng([seed, shard["number"]]).permutation(entries)
    buffer_size = _BUFFER_BYTES if seed is None else io.DEFAULT_BUFFER_SIZE
    with io.BufferedReader(
        file_system.open_input_file(f"{path}.records"), buffer_size
    ) as records:
        for offset, token_offset, n_tokens in map(np.ndarray.tolist, entries):
            records.seek(offset)
            payload = read_frame(records)
            doc_id, has_id, byte_width = struct.unpack_from(_HEADER_FORMAT, payload)
            ids = np.frombuffer(
                payload, f"<u{byte_width}", offset=struct.calcsize(_HEADER_FORMAT)
            )
            if len(ids) != n_tokens:
                raise ValueError(
                    f"{path}.index does not fit the record at byte {offset}"
                )
            yield {
                "doc_id": doc_id if has_id else None,
                "start": shard["start"] + token_offset,
                "n_tokens": n_tokens,
                "ids": ids.astype("<u4").tobytes(),
            }
