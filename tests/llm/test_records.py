"""Test token record round trips, ordered and shuffled reads, and corruption detection."""

from __future__ import annotations

import io
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from logtally.llm.records import (
    encode_frame,
    read_frame,
    read_token_records,
    write_token_records,
)
from logtally.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    WORD_TOKENIZER,
    documents,
    sort_by_id,
    reference_token_ids,
    make_edge_case_documents,
    generate_text,
)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trip_across_multiple_shards(spark, folder, end_id):
    folder = folder / "with space"
    rows = make_edge_case_documents() + [
        (n, generate_text(n, 3 * n)) for n in range(100, 160)
    ]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_records(
        documents(spark, rows[::-1]), folder, tokenizer_path, end_id, 80_000, 20_000
    )
    expected, start = [], 0
    for doc_id, text in sort_by_id(rows):
        ids = np.array([*reference_token_ids(text), end_id], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert len(list(Path(folder.path).glob("*.records"))) > 5
    assert read_token_records(folder).collect() == expected
    shuffled = read_token_records(folder, seed=1).collect()
    assert shuffled != expected == sorted(shuffled, key=lambda row: row.start)
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, rows), folder, tokenizer_path, end_id)


def test_seed_shuffles_shards_deterministically(spark, folder):
    corpus_df = documents(spark, [(n, generate_text(n, 5)) for n in range(8)])
    write_token_records(
        corpus_df, folder, resolve_tokenizer_path(WORD_TOKENIZER), 2, shard_bytes=1
    )
    write_order, shuffled_order, same_seed_order, other_seed_order = (
        [row.doc_id for row in read_token_records(folder, seed).collect()]
        for seed in (None, 0, 0, 1)
    )
    assert write_order != shuffled_order == same_seed_order != other_seed_order
    assert (
        write_order == sorted(shuffled_order) == sorted(other_seed_order) == [*range(8)]
    )


def test_detects_bit_flip_or_truncation_at_any_offset():
    record = encode_frame(b"payload")
    assert read_frame(io.BytesIO(record)) == b"payload"
    for offset in range(len(record)):
        # Deliberately corrupt the record.
        flipped = record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :]
        for corrupted in (flipped, record[:offset]):
            with pytest.raises(ValueError, match="damaged record"):
                read_frame(io.BytesIO(corrupted))


def test_read_fails_on_truncated_index(spark, folder):
    corpus_df = documents(spark, [(1, "one"), (2, "two")])
    write_token_records(corpus_df, folder, resolve_tokenizer_path(WORD_TOKENIZER), 2)
    (index_path,) = Path(folder.path).glob("*.index")
    index_path.write_bytes(index_path.read_bytes()[:16])
    with pytest.raises(PythonException, match="lists 1 of 2 records"):
        read_token_records(folder).collect()


def test_empty_table(spark, folder):
    write_token_records(
        documents(spark, []), folder, resolve_tokenizer_path(WORD_TOKENIZER), 2
    )
    assert read_token_records(folder).collect() == []
