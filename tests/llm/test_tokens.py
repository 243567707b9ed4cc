"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from logtally.llm.bpe import MergeTable, decode_documents, encode_documents
from logtally.llm.tasks import MAX_CACHE_KEY_LENGTH, BoundedCache
from logtally.llm.token_counts import TokenCounter, count_tokens
from logtally.llm.tokenizer import TextEncoder, Vocabulary, resolve_tokenizer_path
from tests.llm.support import (
    WORD_TOKENIZER,
    documents,
    reference_token_ids,
    library_tokenizer,
    make_edge_case_documents,
    table,
)
from tests.support import assert_same_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\r.,'▁aJsé1\u030c\x1c\xa0",
    "  ",
    "the",
    "ing",
    "'re",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, "byte_bpe_50k.json"])
def name(request):
    return request.param


@pytest.fixture(scope="module")
def encoders(name):
    vocabulary = Vocabulary(resolve_tokenizer_path(name))
    return TextEncoder(vocabulary), TextEncoder(
        vocabulary, MergeTable(vocabulary).merge
    )


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(resolve_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


@settings(max_examples=500, deadline=None)
@given(text=TEXTS)
def test_encoding_matches_reference_for_arbitrary_text(name, encoders, text):
    for encoder in encoders:
        assert encoder.encode(text.encode()).tolist() == reference_token_ids(text, name)


@settings(max_examples=500, deadline=None)
@given(text=TEXTS)
def test_token_count_matches_reference_for_arbitrary_text(counter, pieces, text):
    assert counter.count(text.encode()) == len(pieces.encode(text))


def test_encoding_and_decoding_match_reference_for_edge_cases(spark, name):
    path = resolve_tokenizer_path(name)
    rows = make_edge_case_documents()
    encoded_rows = [(doc_id, reference_token_ids(text, name)) for doc_id, text in rows]
    expected = [
        (*row, library_tokenizer(name).decode(row[1], False)) for row in encoded_rows
    ]
    decoded_df = decode_documents(encode_documents(documents(spark, rows), path), path)
    assert_same_rows(decoded_df, expected)


def test_decoding_skips_unknown_and_null_ids(spark):
    ids = [None, 320, -1, 10**6, 321]
    encoded_df = table(spark, [(1, None), (2, ids)], "doc_id long, ids array<int>")
    decoded_df = decode_documents(encoded_df, resolve_tokenizer_path(WORD_TOKENIZER))
    assert_same_rows(decoded_df.drop("ids"), [(1, ""), (2, "a</w> b</w>")])


def test_token_count_matches_reference_for_edge_cases(spark, pieces):
    rows = make_edge_case_documents()
    expected = [
        (doc_id, len((text or "").encode()), len(pieces.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(
            documents(spark, rows), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
        ),
        expected,
    )


def test_whole_words_are_counted_without_merging(counter, monkeypatch):
    monkeypatch.setattr(counter, "_merged", {b"zzyzxq": 7})
    assert counter.count(b"the house of zzyzxq") == 3 + 7


def test_invalid_utf8_is_read_as_replacement_character(spark, pieces):
    # The text deliberately contains an invalid UTF-8 byte.
    df = spark.range(1).select(col("id").alias("doc_id"), lit(b"a\xff b").alias("text"))
    df = df.withColumn("text", col("text").cast("string"))
    ids = encode_documents(df, resolve_tokenizer_path(WORD_TOKENIZER)).first().ids
    assert ids == reference_token_ids("a\ufffd b")
    count = (
        count_tokens(df, resolve_tokenizer_path(SENTENCEPIECE_MODEL)).first().n_tokens
    )
    assert count == len(pieces.encode("a\ufffd b"))


def test_empty_table(spark):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    assert decode_documents(encode_documents(empty_df, path), path).isEmpty()
    assert count_tokens(empty_df, resolve_tokenizer_path(SENTENCEPIECE_MODEL)).isEmpty()


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(Path(resolve_tokenizer_path(WORD_TOKENIZER)).read_text())
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(str(tmp_path / "other.json"))


def test_cache_limits_entry_count_and_key_length(monkeypatch):
    monkeypatch.setattr("logtally.llm.tasks.MEMO_ENTRIES", 3)
    cache = BoundedCache(len)
    assert [cache["x" * size] for size in range(100)] == list(range(100))
    assert len(cache) <= 3 and max(map(len, cache)) <= MAX_CACHE_KEY_LENGTH
