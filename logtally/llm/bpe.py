"""Byte-pair encoding (BPE) using a priority queue over a linked list of symbols, and decoding.

Encoding and decoding are both narrow transformations, so neither requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from logtally.llm.tables import select_text_bytes
from logtally.llm.tasks import to_list_array, share, slice_batches
from logtally.llm.tokenizer import BYTE_ALPHABET, TextEncoder, Vocabulary

# Sentinel for symbols removed by a merge and for both ends of the list. Matches no merge rule.
_TOMBSTONE = -1
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"

Batches = Iterator[pa.RecordBatch]


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each ``text`` in full and return ``doc_id`` and the token ``ids``.

    No special tokens are added. Null or empty text produces an empty list. Duplicate rows and rows
    with a null ``doc_id`` are preserved.
    """
    encode = _make_batch_encoder(documents.sparkSession, Vocabulary(tokenizer_path))
    return select_text_bytes(documents).mapInArrow(encode, _ENCODED_SCHEMA)


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    A null list is treated as empty. Null and out-of-vocabulary token IDs are skipped.
    """
    decode = _make_batch_decoder(encoded_df.sparkSession, Vocabulary(tokenizer_path))
    ids = coalesce("ids", array()).cast("array<int>").alias("ids")
    return encoded_df.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode, _DECODED_SCHEMA
    )


def encode_and_decode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` to use one Python worker per task."""
    spark = documents.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    encode = _make_batch_encoder(spark, vocabulary)
    decode = _make_batch_decoder(spark, vocabulary)
    return select_text_bytes(documents).mapInArrow(
        lambda batches: decode(encode(batches)), _DECODED_SCHEMA
    )


class MergeTable:
    """Lookup table for a vocabulary's ranked BPE merge rules."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids = ids = vocabulary.ids
        self._word_end = vocabulary.word_end
        self._merged = [ids[left + right] for left, right in vocabulary.merges]
        # Indexed as ranks[left][right], with an extra trailing row for _TOMBSTONE.
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(ids.values()) + 2)]
        for rank, (left, right) in enumerate(vocabulary.merges):
            self._ranks[ids[left]][ids[right]] = rank

    def merge(self, pre_token: str) -> list[int]:
        """Encode a pre-token by repeatedly merging the lowest-ranked pair, leftmost first.

        Heap entries invalidated by a merge are deleted lazily when popped, which keeps the cost
        at O(n log n) even for very long pre-tokens.
        """
        ranks = self._ranks
        chars = [*pre_token[:-1], pre_token[-1] + self._word_end]
        symbols = [symbol for symbol in map(self._ids.get, chars) if symbol is not None]
        size = len(symbols)
        symbols.append(_TOMBSTONE)
        prev_index = list(range(-1, size))
        next_index = list(range(1, size + 1))
        heap = [
            (rank, left)
            for left in range(size - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            symbols[left] = merged = self._merged[rank]
            symbols[right] = _TOMBSTONE
            next_index[left] = successor = next_index[right]
            prev_index[successor] = left
            if (rank := ranks[merged].get(symbols[successor])) is not None:
                heappush(heap, (rank, left))
            if (rank := ranks[symbols[prev_index[left]]].get(merged)) is not None:
                heappush(heap, (rank, prev_index[left]))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class TokenDecoder:
    """Decodes token IDs by concatenating bytes (byte-level decoder) or joining with spaces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        if vocabulary.decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {vocabulary.decoder} is not supported")
        to_bytes = _token_to_bytes if vocabulary.decoder else str.encode
        token_bytes = [token and to_bytes(token) for token in vocabulary.tokens()]
        self._strings = pa.array([*token_bytes, None], pa.binary())
        self._separator = b"" if vocabulary.decoder else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to a string."""
        unknown_id = len(self._strings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._strings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        valid_offsets = np.cumulative_sum(
            np.asarray(tokens.is_valid()), include_initial=True
        )
        offsets = id_lists.offsets.to_numpy()
        valid_tokens = pa.ListArray.from_arrays(
            valid_offsets[offsets - offsets[0]], tokens.drop_null()
        )
        texts = pc.binary_join(valid_tokens, self._separator).tolist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _make_batch_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Batches]:
    encoder = share(spark, TextEncoder(vocabulary, MergeTable(vocabulary).merge))

    def encode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            ids = [encoder.value.encode(text) for text in batch["text"].tolist()]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": to_list_array(ids, np.int32)}
            )

    return encode


def _make_batch_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Batches], Batches]:
    decoder = share(spark, TokenDecoder(vocabulary))

    def decode(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "ids"):
            yield batch.append_column("text", decoder.value.decode(batch["ids"]))

    return decode


def _token_to_bytes(token: str) -> bytes:
    byte_values = [BYTE_ALPHABET.find(char) for char in token]
    return token.encode() if -1 in byte_values else bytes(byte_values)
