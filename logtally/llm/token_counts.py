"""Exact token counting with a fast path that skips BPE merges for single-token words.

A string in the vocabulary does not always encode to one token, since the merge order may split it
differently. Each candidate is therefore encoded once up front, before any document is read.
Verified single-token pre-tokens are counted with a set lookup, and only the rest go through BPE.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import filterfalse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from logtally.llm.tables import select_text_bytes
from logtally.llm.tasks import BoundedCache, share, slice_batches

# SentencePiece represents a space with this marker, and treats the marker in input as a space.
_SPACE_MARKER = "▁"
# A pre-token is a run of spaces and the word after it. It is stored without its first space,
# because the model prepends one to every input.
_PRE_TOKEN = re.compile(rb" ( *[^ ]*)")


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full ``text``, without a shuffle.

    Counts use the SentencePiece BPE model at ``model_path`` and exclude BOS and EOS tokens.
    Null or empty text has zero tokens. Duplicate rows and rows with null ids are preserved.
    """
    counter = share(documents.sparkSession, TokenCounter(model_path))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = pa.array(
                map(counter.value.count, batch["text"].tolist()), pa.int64()
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_text_bytes(documents).mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Counts tokens in text. ``whole`` is the set of pre-tokens that encode to a single token."""

    def __init__(self, model_path: str) -> None:
        self._model = SentencePieceProcessor(model_file=model_path)
        pieces = self._model.id_to_piece(list(range(self._model.vocab_size())))
        _validate_word_boundaries(self._model, pieces)
        piece_bytes = (piece.replace(_SPACE_MARKER, " ").encode() for piece in pieces)
        pre_tokens = (piece[1:] for piece in piece_bytes if piece.startswith(b" "))
        self.whole = frozenset(
            word for word in pre_tokens if self._merged_length(word) == 1
        )
        self._merged = BoundedCache(self._merged_length)

    def count(self, text: bytes) -> int:
        """Return the number of tokens in UTF-8 encoded ``text``."""
        pre_tokens = _pre_tokenize(text)
        to_merge = list(filterfalse(self.whole.__contains__, pre_tokens))
        return (
            len(pre_tokens)
            - len(to_merge)
            + sum(map(self._merged.__getitem__, to_merge))
        )

    def _merged_length(self, pre_token: bytes) -> int:
        # The model returns no tokens for empty input, but an empty pre-token represents one space.
        return len(self._model.encode(pre_token.decode(errors="replace"))) or 1


def _pre_tokenize(text: bytes) -> list[bytes]:
    if not text:
        return []
    text = text.replace(_SPACE_MARKER.encode(), b" ")
    words = text.split(b" ")
    return words if all(words) else _PRE_TOKEN.findall(b" " + text)


def _validate_word_boundaries(model: SentencePieceProcessor, pieces: list[str]) -> None:
    """Reject a model if encoding pre-tokens separately could differ from encoding the full text."""
    test_text = "  " + "".join(map(chr, range(1, 0xD800))) + "  "
    if model.normalize(test_text) != f" {test_text}".replace(" ", _SPACE_MARKER):
        raise ValueError(
            "the model must add a leading space and leave text otherwise unchanged"
        )
    if _SPACE_MARKER not in pieces or any(
        _SPACE_MARKER in p.lstrip(_SPACE_MARKER) for p in pieces
    ):
        raise ValueError(
            "the model must have a piece for the space, and none that spans words"
        )
