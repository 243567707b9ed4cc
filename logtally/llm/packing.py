"""Pack documents into training sequences in order, minimizing padding and truncation penalties.

Documents are concatenated by ascending ID. Cutting at a document boundary has no penalty, at a
sentence boundary a small one, and mid-sentence a large one. Dynamic programming finds the cuts that
minimize padding plus penalties, in time linear in the number of candidate positions.

The ordered documents are split into blocks of a few million tokens, each solved exactly by one
task. Each block adds at most one partially filled sequence, and the result is the same on any
cluster.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit, rpad, when

from logtally.llm.ranges import RANGE_TEXT_BYTES, range_partition_texts
from logtally.llm.tasks import share, slice_batches
from logtally.llm.tokenizer import BYTE_ALPHABET, TextEncoder, Vocabulary

BLOCK_TOKENS = 2**22
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)

_ID_BYTES = 4
_SEQUENCES_PER_RANGE = 2**32
_SENTENCE_ENDS = (".", "!", "?", BYTE_ALPHABET[ord("\n")])
# Number of evenly spaced mid-sentence cut candidates per sequence.
_INNER_CUT_CANDIDATES = 32


@dataclass(frozen=True)
class PackingCosts:
    """The sequence length and the truncation penalties, expressed in tokens of padding."""

    length: int = 2048
    after_sentence: int = 16
    inside_sentence: int = 128

    def __post_init__(self) -> None:
        if self.length < 1 or min(self.after_sentence, self.inside_sentence) < 0:
            raise ValueError("the length must be positive and no penalty negative")


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    costs: PackingCosts = PackingCosts(),
    range_bytes: int = RANGE_TEXT_BYTES,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and return one row per packed piece.

    A piece holds ``length`` token ``ids`` (32-bit little-endian) from position ``start`` of
    ``doc_id``, which has ``doc_tokens`` tokens in total. It is placed at ``offset`` in
    ``sequence_id``; sequence IDs increase in document order but are not consecutive. Null or empty
    text produces only ``eos_id``, and long text spans multiple sequences. Null document IDs sort
    first, and duplicate rows are each packed.
    """
    spark = documents.sparkSession
    vocabulary = Vocabulary(tokenizer_path)
    encoder = share(spark, TextEncoder(vocabulary))
    token_texts = (
        (token or "").removesuffix(vocabulary.word_end) for token in vocabulary.tokens()
    )
    sentence_end_ids = np.flatnonzero(
        [text.endswith(_SENTENCE_ENDS) for text in token_texts]
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for block in _iter_blocks(batches, encoder.value, eos_id, block_tokens):
            tokens = np.concatenate(block.ids)
            doc_offsets = np.array(block.bounds)
            cuts = find_optimal_cuts(
                *_find_cut_candidates(tokens, doc_offsets, sentence_end_ids, costs),
                costs.length,
            )
            first_sequence_id = block.range * _SEQUENCES_PER_RANGE + n_sequences
            yield _build_piece_batch(
                block.doc_ids, tokens, doc_offsets, np.array(cuts), first_sequence_id
            )
            n_sequences += len(cuts) - 1

    return range_partition_texts(documents, range_bytes).mapInArrow(pack, PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens`` and ``ids``.

    Sequences are padded to ``max_length`` unless ``n_tokens`` is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded = rpad(
        "ids", max_length * _ID_BYTES, lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    ids = when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    return sequences.withColumn("ids", ids)


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost cuts from the first to the last of the ascending ``positions``.

    A sequence from i to j costs its padding, ``max_length - (j - i)``, plus the penalty at j. So
    ``cost(j) + j = max_length + penalty(j) + min(cost(i) + i)`` over i within ``max_length`` of j.
    A monotonic queue tracks this sliding-window minimum, with the best i at the front.
    """
    queue = deque([(0, positions[0])])
    backpointers = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while queue[0][1] < position - max_length:
            queue.popleft()
        min_cost, backpointers[position] = queue[0]
        total_cost = min_cost + max_length + penalty
        while queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in backpointers:
        cuts.append(backpointers[cuts[-1]])
    return cuts[::-1]


@dataclass
class _Block:
    """Consecutive documents in one range; document n spans ``bounds[n]`` to ``bounds[n + 1]``."""

    range: int
    doc_ids: list[int | None] = field(default_factory=list)
    ids: list[np.ndarray] = field(default_factory=list)
    bounds: list[int] = field(default_factory=lambda: [0])


def _iter_blocks(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    block_tokens: int,
) -> Iterator[_Block]:
    block, eos = None, np.array([eos_id], np.uint32)
    for batch in slice_batches(batches, "text"):
        for row in batch.to_pylist():
            block = block or _Block(row["range"])
            block.doc_ids.append(row["doc_id"])
            block.ids += encoder.encode(row["text"]), eos
            block.bounds.append(block.bounds[-1] + len(block.ids[-2]) + 1)
            if block.bounds[-1] >= block_tokens:
                yield block
                block = None
    if block:
        yield block


def _find_cut_candidates(
    tokens: np.ndarray,
    doc_offsets: np.ndarray,
    sentence_end_ids: np.ndarray,
    costs: PackingCosts,
) -> tuple[list[int], list[int]]:
    """Return the positions where a sequence may end and the penalty for each."""
    penalties = np.full(len(tokens) + 1, -1, np.int32)
    penalties[:: max(1, costs.length // _INNER_CUT_CANDIDATES)] = costs.inside_sentence
    penalties[1:][np.isin(tokens, sentence_end_ids, kind="table")] = (
        costs.after_sentence
    )
    penalties[doc_offsets] = 0
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _build_piece_batch(
    doc_ids: list,
    tokens: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    buffers = (piece_offsets * _ID_BYTES).astype(np.int32), tokens.astype(
        "<u4", copy=False
    )
    ids = pa.Array.from_buffers(
        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
    )
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "ids": ids,
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )
