"""Test that sequence packing is lossless and that cut costs match a brute-force search."""

from __future__ import annotations

import random
from itertools import combinations, groupby, pairwise

import numpy as np

from logtally.llm.packing import (
    PackingCosts,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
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
from tests.support import assert_same_rows, collect_sorted_rows


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def compute_packing_cost(
    cuts: list[int], penalties: dict[int, int], sequence_length: int
) -> float:
    sizes = [stop - start for start, stop in pairwise(cuts)]
    padding = (
        sum(sequence_length - size for size in sizes)
        if max(sizes) <= sequence_length
        else np.inf
    )
    return padding + sum(penalties[cut] for cut in cuts[1:])


def test_cuts_minimize_packing_cost():
    rng = random.Random(4)
    for _ in range(100):
        positions = np.cumsum([0, *rng.choices(range(1, 8), k=9)]).tolist()
        penalties = {position: rng.choice([0, 2, 15]) for position in positions}
        candidates = (
            c for size in range(9) for c in combinations(positions[1:-1], size)
        )
        min_cost = min(
            compute_packing_cost([0, *inner_cuts, positions[-1]], penalties, 10)
            for inner_cuts in candidates
        )
        cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
        assert (cuts[0], cuts[-1], compute_packing_cost(cuts, penalties, 10)) == (
            0,
            positions[-1],
            min_cost,
        )


def test_packing_round_trips_in_order_regardless_of_partitioning(spark):
    rows = make_edge_case_documents() + [
        (n, generate_text(n, 3 * n)) for n in range(100, 160)
    ]
    packing_args = (
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        PackingCosts(100, 2, 10),
        30_000,
        5000,
    )
    packed_df = pack_documents(documents(spark, rows[::-1]), *packing_args)
    pieces = packed_df.collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        offsets, lengths = zip(*((piece.offset, piece.length) for piece in sequence))
        assert [*offsets] == [0, *np.cumsum(lengths)[:-1]] and 0 < sum(lengths) <= 100
    restored = []
    for piece in pieces:
        if piece.start == 0:
            restored.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.start, 4 * piece.length) == (len(restored[-1][2]), len(piece.ids))
        restored[-1][2].extend(unpack_token_ids(piece.ids))
    expected = [
        (doc_id, [*reference_token_ids(text), 1]) for doc_id, text in sort_by_id(rows)
    ]
    assert restored == [(doc_id, len(ids), ids) for doc_id, ids in expected]
    assert_same_rows(
        pack_documents(documents(spark, rows).repartition(3), *packing_args), pieces
    )


def test_sequences_end_at_document_or_sentence_boundaries_and_are_padded(spark):
    rows = [(1, "a b c . d e"), (2, "f g h i j . k l m")]
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer_path, 1, PackingCosts(8)
    )
    sequences = [
        unpack_token_ids(ids)
        for _, _, ids in collect_sorted_rows(assemble_sequences(pieces_df, 8, pad_id=0))
    ]
    assert sequences == [
        [*reference_token_ids("a b c . d e"), 1, 0],
        [*reference_token_ids("f g h i j ."), 0, 0],
        [*reference_token_ids("k l m"), 1],
    ]


def test_empty_table(spark):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 1
    ).isEmpty()
