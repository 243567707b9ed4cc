"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from unittest.mock import patch

import numpy as np
import pytest

from logtally.llm.count_tree import CountTree, find_connecting_edges
from logtally.llm.jaccard import count_links, drop_near_duplicates, similarity_classes
from logtally.llm.shingles import Similarity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    reference_clusters,
    reference_shingles,
    generate_text,
)
from tests.support import assert_same_rows


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def generate_near_duplicates() -> list[str]:
    """Generate near-duplicate texts above and below the similarity thresholds.

    Includes chains of overlapping windows, prefixes of increasing length and texts that share
    a passage.
    """
    rng = random.Random(7)
    words = generate_text(99, 400).split()
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randint(0, 4), rng)
        for _ in range(120)
    ]
    texts += [apply_random_edits(generate_text(2, 150), 2, rng) for _ in range(120)]
    for n in range(3, 40):
        texts += [
            apply_random_edits(generate_text(n, 7 * n), rng.randint(0, 2), rng)
            for _ in range(3)
        ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        " ".join(generate_text(98, 900).split()[: round(1.11**power)])
        for power in range(65)
    ]
    texts += [
        generate_text(97, 100) + generate_text(200 + suffix_len, suffix_len)
        for suffix_len in range(40)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("words", "threshold", "tile_weight"),
    [(3, "0.9", 3000), (5, "0.8", 6000), (1, "0.3", 2**20)],
)
def test_clusters_match_brute_force(spark, words, threshold, tile_weight):
    rows = [
        *enumerate(generate_near_duplicates(), 100),
        *make_edge_case_documents(),
        (None, "ONE"),
        (50, ""),
        (None, None),
    ]
    similarity = Similarity(words, float(threshold))
    clusters_df = similarity_classes(documents(spark, rows), similarity, tile_weight)
    assert_same_rows(clusters_df, reference_clusters(rows, words, threshold))


def test_link_counts_match_brute_force(spark):
    rows = [*enumerate(generate_near_duplicates(), 100), *make_edge_case_documents()]
    shingle_sets = [reference_shingles(text, 5) for _, text in rows]
    expected_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets) - 1 if a else 0
        for a in shingle_sets
    ]
    counts_df = count_links(documents(spark, rows), tile_weight=6000)
    assert_same_rows(counts_df, zip((doc_id for doc_id, _ in rows), expected_counts))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1)
    other_text = generate_text(2)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (5, text + "end"),
        (3, other_text),
        (8, ""),
        (9, None),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text), (3, other_text), (8, ""), (9, None)],
    )


@pytest.mark.parametrize("join", [similarity_classes, count_links])
def test_empty_table(spark, join):
    assert join(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1])
def test_signature_overlap_exceeds_minimum_slack_at_threshold(threshold):
    similarity = Similarity(1, threshold)
    rng = np.random.default_rng(3)
    for size in range(1, 400):
        superset = np.unique(rng.integers(2**64, size=size, dtype=np.uint64))
        subset = np.sort(
            rng.permutation(superset)[: -(-size * round(10 * threshold) // 10)]
        )
        assert similarity.links(subset, superset) and not similarity.reached(
            len(subset) - 1, size
        )
        assert any(
            len(np.intersect1d(subset_signatures, superset_signatures))
            > min(subset_slack, superset_slack)
            for subset_signatures, subset_slack in similarity.signatures(subset)
            for superset_signatures, superset_slack in similarity.signatures(superset)
        )


def test_count_tree_prunes_most_candidates_without_false_negatives():
    similarity = Similarity(3, 0.9)
    shingle_sets = [
        similarity.shingles(text.encode()) for text in generate_near_duplicates()
    ]
    tree = CountTree(shingle_sets, similarity)
    num_candidates = 0
    for probe in shingle_sets[::5]:
        candidates = set(tree.candidates(probe))
        assert candidates >= {
            n for n, other in enumerate(shingle_sets) if similarity.links(probe, other)
        }
        num_candidates += len(candidates)
    assert num_candidates < 0.05 * len(shingle_sets) * len(shingle_sets[::5])


def test_large_cluster_needs_one_verification_per_near_duplicate():
    similarity, indices = Similarity(), np.arange(500)
    shingle_sets = [
        similarity.shingles(f"{generate_text(1)} {index}".encode()) for index in indices
    ]
    with patch.object(similarity, "links", wraps=similarity.links) as links_spy:
        edges = list(
            find_connecting_edges(shingle_sets, indices, indices, indices, similarity)
        )
    assert len(edges) == links_spy.call_count == 499
