"""Set similarity search within one tile, using an R-tree over count vectors.

Shingles are hashed into buckets, and each set is represented by its vector of bucket counts. The
sum of the element-wise minima of two vectors is an upper bound on the overlap of their sets.
Computed against the upper corner of a node's bounding box, it bounds the overlap with every set in
that subtree. See Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search"
(2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from logtally.llm.shingles import Similarity, top_bits

FAN_OUT = 16

_GROUP_BITS = range(6, 13)


class _Level(NamedTuple):
    """One tree level: each node's upper corner and the min and max set size in its subtree."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.corners), FAN_OUT)
        return _Level(
            np.maximum.reduceat(self.corners, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


class CountTree:
    """A packed R-tree in which node n's ``FAN_OUT`` children start at index n * ``FAN_OUT``.

    The number of buckets is close to the mean set size, which keeps the overlap bound tight and
    the count vectors smaller than the sets.
    """

    def __init__(self, sets: Sequence[np.ndarray], similarity: Similarity) -> None:
        self._similarity = similarity
        sizes = np.array([len(shingles) for shingles in sets])
        self._bits = min(
            max(int(sizes.mean()).bit_length(), _GROUP_BITS[0]), _GROUP_BITS[-1]
        )
        points = np.array([self._point(shingles) for shingles in sets])
        self._order = _bulk_load_order(points, sizes, np.arange(len(sets)))
        self._levels = [
            _Level(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[0].corners) > FAN_OUT:
            self._levels.insert(0, self._levels[0].parents())

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of all candidate matches, by descending similarity upper bound."""
        point = self._point(shingles)
        nodes = np.zeros(1, np.intp)
        for level in self._levels:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(level.corners)]
            count_bound = np.minimum(level.corners[nodes], point).sum(
                axis=1, dtype=np.uint32
            )
            max_overlap = np.minimum(count_bound, level.largest[nodes])
            min_union = len(shingles) + np.maximum(
                level.smallest[nodes] - max_overlap, 0
            )
            is_candidate = self._similarity.reached(max_overlap, min_union)
            nodes = nodes[is_candidate]
        return self._order[nodes[np.argsort(-(max_overlap / min_union)[is_candidate])]]

    def _point(self, shingles: np.ndarray) -> np.ndarray:
        counts = np.bincount(top_bits(shingles, self._bits), minlength=2**self._bits)
        return counts.astype(np.min_scalar_type(counts.max()))


def find_connecting_edges(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    build_indices: np.ndarray,
    probe_indices: np.ndarray,
    similarity: Similarity,
) -> Iterator[tuple[int, int]]:
    """Yield pairs of ``labels`` that connect each probe set to all matching build-side sets.

    ``build_indices`` and ``probe_indices`` index into ``sets``. Sets with the same label are
    already connected, so only candidates in a different component are verified. A cluster of
    near-duplicates therefore costs about one verification per set.
    """
    tree = CountTree([sets[index] for index in build_indices], similarity)
    components = labels.copy()
    for probe in probe_indices:
        candidates = build_indices[tree.candidates(sets[probe])]
        candidates = candidates[components[candidates] != components[probe]]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity.links(sets[probe], sets[candidate]):
                yield labels[probe], labels[candidate]
                components[components == components[probe]] = components[candidate]
                candidates = candidates[components[candidates] != components[probe]]


def count_similar_copies(
    sets: Sequence[np.ndarray],
    copy_counts: np.ndarray,
    build_indices: np.ndarray,
    probe_indices: np.ndarray,
    similarity: Similarity,
) -> np.ndarray:
    """For each probe set, sum ``copy_counts`` over all matching build-side sets."""
    tree = CountTree([sets[index] for index in build_indices], similarity)

    def count_matches(probe_set: np.ndarray) -> int:
        candidates = build_indices[tree.candidates(probe_set)]
        return sum(
            copy_counts[i] for i in candidates if similarity.links(probe_set, sets[i])
        )

    return np.array([count_matches(sets[probe]) for probe in probe_indices], np.int64)


def _bulk_load_order(
    points: np.ndarray, sizes: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Order ``indices`` for spatial locality by recursively splitting along the widest axis."""
    if len(indices) <= FAN_OUT:
        return indices
    spreads = np.ptp(points[indices], axis=0)
    by_size = np.ptp(sizes[indices]) > spreads.max()
    indices = indices[
        np.argsort(sizes[indices] if by_size else points[indices, spreads.argmax()])
    ]
    halves = np.split(indices, [1 << (len(indices) - 1).bit_length() - 1])
    return np.concatenate([_bulk_load_order(points, sizes, half) for half in halves])
