"""Word shingling, Jaccard threshold checks and signatures for finding candidate pairs."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

# The odd multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Using more buckets than required lets a document skip its most frequent signatures.
_PARTS_PER_DIFFERENCE = Fraction(5, 4)


class Similarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is the 64-bit hash of
    ``words`` consecutive words, or of all the words if the text is shorter.
    """

    def __init__(self, words: int = 5, threshold: float = 0.8) -> None:
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and a threshold is above 0 and up to 1"
            )
        self.words = words
        self._shared, self._of = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes of UTF-8 ``text`` in ascending order."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        n_shingles = max(1, len(word_hashes) - self.words + 1)
        hashes = word_hashes[:n_shingles]
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = _mix_hashes(hashes) + word_hashes[offset : offset + n_shingles]
        hashes = np.sort(hashes)
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def reached(
        self, overlap: np.ndarray | int, union: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return overlap * self._of >= union * self._shared

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty arrays from ``shingles`` meet the Jaccard threshold."""
        overlap = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return self.reached(overlap, len(left) + len(right) - overlap)

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield signature arrays, each with the number of signatures that can safely be dropped.

        The set is hash-partitioned into buckets, and a signature fingerprints one bucket's exact
        contents. Matching sets differ in at most d shingles, and so in at most d buckets: under any
        common ordering, they share one of their first d + 1 signatures. The smaller set of a pair
        determines the bucket count, so one array is yielded for each count a smaller set could use.
        """
        size = len(shingles)
        n_required = self._most_differences(size) + 1
        min_match_size = -(-size * self._shared // self._of)
        for bits in range(self._part_bits(min_match_size), self._part_bits(size) + 1):
            counts = np.bincount(top_bits(shingles, bits), minlength=2**bits)
            prefix_sums = np.cumulative_sum(shingles, include_initial=True)
            boundary_sums = prefix_sums[np.cumulative_sum(counts, include_initial=True)]
            bucket_ids = np.arange(2**bits, 2 ** (bits + 1), dtype=np.uint64)
            # Empty buckets are common to all sets, so they rank last and are used only if needed.
            non_empty = counts > 0
            selected = non_empty | (
                np.cumsum(~non_empty) <= n_required - np.count_nonzero(non_empty)
            )
            signatures = (boundary_sums[1:] - boundary_sums[:-1] + bucket_ids)[selected]
            yield signatures.view(np.int64), len(signatures) - n_required

    def _most_differences(self, size: int) -> int:
        return size * (self._of - self._shared) // self._shared

    def _part_bits(self, size: int) -> int:
        min_buckets = math.ceil(
            _PARTS_PER_DIFFERENCE * (self._most_differences(size) + 1)
        )
        return (min_buckets - 1).bit_length()


def top_bits(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Assign each shingle to one of ``2 ** bits`` buckets by its most significant bits."""
    return (shingles >> np.uint64(64 - bits)).view(np.int64)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIERS[0]
    return (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIERS[1]
