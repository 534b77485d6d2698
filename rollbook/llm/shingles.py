"""Word shingling and signature generation for exact set similarity joins.

The signatures follow Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Two similar sets differ in at most ``d`` shingles. Shingles are hash-partitioned into
segments. A segment in which the sets are not equal accounts for one difference, and a segment in which
they still differ after one deletion accounts for two. By the pigeonhole principle, at least one of any
``d + 1`` such probes must match, so each set can use its cheapest probes and skip the rest.
"""

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import xxhash
from pyspark.sql import Column

from rollbook.llm.batches import find_runs, splitmix64

# Signature kinds: a segment's subset, a subset whose one-deletion variants are also indexed, and such a variant.
SUBSET, DEEP_SUBSET, DELETION = range(3)
# Sentinel segment number for index-only signatures, which exist so that larger sets can match them.
GUEST = -1

Counts = TypeVar("Counts", Column, np.ndarray)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIN_SEGMENTS = 32
_SPARE_TESTS = 1.05


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for shingling, the similarity threshold and signature generation.

    Attributes:
        width: Number of words per shingle.
        percent: Minimum Jaccard similarity for two texts to match, from 50 to 100.
        deep_segments: Number of segments per size band whose one-deletion neighbourhoods are indexed. Higher
            values give a larger index and a wider choice of probes. Does not affect which texts match.
    """

    width: int = 5
    percent: int = 75
    deep_segments: int = 48

    def __post_init__(self) -> None:
        if self.width < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 50 to 100 percent"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles. A text shorter than ``width`` yields one, or none if it has no words."""
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def links(self, left: set, right: set) -> bool:
        """Return whether two shingle sets meet the Jaccard similarity threshold."""
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hashes of the distinct shingles in ascending order."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        width = min(self.width, len(words))
        n_shingles = len(words) - width + 1
        shingle_hashes = word_hashes[:n_shingles]
        for offset in range(1, width):
            shingle_hashes = (
                shingle_hashes * _HASH_MULTIPLIER
                + word_hashes[offset : offset + n_shingles]
            )
        sorted_hashes = np.sort(splitmix64(shingle_hashes))
        return sorted_hashes[find_runs(sorted_hashes)[0]]

    def allows(self, distance: Counts, total_size: Counts) -> Counts:
        """Return whether two sets match, given the size of their symmetric difference and the sum of their sizes."""
        return distance * (100 + self.percent) <= total_size * (100 - self.percent)

    def max_distance(self, size: int) -> int:
        """Return the maximum number of shingles by which a set can differ from a match of equal or smaller size."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    def segment_counts(self) -> list[int]:
        """Return the number of segments per size band. Band ``b`` covers the set sizes with bit length ``b``.

        Each count is chosen so that the band's largest set is expected to fill slightly more segments than it must probe.
        """
        counts, n_segments = [], _MIN_SEGMENTS
        for band in range(32):
            max_size = (1 << band) - 1
            while -n_segments * math.expm1(
                -max_size / n_segments
            ) < _SPARE_TESTS * self.max_distance(max_size):
                n_segments = math.ceil(n_segments * 1.02)
            counts.append(n_segments)
        return counts


class SignatureGenerator:
    """Generates signatures for shingle sets, given as hashes in ascending order."""

    def __init__(self, similarity: SimilarityConfig):
        self.similarity = similarity
        self._segment_counts = similarity.segment_counts()

    def spare_tests(self, hashes: np.ndarray) -> int:
        """Return the number of probes a set can skip.

        Empty segments are not indexed because they would match most sets. One catch-all signature per band
        replaces them. It is the most expensive probe, so it is used only if the set has too few others, which is very rare.
        """
        segments, _, lengths = self._cut(hashes, len(hashes).bit_length())
        n_probes = (
            1 + len(segments) + np.count_nonzero(self._is_deep(segments, lengths))
        )
        return max(0, n_probes - (self.similarity.max_distance(len(hashes)) + 1))

    def signatures(
        self, hashes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return keys, segment numbers and kinds for the set's band and those of larger matches; none for an empty set."""
        own_band = len(hashes).bit_length()
        max_band = (len(hashes) * 100 // self.similarity.percent).bit_length()
        return [
            self._in_band(hashes, band, band > own_band)
            for band in range(max(own_band, 1), max_band + 1)
        ]

    def _in_band(
        self, hashes: np.ndarray, band: int, index_only: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        segments, starts, lengths = self._cut(hashes, band)
        subset_hashes = np.add.reduceat(hashes, starts)
        is_deep = self._is_deep(segments, lengths)
        subset_indices = is_deep.nonzero()[0].repeat(lengths[is_deep])
        deletion_hashes = (
            subset_hashes[subset_indices] - hashes[is_deep.repeat(lengths)]
        )
        keys = (
            np.concatenate([subset_hashes, deletion_hashes, np.zeros(1, np.uint64)])
            + band
        )
        segment_numbers = np.concatenate(
            [segments, segments[subset_indices], [self._segment_counts[band]]]
        )
        kinds = np.concatenate(
            [
                np.where(is_deep, DEEP_SUBSET, SUBSET),
                np.full(len(subset_indices), DELETION),
                [SUBSET],
            ]
        )
        return keys, np.full(len(keys), GUEST) if index_only else segment_numbers, kinds

    def _cut(
        self, hashes: np.ndarray, band: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition the hashes and return the number, start offset and length of each non-empty segment."""
        segments = ((hashes >> 32) * self._segment_counts[band] >> 32).view(np.int64)
        starts, lengths = find_runs(segments)
        return segments[starts], starts, lengths

    def _is_deep(self, segments: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (segments < self.similarity.deep_segments) & (lengths > 1)


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Return a bitmap with one bit per hash bucket, set if the bucket's count is odd.

    The Hamming distance between two bitmaps is a lower bound on the distance between their sets. With 8 to 16
    buckets per shingle the bound is within a few percent. The bucket count is a power of two, so a bitmap
    can be folded to the length of a shorter one.
    """
    n_buckets = max(64, 8 << len(hashes).bit_length())
    return np.packbits(
        np.bincount((hashes % n_buckets).view(np.int64), minlength=n_buckets) & 1
    ).tobytes()
