"""Shingling, MinHash signatures and LSH bucketing for a single text."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

# 2^64 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashRule:
    """Match texts whose ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A signature has ``bands * band_rows`` values, and two texts are candidates if they agree on a whole band. With the
    defaults, the false negative rate is about 6 in 100,000 at the threshold and 1 in 4 million at a similarity of 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Words, bands and rows must be positive, and the threshold above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so that rounding errors cannot affect a match."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes of a UTF-8 text in ascending order.

        ASCII letters are lowercased and the text is split on ASCII whitespace. A text with fewer than
        ``shingle_words`` words produces one shingle, and a text with no words produces none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        width = min(self.shingle_words, len(words))
        shingle_hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
            shingle_hashes ^= shingle_hashes >> 32
            shingle_hashes *= HASH_MULTIPLIER
        shingle_hashes.sort()
        return shingle_hashes[
            np.concatenate([[True], shingle_hashes[1:] != shingle_hashes[:-1]])
        ]

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sets meet the Jaccard threshold. At least one must be non-empty."""
        total_size = len(left) + len(right)
        return self.allows(
            total_size - 2 * len(np.intersect1d(left, right, assume_unique=True)),
            total_size,
        )

    def allows(
        self, difference_size: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        """Return whether two sets meet the threshold, given their symmetric difference size and their summed sizes."""
        numerator, denominator = self.ratio
        return difference_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def signer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes the MinHash signature of a non-empty shingle set.

        Uses one-permutation hashing (Li et al., 2012): the hash range is split into equal bins, and each bin keeps its
        minimum hash. Empty bins are filled by optimal densification (Shrivastava, 2017): each probes the other bins in
        its own random order and copies the value of the first non-empty one.
        """
        n_bins = self.bands * self.band_rows
        bin_starts = np.array(
            [(bin_idx << 64) // n_bins for bin_idx in range(n_bins)], np.uint64
        )
        probe_order = np.random.default_rng([self.seed, 0]).permuted(
            np.tile(np.arange(n_bins), (n_bins, 1)), axis=1
        )

        def compute_signature(shingles: np.ndarray) -> np.ndarray:
            min_idx = shingles.searchsorted(bin_starts)
            is_filled = min_idx < np.concatenate([min_idx[1:], [len(shingles)]])
            empty_idx = np.flatnonzero(~is_filled)
            min_idx[empty_idx] = min_idx[
                probe_order[
                    empty_idx, is_filled.take(probe_order[empty_idx]).argmax(axis=1)
                ]
            ]
            return shingles[min_idx]

        return compute_signature

    def bucketer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a shingle set to one LSH bucket per band. An empty set has no buckets."""
        compute_signature = self.signer()
        shape = (self.bands, self.band_rows)
        factors = (
            np.random.default_rng([self.seed, 1]).integers(
                1 << 64, size=shape, dtype=np.uint64
            )
            | 1
        )

        def compute_buckets(shingles: np.ndarray) -> np.ndarray:
            hashes = (
                (compute_signature(shingles).reshape(shape) * factors).sum(axis=1)
                if len(shingles)
                else shingles
            )
            return hashes.view(np.int64)

        return compute_buckets
