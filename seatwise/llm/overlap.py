"""Bitmap filtering of candidate pairs and batch comparison of shingle sets.

Each shingle flips one bit of its set's *parity bitmap* (Sandes et al., 2020). Shared shingles cancel out when two
bitmaps are XORed, so each differing bit implies a shingle that is in only one set. The Hamming distance is therefore a
lower bound on the size of the symmetric difference, and the filter has no false negatives.
"""

from collections.abc import Iterator

import numpy as np

from seatwise.llm.minhash import MinHashRule

MIN_BITS_PER_SHINGLE = 2
TILE_BITS_PER_SHINGLE = 4


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a set's parity bitmap. The width is a power of two so that a wider bitmap can be XOR-folded to match."""
    width = 1 << (MIN_BITS_PER_SHINGLE * max(len(shingles), 32) - 1).bit_length()
    bit_positions = (shingles >> 24 & width - 1).view(np.int64)
    return np.packbits(
        np.bincount(bit_positions, minlength=width).astype(np.uint8) & 1
    ).tobytes()


def symmetric_difference_lower_bound(left: bytes, right: bytes) -> int:
    """Return a lower bound on the size of the symmetric difference of two sets, given their parity bitmaps."""
    chunks = np.frombuffer(left + right, np.uint8).reshape(
        -1, min(len(left), len(right))
    )
    return int.from_bytes(np.bitwise_xor.reduce(chunks).tobytes()).bit_count()


def find_tile_links(
    sets: list[np.ndarray],
    components: np.ndarray,
    n_left: int,
    self_join: bool,
    rule: MinHashRule,
) -> Iterator[tuple[int, int]]:
    """Match the first ``n_left`` sets against the rest, and against each other if ``self_join``. Yield index pairs.

    Only matches that merge two components are yielded, so there are fewer pairs than sets.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    labels = components.copy()
    bitmaps, n_unshared = _build_tile_bitmaps(sets, sizes)
    for j in range(1 if self_join else n_left, len(sets)):
        candidates = np.flatnonzero(labels[: min(j, n_left)] != labels[j])
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[j]).sum(
            axis=1, dtype=np.int64
        )
        for i in candidates[
            rule.allows(
                hamming + n_unshared[candidates] + n_unshared[j],
                sizes[candidates] + sizes[j],
            )
        ]:
            if labels[i] != labels[j] and rule.links(sets[i], sets[j]):
                labels[labels == labels[j]] = labels[i]
                yield i, j


def _build_tile_bitmaps(
    sets: list[np.ndarray], sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's parity bitmap of shared shingles and its count of unshared shingles.

    Shared shingles are assigned bits round-robin. Texts from the same template have few, which makes the bound exact.
    """
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    is_shared = doc_freqs[shingle_ids] > 1
    bitmaps = np.zeros(
        (len(sets), int(TILE_BITS_PER_SHINGLE * sizes.mean()) // 64 + 1), np.uint64
    )
    word, bit = np.divmod(np.cumsum(doc_freqs > 1)[shingle_ids[is_shared]], 64)
    np.bitwise_xor.at(
        bitmaps,
        (set_ids[is_shared], word % bitmaps.shape[1]),
        np.uint64(1) << bit.astype(np.uint64),
    )
    return bitmaps, np.bincount(set_ids[~is_shared], minlength=len(sets))
