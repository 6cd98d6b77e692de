"""Word shingle sets and the sketches used to find near-duplicate candidates."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import sizes_to_offsets, mix64, sorted_unique, window_hashes
from starloom.llm.words import Words

VALUE_BYTES = 2
_PARITY_BITS_PER_SHINGLE = 4


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with at least one word but fewer than `width` produces a single shingle.
    """
    words = Words(texts)
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    return [
        (
            sorted_unique(shingles[start : end - width + 1])
            if end - start >= width
            else window_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def minhash_signatures(sets: list[np.ndarray], num_perm: int) -> list[bytes]:
    """Compute each set's MinHash signature, with two bytes for each of `num_perm` permutations."""
    sizes = np.array([len(shingles) for shingles in sets])
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    hashes = (mix64(np.concatenate(sets)) >> 32).astype(np.uint32) | 1
    factors = mix64(np.arange(num_perm)).astype(np.uint32) | 1
    min_hashes = np.zeros((len(sets), num_perm), np.uint32)
    min_hashes[sizes > 0] = np.array(
        [np.minimum.reduceat(hashes * f, starts) for f in factors]
    ).T
    return [row.tobytes() for row in mix64(min_hashes).astype(f"<u{VALUE_BYTES}")]


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Build a parity bitmap of 2**k 64-bit words, in which each shingle flips one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference. XORing a bitmap's halves gives the half-length bitmap.
    """
    num_bits = max(64, 1 << (_PARITY_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount(
        (shingles & (num_bits - 1)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the size of the intersection of two sets."""
    return (
        len(first) + len(second) - len(sorted_unique(np.concatenate((first, second))))
    )
