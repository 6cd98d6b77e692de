"""Text units used for deduplication: lines or paragraphs, passages, and anchor runs of passages.

Positions are word offsets into a whole slice of texts, as in `Words`.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    run_start_mask,
    window_hashes,
)
from starloom.llm.words import Words


class UnitArrays(NamedTuple):
    """Parallel arrays of each unit's start offset, word count, digest and anchor.

    Units that share a passage have the same anchor.
    """

    places: np.ndarray
    sizes: np.ndarray
    digests: np.ndarray
    anchors: np.ndarray

    def followed_by(self, other: UnitArrays) -> UnitArrays:
        return UnitArrays(*map(np.concatenate, zip(self, other)))


def lines(words: Words, hashes: np.ndarray, min_line_breaks: int) -> UnitArrays:
    """Split texts into units wherever at least `min_line_breaks` newlines separate two words."""
    line_ends = np.flatnonzero(np.frombuffer(words.original, np.uint8) == ord("\n"))
    breaks_before = np.bincount(
        np.searchsorted(words.starts, line_ends), minlength=len(hashes) + 1
    )
    is_boundary = breaks_before >= min_line_breaks
    is_boundary[words.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    starts, sizes = offsets[:-1], np.diff(offsets)
    digests = ~_hash_runs(hashes, sizes)
    return UnitArrays(starts, sizes, digests, digests)


def find_anchor_runs(words: Words, hashes: np.ndarray, width: int) -> UnitArrays:
    """Find the maximal runs of overlapping `width`-word passages that share an anchor.

    A passage's anchor is its minimum-hash word n-gram, where n is half of `width`, rounded up.
    """
    ngram_size = (width + 1) // 2
    ngram_hashes = window_hashes(hashes, ngram_size)
    starts = words.window_starts(width)
    anchor_indices = _sliding_argmin(ngram_hashes, width - ngram_size + 1)[starts]
    run_starts = np.flatnonzero(run_start_mask(anchor_indices))
    counts = np.diff(run_starts, append=len(starts))
    digests = _hash_runs(window_hashes(hashes, width)[starts], counts)
    return UnitArrays(
        starts[run_starts],
        counts + width - 1,
        digests,
        ngram_hashes[anchor_indices[run_starts]],
    )


def extract_passages(
    hashes: np.ndarray, run_starts: np.ndarray, run_sizes: np.ndarray, width: int
) -> UnitArrays:
    """Extract every `width`-word passage from the given anchor runs."""
    starts = concat_ranges(run_starts, run_sizes - width + 1)
    digests = window_hashes(hashes, width)[starts]
    return UnitArrays(starts, np.full(len(starts), width), digests, digests)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each window of `width` remixed hashes, packing indices in low bits."""
    minima = (mix64(hashes) >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _hash_runs(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    positional_hashes = mix64(
        hashes ^ mix64(concat_ranges(np.zeros_like(sizes), sizes))
    )
    return np.add.reduceat(positional_hashes, sizes_to_offsets(sizes)[:-1])
