"""Bin packing within one partition: best-fit decreasing, and a lower bound on the bin count."""

from __future__ import annotations

import numpy as np

_ROUNDING_STEPS = 20


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and its offset within that bin.

    Items are placed longest first into the fullest bin they fit. Ties keep their input order.
    """
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_mask = num_bins = (
        0  # Bit r of `free_mask` is set while some bin has exactly r units free.
    )
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := free_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_idx = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_idx = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_idx, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_idx)
        free_mask |= 1 << (free_space - length)
    return bins, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function rescales items so that any set that fit in a bin still fits, which
    makes the rescaled total a lower bound. This takes the best bound over the identity and the
    rounding functions of Fekete and Schepers ("New classes of fast lower bounds for bin packing
    problems", 2001). Each is evaluated at every threshold e, dropping items smaller than e and
    counting items larger than capacity - e as full bins.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    low = np.arange(capacity // 2 + 1)
    high = capacity - low
    full_bins = counts.sum() - np.cumsum(counts)[high]

    def compute_bound(weights: np.ndarray, bin_size: int) -> int:
        totals = np.concatenate(([0], np.cumsum(counts * weights)))
        return int(
            (
                full_bins + (totals[high + 1] - totals[low] + bin_size - 1) // bin_size
            ).max()
        )

    def round_sizes(k: int) -> np.ndarray:
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        return np.where(remainder == 0, sizes * k, quotient * capacity)

    bounds = (
        compute_bound(round_sizes(k), k * capacity)
        for k in range(1, _ROUNDING_STEPS + 1)
    )
    return max(compute_bound(sizes, capacity), *bounds)
