"""Vectorized hashing and index arithmetic on NumPy arrays. All hashes are uint64."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 output function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets, where segment i spans `offsets[i]:offsets[i + 1]`."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return `(codes, uniques)`, where `codes` maps each hash to its index in sorted `uniques`.

    Sorting values is several times faster than an argsort or building a hash table, so the index
    is packed into the low bits. A stable sort of the nearly sorted result then orders any hashes
    that differ only in those bits.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        permutation = np.argsort(sorted_hashes, kind="stable")
        order = order[permutation]
        sorted_hashes = sorted_hashes[permutation]
    is_run_start = run_start_mask(sorted_hashes)
    codes = np.empty(len(hashes), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return codes, sorted_hashes[is_run_start]


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` span. Spans can be any length but must not be empty."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) >> 3
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    span_ids = np.repeat(long_spans, tail_counts)
    tail_blocks = (
        blocks[starts[span_ids] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - tail_offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_blocks ^ mix64(tail_offsets)), sizes_to_offsets(tail_counts)[:-1]
    )
    return hashes + sizes.astype(np.uint64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes. Results are indexed by window start."""
    if width == 1:
        return hashes
    num_windows = max(len(hashes) - width + 1, 0)
    half_hashes = window_hashes(hashes, (width + 1) // 2)
    return mix64(half_hashes[:num_windows]) + half_hashes[width // 2 :][
        :num_windows
    ] * (2 * width + 1)


class HashIndex:
    """An index over a fixed set of hashes. A bitmap rejects most misses before binary search."""

    def __init__(self, hashes: np.ndarray):
        self.keys = sorted_unique(np.asarray(hashes, np.uint64))
        prefix_bits = min(len(self.keys).bit_length() + 6, 24)
        self._shift = 64 - prefix_bits
        self._maybe = np.zeros(1 << prefix_bits, bool)
        self._maybe[self.keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matches in `hashes` and their corresponding indices in `keys`."""
        candidates = np.flatnonzero(self._maybe[(hashes >> self._shift).view(np.int64)])
        key_indices = np.minimum(
            np.searchsorted(self.keys, hashes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the data bytes and value offsets of an Arrow string or binary array with no nulls."""
    if not len(values):
        return b"", np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
